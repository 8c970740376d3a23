"""The rebuilt layer: stored tables, kept rejects, and an account that adds up."""

import pytest
from tidewater import tables
from tidewater.sources.sinks import Layer

TIMES = {"_created_at", "_updated_at", "_validated_at"}


def test_readers_see_the_last_published_build(spark, tmp_path):
    first, second = Layer(spark, str(tmp_path / "l")), Layer(spark, str(tmp_path / "l"))
    first.write("t", spark.range(3))
    first.publish()
    second.write("t", spark.range(5))
    assert second.table("t").count() == 3
    second.publish()
    assert first.table("t").count() == 5
