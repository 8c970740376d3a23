"""Bucketed tables: what a batch rewrites, replays, and expiry of old versions."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.streaming.store import KeyedTable


@pytest.fixture()
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "t"), "id long, value string, seen long", "id", buckets=8)


def rows(spark, ids, value, seen=0):
    return spark.createDataFrame([(i, value, seen) for i in ids], "id long, value string, seen long")


def content(table):
    return {r.id: r.value for r in table.current().collect()}


def test_only_touched_buckets_are_rewritten(spark, table):
    table.merge(rows(spark, range(100), "old"), 0)
    table.merge(rows(spark, [3, 200], "new"), 1)
    assert content(table) == {i: "old" for i in range(100)} | {3: "new", 200: "new"}
    held = table.parts()
    touched = {p for p, v in held.items() if v == 1}
    assert len(held) == 8 and 1 <= len(touched) <= 2
    assert {d.removeprefix("bucket=") for d in os.listdir(f"{table.root}/v=1") if d.startswith("bucket=")} == touched


def test_replay_changes_nothing(spark, table):
    table.merge(rows(spark, [1, 2], "first"), 0)
    table.merge(rows(spark, [1], "second"), 1)
    again = KeyedTable(spark, table.root, table.schema_ddl, "id", buckets=8)  # as after a restart
    again.merge(rows(spark, [1, 2], "first"), 0)
    assert content(again) == {1: "second", 2: "first"}


def test_empty_batch_and_empty_table(spark, table):
    assert content(table) == {}
    table.merge(rows(spark, [], ""), 0)
    assert content(table) == {} and table.is_applied(0)


def test_old_versions_expire_but_not_those_of_other_runs(spark, table):
    for batch in range(4):
        table.merge(rows(spark, [1], f"v{batch}"), batch)
    assert content(table) == {1: "v3"}
    assert [r.value for r in table.read(as_of=2).collect()] == ["v2"]
    bucket = next(iter(table.parts()))
    kept = [b for b in range(4) if os.path.isdir(f"{table.root}/v={b}/bucket={bucket}")]
    assert kept == [2, 3]
    later = KeyedTable(spark, table.root, table.schema_ddl, "id", buckets=8)
    later.merge(rows(spark, [1], "v4"), 4)
    later.merge(rows(spark, [1], "v5"), 5)
    assert os.path.isdir(f"{table.root}/v=2/bucket={bucket}")


def test_older_rows_do_not_replace_newer_ones(spark, table):
    rule = {"newer": lambda new, old: new > old, "newer_by": "seen"}
    table.merge(rows(spark, [1, 2], "late", 5), 0, **rule)
    table.merge(rows(spark, [1, 3], "early", 4), 1, **rule)
    assert content(table) == {1: "late", 2: "late", 3: "early"}
    assert table.current().agg(F.max("seen")).first()[0] == 5


def test_several_tasks_write_a_large_part(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "one"), "id long, value string, seen long", "id", buckets=1)
    wide = spark.range(0, 20000, 1, 8).select("id", F.sha2(F.col("id").cast("string"), 512).alias("value"), F.lit(0).cast("long").alias("seen"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        table.merge(wide, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(f"{table.root}/v=0/bucket=0") if f.endswith(".parquet")]) > 1
    assert table.current().select("id").distinct().count() == table.current().count() == 20000
