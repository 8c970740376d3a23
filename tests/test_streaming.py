"""Standing jobs: batch-by-batch runs, stop and restart, and a replayed batch all give
the batch result. Loads are staged as one Parquet file per load time, oldest first."""

import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tidewater import tables
from tidewater.streaming.jobs import (StreamRun, entity_rows,
                                       refresh_curated_stream,
                                      )


GROUPS = 8


def stage_loads(src: str, dest: str, start: int, stop: int | None = None) -> int:
    """Copy file groups [start, stop) of a table into ``dest``. The loads, oldest
    first, are cut into ``GROUPS`` consecutive groups, one file each; a load is never
    split across files."""
    t = pq.read_table(src)
    loads = sorted(set(t.column("_loaded_at").to_pylist()))
    size = -(-len(loads) // GROUPS)
    groups = [loads[i:i + size] for i in range(0, len(loads), size)]
    os.makedirs(dest, exist_ok=True)
    for i, group in enumerate(groups[start:stop], start=start):
        wanted = pa.array(group, type=t.column("_loaded_at").type)
        part = t.filter(pc.is_in(t.column("_loaded_at"), value_set=wanted))
        path = os.path.join(dest, f"loads_{i:05d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return len(groups)


def multiset(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="tidewater-stream-test-")


def stage_torn_loads(src: str, dest: str) -> None:
    """Three files that each hold every third row of every load. Made for the test: some lines
    stand in their load twice or three times."""
    t = pq.read_table(src)
    rows = t.column("_row_number")
    copies = [t.set_column(t.column_names.index("_row_number"), "_row_number", pc.add(rows, 1000 * k)).slice(0, 200 // k) for k in (1, 2)]
    t = pa.concat_tables([t, *copies])
    os.makedirs(dest, exist_ok=True)
    third = pc.subtract(t.column("_row_number"), pc.multiply(pc.divide(t.column("_row_number"), 3), 3))
    for i in range(3):
        path = os.path.join(dest, f"torn_{i}.parquet")
        pq.write_table(t.filter(pc.equal(third, 2 - i)), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_entities_as_one_table(spark, sf0001, work):
    targets = refresh_curated_stream(spark, tables.table_path(sf0001, "policy_rows"), StreamRun(os.path.join(work, "run"), buckets=3))
    rows = entity_rows({n: t.current() for n, t in targets.items()})
    assert rows.count() == rows.select("entity", "entity_id").distinct().count()
    assert {r["entity"]: r["count"] for r in rows.groupBy("entity").count().collect()} == {
        n: targets[f"curated_{t}"].current().count() for n, t in (("customer", "customers"), ("address", "addresses"), ("agent", "agents"))}
