"""A prefix trie over conversations: which beginnings are shared, by how many, and what that saves.

Conversations become sequences of turn ids, are sorted over the cluster and dealt into ranges, so
that all conversations with a common beginning lie side by side. Each task builds the nodes of its
range with whole-array steps. Only nodes on the first and last path of a range can go on in the
next one; these few are put together in a last step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import new_run_dir

RANGE_TURNS = 1 << 20
BAND = 8
PAD = np.iinfo(np.int64).min
CARRIED = ["n_convs", "n_children", "n_leaves", "saved_chars"]
NODE_DDL = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"


@dataclass
class PrefixTrie:
    """``nodes``: one row per node, known by its smallest member ``conv_id`` and its ``depth``.

    ``endings``: which conversations end at a node, as ascending lists ``members``. A node with
    many of them has several rows, whose lists follow each other.
    """

    nodes: DataFrame
    endings: DataFrame


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turn ids in order, behind one for the root, and the turns' lengths."""
    there = F.col("turn").isNotNull()
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = [F.greatest(F.xxhash64(F.lit(seed), role, text), F.lit(PAD + 1)) for seed in (1, 2)]
    said = F.struct("turn", role.alias("role"), *(i.alias(f"id{k}") for k, i in enumerate(ids)), F.length(text).cast("long").alias("chars"))
    ordered = F.sort_array(F.collect_list(F.when(there, said)))
    root = F.array(F.lit(0).cast("long"))
    path = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(ordered.alias("said"))
    return path.select("conv_id", F.concat(F.array(F.lit(0).cast("long"), F.lit(0).cast("long")), F.flatten(F.transform("said", lambda t: F.array(t["id0"], t["id1"])))).alias("ids"),
                       F.concat(root, F.col("said.chars")).alias("chars"))


def _path_order(ids: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, tie: np.ndarray) -> np.ndarray:
    """Order of paths by their turn ids, a path before its continuations, ties by ``tie``.

    Paths lie in padded matrices of BAND turns, the last band first, so that one very long
    conversation doesn't widen the matrix of all others.
    """
    by_size = np.argsort(-sizes, kind="stable")
    ascending = sizes[by_size][::-1]
    rest = np.zeros(len(sizes), dtype=np.int64)
    for begin in range((int(sizes.max()) - 1) // BAND * BAND, -1, -BAND):
        rows = by_size[: len(sizes) - int(np.searchsorted(ascending, begin, side="right"))]
        column = begin + np.arange(BAND)
        at = np.minimum(firsts[rows, None] + column, len(ids) - 1)
        matrix = np.where((column < sizes[rows, None])[:, :, None], ids[at], PAD).reshape(len(rows), -1)
        matrix = np.column_stack([matrix, rest[rows]])
        order = np.lexsort(matrix.T[::-1])
        matrix = matrix[order]
        changed = np.ones(len(rows), dtype=np.int64)
        changed[1:] = (matrix[1:] != matrix[:-1]).any(axis=1)
        rest = np.zeros(len(sizes), dtype=np.int64)
        rest[rows[order]] = np.cumsum(changed)
    return np.lexsort((tie, rest))


class _Nodes:
    """The nodes of some paths, numbered from the root down and along the sorted paths.

    ``ids`` (two numbers a turn), ``chars``, ``smallest`` and ``carried`` hold one row per turn of
    every path, path after path. ``carried`` has what earlier steps know of each turn's node. With
    ``open_ends``, nodes of the first and last path may go on elsewhere: they keep only what the
    finished nodes below them add.
    """

    def __init__(self, ids: np.ndarray, chars: np.ndarray, sizes: np.ndarray, smallest: np.ndarray, carried: np.ndarray, open_ends: bool):
        firsts = np.cumsum(sizes) - sizes
        self.order = _path_order(ids, firsts, sizes, smallest[firsts])
        self.sizes = sizes = sizes[self.order]
        self.firsts = np.cumsum(sizes) - sizes
        self.row = row = np.repeat(np.arange(len(sizes)), sizes)
        self.depth = depth = np.arange(len(row)) - self.firsts[row]
        moved = firsts[self.order][row] + depth
        self.entry, ids, chars, smallest, carried = moved, ids[moved], chars[moved], smallest[moved], carried[moved]

        before = self.firsts[row - 1] + depth
        changed = (row == 0) | (depth >= sizes[row - 1])
        changed |= (ids != ids[np.where(changed, 0, before)]).any(axis=1)
        so_far = np.cumsum(changed)
        starts = so_far > (so_far - changed)[self.firsts][row]  # changed here or at any turn before

        by_depth = np.argsort(depth, kind="stable")
        heads = np.flatnonzero(starts[by_depth])
        numbers = (np.cumsum(starts) - 1)[by_depth[heads]]
        self.node = np.empty(len(row), dtype=np.int64)
        self.node[by_depth] = numbers[np.cumsum(starts[by_depth]) - 1]
        self.first = np.flatnonzero(starts)
        self.smallest, last = np.empty_like(numbers), np.empty_like(numbers)
        self.smallest[numbers] = np.minimum.reduceat(smallest[by_depth], heads)
        last[numbers] = row[by_depth[np.append(heads[1:], len(row)) - 1]]
        known = np.empty((len(numbers), len(CARRIED)), dtype=np.int64)
        known[numbers] = np.add.reduceat(carried[by_depth], heads, axis=0)

        self.parent = np.where(depth[self.first] > 0, self.node[self.first - 1], -1)
        self.open = open_ends & ((row[self.first] == 0) | (last == len(sizes) - 1))
        members, children, leaves, saved = known.T
        done = ~self.open
        children = children + np.bincount(self.parent[done & (self.parent >= 0)], minlength=len(numbers))
        leaves = leaves + (done & (children == 0))
        saved = saved + np.where(done, (members - 1) * chars[self.first], 0)
        after = np.searchsorted(row[self.first], last, side="right")  # a node's subtree is a run of numbers

        def below(values: np.ndarray) -> np.ndarray:
            total = np.append(0, np.cumsum(values))
            return total[after] - total[: len(values)]

        self.values = np.column_stack([members, children, below(leaves), below(saved)])


RANGE_DDL = f"{NODE_DDL}, members array<long>, part long, parent_part long, id0 long, id1 long, chars long"
MERGED_DDL = f"{NODE_DDL}, part long, is_head boolean"


def _columns(names: list[str], *columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Finished nodes of one range of conversations, and the turns of its first and last path.

    These turns have a ``part``, the number of their path. A finished node below one names that
    path in ``parent_part`` in place of its parent.
    """
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    conv, chars = table.column("conv_id").to_numpy(), table.column("chars").combine_chunks()
    sizes, ids = chars.value_lengths().to_numpy(), table.column("ids").combine_chunks().flatten().to_numpy().reshape(-1, 2)
    once = np.zeros((len(ids), len(CARRIED)), dtype=np.int64)
    once[:, 0] = 1
    chars = chars.flatten().to_numpy()
    trie = _Nodes(ids, chars, sizes, np.repeat(conv, sizes), once, open_ends=True)

    ends = trie.node[trie.firsts + trie.sizes - 1]
    members = pa.array(conv[trie.order][np.argsort(ends, kind="stable")])
    cuts = np.append(0, np.cumsum(np.bincount(ends, minlength=len(trie.first))))
    lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), members)

    names = [f.split()[0] for f in RANGE_DDL.split(", ")]
    parts = 2 * TaskContext.get().partitionId() + np.arange(2)
    done, up = np.flatnonzero(~trie.open), trie.parent
    below_open = done[trie.open[up[done]]]
    depth = trie.depth[trie.first]
    parent = pa.array(trie.smallest[up[done]], mask=trie.open[up[done]])
    part = pa.array(parts[(trie.row[trie.first[up[done]]] > 0).astype(int)], mask=~trie.open[up[done]])
    nothing = pa.nulls(len(done), pa.int64())
    yield _columns(names, trie.smallest[done], depth[done], parent, *trie.values[done].T, lists.take(pa.array(done)), nothing, part, nothing, nothing, nothing)

    gathered = trie.values.copy()
    gathered[:, 2:] = 0
    np.add.at(gathered[:, 2:], up[below_open], trie.values[below_open, 2:])
    for k, row in enumerate(dict.fromkeys((0, len(sizes) - 1))):
        at = trie.firsts[row] + np.arange(trie.sizes[row])
        node, source = trie.node[at], trie.entry[at]
        new = (k == 0) | (trie.row[trie.first[node]] > 0)  # what both paths share counts once
        nothing = pa.nulls(len(at), pa.int64())
        yield _columns(names, trie.smallest[node], trie.depth[at], nothing, *(gathered[node] * new[:, None]).T,
                       lists.take(pa.array(node, mask=~new)), np.full(len(at), parts[k]), nothing, *ids[source].T, chars[source])


def _merged_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The finished node behind every turn of the ranges' first and last paths; ``is_head`` marks each node once."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).sort_by([("part", "ascending"), ("depth", "ascending")])
    column = {n: table.column(n).to_numpy() for n in table.column_names}
    part = column["part"]
    sizes = np.diff(np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)))
    carried = np.column_stack([column[c] for c in CARRIED])
    trie = _Nodes(np.column_stack([column["id0"], column["id1"]]), column["chars"], sizes, column["conv_id"], carried, open_ends=False)
    node, head = trie.node, np.zeros(len(part), dtype=bool)
    head[trie.first] = True
    parent = pa.array(trie.smallest[trie.parent[node]], mask=trie.parent[node] < 0)
    yield _columns([f.split()[0] for f in MERGED_DDL.split(", ")], trie.smallest[node], trie.depth, parent, *trie.values[node].T, part[trie.entry], head)


def build_trie(turns: DataFrame, range_turns: int = RANGE_TURNS) -> PrefixTrie:
    """The trie of all distinct beginnings of conversations.

    ``turns`` has columns conv_id, turn, role and text; others are ignored. Turns are taken in the
    order of ``turn``, ties by role and then by a hash of the text. A null role or text counts as
    empty. A row whose ``turn`` is null only says that the conversation exists; one without any turn
    ends at the root. Rows without a ``conv_id`` belong to no conversation. An empty table gives no
    node, not even a root. Repeated rows are repeated turns.

    ``n_convs`` counts the conversations that begin with the node's turns, ``n_children`` its direct
    continuations, ``n_leaves`` the nodes without any in its subtree, and ``saved_chars`` what storing
    each turn of the subtree once saves. A range holds about ``range_turns`` turns; the turn ids of a
    single conversation must fit in one task.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "prefix-trie")
    conversation_paths(turns).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    total = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    ranges = paths.repartitionByRange(max(1, -(-total // range_turns)), "ids", "conv_id")
    ranges.mapInArrow(_range_nodes, RANGE_DDL).write.parquet(f"{folder}/ranges")
    made = spark.read.schema(RANGE_DDL).parquet(f"{folder}/ranges")

    done, border = made.where("part IS NULL"), made.where("part IS NOT NULL")
    border.drop("members", "parent_part", "parent_conv_id").repartition(1).mapInArrow(_merged_nodes, MERGED_DDL).write.parquet(f"{folder}/border")
    merged = spark.read.schema(MERGED_DDL).parquet(f"{folder}/border")

    node = [f.split()[0] for f in NODE_DDL.split(", ")]
    place = merged.select(F.col("part").alias("parent_part"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    below_border = done.where("parent_part IS NOT NULL").drop("parent_conv_id").join(place, ["parent_part", "depth"]).withColumnRenamed("above", "parent_conv_id")
    nodes = done.where("parent_part IS NULL").select(node).unionByName(below_border.select(node)).unionByName(merged.where("is_head").select(node))
    place = merged.select("part", "depth", F.col("conv_id").alias("node"))
    spread = border.where("size(members) > 0").join(place, ["part", "depth"]).select(F.col("node").alias("conv_id"), "depth", "members")
    return PrefixTrie(nodes, done.where("size(members) > 0").select("conv_id", "depth", "members").unionByName(spread))


def ending_digests(endings: DataFrame) -> DataFrame:
    """SHA-256 of each node's ending conversations: their decimal ids, ascending, joined by commas.

    The lists of a node stream through one hash, so their number doesn't matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for batch in batches:
            rows = []
            for conv, depth, members in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                text = ",".join(map(str, members.values.to_pylist())).encode()
                if at == (conv, depth):
                    digest.update(b"," + text)
                    continue
                if at:
                    rows.append((*at, digest.hexdigest()))
                at, digest = (conv, depth), hashlib.sha256(text)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
        if at:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*at, digest.hexdigest())))], schema=schema)

    names = ["conv_id", "depth", "ends_sha256"]
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int64()), ("ends_sha256", pa.string())])
    ordered = endings.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.col("members")[0])
    return ordered.select("conv_id", "depth", "members").mapInArrow(run, "conv_id long, depth long, ends_sha256 string")
