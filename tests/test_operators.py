"""Relational operators against brute-force Python versions on small built rows."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.operators.changes import table_changes
from tidewater.operators.dedup import flag_repeats, latest_per_key
from tidewater.operators.merge import upsert
from tidewater.operators.sequence import running_within_groups


def test_latest_per_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 3), rnd.choice([None, 1, 2]), f"v{i}")
            for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t int, r int, v string")
    got = {r["k"]: (r["t"], r["r"], r["v"]) for r in latest_per_key(df, ["k"], ["t", "r", "v"]).collect()}

    def sort_key(x):
        return tuple((0, 0) if e is None else (1, e) for e in x[1:])

    want = {}
    for k in {r[0] for r in rows}:
        want[k] = max([r for r in rows if r[0] == k], key=sort_key)[1:]
    assert got == want


def test_flag_repeats_marks_all_but_first_and_copies(spark):
    rows = [("L1", "C1", "f", 2), ("L1", "C1", "f", 1), ("L1", "C1", "f", 1), ("L2", "C1", "f", 9),
            ("L1", None, "f", 3), ("L1", None, "f", 4), ("L1", "", "f", 5), ("L1", "", "f", 6)]
    df = spark.createDataFrame(rows, "load string, cid string, file string, row int")
    out = flag_repeats(df, ["load", "cid"], ["file", "row"], "dup",
                       eligible=F.col("cid").isNotNull() & (F.col("cid") != ""))
    flags = sorted((r["load"], r["cid"] or "", r["row"], r["dup"]) for r in out.collect())
    c1 = [f for f in flags if f[:2] == ("L1", "C1")]
    assert [f[3] for f in c1 if f[2] == 2] == [True]
    assert sorted(f[3] for f in c1 if f[2] == 1) == [False, True]
    assert [f[3] for f in flags if f[0] == "L2"] == [False]
    assert all(not f[3] for f in flags if f[1] == "")


def test_running_within_groups_with_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("HOT" if rnd.random() < 0.6 else f"g{rnd.randint(0, 20)}", i, rnd.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o int, x int")
    out = running_within_groups(df, ["g"], [F.col("o").asc()], {
        "n": ("count", F.lit(1)), "mn": ("min", F.col("x")), "s": ("sum", F.col("x"))}, partitions=7)
    got = {r["o"]: (r["n"], r["mn"], r["s"]) for r in out.collect()}
    want, by = {}, defaultdict(list)
    for g, o, x in rows:
        by[g].append((o, x))
    for g, items in by.items():
        n, mn, s = 0, None, 0
        for o, x in sorted(items):
            n, s = n + 1, s + x
            mn = x if mn is None else min(mn, x)
            want[o] = (n, mn, s)
    assert got == want


def test_running_values_of_one_large_group_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(600_000).select(F.lit("g").alias("g"), "id", (F.col("id") % 7).alias("x"))
        out = running_within_groups(df, ["g"], [F.col("id").asc()], {"n": ("count", F.lit(1))}, partitions=9)
        assert out.select("id", "x", "n").where("n = id + 1 AND x = id % 7").count() == 600_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_upsert_semantics(spark):
    target = spark.createDataFrame([("k1", "old", 1), ("k2", "keep", 2)], "k string, v string, created int")
    source = spark.createDataFrame([("k1", None), ("k3", "new")], "k string, v string")
    out = upsert(target, source, ["k"], on_insert={"created": F.lit(9)}, keep_on_update=["created"])
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("k1", None, 1), ("k2", "keep", 2), ("k3", "new", 9)]


def test_table_changes(spark):
    before = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, None)], "k string, v int, w string")
    after = spark.createDataFrame([("a", 1, None), ("b", 2, "y"), ("d", 4, None)], "k string, v int, w string")
    got = sorted(tuple(r) for r in table_changes(before, after, ["k"]).collect())
    assert got == [("b", "UPDATE"), ("c", "DELETE"), ("d", "INSERT")]


def test_insert_defaults_and_report_order(spark):
    from tidewater.operators.conform import append_with_defaults
    from tidewater.operators.quality import sort_report

    df = spark.createDataFrame([("b", 1), ("a", 3), ("c", 3)], "value string, cnt int")
    assert [r["value"] for r in sort_report(df, "cnt", "value").collect()] == ["a", "c", "b"]
    shaped = append_with_defaults(df, ["cnt", "status", "value"], {"status": F.lit("SUCCESS")})
    assert shaped.columns == ["cnt", "status", "value"]
    assert {r["status"] for r in shaped.collect()} == {"SUCCESS"}


def test_key_matching_joins(spark):
    from tidewater.operators.joins import flag_exists, matched_rows, orphan_rows, rows_in, unmatched_rows

    child = spark.createDataFrame([("c1", "p1"), ("c2", "p9"), ("c3", None), ("c4", ""), ("c5", "p1")],
                                  "id string, p string")
    parent = spark.createDataFrame([("p1",), ("p1",), (None,)], "p string")
    def ids(df):
        return sorted(r["id"] for r in df.collect())

    assert ids(matched_rows(child, parent, "p")) == ["c1", "c5"]
    assert ids(unmatched_rows(child, parent, "p")) == ["c2", "c3", "c4"]
    assert ids(orphan_rows(child, parent, "p")) == ["c2"]
    assert ids(rows_in(child, parent, "p")) == ["c1", "c5"]
    flags = {r["id"]: r["hit"] for r in flag_exists(child, parent, "p", "hit").collect()}
    assert flags == {"c1": True, "c2": False, "c3": False, "c4": False, "c5": True}


def test_scans_are_spread_only_when_asked(spark):
    from tidewater.tables import spread

    one = spark.range(10).coalesce(1)
    assert [spread(one, n).rdd.getNumPartitions() for n in (0, 1, 3)] == [1, 1, 3]
    assert spread(spark.range(0, 10, 1, 5), 3).rdd.getNumPartitions() == 5
