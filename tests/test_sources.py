"""File readers on small files the test writes, malformed rows included. The policy
rows below are made up for the test."""

import gzip
import os
import tempfile
from tidewater.streaming.jobs import StreamRun, load_new_policy_files_stream
from tidewater.tables import POLICY_COLUMNS

HEADER = ",".join(POLICY_COLUMNS)


def row(pn, **kw):
    vals = {c: "" for c in POLICY_COLUMNS}
    vals["policy_number"] = pn
    vals.update(kw)
    return ",".join(vals[c] for c in POLICY_COLUMNS)


def write(path, lines, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "\n".join(lines) + "\n"
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(data)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(data)


def test_policy_files_load_once(spark):
    root = tempfile.mkdtemp(prefix="tidewater-landing-")
    landing = os.path.join(root, "landing")
    write(os.path.join(landing, "m1.csv"), [HEADER, row("P1"), row("P2")])
    run = StreamRun(os.path.join(root, "run"))
    load_new_policy_files_stream(spark, landing, run)
    write(os.path.join(landing, "i1.csv"), [HEADER, row("P3")])
    out = load_new_policy_files_stream(spark, landing, run).read()
    assert sorted((r["policy_number"], r["_row_number"]) for r in out.collect()) == [("P1", 1), ("P2", 2), ("P3", 1)]
    again = load_new_policy_files_stream(spark, landing, run).read()
    assert again.count() == 3


def test_conform_sends_bad_rows_to_rejects(spark):
    from tidewater.operators.conform import conform

    df = spark.createDataFrame([("a", "1.5", "x"), (None, "abc", "toolong"), ("c", "99999999999999", "y")],
                               "k string, amount string, code string")
    good, bad = conform(df, {"amount": "decimal(12,2)"}, not_null=["k"], widths={"code": 3})
    assert [r["k"] for r in good.collect()] == ["a"]
    assert sorted(r["reason"] for r in bad.collect()) == ["AMOUNT_NOT_DECIMAL", "MISSING_K"]
    assert good.count() + bad.count() == df.count()
    assert dict(good.dtypes)["amount"] == "decimal(12,2)"
