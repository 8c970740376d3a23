"""Claim-line loading against a brute-force strict JSON reader in plain Python."""

import json
from decimal import Decimal
from tidewater.sources.ndjson import  flatten_claims, split_claim_lines


class Refused(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Refused("repeated key")
    return dict(pairs)


def _refuse_constant(name):
    raise Refused(name)


def strict_records(line):
    try:
        v = json.loads(line, object_pairs_hook=_pairs, parse_float=Decimal, parse_constant=_refuse_constant)
    except (ValueError, RecursionError):
        return None
    if isinstance(v, dict):
        return [v]
    if isinstance(v, list) and v and all(isinstance(e, dict) for e in v):
        return v
    return None


def as_text(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, int):
        return str(x)
    if isinstance(x, Decimal):
        t = format(x.normalize(), "f")
        return t
    if isinstance(x, str):
        return x
    return json.dumps(x, separators=(",", ":"))


def made_lines(spark, lines):
    return spark.createDataFrame([(x, "f", k) for k, x in enumerate(lines)], "line string, _source_file string, _row_number long").selectExpr(
        "*", "timestamp_ntz'2024-01-01' AS _loaded_at")


def test_text_behind_a_complete_value_refuses_the_line(spark):
    # Deliberately corrupted lines, made up for this test.
    bad = ['{"claim_id":"a"}{"claim_id":"b"}', '{"claim_id":"a"} junk }', '{"claim_id":"a"},{"claim_id":"b"}', '[{"claim_id":"a"}] x ]',
           '{"claim_id":"a"}],[{"claim_id":"b"}', '{"claim_id":"a"}]', "", "[]", "5", None]
    good = ['{"claim_id":"a"}', ' [{"claim_id":"b"}, {"claim_id":"c"}] ']
    records, refused = split_claim_lines(made_lines(spark, bad + good))
    assert sorted((r["line"] or "") for r in refused.collect()) == sorted(x or "" for x in bad)
    assert sorted(r["claim_id"] for r in flatten_claims(records).collect()) == ["a", "b", "c"]


def test_numbers_keep_their_digits(spark):
    numbers = {"1e25": "1" + "0" * 25, "1.5e-20": "0." + "0" * 19 + "15", "9" * 42: "9" * 42, "-12.50E1": "-125", "1.0": "1", "2.5e0": "2.5", "-0": "-0", "7": "7"}
    lines = made_lines(spark, [f'{{"claim_id":"{k}","total_paid":{k}}}' for k in numbers])
    records, _ = split_claim_lines(lines, keep_line=True)
    assert {r["claim_id"]: r["total_paid"] for r in flatten_claims(records).collect()} == numbers
