"""Policy cleaning and raw-policy reports against rows worked out by hand and plain Python."""

import re
from collections import Counter

import pytest

from tidewater import tables
from tidewater.plans import analytics, governance, quality


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return [r.asDict() for r in tables.policy_rows(spark, sf001).collect()]


def test_raw_reports_match_plain_counts(spark, sf001, rows):
    found = {r["check_name"]: r["cnt"] for r in quality.raw_policy_check_counts(spark, sf001).collect()}
    missing = lambda c: sum(not (r[c] or "").strip(" ") for r in rows)
    numbers = Counter(r["policy_number"] for r in rows)
    assert found["TOTAL_ROWS"] == len(rows)
    assert (found["PHONE_MISSING"], found["ZIP_MISSING"], found["PREMIUM_MISSING"]) == (missing("phone"), missing("zip"), missing("annual_premium"))
    assert found["PREMIUM_HAS_COMMA"] == sum("," in (r["annual_premium"] or "") for r in rows)
    assert found["DUPLICATE_POLICY_NUMBER"] == sum(n > 1 for k, n in numbers.items() if k is not None)
    assert {(r["policy_number"], r["cnt"]) for r in quality.duplicate_policy_numbers(spark, sf001).collect()} == {(k, n) for k, n in numbers.items() if n > 1}
    types = {r["value"]: r["cnt"] for r in quality.policy_value_frequencies(spark, sf001).collect() if r["check_name"] == "POLICY_TYPE_VALUES"}
    assert types == Counter(r["policy_type"] for r in rows)


def test_top_bad_values_match_plain_counts(spark, sf001, rows):
    for job, column, good, n in ((quality.top_bad_postal_codes, "zip", r"[0-9]{6}", 20), (quality.top_bad_ssns, "ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", 10)):
        bad = Counter(r[column] for r in rows if (r[column] or "").strip(" ") and not re.fullmatch(good, r[column].strip(" ")))
        want = sorted(bad.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:n]
        assert [(r[column], r["cnt"]) for r in job(spark, sf001).orderBy("rank_no").collect()] == want


def test_all_regions_beside_many_listed_ones(spark):
    access = spark.range(20_000).selectExpr("'BOTH' AS role_name", "concat('R', id) AS allowed_region").union(spark.sql("SELECT 'BOTH', 'ALL'"))
    df = spark.createDataFrame([(1, "R5"), (2, "elsewhere"), (3, None)], "id int, agency_region string")
    assert governance.filter_by_region(df, access, "BOTH").count() == 3
    assert [r["id"] for r in governance.filter_by_region(df, access.where("allowed_region <> 'ALL'"), "BOTH").collect()] == [1]
    assert governance.filter_by_region(df, access, "NONE").count() == 0


def test_padded_policy_numbers_are_held_out(spark):
    df = spark.createDataFrame([("POL010",), (" POL015 ",), ("POL011",), ("X5",), (None,)], "policy_number string")
    assert [r[0] for r in df.select(analytics.is_test_policy()).collect()] == [True, True, False, False, False]
