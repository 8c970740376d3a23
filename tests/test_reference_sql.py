"""Queries compared with reference SQL run by DuckDB over the same Parquet files."""

import pytest

from tests.helpers import assert_same, duck
from tidewater.plans import kpi, validated


def with_validated(sql: str) -> str:
    return (f"WITH validated_policies AS ({validated.VALIDATED_POLICIES_SQL}), "
            f"curated_policies AS ({kpi.CURATED_POLICIES_SQL}) SELECT * FROM ({sql})")


def test_validated_policies_match_reference_sql(spark, sf001):
    df = validated.validate_policies(spark, sf001).drop("_validated_at")
    assert_same(df, duck(sf001), validated.VALIDATED_POLICIES_SQL)


def test_validated_policies_match_on_odd_rows(spark, odd):
    df = validated.validate_policies(spark, odd).drop("_validated_at")
    assert_same(df, duck(odd), validated.VALIDATED_POLICIES_SQL)


@pytest.mark.parametrize("job,sql", [
    (kpi.agent_contact_quality, kpi.AGENT_CONTACT_QUALITY_SQL),
    (kpi.policy_validation_by_state, kpi.POLICY_VALIDATION_BY_STATE_SQL),
    (kpi.cross_sell_penetration, kpi.CROSS_SELL_PENETRATION_SQL),
    (kpi.city_premium_benchmark, kpi.CITY_PREMIUM_BENCHMARK_SQL),
], ids=["agent_contact_quality", "policy_validation_by_state", "cross_sell_penetration", "city_premium_benchmark"])
def test_kpis_match_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), with_validated(sql))


def test_policy_change_feed_matches_reference_sql(spark, sf001):
    assert_same(validated.policy_change_feed(spark, sf001), duck(sf001), validated.POLICY_CHANGE_FEED_SQL)
