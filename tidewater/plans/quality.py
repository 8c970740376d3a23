"""Data-quality reports: raw profiling, re-profiling after cleaning, and referential
checks over the gold and curated tables.

Row predicates of one table are counted in a single scan; repeated-key counts and
anti joins add one shuffle each. Profiles of raw tables share one long shape:
``(check_name, kind, value, cnt)`` with kind ``count``, ``frequency`` or ``sample``.
Reports on cleaned tables have one row per column, whatever columns a table has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions.repair import parse_amount
from tidewater.functions.text import is_blank, matches, trimmed
from tidewater.operators import quality as Q
from tidewater.operators.joins import flag_exists, matched_rows, orphan_rows, unmatched_rows
from tidewater.plans import gold, silver
from tidewater.plans.curated import CuratedBuild
from tidewater.sources.sinks import build_table

ENTITY_TABLES = ("customers", "addresses", "agents", "policies", "claims")
# Columns that tell of the load and the run, not of the data.
RUN_COLUMNS = [*tables.LINEAGE, "_element_index", "cleaned_at"]
DASHED_SSN = "[0-9]{3}-[0-9]{2}-[0-9]{4}"


def _padded(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != trimmed(c))


def _not_matching(c: str, pattern: str) -> Column:
    return ~is_blank(c) & ~matches(trimmed(c), pattern)


def _date_yMd_raw(c: str) -> Column:
    s = F.replace(F.col(c), F.lit("/"), F.lit("-"))
    return F.when(matches(s, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), F.try_to_date(s, "yyyy-M-d"))


def raw_policy_row_checks() -> list[tuple[str, Column]]:
    return [
        ("TOTAL_ROWS", F.lit(True)),
        ("NULL_POLICY_NUMBER", is_blank("policy_number")),
        ("NULL_CUSTOMER_ID", is_blank("customer_id")),
        ("PHONE_MISSING", is_blank("phone")),
        ("ZIP_MISSING", is_blank("zip")),
        ("PREMIUM_MISSING", is_blank("annual_premium")),
        ("EMAIL_WHITESPACE", _padded("email")),
        ("CITY_WHITESPACE", _padded("city")),
        ("STATE_WHITESPACE", _padded("state")),
        ("SSN_BAD_FORMAT", _not_matching("ssn", DASHED_SSN)),
        ("ZIP_NON_NUMERIC", _not_matching("zip", "[0-9]+")),
        ("EMAIL_MISSING_OR_INVALID", is_blank("email") | ~F.coalesce(trimmed("email").rlike(r"@.*\."), F.lit(False))),
        ("EFFECTIVE_DATE_SLASH", F.col("effective_date").contains("/")),
        ("EXPIRATION_DATE_SLASH", F.col("expiration_date").contains("/")),
        ("EFFECTIVE_DATE_DASH", F.col("effective_date").contains("-")),
        ("EXPIRATION_DATE_DASH", F.col("expiration_date").contains("-")),
        ("PREMIUM_HAS_COMMA", F.col("annual_premium").contains(",")),
        ("PREMIUM_NEGATIVE", F.col("annual_premium").startswith("-")),
        ("EXPIRY_BEFORE_EFFECTIVE", _date_yMd_raw("expiration_date") < _date_yMd_raw("effective_date")),
    ]


def raw_policy_check_counts_table(raw: DataFrame) -> DataFrame:
    return Q.union_all([Q.count_checks(raw, raw_policy_row_checks()),
                        Q.count_repeated_keys(raw, "policy_number", "DUPLICATE_POLICY_NUMBER")])


def raw_claim_row_checks() -> list[tuple[str, Column]]:
    paid, incurred = parse_amount("total_paid"), parse_amount("total_incurred")
    return [
        ("TOTAL_ROWS", F.lit(True)),
        ("NULL_CLAIM_ID", is_blank("claim_id")),
        ("NULL_POLICY_NUMBER", is_blank("policy_number")),
        ("NULL_CUSTOMER_ID", is_blank("customer_id")),
        ("ZIP_MISSING", is_blank("zip")),
        ("INCURRED_MISSING", is_blank("total_incurred")),
        ("PAID_MISSING", is_blank("total_paid")),
        ("ZIP_NON_NUMERIC", _not_matching("zip", "[0-9]+")),
        ("INCIDENT_DATE_SLASH", F.col("incident_date").contains("/")),
        ("INCIDENT_DATE_DASH", F.col("incident_date").contains("-")),
        ("INCURRED_NEGATIVE", trimmed("total_incurred").startswith("-")),
        ("PAID_NEGATIVE", trimmed("total_paid").startswith("-")),
        ("PAID_EXCEEDS_INCURRED", paid > incurred),
    ]


def orphan_claim_rows(claims: DataFrame, policy_keys: DataFrame, key: str = "policy_number") -> DataFrame:
    """Claims naming a policy (not blank) that no policy row carries, compared exactly."""
    return orphan_rows(claims, policy_keys, key)


def raw_claim_check_counts_table(flat: DataFrame, raw_policies: DataFrame) -> DataFrame:
    orphans = orphan_claim_rows(flat, raw_policies).agg(F.count(F.lit(1)).cast("bigint").alias("cnt")).select(
        F.lit("ORPHAN_CLAIMS").alias("check_name"), "cnt")
    return Q.union_all([Q.count_checks(flat, raw_claim_row_checks()),
                        Q.count_repeated_keys(flat, "claim_id", "DUPLICATE_CLAIM_ID"), orphans])


POLICY_FREQUENCY_COLUMNS = [("RENEWAL_FLAG_VALUES", "renewal_flag"), ("POLICY_TYPE_VALUES", "policy_type"),
                            ("POLICY_STATUS_VALUES", "policy_status"), ("PAYMENT_FREQ_VALUES", "payment_frequency"),
                            ("MARITAL_STATUS_VALUES", "marital_status"), ("AGENCY_REGION_VALUES", "agency_region")]


def policy_value_frequencies_table(raw: DataFrame) -> DataFrame:
    exprs = [(n, F.col(c)) for n, c in POLICY_FREQUENCY_COLUMNS] + [("STATE_VALUES", trimmed("state"))]
    return Q.value_frequencies(raw, exprs)


def top_bad_postal_codes_table(raw: DataFrame, k: int = 20) -> DataFrame:
    return Q.top_bad_values(raw, "zip", _not_matching("zip", "[0-9]{6}"), k, "zip")


def top_bad_ssns_table(raw: DataFrame, k: int = 10) -> DataFrame:
    return Q.top_bad_values(raw, "ssn", _not_matching("ssn", DASHED_SSN), k, "ssn")


def sample_invalid_ssn_rows_table(silver_policies: DataFrame, n: int = 5) -> DataFrame:
    """A small peek (``n`` rows) at silver rows whose SSN is still invalid."""
    bad = Q.distinct_rows(silver_policies.filter(~F.col("is_ssn_valid")),
                          ["policy_number", "ssn", "_source_file", "_row_number", "_loaded_at"])
    return Q.sample_rows(bad, F.lit(True), n, ["_source_file", "_loaded_at", "_row_number"])


def _frequencies(df: DataFrame, exprs: list[tuple[str, Column]]) -> DataFrame:
    return Q.as_report(Q.value_frequencies(df, exprs), "frequency", F.col("value"))


def _samples(df: DataFrame, name: str, value: str, where: Column, k: int) -> DataFrame:
    t = Q.top_bad_values(df, value, where, k, "value").withColumn("check_name", F.lit(name))
    return Q.as_report(t, "sample", F.col("value"))


def profile_raw_policies_table(raw: DataFrame) -> DataFrame:
    """Every raw-policy check: counts, repeated keys, frequencies and bad-value samples."""
    return Q.union_all([
        Q.as_report(raw_policy_check_counts_table(raw), "count"),
        _frequencies(raw, [(n, F.col(c)) for n, c in POLICY_FREQUENCY_COLUMNS] + [("STATE_VALUES", trimmed("state"))]),
        _samples(raw, "BAD_ZIP_SAMPLES", "zip", _not_matching("zip", "[0-9]{6}"), 20),
        _samples(raw, "BAD_SSN_SAMPLES", "ssn", _not_matching("ssn", DASHED_SSN), 10),
    ])


def profile_raw_claims_table(flat: DataFrame, raw_policies: DataFrame) -> DataFrame:
    """Every raw-claim check, frequencies of coded fields, repeated claim ids and orphans."""
    dups = Q.duplicate_keys(flat.filter(F.col("claim_id").isNotNull()), "claim_id", "value").withColumn(
        "check_name", F.lit("DUPLICATE_CLAIM_ROWS"))
    return Q.union_all([
        Q.as_report(raw_claim_check_counts_table(flat, raw_policies), "count"),
        Q.as_report(dups, "sample", F.col("value")),
        _frequencies(flat, [("STATE_VALUES", F.col("state")), ("STATUS_VALUES", F.col("status")),
                            ("CLAIM_TYPE_VALUES", F.col("claim_type")), ("CHANNEL_VALUES", F.col("report_channel"))]),
        _samples(flat, "BAD_ZIP_SAMPLES", "zip", _not_matching("zip", "[0-9]{6}"), 20),
    ])


def cleaning_effect(before: DataFrame, after: DataFrame) -> DataFrame:
    """What cleaning did to each column: one row per column of the cleaned table.

    ``filled_before`` against ``filled_after`` shows values that could not be read,
    ``values_before`` against ``values_after`` (approximate) how many spellings were merged.
    True and false counts of the quality flags, which raw data lacks, and the range of typed
    columns show what is still wrong.
    """
    data = [c for c in after.columns if c not in RUN_COLUMNS]
    raw = Q.profile_columns(before.select(*[c for c in data if c in before.columns]))
    raw = raw.select("column_name", F.col("filled").alias("filled_before"), F.col("different").alias("values_before"))
    return Q.profile_columns(after.select(*data)).join(F.broadcast(raw), "column_name", "left").select(
        "column_name", "data_type", "row_count", "filled_before", F.col("filled").alias("filled_after"),
        "values_before", F.col("different").alias("values_after"), "true_rows", "false_rows", "lowest", "highest")


# ---- gold and curated references ---------------------------------------------------------

def _anti_count(child: DataFrame, parent: DataFrame, ck: str, pk: str, name: str,
                skip_null: bool = False) -> DataFrame:
    c = child.select(F.col(ck).alias("__k"))
    if skip_null:
        c = c.filter(F.col("__k").isNotNull())
    p = parent.select(F.col(pk).alias("__k")).distinct()
    n = c.join(p, "__k", "left_anti").agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
    return n.select(F.lit(name).alias("check_name"), "cnt")


def _semi_count(child: DataFrame, parent: DataFrame, ck: str, pk: str, name: str) -> DataFrame:
    p = parent.select(F.col(pk).alias("__k")).distinct()
    n = child.select(F.col(ck).alias("__k")).join(p, "__k", "left_semi").agg(
        F.count(F.lit(1)).cast("bigint").alias("cnt"))
    return n.select(F.lit(name).alias("check_name"), "cnt")


def verify_gold_tables(customers, addresses, agents, policies, claims) -> DataFrame:
    counts = Q.labelled_counts({"customers_rows": customers, "addresses_rows": addresses, "agents_rows": agents,
                                "policies_rows": policies, "claims_rows": claims}, "check_name", "cnt")
    return Q.union_all([
        counts,
        _anti_count(policies, customers, "customer_id", "customer_id", "orphan_policies_customer"),
        _anti_count(policies, agents, "agent_id", "agent_id", "orphan_policies_agent"),
        _anti_count(addresses, customers, "customer_id", "customer_id", "orphan_addresses"),
        _semi_count(claims, policies, "policy_number", "policy_number", "claims_with_policy"),
        _anti_count(claims, policies, "policy_number", "policy_number", "claims_orphan"),
    ])


def verify_curated_tables(customers, addresses, agents, policies, claims) -> DataFrame:
    counts = Q.labelled_counts({"customers_rows": customers, "addresses_rows": addresses, "agents_rows": agents,
                                "policies_rows": policies, "claims_rows": claims}, "check_name", "cnt")
    return Q.union_all([
        counts,
        _anti_count(policies, customers, "customer_id", "customer_id", "policies_without_customer"),
        _anti_count(policies, agents, "agent_id", "agent_id", "policies_without_agent", skip_null=True),
        _anti_count(addresses, customers, "customer_id", "customer_id", "addresses_without_customer"),
        _anti_count(claims, policies, "policy_number", "policy_number", "claims_without_policy"),
        _anti_count(claims, customers, "customer_id", "customer_id", "claims_without_customer", skip_null=True),
    ])


GOLD_CLAIM_VIEW = ["claim_id", "policy_number", "customer_id", "claim_type", "incident_date", "fnol_datetime",
                   "status", "report_channel", "total_incurred", "total_paid"]


class GoldBuild:
    """Silver and gold tables of one data folder, built lazily from the raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.silver_policies = silver.build_silver_policies(spark, data_dir)
        self.silver_claims = silver.build_silver_claims(spark, data_dir)

    def customers(self):
        return gold.gold_customers(self.silver_policies)

    def addresses(self):
        return gold.gold_addresses(self.silver_policies)

    def agents(self):
        return gold.gold_agents(self.silver_policies)

    def policies(self):
        return gold.gold_policies(self.silver_policies)

    def claims(self):
        return gold.gold_claims(self.silver_claims)


# ---- jobs over a data folder -------------------------------------------------------------

def raw_policy_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_policy_check_counts_table(tables.policy_rows(spark, data_dir))


def raw_claim_check_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_claim_check_counts_table(silver.flatten_raw_claims(spark, data_dir), tables.policy_rows(spark, data_dir))


def duplicate_policy_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(tables.policy_rows(spark, data_dir), "policy_number", "policy_number")


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_keys(silver.flatten_raw_claims(spark, data_dir), "claim_id", "claim_id")


def policy_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_value_frequencies_table(tables.policy_rows(spark, data_dir))


def top_bad_postal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bad_postal_codes_table(tables.policy_rows(spark, data_dir))


def top_bad_ssns(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bad_ssns_table(tables.policy_rows(spark, data_dir))


def sample_invalid_ssn_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_invalid_ssn_rows_table(silver.build_silver_policies(spark, data_dir))


def profile_raw_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_raw_policies_table(tables.policy_rows(spark, data_dir))


def profile_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_raw_claims_table(silver.flatten_raw_claims(spark, data_dir), tables.policy_rows(spark, data_dir))


def verify_silver_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of cleaning on every policy column."""
    return cleaning_effect(tables.policy_rows(spark, data_dir), silver.build_silver_policies(spark, data_dir))


def verify_silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of cleaning on every claim column, and whether the policies that claims name exist."""
    raw = silver.flatten_raw_claims(spark, data_dir)
    policies = silver.build_silver_policies(spark, data_dir)
    claims = build_table("silver_claims", silver.clean_claims(raw))
    return cleaning_effect(raw, flag_exists(claims, policies, "policy_number", "is_policy_known"))


def orphan_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = silver.build_silver_claims(spark, data_dir).filter(F.col("policy_number").isNotNull())
    pols = silver.build_silver_policies(spark, data_dir)
    return orphan_claim_rows(claims, pols).select("claim_id", "policy_number", "_source_file", "_row_number",
                                                  "_element_index", "_loaded_at")


def verify_gold_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = GoldBuild(spark, data_dir)
    return verify_gold_tables(*(build_table(f"gold_{n}", getattr(b, n)()) for n in ENTITY_TABLES))


def verify_curated_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    b.validated_policies = build_table("validated_policies", b.validated_policies)
    return verify_curated_tables(*(build_table(f"curated_{n}", getattr(b, n)()) for n in ENTITY_TABLES))


def claims_with_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    b = GoldBuild(spark, data_dir)
    return matched_rows(b.claims(), b.policies(), "policy_number").select(*GOLD_CLAIM_VIEW)


def unmatched_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    b = GoldBuild(spark, data_dir)
    return unmatched_rows(b.claims(), b.policies(), "policy_number").select(*GOLD_CLAIM_VIEW)


def claims_of_agent(claims: DataFrame, policies: DataFrame, agent_id: str) -> DataFrame:
    """Claims written on the policies of one agent."""
    book = policies.filter(F.col("agent_id") == F.lit(agent_id)).select("policy_number")
    return matched_rows(claims, book, "policy_number")


def agent_claims(spark: SparkSession, data_dir: str, agent_id: str = "AGT00042") -> DataFrame:
    b = GoldBuild(spark, data_dir)
    return claims_of_agent(b.claims(), b.policies(), agent_id).select(*GOLD_CLAIM_VIEW)


def distinct_agent_rows_table(silver_policies: DataFrame) -> DataFrame:
    """Distinct (agent, agency name, region) descriptions and how many each agent has."""
    d = Q.distinct_rows(silver_policies.filter(~(F.col("agent_id").isNull() | (F.col("agent_id") == ""))),
                        ["agent_id", "agency_name", "agency_region"])
    versions = d.groupBy("agent_id").agg(F.count(F.lit(1)).alias("versions"))
    return d.join(versions, "agent_id", "left")


def distinct_agent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_agent_rows_table(silver.build_silver_policies(spark, data_dir))
