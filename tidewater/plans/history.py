"""How policies and claims changed over the loads: versions in time, and claims by age."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.dedup import latest_per_key
from tidewater.plans import gold, silver
from tidewater.tables import read_table

STATE_COLUMNS = [name for name, _ in gold.POLICIES.columns]


def policy_versions(silver_policies: DataFrame) -> DataFrame:
    """Every version of a policy with the span of time in which it was current.

    A load contributes one state per policy, its latest row; successive equal states are one
    version. After that first step a policy has at most one row per load, however often its
    rows were loaded, so the windows stay small.
    """
    rows, _ = gold.policy_conformance(silver_policies)
    needed = ["policy_number", *(s for _, s in gold.POLICIES.columns), "_loaded_at", "_row_number", "_source_file"]
    states = latest_per_key(rows.select(*needed), ["policy_number", "_loaded_at"], ["_row_number", "_source_file"])
    states = states.withColumn("annual_premium", F.col("annual_premium").try_cast(gold.MONEY))
    in_time = Window.partitionBy("policy_number").orderBy("valid_from")
    state = F.struct(*STATE_COLUMNS)
    changes = (states.select("policy_number", F.col("_loaded_at").alias("valid_from"), *STATE_COLUMNS)
               .withColumn("__before", F.lag(state).over(in_time))
               .filter(F.col("__before").isNull() | ~state.eqNullSafe(F.col("__before"))))
    spans = changes.withColumns({"version_no": F.row_number().over(in_time), "valid_to": F.lead("valid_from").over(in_time)})
    return spans.select("policy_number", "version_no", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *STATE_COLUMNS)


def claims_development(silver_claims: DataFrame, load_times: DataFrame) -> DataFrame:
    """Claims per month of incident as they stood at the end of every month with a load.

    A version of a claim counts from its month until the month of the next one: it is added in the
    first and subtracted in the second, and running sums give all months between. No month's
    state of all claims is ever built.
    """
    rows = gold.entity_input(gold.CLAIMS, silver_claims).withColumn("as_of_month", F.trunc("_loaded_at", "month"))
    versions = latest_per_key(rows.select("claim_id", "as_of_month", "incident_date", "total_incurred", "total_paid", *gold.CLAIM_ORDER),
                              ["claim_id", "as_of_month"], gold.CLAIM_ORDER)
    amounts = {m: F.coalesce(F.col(m).try_cast(gold.MONEY), F.lit(0)).cast("decimal(22,2)") for m in ("total_incurred", "total_paid")}
    until = F.lead("as_of_month").over(Window.partitionBy("claim_id").orderBy("as_of_month"))
    counted = versions.withColumns({**amounts, "incident_month": F.trunc("incident_date", "month"), "until": until, "claims": F.lit(1)})

    def step(month: str, sign: int) -> F.Column:
        return F.struct(F.col(month).alias("as_of_month"), *((F.col(c) * sign).alias(c) for c in ("claims", "total_incurred", "total_paid")))

    steps = counted.select("incident_month", F.explode(F.array(step("as_of_month", 1), step("until", -1))).alias("s")).select("incident_month", "s.*")
    monthly = steps.filter("as_of_month IS NOT NULL").groupBy("incident_month", "as_of_month").agg(*(F.sum(c).alias(c) for c in ("claims", "total_incurred", "total_paid")))
    in_time = Window.partitionBy("incident_month").orderBy("as_of_month")
    sums = monthly.withColumns({**{c: F.sum(c).over(in_time) for c in ("claims", "total_incurred", "total_paid")}, "until": F.lead("as_of_month").over(in_time)})
    months = load_times.select(F.trunc("_loaded_at", "month").alias("m")).agg(F.sort_array(F.collect_set("m"))).scalar()
    stands = F.filter("months", lambda m: (m >= F.col("as_of_month")) & (F.col("until").isNull() | (m < F.col("until"))))
    whole = sums.filter("claims > 0").withColumn("months", months).withColumn("as_of_month", F.explode(stands))
    age = (F.year("as_of_month") - F.year("incident_month")) * 12 + F.month("as_of_month") - F.month("incident_month")
    return whole.select("as_of_month", "incident_month", age.alias("development_months"), "claims",
                        F.col("total_incurred").cast("decimal(22,2)").alias("total_incurred"), F.col("total_paid").cast("decimal(22,2)").alias("total_paid"))


# ---- jobs over a data folder -------------------------------------------------------------

def policy_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_versions(silver.build_silver_policies(spark, data_dir))


def claims_development_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    return claims_development(silver.build_silver_claims(spark, data_dir), read_table(spark, data_dir, "claim_lines"))


# Reference SQL (DuckDB) for the version history over a ``silver_policies`` view.
POLICY_VERSIONS_SQL = f"""
WITH states AS (
  SELECT policy_number, _loaded_at AS valid_from, {', '.join(c for c in STATE_COLUMNS if c != 'annual_premium')},
    TRY_CAST(annual_premium AS DECIMAL(12,2)) AS annual_premium
  FROM (SELECT *, row_number() OVER (PARTITION BY policy_number, _loaded_at ORDER BY _row_number DESC, _source_file DESC) AS rn
        FROM silver_policies
        WHERE coalesce(policy_number, '') <> '' AND coalesce(customer_id, '') <> '' AND coalesce(agent_id, '') <> ''
          AND NOT (annual_premium IS NOT NULL AND TRY_CAST(annual_premium AS DECIMAL(12,2)) IS NULL)) WHERE rn = 1),
changes AS (
  SELECT *, row_number() OVER w = 1 OR {' OR '.join(f'{c} IS DISTINCT FROM lag({c}) OVER w' for c in STATE_COLUMNS)} AS is_new
  FROM states WINDOW w AS (PARTITION BY policy_number ORDER BY valid_from))
SELECT policy_number, CAST(row_number() OVER v AS INTEGER) AS version_no, valid_from, lead(valid_from) OVER v AS valid_to,
  lead(valid_from) OVER v IS NULL AS is_current, {', '.join(STATE_COLUMNS)}
FROM changes WHERE is_new WINDOW v AS (PARTITION BY policy_number ORDER BY valid_from)
"""

# Reference SQL (DuckDB) for the development over ``silver_claims`` and ``claim_lines`` views:
# the state of every month built in full.
CLAIMS_DEVELOPMENT_SQL = """
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', _loaded_at) AS DATE) AS as_of_month FROM claim_lines),
states AS (
  SELECT as_of_month, CAST(date_trunc('month', incident_date) AS DATE) AS incident_month,
    TRY_CAST(total_incurred AS DECIMAL(12,2)) AS incurred, TRY_CAST(total_paid AS DECIMAL(12,2)) AS paid,
    row_number() OVER (PARTITION BY as_of_month, claim_id
                       ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC, _element_index DESC) AS rn
  FROM months JOIN silver_claims ON _loaded_at < as_of_month + INTERVAL 1 MONTH
  WHERE NOT is_duplicate AND coalesce(claim_id, '') <> '')
SELECT as_of_month, incident_month, CAST(date_diff('month', incident_month, as_of_month) AS INTEGER) AS development_months,
  count(*) AS claims, coalesce(sum(incurred), 0) AS total_incurred, coalesce(sum(paid), 0) AS total_paid
FROM states WHERE rn = 1 GROUP BY as_of_month, incident_month
"""
