"""Business KPIs. Quality and matching figures read the validated layer (it keeps the
flags and the invalid rows); portfolio figures read the curated layer.

Every KPI is a grouped aggregate with map-side partial aggregation, so hot agents or
fleet customers cost one partial row per task. Percentages have two places, rounded
half-up; a zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater import session, tables
from tidewater.functions.checks import failed
from tidewater.functions.repair import map_aliases
from tidewater.functions.text import title_words, trimmed
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.sequence import running_within_groups
from tidewater.plans import validated as VAL
from tidewater.plans.curated import CuratedBuild, valid_only
from tidewater.sources.ndjson import load_claim_records


def percent(part: Column, whole: Column, precision: int = 5) -> Column:
    """100 * part / whole, half-up to 2 places; NULL when whole is 0 or NULL."""
    ratio = F.try_divide(part.cast("decimal(20,0)") * F.lit(100), whole.cast("decimal(20,0)"))
    return F.round(ratio, 2).cast(f"decimal({precision},2)")


def agent_contact_quality_table(validated_policies: DataFrame) -> DataFrame:
    """Per agent: customers and those with a bad email, phone, postal code or any."""
    per_customer = validated_policies.groupBy("agent_id", "customer_id").agg(
        F.bool_or(failed(F.col("is_valid_email"))).alias("bad_email"),
        F.bool_or(failed(F.col("is_valid_phone"))).alias("bad_phone"),
        F.bool_or(failed(F.col("is_valid_zip"))).alias("bad_zip"),
    ).withColumn("bad_any", F.col("bad_email") | F.col("bad_phone") | F.col("bad_zip"))
    out = per_customer.groupBy("agent_id").agg(
        F.count("customer_id").alias("customers"),
        F.count_if("bad_email").alias("bad_email_customers"),
        F.count_if("bad_phone").alias("bad_phone_customers"),
        F.count_if("bad_zip").alias("bad_zip_customers"),
        F.count_if("bad_any").alias("bad_any_customers"),
    )
    return out.withColumn("pct_bad_any", percent(F.col("bad_any_customers"), F.col("customers")))


def policy_validation_by_state_table(validated_policies: DataFrame) -> DataFrame:
    bad_dates = failed(F.col("is_valid_dates"))
    bad_premium = failed(F.col("is_valid_premium"))
    out = validated_policies.groupBy("state").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_if(bad_dates).alias("bad_dates"),
        F.count_if(bad_premium).alias("bad_premium"),
        F.count_if(bad_dates | bad_premium).alias("bad_either"),
    )
    return out.withColumn("pct_invalid", percent(F.col("bad_either"), F.col("policies")))


def policy_claim_matching_table(validated_claims: DataFrame, validated_policies: DataFrame) -> DataFrame:
    """One portfolio row; the match is recomputed, not read from the stored flag."""
    keys = validated_policies.select(F.col("policy_number").alias("__pk")).distinct()
    j = validated_claims.select("policy_number").join(keys, F.col("policy_number") == F.col("__pk"), "left")
    out = j.agg(F.count(F.lit(1)).alias("claims"), F.count("__pk").alias("matched"))
    return out.select("claims", "matched", (F.col("claims") - F.col("matched")).alias("unmatched"),
                      percent(F.col("matched"), F.col("claims")).alias("match_pct"))


def city_premium_benchmark_table(policies: DataFrame, addresses: DataFrame) -> DataFrame:
    """Average premium per (state, city) against the state and overall averages.
    Means weight each policy once; state and overall figures come from group sums."""
    j = policies.select("customer_id", "annual_premium").join(
        addresses.select("customer_id", "state", "city"), "customer_id", "inner")
    g = j.groupBy("state", "city").agg(F.count(F.lit(1)).alias("policies"),
                                       F.sum("annual_premium").alias("__sum"),
                                       F.count("annual_premium").alias("__n"))
    st = g.groupBy("state").agg(F.sum("__sum").alias("__ssum"), F.sum("__n").alias("__sn"))
    # The overall mean is one value: a scalar subquery, evaluated once and inlined.
    overall = g.agg(F.try_divide(F.sum("__sum").cast("double"), F.sum("__n").cast("double"))).scalar()
    out = g.join(st, g["state"].eqNullSafe(st["state"]), "left").drop(st["state"])

    def mean(s, n):
        return F.try_divide(F.col(s).cast("double"), F.col(n).cast("double"))

    return out.select(
        "state", "city", "policies",
        mean("__sum", "__n").alias("avg_premium"),
        mean("__ssum", "__sn").alias("state_avg_premium"),
        overall.alias("overall_avg_premium"),
    ).withColumns({
        "gap_to_state": F.col("avg_premium") - F.col("state_avg_premium"),
        "gap_to_overall": F.col("avg_premium") - F.col("overall_avg_premium"),
    })


def top_cities_claim_severity_table(validated_claims: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the cities ranked 1..k by total paid (ties share a rank). Curated
    claims are the valid validated claims, whose state and city are used as stored."""
    g = valid_only(validated_claims).groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("total_paid").alias("total_paid"))
    w = Window.partitionBy("state").orderBy(F.col("total_paid").desc_nulls_last())
    ranked = g.withColumns({
        "avg_paid": F.try_divide(F.col("total_paid").cast("double"), F.col("claims").cast("double")),
        "rank_in_state": F.rank().over(w).cast("int"),
    })
    return ranked.filter(F.col("rank_in_state") <= k).select(
        "state", "city", "claims", F.col("total_paid").cast("decimal(24,2)").alias("total_paid"),
        "avg_paid", "rank_in_state")


def cross_sell_penetration_table(policies: DataFrame) -> DataFrame:
    g = policies.groupBy("customer_id").agg(F.count(F.lit(1)).alias("policies"),
                                            F.sort_array(F.collect_set("policy_type")).alias("type_list"))
    return g.select(
        "customer_id", "policies", F.size("type_list").cast("int").alias("policy_types"), "type_list",
        (F.size("type_list") >= 2).alias("is_multi_type"),
        (F.array_contains("type_list", "AUTO") & F.array_contains("type_list", "HOME")).alias("has_auto_and_home"),
    )


def onboarding_attachment_table(policies: DataFrame, claims: DataFrame) -> DataFrame:
    """Per policy: its position in the customer's timeline, cohort, and the first claim
    notice on or after its start.

    Both answers are running aggregates over the customer's timeline, computed with
    ``running_within_groups`` so a customer with a huge book is split across tasks and
    no policy-claim pairs are formed.
    """
    p = policies.select("customer_id", "policy_number", "effective_date")
    seq = running_within_groups(
        p.withColumn("__one", F.lit(1)), ["customer_id"],
        [F.col("effective_date").asc_nulls_first(), F.col("policy_number").asc_nulls_first()],
        {"seq_no": ("count", F.col("__one"))}).drop("__one")

    # One timeline per customer: claims (kind 1) and policies (kind 0), latest first.
    # The running minimum of claim dates down to a policy is its first claim on or after.
    ev_claims = claims.filter(F.col("customer_id").isNotNull() & F.col("fnol_datetime").isNotNull()).select(
        "customer_id", F.to_date("fnol_datetime").alias("__date"), F.lit(1).alias("__kind"),
        F.lit(None).cast("string").alias("policy_number"))
    ev_pols = p.select("customer_id", F.col("effective_date").alias("__date"), F.lit(0).alias("__kind"),
                       "policy_number")
    events = ev_claims.unionByName(ev_pols).withColumn(
        "__claim_date", F.when(F.col("__kind") == 1, F.col("__date")))
    scanned = running_within_groups(
        events, ["customer_id"],
        [F.col("__date").desc_nulls_last(), F.col("__kind").desc(), F.col("policy_number").desc_nulls_last()],
        {"first_fnol_date": ("min", F.col("__claim_date"))})
    firsts = scanned.filter(F.col("__kind") == 0).select(
        "policy_number", F.when(F.col("__date").isNotNull(), F.col("first_fnol_date")).alias("first_fnol_date"))
    out = seq.join(firsts, "policy_number", "left")
    return out.select(
        "customer_id", "policy_number", "effective_date", F.col("seq_no").cast("int").alias("seq_no"),
        F.when(F.col("seq_no") == 1, F.lit("NEW")).otherwise(F.lit("EXISTING")).alias("cohort"),
        "first_fnol_date",
        F.datediff("first_fnol_date", "effective_date").cast("int").alias("days_to_first_claim"),
    )


def policy_only_claim_only_table(validated_policies: DataFrame, validated_claims: DataFrame) -> DataFrame:
    pol = validated_policies.select("policy_number")
    cl = validated_claims.select("claim_id", "policy_number")
    claimed = cl.select("policy_number").filter(F.col("policy_number").isNotNull())
    policy_only = pol.join(claimed, "policy_number", "left_anti").select(
        F.lit("POLICY_ONLY").alias("side"), F.col("policy_number").alias("record_id"))
    claim_only = cl.join(pol, "policy_number", "left_anti").select(
        F.lit("CLAIM_ONLY").alias("side"), F.col("claim_id").alias("record_id"))
    return policy_only.unionByName(claim_only)


def claim_speed_by_cohort_table(attachment: DataFrame) -> DataFrame:
    """Claim rate and mean days to the first claim, for new customers and existing ones."""
    g = attachment.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("policies"), F.count("days_to_first_claim").alias("policies_with_claim"),
        F.avg("days_to_first_claim").alias("mean_days_to_first_claim"))
    return g.select("cohort", "policies", "policies_with_claim",
                    percent(F.col("policies_with_claim"), F.col("policies")).alias("claim_rate_pct"), "mean_days_to_first_claim")


SEGMENT_LEVELS = {0: "REGION_TYPE", 1: "REGION", 2: "TYPE", 3: "TOTAL"}


def loss_ratio_by_segment_table(policies: DataFrame, agents: DataFrame, claims: DataFrame) -> DataFrame:
    """Premium, claims and loss ratio per region and policy type, with subtotals.

    Claims are added up per policy before they meet the policies, so each premium counts
    once, and a policy with very many claims is one row by then. All four levels come from
    one pass.
    """
    region = agents.select("agent_id", F.when(F.col("agency_region") != "", F.upper("agency_region")).alias("agency_region"))
    losses = claims.groupBy("policy_number").agg(F.count(F.lit(1)).alias("claims"), F.sum("total_incurred").alias("incurred"),
                                                 F.sum("total_paid").alias("paid"))
    book = (policies.select("policy_number", "agent_id", "policy_type", "annual_premium")
            .join(region, "agent_id", "left").join(losses, "policy_number", "left"))
    levels = [["agency_region", "policy_type"], ["agency_region"], ["policy_type"], []]

    def total(c: str, precision: int) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(f"decimal({precision},2)")

    g = book.groupingSets(levels, "agency_region", "policy_type").agg(
        F.grouping_id().alias("__level"), F.count(F.lit(1)).alias("policies"), total("annual_premium", 22).alias("total_premium"),
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"), total("incurred", 24).alias("total_incurred"), total("paid", 24).alias("total_paid"))
    name = F.element_at(F.create_map(*(F.lit(x) for pair in SEGMENT_LEVELS.items() for x in pair)), F.col("__level").cast("int"))
    ratio = F.try_divide(F.col("total_paid").cast("double"), F.col("total_premium").cast("double"))
    return g.select(name.alias("level"), "agency_region", "policy_type", "policies", "total_premium", "claims", "total_incurred",
                    "total_paid", ratio.alias("loss_ratio"))


HOME_FIELDS = {"home_state": "$.address.state", "home_city": "$.address.city"}


def severity_by_home_address(records: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the cities ranked 1..k by total paid, located by each claim's ``address``."""
    named = VAL.claim_fields(records, more=HOME_FIELDS).filter(F.col("claim_id").isNotNull())
    latest, _ = VAL.split_unlinked(latest_per_key(named, ["claim_id"], VAL.CLAIM_ORDER))
    state, city = F.upper(map_aliases("home_state")), title_words(trimmed("home_city"))
    placed = latest.select("claim_id", F.when(state != "", state).alias("state"), F.when(city != "", city).alias("city"))
    judged = VAL.judge_claims(latest, latest.limit(0), session.run_timestamp()).drop("state", "city")
    return top_cities_claim_severity_table(judged.join(placed, "claim_id"), k)


# ---- jobs over a data folder -------------------------------------------------------------

def agent_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_contact_quality_table(CuratedBuild(spark, data_dir).validated_policies)


def policy_validation_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_validation_by_state_table(CuratedBuild(spark, data_dir).validated_policies)


def policy_claim_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return policy_claim_matching_table(b.validated_claims, b.validated_policies)


def city_premium_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return city_premium_benchmark_table(b.policies(), b.addresses())


def top_cities_claim_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_cities_claim_severity_table(CuratedBuild(spark, data_dir).validated_claims)


def cross_sell_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_sell_penetration_table(CuratedBuild(spark, data_dir).policies())


def onboarding_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return onboarding_attachment_table(b.policies(), b.claims())


def policy_only_claim_only(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return policy_only_claim_only_table(b.validated_policies, b.validated_claims)


def claim_speed_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_speed_by_cohort_table(onboarding_attachment(spark, data_dir))


def loss_ratio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    b = CuratedBuild(spark, data_dir)
    return loss_ratio_by_segment_table(b.policies(), b.agents(), b.claims())


def top_cities_claim_severity_by_address_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_by_home_address(load_claim_records(tables.claim_lines(spark, data_dir)))


# Reference SQL (DuckDB) over a ``validated_policies`` view.
AGENT_CONTACT_QUALITY_SQL = r"""
WITH c AS (
  SELECT agent_id, customer_id, bool_or(NOT is_valid_email) AS e, bool_or(NOT is_valid_phone) AS p,
         bool_or(NOT is_valid_zip) AS z
  FROM validated_policies GROUP BY agent_id, customer_id)
SELECT agent_id, CAST(count(*) AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE e) AS BIGINT) AS bad_email_customers,
  CAST(count(*) FILTER (WHERE p) AS BIGINT) AS bad_phone_customers,
  CAST(count(*) FILTER (WHERE z) AS BIGINT) AS bad_zip_customers,
  CAST(count(*) FILTER (WHERE e OR p OR z) AS BIGINT) AS bad_any_customers,
  CAST(round(CAST(count(*) FILTER (WHERE e OR p OR z) AS DECIMAL(20,0)) * 100 / count(*), 2) AS DECIMAL(5,2))
    AS pct_bad_any
FROM c GROUP BY agent_id
"""

POLICY_VALIDATION_BY_STATE_SQL = r"""
SELECT state, CAST(count(*) AS BIGINT) AS policies,
  CAST(count(*) FILTER (WHERE NOT coalesce(is_valid_dates, false)) AS BIGINT) AS bad_dates,
  CAST(count(*) FILTER (WHERE NOT coalesce(is_valid_premium, false)) AS BIGINT) AS bad_premium,
  CAST(count(*) FILTER (WHERE NOT coalesce(is_valid_dates, false) OR NOT coalesce(is_valid_premium, false))
       AS BIGINT) AS bad_either,
  CAST(round(CAST(count(*) FILTER (WHERE NOT coalesce(is_valid_dates, false)
                                   OR NOT coalesce(is_valid_premium, false)) AS DECIMAL(20,0)) * 100 / count(*), 2)
       AS DECIMAL(5,2)) AS pct_invalid
FROM validated_policies GROUP BY state
"""

# Over a ``validated_policies`` view: curated policies, then the portfolio KPIs. The
# monthly premium is computed in integer cents (premiums are positive) because DuckDB
# divides decimals in floating point.
CURATED_POLICIES_SQL = r"""
SELECT policy_number, customer_id, agent_id, policy_type, effective_date, expiration_date, annual_premium,
  policy_status, renewal_flag, payment_frequency,
  CAST(datediff('day', effective_date, expiration_date) AS BIGINT) AS policy_term_days,
  CAST(CAST((CAST(annual_premium * 100 AS BIGINT) + 6) // 12 AS DECIMAL(18,2)) * CAST(0.01 AS DECIMAL(3,2))
       AS DECIMAL(12,2)) AS premium_per_month,
  policy_status = 'ACTIVE' AS is_active, _source_file
FROM validated_policies WHERE is_valid_record
"""

CROSS_SELL_PENETRATION_SQL = r"""
SELECT customer_id, CAST(count(*) AS BIGINT) AS policies,
  CAST(len(list_sort(list_distinct(list(policy_type)))) AS INTEGER) AS policy_types,
  list_sort(list_distinct(list(policy_type))) AS type_list,
  len(list_distinct(list(policy_type))) >= 2 AS is_multi_type,
  list_contains(list(policy_type), 'AUTO') AND list_contains(list(policy_type), 'HOME') AS has_auto_and_home
FROM curated_policies GROUP BY customer_id
"""

CITY_PREMIUM_BENCHMARK_SQL = r"""
WITH addr AS (
  SELECT customer_id, city, state FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
                                 ORDER BY effective_date DESC NULLS LAST, policy_number DESC NULLS LAST) AS rn
    FROM validated_policies WHERE is_valid_record AND address IS NOT NULL) WHERE rn = 1),
j AS (SELECT p.annual_premium, a.state, a.city FROM curated_policies p JOIN addr a USING (customer_id)),
g AS (SELECT state, city, count(*) AS n, sum(annual_premium) AS s FROM j GROUP BY state, city),
st AS (SELECT state, sum(annual_premium) / count(*) AS sa FROM j GROUP BY state),
tot AS (SELECT sum(annual_premium) / count(*) AS oa FROM j)
SELECT g.state, g.city, CAST(g.n AS BIGINT) AS policies, CAST(g.s AS DOUBLE) / g.n AS avg_premium,
  CAST(st.sa AS DOUBLE) AS state_avg_premium, CAST(tot.oa AS DOUBLE) AS overall_avg_premium,
  CAST(g.s AS DOUBLE) / g.n - CAST(st.sa AS DOUBLE) AS gap_to_state,
  CAST(g.s AS DOUBLE) / g.n - CAST(tot.oa AS DOUBLE) AS gap_to_overall
FROM g LEFT JOIN st ON g.state IS NOT DISTINCT FROM st.state, tot
"""

# Over ``validated_policies`` and ``validated_claims`` views.
POLICY_CLAIM_MATCHING_SQL = r"""
WITH m AS (SELECT count(*) AS claims,
                  count(*) FILTER (WHERE policy_number IN (SELECT policy_number FROM validated_policies)) AS matched
           FROM validated_claims)
SELECT CAST(claims AS BIGINT) AS claims, CAST(matched AS BIGINT) AS matched, CAST(claims - matched AS BIGINT)
  AS unmatched,
  CASE WHEN claims = 0 THEN NULL
       ELSE CAST(CAST((matched * 20000 + claims) // (2 * claims) AS DECIMAL(20,0)) * CAST(0.01 AS DECIMAL(3,2))
                 AS DECIMAL(5,2)) END AS match_pct
FROM m
"""

POLICY_ONLY_CLAIM_ONLY_SQL = r"""
SELECT 'POLICY_ONLY' AS side, policy_number AS record_id FROM validated_policies
WHERE policy_number NOT IN (SELECT policy_number FROM validated_claims WHERE policy_number IS NOT NULL)
UNION ALL
SELECT 'CLAIM_ONLY', claim_id FROM validated_claims
WHERE policy_number NOT IN (SELECT policy_number FROM validated_policies)
"""

TOP_CITIES_CLAIM_SEVERITY_SQL = r"""
WITH g AS (SELECT state, city, count(*) AS claims, sum(total_paid) AS total_paid
           FROM validated_claims WHERE is_valid_record GROUP BY state, city),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY total_paid DESC) AS INTEGER) AS rank_in_state FROM g)
SELECT state, city, CAST(claims AS BIGINT) AS claims, CAST(total_paid AS DECIMAL(24,2)) AS total_paid,
  CAST(total_paid AS DOUBLE) / claims AS avg_paid, rank_in_state
FROM r WHERE rank_in_state <= 3
"""

# Reference SQL (DuckDB) for the segments over views of the curated tables.
LOSS_RATIO_BY_SEGMENT_SQL = r"""
WITH losses AS (SELECT policy_number, count(*) AS claims, sum(total_incurred) AS incurred, sum(total_paid) AS paid
                FROM curated_claims GROUP BY policy_number),
book AS (SELECT upper(nullif(a.agency_region, '')) AS agency_region, p.policy_type, p.annual_premium, l.*
         FROM curated_policies p LEFT JOIN curated_agents a USING (agent_id) LEFT JOIN losses l ON l.policy_number = p.policy_number)
SELECT CASE grouping_id(agency_region, policy_type) WHEN 0 THEN 'REGION_TYPE' WHEN 1 THEN 'REGION' WHEN 2 THEN 'TYPE' ELSE 'TOTAL' END AS level,
  agency_region, policy_type, count(*) AS policies, coalesce(sum(annual_premium), 0) AS total_premium, CAST(coalesce(sum(claims), 0) AS BIGINT) AS claims,
  coalesce(sum(incurred), 0) AS total_incurred, coalesce(sum(paid), 0) AS total_paid,
  CAST(coalesce(sum(paid), 0) AS DOUBLE) / nullif(CAST(sum(annual_premium) AS DOUBLE), 0) AS loss_ratio
FROM book GROUP BY GROUPING SETS ((agency_region, policy_type), (agency_region), (policy_type), ())
HAVING count(*) > 0
"""

# Reference SQL (DuckDB) for the cohorts over an ``onboarding`` view of the customer timelines.
CLAIM_SPEED_BY_COHORT_SQL = r"""
SELECT cohort, count(*) AS policies, count(days_to_first_claim) AS policies_with_claim,
  round(CAST(100 * count(days_to_first_claim) AS DECIMAL(20,6)) / count(*), 2) AS claim_rate_pct, avg(days_to_first_claim) AS mean_days_to_first_claim
FROM onboarding GROUP BY cohort
"""

# Reference SQL (DuckDB) for the cities over ``validated_claims`` and ``silver_claims`` views,
# whose rows meet by their lineage.
TOP_CITIES_BY_HOME_ADDRESS_SQL = r"""
WITH home AS (SELECT DISTINCT _source_file, _loaded_at, _row_number, _element_index, nullif(upper(state), '') AS state,
                """ + VAL._title_sql("nullif(city, '')") + r""" AS city FROM silver_claims),
g AS (SELECT h.state, h.city, count(*) AS claims, sum(v.total_paid) AS total_paid
      FROM validated_claims v JOIN home h USING (_source_file, _loaded_at, _row_number, _element_index)
      WHERE v.is_valid_record GROUP BY h.state, h.city)
SELECT *, total_paid::DOUBLE / claims AS avg_paid, CAST(rank() OVER (PARTITION BY state ORDER BY total_paid DESC) AS INTEGER) AS rank_in_state
FROM g QUALIFY rank_in_state <= 3
"""
