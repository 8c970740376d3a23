"""Validated layer ("validate" profile): standardise, type and judge the latest version
of every policy and claim. Invalid rows stay queryable; only valid ones advance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session, tables
from tidewater.functions import checks as V
from tidewater.functions.repair import parse_date_strict, parse_decimal, parse_timestamp, parse_yes_no
from tidewater.functions.text import title_words, trimmed
from tidewater.operators.dedup import latest_per_key
from tidewater.operators.joins import flag_exists
from tidewater.sources.ndjson import load_claim_records
from tidewater.sources.sinks import upsert_table
from tidewater.functions.jsontext import field_text

POLICY_ORDER = ["_loaded_at", "_row_number", "_source_file"]
CLAIM_ORDER = ["_loaded_at", "_row_number", "_source_file", "_element_index"]

POLICY_FLAGS = ["is_valid_email", "is_valid_phone", "is_valid_zip", "is_valid_ssn", "is_valid_dates",
                "is_valid_premium"]
# Error code of each policy rule, in reporting order.
POLICY_CODES = ["INVALID_EMAIL", "INVALID_PHONE", "INVALID_ZIP", "INVALID_SSN", "INVALID_DATES", "INVALID_PREMIUM"]

VALIDATED_POLICY_COLUMNS = [
    "policy_number", "customer_id", "first_name", "last_name", "ssn", "email", "phone", "address", "city",
    "state", "zip", "policy_type", "effective_date", "expiration_date", "annual_premium", "payment_frequency",
    "renewal_flag", "policy_status", "marital_status", "agent_id", "agency_name", "agency_region",
    *POLICY_FLAGS, "is_valid_record", "validation_errors", "_loaded_at", "_validated_at", "_source_file",
    "_row_number",
]

VALIDATED_CLAIM_COLUMNS = [
    "claim_id", "policy_number", "customer_id", "state", "city", "zip", "claim_type", "incident_date",
    "fnol_datetime", "status", "report_channel", "total_incurred", "total_paid", "is_valid_dates",
    "is_valid_amounts", "has_matching_policy", "is_valid_record", "validation_errors", "_loaded_at",
    "_validated_at", "_source_file", "_row_number", "_element_index",
]


def policy_rule_flags() -> dict[str, Column]:
    """The six policy rules over raw values."""
    return {
        "is_valid_email": V.validate_email("email"),
        "is_valid_phone": V.validate_phone("phone"),
        "is_valid_zip": V.validate_zip("zip"),
        "is_valid_ssn": V.validate_ssn("ssn"),
        "is_valid_dates": V.valid_policy_dates(parse_date_strict("effective_date"),
                                               parse_date_strict("expiration_date")),
        "is_valid_premium": V.valid_premium(parse_decimal("annual_premium", 12, 2)),
    }


def with_policy_flags(raw: DataFrame) -> DataFrame:
    """Adds the six flags, ``is_valid_record`` and ``validation_errors``."""
    flagged = raw.withColumns(policy_rule_flags())
    return flagged.withColumns({
        "is_valid_record": V.is_valid_record([F.col(f) for f in POLICY_FLAGS]),
        "validation_errors": V.validation_errors(list(zip(POLICY_CODES, [F.col(f) for f in POLICY_FLAGS]))),
    })


def policy_validation_flags(raw: DataFrame) -> DataFrame:
    """Every raw row judged against the validation rules."""
    return with_policy_flags(raw).select("policy_number", *POLICY_FLAGS, "is_valid_record", "validation_errors",
                                         "_source_file", "_row_number", "_loaded_at")


def standardise_policies(latest: DataFrame, now: str) -> DataFrame:
    t = trimmed
    cols = {
        "policy_number": F.col("policy_number"),
        "customer_id": F.col("customer_id"),
        "first_name": title_words(t("first_name")),
        "last_name": title_words(t("last_name")),
        "ssn": t("ssn"),
        "email": F.lower(t("email")),
        "phone": t("phone"),
        "address": t("address"),
        "city": title_words(t("city")),
        "state": F.upper(t("state")),
        "zip": t("zip"),
        "policy_type": F.upper(t("policy_type")),
        "effective_date": parse_date_strict("effective_date"),
        "expiration_date": parse_date_strict("expiration_date"),
        "annual_premium": parse_decimal("annual_premium", 12, 2),
        "payment_frequency": F.upper(t("payment_frequency")),
        "renewal_flag": parse_yes_no("renewal_flag"),
        "policy_status": F.upper(t("policy_status")),
        "marital_status": title_words(t("marital_status")),
        "agent_id": t("agent_id"),
        "agency_name": t("agency_name"),
        "agency_region": t("agency_region"),
        "_validated_at": session.ts_literal(now),
    }
    flagged = with_policy_flags(latest)
    return flagged.select(*[cols[c].alias(c) if c in cols else F.col(c) for c in VALIDATED_POLICY_COLUMNS])


def latest_raw_policies(raw: DataFrame) -> DataFrame:
    """Latest raw row per policy number (as given, untrimmed); NULL numbers dropped."""
    return latest_per_key(raw.filter(F.col("policy_number").isNotNull()), ["policy_number"], POLICY_ORDER)


def validate_policies_split(raw: DataFrame, now: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(validated, rejects)``: keys whose latest row has no customer id are rejected."""
    now = now or session.run_timestamp()
    latest = latest_raw_policies(raw)
    good = standardise_policies(latest.filter(F.col("customer_id").isNotNull()), now)
    rejects = latest.filter(F.col("customer_id").isNull()).withColumn("reason", F.lit("MISSING_CUSTOMER_ID"))
    return good, rejects


def validate_policies_table(raw: DataFrame, now: str | None = None) -> DataFrame:
    return validate_policies_split(raw, now)[0]


# ---- claims ------------------------------------------------------------------------------

CLAIM_TEXT_FIELDS = ["claim_id", "policy_number", "customer_id", "claim_type", "incident_date",
                     "fnol_datetime", "status", "report_channel", "total_incurred", "total_paid"]


def claim_fields(records: DataFrame, address_key: str = "structured_address", more: dict[str, str] | None = None) -> DataFrame:
    """Text fields of each raw record; the address from ``address_key``. ``more`` names
    further columns and the paths that they are read from."""
    v = F.col("raw_data")
    fields = [field_text(v, f"$.{f}").alias(f) for f in CLAIM_TEXT_FIELDS]
    fields += [field_text(v, f"$.{address_key}.{f}").alias(f) for f in ("state", "city", "zip")]
    fields += [field_text(v, path).alias(name) for name, path in (more or {}).items()]
    return records.select(*fields, "_source_file", "_row_number", "_element_index", "_loaded_at")


def judge_claims(latest: DataFrame, validated_policies: DataFrame, now: str) -> DataFrame:
    """Type and judge claim records that name a policy."""
    typed = latest.select(
        "claim_id", "policy_number", "customer_id",
        F.upper("state").alias("state"), title_words("city").alias("city"), "zip",
        F.upper("claim_type").alias("claim_type"),
        parse_date_strict("incident_date").alias("incident_date"),
        parse_timestamp("fnol_datetime", trim=False).alias("fnol_datetime"),
        F.upper("status").alias("status"), F.upper("report_channel").alias("report_channel"),
        parse_decimal("total_incurred", 14, 2).alias("total_incurred"),
        parse_decimal("total_paid", 14, 2).alias("total_paid"),
        "_loaded_at", "_source_file", "_row_number", "_element_index",
    )
    dates_ok = V.valid_claim_dates("incident_date", "fnol_datetime")
    amounts_ok = V.valid_claim_amounts("total_paid", "total_incurred")
    return flag_exists(typed, validated_policies, "policy_number", "has_matching_policy").withColumns({
        "is_valid_dates": dates_ok,
        "is_valid_amounts": amounts_ok,
        "is_valid_record": dates_ok & amounts_ok,
        "validation_errors": V.validation_errors([
            ("INVALID_DATES", dates_ok),
            ("PAID_EXCEEDS_INCURRED", F.col("total_paid") <= F.col("total_incurred")),
            ("NEGATIVE_INCURRED", F.col("total_incurred") >= 0),
            ("NEGATIVE_PAID", F.col("total_paid") >= 0),
        ]),
        "_validated_at": session.ts_literal(now),
    }).select(*VALIDATED_CLAIM_COLUMNS)


def split_unlinked(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, rejects)``: a claim without a policy number is rejected."""
    rejects = latest.filter(F.col("policy_number").isNull()).withColumn("reason", F.lit("MISSING_POLICY_NUMBER"))
    return latest.filter(F.col("policy_number").isNotNull()), rejects


def validate_claims_split(records: DataFrame, validated_policies: DataFrame,
                          now: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(validated, rejects)`` for claims: latest record per claim id; a NULL policy
    number rejects the key."""
    flat = claim_fields(records).filter(F.col("claim_id").isNotNull())
    kept, rejects = split_unlinked(latest_per_key(flat, ["claim_id"], CLAIM_ORDER))
    return judge_claims(kept, validated_policies, now or session.run_timestamp()), rejects


# ---- jobs over a data folder -------------------------------------------------------------

def policy_validation_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_validation_flags(tables.policy_rows(spark, data_dir))


def validate_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated policies: latest standardised version of every policy with its flags."""
    good, rejects = validate_policies_split(tables.policy_rows(spark, data_dir))
    return upsert_table("validated_policies", good, "policy_number", rejects)


def validate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated claims: latest typed version of every claim with its checks."""
    now = session.run_timestamp()
    policies = validate_policies_table(tables.policy_rows(spark, data_dir), now)
    records = load_claim_records(tables.claim_lines(spark, data_dir))
    good, rejects = validate_claims_split(records, policies, now)
    return upsert_table("validated_claims", good, "claim_id", rejects)


def policy_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of the validated policies between the master load and the current state."""
    from tidewater.operators.changes import table_changes

    now = session.run_timestamp()
    raw = tables.policy_rows(spark, data_dir)
    before = validate_policies_table(raw.filter(F.col("_source_file").contains("/master/")), now)
    after = validate_policies_table(raw, now)
    return table_changes(before, after, ["policy_number"],
                         ignore=["_validated_at", "_loaded_at", "_row_number", "_source_file"])


# Reference SQL (DuckDB) for the per-row policy validation rules.
POLICY_VALIDATION_FLAGS_SQL = r"""
WITH f AS (
  SELECT policy_number, _source_file, _row_number, _loaded_at,
    coalesce(email <> '' AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'), false)
      AS is_valid_email,
    coalesce(phone <> '' AND regexp_full_match(regexp_replace(phone, '[^0-9]', '', 'g'), '1?[0-9]{10}'), false)
      AS is_valid_phone,
    coalesce(zip <> '' AND regexp_full_match(trim(zip), '[0-9]{5}(-[0-9]{4})?'), false) AS is_valid_zip,
    coalesce(ssn <> '' AND regexp_full_match(trim(ssn), '[0-9]{3}-[0-9]{2}-[0-9]{4}'), false) AS is_valid_ssn,
    CASE WHEN regexp_full_match(expiration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(expiration_date, '%Y-%m-%d') AS DATE) END
      > CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS is_valid_dates,
    CASE WHEN regexp_full_match(annual_premium, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(annual_premium AS DECIMAL(12,2)) END > 0 AS is_valid_premium
  FROM policy_rows)
SELECT policy_number, is_valid_email, is_valid_phone, is_valid_zip, is_valid_ssn, is_valid_dates, is_valid_premium,
  is_valid_email AND is_valid_phone AND is_valid_zip AND is_valid_ssn AND is_valid_dates AND is_valid_premium
    AS is_valid_record,
  concat_ws('|', CASE WHEN NOT is_valid_email THEN 'INVALID_EMAIL' END,
                 CASE WHEN NOT is_valid_phone THEN 'INVALID_PHONE' END,
                 CASE WHEN NOT is_valid_zip THEN 'INVALID_ZIP' END,
                 CASE WHEN NOT is_valid_ssn THEN 'INVALID_SSN' END,
                 CASE WHEN NOT is_valid_dates THEN 'INVALID_DATES' END,
                 CASE WHEN NOT is_valid_premium THEN 'INVALID_PREMIUM' END) AS validation_errors,
  _source_file, _row_number, _loaded_at
FROM f
"""


def _title_sql(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower({expr}), ' '),"
            f" lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') END")


# Reference SQL (DuckDB) for the validated policies (``_validated_at`` is a run time).
VALIDATED_POLICIES_SQL = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_number
                                 ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC) AS rn
    FROM policy_rows WHERE policy_number IS NOT NULL) WHERE rn = 1 AND customer_id IS NOT NULL),
flags AS (""" + POLICY_VALIDATION_FLAGS_SQL.replace("FROM policy_rows)", "FROM latest)") + r""")
SELECT l.policy_number, l.customer_id,
  """ + _title_sql("trim(l.first_name)") + r""" AS first_name,
  """ + _title_sql("trim(l.last_name)") + r""" AS last_name,
  trim(l.ssn) AS ssn, lower(trim(l.email)) AS email, trim(l.phone) AS phone, trim(l.address) AS address,
  """ + _title_sql("trim(l.city)") + r""" AS city,
  upper(trim(l.state)) AS state, trim(l.zip) AS zip, upper(trim(l.policy_type)) AS policy_type,
  CASE WHEN regexp_full_match(l.effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(l.effective_date, '%Y-%m-%d') AS DATE) END AS effective_date,
  CASE WHEN regexp_full_match(l.expiration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(l.expiration_date, '%Y-%m-%d') AS DATE) END AS expiration_date,
  CASE WHEN regexp_full_match(l.annual_premium, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
       THEN TRY_CAST(l.annual_premium AS DECIMAL(12,2)) END AS annual_premium,
  upper(trim(l.payment_frequency)) AS payment_frequency,
  CASE WHEN upper(trim(l.renewal_flag)) IN ('Y', 'YES') THEN true
       WHEN upper(trim(l.renewal_flag)) IN ('N', 'NO') THEN false END AS renewal_flag,
  upper(trim(l.policy_status)) AS policy_status,
  """ + _title_sql("trim(l.marital_status)") + r""" AS marital_status,
  trim(l.agent_id) AS agent_id, trim(l.agency_name) AS agency_name, trim(l.agency_region) AS agency_region,
  f.is_valid_email, f.is_valid_phone, f.is_valid_zip, f.is_valid_ssn, f.is_valid_dates, f.is_valid_premium,
  f.is_valid_record, f.validation_errors, l._loaded_at, l._source_file, l._row_number
FROM latest l JOIN flags f USING (_source_file, _row_number, _loaded_at)
"""


# Reference SQL (DuckDB) for validated claims over a ``claim_fields`` view (fields read
# from the records, address from the older producer's key) and a ``validated_policies``
# view; ``_validated_at`` left out.
VALIDATED_CLAIMS_SQL = r"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _loaded_at DESC, _row_number DESC,
                                 _source_file DESC, _element_index DESC) AS rn
    FROM claim_fields WHERE claim_id IS NOT NULL) WHERE rn = 1 AND policy_number IS NOT NULL),
t AS (
  SELECT claim_id, policy_number, customer_id, upper(state) AS state,
    """ + _title_sql("city") + r""" AS city, zip, upper(claim_type) AS claim_type,
    CASE WHEN regexp_full_match(incident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(incident_date, '%Y-%m-%d') AS DATE) END AS incident_date,
    CASE WHEN regexp_full_match(fnol_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN TRY_CAST(replace(fnol_datetime, 'T', ' ') AS TIMESTAMP) END AS fnol_datetime,
    upper(status) AS status, upper(report_channel) AS report_channel,
    CASE WHEN regexp_full_match(total_incurred, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(total_incurred AS DECIMAL(14,2)) END AS total_incurred,
    CASE WHEN regexp_full_match(total_paid, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(total_paid AS DECIMAL(14,2)) END AS total_paid,
    _loaded_at, _source_file, _row_number, _element_index
  FROM latest)
SELECT t.*, incident_date <= CAST(fnol_datetime AS DATE) AS is_valid_dates,
  (total_paid <= total_incurred AND total_incurred >= 0 AND total_paid >= 0) AS is_valid_amounts,
  policy_number IN (SELECT policy_number FROM validated_policies) AS has_matching_policy,
  (incident_date <= CAST(fnol_datetime AS DATE))
    AND (total_paid <= total_incurred AND total_incurred >= 0 AND total_paid >= 0) AS is_valid_record,
  concat_ws('|', CASE WHEN NOT (incident_date <= CAST(fnol_datetime AS DATE)) THEN 'INVALID_DATES' END,
                 CASE WHEN NOT (total_paid <= total_incurred) THEN 'PAID_EXCEEDS_INCURRED' END,
                 CASE WHEN NOT (total_incurred >= 0) THEN 'NEGATIVE_INCURRED' END,
                 CASE WHEN NOT (total_paid >= 0) THEN 'NEGATIVE_PAID' END) AS validation_errors
FROM t
"""


def _change_feed_sql() -> str:
    cols = [c for c in VALIDATED_POLICY_COLUMNS
            if c not in ("policy_number", "_validated_at", "_loaded_at", "_row_number", "_source_file")]
    differs = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in cols)
    before = VALIDATED_POLICIES_SQL.replace("FROM policy_rows", "FROM master_rows")
    return f"""
WITH master_rows AS (SELECT * FROM policy_rows WHERE _source_file LIKE '%/master/%'),
after_v AS ({VALIDATED_POLICIES_SQL}), before_v AS ({before})
SELECT coalesce(a.policy_number, b.policy_number) AS policy_number,
  CASE WHEN b.policy_number IS NULL THEN 'INSERT' WHEN a.policy_number IS NULL THEN 'DELETE'
       ELSE 'UPDATE' END AS change_type
FROM after_v a FULL OUTER JOIN before_v b ON a.policy_number = b.policy_number
WHERE a.policy_number IS NULL OR b.policy_number IS NULL OR {differs}
"""


# Reference SQL (DuckDB) for the change feed between the master-load and current
# validated policies.
POLICY_CHANGE_FEED_SQL = _change_feed_sql()
