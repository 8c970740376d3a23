"""Gold layer ("repair" profile): five entity tables normalised from silver.

Each entity keeps the latest silver row per key (greatest ``_loaded_at``, then
``_row_number``, then ``_source_file``). A full build is one partial aggregate and one
shuffle per entity; the incremental path merges only a batch (see ``streaming``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session
from tidewater.operators.conform import missing, overflows, split_conforming
from tidewater.operators.dedup import latest_per_key, require_keys
from tidewater.plans import silver
from tidewater.sources.sinks import build_table

POLICY_ORDER = ["_loaded_at", "_row_number", "_source_file"]
CLAIM_ORDER = ["_loaded_at", "_row_number", "_source_file", "_element_index"]


@dataclass(frozen=True)
class Entity:
    """A gold table: its key, the silver columns it keeps (renamed as needed)."""
    name: str
    key: str
    columns: tuple[tuple[str, str], ...]   # (gold name, silver name)
    required: tuple[str, ...]
    order: tuple[str, ...] = tuple(POLICY_ORDER)

    @property
    def gold_columns(self) -> list[str]:
        return [self.key] + [g for g, _ in self.columns]


CUSTOMERS = Entity("gold_customers", "customer_id",
                   (("first_name", "first_name"), ("last_name", "last_name"), ("ssn", "ssn"),
                    ("marital_status", "marital_status"), ("email", "email"), ("phone", "phone")),
                   ("customer_id",))
ADDRESSES = Entity("gold_addresses", "customer_id",
                   (("street_address", "address"), ("city", "city"), ("state", "state"), ("zip", "zip")),
                   ("customer_id",))
AGENTS = Entity("gold_agents", "agent_id",
                (("agency_name", "agency_name"), ("agency_region", "agency_region")),
                ("agent_id",))
POLICIES = Entity("gold_policies", "policy_number",
                  (("customer_id", "customer_id"), ("agent_id", "agent_id"), ("policy_type", "policy_type"),
                   ("effective_date", "effective_date"), ("expiration_date", "expiration_date"),
                   ("annual_premium", "annual_premium"), ("policy_status", "policy_status"),
                   ("renewal_flag", "renewal_flag"), ("payment_frequency", "payment_frequency")),
                  ("policy_number", "customer_id", "agent_id"))
CLAIMS = Entity("gold_claims", "claim_id",
                (("policy_number", "policy_number"), ("customer_id", "customer_id"), ("claim_type", "claim_type"),
                 ("incident_date", "incident_date"), ("fnol_datetime", "fnol_datetime"), ("status", "status"),
                 ("report_channel", "report_channel"), ("total_incurred", "total_incurred"),
                 ("total_paid", "total_paid")),
                ("claim_id",), tuple(CLAIM_ORDER))

POLICY_ENTITIES = [CUSTOMERS, ADDRESSES, AGENTS, POLICIES]
MONEY = "decimal(12,2)"


def _project(entity: Entity, latest: DataFrame, keep_order: bool = False) -> DataFrame:
    cols = [F.col(entity.key)] + [F.col(s).alias(g) for g, s in entity.columns]
    if keep_order:
        cols.append(F.col("_order"))
    out = latest.select(*cols)
    if entity in (POLICIES, CLAIMS):
        money = [g for g, _ in entity.columns if g in ("annual_premium", "total_incurred", "total_paid")]
        out = out.withColumns({m: F.col(m).try_cast(MONEY) for m in money})
    return out


def policy_conformance(silver_policies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(conforming, rejects)`` for gold policies: non-blank keys and a premium that
    fits decimal(12,2) after rounding."""
    return split_conforming(silver_policies, [
        ("MISSING_POLICY_NUMBER", missing("policy_number")),
        ("MISSING_CUSTOMER_ID", missing("customer_id")),
        ("MISSING_AGENT_ID", missing("agent_id")),
        ("PREMIUM_OVERFLOW", overflows("annual_premium", MONEY)),
    ])


def entity_input(entity: Entity, silver_rows: DataFrame) -> DataFrame:
    """Silver rows eligible for ``entity``, before ranking."""
    if entity is POLICIES:
        good, _ = policy_conformance(silver_rows)
        return good
    if entity is CLAIMS:
        return require_keys(silver_rows.filter(~F.col("is_duplicate")), ["claim_id"])
    return require_keys(silver_rows, list(entity.required))


def latest_entity_rows(entity: Entity, silver_rows: DataFrame, keep_order: bool = False) -> DataFrame:
    """One gold row per key (without audit columns) from silver rows; ``keep_order``
    also keeps the ordering lineage of the chosen row as an ``_order`` struct."""
    needed = list(dict.fromkeys([entity.key] + [s for _, s in entity.columns] + list(entity.order)))
    rows = entity_input(entity, silver_rows).select(*needed)
    latest = latest_per_key(rows, [entity.key], list(entity.order))
    out = _project(entity, latest.withColumn("_order", F.struct(*entity.order)), keep_order)
    return out


def build_entity(entity: Entity, silver_rows: DataFrame, now: str | None = None) -> DataFrame:
    """Full build of one gold table: created_at the build time, updated_at NULL."""
    now = now or session.run_timestamp()
    return latest_entity_rows(entity, silver_rows).withColumns({
        "created_at": session.ts_literal(now),
        "updated_at": F.lit(None).cast("timestamp_ntz"),
    })


def gold_customers(silver_policies: DataFrame, now: str | None = None) -> DataFrame:
    return build_entity(CUSTOMERS, silver_policies, now)


def gold_addresses(silver_policies: DataFrame, now: str | None = None) -> DataFrame:
    return build_entity(ADDRESSES, silver_policies, now)


def gold_agents(silver_policies: DataFrame, now: str | None = None) -> DataFrame:
    return build_entity(AGENTS, silver_policies, now)


def gold_policies(silver_policies: DataFrame, now: str | None = None) -> DataFrame:
    return build_entity(POLICIES, silver_policies, now)


def gold_claims(silver_claims: DataFrame, now: str | None = None) -> DataFrame:
    return build_entity(CLAIMS, silver_claims, now)


def conformance_rejects(silver_policies: DataFrame) -> DataFrame:
    _, bad = policy_conformance(silver_policies)
    return bad.select("policy_number", "customer_id", "agent_id", "annual_premium", "reason",
                      "_source_file", "_row_number", "_loaded_at")


# ---- jobs over a data folder -------------------------------------------------------------

def build_gold_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table("gold_customers", gold_customers(silver.build_silver_policies(spark, data_dir)))


def build_gold_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table("gold_addresses", gold_addresses(silver.build_silver_policies(spark, data_dir)))


def build_gold_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table("gold_agents", gold_agents(silver.build_silver_policies(spark, data_dir)))


def build_gold_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = silver.build_silver_policies(spark, data_dir)
    return build_table("gold_policies", gold_policies(rows), rejected_policies=conformance_rejects(rows))


def build_gold_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table("gold_claims", gold_claims(silver.build_silver_claims(spark, data_dir)))


def policy_conformance_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return conformance_rejects(silver.build_silver_policies(spark, data_dir))


def write_full_build(spark: SparkSession, silver_policies: DataFrame, silver_claims: DataFrame, out_root: str,
                     executed_by: str, executed_role: str, now: str | None = None) -> str:
    """Write the five gold tables under ``out_root`` and append one audit entry per
    table to ``out_root/audit_log``. Returns the audit path. Pass stored silver tables, as
    the silver jobs return them: each is read more than once."""
    from concurrent.futures import ThreadPoolExecutor, as_completed

    from tidewater.operators.audit import append_entry, write_and_count

    now = now or session.run_timestamp()
    audit_path = f"{out_root}/audit_log"
    built = [(e, build_entity(e, silver_policies, now)) for e in POLICY_ENTITIES]
    built.append((CLAIMS, build_entity(CLAIMS, silver_claims, now)))
    # The five tables are independent: their writes run as concurrent Spark jobs, and
    # each audit entry is appended by this thread as its write finishes.
    with ThreadPoolExecutor(max_workers=len(built)) as pool:
        futures = {pool.submit(write_and_count, df, f"{out_root}/{entity.name}"): (step, entity)
                   for step, (entity, df) in enumerate(built, start=1)}
        for fut in as_completed(futures):
            step, entity = futures[fut]
            append_entry(spark, audit_path, step, "FULL_BUILD", entity.name, fut.result(),
                         executed_by, executed_role)
    return audit_path


def audit_log_entries(spark: SparkSession, data_dir: str, executed_by: str = "etl_user",
                      executed_role: str = "ADMIN_ROLE") -> DataFrame:
    """Run a full gold build into a fresh folder of the shared root and return its
    audit trail (one entry per table written)."""
    out_root = session.new_run_dir(spark, "gold-build")
    audit_path = write_full_build(spark, silver.build_silver_policies(spark, data_dir),
                                  silver.build_silver_claims(spark, data_dir), out_root, executed_by, executed_role)
    return spark.read.parquet(audit_path)


# Reference SQL (DuckDB) for the gold entities over a ``silver_policies`` view; audit
# columns are run times and are left out.
GOLD_POLICIES_SQL = r"""
SELECT policy_number, customer_id, agent_id, policy_type, effective_date, expiration_date,
       TRY_CAST(annual_premium AS DECIMAL(12,2)) AS annual_premium, policy_status, renewal_flag, payment_frequency
FROM (
  SELECT *, row_number() OVER (PARTITION BY policy_number
                               ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC) AS rn
  FROM silver_policies
  WHERE coalesce(policy_number, '') <> '' AND coalesce(customer_id, '') <> '' AND coalesce(agent_id, '') <> ''
    AND NOT (annual_premium IS NOT NULL AND TRY_CAST(annual_premium AS DECIMAL(12,2)) IS NULL)
) WHERE rn = 1
"""

GOLD_CUSTOMERS_SQL = r"""
SELECT customer_id, first_name, last_name, ssn, marital_status, email, phone
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC) AS rn
  FROM silver_policies WHERE coalesce(customer_id, '') <> ''
) WHERE rn = 1
"""

GOLD_AGENTS_SQL = r"""
SELECT agent_id, agency_name, agency_region
FROM (
  SELECT *, row_number() OVER (PARTITION BY agent_id
                               ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC) AS rn
  FROM silver_policies WHERE coalesce(agent_id, '') <> ''
) WHERE rn = 1
"""

GOLD_CLAIMS_SQL = r"""
SELECT claim_id, policy_number, customer_id, claim_type, incident_date, fnol_datetime, status, report_channel,
       TRY_CAST(total_incurred AS DECIMAL(12,2)) AS total_incurred, TRY_CAST(total_paid AS DECIMAL(12,2)) AS total_paid
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _loaded_at DESC, _row_number DESC, _source_file DESC,
                                                          _element_index DESC) AS rn
  FROM silver_claims WHERE NOT is_duplicate AND coalesce(claim_id, '') <> ''
) WHERE rn = 1
"""
