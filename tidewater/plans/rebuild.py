"""Full rebuild of the validated and curated layer, with an account of every row read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import session, tables
from tidewater.operators.dedup import latest_per_key
from tidewater.plans import curated as CUR
from tidewater.plans import validated as VAL
from tidewater.sources.ndjson import explode_records, with_records
from tidewater.sources.sinks import Layer

ACCOUNT_DDL = "target_table string, rows_read bigint, rows_written bigint, rows_excluded bigint, rows_superseded bigint"


def _account(name: str, source: DataFrame, excluded: Column, written: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Rows read, written, excluded for their own values, and superseded by another row of their key."""
    read = source.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(excluded).alias("rows_excluded"))
    counts = read.join(written.agg(F.count(F.lit(1)).alias("rows_written")))
    if rejected is not None:
        counts = counts.join(rejected.agg(F.count(F.lit(1)).alias("rejected"))).withColumn("rows_excluded", F.col("rows_excluded") + F.col("rejected"))
    return counts.select(F.lit(name).alias("target_table"), "rows_read", "rows_written", "rows_excluded",
                         (F.col("rows_read") - F.col("rows_written") - F.col("rows_excluded")).alias("rows_superseded"))


def rebuild_layer(policy_rows: DataFrame, claim_lines: DataFrame, root: str) -> Layer:
    """Rebuild all tables from the raw feeds and switch to them in one step.

    Besides the two validated and five curated tables, the layer keeps ``rejected_policies``
    and ``rejected_claims`` with lineage and reason, ``quarantined_lines`` and the ``account``.
    Validated tables come first, then customers, addresses and agents, then policies and claims.
    """
    spark, now = policy_rows.sparkSession, session.run_timestamp()
    layer = Layer(spark, root)
    good, bad = VAL.validate_policies_split(policy_rows, now)
    policies, policy_rejects = layer.write("validated_policies", good), layer.write("rejected_policies", bad)

    parsed = layer.write("parsed_claim_lines", with_records(claim_lines))
    layer.write("quarantined_lines", parsed.filter("__records IS NULL").drop("__records"))
    fields = layer.write("claim_records", VAL.claim_fields(explode_records(parsed)))
    latest = latest_per_key(fields.filter("claim_id IS NOT NULL"), ["claim_id"], VAL.CLAIM_ORDER)
    kept, unlinked = VAL.split_unlinked(latest)
    claims = layer.write("validated_claims", VAL.judge_claims(kept, policies, now))
    claim_rejects = layer.write("rejected_claims", unlinked)

    invalid = ~F.col("is_valid_record").eqNullSafe(True)
    account = [_account("validated_policies", policy_rows, F.col("policy_number").isNull(), policies, policy_rejects),
               _account("validated_claims", fields, F.col("claim_id").isNull(), claims, claim_rejects)]
    for name, build, source, excluded in (
            ("curated_customers", CUR.curate_customers_table, policies, invalid),
            ("curated_addresses", CUR.curate_addresses_table, policies, invalid | F.col("address").isNull()),
            ("curated_agents", CUR.curate_agents_table, policies, invalid | F.col("agent_id").isNull() | (F.col("agent_id") == "")),
            ("curated_policies", CUR.curate_policies_table, policies, invalid),
            ("curated_claims", CUR.curate_claims_table, claims, invalid)):
        account.append(_account(name, source, excluded, layer.write(name, build(source, now))))
    rows = [tuple(part.first()) for part in account]
    layer.write("account", spark.createDataFrame(rows, ACCOUNT_DDL))
    layer.publish()
    return layer


def rebuild_curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the layer from a data folder; its account, one row per table."""
    root = session.new_run_dir(spark, "curated-layer")
    return rebuild_layer(tables.policy_rows(spark, data_dir), tables.claim_lines(spark, data_dir), root).table("account")
