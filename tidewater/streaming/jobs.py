"""Standing jobs: raw -> silver appends, silver -> gold upserts, claim file ingestion
exactly once, and the incremental validated/curated refresh.

Every job is a ``readStream`` over a folder of Parquet files with a checkpoint per
consumer and a ``foreachBatch`` sink from ``store``. ``trigger`` defaults to
``availableNow`` (drain what has landed, then stop); pass a processing-time interval
such as ``"5 minutes"`` for a standing job. The target tables are the only state, so
no watermark or state store is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater import session, tables
from tidewater.operators.dedup import latest_per_key
from tidewater.plans import curated as CUR
from tidewater.plans import gold, silver
from tidewater.plans import validated as VAL
from tidewater.sources.ndjson import flatten_claims, split_claim_lines
from tidewater.streaming.store import AppendOnlyTable, KeyedTable, PartTable, select_ddl, stream_glob


@dataclass
class StreamRun:
    """Folders of one standing job: checkpoint and outputs. ``buckets`` cuts each upserted
    table; about a gigabyte a bucket suits them."""
    root: str
    buckets: int = 16

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def out(self, name: str) -> str:
        return f"{self.root}/{name}"


def read_appends(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Append stream over a Parquet file or folder: every row once per consumer,
    existing rows included."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(stream_glob(path))


def _run(stream: DataFrame, handler, checkpoint: str, trigger: str | None) -> None:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=trigger) if trigger else w.trigger(availableNow=True)
    q = w.start()
    if trigger is None:
        q.awaitTermination()


# ---- raw -> silver -----------------------------------------------------------------------

def clean_policies_stream(spark: SparkSession, source: str, run: StreamRun, trigger: str | None = None,
                          max_files: int | None = None) -> AppendOnlyTable:
    """Append cleaned policies for every micro-batch that has rows."""
    target = AppendOnlyTable(spark, run.out("silver_policies"))
    schema = spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        target.write_batch(silver.clean_policies(batch, session.run_timestamp()), batch_id)

    _run(read_appends(spark, source, schema, max_files), handle, run.checkpoint + "/clean_policies", trigger)
    return target


def clean_claims_stream(spark: SparkSession, source: str, run: StreamRun, trigger: str | None = None,
                        max_files: int | None = None) -> PartTable:
    """Load, flatten and clean each micro-batch of claim lines; unloadable lines are
    kept in a quarantine table with their lineage.

    Repeats are judged within a load, whose files may arrive over several micro-batches.
    The silver table therefore has one part per load: when more rows of a load arrive, its
    flags are judged anew over all of its rows and the part is replaced."""
    schema = spark.read.parquet(source).schema
    records, _ = split_claim_lines(spark.createDataFrame([], schema), keep_line=True)
    sample = silver.clean_claim_fields(flatten_claims(records)).withColumn("is_duplicate", F.lit(True))
    target = PartTable(spark, run.out("silver_claims"), select_ddl(sample.select(*silver.SILVER_CLAIM_ORDER)), "load", keep=None)
    quarantine = AppendOnlyTable(spark, run.out("quarantine_claim_lines"))
    load = F.date_format("_loaded_at", "yyyyMMddHHmmssSSSSSS")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty() or target.is_applied(batch_id):
            return
        records, bad = split_claim_lines(batch, keep_line=True)
        quarantine.write_batch(bad, batch_id)
        loads = [f"L{r[0]}" for r in batch.select(load).distinct().collect()]
        fresh = silver.clean_claim_fields(flatten_claims(records), session.run_timestamp())
        whole = fresh.unionByName(target.read(loads).drop("is_duplicate"))
        rows = silver.flag_duplicates_in_load(whole).select(*silver.SILVER_CLAIM_ORDER)
        target.replace_parts(rows.withColumn("load", F.concat(F.lit("L"), load)), loads, batch_id)

    _run(read_appends(spark, source, schema, max_files), handle, run.checkpoint + "/clean_claims", trigger)
    return target


def ingest_claim_files_stream(spark: SparkSession, source: str, run: StreamRun, trigger: str | None = None,
                              max_files: int | None = None) -> AppendOnlyTable:
    """Flatten each landed claim file exactly once, on its first offer. A ledger of
    consumed paths (one folder per batch) makes later offers of a path add nothing."""
    target = AppendOnlyTable(spark, run.out("raw_claims"))
    ledger = AppendOnlyTable(spark, run.out("consumed_files"))
    quarantine = AppendOnlyTable(spark, run.out("quarantine_claim_lines"))
    schema = spark.read.parquet(source).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        seen = ledger.read_before(batch_id)
        offers = batch.select("_source_file", "_loaded_at")
        if seen is not None:  # rows of a path's first offer may arrive over several batches
            known = seen.select("_source_file", "_loaded_at")
            offers = offers.join(known, "_source_file", "left_anti").unionByName(known)
        first = offers.groupBy(F.col("_source_file").alias("__path")).agg(F.min("_loaded_at").alias("__first"))
        lines = batch.join(first, (F.col("_source_file") == F.col("__path")) & (F.col("_loaded_at") == F.col("__first")), "left_semi")
        records, bad = split_claim_lines(lines, keep_line=True)
        target.write_batch(flatten_claims(records), batch_id)
        quarantine.write_batch(bad, batch_id)
        ledger.write_batch(lines.select("_source_file", "_loaded_at").distinct(), batch_id)

    _run(read_appends(spark, source, schema, max_files), handle, run.checkpoint + "/ingest_claims", trigger)
    return target


# ---- silver -> gold ----------------------------------------------------------------------

def _newer_row(new: Column, old: Column) -> Column:
    """Files arriving out of order can't roll a key back."""
    return new > old


def _newer_load(new: Column, old: Column) -> Column:
    """A load has one row per claim; when the load is judged anew, it may be another one."""
    return (new["_loaded_at"] > old["_loaded_at"]) | ((new["_loaded_at"] == old["_loaded_at"]) & (new != old))


def _gold_merge(entity: gold.Entity, table: KeyedTable, batch_rows: DataFrame, batch_id: int, now: str) -> None:
    """Merge a batch into a gold table. The table keeps each row's ordering lineage
    (``_order``), by which a batch row replaces a stored one only when it is newer."""
    ts = session.ts_literal(now)
    latest = gold.latest_entity_rows(entity, batch_rows, keep_order=True)
    table.merge(latest, batch_id, on_insert={"created_at": ts, "updated_at": F.lit(None).cast("timestamp_ntz")},
                on_update={"updated_at": ts}, keep_on_update=["created_at"], newer_by="_order",
                newer=_newer_load if entity is gold.CLAIMS else _newer_row)


def gold_table(spark: SparkSession, run: StreamRun, entity: gold.Entity, sample: DataFrame) -> KeyedTable:
    """Bucketed gold table: the gold columns plus the ``_order`` lineage struct."""
    empty = gold.latest_entity_rows(entity, sample.limit(0), keep_order=True)
    cols = gold.build_entity(entity, sample.limit(0), "2000-01-01 00:00:00").columns
    shaped = empty.withColumns({"created_at": F.lit(None).cast("timestamp_ntz"),
                                "updated_at": F.lit(None).cast("timestamp_ntz")}).select(*cols, "_order")
    return KeyedTable(spark, run.out(entity.name), select_ddl(shaped), entity.key, run.buckets, public=cols)


def _silver_stream(spark: SparkSession, silver_root: str, schema: StructType, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(silver_root)


def refresh_gold_stream(spark: SparkSession, silver_root: str, schema: StructType, run: StreamRun,
                        trigger: str | None = None, max_files: int | None = None) -> dict[str, KeyedTable]:
    """Each silver-policy micro-batch upserts gold customers, then addresses and
    agents, then policies. Only the batch is merged; untouched keys keep updated_at."""
    sample = spark.createDataFrame([], schema)
    targets = {e.name: gold_table(spark, run, e, sample) for e in gold.POLICY_ENTITIES}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows = batch.select(*schema.fieldNames())
        rows.persist()
        try:
            now = session.run_timestamp()
            for entity in gold.POLICY_ENTITIES:
                _gold_merge(entity, targets[entity.name], rows, batch_id, now)
        finally:
            rows.unpersist()

    _run(_silver_stream(spark, silver_root, schema, max_files), handle, run.checkpoint + "/refresh_gold", trigger)
    return targets


def upsert_gold_claims_stream(spark: SparkSession, silver_root: str, schema: StructType, run: StreamRun,
                              trigger: str | None = None, max_files: int | None = None) -> KeyedTable:
    """Each silver-claim micro-batch drops flagged repeats and blank keys, keeps the
    latest row per claim and upserts it into gold claims. Of a load that was judged more
    than once, the last judgement counts (``v``, the version that a silver file belongs to)."""
    target = gold_table(spark, run, gold.CLAIMS, spark.createDataFrame([], schema))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        last = batch.groupBy("_loaded_at").agg(F.max("v").alias("v"))
        rows = batch.join(last, ["_loaded_at", "v"], "left_semi").select(*schema.fieldNames())
        _gold_merge(gold.CLAIMS, target, rows, batch_id, session.run_timestamp())

    _run(_silver_stream(spark, silver_root, StructType(schema.fields).add("v", "long"), max_files), handle, run.checkpoint + "/upsert_gold_claims",
         trigger)
    return target


# ---- raw -> validated -> curated, load by load ------------------------------------------

def _validated_by_load(batch: DataFrame, now: str) -> DataFrame:
    """Per (policy, load): the load's latest row, standardised and judged; loads whose
    latest row has no customer id are rejected for that key."""
    per_load = latest_per_key(batch.filter(F.col("policy_number").isNotNull()),
                              ["policy_number", "_loaded_at"], ["_row_number", "_source_file"])
    return VAL.standardise_policies(per_load.filter(F.col("customer_id").isNotNull()), now)


def _newest_with_first_lineage(versions: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The newest version of each key, with load time and line of its first one."""
    firsts = versions.groupBy(key).agg(F.min(F.struct("_loaded_at", "_row_number")).alias("__f"))
    return latest_per_key(versions, [key], order).join(firsts, key).withColumns(
        {"_loaded_at": F.col("__f._loaded_at"), "_row_number": F.col("__f._row_number")}).drop("__f")


def refresh_curated_stream(spark: SparkSession, source: str, run: StreamRun, trigger: str | None = None,
                           max_files: int | None = None) -> dict[str, KeyedTable]:
    """Validated first, then customers, addresses and agents, then policies.

    A micro-batch may hold several loads; they are applied in load order without a
    loop: the validated row of a key is its newest load's version (first load time and
    line kept), the curated policy is the newest load version that was valid (a newer
    invalid version leaves the older curated row in place), and a curated customer,
    address or agent comes from the newest load holding a valid row for it.
    """
    schema = spark.read.parquet(source).schema
    empty_raw = spark.createDataFrame([], schema)
    v_ddl = select_ddl(VAL.validate_policies_table(empty_raw, "2000-01-01 00:00:00"))
    validated = KeyedTable(spark, run.out("validated_policies"), v_ddl, "policy_number", run.buckets)
    v_empty = spark.createDataFrame([], v_ddl)
    builders = {
        "curated_customers": CUR.curate_customers_table,
        "curated_addresses": CUR.curate_addresses_table,
        "curated_agents": CUR.curate_agents_table,
        "curated_policies": CUR.curate_policies_table,
    }
    keys = {"curated_customers": "customer_id", "curated_addresses": "customer_id",
            "curated_agents": "agent_id", "curated_policies": "policy_number"}
    targets = {n: KeyedTable(spark, run.out(n), select_ddl(b(v_empty, "2000-01-01 00:00:00")), keys[n], run.buckets)
               for n, b in builders.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = session.run_timestamp()
        versions = _validated_by_load(batch, now)
        versions.persist()
        try:
            newest = _newest_with_first_lineage(versions, "policy_number", ["_loaded_at"])
            validated.merge(newest, batch_id, keep_on_update=["_loaded_at", "_row_number"])
            valid_latest = latest_per_key(CUR.valid_only(versions), ["policy_number"], ["_loaded_at"])
            # Applied load by load, an entity ends up with its pick from the newest load
            # holding a valid row for it: order by load time first, then the usual order.
            by_load = CUR.valid_only(versions).withColumn("_validated_at", F.col("_loaded_at"))
            ts = session.ts_literal(now)
            for name, build in builders.items():
                fresh = build(valid_latest if name == "curated_policies" else by_load, now)
                targets[name].merge(fresh, batch_id, on_update={"_updated_at": ts}, keep_on_update=["_created_at"])
        finally:
            versions.unpersist()

    _run(read_appends(spark, source, schema, max_files), handle, run.checkpoint + "/refresh_curated", trigger)
    return {"validated_policies": validated, **targets}


def refresh_curated_claims_stream(spark: SparkSession, source: str, validated_policies: KeyedTable, run: StreamRun,
                                  trigger: str | None = None, max_files: int | None = None) -> dict[str, KeyedTable]:
    """Claim lines -> validated claims -> curated claims, by load like the policies.

    Each load's latest record of a claim is one version of it. A version without a policy
    number goes to ``rejected_claims`` and leaves the stored claim alone. The validated
    claim is the newest version, the curated one the newest that was valid. Run the
    policies of a load first: claims are matched with ``validated_policies`` as it is.
    """
    schema = spark.read.parquet(source).schema
    place = ["_loaded_at", "_row_number", "_source_file", "_element_index"]
    quarantine = AppendOnlyTable(spark, run.out("quarantine_claim_lines"))
    rejected = AppendOnlyTable(spark, run.out("rejected_claims"))

    def versions_of(lines: DataFrame, now: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        records, bad = split_claim_lines(lines)
        named = VAL.claim_fields(records).filter(F.col("claim_id").isNotNull())
        kept, unlinked = VAL.split_unlinked(latest_per_key(named, ["claim_id", "_loaded_at"], place[1:]))
        judged = VAL.judge_claims(kept, validated_policies.current(), now).withColumn("_order", F.struct(*place))
        return judged, unlinked, bad

    def curated_of(versions: DataFrame, now: str) -> DataFrame:
        newest = latest_per_key(CUR.valid_only(versions), ["claim_id"], ["_order"])
        return CUR.curate_claims_table(newest, now).join(newest.select("claim_id", "_order"), "claim_id")

    sample = versions_of(spark.createDataFrame([], schema), "2000-01-01 00:00:00")[0]
    validated = KeyedTable(spark, run.out("validated_claims"), select_ddl(sample), "claim_id", run.buckets,
                           public=VAL.VALIDATED_CLAIM_COLUMNS)
    curated = KeyedTable(spark, run.out("curated_claims"), select_ddl(curated_of(sample, "2000-01-01 00:00:00")),
                         "claim_id", run.buckets, public=CUR.CURATED_CLAIM_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = session.run_timestamp()
        versions, unlinked, bad = versions_of(batch, now)
        quarantine.write_batch(bad, batch_id)
        rejected.write_batch(unlinked, batch_id)
        versions.persist()
        try:
            validated.merge(_newest_with_first_lineage(versions, "claim_id", ["_order"]), batch_id,
                            keep_on_update=["_loaded_at", "_row_number"], newer=_newer_row, newer_by="_order")
            curated.merge(curated_of(versions, now), batch_id, on_update={"_updated_at": session.ts_literal(now)},
                          keep_on_update=["_created_at"], newer=_newer_row, newer_by="_order")
        finally:
            versions.unpersist()

    _run(read_appends(spark, source, schema, max_files), handle, run.checkpoint + "/refresh_claims", trigger)
    return {"validated_claims": validated, "curated_claims": curated}


# ---- jobs over a data folder -------------------------------------------------------------

def _new_run(spark: SparkSession, label: str) -> StreamRun:
    return StreamRun(session.new_run_dir(spark, label))


def stream_clean_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the raw policy table through the standing cleaning job; the silver table."""
    source = tables.table_path(data_dir, "policy_rows")
    return clean_policies_stream(spark, source, _new_run(spark, "stream-clean-policies")).read()


def stream_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    source = tables.table_path(data_dir, "claim_lines")
    return clean_claims_stream(spark, source, _new_run(spark, "stream-clean-claims")).read()


def stream_ingest_claim_files(spark: SparkSession, data_dir: str) -> DataFrame:
    source = tables.table_path(data_dir, "claim_lines")
    return ingest_claim_files_stream(spark, source, _new_run(spark, "stream-ingest-claims")).read()


def stream_refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw policies -> silver (standing job) -> gold (standing job); gold policies."""
    run = _new_run(spark, "stream-refresh-gold")
    source = tables.table_path(data_dir, "policy_rows")
    silver_t = clean_policies_stream(spark, source, run)
    schema = silver_t.read().schema
    return refresh_gold_stream(spark, silver_t.root, schema, run)["gold_policies"].current()


def stream_upsert_gold_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _new_run(spark, "stream-gold-claims")
    source = tables.table_path(data_dir, "claim_lines")
    silver_t = clean_claims_stream(spark, source, run)
    schema = silver_t.read().schema
    return upsert_gold_claims_stream(spark, silver_t.root, schema, run).current()


def refresh_curated_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _new_run(spark, "refresh-curated")
    source = tables.table_path(data_dir, "policy_rows")
    return refresh_curated_stream(spark, source, run)["curated_policies"].current()


def entity_rows(tables_by_name: dict[str, DataFrame]) -> DataFrame:
    """Curated customers, addresses and agents as one table of entities."""
    parts = [tables_by_name[f"curated_{plural}"].withColumnRenamed(key, "entity_id").withColumn("entity", F.lit(name))
             for name, plural, key in (("customer", "customers", "customer_id"), ("address", "addresses", "customer_id"),
                                       ("agent", "agents", "agent_id"))]
    customers, addresses, agents = parts
    whole = customers.unionByName(addresses, allowMissingColumns=True).unionByName(agents, allowMissingColumns=True)
    return whole.select("entity", "entity_id", "first_name", "last_name", "ssn", "marital_status", "email", "phone",
                        "street_address", "city", "state", "zip", "agency_name", "agency_region", "_source_file")


def refresh_curated_entities_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, addresses and agents after refreshing them load by load."""
    run = _new_run(spark, "refresh-entities")
    targets = refresh_curated_stream(spark, tables.table_path(data_dir, "policy_rows"), run)
    return entity_rows({name: t.current() for name, t in targets.items()})


def refresh_curated_claims_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated claims after refreshing policies, then claims, load by load."""
    run = _new_run(spark, "refresh-claims")
    policies = refresh_curated_stream(spark, tables.table_path(data_dir, "policy_rows"), run)["validated_policies"]
    return refresh_curated_claims_stream(spark, tables.table_path(data_dir, "claim_lines"), policies, run)["curated_claims"].current()


# ---- landed files -> raw, each file once -------------------------------------------------

def load_new_policy_files_stream(spark: SparkSession, landing: str, run: StreamRun, trigger: str | None = None,
                                 max_files: int | None = None) -> AppendOnlyTable:
    """Load each landed policy CSV file at most once and leave it in place: the file
    source's checkpoint remembers which paths were loaded, so a later run over the
    same folder adds only new files. Rows keep their file lineage and load time."""
    from tidewater.sources.files import LENIENT_NULL_TOKENS, string_schema
    from tidewater.functions.text import null_tokens
    from tidewater.tables import POLICY_COLUMNS

    target = AppendOnlyTable(spark, run.out("raw_policies"))
    r = (spark.readStream.schema(string_schema(POLICY_COLUMNS))
         .options(header="true", multiLine="true", escape='"', mode="PERMISSIVE", encoding="UTF-8"))
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    stream = r.csv(landing).select("*", F.col("_metadata.file_path").alias("_source_file"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        now = session.ts_literal(session.run_timestamp())
        numbered = batch.withColumn("__id", F.monotonically_increasing_id())
        first = numbered.groupBy("_source_file").agg(F.min("__id").alias("__first"))
        rows = numbered.join(first, "_source_file").withColumn(
            "_row_number", (F.col("__id") - F.col("__first") + 1).cast("bigint"))
        target.write_batch(rows.select(*[null_tokens(c, LENIENT_NULL_TOKENS).alias(c) for c in POLICY_COLUMNS],
                                       "_source_file", "_row_number", now.alias("_loaded_at")), batch_id)

    _run(stream, handle, run.checkpoint + "/load_policy_files", trigger)
    return target
