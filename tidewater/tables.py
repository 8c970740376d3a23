"""Access to the landed tables of a data folder and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POLICY_COLUMNS = [
    "policy_number", "customer_id", "first_name", "last_name", "ssn", "email", "phone",
    "address", "city", "state", "zip", "policy_type", "effective_date", "expiration_date",
    "annual_premium", "payment_frequency", "renewal_flag", "policy_status", "marital_status",
    "agent_id", "agency_name", "agency_region",
]

CLAIM_FIELDS = [
    "claim_id", "policy_number", "customer_id", "state", "city", "zip", "claim_type",
    "incident_date", "fnol_datetime", "status", "report_channel", "total_incurred", "total_paid",
]

LINEAGE = ["_source_file", "_row_number", "_loaded_at"]

RAW_POLICY_DDL = ", ".join(f"{c} string" for c in POLICY_COLUMNS) + (
    ", _source_file string, _row_number bigint, _loaded_at timestamp_ntz"
)
CLAIM_LINE_DDL = "line string, _source_file string, _row_number bigint, _loaded_at timestamp_ntz"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, splits: int | None = None) -> DataFrame:
    """Shuffle rows into ``splits`` parts if the scan yields fewer (None: as many as there are cores; 0: never).

    Parsing and cleaning are per-row CPU work; a raw table landed as one large row
    group would otherwise run in one task. A table of many files or row groups already
    scans in parallel and is returned unchanged, with no shuffle added.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism if splits is None else splits
    return df.repartition(wanted) if wanted and df.rdd.getNumPartitions() < wanted else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def policy_rows(spark: SparkSession, data_dir: str, splits: int | None = None) -> DataFrame:
    return spread(read_table(spark, data_dir, "policy_rows"), splits)


def claim_lines(spark: SparkSession, data_dir: str, splits: int | None = None) -> DataFrame:
    return spread(read_table(spark, data_dir, "claim_lines"), splits)


def user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_access")


def region_access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_access")
