"""Audit trail of table writes: one appended entry per write with rows written and
the real outcome."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater import session

AUDIT_DDL = ("log_id bigint, operation string, target_table string, rows_affected bigint, status string, "
             "error_message string, executed_by string, executed_role string, executed_at timestamp_ntz")


def new_log_id(step: int) -> int:
    """Unique per entry: random run bits with the step number in the low bits."""
    return ((uuid.uuid4().int >> 73) << 8) | (step & 0xFF)


def write_and_count(df: DataFrame, path: str) -> tuple[int | None, str, str | None]:
    """Overwrite ``path`` with ``df``; ``(rows written, status, error)``. Rows are
    counted from the Parquet footers of the written files (no data scan)."""
    try:
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path).count(), "SUCCESS", None
    except Exception as exc:  # the failure itself is what the audit entry records
        return None, "FAILED", str(exc)


def append_entry(spark: SparkSession, audit_path: str, step: int, operation: str, target: str,
                 outcome: tuple[int | None, str, str | None], executed_by: str, executed_role: str) -> None:
    """Append one audit entry. Appends to the audit folder must not run concurrently."""
    rows, status, error = outcome
    entry = spark.createDataFrame(
        [(new_log_id(step), operation, target, rows, status, error, executed_by, executed_role)],
        "log_id bigint, operation string, target_table string, rows_affected bigint, status string, "
        "error_message string, executed_by string, executed_role string",
    ).withColumn("executed_at", session.ts_literal(session.run_timestamp()))
    entry.write.mode("append").parquet(audit_path)


def write_audited(df: DataFrame, path: str, target: str, operation: str, audit_path: str,
                  executed_by: str, executed_role: str, step: int) -> int | None:
    """Overwrite ``path`` with ``df`` and append one audit entry; rows written or None."""
    outcome = write_and_count(df, path)
    append_entry(df.sparkSession, audit_path, step, operation, target, outcome, executed_by, executed_role)
    return outcome[0]
