"""Derived measures of the curated layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col

# Severity bands by incurred amount: (upper bound exclusive, label); above the last: CRITICAL.
SEVERITY_BANDS = [(5000, "LOW"), (20000, "MEDIUM"), (50000, "HIGH")]


def policy_term_days(eff: str | Column, exp: str | Column) -> Column:
    return F.datediff(col(exp), col(eff)).cast("bigint")


def premium_per_month(premium: str | Column) -> Column:
    return F.round(col(premium) / F.lit(12), 2).cast("decimal(12,2)")


def is_status(status: str | Column, value: str) -> Column:
    return col(status) == F.lit(value)


def claim_response_time_hrs(incident: str | Column, fnol: str | Column) -> Column:
    """Whole hours from midnight of the incident date to first notice of loss."""
    start = col(incident).cast("timestamp_ntz")
    return F.timestamp_diff("HOUR", start, col(fnol)).cast("decimal(10,2)")


def paid_to_incurred_ratio(paid: str | Column, incurred: str | Column) -> Column:
    ratio = F.try_divide(col(paid), col(incurred))
    return F.round(ratio, 4).try_cast("decimal(6,4)")


def severity_bucket(incurred: str | Column) -> Column:
    c = col(incurred)
    out = None
    for bound, label in SEVERITY_BANDS:
        cond = c < F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit("CRITICAL"))
