"""Spark session defaults and shared-folder helpers."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(master: str | None = None, app_name: str = "tidewater", conf: dict | None = None) -> SparkSession:
    """Return (or create) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def run_timestamp() -> str:
    """Wall-clock time of a run, UTC, as ISO text (one value per job run)."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ", timespec="microseconds")


def ts_literal(ts: str | _dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(ts, _dt.datetime):
        ts = ts.isoformat(sep=" ")
    return F.lit(ts).cast("timestamp_ntz")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none (local runs and tests), a fresh private folder is
    created and registered as the checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
        # Only when the session names no shared folder (local runs): a private one,
        # registered as the context's checkpoint directory so later calls reuse it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder unique to one run of one job, under the shared root."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
