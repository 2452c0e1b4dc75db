"""Session settings the engine relies on, and where it may write scratch data.

Every entry point calls :func:`prepare` first. The engine reads timestamps as UTC
instants and parses event documents as Spark variants; a repeated JSON key must keep
its last value, which Spark only does with ``allowDuplicateKeys``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Spark SQL settings applied to the caller's session before any plan is built.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Documents are mostly stored and copied whole. Splitting their fields into columns of their own
    # doubles the cost of each write, and of each read that puts them together again.
    "spark.sql.variant.inferShreddingSchema": "false",
    # Scans would read every field that a query names from every document, also fields that only
    # events of another type need.
    "spark.sql.variant.pushVariantIntoScan": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

#: Optional session setting naming the warehouse root used by the one-shot jobs.
WAREHOUSE_SETTING = "spark.eventide.warehouse"


def prepare(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir``. Only when the session has none (a local session
    in a test, say) does it fall back to the SQL warehouse folder and register a
    checkpoint folder under it, so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_eventide_checkpoints"
    sc.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run's files."""
    root = spark.conf.get(WAREHOUSE_SETTING, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/eventide-{label}-{uuid.uuid4().hex[:12]}"
