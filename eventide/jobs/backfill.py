"""The detail backfill: replay stored raw events into the five typed detail tables.

Rows are routed by exact event type and extracted with column expressions over the
stored variant document. A detail row whose event has no fact row is refused before
anything is written. Each table is upserted by ``event_id`` (last write wins): the
date partitions touched by new rows are rebuilt from the old rows of other events
plus the new rows and replaced with a dynamic partition overwrite; untouched
partitions are never rewritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.operators.projection import detail_columns, shaped_details
from eventide.sinks.warehouse import Warehouse


class OrphanDetailRows(RuntimeError):
    """A detail write would add rows whose event is missing from the fact table."""


def replay_scan(raw: DataFrame, types: list[str], limit: int | None = None) -> DataFrame:
    """Raw rows of the chosen types; with a limit, the earliest by (created_at, id).

    Without a limit nothing is sorted. With one, the cut is a top-k: each task keeps
    its own first ``limit`` rows and only those are merged.
    """
    rows = raw.where(F.col("type").isin(*types))
    if limit is not None:
        rows = rows.orderBy("created_at", "id").limit(limit)
    return rows


def upsert_by_event_id(wh: Warehouse, table: str, new: DataFrame) -> None:
    """Replace rows with the same ``event_id``, keep all other rows."""
    wh.replace_rows(table, new, "event_id")


def backfill(
    spark: SparkSession,
    wh: Warehouse,
    types: list[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Extract and upsert details; returns rows written per type (zeros included)."""
    chosen = list(dict.fromkeys(types or schemas.SUPPORTED_TYPES))
    unknown = [t for t in chosen if t not in schemas.DETAIL_TABLES]
    if unknown:
        raise ValueError(f"unsupported event types: {unknown}")
    raw = wh.read("raw_events").withColumnRenamed("raw_event", "doc")
    # Each row holds the details of its own type only; its document, many times as large, stays behind.
    details = [F.when(F.col("type") == t, F.struct(*detail_columns(t))).alias(t) for t in chosen]
    rows = wh.stage(replay_scan(raw, chosen, limit).select("id", "type", *details), "replay")

    orphans = rows.join(wh.read("events").select("id"), "id", "left_anti")
    if orphans.limit(1).count() > 0:
        raise OrphanDetailRows("raw events without a fact row; load the fact table first")

    for event_type in chosen:
        table, _ = schemas.DETAIL_TABLES[event_type]
        own = rows.where(F.col("type") == event_type).select(f"{event_type}.*")
        upsert_by_event_id(wh, table, shaped_details(own, event_type))
    per_type = rows.groupBy("type").agg(F.count(F.lit(1)).alias("rows_written"))
    names = spark.range(1).select(F.explode(F.array(*[F.lit(t) for t in schemas.SUPPORTED_TYPES])).alias("event_type"))
    counts = names.join(
        per_type.where(F.col("type").isin(*chosen)).withColumnRenamed("type", "event_type"), "event_type", "left"
    ).select("event_type", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))
    counts = wh.stage(counts, "rows-written")
    wh.release_staging(keep=(counts,))
    return counts


def _coverage(wh: Warehouse) -> DataFrame:
    """Per supported type: raw events without a detail row (``gap``) and stored detail rows."""
    tables = [
        wh.read(table).select(F.lit(event_type).alias("event_type"), "event_id")
        for event_type, (table, _) in schemas.DETAIL_TABLES.items()
    ]
    details = reduce(DataFrame.unionByName, tables)
    raw = wh.read("raw_events").where(F.col("type").isin(*schemas.SUPPORTED_TYPES))
    events = raw.select(F.col("type").alias("event_type"), F.col("id").alias("event_id"))
    missing = events.join(details, ["event_type", "event_id"], "left_anti")
    counted = missing.withColumn("missing", F.lit(1)).unionByName(details.withColumn("missing", F.lit(0)))
    return counted.groupBy("event_type").agg(
        F.sum("missing").alias("gap"), F.count_if(F.col("missing") == 0).alias("detail_row_count")
    )


def backfill_with_coverage(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Backfill all stored events; per type the rows written, the events without a detail row
    before and after, and the rows the detail table then holds."""
    # Staged through an object of its own, because the backfill deletes what ``wh`` staged.
    own = Warehouse(spark, wh.root)
    before = own.stage(_coverage(wh).select("event_type", F.col("gap").alias("gap_before")), "coverage")
    written = backfill(spark, wh)
    after = _coverage(wh).withColumnRenamed("gap", "gap_after")
    return written.join(before, "event_type", "left").join(after, "event_type", "left").na.fill(0).select(
        "event_type", "rows_written", "gap_before", "gap_after", "detail_row_count"
    )
