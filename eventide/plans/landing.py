"""Reports on the landing folder and the choice of hours to load.

These read the landing lines directly (validated, not yet loaded) and the load log.
Per-hour aggregates run with map-side combining: one hour file may hold a large share
of all lines, and only partial counts per task leave the map side.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import json_fields as J
from eventide.operators.validation import hour_status, validate
from eventide.plans.common import instant, whole_seconds


def checked_lines(lines: DataFrame) -> DataFrame:
    """One narrow row per non-blank line: its place, verdict, event id and time, and a digest of
    its document as ``content``. Copies of one line (equal archive_file and line_no) collapse.

    The reports below take these rows in place of the lines, so that several of them can share
    one parse of the landing folder."""
    if "content" in lines.columns:
        return lines
    checked = validate(lines).select(
        "archive_file",
        "line_no",
        "archive_hour",
        "event_id",
        "created_at",
        "reject_reason",
        J.content_digest(F.col("doc")).alias("content"),
    )
    return checked.dropDuplicates(["archive_file", "line_no"])


def _valid_lines(lines: DataFrame) -> DataFrame:
    """Checked lines without rejected ones. Validity is tested after the aggregate that drops
    copies, so the document is parsed once."""
    return checked_lines(lines).where(F.col("reject_reason").isNull())


def duplicate_event_report(lines: DataFrame, stored_raw: DataFrame) -> DataFrame:
    """Ids delivered on two or more valid lines, over all hours.

    Contents are compared as JSON values: spacing, the order of keys and the spelling of numbers
    do not count, and a repeated key keeps its last value. A digest of that text is
    what is shuffled. All measures are computed after one shuffle on the event id.
    """
    dups = _valid_lines(lines).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("archive_file").alias("file_count"),
        F.min("archive_hour").alias("first_archive_hour"),
        F.max("archive_hour").alias("last_archive_hour"),
        F.count_distinct("content").alias("content_variants"),
    ).where(F.col("line_count") >= 2)
    stored = stored_raw.select(F.col("id").alias("event_id"), F.lit(True).alias("stored"))
    return dups.join(stored, "event_id", "left").select(
        "event_id",
        "line_count",
        "file_count",
        "first_archive_hour",
        "last_archive_hour",
        "content_variants",
        F.coalesce("stored", F.lit(False)).alias("already_stored"),
    )


def late_event_report(lines: DataFrame) -> DataFrame:
    """Per archive hour, valid lines whose time lies before or after the file's hour."""
    valid = _valid_lines(lines)
    hour_end = F.col("archive_hour") + F.expr("INTERVAL 1 HOUR")
    late = F.col("created_at") < F.col("archive_hour")
    lag = whole_seconds(F.col("archive_hour"), F.col("created_at"))
    return (
        valid.groupBy("archive_hour")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(late).alias("late_count"),
            F.count_if(F.col("created_at") >= hour_end).alias("early_count"),
            F.max(F.when(late, lag)).alias("max_late_seconds"),
        )
        .where((F.col("late_count") > 0) | (F.col("early_count") > 0))
    )


def landed_files(lines: DataFrame) -> DataFrame:
    """One row per landed file with its hour and arrival time."""
    return lines.groupBy("archive_file").agg(F.min("landed_at").alias("landed_at")).select(
        "archive_file", J.archive_hour(F.col("archive_file")).alias("archive_hour"), "landed_at"
    )


def ingest_lag_monitor(lines: DataFrame, log: DataFrame) -> DataFrame:
    files = landed_files(lines)
    done = log.where(F.col("status") == "success").select("archive_hour", "finished_at")
    landing_lag = whole_seconds(F.col("landed_at"), F.col("archive_hour") + F.expr("INTERVAL 1 HOUR"))
    load_lag = whole_seconds(F.col("finished_at"), F.col("landed_at"))
    return files.join(done, "archive_hour", "left").select(
        "archive_file",
        "archive_hour",
        "landed_at",
        landing_lag.alias("landing_lag_seconds"),
        load_lag.alias("load_lag_seconds"),
    )


def hour_span(spark: SparkSession, first_hour, last_hour) -> DataFrame:
    """Every hour from ``first_hour`` to ``last_hour`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(instant(first_hour), instant(last_hour), F.expr("INTERVAL 1 HOUR"))).alias(
            "archive_hour"
        )
    )


def missing_hour_report(spark: SparkSession, lines: DataFrame, log: DataFrame, first_hour, last_hour) -> DataFrame:
    """Hours of a span neither loaded successfully nor loadable from a clean file."""
    hours = hour_span(spark, first_hour, last_hour)
    files = hour_status(checked_lines(lines)).select("archive_hour", "hour_valid")
    status = log.select("archive_hour", F.col("status").alias("log_status"))
    joined = hours.join(files, "archive_hour", "left").join(status, "archive_hour", "left")
    has_file = F.col("hour_valid").isNotNull()
    return joined.where(
        (F.col("log_status").isNull() | (F.col("log_status") != "success"))
        & (~has_file | ~F.col("hour_valid"))
    ).select("archive_hour", has_file.alias("has_file"), "log_status")


def redelivery_diff(lines: DataFrame, stored_raw: DataFrame) -> DataFrame:
    """Each stored event (its document as a variant ``doc``) against every valid landing
    line carrying its id. Digests of the documents are joined, not the documents."""
    landed = _valid_lines(lines).select("archive_file", "line_no", "event_id", "content")
    stored = stored_raw.select(
        F.col("id").alias("event_id"),
        F.col("archive_hour").alias("stored_archive_hour"),
        J.content_digest(F.col("doc")).alias("stored_content"),
    )
    same = F.coalesce(F.col("content") == F.col("stored_content"), F.lit(False))
    return landed.join(stored, "event_id").select(
        "event_id", "stored_archive_hour", "archive_file", "line_no", same.alias("same_content")
    )


# Choosing hours to load.


def parse_hour_name(name: str) -> datetime:
    """An hour given as 'YYYY-MM-DD-H' (the hour need not be zero-padded)."""
    day, hour = name.rsplit("-", 1)
    base = datetime.strptime(day, "%Y-%m-%d").replace(tzinfo=timezone.utc)
    h = int(hour)
    if not 0 <= h <= 23:
        raise ValueError(f"hour out of range in {name!r}")
    return base + timedelta(hours=h)


def last_completed_hour(as_of: datetime | str | None) -> Column:
    return F.date_trunc("hour", instant(as_of)) - F.expr("INTERVAL 1 HOUR")


def hour_selection(
    spark: SparkSession,
    log: DataFrame,
    hours: tuple[str, ...] = (),
    start: datetime | None = None,
    end: datetime | None = None,
    last_hours: int = 0,
    retry_failed: bool = False,
    as_of: datetime | str | None = None,
) -> DataFrame:
    """The distinct union of explicit hours, an inclusive range, the last N completed
    hours and the hours whose log status is exactly 'failed'. With no option at all,
    the last completed hour. ``last_hours=0`` is ignored; a negative value, half a
    range or a reversed range is an error.
    """
    if last_hours < 0:
        raise ValueError("last_hours must not be negative")
    if (start is None) != (end is None):
        raise ValueError("a range needs both start and end")
    if start is not None and start > end:
        raise ValueError("range start is after its end")
    one = spark.range(1)
    hour = F.expr("INTERVAL 1 HOUR")
    parts: list[DataFrame] = []
    if hours:
        stamps = [F.lit(parse_hour_name(h)) for h in hours]
        parts.append(one.select(F.explode(F.array(*stamps)).alias("archive_hour")))
    if start is not None:
        parts.append(one.select(F.explode(F.sequence(instant(start), instant(end), hour)).alias("archive_hour")))
    if last_hours > 0:
        latest = last_completed_hour(as_of)
        first = latest - F.expr(f"INTERVAL {last_hours - 1} HOURS")
        parts.append(one.select(F.explode(F.sequence(first, latest, hour)).alias("archive_hour")))
    if retry_failed:
        parts.append(log.where(F.col("status") == "failed").select("archive_hour"))
    if not parts:
        parts.append(one.select(last_completed_hour(as_of).alias("archive_hour")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (
        union.distinct()
        .select("archive_hour", J.archive_file(F.col("archive_hour")).alias("archive_file"))
        .orderBy("archive_hour")
    )


def landed_hours(lines: DataFrame) -> DataFrame:
    """Hours named by landing files."""
    return landed_files(lines).select("archive_hour").distinct()


def incremental_skip(candidates: DataFrame, log: DataFrame, force: bool = False) -> DataFrame:
    """Candidate hours with their prior log status; hours already loaded successfully
    are dropped unless ``force``."""
    status = log.select("archive_hour", F.col("status").alias("prior_status"))
    joined = candidates.select("archive_hour").distinct().join(status, "archive_hour", "left")
    if force:
        return joined
    return joined.where(F.col("prior_status").isNull() | (F.col("prior_status") != "success"))
