"""The load job: landing hour files into the raw and fact tables, with a load log.

One Spark job loads every selected hour. Per hour the outcome is all or nothing: an
hour with a rejected line or without a file writes no event rows and is logged
``failed``; other hours still load; the job raises at the end if any hour failed.

Steps, each over the whole selection at once:

1. keep the landing lines of the selected hours, parse and validate them once and
   stage the result with the fact columns, so that documents are neither parsed again nor
   read again for the fact table;
2. per hour, count non-blank and rejected lines; write rejected lines to quarantine;
3. per event id, the earliest line of a valid hour wins, by ``(archive_hour, line_no)``;
4. drop ids already stored, restricted to the new ids' range so Parquet statistics skip row
   groups. Steps 3 and 4 handle ids and places of lines only. Documents are read again from
   the staged lines without those left out, which are few in a usual load, so that Spark
   broadcasts their numbers and no document is shuffled;
5. append to the raw table, then, checked against its own ids, to the fact table, so a retry
   repairs a load that stopped between the two; note the new ids and their dates first, for
   the refresh that follows;
6. append one log row per selected hour, in place of the ``running`` row written first.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions import json_fields as J
from eventide.operators.first_write import stored_raw_documents, with_hour_verdict
from eventide.operators.projection import fact_columns
from eventide.operators.validation import per_hour, validate
from eventide.plans.landing import hour_selection, incremental_skip, landed_hours
from eventide.sinks.warehouse import Warehouse
from eventide.sources import tables


class IngestFailed(RuntimeError):
    """Raised after a load in which some hours failed; carries the run's log rows."""

    def __init__(self, failed_hours: list, log_rows: DataFrame):
        super().__init__(f"{len(failed_hours)} hour(s) failed to load: {failed_hours[:10]}")
        self.failed_hours = failed_hours
        self.log_rows = log_rows


def init_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """Create every table idempotently; add missing log counters with default zero."""
    wh = Warehouse(spark, root)
    for name in (
        "raw_events",
        "events",
        "ingest_log",
        "quarantine",
        "daily_repo_activity",
        "daily_developer_activity",
        "changed_events",
        "refreshed_loads",
        *[t for t, _ in schemas.DETAIL_TABLES.values()],
    ):
        wh.create(name)
    present = set(wh.stored_columns("ingest_log"))
    if not set(schemas.LOG_COUNTERS) <= present:
        migrated = wh.stage(wh.read("ingest_log"), "log-migration")
        wh.overwrite("ingest_log", migrated)
    return wh


def adopt_snapshot(spark: SparkSession, root: str, data_dir: str) -> Warehouse:
    """Create a warehouse holding the tables an earlier loader left in ``data_dir``:
    its raw events (the document parsed once into a variant), their fact rows, its
    load log and its push details."""
    wh = init_warehouse(spark, root)
    stored = stored_raw_documents(tables.raw_events(spark, data_dir))
    wh.append(
        "raw_events",
        stored.select(
            "id",
            "archive_hour",
            "type",
            "created_at",
            F.col("doc").alias("raw_event"),
            "ingested_at",
            "line_no",
            F.to_date("archive_hour").alias("archive_date"),
        ),
    )
    raw = wh.read("raw_events")
    wh.append(
        "events",
        raw.select(*fact_columns(F.col("raw_event")), F.to_date("created_at").alias("event_date")),
    )
    wh.append("ingest_log", tables.ingest_log(spark, data_dir))
    wh.append("push_details", tables.push_details(spark, data_dir).withColumn("event_date", F.to_date("created_at")))
    return wh


def select_hours(lines: DataFrame, log: DataFrame, retry_failed: bool = True, force: bool = False) -> DataFrame:
    """Hours of the landing files plus failed hours, minus hours already loaded."""
    candidates = landed_hours(lines)
    if retry_failed:
        candidates = candidates.unionByName(log.where(F.col("status") == "failed").select("archive_hour"))
    return incremental_skip(candidates, log, force=force).select("archive_hour")


def _ids_in_range(ids: DataFrame, bounds) -> DataFrame:
    low, high = bounds
    if low is None:
        return ids.where(F.lit(False))
    return ids.where(F.col("id").between(low, high))


@dataclass
class LoadResult:
    """The log rows of one load and, for loads where the earliest line wins, the dates
    whose events it may have changed and the lines that replace stored ones."""

    log_rows: DataFrame
    event_dates: DataFrame | None = None
    earlier_lines: DataFrame | None = None


def load_hours(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    selected: DataFrame,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load the selected hours from ``lines``; returns this run's log rows."""
    return load(spark, wh, lines, selected, raise_on_failure=raise_on_failure).log_rows


def _raw_rows(first: DataFrame, started: datetime) -> DataFrame:
    return first.select(
        "id",
        "archive_hour",
        "type",
        "created_at",
        F.col("doc").alias("raw_event"),
        F.lit(started).alias("ingested_at"),
        "line_no",
        F.to_date("archive_hour").alias("archive_date"),
    )


def _fact_rows(first: DataFrame) -> DataFrame:
    return first.withColumn("event_date", F.to_date("created_at")).select(schemas.EVENTS.fieldNames())


def _changes(rows: DataFrame, started: datetime, is_new: bool) -> DataFrame:
    """Ids for the refresh that follows a load. One that is noted but never stored, because the
    load stopped in between, is ignored there and noted again by the next load."""
    return rows.select(
        "id",
        "type",
        F.to_date("created_at").alias("event_date"),
        F.to_date("archive_hour").alias("archive_date"),
        F.lit(is_new).alias("is_new"),
        F.lit(f"{started:%Y%m%dT%H%M%S%f}").alias("load_id"),
    )


def _earlier_lines(wh: Warehouse, staged: DataFrame, first: DataFrame, bounds) -> DataFrame:
    """Lines that come before the stored line of their id, so the result does not depend on
    the order in which files arrive. Rows adopted from an earlier loader (no line number)
    are never replaced. ``old_created_at`` is the stored event's time."""
    stored = _ids_in_range(wh.read("raw_events"), bounds).select(
        "id",
        F.struct("archive_hour", "line_no").alias("stored_at"),
        F.col("created_at").alias("old_created_at"),
    )
    earlier = F.struct("archive_hour", "line_no") < F.col("stored_at")
    found = first.join(stored, "id").where(F.col("stored_at.line_no").isNotNull() & earlier)
    found = wh.stage(found.select("row", "old_created_at"), "earlier-places")
    return wh.stage(staged.join(found, "row"), "earlier-lines")


def _first_places(staged: DataFrame, stats: DataFrame) -> DataFrame:
    """The earliest loadable line of each id, without its document."""
    loadable = with_hour_verdict(staged.drop("doc", "line"), stats).where("loadable")
    place = F.min(F.struct("archive_hour", "line_no", "row", "type", "created_at"))
    return loadable.groupBy("id").agg(place.alias("first")).select("id", "first.*")


def replace_raw_rows(wh: Warehouse, earlier_lines: DataFrame) -> None:
    """Put earlier lines in place of the stored raw rows. This is the last step of a load:
    until then the raw table shows what the load replaces, so a load that stopped can be
    run again."""
    wh.replace_rows("raw_events", _raw_rows(earlier_lines, datetime.now(timezone.utc)), "id")


def load(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    selected: DataFrame,
    raise_on_failure: bool = True,
    earliest_line_wins: bool = False,
    logged_at: datetime | None = None,
) -> LoadResult:
    """Load the selected hours from ``lines``.

    With ``earliest_line_wins`` an id loaded earlier from a later line is replaced
    by an earlier line arriving now (used by the continuous load, where files may
    arrive out of hour order); otherwise stored rows never change. The caller then ends
    the load with :func:`replace_raw_rows`.

    Every hour is logged as ``running`` before anything is read, and as ``failed`` with the
    error if the load breaks off. A load that repeats an earlier one passes the time under which
    that was logged as ``logged_at``: outcomes and rejected lines noted then are not noted again.
    """
    started = datetime.now(timezone.utc)
    logged = logged_at or started
    hours = wh.stage(selected.select("archive_hour").distinct(), "hours")
    _log(wh, _without_outcome(hours, logged, "running"), logged_at)
    try:
        result = _load_staged(wh, lines, hours, started, earliest_line_wins, logged_at)
    except Exception as error:
        reason = f"{type(error).__name__}: {error}".splitlines()[0]
        _log(wh, _without_outcome(hours, logged, "failed", reason), logged_at)
        raise
    failed = [r[0] for r in result.log_rows.where(F.col("status") == "failed").select("archive_hour").collect()]
    if failed and raise_on_failure:
        raise IngestFailed(failed, result.log_rows)
    return result


def _log(wh: Warehouse, log_rows: DataFrame, logged_at: datetime | None) -> None:
    """Append log rows, except outcomes that an earlier run of the same load has logged."""
    if logged_at is not None:
        noted = wh.read("ingest_log").where(F.col("started_at") == F.lit(logged_at)).select(
            F.col("archive_hour").alias("_hour"), F.col("status").alias("_status"), F.col("error_message").alias("_error")
        )
        same = (F.col("archive_hour") == F.col("_hour")) & (F.col("status") == F.col("_status"))
        log_rows = log_rows.join(noted, same & F.col("error_message").eqNullSafe(F.col("_error")), "left_anti")
    wh.append("ingest_log", log_rows)


def _without_outcome(hours: DataFrame, started: datetime, status: str, error: str | None = None) -> DataFrame:
    """Log rows of hours whose load has only begun or broke off."""
    return hours.select(
        "archive_hour",
        J.archive_file(F.col("archive_hour")).alias("archive_url"),
        F.lit(status).alias("status"),
        *[F.lit(0).alias(counter) for counter in schemas.LOG_COUNTERS],
        F.lit(error).alias("error_message"),
        F.lit(started).alias("started_at"),
        (F.lit(None) if error is None else F.current_timestamp()).alias("finished_at"),
    )


def _load_staged(
    wh: Warehouse, lines: DataFrame, hours: DataFrame, started: datetime, earliest_line_wins: bool, logged_at: datetime | None
) -> LoadResult:
    logged = logged_at or started
    hour_lines = lines.withColumn("_hour", J.archive_hour(F.col("archive_file"))).join(
        per_hour(hours.withColumnRenamed("archive_hour", "_hour")), "_hour", "left_semi"
    ).drop("_hour")

    validated = validate(hour_lines).select(
        "archive_file",
        "line_no",
        "archive_hour",
        "doc",
        *fact_columns(id_col="event_id"),
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line"),
        F.monotonically_increasing_id().alias("row"),
    )
    staged = wh.stage(validated, "lines")

    per_line = staged.groupBy("archive_hour", "archive_file", "line_no").agg(
        F.max("reject_reason").alias("reject_reason")
    )
    first_bad = F.when(F.col("reject_reason").isNotNull(), F.col("line_no"))
    stats = wh.stage(
        per_line.groupBy("archive_hour").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_count"),
            F.min_by(F.struct("archive_file", "line_no", "reject_reason"), first_bad).alias("first_reject"),
        ).withColumn("hour_valid", F.col("rejected_count") == 0),
        "hour-stats",
    )

    quarantined = (
        staged.where(F.col("reject_reason").isNotNull())
        .dropDuplicates(["archive_file", "line_no"])
        .join(per_hour(stats.select("archive_hour", F.col("line_count").alias("lines_in_hour"))), "archive_hour")
        .select(
            "archive_file",
            "line_no",
            "archive_hour",
            "reject_reason",
            "lines_in_hour",
            "line",
            F.lit(logged).alias("quarantined_at"),
            F.to_date("archive_hour").alias("archive_date"),
        )
    )
    if logged_at is not None:
        noted = wh.read("quarantine").where(F.col("quarantined_at") == F.lit(logged_at))
        quarantined = quarantined.join(noted, ["archive_file", "line_no"], "left_anti")
    wh.append("quarantine", quarantined)

    first = wh.stage(_first_places(staged, stats), "first-places")
    bounds = tuple(first.agg(F.min("id"), F.max("id")).first())
    dates = earlier = None
    if earliest_line_wins:
        earlier = _earlier_lines(wh, staged, first, bounds)
        times = first.select("created_at").union(earlier.select("old_created_at"))
        dates = wh.stage(times.select(F.to_date("created_at").alias("event_date")).distinct(), "event-dates")
        moved = earlier.withColumn("created_at", F.explode(F.array("created_at", "old_created_at")))
        wh.append("changed_events", _changes(moved, started, is_new=False))
        wh.replace_rows("events", _fact_rows(earlier), "id")

    new_raw = wh.stage(first.join(_ids_in_range(wh.read("raw_events").select("id"), bounds), "id", "left_anti"), "new-raw-ids")
    new_facts = wh.stage(first.join(_ids_in_range(wh.read("events").select("id"), bounds), "id", "left_anti"), "new-fact-ids")
    both = new_raw.select("row", F.lit(True).alias("raw")).join(new_facts.select("row", F.lit(True).alias("fact")), "row", "full")
    skipped = wh.stage(staged.select("row").join(both, "row", "left").where("raw is null or fact is null"), "skipped-lines")
    wh.append("raw_events", _raw_rows(staged.join(skipped.where("raw is null"), "row", "left_anti"), started))
    wh.append("changed_events", _changes(new_facts, started, is_new=True))
    wh.append("events", _fact_rows(staged.join(skipped.where("fact is null"), "row", "left_anti")))

    raw_counts = new_raw.groupBy("archive_hour").agg(F.count(F.lit(1)).alias("raw_inserted"))
    fact_counts = new_facts.groupBy("archive_hour").agg(F.count(F.lit(1)).alias("inserted"))
    has_file = F.col("line_count").isNotNull()
    ok = has_file & F.col("hour_valid")
    reason = F.when(~has_file, F.lit("no archive file for this hour")).otherwise(
        F.format_string(
            "%d rejected line(s); first: %s line %d: %s",
            F.col("rejected_count"),
            F.col("first_reject.archive_file"),
            F.col("first_reject.line_no"),
            F.col("first_reject.reject_reason"),
        )
    )
    log_rows = (
        hours.join(stats, "archive_hour", "left")
        .join(raw_counts, "archive_hour", "left")
        .join(fact_counts, "archive_hour", "left")
        .select(
            "archive_hour",
            J.archive_file(F.col("archive_hour")).alias("archive_url"),
            F.when(ok, "success").otherwise("failed").alias("status"),
            F.coalesce("line_count", F.lit(0)).cast("int").alias("event_count"),
            F.when(ok, F.coalesce("inserted", F.lit(0))).otherwise(0).cast("int").alias("inserted_count"),
            F.when(ok, F.coalesce("raw_inserted", F.lit(0))).otherwise(0).cast("int").alias("raw_inserted_count"),
            F.when(ok, F.lit(None).cast("string")).otherwise(reason).alias("error_message"),
            F.lit(logged).alias("started_at"),
            F.current_timestamp().alias("finished_at"),
        )
    )
    log_rows = wh.stage(log_rows, "log-rows")
    _log(wh, log_rows, logged_at)
    wh.release_staging(keep=(log_rows, dates, earlier))
    return LoadResult(log_rows, dates, earlier)


def ingest(
    spark: SparkSession,
    wh: Warehouse,
    lines: DataFrame,
    retry_failed: bool = True,
    force: bool = False,
    raise_on_failure: bool = True,
) -> DataFrame:
    """Load every landing hour not loaded yet (and failed hours); returns log rows."""
    selected = select_hours(lines, wh.latest_log(), retry_failed=retry_failed, force=force)
    return load_hours(spark, wh, lines, selected, raise_on_failure=raise_on_failure)


def load_selected_hours(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, force: bool = False, raise_on_failure: bool = True, **options
) -> DataFrame:
    """Load exactly the hours that ``options`` name (those of
    :func:`~eventide.plans.landing.hour_selection`); returns log rows. Hours loaded
    successfully before are skipped unless ``force``. An hour without a file fails."""
    log = wh.latest_log()
    selected = incremental_skip(hour_selection(spark, log, **options), log, force=force)
    return load_hours(spark, wh, lines, selected, raise_on_failure=raise_on_failure)


def retry_failed_hours(spark: SparkSession, wh: Warehouse, lines: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Load exactly the hours whose latest attempt failed (not those stuck running)."""
    selected = wh.latest_log().where(F.col("status") == "failed").select("archive_hour")
    return load_hours(spark, wh, lines, selected, raise_on_failure=raise_on_failure)


def force_reload(spark: SparkSession, wh: Warehouse, lines: DataFrame, raise_on_failure: bool = True) -> DataFrame:
    """Reload landed hours already marked successful. Stored events never change: only
    unseen ids are written, and the log row is reset to the new attempt."""
    done = wh.latest_log().where(F.col("status") == "success").select("archive_hour")
    selected = landed_hours(lines).join(done, "archive_hour", "left_semi")
    return load_hours(spark, wh, lines, selected, raise_on_failure=raise_on_failure)


def quarantine_all(spark: SparkSession, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Write every rejected landing line to the quarantine table and log each hour
    holding one as failed. Returns the rows this run quarantined."""
    from eventide.operators.validation import rejected_lines

    started = datetime.now(timezone.utc)
    bad = wh.stage(
        rejected_lines(lines).select(
            "*",
            F.lit(started).alias("quarantined_at"),
            F.to_date("archive_hour").alias("archive_date"),
        ),
        "quarantine",
    )
    wh.append("quarantine", bad)
    hour_rows = bad.groupBy("archive_hour").agg(
        F.first("lines_in_hour").alias("lines_in_hour"),
        F.count(F.lit(1)).alias("rejected"),
        F.min_by(F.struct("archive_file", "line_no", "reject_reason"), F.col("line_no")).alias("first"),
    )
    failed = hour_rows.select(
        "archive_hour",
        J.archive_file(F.col("archive_hour")).alias("archive_url"),
        F.lit("failed").alias("status"),
        F.col("lines_in_hour").cast("int").alias("event_count"),
        F.lit(0).alias("inserted_count"),
        F.lit(0).alias("raw_inserted_count"),
        F.format_string(
            "%d rejected line(s); first: %s line %d: %s",
            F.col("rejected"),
            F.col("first.archive_file"),
            F.col("first.line_no"),
            F.col("first.reject_reason"),
        ).alias("error_message"),
        F.lit(started).alias("started_at"),
        F.current_timestamp().alias("finished_at"),
    )
    wh.append("ingest_log", failed)
    wh.release_staging()
    return wh.read("quarantine").where(F.col("quarantined_at") == F.lit(started))
