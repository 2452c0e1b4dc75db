"""Named reports and jobs over a snapshot folder, each a function of (spark, data_dir).

Reports build their inputs as plans from the snapshot (nothing is written). Jobs that
must write (loads, backfills, rollups, quarantine) create a fresh warehouse folder
under the session's shared checkpoint folder, adopt the snapshot's stored tables
into it, run, and return what they wrote.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas, session
from eventide.jobs import backfill as backfill_job
from eventide.jobs import ingest as ingest_job
from eventide.operators import validation
from eventide.operators.first_write import stored_raw_documents
from eventide.operators.projection import fact_columns, raw_rows
from eventide.plans import activity, fields, history, landing, lineage, metrics, quality
from eventide.snapshot import (
    SPAN_FIRST_HOUR,
    SPAN_LAST_HOUR,
    Snapshot,
    drop_partition_column,
)
from eventide.sinks.warehouse import TABLES
from eventide.sources import archive


def _snap(spark: SparkSession, data_dir: str) -> Snapshot:
    return Snapshot(spark, data_dir)


def _warehouse(spark: SparkSession, data_dir: str, label: str):
    return ingest_job.adopt_snapshot(spark, session.new_run_dir(spark, label), data_dir)


def _load_everything(spark: SparkSession, data_dir: str, label: str):
    """A warehouse after loading every landing hour (failed hours write nothing)."""
    wh = _warehouse(spark, data_dir, label)
    lines = Snapshot(spark, data_dir).lines
    rows = ingest_job.ingest(spark, wh, lines, retry_failed=True, force=True, raise_on_failure=False)
    return wh, rows


# Landing folder: scan, validation, projections.


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.archive_scan(_snap(spark, data_dir).lines).select(archive.SCAN_COLUMNS)


def line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.line_validation(_snap(spark, data_dir).lines)


def nul_scrub(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.nul_report(_snap(spark, data_dir).lines)


def _valid_projection(lines: DataFrame) -> DataFrame:
    validated = validation.validate(lines).dropDuplicates(["archive_file", "line_no"])
    return raw_rows(validated.where(F.col("reject_reason").isNull()))


def raw_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _valid_projection(_snap(spark, data_dir).lines)
    return rows.select(
        "archive_file", "line_no", "id", "archive_hour", "type", "created_at", F.to_json("doc").alias("raw_event")
    )


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _valid_projection(_snap(spark, data_dir).lines)
    return rows.select("archive_file", "line_no", *fact_columns())


def bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "quarantine")
    ingest_job.quarantine_all(spark, wh, _snap(spark, data_dir).lines)
    return wh.read("quarantine").select(
        "archive_file", "line_no", "archive_hour", "reject_reason", "lines_in_hour", "line"
    )


# Hour selection and loads.


#: Named hours, a range, recent hours and failed hours together.
SELECTED_HOURS = {
    "hours": ("2025-03-08-0", "2025-03-14-23"),
    "start": datetime(2025, 3, 10, 0, tzinfo=timezone.utc),
    "end": datetime(2025, 3, 10, 5, tzinfo=timezone.utc),
    "last_hours": 3,
    "retry_failed": True,
}


def hour_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return landing.hour_selection(spark, snap.log, **SELECTED_HOURS, as_of=snap.as_of)


def selected_hours_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exactly the selected hours; returns their log rows."""
    snap = _snap(spark, data_dir)
    wh = _warehouse(spark, data_dir, "selected-hours")
    try:
        rows = ingest_job.load_selected_hours(spark, wh, snap.lines, **SELECTED_HOURS, as_of=snap.as_of)
    except ingest_job.IngestFailed as failure:
        rows = failure.log_rows
    return rows.select(schemas.INGEST_LOG_COLUMNS)


def incremental_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return landing.incremental_skip(landing.landed_hours(snap.lines), snap.log, force=False)


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "ingest")
    try:
        rows = ingest_job.ingest(spark, wh, _snap(spark, data_dir).lines)
    except ingest_job.IngestFailed as failure:
        rows = failure.log_rows
    return rows.select(schemas.INGEST_LOG_COLUMNS)


def failed_hour_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "retry")
    try:
        rows = ingest_job.retry_failed_hours(spark, wh, _snap(spark, data_dir).lines)
    except ingest_job.IngestFailed as failure:
        rows = failure.log_rows
    return rows.select("archive_hour", "status", "event_count", "inserted_count", "raw_inserted_count", "error_message")


def forced_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "reload")
    try:
        rows = ingest_job.force_reload(spark, wh, _snap(spark, data_dir).lines)
    except ingest_job.IngestFailed as failure:
        rows = failure.log_rows
    return rows.select("archive_hour", "status", "event_count", "inserted_count", "raw_inserted_count")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _warehouse(spark, data_dir, "audit")
    try:
        ingest_job.ingest(spark, wh, _snap(spark, data_dir).lines)
    except ingest_job.IngestFailed:
        pass
    return wh.latest_log().select("archive_hour", "status", "event_count", "inserted_count", "raw_inserted_count")


def raw_sink_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _load_everything(spark, data_dir, "raw-sink")
    raw = wh.read("raw_events")
    return raw.select(
        "id", "archive_hour", "type", "created_at", F.to_json("raw_event").alias("raw_event"), "ingested_at"
    )


def fact_sink_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _load_everything(spark, data_dir, "fact-sink")
    return drop_partition_column(wh.read("events"))


def raw_replay_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _snap(spark, data_dir).raw()
    picked = backfill_job.replay_scan(raw, ["PushEvent", "PullRequestEvent"], limit=1000)
    return picked.select("id", "type", "created_at", "archive_hour")


# Details.


def _detail(spark: SparkSession, data_dir: str, event_type: str) -> DataFrame:
    return drop_partition_column(_snap(spark, data_dir).details(event_type))


def push_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir, "PushEvent")


def watch_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir, "WatchEvent")


def fork_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir, "ForkEvent")


def issues_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir, "IssuesEvent")


def pull_request_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir, "PullRequestEvent")


def push_detail_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _load_everything(spark, data_dir, "push-upsert")
    backfill_job.backfill(spark, wh, ["PushEvent"])
    return drop_partition_column(wh.read("push_details"))


def detail_referential_check(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    orphans = quality.detail_orphans(snap.given_push_details, snap.events())
    return orphans.select("event_id", "repo_name", "created_at", "parsed_at")


def detail_parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return quality.detail_parse_coverage(snap.raw(), snap.detail_tables_before_backfill())


def detail_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _load_everything(spark, data_dir, "backfill")
    return backfill_job.backfill(spark, wh)


def detail_backfill_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the whole stored history and report the coverage before and after."""
    wh, _ = _load_everything(spark, data_dir, "backfill-coverage")
    return backfill_job.backfill_with_coverage(spark, wh)


# Metrics over E and the details.


def today_actor_repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.today_actor_repo_summary(snap.events(), snap.as_of)


def today_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.today_event_summary(snap.events(), snap.as_of)


def top_active_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.top_active_repos_24h(snap.events(), snap.as_of)


def top_active_developers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.top_active_developers_24h(snap.events(), snap.as_of)


def top_starred_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.top_starred_repos_24h(snap.events(), snap.as_of)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.latest_events(_snap(spark, data_dir).events())


def event_type_distribution_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.event_type_distribution_24h(snap.events(), snap.as_of)


def event_hourly_trend_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.event_hourly_trend_24h(snap.events(), snap.as_of)


def push_active_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.push_active_repos_24h(snap.push_details_after_upsert(), snap.as_of)


def starred_repos_detail_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.starred_repos_detail_24h(snap.details("WatchEvent"), snap.as_of)


def forked_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.forked_repos_24h(snap.details("ForkEvent"), snap.as_of)


def issue_active_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.issue_active_repos_24h(snap.details("IssuesEvent"), snap.as_of)


def pull_request_active_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.pull_request_active_repos_24h(snap.details("PullRequestEvent"), snap.as_of)


def top_committers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.top_committers_24h(snap.details("PushEvent"), snap.as_of)


def filtered_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.filtered_top_repos(snap.events(), snap.as_of)


def approx_active_repos_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return metrics.approx_active_repos_24h(snap.events(), snap.as_of)


# Quality.


def ingest_hourly_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.ingest_hourly_status(_snap(spark, data_dir).log)


def failed_ingest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.failed_ingest_hours(_snap(spark, data_dir).log)


def event_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_hourly_quality(_snap(spark, data_dir).events())


def event_field_null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_field_null_rate(_snap(spark, data_dir).events())


def repo_rename_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repo_rename_report(_snap(spark, data_dir).events())


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return landing.duplicate_event_report(snap.lines, snap.stored_raw)


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.late_event_report(_snap(spark, data_dir).lines)


def ingest_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return landing.ingest_lag_monitor(snap.lines, snap.log)


def missing_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return landing.missing_hour_report(spark, snap.lines, snap.log, SPAN_FIRST_HOUR, SPAN_LAST_HOUR)


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return landing.redelivery_diff(snap.lines, stored_raw_documents(snap.stored_raw))


# History analyses.


def language_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.language_event_trend(_snap(spark, data_dir).events())


def top_languages_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return activity.top_languages_24h(snap.events(), snap.as_of)


def org_activity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return activity.org_activity_24h(snap.events(), snap.as_of)


def developer_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.developer_event_mix(_snap(spark, data_dir).events())


def _rollup(spark: SparkSession, data_dir: str, table: str, plan) -> DataFrame:
    wh = ingest_job.init_warehouse(spark, session.new_run_dir(spark, table))
    wh.replace_partitions(table, plan(_snap(spark, data_dir).events()))
    return wh.read(table).select(plan_columns(table))


def plan_columns(table: str) -> list[str]:
    schema, _ = TABLES[table]
    return [f.name for f in schema.fields]


def daily_repo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rollup(spark, data_dir, "daily_repo_activity", activity.daily_repo_activity)


def daily_developer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rollup(spark, data_dir, "daily_developer_activity", activity.daily_developer_activity)


def fact_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.fact_enrichment(_snap(spark, data_dir).events())


def hourly_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    first = datetime(2025, 3, 2, 0, tzinfo=timezone.utc)
    return activity.hourly_anomaly_detection(_snap(spark, data_dir).events(), first, SPAN_LAST_HOUR)


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return lineage.fork_lineage(snap.details("ForkEvent"))


def pr_change_volume_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.pr_change_volume_by_repo(_snap(spark, data_dir).details("PullRequestEvent"))


def issue_open_close_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.issue_open_close_trend(_snap(spark, data_dir).details("IssuesEvent"))


def repo_commit_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repo_commit_daily_trend(_snap(spark, data_dir).details("PushEvent"))


def repo_star_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.repo_star_growth_daily(_snap(spark, data_dir).events())


def approx_daily_active_developers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.approx_daily_active_developers(_snap(spark, data_dir).events())


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.activity_cube(_snap(spark, data_dir).events())


def first_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.first_response_time(_snap(spark, data_dir).raw())


def name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.name_history(_snap(spark, data_dir).events())


def repo_language_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.repo_language_fill(_snap(spark, data_dir).events())


def developer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.developer_retention(_snap(spark, data_dir).events())


def developer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.developer_sessions(_snap(spark, data_dir).events())


def trailing_24h_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.trailing_24h_history(_snap(spark, data_dir).events())


def daily_figures_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_figures_completeness(_snap(spark, data_dir).arrivals())


def payload_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return fields.payload_field_catalog(_snap(spark, data_dir).raw())


# The warehouse as a whole.


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables and named views twice over an adopted snapshot (idempotence),
    and list them with their row counts."""
    from eventide.jobs import refresh

    root = session.new_run_dir(spark, "init")
    ingest_job.adopt_snapshot(spark, root, data_dir)
    refresh.init_catalog(spark, root, _snap(spark, data_dir).as_of)
    return refresh.init_catalog(spark, root, _snap(spark, data_dir).as_of)


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly run over an adopted snapshot: every report at one as_of."""
    from eventide.jobs import refresh

    snap = _snap(spark, data_dir)
    wh = _warehouse(spark, data_dir, "refresh")
    return refresh.refresh(spark, wh, snap.lines, snap.as_of)


def warehouse_refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the hourly run wrote: each report with its row count and instant."""
    written = warehouse_refresh(spark, data_dir).withColumnRenamed("report", "report_name")
    return written.where(~F.col("report_name").isin("pull_request_lifecycle", "repo_owner_activity_24h"))


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.pull_request_lifecycle(_snap(spark, data_dir).details("PullRequestEvent"))


def repo_owner_activity_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = _snap(spark, data_dir)
    return activity.repo_owner_activity_24h(snap.events(), snap.as_of)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing hour on top of refreshed history, then bring details and rollups up to
    date with it: one row per date that has new events."""
    from eventide.jobs import refresh

    wh = _warehouse(spark, data_dir, "incremental")
    for name, plan in refresh.ROLLUPS.items():
        wh.replace_partitions(name, plan(wh.read("events")))
    ingest_job.ingest(spark, wh, _snap(spark, data_dir).lines, raise_on_failure=False)
    return refresh.incremental_refresh(spark, wh)

