"""Named reports over a warehouse, and the hourly refresh.

``register_views`` exposes every report as a temporary view named after it, computed
on read like the views of a database: at the current time unless told otherwise, and
over what any later load, backfill or stream batch of the application has stored.
Reports with a trailing window read the fact and detail tables with an explicit
``event_date`` bound as well, so only the last few date partitions are scanned.

``refresh`` is the hourly run: load new files, bring details and daily rollups up to date, then
compute every report at one ``as_of`` and write each as a Parquet table under ``reports/``. After
a first run over everything, ``incremental_refresh`` touches only what the loads since have changed.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide import schemas
from eventide.jobs import backfill as backfill_job
from eventide.jobs import ingest as ingest_job
from eventide.operators.projection import detail_rows
from eventide.plans import activity, landing, lineage, metrics, quality
from eventide.plans.common import instant
from eventide.sinks.warehouse import Warehouse


def _as_datetime(as_of) -> datetime | None:
    if isinstance(as_of, datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    if isinstance(as_of, str):
        given = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
        return given.astimezone(timezone.utc) if given.tzinfo else given.replace(tzinfo=timezone.utc)
    return None


class Tables:
    """Warehouse tables and, if given, landing lines as report inputs, with partition bounds
    for windows. ``checked`` are the lines as :func:`~eventide.plans.landing.checked_lines` gives
    them. Without ``as_of`` each report takes the time at which it is read. ``live``
    tables show what is stored then, others what is stored now."""

    def __init__(self, wh: Warehouse, as_of=None, lines: DataFrame | None = None, live: bool = True, checked: DataFrame | None = None):
        self.wh = wh
        self.live = live
        self.as_of = _as_datetime(as_of)
        self.lines = lines
        self.checked = checked if checked is not None else lines

    def _recent(self, df: DataFrame, days: int = 2) -> DataFrame:
        return df.where(F.col("event_date") >= F.date_sub(F.to_date(instant(self.as_of)), days))

    def _table(self, name: str) -> DataFrame:
        return self.wh.live(name) if self.live else self.wh.read(name)

    def events(self, recent: bool = False) -> DataFrame:
        df = self._table("events")
        return self._recent(df) if recent else df

    def detail(self, event_type: str, recent: bool = False) -> DataFrame:
        table, _ = schemas.DETAIL_TABLES[event_type]
        df = self._table(table)
        return self._recent(df) if recent else df

    def log(self) -> DataFrame:
        return self.wh.latest_log(self.live)

    def raw(self) -> DataFrame:
        return self._table("raw_events")

    def span(self) -> tuple[str, str]:
        """First and last hour that has landed or was ever loaded."""
        hours = landing.landed_hours(self.lines).union(self.log().select("archive_hour"))
        now = F.date_trunc("hour", instant(self.as_of))
        ends = [F.coalesce(end("archive_hour"), now).cast("string") for end in (F.min, F.max)]
        return tuple(hours.agg(*ends).first())


def _coverage(t: Tables) -> DataFrame:
    details = {e: t.detail(e) for e in schemas.SUPPORTED_TYPES}
    return quality.detail_parse_coverage(t.raw(), details)


#: Report name -> plan over the warehouse tables at the reporting instant.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "today_actor_repo_summary": lambda t: metrics.today_actor_repo_summary(t.events(True), t.as_of),
    "today_event_summary": lambda t: metrics.today_event_summary(t.events(True), t.as_of),
    "top_active_repos_24h": lambda t: metrics.top_active_repos_24h(t.events(True), t.as_of),
    "top_active_developers_24h": lambda t: metrics.top_active_developers_24h(t.events(True), t.as_of),
    "top_starred_repos_24h": lambda t: metrics.top_starred_repos_24h(t.events(True), t.as_of),
    "latest_events": lambda t: metrics.latest_stored_events(t.events()),
    "event_type_distribution_24h": lambda t: metrics.event_type_distribution_24h(t.events(True), t.as_of),
    "event_hourly_trend_24h": lambda t: metrics.event_hourly_trend_24h(t.events(True), t.as_of),
    "push_active_repos_24h": lambda t: metrics.push_active_repos_24h(t.detail("PushEvent", True), t.as_of),
    "starred_repos_detail_24h": lambda t: metrics.starred_repos_detail_24h(t.detail("WatchEvent", True), t.as_of),
    "forked_repos_24h": lambda t: metrics.forked_repos_24h(t.detail("ForkEvent", True), t.as_of),
    "issue_active_repos_24h": lambda t: metrics.issue_active_repos_24h(t.detail("IssuesEvent", True), t.as_of),
    "pull_request_active_repos_24h": lambda t: metrics.pull_request_active_repos_24h(
        t.detail("PullRequestEvent", True), t.as_of
    ),
    "top_committers_24h": lambda t: metrics.top_committers_24h(t.detail("PushEvent", True), t.as_of),
    "top_languages_24h": lambda t: activity.top_languages_24h(t.events(True), t.as_of),
    "org_activity_24h": lambda t: activity.org_activity_24h(t.events(True), t.as_of),
    "detail_parse_coverage": _coverage,
    "ingest_hourly_status": lambda t: quality.ingest_hourly_status(t.log()),
    "failed_ingest_hours": lambda t: quality.failed_ingest_hours(t.log()),
    "event_hourly_quality": lambda t: quality.event_hourly_quality(t.events()),
    "event_field_null_rate": lambda t: quality.event_field_null_rate(t.events()),
    "repo_rename_report": lambda t: quality.repo_rename_report(t.events()),
    "language_event_trend": lambda t: activity.language_event_trend(t.events()),
    "developer_event_mix": lambda t: activity.developer_event_mix(t.events()),
    "issue_open_close_trend": lambda t: activity.issue_open_close_trend(t.detail("IssuesEvent")),
    "repo_commit_daily_trend": lambda t: activity.repo_commit_daily_trend(t.detail("PushEvent")),
    "repo_star_growth_daily": lambda t: activity.repo_star_growth_daily(t.events()),
    "pr_change_volume_by_repo": lambda t: activity.pr_change_volume_by_repo(t.detail("PullRequestEvent")),
    "pull_request_lifecycle": lambda t: activity.pull_request_lifecycle(t.detail("PullRequestEvent")),
    "repo_owner_activity_24h": lambda t: activity.repo_owner_activity_24h(t.events(True), t.as_of),
    "filtered_top_repos": lambda t: metrics.filtered_top_repos(t.events(True), t.as_of),
    "approx_active_repos_24h": lambda t: metrics.approx_active_repos_24h(t.events(True), t.as_of),
    "detail_referential_check": lambda t: quality.detail_orphans(t.detail("PushEvent"), t.events()),
}

#: Reports that also read the landing lines.
LANDING_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "duplicate_event_report": lambda t: landing.duplicate_event_report(t.checked, t.raw()),
    "late_event_report": lambda t: landing.late_event_report(t.checked),
    "ingest_lag_monitor": lambda t: landing.ingest_lag_monitor(t.lines, t.log()),
    "missing_hour_report": lambda t: landing.missing_hour_report(t.wh.spark, t.checked, t.log(), *t.span()),
    "redelivery_diff": lambda t: landing.redelivery_diff(t.checked, t.raw().withColumnRenamed("raw_event", "doc")),
}


#: Further names of views.
ALIASES = {"event_detail_parse_coverage": "detail_parse_coverage"}


def _anomalies(t: Tables) -> DataFrame:
    """Over all hours that have a whole day before them."""
    first, last = map(datetime.fromisoformat, t.span())
    return activity.hourly_anomaly_detection(t.events(), first + timedelta(days=1), last)


#: Reports that the hourly run stores but that are no views: rollups, which are tables anyway,
#: and what takes several jobs to plan.
STORED_REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "daily_repo_activity": lambda t: t.wh.read("daily_repo_activity"),
    "daily_developer_activity": lambda t: t.wh.read("daily_developer_activity"),
    "approx_daily_active_developers": lambda t: activity.approx_daily_active_developers(t.events()),
    "hourly_anomaly_detection": _anomalies,
    "fork_lineage": lambda t: lineage.fork_lineage(t.detail("ForkEvent")),
}


def register_views(spark: SparkSession, wh: Warehouse, as_of=None) -> list[str]:
    """Register every report on the warehouse as a temporary view; returns the view names.

    Views follow all writes of this application, through whatever warehouse object. Another
    application's writes are seen after the views are registered again."""
    tables = Tables(wh, as_of)
    for name, plan in REPORTS.items():
        plan(tables).createOrReplaceTempView(name)
    for alias, name in ALIASES.items():
        spark.table(name).createOrReplaceTempView(alias)
    return [*REPORTS, *ALIASES]


def compare_views(spark: SparkSession, wh: Warehouse, views: list[str], as_of=None) -> DataFrame:
    """Read registered views by name and compare them with their plans over the tables as they
    are stored now: ``view_name``, ``row_count`` and ``wrong_rows``, missing and extra rows added."""
    now = Tables(wh, as_of, live=False)
    rows = spark.createDataFrame([(name, None, 0, 0) for name in views], "view_name string, row string, read long, stored long")
    for name in views:
        for df, marks in ((spark.table(name), (1, 0)), (REPORTS[name](now), (0, 1))):
            text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
            rows = rows.union(df.select(F.lit(name), text, *map(F.lit, marks)))
    counted = rows.groupBy("view_name", "row").agg(F.sum("read").alias("read"), F.sum("stored").alias("stored"))
    return counted.groupBy("view_name").agg(
        F.sum("read").alias("row_count"), F.sum(F.abs(F.col("read") - F.col("stored"))).alias("wrong_rows")
    )


def init_catalog(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Create the tables (idempotently) and the named views; list both with row counts."""
    wh = ingest_job.init_warehouse(spark, root)
    views = register_views(spark, wh, as_of)
    parts = []
    for name in sorted(n for n in wh_tables()):
        parts.append(wh.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit("table").alias("kind"), "row_count"
        ))
    for name in views:
        parts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("name"), F.lit("view").alias("kind"), "row_count"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def wh_tables() -> list[str]:
    return [
        "raw_events",
        "events",
        "ingest_log",
        "quarantine",
        "daily_repo_activity",
        "daily_developer_activity",
        "changed_events",
        "refreshed_loads",
        *[t for t, _ in schemas.DETAIL_TABLES.values()],
    ]


#: Stored daily aggregates and their plans over the fact table.
ROLLUPS = {
    "daily_repo_activity": activity.daily_repo_activity,
    "daily_developer_activity": activity.daily_developer_activity,
}

REFRESHED_DATES = (
    "event_date date, new_event_count long, detail_rows_written long, repo_rows_changed long, developer_rows_changed long"
)


def _mark_refreshed(wh: Warehouse, loads: DataFrame) -> None:
    wh.append("refreshed_loads", loads.select("load_id", F.current_timestamp().alias("refreshed_at")))


def full_refresh(spark: SparkSession, wh: Warehouse) -> None:
    """Backfill all details and recompute all rollups; later refreshes start from here."""
    loads = wh.stage(wh.read("changed_events").select("load_id").union(spark.range(1).select(F.lit("all"))).distinct(), "loads")
    # Staged through an object of its own, because the backfill deletes what ``wh`` staged.
    backfill_job.backfill(spark, Warehouse(spark, wh.root))
    for name, plan in ROLLUPS.items():
        wh.replace_partitions(name, plan(wh.read("events")))
    _mark_refreshed(wh, loads)
    wh.release_staging()


def incremental_refresh(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Bring details and rollups up to date with the loads since the last refresh.

    Details are written for changed events only, and rollups only for their dates; files of
    other dates stay as they are. Returns one row per date that has new events, with the new
    events, their details, and the rollup rows that are new or have other values. Running it
    again without a load, or after a stop at any point, stores nothing twice."""
    changed = wh.read("changed_events").join(wh.read("refreshed_loads"), "load_id", "left_anti")
    changed = wh.stage(changed, "changed-events")
    days = changed.groupBy().agg(F.collect_set("event_date").alias("events"), F.collect_set("archive_date").alias("archives")).first()
    if not days["events"]:
        wh.release_staging()
        return spark.createDataFrame([], REFRESHED_DATES)

    events = wh.read("events").where(F.col("event_date").isin(days["events"]))
    # A load that stopped may have noted events that it did not store.
    stored = changed.groupBy("id").agg(F.max("is_new").alias("is_new")).join(events.select("id", "event_date", "type"), "id")
    stored = wh.stage(stored, "changed-stored")
    raw = wh.read("raw_events").where(F.col("archive_date").isin(days["archives"]) & F.col("type").isin(schemas.SUPPORTED_TYPES))
    raw = wh.stage(raw.join(stored.select("id"), "id", "left_semi").withColumnRenamed("raw_event", "doc"), "changed-raw")
    for event_type, (table, _) in schemas.DETAIL_TABLES.items():
        wh.add_rows(table, detail_rows(raw, event_type), "event_id")

    new = stored.where("is_new").groupBy("event_date").agg(
        F.count(F.lit(1)).alias("new_event_count"), F.count_if(F.col("type").isin(schemas.SUPPORTED_TYPES)).alias("detail_rows_written")
    )
    dates = changed.select("event_date").distinct()
    for (name, plan), counted in zip(ROLLUPS.items(), ["repo_rows_changed", "developer_rows_changed"], strict=True):
        fresh = wh.stage(plan(events), name)
        before = wh.read(name).where(F.col("event_date").isin(days["events"])).select(fresh.columns)
        new = new.join(fresh.exceptAll(before).groupBy("event_date").agg(F.count(F.lit(1)).alias(counted)), "event_date", "left")
        new = wh.stage(new.na.fill(0), f"{name}-changes")
        wh.replace_partitions(name, fresh, dates)
    _mark_refreshed(wh, changed.select("load_id").distinct())
    wh.release_staging(keep=(new,))
    return new


def refresh(spark: SparkSession, wh: Warehouse, lines: DataFrame, as_of=None) -> DataFrame:
    """Load, bring details and rollups up to date, and recompute every report at one instant.

    Returns one row per report with the rows it holds and its instant.
    """
    try:
        ingest_job.ingest(spark, wh, lines)
    except ingest_job.IngestFailed:
        pass
    if wh.read("refreshed_loads").isEmpty():
        full_refresh(spark, wh)
    else:
        incremental_refresh(spark, wh)
    register_views(spark, wh, as_of)
    checked = wh.stage(landing.checked_lines(lines), "checked-lines")
    tables = Tables(wh, as_of or datetime.now(timezone.utc), lines, checked=checked)
    stamp = instant(tables.as_of)
    counts = spark.createDataFrame([], "report string, row_count long, as_of timestamp")
    for name, plan in (REPORTS | STORED_REPORTS | LANDING_REPORTS).items():
        path = f"{wh.root}/reports/{name}"
        plan(tables).withColumn("as_of", stamp).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
        counts = counts.union(written.select(F.lit(name), "row_count", stamp))
    wh.release_staging()
    return counts
