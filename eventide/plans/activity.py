"""Activity analyses over the whole stored history: daily rollups, languages,
organisations, developer mix, star growth and hourly anomalies.

Every analysis pre-aggregates before any window function, so a window only ever
sees one row per (key, day) or (type, hour), however many events a hot repository
or bot produces.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans.common import distinct_count, instant, trailing
from eventide.plans.metrics import approx_distinct

AsOf = datetime | str | None

TYPE_COUNTS = {
    "push_count": "PushEvent",
    "watch_count": "WatchEvent",
    "fork_count": "ForkEvent",
    "issues_count": "IssuesEvent",
    "pull_request_count": "PullRequestEvent",
}


def _date() -> F.Column:
    return F.to_date("created_at").alias("event_date")


def language_event_trend(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("language").isNotNull())
        .groupBy(_date(), "language")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("repo_id").alias("repo_count"),
            distinct_count("actor_id").alias("developer_count"),
        )
    )


def top_languages_24h(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    return (
        events.where(trailing(as_of) & F.col("language").isNotNull())
        .groupBy("language")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("repo_id").alias("repo_count"),
            distinct_count("actor_id").alias("developer_count"),
        )
        .orderBy(F.desc("event_count"), "language")
    )


def org_activity_24h(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    return (
        events.where(trailing(as_of) & F.col("org_id").isNotNull())
        .groupBy("org_id", "org_login")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("repo_id").alias("repo_count"),
            distinct_count("actor_id").alias("developer_count"),
            F.max("created_at").alias("latest_event_at"),
        )
        .orderBy(F.desc("event_count"), "org_id", F.col("org_login").asc_nulls_last())
    )


def developer_event_mix(events: DataFrame) -> DataFrame:
    """Per developer id, the split of events across the supported types."""
    counts = [F.count_if(F.col("type") == t).alias(name) for name, t in TYPE_COUNTS.items()]
    mixed = events.where(F.col("actor_id").isNotNull()).groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        *counts,
        distinct_count("repo_id").alias("repo_count"),
    )
    other = F.col("event_count") - sum((F.col(n) for n in TYPE_COUNTS), F.lit(0))
    return mixed.select(
        "actor_id", "event_count", *TYPE_COUNTS, other.alias("other_count"), "repo_count"
    )


def daily_repo_activity(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("repo_id").isNotNull())
        .groupBy(_date(), "repo_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("actor_id").alias("developer_count"),
            F.count_if(F.col("type") == "PushEvent").alias("push_count"),
            F.count_if((F.col("type") == "WatchEvent") & (F.col("action") == "started")).alias(
                "star_count"
            ),
            F.count_if(F.col("type") == "ForkEvent").alias("fork_count"),
        )
    )


def daily_developer_activity(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("actor_id").isNotNull())
        .groupBy(_date(), "actor_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("repo_id").alias("repo_count"),
            distinct_count("type").alias("type_count"),
        )
    )


def fact_enrichment(events: DataFrame) -> DataFrame:
    """Derived columns per event. A repository counts as an organisation's when the
    event carries an organisation id."""
    owner = F.when(F.instr("repo_name", "/") > 0, F.substring_index("repo_name", "/", 1))
    return events.select(
        "id",
        F.date_trunc("hour", "created_at").alias("event_hour"),
        F.to_date("created_at").alias("event_date"),
        owner.alias("repo_owner"),
        F.col("org_id").isNotNull().alias("is_org_repo"),
    )


def hourly_anomaly_detection(
    events: DataFrame,
    first_hour: AsOf = None,
    last_hour: AsOf = None,
    baseline_hours: int = 24,
    min_count: int = 10,
    sigmas: float = 3.0,
) -> DataFrame:
    """Hours whose count for a type exceeds ``mean + sigmas * std`` of that type's
    previous ``baseline_hours`` hours (population statistics, empty hours as zero).

    Counts are aggregated per (type, hour) first; a range frame over the epoch hour
    then sums counts and squares of the preceding hours, so empty hours need no rows.
    """
    hourly = (
        events.where(F.col("type").isNotNull())
        .groupBy("type", F.date_trunc("hour", "created_at").alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("event_count"))
        .withColumn("epoch", F.unix_seconds("event_hour"))
    )
    frame = (
        Window.partitionBy("type")
        .orderBy("epoch")
        .rangeBetween(-3600 * baseline_hours, -3600)
    )
    n = float(baseline_hours)
    total = F.coalesce(F.sum("event_count").over(frame), F.lit(0)).cast("double")
    squares = F.coalesce(F.sum(F.col("event_count") * F.col("event_count")).over(frame), F.lit(0)).cast(
        "double"
    )
    scored = hourly.select(
        "event_hour",
        "type",
        "event_count",
        (total / n).alias("baseline_mean"),
        F.sqrt(F.greatest(squares / n - (total / n) * (total / n), F.lit(0.0))).alias("baseline_std"),
    )
    flagged = scored.where(
        (F.col("event_count") >= min_count)
        & (F.col("event_count") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
    )
    if first_hour is not None:
        flagged = flagged.where(F.col("event_hour") >= instant(first_hour))
    if last_hour is not None:
        flagged = flagged.where(F.col("event_hour") <= instant(last_hour))
    return flagged


def pr_change_volume_by_repo(pulls: DataFrame) -> DataFrame:
    def total(c: str) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_sum")

    return (
        pulls.where(F.col("repo_id").isNotNull())
        .groupBy("repo_id")
        .agg(
            distinct_count("pull_request_id").alias("pull_request_count"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("merged").eqNullSafe(True)).alias("merged_event_count"),
            total("additions"),
            total("deletions"),
            total("changed_files"),
        )
    )


def issue_open_close_trend(issues: DataFrame) -> DataFrame:
    return issues.groupBy(_date()).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(F.col("action") == "opened").alias("opened_count"),
        F.count_if(F.col("action") == "closed").alias("closed_count"),
        F.count_if(F.col("action") == "reopened").alias("reopened_count"),
        distinct_count("repo_id").alias("repo_count"),
    )


def repo_commit_daily_trend(push: DataFrame) -> DataFrame:
    """Pushes, commits and distinct SHAs per repository per day, in one aggregate:
    SHAs are exploded with their position and row-level measures read position 0."""
    exploded = push.where(F.col("repo_id").isNotNull()).select(
        _date(), "repo_id", "actor_id", "commit_count", F.posexplode_outer("commit_shas").alias("pos", "sha")
    )
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.groupBy("event_date", "repo_id").agg(
        F.count_if(first).alias("push_event_count"),
        F.coalesce(F.sum(F.when(first, F.col("commit_count"))), F.lit(0)).cast("bigint").alias("commit_count"),
        distinct_count("sha").alias("distinct_sha_count"),
        distinct_count("actor_id").alias("developer_count"),
    )


def repo_star_growth_daily(events: DataFrame) -> DataFrame:
    daily = (
        events.where(
            (F.col("type") == "WatchEvent") & (F.col("action") == "started") & F.col("repo_id").isNotNull()
        )
        .groupBy("repo_id", _date())
        .agg(F.count(F.lit(1)).alias("star_count"))
    )
    running = Window.partitionBy("repo_id").orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("cumulative_star_count", F.sum("star_count").over(running))


def approx_daily_active_developers(events: DataFrame) -> DataFrame:
    """Daily events (exact) with HLL-sketch estimates of developers and repositories."""
    return events.groupBy(_date()).agg(
        F.count(F.lit(1)).alias("event_count"),
        approx_distinct("actor_id").alias("approx_developer_count"),
        approx_distinct("repo_id").alias("approx_repo_count"),
    )


def pull_request_lifecycle(pulls: DataFrame) -> DataFrame:
    """Per pull request id: its repository and number from its earliest event, when it
    was first opened and first closed, when it merged, and how many events it had."""
    first = F.struct("created_at", "event_id")
    return (
        pulls.where(F.col("pull_request_id").isNotNull())
        .groupBy("pull_request_id")
        .agg(
            F.min_by("repo_id", first).alias("repo_id"),
            F.min_by("pull_request_number", first).alias("pull_request_number"),
            F.min(F.when(F.col("action") == "opened", F.col("created_at"))).alias("opened_at"),
            F.min(F.when(F.col("action") == "closed", F.col("created_at"))).alias("closed_at"),
            F.max("merged_at").alias("merged_at"),
            F.count(F.lit(1)).alias("event_count"),
        )
    )


def repo_owner_activity_24h(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Owners (the part of the repository name before '/') ranked by trailing-24-hour
    events, with their active repositories and developers."""
    owner = F.when(F.instr("repo_name", "/") > 0, F.substring_index("repo_name", "/", 1))
    return (
        events.where(trailing(as_of))
        .select(owner.alias("repo_owner"), "repo_id", "actor_id")
        .where(F.col("repo_owner").isNotNull())
        .groupBy("repo_owner")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("repo_id").alias("repo_count"),
            distinct_count("actor_id").alias("developer_count"),
        )
        .orderBy(F.desc("event_count"), "repo_owner")
    )
