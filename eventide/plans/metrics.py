"""Activity metrics over the event fact table and the detail tables.

Each function takes the table(s) and the reporting instant ``as_of`` and returns a
DataFrame. Window filters are ``created_at >= as_of - 24 hours`` with no upper bound,
so later events still count, and the day starts at midnight Asia/Shanghai. Groups are
``(id, name)`` exactly as stored, so a renamed repository or developer gives two rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.plans.common import (
    FEED_SIZE,
    LEADERBOARD_SIZE,
    distinct_count,
    since_local_midnight,
    top,
    trailing,
)

AsOf = datetime | str | None

FEED_COLUMNS = [
    "id",
    "type",
    "action",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
    "org_login",
    "language",
    "created_at",
]


def today_actor_repo_summary(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Distinct developers and repositories since local midnight; always one row."""
    return events.where(since_local_midnight(as_of)).agg(
        distinct_count("actor_id").alias("today_developer_count"),
        distinct_count("repo_id").alias("today_repo_count"),
    )


def today_event_summary(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Events since local midnight with the first and latest time; always one row."""
    return events.where(since_local_midnight(as_of)).agg(
        F.count(F.lit(1)).alias("today_event_count"),
        F.min("created_at").alias("first_event_at"),
        F.max("created_at").alias("latest_event_at"),
    )


def top_active_repos_24h(events: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    grouped = (
        events.where(trailing(as_of) & F.col("repo_id").isNotNull())
        .groupBy("repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("actor_id").alias("active_developer_count"),
            F.max("created_at").alias("latest_event_at"),
        )
    )
    order = [F.desc("event_count"), F.desc("active_developer_count"), F.desc("latest_event_at")]
    return top(grouped, order, ["repo_id", "repo_name"], k)


def top_active_developers_24h(events: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    grouped = (
        events.where(trailing(as_of) & F.col("actor_id").isNotNull())
        .groupBy("actor_id", "actor_login")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("repo_id").alias("touched_repo_count"),
            F.max("created_at").alias("latest_event_at"),
        )
    )
    order = [F.desc("event_count"), F.desc("touched_repo_count"), F.desc("latest_event_at")]
    return top(grouped, order, ["actor_id", "actor_login"], k)


def _stars(df: DataFrame, count_name: str, dev_name: str, latest_name: str) -> DataFrame:
    return df.groupBy("repo_id", "repo_name").agg(
        F.count(F.lit(1)).alias(count_name),
        distinct_count("actor_id").alias(dev_name),
        F.max("created_at").alias(latest_name),
    )


def top_starred_repos_24h(events: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Stars from the fact table; events without a repository id are dropped."""
    starred = events.where(
        trailing(as_of)
        & (F.col("type") == "WatchEvent")
        & (F.col("action") == "started")
        & F.col("repo_id").isNotNull()
    )
    grouped = _stars(starred, "star_count", "starring_developer_count", "latest_star_at")
    return top(grouped, [F.desc("star_count"), F.desc("latest_star_at")], ["repo_id", "repo_name"], k)


def latest_events(events: DataFrame, k: int = FEED_SIZE) -> DataFrame:
    """The live feed: the ``k`` events with the greatest ``(created_at, id)``."""
    return events.select(FEED_COLUMNS).orderBy(F.desc("created_at"), F.desc("id")).limit(k)


def latest_stored_events(events: DataFrame) -> DataFrame:
    """:func:`latest_events` of a table partitioned by ``event_date``. Rows are read from the newest
    days that together hold enough of them; of other days only the row counts in file footers."""
    per_day = events.groupBy("event_date").agg(F.count(F.lit(1)).alias("n"))
    newest_first = Window.orderBy(F.desc("event_date")).rowsBetween(Window.unboundedPreceding, 0)
    enough = per_day.withColumn("n", F.sum("n").over(newest_first)).where(F.col("n") >= FEED_SIZE)
    first_day = F.coalesce(enough.agg(F.max("event_date")).scalar(), F.lit("0001-01-01").cast("date"))
    return latest_events(events.where(F.col("event_date") >= first_day))


def event_type_distribution_24h(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    return (
        events.where(trailing(as_of))
        .groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("actor_id").alias("developer_count"),
            distinct_count("repo_id").alias("repo_count"),
        )
        .orderBy(F.desc("event_count"), F.col("type").asc_nulls_last())
    )


def event_hourly_trend_24h(events: DataFrame, as_of: AsOf = None) -> DataFrame:
    return (
        events.where(trailing(as_of))
        .groupBy(F.date_trunc("hour", "created_at").alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("actor_id").alias("developer_count"),
            distinct_count("repo_id").alias("repo_count"),
        )
        .orderBy("event_hour")
    )


# Detail metrics: the repository id may be NULL and then forms its own group.


def push_active_repos_24h(push: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    grouped = (
        push.where(trailing(as_of))
        .groupBy("repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("push_event_count"),
            F.coalesce(F.sum("commit_count"), F.lit(0)).cast("bigint").alias("commit_count"),
            distinct_count("actor_id").alias("developer_count"),
            F.max("created_at").alias("latest_push_at"),
        )
    )
    order = [F.desc("commit_count"), F.desc("push_event_count"), F.desc("latest_push_at")]
    return top(grouped, order, ["repo_id", "repo_name"], k)


def starred_repos_detail_24h(watch: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    starred = watch.where(trailing(as_of) & (F.col("action") == "started"))
    grouped = _stars(starred, "star_count", "starring_developer_count", "latest_star_at")
    return top(grouped, [F.desc("star_count"), F.desc("latest_star_at")], ["repo_id", "repo_name"], k)


def forked_repos_24h(fork: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    grouped = _stars(fork.where(trailing(as_of)), "fork_count", "forking_developer_count", "latest_fork_at")
    return top(grouped, [F.desc("fork_count"), F.desc("latest_fork_at")], ["repo_id", "repo_name"], k)


def issue_active_repos_24h(issues: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    grouped = (
        issues.where(trailing(as_of))
        .groupBy("repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("issue_event_count"),
            F.count_if(F.col("action") == "opened").alias("opened_count"),
            F.count_if(F.col("action") == "closed").alias("closed_count"),
            distinct_count("actor_id").alias("developer_count"),
            F.max("created_at").alias("latest_issue_event_at"),
        )
    )
    order = [F.desc("issue_event_count"), F.desc("opened_count"), F.desc("latest_issue_event_at")]
    return top(grouped, order, ["repo_id", "repo_name"], k)


def pull_request_active_repos_24h(pulls: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """``merged_count`` counts events whose request is merged, whatever the action."""
    grouped = (
        pulls.where(trailing(as_of))
        .groupBy("repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("pull_request_event_count"),
            F.count_if(F.col("action") == "opened").alias("opened_count"),
            F.count_if(F.col("action") == "closed").alias("closed_count"),
            F.count_if(F.col("merged").eqNullSafe(True)).alias("merged_count"),
            distinct_count("actor_id").alias("developer_count"),
            F.max("created_at").alias("latest_pull_request_event_at"),
        )
    )
    order = [
        F.desc("pull_request_event_count"),
        F.desc("opened_count"),
        F.desc("latest_pull_request_event_at"),
    ]
    return top(grouped, order, ["repo_id", "repo_name"], k)


def top_committers_24h(push: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    grouped = (
        push.where(trailing(as_of) & F.col("actor_id").isNotNull())
        .groupBy("actor_id", "actor_login")
        .agg(
            F.count(F.lit(1)).alias("push_event_count"),
            F.coalesce(F.sum("commit_count"), F.lit(0)).cast("bigint").alias("commit_count"),
            distinct_count("repo_id").alias("repo_count"),
        )
    )
    order = [F.desc("commit_count"), F.desc("push_event_count")]
    return top(grouped, order, ["actor_id", "actor_login"], k)


def filtered_top_repos(
    events: DataFrame,
    as_of: AsOf = None,
    languages: tuple[str, ...] | None = ("Python",),
    types: tuple[str, ...] | None = ("IssuesEvent", "PullRequestEvent", "CreateEvent"),
    repo_ids: tuple[int, ...] | None = None,
    actor_ids: tuple[int, ...] | None = None,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """The repository leaderboard restricted by report filters; a filter left as None
    does not apply. Values are compared exactly."""
    filters = [
        ("language", languages),
        ("type", types),
        ("repo_id", repo_ids),
        ("actor_id", actor_ids),
    ]
    filtered = events
    for column, values in filters:
        if values is not None:
            filtered = filtered.where(F.col(column).isin(*values))
    return top_active_repos_24h(filtered, as_of, k)


def approx_distinct(col: str, lg_config_k: int = 14):
    """Estimated distinct count of non-null values with a DataSketches HLL sketch.

    Small sets are counted exactly (the sketch keeps a coupon list until it grows);
    with 2**14 buckets the relative error is about 0.8%. Sketches are mergeable, so
    partial sketches combine map-side and no group is ever gathered whole.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k))


def approx_active_repos_24h(events: DataFrame, as_of: AsOf = None, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Leaderboard with estimated developer counts, for windows too large for exact
    distinct counts. The ranking uses only exact columns."""
    grouped = (
        events.where(trailing(as_of) & F.col("repo_id").isNotNull())
        .groupBy("repo_id", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            approx_distinct("actor_id").alias("approx_developer_count"),
            F.max("created_at").alias("latest_event_at"),
        )
    )
    return top(grouped, [F.desc("event_count"), F.desc("latest_event_at")], ["repo_id", "repo_name"], k)
