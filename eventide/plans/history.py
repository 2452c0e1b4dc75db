"""Analyses that follow repositories, developers and discussions through the whole history.

Each one first shrinks the events to what it follows (a name per hour, a date per developer,
a step of a discussion), so neither a busy bot nor a popular repository fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide import session
from eventide.functions import json_fields as J
from eventide.plans.common import distinct_count, whole_seconds


def activity_cube(events: DataFrame) -> DataFrame:
    """Events, developers and repositories by date, type and language, with every subtotal.

    A dimension that is summed up is null and has its ``all_`` flag set; a null without the
    flag is a group of its own. Events are first counted per developer and repository, so
    the eight levels are built from far fewer rows."""
    dimensions = ["event_date", "type", "language"]
    counted = (
        events.select(F.to_date("created_at").alias("event_date"), "type", "language", "actor_id", "repo_id")
        .groupBy(*dimensions, "actor_id", "repo_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flags = {"all_dates": "event_date", "all_types": "type", "all_languages": "language"}
    return (
        counted.cube(*dimensions)
        .agg(
            *[(F.grouping(dimension) == 1).alias(flag) for flag, dimension in flags.items()],
            F.sum("n").alias("event_count"),
            distinct_count("actor_id").alias("developer_count"),
            distinct_count("repo_id").alias("repo_count"),
        )
        .select(*dimensions, *flags, "event_count", "developer_count", "repo_count")
    )


def first_response_time(raw: DataFrame) -> DataFrame:
    """Per opened issue and pull request: the first answer by somebody other than its opener.

    Comments on pull requests are stored as issue comments, so a comment may answer either.
    The steps of all discussions are written once as narrow rows; openings and answers are
    both taken from there."""
    doc, kind = F.col("doc"), F.col("type")
    opened = J.text(doc, "$.payload.action") == "opened"
    issue = J.lenient_long(doc, "$.payload.issue.number")
    pull = J.lenient_long(doc, "$.payload.pull_request.number")

    def step(when: Column, item_kind: str, number: Column, opens: bool) -> Column:
        return F.when(when, F.struct(F.lit(item_kind).alias("item_kind"), number.alias("item_number"), F.lit(opens).alias("opens")))

    steps = F.array_compact(
        F.array(
            step((kind == "IssuesEvent") & opened, "issue", issue, True),
            step((kind == "PullRequestEvent") & opened, "pull_request", pull, True),
            step(kind == "IssueCommentEvent", "issue", issue, False),
            step(kind == "IssueCommentEvent", "pull_request", issue, False),
            step(kind == "PullRequestReviewEvent", "pull_request", pull, False),
        )
    )
    session.checkpoint_root(raw.sparkSession)
    discussions = (
        raw.where(kind.isin("IssuesEvent", "PullRequestEvent", "IssueCommentEvent", "PullRequestReviewEvent"))
        .select(
            "id",
            "created_at",
            J.lenient_long(doc, "$.repo.id").alias("repo_id"),
            J.lenient_long(doc, "$.actor.id").alias("actor_id"),
            F.inline(steps),
        )
        .where("repo_id is not null and item_number is not null")
        .checkpoint()
    )
    item = ["repo_id", "item_kind", "item_number"]
    openings = (
        discussions.where("opens")
        .groupBy(*item)
        .agg(F.min(F.struct("created_at", "id", "actor_id")).alias("first"))
        .select(*item, F.col("first.created_at").alias("opened_at"), F.col("first.actor_id").alias("opener_id"))
    )
    answers = (
        discussions.where("not opens and actor_id is not null")
        .join(openings, item)
        .where("created_at >= opened_at and not actor_id <=> opener_id")
        .groupBy(*item)
        .agg(F.min("created_at").alias("first_response_at"))
    )
    return openings.join(answers, item, "left").select(
        *item,
        "opened_at",
        "first_response_at",
        whole_seconds(F.col("first_response_at"), F.col("opened_at")).alias("response_seconds"),
    )


def _joined_runs(rows: DataFrame, within: list[str]) -> DataFrame:
    """Join neighbouring rows with the same name. ``rows`` has ``first`` (time and id of its
    first event), ``name`` and ``event_count``; neighbours are found inside each ``within``."""
    in_order = Window.partitionBy(*within).orderBy("first")
    changed = ~F.lag("name").over(in_order).eqNullSafe(F.col("name"))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn("_run", F.sum("_changed").over(in_order))
    return numbered.groupBy(*within, "_run", "name").agg(
        F.min("first").alias("first"), F.sum("event_count").alias("event_count")
    )


def name_history(events: DataFrame) -> DataFrame:
    """The names that repositories, developers and organisations bore, one row per unbroken run.

    Runs are found inside each hour and then joined across hours, so the events of one busy
    id are spread over its hours."""
    named = {"repo": ("repo_id", "repo_name"), "developer": ("actor_id", "actor_login"), "org": ("org_id", "org_login")}
    kinds = F.array(
        *[
            F.struct(F.lit(kind).alias("entity_kind"), F.col(key).alias("entity_id"), F.col(name).alias("name"))
            for kind, (key, name) in named.items()
        ]
    )
    seen = events.select(
        F.struct("created_at", "id").alias("first"),
        F.date_trunc("hour", "created_at").alias("hour"),
        F.lit(1).cast("bigint").alias("event_count"),
        F.inline(kinds),
    ).where("entity_id is not null and name is not null")
    entity = ["entity_kind", "entity_id"]
    runs = _joined_runs(_joined_runs(seen, [*entity, "hour"]), entity)
    return runs.select(
        *entity,
        F.col("first.id").alias("first_event_id"),
        "name",
        F.col("first.created_at").alias("valid_from"),
        F.lead("first.created_at").over(Window.partitionBy(*entity).orderBy("first")).alias("valid_to"),
        "event_count",
    )


def repo_language_fill(events: DataFrame) -> DataFrame:
    """Every event with its language; a missing one is the latest known of its repository."""
    known = (
        events.select("repo_id", F.struct("created_at", "id").alias("at"), "language")
        .groupBy("repo_id")
        .agg(F.max_by("language", F.when(F.col("language").isNotNull(), F.col("at"))).alias("_known"))
    )
    missing = F.col("language").isNull() & F.col("_known").isNotNull()
    return (
        events.select("id", "repo_id", "language")
        .join(known, "repo_id", "left")
        .select("id", "repo_id", F.coalesce("language", "_known").alias("language"), missing.alias("was_filled"))
    )


def developer_retention(events: DataFrame) -> DataFrame:
    """Of the developers first seen on a date, how many are active on each later day.

    A developer's days are gathered in one set, which grows with the calendar and not with
    the events. All developers of a cohort are active on its first day, so that day's count
    is the size of the cohort."""
    days = events.groupBy("actor_id").agg(F.collect_set(F.to_date("created_at")).alias("days"))
    active = (
        days.where("actor_id is not null")
        .select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
        .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("active_count"))
    )
    first_day = F.when(F.col("day_number") == 0, F.col("active_count"))
    return active.withColumn("cohort_size", F.max(first_day).over(Window.partitionBy("cohort_date"))).select(
        "cohort_date",
        "day_number",
        "cohort_size",
        "active_count",
        (F.col("active_count") / F.col("cohort_size")).alias("retention_rate"),
    )


def developer_sessions(events: DataFrame) -> DataFrame:
    """Each developer's events in sessions that end when nothing follows for 30 minutes.

    Events of one half hour always share a session, so they are first summed up per half
    hour and repository. A developer then has at most 48 half hours a day to put in order,
    however many events a bot makes."""
    half_hour = F.floor(F.unix_micros("created_at") / F.lit(1_800_000_000))
    summed = [F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n")]
    by_repo = (
        events.where("actor_id is not null")
        .groupBy("actor_id", half_hour.alias("half_hour"), "repo_id")
        .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("n"))
    )
    in_order = Window.partitionBy("actor_id").orderBy("half_hour")
    pause = F.col("first_at") - F.lag("last_at").over(in_order)
    starts = F.when(F.coalesce(pause > F.expr("interval 30 minutes"), F.lit(True)), F.col("first_at"))
    sessions = (
        by_repo.groupBy("actor_id", "half_hour")
        .agg(*summed)
        .withColumn("starts", starts)
        .select("actor_id", "half_hour", F.last("starts", ignorenulls=True).over(in_order).alias("session_start"))
    )
    return (
        by_repo.join(sessions, ["actor_id", "half_hour"])
        .groupBy("actor_id", "session_start", "repo_id")
        .agg(*summed)
        .groupBy("actor_id", "session_start")
        .agg(F.max("last_at").alias("session_end"), F.sum("n").alias("event_count"), F.count("repo_id").alias("repo_count"))
    )


def trailing_24h_history(events: DataFrame) -> DataFrame:
    """Events, developers and repositories of the 24 hours before every full hour.

    Nobody is counted 24 times over: a developer enters the count after an active hour and
    leaves it a day later, or is taken over by the next active hour. Running totals of those
    changes give the exact figures. What is put in order grows with the calendar only."""
    whole = F.lit("event_count")
    followed = F.array(
        F.struct(whole.alias("figure"), F.lit(None).cast("bigint").alias("entity_id")),
        F.struct(F.lit("developer_count").alias("figure"), F.col("actor_id").alias("entity_id")),
        F.struct(F.lit("repo_count").alias("figure"), F.col("repo_id").alias("entity_id")),
    )
    all_events = F.col("figure") == whole
    hours = (
        events.select(F.date_trunc("hour", "created_at").alias("hour"), F.inline(followed))
        .where(all_events | F.col("entity_id").isNotNull())
        .groupBy("figure", "entity_id", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    next_active = F.lead("hour").over(Window.partitionBy("figure", "entity_id").orderBy("hour"))
    day_later = F.col("hour") + F.expr("interval 24 hours")
    counted = hours.select(
        "figure",
        "hour",
        F.when(all_events, day_later).otherwise(F.least(day_later, next_active)).alias("until"),
        F.when(all_events, F.col("n")).otherwise(F.lit(1)).alias("n"),
    )
    enters = F.struct(F.col("hour").alias("at"), F.col("n").alias("change"))
    leaves = F.struct(F.col("until").alias("at"), (-F.col("n")).alias("change"))
    figures = ["event_count", "developer_count", "repo_count"]
    changes = counted.select("figure", F.inline(F.array(enters, leaves))).groupBy("at").agg(
        *[F.coalesce(F.sum(F.when(F.col("figure") == f, F.col("change"))), F.lit(0)).alias(f) for f in figures]
    )
    by_time = Window.orderBy("at")
    hour = F.expr("interval 1 hour")
    totals = changes.select("at", F.lead("at").over(by_time).alias("until"), *[F.sum(f).over(by_time).alias(f) for f in figures])
    # Between two changes every hour has the same figures.
    return totals.where("event_count > 0").select(
        F.explode(F.sequence(F.col("at") + hour, F.col("until"), hour)).alias("window_end"), *figures
    )


def daily_figures_completeness(arrivals: DataFrame) -> DataFrame:
    """Per event date and arrival date: the events that came in, and how many of the date's
    events were known by then. ``arrivals`` has ``created_at`` and ``arrived_at`` per event."""
    arrived = arrivals.groupBy(
        F.to_date("created_at").alias("event_date"), F.to_date("arrived_at").alias("arrival_date")
    ).agg(F.count(F.lit(1)).alias("arrived_count"))
    date = Window.partitionBy("event_date")
    known = arrived.withColumn("known_count", F.sum("arrived_count").over(date.orderBy("arrival_date")))
    return known.withColumn("known_share", F.col("known_count") / F.sum("arrived_count").over(date))
