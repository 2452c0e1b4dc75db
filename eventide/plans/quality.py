"""Data-quality reports over the load log, the fact table and the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide import schemas
from eventide.plans.common import distinct_count

#: Fact columns whose null rate is reported, in report order.
NULL_RATE_FIELDS = [
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
    "org_login",
    "action",
    "commit_id",
    "member_id",
    "language",
]


def ingest_hourly_status(log: DataFrame) -> DataFrame:
    """Every load-log row with its duration (NULL while running)."""
    return log.select(
        "archive_hour",
        "archive_url",
        "status",
        "event_count",
        "inserted_count",
        "raw_inserted_count",
        "started_at",
        "finished_at",
        (F.col("finished_at") - F.col("started_at")).alias("duration"),
        "error_message",
    ).orderBy(F.desc("archive_hour"))


def failed_ingest_hours(log: DataFrame) -> DataFrame:
    return (
        log.where(F.col("status") == "failed")
        .select(
            "archive_hour",
            "archive_url",
            "event_count",
            "inserted_count",
            "raw_inserted_count",
            "error_message",
            "started_at",
            "finished_at",
        )
        .orderBy(F.desc("archive_hour"))
    )


def event_hourly_quality(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(F.date_trunc("hour", "created_at").alias("event_hour"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            distinct_count("id").alias("distinct_event_count"),
            distinct_count("actor_id").alias("developer_count"),
            distinct_count("repo_id").alias("repo_count"),
            F.count_if(F.col("actor_id").isNull()).alias("missing_actor_id_count"),
            F.count_if(F.col("repo_id").isNull()).alias("missing_repo_id_count"),
            F.count_if(F.col("type").isNull()).alias("missing_type_count"),
        )
        .orderBy(F.desc("event_hour"))
    )


def event_field_null_rate(events: DataFrame) -> DataFrame:
    """Null count and rate of ten fact columns in one scan; ten rows even when empty.

    A global aggregate always returns one row, and ``unpivot`` turns it into ten.
    """
    counts = events.agg(
        F.count(F.lit(1)).alias("total_count"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in NULL_RATE_FIELDS],
    )
    long = counts.unpivot("total_count", NULL_RATE_FIELDS, "field_name", "null_count")
    rate = F.when(F.col("total_count") == 0, F.lit(0).cast("decimal(5,4)")).otherwise(
        F.round(F.col("null_count").cast("decimal(20,0)") / F.col("total_count"), 4).cast("decimal(5,4)")
    )
    return long.select(
        "field_name", "null_count", "total_count", rate.alias("null_rate")
    ).orderBy(F.desc("null_rate"), "field_name")


def detail_parse_coverage(raw: DataFrame, details: dict[str, DataFrame]) -> DataFrame:
    """Per supported type: raw rows and how many of them each detail table holds.

    The five detail id sets are unioned with a tag and joined once on the event id,
    instead of five separate joins; every input shuffles on the same key.
    """
    tagged = None
    for event_type, (table, _) in schemas.DETAIL_TABLES.items():
        ids = details[event_type].select(F.col("event_id").alias("id")).distinct()
        ids = ids.withColumn("detail", F.lit(table))
        tagged = ids if tagged is None else tagged.unionByName(ids)
    flags = tagged.groupBy("id").pivot("detail", [t for t, _ in schemas.DETAIL_TABLES.values()]).agg(
        F.max(F.lit(1))
    )
    rows = raw.where(F.col("type").isin(*schemas.SUPPORTED_TYPES)).select("id", "type")
    joined = rows.join(flags, "id", "left")
    names = {
        "push_details": "push_detail_count",
        "watch_details": "watch_detail_count",
        "fork_details": "fork_detail_count",
        "issues_details": "issues_detail_count",
        "pull_request_details": "pull_request_detail_count",
    }
    return (
        joined.groupBy("type")
        .agg(
            F.count(F.lit(1)).alias("raw_event_count"),
            *[F.count(F.col(t)).alias(n) for t, n in names.items()],
        )
        .orderBy(F.desc("raw_event_count"))
    )


def detail_orphans(detail: DataFrame, events: DataFrame) -> DataFrame:
    """Detail rows whose event is missing from the fact table."""
    return detail.join(events.select(F.col("id").alias("event_id")), "event_id", "left_anti")


def repo_rename_report(events: DataFrame) -> DataFrame:
    """Repository ids seen under two or more names, with the first and last name."""
    named = events.where(F.col("repo_id").isNotNull() & F.col("repo_name").isNotNull())
    order = F.struct("created_at", "id")
    return named.groupBy("repo_id").agg(
        F.count_distinct("repo_name").alias("name_count"),
        F.min_by("repo_name", order).alias("first_name"),
        F.max_by("repo_name", order).alias("last_name"),
    ).where(F.col("name_count") >= 2)
