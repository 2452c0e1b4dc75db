"""Schemas of the landing table and of the warehouse tables.

The warehouse keeps the whole event document as a ``VARIANT`` so that details can be
replayed later without parsing JSON text again. Report outputs render it as JSON text.
"""

from __future__ import annotations

from pyspark.sql import types as T

ARCHIVE_LINES = T.StructType(
    [
        T.StructField("archive_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

#: Raw table as it is handed over from an earlier loader: the document is JSON text.
RAW_EVENTS_TEXT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("archive_hour", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("raw_event", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

#: Raw table in the warehouse; partitioned by ``archive_date``.
RAW_EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("archive_hour", T.TimestampType(), False),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("raw_event", T.VariantType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("archive_date", T.DateType()),
    ]
)

FACT_COLUMNS = [
    "id",
    "actor_id",
    "actor_login",
    "repo_id",
    "repo_name",
    "org_id",
    "org_login",
    "type",
    "created_at",
    "action",
    "commit_id",
    "member_id",
    "language",
]

#: Event fact table; partitioned by ``event_date`` (UTC date of ``created_at``).
EVENTS = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("actor_id", T.LongType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_id", T.LongType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("org_id", T.LongType()),
        T.StructField("org_login", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampType(), False),
        T.StructField("action", T.StringType()),
        T.StructField("commit_id", T.StringType()),
        T.StructField("member_id", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

INGEST_LOG = T.StructType(
    [
        T.StructField("archive_hour", T.TimestampType(), False),
        T.StructField("archive_url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_count", T.IntegerType()),
        T.StructField("inserted_count", T.IntegerType()),
        T.StructField("raw_inserted_count", T.IntegerType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

INGEST_LOG_COLUMNS = [f.name for f in INGEST_LOG.fields]

#: Counter columns added after the first release; older logs may lack them.
LOG_COUNTERS = ["event_count", "inserted_count", "raw_inserted_count"]

QUARANTINE = T.StructType(
    [
        T.StructField("archive_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("archive_hour", T.TimestampType()),
        T.StructField("reject_reason", T.StringType()),
        T.StructField("lines_in_hour", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("quarantined_at", T.TimestampType()),
        T.StructField("archive_date", T.DateType()),
    ]
)

_COMMON = [
    T.StructField("event_id", T.LongType(), False),
    T.StructField("repo_id", T.LongType()),
    T.StructField("repo_name", T.StringType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("actor_login", T.StringType()),
    T.StructField("created_at", T.TimestampType(), False),
]
_TAIL = [
    T.StructField("parsed_at", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
]

PUSH_DETAIL = T.StructType(
    _COMMON
    + [
        T.StructField("push_id", T.LongType()),
        T.StructField("ref", T.StringType()),
        T.StructField("head", T.StringType()),
        T.StructField("before", T.StringType()),
        T.StructField("commit_count", T.IntegerType()),
        T.StructField("distinct_commit_count", T.IntegerType()),
        T.StructField("commit_shas", T.ArrayType(T.StringType())),
    ]
    + _TAIL
)
WATCH_DETAIL = T.StructType(_COMMON + [T.StructField("action", T.StringType())] + _TAIL)
FORK_DETAIL = T.StructType(
    _COMMON
    + [
        T.StructField("forkee_id", T.LongType()),
        T.StructField("forkee_full_name", T.StringType()),
        T.StructField("forkee_owner_login", T.StringType()),
        T.StructField("forkee_html_url", T.StringType()),
    ]
    + _TAIL
)
ISSUES_DETAIL = T.StructType(
    _COMMON
    + [
        T.StructField("action", T.StringType()),
        T.StructField("issue_id", T.LongType()),
        T.StructField("issue_number", T.IntegerType()),
        T.StructField("issue_title", T.StringType()),
        T.StructField("issue_state", T.StringType()),
        T.StructField("issue_author_login", T.StringType()),
        T.StructField("comments_count", T.IntegerType()),
        T.StructField("labels", T.StringType()),
    ]
    + _TAIL
)
PULL_REQUEST_DETAIL = T.StructType(
    _COMMON
    + [
        T.StructField("action", T.StringType()),
        T.StructField("pull_request_id", T.LongType()),
        T.StructField("pull_request_number", T.IntegerType()),
        T.StructField("pull_request_title", T.StringType()),
        T.StructField("pull_request_state", T.StringType()),
        T.StructField("pull_request_author_login", T.StringType()),
        T.StructField("merged", T.BooleanType()),
        T.StructField("merged_at", T.TimestampType()),
        T.StructField("additions", T.IntegerType()),
        T.StructField("deletions", T.IntegerType()),
        T.StructField("changed_files", T.IntegerType()),
        T.StructField("commits_count", T.IntegerType()),
        T.StructField("review_comments_count", T.IntegerType()),
        T.StructField("requested_reviewers_count", T.IntegerType()),
    ]
    + _TAIL
)

#: Push details as handed over from an earlier parser version (no partition column).
PUSH_DETAILS_GIVEN = T.StructType([f for f in PUSH_DETAIL.fields if f.name != "event_date"])

#: Event type -> (warehouse table name, schema).
DETAIL_TABLES = {
    "PushEvent": ("push_details", PUSH_DETAIL),
    "WatchEvent": ("watch_details", WATCH_DETAIL),
    "ForkEvent": ("fork_details", FORK_DETAIL),
    "IssuesEvent": ("issues_details", ISSUES_DETAIL),
    "PullRequestEvent": ("pull_request_details", PULL_REQUEST_DETAIL),
}

SUPPORTED_TYPES = list(DETAIL_TABLES)


def columns(schema: T.StructType, drop: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in schema.fields if f.name not in drop]
