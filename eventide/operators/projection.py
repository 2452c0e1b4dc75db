"""Projections of event documents: the raw row, the 13 fact columns and the five
typed detail rows.

Every projection is a list of column expressions over a variant ``doc`` column, so a
whole table is flattened in one scan with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions import json_fields as J


def _doc() -> Column:
    return F.col("doc")


def event_type(doc: Column | None = None) -> Column:
    """Top-level ``type`` when it is a string, else NULL."""
    return J.string_only(doc if doc is not None else _doc(), "$.type")


#: The parts of a document that the fact table holds, but for the commit.
FACT_FIELDS = (
    "type variant, actor struct<id: bigint, login: string>, repo struct<id: bigint, name: string>, "
    "org struct<id: bigint, login: string>, "
    "payload struct<action: string, member: struct<id: bigint>, repository: struct<language: string>>"
)


def fact_columns(doc: Column | None = None, id_col: str = "id", created_col: str = "created_at") -> list[Column]:
    """The 13 fact columns. ``id`` and ``created_at`` come from validated columns."""
    doc = doc if doc is not None else _doc()
    found = J.fields(doc, FACT_FIELDS)
    return [
        F.col(id_col).alias("id"),
        found["actor"]["id"].alias("actor_id"),
        found["actor"]["login"].alias("actor_login"),
        found["repo"]["id"].alias("repo_id"),
        found["repo"]["name"].alias("repo_name"),
        found["org"]["id"].alias("org_id"),
        found["org"]["login"].alias("org_login"),
        J.string_only(found["type"], "$").alias("type"),
        F.col(created_col).alias("created_at"),
        found["payload"]["action"].alias("action"),
        J.first_commit_id(doc).alias("commit_id"),
        found["payload"]["member"]["id"].alias("member_id"),
        found["payload"]["repository"]["language"].alias("language"),
    ]


def facts(raw: DataFrame) -> DataFrame:
    """Flatten raw rows (``id, created_at, doc``) into the event fact table."""
    return raw.select(fact_columns())


def raw_rows(valid_lines: DataFrame) -> DataFrame:
    """Raw-table rows of valid lines, keeping their source position."""
    return valid_lines.select(
        "archive_file",
        "line_no",
        F.col("event_id").alias("id"),
        "archive_hour",
        event_type().alias("type"),
        "created_at",
        "doc",
    )


def _common() -> list[Column]:
    DOC = _doc()
    return [
        F.col("id").alias("event_id"),
        J.lenient_long(DOC, "$.repo.id").alias("repo_id"),
        J.text(DOC, "$.repo.name").alias("repo_name"),
        J.lenient_long(DOC, "$.actor.id").alias("actor_id"),
        J.text(DOC, "$.actor.login").alias("actor_login"),
        F.col("created_at"),
    ]


def _push() -> list[Column]:
    DOC = _doc()
    shas = J.commit_shas(DOC)
    return [
        J.lenient_long(DOC, "$.payload.push_id").alias("push_id"),
        J.text(DOC, "$.payload.ref").alias("ref"),
        J.text(DOC, "$.payload.head").alias("head"),
        J.text(DOC, "$.payload.before").alias("before"),
        F.size(shas).cast("int").alias("commit_count"),
        J.lenient_int(DOC, "$.payload.distinct_size").alias("distinct_commit_count"),
        shas.alias("commit_shas"),
    ]


def _watch() -> list[Column]:
    DOC = _doc()
    return [J.text(DOC, "$.payload.action").alias("action")]


def _fork() -> list[Column]:
    DOC = _doc()
    return [
        J.lenient_long(DOC, "$.payload.forkee.id").alias("forkee_id"),
        J.text(DOC, "$.payload.forkee.full_name").alias("forkee_full_name"),
        J.text(DOC, "$.payload.forkee.owner.login").alias("forkee_owner_login"),
        J.text(DOC, "$.payload.forkee.html_url").alias("forkee_html_url"),
    ]


def _issues() -> list[Column]:
    DOC = _doc()
    return [
        J.text(DOC, "$.payload.action").alias("action"),
        J.lenient_long(DOC, "$.payload.issue.id").alias("issue_id"),
        J.lenient_int(DOC, "$.payload.issue.number").alias("issue_number"),
        J.text(DOC, "$.payload.issue.title").alias("issue_title"),
        J.text(DOC, "$.payload.issue.state").alias("issue_state"),
        J.text(DOC, "$.payload.issue.user.login").alias("issue_author_login"),
        J.lenient_int(DOC, "$.payload.issue.comments").alias("comments_count"),
        J.json_text_or_empty_array(DOC, "$.payload.issue.labels").alias("labels"),
    ]


def _pull_request() -> list[Column]:
    DOC = _doc()
    pr = "$.payload.pull_request"
    return [
        J.text(DOC, "$.payload.action").alias("action"),
        J.lenient_long(DOC, f"{pr}.id").alias("pull_request_id"),
        J.lenient_int(DOC, f"{pr}.number").alias("pull_request_number"),
        J.text(DOC, f"{pr}.title").alias("pull_request_title"),
        J.text(DOC, f"{pr}.state").alias("pull_request_state"),
        J.text(DOC, f"{pr}.user.login").alias("pull_request_author_login"),
        J.json_boolean(DOC, f"{pr}.merged").alias("merged"),
        J.iso_instant(J.string_only(DOC, f"{pr}.merged_at")).alias("merged_at"),
        J.lenient_int(DOC, f"{pr}.additions").alias("additions"),
        J.lenient_int(DOC, f"{pr}.deletions").alias("deletions"),
        J.lenient_int(DOC, f"{pr}.changed_files").alias("changed_files"),
        J.lenient_int(DOC, f"{pr}.commits").alias("commits_count"),
        J.lenient_int(DOC, f"{pr}.review_comments").alias("review_comments_count"),
        J.array_length_or_zero(DOC, f"{pr}.requested_reviewers").alias("requested_reviewers_count"),
    ]


#: Event type -> its own detail columns. This is the only place a type is routed.
DETAIL_COLUMNS = {
    "PushEvent": _push,
    "WatchEvent": _watch,
    "ForkEvent": _fork,
    "IssuesEvent": _issues,
    "PullRequestEvent": _pull_request,
}


def detail_columns(event_type_name: str) -> list[Column]:
    """The columns of one detail table but for the time of parsing."""
    return [*_common(), *DETAIL_COLUMNS[event_type_name]()]


def shaped_details(details: DataFrame, event_type_name: str, parsed_at: Column | None = None) -> DataFrame:
    """:func:`detail_columns` as rows of the detail table."""
    stamp = parsed_at if parsed_at is not None else F.current_timestamp()
    _, schema = schemas.DETAIL_TABLES[event_type_name]
    stamped = details.select("*", stamp.alias("parsed_at"), F.to_date("created_at").alias("event_date"))
    return stamped.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def detail_rows(raw: DataFrame, event_type_name: str, parsed_at: Column | None = None) -> DataFrame:
    """Detail rows for one event type from raw rows (``id, type, created_at, doc``)."""
    own = raw.where(F.col("type") == event_type_name).select(detail_columns(event_type_name))
    return shaped_details(own, event_type_name, parsed_at)
