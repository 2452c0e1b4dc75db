"""Analyses over the whole history on small, made-up events with nulls, ties and renames."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventide.plans import fields, history
from tests.helpers import rows

EVENTS = (
    "id long, actor_id long, actor_login string, repo_id long, repo_name string, org_id long, org_login string, "
    "type string, created_at timestamp, language string"
)


def at(day, hour=0, minute=0):
    return datetime(2024, 1, day, hour, minute, tzinfo=timezone.utc)


def events(spark, items):
    """Events from dicts; columns left out are null."""
    names = [c.split()[0] for c in EVENTS.split(", ")]
    return spark.createDataFrame([tuple(i.get(n) for n in names) for i in items], EVENTS)


def test_cube_has_every_subtotal_and_keeps_null_groups_apart(spark):
    made = events(
        spark,
        [
            {"id": 1, "actor_id": 1, "repo_id": 1, "type": "PushEvent", "created_at": at(1), "language": "C"},
            {"id": 2, "actor_id": 1, "repo_id": 2, "type": "PushEvent", "created_at": at(2)},
            {"id": 3, "actor_id": 2, "repo_id": 2, "type": None, "created_at": at(2), "language": "c"},
            {"id": 4, "type": "PushEvent", "created_at": at(2)},
        ],
    )
    dimensions, flags = ("event_date", "type", "language"), ("all_dates", "all_types", "all_languages")
    got = {tuple(r[c] for c in dimensions + flags): (r["event_count"], r["developer_count"], r["repo_count"]) for r in rows(history.activity_cube(made))}
    expected = {}
    for summed in [(a, b, c) for a in (True, False) for b in (True, False) for c in (True, False)]:
        for r in made.withColumn("event_date", F.to_date("created_at")).collect():
            key = tuple(None if s else r[d] for s, d in zip(summed, dimensions, strict=True)) + summed
            expected.setdefault(key, []).append(r)
    assert got == {
        k: (len(v), len({r["actor_id"] for r in v} - {None}), len({r["repo_id"] for r in v} - {None})) for k, v in expected.items()
    }


def test_names_run_until_they_change(spark):
    items = [(1, at(1, 1), "a"), (2, at(1, 1), "a"), (3, at(1, 1, 5), "b"), (4, at(1, 3), "b"), (5, at(1, 4), "a"), (6, at(1, 5), "A")]
    made = [{"id": i, "created_at": t, "repo_id": 7, "repo_name": n, "org_id": 9} for i, t, n in items]
    made.append({"id": 8, "created_at": at(2), "actor_id": 7, "actor_login": "a"})
    got = sorted(tuple(r.values()) for r in rows(history.name_history(events(spark, made))) if r["entity_kind"] == "repo")
    assert got == [
        ("repo", 7, 1, "a", at(1, 1), at(1, 1, 5), 2),
        ("repo", 7, 3, "b", at(1, 1, 5), at(1, 4), 2),
        ("repo", 7, 5, "a", at(1, 4), at(1, 5), 1),
        ("repo", 7, 6, "A", at(1, 5), None, 1),
    ]
    others = [r for r in rows(history.name_history(events(spark, made))) if r["entity_kind"] != "repo"]
    assert [(r["entity_kind"], r["first_event_id"], r["valid_to"]) for r in others] == [("developer", 8, None)]


def test_missing_language_is_the_latest_known(spark):
    made = events(
        spark,
        [
            {"id": 1, "repo_id": 1, "created_at": at(1)},
            {"id": 2, "repo_id": 1, "created_at": at(2), "language": "C"},
            {"id": 3, "repo_id": 1, "created_at": at(2), "language": "Go"},
            {"id": 4, "repo_id": 2, "created_at": at(3)},
            {"id": 5, "created_at": at(3), "language": "C"},
            {"id": 6, "created_at": at(3)},
        ],
    )
    got = {r["id"]: (r["language"], r["was_filled"]) for r in rows(history.repo_language_fill(made))}
    assert got == {1: ("Go", True), 2: ("C", False), 3: ("Go", False), 4: (None, False), 5: ("C", False), 6: (None, False)}


def test_retention_counts_each_developer_once_a_day(spark):
    days = [(1, 1), (1, 1), (1, 3), (2, 1), (3, 2), (3, 3), (None, 1)]
    made = events(spark, [{"id": i, "actor_id": a, "created_at": at(d, i)} for i, (a, d) in enumerate(days)])
    got = sorted(tuple(r.values()) for r in rows(history.developer_retention(made)))
    assert got == [
        (date(2024, 1, 1), 0, 2, 2, 1.0),
        (date(2024, 1, 1), 2, 2, 1, 0.5),
        (date(2024, 1, 2), 0, 1, 1, 1.0),
        (date(2024, 1, 2), 1, 1, 1, 1.0),
    ]


def raw(spark, items):
    """Stored documents from (id, type, time, document)."""
    made = spark.createDataFrame([(i, t, c, json.dumps(d)) for i, t, c, d in items], "id long, type string, created_at timestamp, text string")
    return made.select("id", "type", "created_at", F.parse_json("text").alias("doc"))


def test_first_answer_comes_from_somebody_else(spark):
    def event(i, kind, when, actor, number, action=None):
        subject = "pull_request" if kind.startswith("PullRequest") else "issue"
        return i, kind, when, {"repo": {"id": 1}, "actor": {"id": actor}, "payload": {"action": action, subject: {"number": number}}}

    made = raw(
        spark,
        [
            event(1, "IssuesEvent", at(1, 1), 5, 10, "opened"),
            event(2, "IssuesEvent", at(1, 2), 6, 10, "opened"),
            event(3, "IssueCommentEvent", at(1, 0), 7, 10),
            event(4, "IssueCommentEvent", at(1, 2), 5, 10),
            event(5, "IssueCommentEvent", at(1, 3), 7, 10),
            event(6, "PullRequestEvent", at(1, 1), None, 11, "opened"),
            event(7, "PullRequestReviewEvent", at(1, 5), 8, 11),
            event(8, "IssueCommentEvent", at(1, 4), 8, "11"),
            event(9, "IssueCommentEvent", at(1, 1), None, 11),
            event(10, "PullRequestEvent", at(1, 1), 5, 12, "opened"),
            event(11, "PullRequestEvent", at(1, 1), 5, 13, "closed"),
            event(12, "PullRequestEvent", at(1, 1), 5, None, "opened"),
        ],
    )
    got = sorted((r["item_kind"], r["item_number"], r["opened_at"], r["first_response_at"], r["response_seconds"]) for r in rows(history.first_response_time(made)))
    assert got == [
        ("issue", 10, at(1, 1), at(1, 3), 7200),
        ("pull_request", 11, at(1, 1), at(1, 4), 10800),
        ("pull_request", 12, at(1, 1), None, None),
    ]


def test_catalog_lists_fields_at_every_depth(spark):
    made = raw(
        spark,
        [
            (1, "PushEvent", at(1), {"id": "1", "payload": {"commits": [{"sha": "a"}, {"sha": None}], "n": 1.5}}),
            (2, "PushEvent", at(2), {"id": 2, "payload": {"commits": [], "ok": True}}),
            (3, None, at(3), {"id": "3", "a.b": [[1]], "a": {"b": []}}),
        ],
    )
    got = {(r["type"], r["path"], r["value_kind"]): (r["event_count"], r["first_seen_at"].day, r["last_seen_at"].day) for r in rows(fields.payload_field_catalog(made))}
    assert got == {
        ("PushEvent", "id", "string"): (1, 1, 1),
        ("PushEvent", "id", "number"): (1, 2, 2),
        ("PushEvent", "payload", "object"): (2, 1, 2),
        ("PushEvent", "payload.commits", "array"): (2, 1, 2),
        ("PushEvent", "payload.commits[]", "object"): (1, 1, 1),
        ("PushEvent", "payload.commits[].sha", "string"): (1, 1, 1),
        ("PushEvent", "payload.commits[].sha", "null"): (1, 1, 1),
        ("PushEvent", "payload.n", "number"): (1, 1, 1),
        ("PushEvent", "payload.ok", "boolean"): (1, 2, 2),
        (None, "id", "string"): (1, 3, 3),
        (None, "a", "object"): (1, 3, 3),
        (None, "a.b", "array"): (1, 3, 3),
        (None, "a.b[]", "array"): (1, 3, 3),
        (None, "a.b[][]", "number"): (1, 3, 3),
    }


def test_sessions_end_after_more_than_half_an_hour(spark):
    minutes = [(1, 0, 7), (1, 30, 8), (1, 61, 7), (1, 61, None), (1, 89, 9), (1, 119, 9), (2, 10, None), (2, 10, None), (None, 5, 7)]
    made = events(spark, [{"id": i, "actor_id": a, "repo_id": r, "created_at": at(1, m // 60, m % 60)} for i, (a, m, r) in enumerate(minutes)])
    got = sorted(tuple(r.values()) for r in rows(history.developer_sessions(made)))
    assert got == [(1, at(1, 0), at(1, 0, 30), 2, 2), (1, at(1, 1, 1), at(1, 1, 59), 4, 2), (2, at(1, 0, 10), at(1, 0, 10), 2, 0)]


def test_trailing_days_count_everybody_once(spark):
    times = [(at(1, 0), 1, 1), (at(1, 0, 59), 1, 2), (at(1, 5), 1, None), (at(2, 4, 1), 2, 1), (at(5, 0), None, None)]
    made = events(spark, [{"id": i, "actor_id": a, "repo_id": r, "created_at": t} for i, (t, a, r) in enumerate(times)])
    want = {}
    for hour in range(24 * 8):
        end = at(1) + timedelta(hours=hour)
        held = [(a, r) for t, a, r in times if end - timedelta(hours=24) <= t < end]
        if held:
            want[end] = (len(held), len({a for a, _ in held} - {None}), len({r for _, r in held} - {None}))
    got = {r["window_end"]: (r["event_count"], r["developer_count"], r["repo_count"]) for r in rows(history.trailing_24h_history(made))}
    assert got == want


def test_days_become_complete_as_events_arrive(spark):
    days = [(1, 1), (1, 1), (1, 3), (1, 2), (2, 1)]
    made = spark.createDataFrame([(at(e, 23), at(a, 1)) for e, a in days], "created_at timestamp, arrived_at timestamp")
    got = sorted(tuple(r.values()) for r in rows(history.daily_figures_completeness(made)))
    first, second, third = (date(2024, 1, d) for d in (1, 2, 3))
    assert got == [(first, first, 2, 2, 0.5), (first, second, 1, 3, 0.75), (first, third, 1, 4, 1.0), (second, first, 1, 1, 1.0)]
