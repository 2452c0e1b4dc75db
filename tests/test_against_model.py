"""Spark results against the pure-Python model on the sf0.01 snapshot."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from eventide import queries as q
from tests import brute
from tests.helpers import assert_same, rows

AS_OF = datetime(2025, 3, 14, 12, tzinfo=timezone.utc)
WINDOW = AS_OF - timedelta(hours=24)
DAY_START = datetime(2025, 3, 13, 16, tzinfo=timezone.utc)


def test_line_validation(spark, small_dir, model):
    actual = rows(q.line_validation(spark, small_dir))
    valid_hours = model.hour_valid()
    expected = [
        {
            "archive_file": ln.archive_file,
            "line_no": ln.line_no,
            "archive_hour": ln.archive_hour,
            "event_id": ln.event_id if ln.doc is not None else None,
            "created_at": ln.created_at if ln.doc is not None else None,
            "reject_reason": ln.reject_reason,
            "hour_valid": valid_hours[ln.archive_hour],
        }
        for ln in model.lines
    ]
    assert_same(actual, expected, ("archive_file", "line_no"))


def test_nul_scrub(spark, small_dir, model):
    actual = rows(q.nul_scrub(spark, small_dir))
    expected = [
        {"archive_file": ln.archive_file, "line_no": ln.line_no, "event_id": ln.event_id, "nul_count": ln.nul_count}
        for ln in model.lines
        if ln.reject_reason is None and ln.nul_count > 0
    ]
    assert expected, "the snapshot is expected to hold NUL characters"
    assert_same(actual, expected, ("archive_file", "line_no"))


def test_raw_projection_documents(spark, small_dir, model):
    actual = rows(q.raw_projection(spark, small_dir))
    by_key = {(ln.archive_file, ln.line_no): ln for ln in model.lines if ln.reject_reason is None}
    assert len(actual) == len(by_key)
    for r in actual:
        ln = by_key[(r["archive_file"], r["line_no"])]
        assert r["id"] == ln.event_id
        assert json.loads(r["raw_event"]) == ln.doc


def test_fact_table(spark, small_dir, model):
    actual = rows(q.fact_sink_first_write(spark, small_dir))
    assert_same(actual, model.events(), ("id",))


def test_fact_plan_matches_written_table(spark, small_dir, model):
    from eventide.snapshot import Snapshot

    actual = rows(Snapshot(spark, small_dir).events())
    assert_same(actual, model.events(), ("id",))


def test_raw_table(spark, small_dir, model):
    actual = rows(q.raw_sink_first_write(spark, small_dir))
    expected = [
        {"id": r["id"], "archive_hour": r["archive_hour"], "type": r["type"], "created_at": r["created_at"]}
        for r in model.raw()
    ]
    assert_same([{k: r[k] for k in ("id", "archive_hour", "type", "created_at")} for r in actual], expected, ("id",))
    docs = {r["id"]: r["doc"] for r in model.raw()}
    for r in actual:
        assert json.loads(r["raw_event"]) == docs[r["id"]]


@pytest.mark.parametrize("event_type", list(brute.DETAILS))
def test_detail_extracts(spark, small_dir, model, event_type):
    fn = {
        "PushEvent": q.push_detail_extract,
        "WatchEvent": q.watch_detail_extract,
        "ForkEvent": q.fork_detail_extract,
        "IssuesEvent": q.issues_detail_extract,
        "PullRequestEvent": q.pull_request_detail_extract,
    }[event_type]
    actual = [{k: v for k, v in r.items() if k != "parsed_at"} for r in rows(fn(spark, small_dir))]
    if event_type == "IssuesEvent":
        for r in actual:
            r["labels"] = json.loads(r["labels"])
    expected = [brute.DETAILS[event_type](r) for r in model.raw() if r["type"] == event_type]
    for e in expected:
        if "commit_shas" in e:
            e["commit_shas"] = tuple(e["commit_shas"])
    assert_same(actual, expected, ("event_id",))


def _leaderboard(events, keys, measures, order, k=100):
    groups = defaultdict(list)
    for e in events:
        groups[tuple(e[c] for c in keys)].append(e)
    out = []
    for key, es in groups.items():
        rec = dict(zip(keys, key))
        for name, fn in measures.items():
            rec[name] = fn(es)
        out.append(rec)

    def sort_key(r):
        parts = [tuple(-_num(r[c]) for c in order)]
        parts.append(tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in keys))
        return parts

    return sorted(out, key=sort_key)[:k]


def _num(v):
    if isinstance(v, datetime):
        return v.timestamp()
    return v


def _distinct(col):
    return lambda es: len({e[col] for e in es if e[col] is not None})


def test_top_active_repos(spark, small_dir, model):
    events = [e for e in model.events() if e["created_at"] >= WINDOW and e["repo_id"] is not None]
    expected = _leaderboard(
        events,
        ("repo_id", "repo_name"),
        {
            "event_count": len,
            "active_developer_count": _distinct("actor_id"),
            "latest_event_at": lambda es: max(e["created_at"] for e in es),
        },
        ("event_count", "active_developer_count", "latest_event_at"),
    )
    actual = rows(q.top_active_repos_24h(spark, small_dir))
    assert actual == expected


def test_top_active_developers(spark, small_dir, model):
    events = [e for e in model.events() if e["created_at"] >= WINDOW and e["actor_id"] is not None]
    expected = _leaderboard(
        events,
        ("actor_id", "actor_login"),
        {
            "event_count": len,
            "touched_repo_count": _distinct("repo_id"),
            "latest_event_at": lambda es: max(e["created_at"] for e in es),
        },
        ("event_count", "touched_repo_count", "latest_event_at"),
    )
    assert rows(q.top_active_developers_24h(spark, small_dir)) == expected


def test_today_summaries(spark, small_dir, model):
    today = [e for e in model.events() if e["created_at"] >= DAY_START]
    [a] = rows(q.today_actor_repo_summary(spark, small_dir))
    assert a == {
        "today_developer_count": len({e["actor_id"] for e in today if e["actor_id"] is not None}),
        "today_repo_count": len({e["repo_id"] for e in today if e["repo_id"] is not None}),
    }
    [b] = rows(q.today_event_summary(spark, small_dir))
    assert b == {
        "today_event_count": len(today),
        "first_event_at": min(e["created_at"] for e in today),
        "latest_event_at": max(e["created_at"] for e in today),
    }


def test_latest_events(spark, small_dir, model):
    expected = sorted(model.events(), key=lambda e: (e["created_at"], e["id"]), reverse=True)[:200]
    actual = rows(q.latest_events(spark, small_dir))
    assert [r["id"] for r in actual] == [e["id"] for e in expected]


def test_type_distribution_and_hourly_trend(spark, small_dir, model):
    window = [e for e in model.events() if e["created_at"] >= WINDOW]
    dist = defaultdict(list)
    for e in window:
        dist[e["type"]].append(e)
    expected = [
        {
            "type": t,
            "event_count": len(es),
            "developer_count": _distinct("actor_id")(es),
            "repo_count": _distinct("repo_id")(es),
        }
        for t, es in dist.items()
    ]
    assert_same(rows(q.event_type_distribution_24h(spark, small_dir)), expected, ("type",))
    hours = defaultdict(list)
    for e in window:
        hours[e["created_at"].replace(minute=0, second=0, microsecond=0)].append(e)
    expected = [
        {
            "event_hour": h,
            "event_count": len(es),
            "developer_count": _distinct("actor_id")(es),
            "repo_count": _distinct("repo_id")(es),
        }
        for h, es in hours.items()
    ]
    assert_same(rows(q.event_hourly_trend_24h(spark, small_dir)), expected, ("event_hour",))


def test_null_rate(spark, small_dir, model):
    events = model.events()
    actual = {r["field_name"]: r for r in rows(q.event_field_null_rate(spark, small_dir))}
    assert len(actual) == 10
    for f, r in actual.items():
        nulls = sum(1 for e in events if e[f] is None)
        assert r["null_count"] == nulls and r["total_count"] == len(events)
        assert abs(r["null_rate"] - round(nulls / len(events) + 1e-12, 4)) < 1e-9


def test_star_rankings(spark, small_dir, model):
    stars = [
        e
        for e in model.events()
        if e["created_at"] >= WINDOW and e["type"] == "WatchEvent" and e["action"] == "started" and e["repo_id"] is not None
    ]
    expected = _leaderboard(
        stars,
        ("repo_id", "repo_name"),
        {
            "star_count": len,
            "starring_developer_count": _distinct("actor_id"),
            "latest_star_at": lambda es: max(e["created_at"] for e in es),
        },
        ("star_count", "latest_star_at"),
    )
    assert rows(q.top_starred_repos_24h(spark, small_dir)) == expected


def test_pull_request_ranking(spark, small_dir, model):
    pulls = [
        brute.pull_request_detail(r)
        for r in model.raw()
        if r["type"] == "PullRequestEvent" and r["created_at"] >= WINDOW
    ]
    expected = _leaderboard(
        pulls,
        ("repo_id", "repo_name"),
        {
            "pull_request_event_count": len,
            "opened_count": lambda es: sum(e["action"] == "opened" for e in es),
            "closed_count": lambda es: sum(e["action"] == "closed" for e in es),
            "merged_count": lambda es: sum(e["merged"] is True for e in es),
            "developer_count": _distinct("actor_id"),
            "latest_pull_request_event_at": lambda es: max(e["created_at"] for e in es),
        },
        ("pull_request_event_count", "opened_count", "latest_pull_request_event_at"),
    )
    assert rows(q.pull_request_active_repos_24h(spark, small_dir)) == expected


def test_ingest_log_rows(spark, small_dir, model):
    actual = {r["archive_hour"]: r for r in rows(q.archive_ingest(spark, small_dir))}
    valid = model.hour_valid()
    log = {r["archive_hour"]: r["status"] for r in model.log}
    landed = set(valid)
    selected = (landed | {h for h, s in log.items() if s == "failed"}) - {h for h, s in log.items() if s == "success"}
    assert set(actual) == selected
    stored = {r["id"] for r in model.stored}
    firsts = {}
    for ln in sorted(model.lines, key=lambda ln: (ln.archive_hour, ln.line_no)):
        if ln.archive_hour in selected and ln.reject_reason is None and valid[ln.archive_hour]:
            firsts.setdefault(ln.event_id, ln.archive_hour)
    inserted = defaultdict(int)
    for eid, h in firsts.items():
        if eid not in stored:
            inserted[h] += 1
    counts = defaultdict(int)
    for ln in model.lines:
        counts[ln.archive_hour] += 1
    for h, r in actual.items():
        ok = h in valid and valid[h]
        assert r["status"] == ("success" if ok else "failed"), h
        assert (r["error_message"] is None) == ok
        if ok:
            assert r["event_count"] == counts[h]
            assert r["inserted_count"] == inserted[h] == r["raw_inserted_count"], h
        else:
            assert r["inserted_count"] == 0 and r["raw_inserted_count"] == 0
