"""More reports against the pure-Python model on the sf0.01 snapshot."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timezone

from eventide import queries as q
from tests import brute
from tests.helpers import assert_same, rows

WINDOW = datetime(2025, 3, 13, 12, tzinfo=timezone.utc)


def _details(model, event_type):
    return [brute.DETAILS[event_type](r) for r in model.raw() if r["type"] == event_type]


def _distinct(values):
    return len({v for v in values if v is not None})


def test_duplicate_event_report(spark, small_dir, model):
    by_id = defaultdict(list)
    for ln in model.lines:
        if ln.reject_reason is None:
            by_id[ln.event_id].append(ln)
    stored = {r["id"] for r in model.stored}
    expected = [
        {
            "event_id": eid,
            "line_count": len(ls),
            "file_count": len({ln.archive_file for ln in ls}),
            "first_archive_hour": min(ln.archive_hour for ln in ls),
            "last_archive_hour": max(ln.archive_hour for ln in ls),
            "content_variants": len({json.dumps(ln.doc, sort_keys=True) for ln in ls}),
            "already_stored": eid in stored,
        }
        for eid, ls in by_id.items()
        if len(ls) >= 2
    ]
    assert expected
    assert_same(rows(q.duplicate_event_report(spark, small_dir)), expected, ("event_id",))


def test_redelivery_diff(spark, small_dir, model):
    stored = {r["id"]: r for r in model.stored}
    expected = [
        {
            "event_id": ln.event_id,
            "stored_archive_hour": stored[ln.event_id]["archive_hour"],
            "archive_file": ln.archive_file,
            "line_no": ln.line_no,
            "same_content": ln.doc == json.loads(stored[ln.event_id]["raw_event"]),
        }
        for ln in model.lines
        if ln.reject_reason is None and ln.event_id in stored
    ]
    assert expected
    assert_same(rows(q.redelivery_diff(spark, small_dir)), expected, ("archive_file", "line_no"))


def test_coverage_and_referential_check(spark, small_dir, model):
    raw = model.raw()
    push_ids = {r["event_id"] for r in model.push_details}
    counts = defaultdict(lambda: [0, 0])
    for r in raw:
        if r["type"] in brute.DETAILS:
            counts[r["type"]][0] += 1
            counts[r["type"]][1] += r["id"] in push_ids
    expected = [
        {
            "type": t,
            "raw_event_count": n,
            "push_detail_count": p,
            "watch_detail_count": 0,
            "fork_detail_count": 0,
            "issues_detail_count": 0,
            "pull_request_detail_count": 0,
        }
        for t, (n, p) in counts.items()
    ]
    assert_same(rows(q.detail_parse_coverage(spark, small_dir)), expected, ("type",))

    fact_ids = {r["id"] for r in raw}
    orphans = [
        {"event_id": r["event_id"], "repo_name": r["repo_name"], "created_at": brute.utc(r["created_at"]), "parsed_at": brute.utc(r["parsed_at"])}
        for r in model.push_details
        if r["event_id"] not in fact_ids
    ]
    assert orphans
    assert_same(rows(q.detail_referential_check(spark, small_dir)), orphans, ("event_id",))


def test_push_detail_upsert(spark, small_dir, model):
    new = {d["event_id"]: d for d in _details(model, "PushEvent")}
    expected = []
    for old in model.push_details:
        if old["event_id"] not in new:
            expected.append({k: (tuple(v) if isinstance(v, list) else brute.utc(v) if isinstance(v, datetime) else v) for k, v in old.items() if k != "parsed_at"})
    for d in new.values():
        expected.append({**d, "commit_shas": tuple(d["commit_shas"])})
    actual = [{k: v for k, v in r.items() if k != "parsed_at"} for r in rows(q.push_detail_upsert(spark, small_dir))]
    assert_same(actual, expected, ("event_id",))


def _upserted_push(model):
    new = {d["event_id"]: d for d in _details(model, "PushEvent")}
    table = [d for d in new.values()]
    for old in model.push_details:
        if old["event_id"] not in new:
            table.append({**old, "created_at": brute.utc(old["created_at"])})
    return table


def test_detail_leaderboards(spark, small_dir, model):
    upserted = [d for d in _upserted_push(model) if d["created_at"] >= WINDOW]
    groups = defaultdict(list)
    for d in upserted:
        groups[(d["repo_id"], d["repo_name"])].append(d)
    expected = sorted(
        (
            {
                "repo_id": k[0],
                "repo_name": k[1],
                "push_event_count": len(ds),
                "commit_count": sum(d["commit_count"] or 0 for d in ds),
                "developer_count": _distinct(d["actor_id"] for d in ds),
                "latest_push_at": max(d["created_at"] for d in ds),
            }
            for k, ds in groups.items()
        ),
        key=lambda r: (
            -r["commit_count"],
            -r["push_event_count"],
            -r["latest_push_at"].timestamp(),
            r["repo_id"] is None,
            r["repo_id"] or 0,
            r["repo_name"] is None,
            r["repo_name"] or "",
        ),
    )[:100]
    assert rows(q.push_active_repos_24h(spark, small_dir)) == expected

    push = [d for d in _details(model, "PushEvent") if d["created_at"] >= WINDOW]
    committers = defaultdict(list)
    for d in push:
        if d["actor_id"] is not None:
            committers[(d["actor_id"], d["actor_login"])].append(d)
    expected = sorted(
        (
            {
                "actor_id": k[0],
                "actor_login": k[1],
                "push_event_count": len(ds),
                "commit_count": sum(d["commit_count"] for d in ds),
                "repo_count": _distinct(d["repo_id"] for d in ds),
            }
            for k, ds in committers.items()
        ),
        key=lambda r: (-r["commit_count"], -r["push_event_count"], r["actor_id"], r["actor_login"] is None, r["actor_login"] or ""),
    )[:100]
    assert rows(q.top_committers_24h(spark, small_dir)) == expected

    issues = [d for d in _details(model, "IssuesEvent") if d["created_at"] >= WINDOW]
    groups = defaultdict(list)
    for d in issues:
        groups[(d["repo_id"], d["repo_name"])].append(d)
    expected = [
        {
            "repo_id": k[0],
            "repo_name": k[1],
            "issue_event_count": len(ds),
            "opened_count": sum(d["action"] == "opened" for d in ds),
            "closed_count": sum(d["action"] == "closed" for d in ds),
            "developer_count": _distinct(d["actor_id"] for d in ds),
            "latest_issue_event_at": max(d["created_at"] for d in ds),
        }
        for k, ds in groups.items()
    ]
    if len(expected) <= 100:
        assert_same(rows(q.issue_active_repos_24h(spark, small_dir)), expected, ("repo_id", "repo_name"))


def test_history_trends(spark, small_dir, model):
    pulls = [d for d in _details(model, "PullRequestEvent") if d["repo_id"] is not None]
    by_repo = defaultdict(list)
    for d in pulls:
        by_repo[d["repo_id"]].append(d)
    expected = [
        {
            "repo_id": k,
            "pull_request_count": _distinct(d["pull_request_id"] for d in ds),
            "event_count": len(ds),
            "merged_event_count": sum(d["merged"] is True for d in ds),
            "additions_sum": sum(d["additions"] or 0 for d in ds),
            "deletions_sum": sum(d["deletions"] or 0 for d in ds),
            "changed_files_sum": sum(d["changed_files"] or 0 for d in ds),
        }
        for k, ds in by_repo.items()
    ]
    assert_same(rows(q.pr_change_volume_by_repo(spark, small_dir)), expected, ("repo_id",))

    by_day = defaultdict(list)
    for d in _details(model, "IssuesEvent"):
        by_day[d["created_at"].date()].append(d)
    expected = [
        {
            "event_date": day,
            "event_count": len(ds),
            "opened_count": sum(d["action"] == "opened" for d in ds),
            "closed_count": sum(d["action"] == "closed" for d in ds),
            "reopened_count": sum(d["action"] == "reopened" for d in ds),
            "repo_count": _distinct(d["repo_id"] for d in ds),
        }
        for day, ds in by_day.items()
    ]
    assert_same(rows(q.issue_open_close_trend(spark, small_dir)), expected, ("event_date",))

    commits = defaultdict(list)
    for d in _details(model, "PushEvent"):
        if d["repo_id"] is not None:
            commits[(d["created_at"].date(), d["repo_id"])].append(d)
    expected = [
        {
            "event_date": k[0],
            "repo_id": k[1],
            "push_event_count": len(ds),
            "commit_count": sum(d["commit_count"] for d in ds),
            "distinct_sha_count": len({s for d in ds for s in d["commit_shas"]}),
            "developer_count": _distinct(d["actor_id"] for d in ds),
        }
        for k, ds in commits.items()
    ]
    assert_same(rows(q.repo_commit_daily_trend(spark, small_dir)), expected, ("event_date", "repo_id"))


def test_fact_enrichment(spark, small_dir, model):
    expected = []
    for e in model.events():
        name = e["repo_name"]
        expected.append(
            {
                "id": e["id"],
                "event_hour": e["created_at"].replace(minute=0, second=0, microsecond=0),
                "event_date": e["created_at"].date(),
                "repo_owner": name.split("/", 1)[0] if name is not None and "/" in name else None,
                "is_org_repo": e["org_id"] is not None,
            }
        )
    assert_same(rows(q.fact_enrichment(spark, small_dir)), expected, ("id",))


def test_load_audit_and_quarantine(spark, small_dir, model):
    valid = model.hour_valid()
    log = {r["archive_hour"]: r for r in model.log}
    audit = {r["archive_hour"]: r for r in rows(q.load_audit(spark, small_dir))}
    selected = (set(valid) | {h for h, r in log.items() if r["status"] == "failed"}) - {
        h for h, r in log.items() if r["status"] == "success"
    }
    assert set(audit) == set(log) | selected
    for h, r in audit.items():
        if h in selected:
            assert r["status"] == ("success" if valid.get(h) else "failed")
        else:
            assert (r["status"], r["event_count"]) == (log[h]["status"], log[h]["event_count"])

    lines_in_hour = defaultdict(int)
    for ln in model.lines:
        lines_in_hour[ln.archive_hour] += 1
    expected = [
        {
            "archive_file": ln.archive_file,
            "line_no": ln.line_no,
            "archive_hour": ln.archive_hour,
            "reject_reason": ln.reject_reason,
            "lines_in_hour": lines_in_hour[ln.archive_hour],
            "line": ln.line,
        }
        for ln in model.lines
        if ln.reject_reason is not None
    ]
    assert_same(rows(q.bad_line_quarantine(spark, small_dir)), expected, ("archive_file", "line_no"))


def test_refresh_runs_every_report(spark, small_dir):
    out = {r["report"]: r["row_count"] for r in rows(q.warehouse_refresh(spark, small_dir))}
    assert out["top_active_repos_24h"] == 100 and out["event_field_null_rate"] == 10
    assert out["latest_events"] == 200
    tables = {(r["name"], r["kind"]) for r in rows(q.warehouse_init(spark, small_dir))}
    assert ("events", "table") in tables and ("top_active_repos_24h", "view") in tables


def test_incremental_refresh_counts_new_events(spark, small_dir, model):
    stored = {r["id"] for r in model.stored}
    new = [r for r in model.raw() if r["id"] not in stored]
    expected = defaultdict(lambda: [0, 0])
    for r in new:
        expected[r["created_at"].date()][0] += 1
        expected[r["created_at"].date()][1] += r["type"] in brute.DETAILS
    got = {r["event_date"]: [r["new_event_count"], r["detail_rows_written"]] for r in rows(q.incremental_refresh(spark, small_dir))}
    assert got == dict(expected)


def test_pull_request_lifecycle(spark, small_dir, model):
    by_pr = defaultdict(list)
    for d in _details(model, "PullRequestEvent"):
        if d["pull_request_id"] is not None:
            by_pr[d["pull_request_id"]].append(d)
    expected = []
    for pr, ds in by_pr.items():
        first = min(ds, key=lambda d: (d["created_at"], d["event_id"]))
        opened = [d["created_at"] for d in ds if d["action"] == "opened"]
        closed = [d["created_at"] for d in ds if d["action"] == "closed"]
        merged = [d["merged_at"] for d in ds if d["merged_at"] is not None]
        expected.append(
            {
                "pull_request_id": pr,
                "repo_id": first["repo_id"],
                "pull_request_number": first["pull_request_number"],
                "opened_at": min(opened) if opened else None,
                "closed_at": min(closed) if closed else None,
                "merged_at": max(merged) if merged else None,
                "event_count": len(ds),
            }
        )
    assert_same(rows(q.pull_request_lifecycle(spark, small_dir)), expected, ("pull_request_id",))


def test_repo_owner_activity(spark, small_dir, model):
    owners = defaultdict(list)
    for e in model.events():
        name = e["repo_name"]
        if e["created_at"] >= WINDOW and name is not None and "/" in name:
            owners[name.split("/", 1)[0]].append(e)
    expected = [
        {
            "repo_owner": o,
            "event_count": len(es),
            "repo_count": _distinct(e["repo_id"] for e in es),
            "developer_count": _distinct(e["actor_id"] for e in es),
        }
        for o, es in owners.items()
    ]
    assert_same(rows(q.repo_owner_activity_24h(spark, small_dir)), expected, ("repo_owner",))
