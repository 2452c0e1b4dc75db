"""Estimated distinct counts against exact counts from the pure-Python model."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timezone

from eventide import queries as q
from tests.helpers import rows

WINDOW = datetime(2025, 3, 13, 12, tzinfo=timezone.utc)


def _within(estimate, exact):
    if exact <= 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_leaderboard_estimates(spark, small_dir, model):
    exact = defaultdict(set)
    counts = defaultdict(int)
    for e in model.events():
        if e["created_at"] >= WINDOW and e["repo_id"] is not None:
            key = (e["repo_id"], e["repo_name"])
            counts[key] += 1
            if e["actor_id"] is not None:
                exact[key].add(e["actor_id"])
    out = rows(q.approx_active_repos_24h(spark, small_dir))
    assert len(out) == min(100, len(counts))
    for r in out:
        key = (r["repo_id"], r["repo_name"])
        assert r["event_count"] == counts[key]
        assert _within(r["approx_developer_count"], len(exact[key])), key


def test_daily_estimates(spark, small_dir, model):
    devs, repos, n = defaultdict(set), defaultdict(set), defaultdict(int)
    for e in model.events():
        d = e["created_at"].date()
        n[d] += 1
        if e["actor_id"] is not None:
            devs[d].add(e["actor_id"])
        if e["repo_id"] is not None:
            repos[d].add(e["repo_id"])
    out = rows(q.approx_daily_active_developers(spark, small_dir))
    assert {r["event_date"] for r in out} == set(n)
    for r in out:
        d = r["event_date"]
        assert r["event_count"] == n[d]
        assert _within(r["approx_developer_count"], len(devs[d]))
        assert _within(r["approx_repo_count"], len(repos[d]))
