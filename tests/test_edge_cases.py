"""Edge cases on small inputs built in the tests. All events here are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from eventide import schemas
from eventide.functions import json_fields as J
from eventide.operators.first_write import raw_after_load
from eventide.operators.projection import detail_rows, facts
from eventide.operators.validation import line_validation, nul_report, validate
from eventide.plans import activity, landing, lineage, metrics, quality
from tests.helpers import rows

LANDED = datetime(2025, 3, 15, tzinfo=timezone.utc)
AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def event(eid, created="2024-01-30T10:00:00Z", etype="PushEvent", **extra):
    doc = {"id": eid, "type": etype, "created_at": created}
    doc.update(extra)
    return json.dumps(doc)


def lines_df(spark, items):
    """items: (archive_file, line_no, text)"""
    data = [(f, n, t, LANDED) for f, n, t in items]
    return spark.createDataFrame(data, schemas.ARCHIVE_LINES)


def empty_raw(spark):
    return spark.createDataFrame([], schemas.RAW_EVENTS_TEXT)


def loaded_facts(spark, items):
    return facts(raw_after_load(lines_df(spark, items), empty_raw(spark)))


def test_blank_lines_are_skipped(spark):
    df = lines_df(spark, [("2024-01-30-1.json.gz", 0, "   \t"), ("2024-01-30-1.json.gz", 1, ""), ("2024-01-30-1.json.gz", 2, event("1"))])
    out = rows(line_validation(df))
    assert [r["line_no"] for r in out] == [2]
    assert out[0]["hour_valid"] is True


def test_rejection_reasons_and_hour_verdict(spark):
    f = "2024-01-30-3.json.gz"
    items = [
        (f, 0, event("10")),
        (f, 1, '{"id": "11", "created_at": "2024-01-30T03:00:00Z"'),
        (f, 2, json.dumps({"type": "PushEvent", "created_at": "2024-01-30T03:00:00Z"})),
        (f, 3, json.dumps({"id": "13"})),
        (f, 4, json.dumps({"id": "14", "created_at": "2024-01-30T25:61:00Z"})),
        (f, 5, json.dumps({"id": "15", "created_at": "2024-01-30"})),
        (f, 6, json.dumps({"id": "x", "created_at": "2024-01-30T03:00:00Z"})),
        (f, 7, '{"id": "17", "created_at": "2024-01-30T03:00:00Z"} trailing'),
        (f, 8, json.dumps({"id": 18.5, "created_at": "2024-01-30T03:00:00Z"})),
        (f, 9, json.dumps({"id": True, "created_at": "2024-01-30T03:00:00Z"})),
        (f, 10, "[1, 2]"),
        ("2024-01-30-4.json.gz", 0, event(20)),
    ]
    out = {r["line_no"] if r["archive_file"] == f else 100: r for r in rows(line_validation(lines_df(spark, items)))}
    assert out[0]["reject_reason"] is None and out[0]["event_id"] == 10
    assert out[1]["reject_reason"] == "bad_json"
    assert out[2]["reject_reason"] == "bad_id"
    assert out[3]["reject_reason"] == "bad_created_at" and out[3]["event_id"] == 13
    assert out[4]["reject_reason"] == "bad_created_at"
    assert out[5]["reject_reason"] == "bad_created_at"
    assert out[6]["reject_reason"] == "bad_id"
    assert out[7]["reject_reason"] == "bad_json"
    assert out[8]["reject_reason"] == "bad_id"
    assert out[9]["reject_reason"] == "bad_id"
    assert out[10]["reject_reason"] == "bad_json"
    assert all(r["hour_valid"] is False for k, r in out.items() if k != 100)
    assert out[100]["hour_valid"] is True and out[100]["event_id"] == 20


def test_a_line_with_more_than_one_value_is_rejected(spark):
    good = '{"id": "1", "created_at": "2024-01-30T01:00:00Z"}'
    endings = ["", " ", ',"end of line"', ',"end of line",null', "]", ",[", good]
    lines = [("2024-01-30-1.json.gz", i, good + more) for i, more in enumerate(endings)]
    got = {r["line_no"]: r["reject_reason"] for r in rows(validate(lines_df(spark, lines)).select("line_no", "reject_reason"))}
    assert got == {i: "bad_json" if more.strip() else None for i, more in enumerate(endings)}


def test_equal_documents_have_equal_text(spark):
    spellings = ["100", "100.0", "1e2", "1.00E+2"], ["10000000000", "1e10"], ["0.0000001", "1e-7"], ["-2.5", "-25e-1"], ['"1.0E10"'], ['"10000000000"'], ["1e40"], [r'"\\\" 1.0E2, 5.0"']
    docs = [(i, '{"b": {"x": [%s, 7]}, "a": "9.0"}' % n) for i, some in enumerate(spellings) for n in some]
    texts = spark.createDataFrame(docs, "i int, line string").select("i", J.comparable_text(F.parse_json("line")).alias("text"))
    found = {(r["i"], r["text"]) for r in texts.collect()}
    assert len(found) == len(spellings) == len({text for _, text in found})
    assert all(json.loads(text)["a"] == "9.0" for _, text in found)


def test_offsets_become_instants(spark):
    df = lines_df(spark, [("2024-01-30-5.json.gz", 0, event("1", created="2024-01-30T13:16:01+08:00"))])
    [r] = rows(line_validation(df))
    assert r["created_at"] == datetime(2024, 1, 30, 5, 16, 1, tzinfo=timezone.utc)


def test_earlier_hour_and_earlier_line_win(spark):
    items = [
        ("2024-01-30-10.json.gz", 0, event("7", actor={"id": 1, "login": "late-copy"})),
        ("2024-01-30-2.json.gz", 5, event("7", actor={"id": 1, "login": "second-line"})),
        ("2024-01-30-2.json.gz", 3, event("7", actor={"id": 1, "login": "first-line"})),
    ]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    [r] = rows(raw.select("id", "archive_hour", "line_no"))
    assert r["archive_hour"] == datetime(2024, 1, 30, 2, tzinfo=timezone.utc) and r["line_no"] == 3
    [f] = rows(facts(raw).select("actor_login"))
    assert f["actor_login"] == "first-line"


def test_invalid_hour_writes_nothing(spark):
    items = [
        ("2024-01-30-6.json.gz", 0, event("30")),
        ("2024-01-30-6.json.gz", 1, "{broken"),
        ("2024-01-30-7.json.gz", 0, event("30")),
    ]
    raw = rows(raw_after_load(lines_df(spark, items), empty_raw(spark)).select("id", "archive_hour"))
    assert raw == [{"id": 30, "archive_hour": datetime(2024, 1, 30, 7, tzinfo=timezone.utc)}]


def test_stored_ids_are_never_written_again(spark):
    stored = spark.createDataFrame(
        [(5, datetime(2024, 1, 29, tzinfo=timezone.utc), "PushEvent", datetime(2024, 1, 29, tzinfo=timezone.utc), event("5"), LANDED)],
        schemas.RAW_EVENTS_TEXT,
    )
    items = [("2024-01-30-1.json.gz", 0, event("5", actor={"id": 9})), ("2024-01-30-1.json.gz", 1, event("6"))]
    raw = rows(raw_after_load(lines_df(spark, items), stored).select("id", "archive_hour", "raw_event"))
    by_id = {r["id"]: r for r in raw}
    assert set(by_id) == {5, 6}
    assert json.loads(by_id[5]["raw_event"]) == json.loads(event("5"))


def test_nul_scrub_keeps_escaped_backslashes(spark):
    text = '{"id":"1","created_at":"2024-01-30T01:00:00Z","a":"x\\u0000y","b":"x\\\\u0000y","c":["\\u0000\\u0000"]}'
    df = lines_df(spark, [("2024-01-30-1.json.gz", 0, text)])
    [r] = rows(nul_report(df))
    assert r["nul_count"] == 3
    [doc] = [json.loads(x["j"]) for x in validate(df).select(F.to_json("doc").alias("j")).collect()]
    assert doc["a"] == "xy" and doc["b"] == "x\\u0000y" and doc["c"] == [""]


def test_repeated_key_keeps_last_value(spark):
    text = '{"id":"1","created_at":"2024-01-30T01:00:00Z","type":"A","type":"WatchEvent"}'
    [f] = rows(loaded_facts(spark, [("2024-01-30-1.json.gz", 0, text)]).select("type"))
    assert f["type"] == "WatchEvent"


def test_commit_rules(spark):
    items = [
        ("2024-01-30-1.json.gz", 0, event("1", payload={"commits": [1, {"sha": ""}, {"sha": "b"}]})),
        ("2024-01-30-1.json.gz", 1, event("2", payload={"commits": {}})),
        ("2024-01-30-1.json.gz", 2, event("3", payload={})),
        ("2024-01-30-1.json.gz", 3, event("4", payload={"commits": [{"sha": "a"}, {"sha": "a"}], "size": 9})),
    ]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    fact = {r["id"]: r for r in rows(facts(raw))}
    push = {r["event_id"]: r for r in rows(detail_rows(raw, "PushEvent"))}
    assert fact[1]["commit_id"] is None and push[1]["commit_shas"] == ("b",) and push[1]["commit_count"] == 1
    assert push[2]["commit_shas"] == () and push[2]["commit_count"] == 0
    assert push[3]["commit_shas"] == () and push[3]["commit_count"] == 0
    assert fact[4]["commit_id"] == "a" and push[4]["commit_count"] == 2


def test_lenient_integers(spark):
    values = ["12", 12.9, True, "12.5", "x", False, -3.7]
    expected = [12, 12, 1, None, None, 0, -3]
    items = [("2024-01-30-1.json.gz", i, event(str(i + 1), payload={"push_id": v})) for i, v in enumerate(values)]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    got = {r["event_id"]: r["push_id"] for r in rows(detail_rows(raw, "PushEvent"))}
    assert [got[i + 1] for i in range(len(values))] == expected


def test_labels_default_to_empty_array(spark):
    cases = [None, [], {}, False, 0, "", "absent", [{"name": "bug"}]]
    items = []
    for i, v in enumerate(cases):
        issue = {"number": "42"} if v == "absent" else {"number": "42", "labels": v}
        items.append(("2024-01-30-1.json.gz", i, event(str(i + 1), etype="IssuesEvent", payload={"issue": issue})))
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    got = {r["event_id"]: r for r in rows(detail_rows(raw, "IssuesEvent"))}
    for i, v in enumerate(cases[:-1]):
        assert json.loads(got[i + 1]["labels"]) == [], v
    assert json.loads(got[len(cases)]["labels"]) == [{"name": "bug"}]
    assert got[1]["issue_number"] == 42


def test_pull_request_fields(spark):
    items = [
        ("2024-01-30-1.json.gz", 0, event("1", etype="PullRequestEvent", payload={"action": "closed", "pull_request": {"merged": True, "merged_at": "2024-01-30T01:00:00Z", "requested_reviewers": [1, 2]}})),
        ("2024-01-30-1.json.gz", 1, event("2", etype="PullRequestEvent", payload={"pull_request": {"merged": "yes", "merged_at": "not-a-date", "requested_reviewers": {}}})),
        ("2024-01-30-1.json.gz", 2, event("3", etype="PullRequestEvent", payload={"pull_request": {}})),
    ]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    got = {r["event_id"]: r for r in rows(detail_rows(raw, "PullRequestEvent"))}
    assert got[1]["merged"] is True and got[1]["requested_reviewers_count"] == 2
    assert got[1]["merged_at"] == datetime(2024, 1, 30, 1, tzinfo=timezone.utc)
    assert got[2]["merged"] is None and got[2]["merged_at"] is None and got[2]["requested_reviewers_count"] == 0
    assert got[3]["requested_reviewers_count"] == 0


def _facts_at(spark, stamps, **extra):
    items = [
        ("2024-01-30-1.json.gz", i, event(str(i + 1), created=s.strftime("%Y-%m-%dT%H:%M:%SZ"), repo={"id": i + 1, "name": f"o/r{i}"}, actor={"id": 1}, **extra))
        for i, s in enumerate(stamps)
    ]
    return loaded_facts(spark, items)


def test_window_has_inclusive_start_and_no_end(spark):
    stamps = [AS_OF - timedelta(hours=24), AS_OF - timedelta(hours=24, seconds=1), AS_OF + timedelta(hours=5)]
    out = rows(metrics.top_active_repos_24h(_facts_at(spark, stamps), AS_OF))
    assert sorted(r["repo_id"] for r in out) == [1, 3]


def test_today_starts_at_shanghai_midnight(spark):
    stamps = [datetime(2024, 1, 30, 15, 59, 59, tzinfo=timezone.utc), datetime(2024, 1, 30, 16, tzinfo=timezone.utc)]
    [r] = rows(metrics.today_event_summary(_facts_at(spark, stamps), AS_OF))
    assert r["today_event_count"] == 1 and r["first_event_at"] == stamps[1]


def test_rename_gives_two_rows_and_star_without_repo(spark):
    t = "2024-01-30T12:00:00Z"
    star = {"action": "started"}
    items = [
        ("2024-01-30-12.json.gz", 0, event("1", created=t, etype="WatchEvent", repo={"id": 5, "name": "o/a"}, payload=star)),
        ("2024-01-30-12.json.gz", 1, event("2", created=t, etype="WatchEvent", repo={"id": 5, "name": "o/A"}, payload=star)),
        ("2024-01-30-12.json.gz", 2, event("3", created=t, etype="WatchEvent", payload=star)),
    ]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    from_facts = rows(metrics.top_starred_repos_24h(facts(raw), AS_OF))
    from_details = rows(metrics.starred_repos_detail_24h(detail_rows(raw, "WatchEvent"), AS_OF))
    assert [(r["repo_id"], r["repo_name"]) for r in from_facts] == [(5, "o/A"), (5, "o/a")]
    assert len(from_details) == 3 and from_details[-1]["repo_id"] is None


def test_merged_count_counts_events(spark):
    pr = {"action": "closed", "pull_request": {"id": 9, "merged": True}}
    items = [
        ("2024-01-30-12.json.gz", i, event(str(i + 1), created="2024-01-30T12:00:00Z", etype="PullRequestEvent", repo={"id": 1, "name": "o/r"}, payload=pr))
        for i in range(2)
    ]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    [r] = rows(metrics.pull_request_active_repos_24h(detail_rows(raw, "PullRequestEvent"), AS_OF))
    assert r["merged_count"] == 2 and r["closed_count"] == 2


def test_ties_cut_by_key_and_feed_by_id(spark):
    t = "2024-01-30T12:00:00Z"
    items = [("2024-01-30-12.json.gz", i, event(str(1000 + i), created=t, repo={"id": 500 - i, "name": "o/r"}, actor={"id": 1})) for i in range(201)]
    f = loaded_facts(spark, items)
    top = rows(metrics.top_active_repos_24h(f, AS_OF))
    assert [r["repo_id"] for r in top] == list(range(300, 400))
    feed = rows(metrics.latest_events(f))
    assert [r["id"] for r in feed] == list(range(1200, 1000, -1))


def test_empty_fact_table(spark):
    empty = spark.createDataFrame([], schemas.EVENTS)
    assert rows(metrics.today_actor_repo_summary(empty, AS_OF)) == [{"today_developer_count": 0, "today_repo_count": 0}]
    assert rows(metrics.today_event_summary(empty, AS_OF)) == [
        {"today_event_count": 0, "first_event_at": None, "latest_event_at": None}
    ]
    rates = rows(quality.event_field_null_rate(empty))
    assert len(rates) == 10 and all(r["null_count"] == 0 and r["null_rate"] == 0 for r in rates)


def test_null_rate_rounding(spark):
    stamps = [datetime(2024, 1, 30, 12, tzinfo=timezone.utc)] * 32
    items = [
        ("2024-01-30-12.json.gz", i, event(str(i + 1), created="2024-01-30T12:00:00Z", **({} if i == 0 else {"org": {"id": 1, "login": "o"}})))
        for i in range(len(stamps))
    ]
    rates = {r["field_name"]: r for r in rows(quality.event_field_null_rate(loaded_facts(spark, items)))}
    assert rates["org_id"]["null_rate"] == pytest.approx(0.0313)


def test_fork_lineage_chain(spark):
    def fork(eid, repo, forkee, created):
        return event(str(eid), created=created, etype="ForkEvent", repo={"id": repo}, payload={"forkee": {"id": forkee}})

    items = [
        ("2024-01-30-1.json.gz", 0, fork(1, 100, 200, "2024-01-30T01:00:00Z")),
        ("2024-01-30-1.json.gz", 1, fork(2, 200, 300, "2024-01-30T01:10:00Z")),
        ("2024-01-30-1.json.gz", 2, fork(3, 300, 400, "2024-01-30T01:20:00Z")),
        ("2024-01-30-1.json.gz", 3, fork(4, 999, 300, "2024-01-30T01:30:00Z")),
        ("2024-01-30-1.json.gz", 4, fork(5, 100, 201, "2024-01-30T01:40:00Z")),
    ]
    raw = raw_after_load(lines_df(spark, items), empty_raw(spark))
    out = {r["forkee_id"]: (r["root_repo_id"], r["depth"]) for r in rows(lineage.fork_lineage(detail_rows(raw, "ForkEvent")))}
    assert out == {200: (100, 1), 300: (100, 2), 400: (100, 3), 201: (100, 1)}


def test_anomaly_against_brute_force(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    counts = {h: (2 if h % 5 else 1) for h in range(60)}
    counts[40] = 30
    counts[50] = 9
    items, n = [], 0
    for h, c in counts.items():
        stamp = (base + timedelta(hours=h, minutes=1)).strftime("%Y-%m-%dT%H:%M:%SZ")
        for _ in range(c):
            n += 1
            items.append(("2024-01-01-0.json.gz", n, event(str(n), created=stamp)))
    out = rows(activity.hourly_anomaly_detection(loaded_facts(spark, items)))
    expected = []
    for h in range(60):
        window = [counts.get(h - d, 0) for d in range(1, 25)]
        mean = sum(window) / 24
        std = (sum((x - mean) ** 2 for x in window) / 24) ** 0.5
        if counts[h] >= 10 and counts[h] > mean + 3 * std:
            expected.append((base + timedelta(hours=h), counts[h], mean, std))
    assert [(r["event_hour"], r["event_count"]) for r in out] == [(e[0], e[1]) for e in expected]
    for r, e in zip(out, expected):
        assert r["baseline_mean"] == pytest.approx(e[2]) and r["baseline_std"] == pytest.approx(e[3])


def test_hour_selection_rules(spark):
    log = spark.createDataFrame(
        [
            (datetime(2024, 1, 1, 5, tzinfo=timezone.utc), "u", "failed", 1, 0, 0, "e", LANDED, LANDED),
            (datetime(2024, 1, 1, 6, tzinfo=timezone.utc), "u", "running", 0, 0, 0, None, LANDED, None),
        ],
        schemas.INGEST_LOG,
    )
    as_of = datetime(2024, 1, 2, 12, 30, tzinfo=timezone.utc)
    only_default = rows(landing.hour_selection(spark, log, as_of=as_of))
    assert only_default == [{"archive_hour": datetime(2024, 1, 2, 11, tzinfo=timezone.utc), "archive_file": "2024-01-02-11.json.gz"}]
    picked = rows(landing.hour_selection(spark, log, hours=("2024-01-01-5",), last_hours=2, retry_failed=True, as_of=as_of))
    assert [r["archive_file"] for r in picked] == ["2024-01-01-5.json.gz", "2024-01-02-10.json.gz", "2024-01-02-11.json.gz"]
    assert rows(landing.hour_selection(spark, log, last_hours=0, as_of=as_of)) == only_default
    with pytest.raises(ValueError):
        landing.hour_selection(spark, log, last_hours=-1)
    with pytest.raises(ValueError):
        landing.hour_selection(spark, log, start=as_of, end=as_of - timedelta(hours=1))
    with pytest.raises(ValueError):
        landing.hour_selection(spark, log, start=as_of)


def test_report_filters(spark):
    t = "2024-01-30T12:00:00Z"
    items = [
        ("2024-01-30-12.json.gz", 0, event("1", created=t, etype="IssuesEvent", repo={"id": 1, "name": "o/a"}, actor={"id": 7}, payload={"repository": {"language": "Python"}})),
        ("2024-01-30-12.json.gz", 1, event("2", created=t, etype="IssuesEvent", repo={"id": 2, "name": "o/b"}, actor={"id": 8}, payload={"repository": {"language": "python"}})),
        ("2024-01-30-12.json.gz", 2, event("3", created=t, etype="PushEvent", repo={"id": 3, "name": "o/c"}, actor={"id": 7}, payload={"repository": {"language": "Python"}})),
    ]
    f = loaded_facts(spark, items)
    assert [r["repo_id"] for r in rows(metrics.filtered_top_repos(f, AS_OF))] == [1]
    everything = metrics.filtered_top_repos(f, AS_OF, languages=None, types=None)
    assert sorted(r["repo_id"] for r in rows(everything)) == [1, 2, 3]
    by_actor = metrics.filtered_top_repos(f, AS_OF, languages=None, types=None, actor_ids=(7,))
    assert sorted(r["repo_id"] for r in rows(by_actor)) == [1, 3]
    by_repo = metrics.filtered_top_repos(f, AS_OF, languages=None, types=None, repo_ids=(2,))
    assert [r["repo_id"] for r in rows(by_repo)] == [2]


def test_copies_of_a_line_count_once(spark):
    f = "2024-01-30-8.json.gz"
    items = [(f, 0, event("1")), (f, 0, event("1")), (f, 1, event("2")), (f, 1, event("2")), (f, 2, event("1"))]
    out = rows(line_validation(lines_df(spark, items)))
    assert sorted(r["line_no"] for r in out) == [0, 1, 2]
    dups = rows(landing.duplicate_event_report(lines_df(spark, items), empty_raw(spark)))
    assert [(r["event_id"], r["line_count"], r["file_count"]) for r in dups] == [(1, 2, 1)]
    late = rows(landing.late_event_report(lines_df(spark, items)))
    assert [r["line_count"] for r in late] == [3]


def test_load_counts_copies_once(spark, tmp_path):
    from eventide.jobs import ingest as ingest_job

    f = "2024-01-30-8.json.gz"
    items = [(f, 0, event("1", created="2024-01-30T08:00:00Z")), (f, 0, event("1", created="2024-01-30T08:00:00Z"))]
    wh = ingest_job.init_warehouse(spark, str(tmp_path / "wh"))
    [log] = rows(ingest_job.ingest(spark, wh, lines_df(spark, items)))
    assert log["event_count"] == 1 and log["inserted_count"] == 1


def test_checkpoint_root_prefers_the_cluster_setting(spark):
    from eventide import session

    configured = spark.conf.get("spark.checkpoint.dir")
    assert session.checkpoint_root(spark) == configured.rstrip("/")
    run = session.new_run_dir(spark, "probe")
    assert run.startswith(configured.rstrip("/") + "/eventide-probe-")
