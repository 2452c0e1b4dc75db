"""Loading real gzip JSON-lines hour files from storage. The events are made up."""

from __future__ import annotations

import gzip
import json
import os
import tempfile
from datetime import datetime, timezone

from eventide.jobs import ingest as ingest_job
from eventide.sources.archive import read_hour_files
from eventide.streaming import ingest_stream
from tests.helpers import rows


def _write_hour(folder, name, docs):
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as fh:
        for d in docs:
            fh.write((d if isinstance(d, str) else json.dumps(d)) + "\n")


def _doc(eid, hour, login):
    return {"id": str(eid), "type": "PushEvent", "created_at": f"2024-01-30T{hour:02d}:05:00Z", "actor": {"id": 1, "login": login}}


def test_gzip_hour_files_load_in_line_order(spark):
    folder = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    _write_hour(folder, "2024-01-30-1.json.gz", [_doc(1, 1, "first"), "", _doc(1, 1, "second"), _doc(2, 1, "x")])
    _write_hour(folder, "2024-01-30-2.json.gz", [_doc(3, 2, "y"), "{not json"])
    lines = read_hour_files(spark, folder)
    wh = ingest_job.init_warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    log = {r["archive_hour"].hour: r for r in rows(ingest_job.ingest(spark, wh, lines, raise_on_failure=False))}
    assert log[1]["status"] == "success" and log[1]["event_count"] == 3 and log[1]["inserted_count"] == 2
    assert log[2]["status"] == "failed"
    facts = {r["id"]: r["actor_login"] for r in rows(wh.read("events"))}
    assert facts == {1: "first", 2: "x"}


def test_gzip_hour_files_stream(spark):
    folder = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    run = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    wh = ingest_job.init_warehouse(spark, f"{run}/warehouse")
    _write_hour(folder, "2024-01-30-5.json.gz", [_doc(7, 5, "late-copy"), _doc(8, 5, "z")])
    query = ingest_stream.start_ingest_stream(spark, wh, ingest_stream.hour_file_stream(spark, folder), f"{run}/checkpoint")
    query.awaitTermination()
    _write_hour(folder, "2024-01-30-4.json.gz", [_doc(7, 4, "early")])
    query = ingest_stream.start_ingest_stream(spark, wh, ingest_stream.hour_file_stream(spark, folder), f"{run}/checkpoint")
    query.awaitTermination()
    facts = {r["id"]: r["actor_login"] for r in rows(wh.read("events"))}
    assert facts == {7: "early", 8: "z"}
    raw = {r["id"]: r["archive_hour"] for r in rows(wh.read("raw_events").select("id", "archive_hour"))}
    assert raw[7] == datetime(2024, 1, 30, 4, tzinfo=timezone.utc)
    stars = rows(wh.read("hourly_trend"))
    assert sorted((r["event_hour"].hour, r["event_count"]) for r in stars) == [(4, 1), (5, 1)]


def test_large_hour_files_are_spread_and_keep_line_order(spark):
    folder = tempfile.mkdtemp(prefix="hours-", dir="/tmp")
    docs = [_doc(100 + i, 3, f"u{i}") for i in range(50)] + [_doc(100, 3, "copy")]
    _write_hour(folder, "2024-01-30-3.json.gz", docs)
    _write_hour(folder, "2024-01-30-4.json.gz", [_doc(1, 4, "small")])
    lines = read_hour_files(spark, folder)
    got = rows(lines.select("archive_file", "line_no", "line"))
    big = sorted((r for r in got if r["archive_file"] == "2024-01-30-3.json.gz"), key=lambda r: r["line_no"])
    assert [json.loads(r["line"])["actor"]["login"] for r in big] == [f"u{i}" for i in range(50)] + ["copy"]
    wh = ingest_job.init_warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir="/tmp"))
    ingest_job.ingest(spark, wh, lines)
    facts = {r["id"]: r["actor_login"] for r in rows(wh.read("events"))}
    assert facts[100] == "u0" and facts[1] == "small" and len(facts) == 51
