"""A stream batch that stops between its writes and runs again. Events are made up."""

from __future__ import annotations

import json
import shutil
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide import schemas
from eventide.jobs import ingest as ingest_job
from eventide.jobs import refresh
from eventide.plans import metrics
from eventide.sinks.warehouse import Warehouse
from eventide.streaming import ingest_stream
from tests.helpers import rows

LANDED = datetime(2024, 2, 1, tzinfo=timezone.utc)


def line(event_id, created_at, repo=1, kind="WatchEvent"):
    doc = {"id": str(event_id), "type": kind, "created_at": created_at, "repo": {"id": repo, "name": "o/r"}}
    return json.dumps(doc | {"payload": {"action": "started"}})


def landing(spark, items):
    return spark.createDataFrame([(f, n, t, LANDED) for f, n, t in items], schemas.ARCHIVE_LINES)


def state(wh):
    found = {
        "raw": wh.read("raw_events").select("id", "archive_hour", "line_no", "created_at"),
        "facts": wh.read("events").select("id", "created_at", "repo_id", "event_date"),
        "trend": wh.read("hourly_trend"),
        "stars": ingest_stream.star_totals(wh),
        "feed": wh.read("live_feed").select("id", "created_at"),
    }
    return {name: sorted((tuple(r.values()) for r in rows(df)), key=str) for name, df in found.items()}


class Stopped(Exception):
    pass


class StoppingWarehouse(Warehouse):
    """Fails right after its ``writes_left``-th write."""

    writes_left = 1000

    def _count(self):
        self.writes_left -= 1
        if self.writes_left == 0:
            raise Stopped

    def append(self, name, df):
        super().append(name, df)
        self._count()

    def replace_partitions(self, name, df, dates=None):
        super().replace_partitions(name, df, None)
        self._count()
        super().replace_partitions(name, df, dates)
        self._count()

    def overwrite(self, name, df):
        super().overwrite(name, df)
        self._count()


@pytest.fixture(scope="module")
def loaded(spark):
    """A warehouse after a first batch, and the second batch: an earlier line moves the only
    event of a date to another date, and new events arrive."""
    root = tempfile.mkdtemp(prefix="restart-", dir="/tmp")
    wh = ingest_job.init_warehouse(spark, f"{root}/first")
    ingest_stream.init_stream_tables(wh)
    late = "2024-01-30-5.json.gz"
    ingest_stream.load_batch(
        spark, wh, landing(spark, [(late, 0, line(1, "2024-01-28T01:00:00Z", repo=7)), (late, 1, line(2, "2024-01-30T05:00:00Z"))])
    )
    early = "2024-01-29-3.json.gz"
    second = landing(
        spark,
        [(early, 0, line(1, "2024-01-29T03:00:00Z")), (early, 1, line(3, "2024-01-29T03:10:00Z")), (early, 2, line(4, "2024-01-29T03:20:00Z", kind="PushEvent"))],
    )
    return root, second


def copy(spark, root, name):
    shutil.copytree(f"{root}/first", f"{root}/{name}")
    return StoppingWarehouse(spark, f"{root}/{name}")


def test_stopped_batches_end_like_whole_ones(spark, loaded):
    root, second = loaded
    whole = copy(spark, root, "whole")
    ingest_stream.load_batch(spark, whole, second)
    expected = state(whole)
    assert [r[0] for r in expected["facts"]] == [r[0] for r in expected["raw"]] == [1, 2, 3, 4]
    assert [r[:2] for r in expected["stars"]] == [(1, 3)]
    assert sum(r[1] for r in expected["trend"]) == 4 and len(expected["feed"]) == 4
    # After all facts are stored but no report is counted, and before an old raw date is emptied.
    writes = 1000 - whole.writes_left
    for stop in (6, writes - 1):
        wh = copy(spark, root, f"stop-{stop}")
        wh.writes_left = stop
        with pytest.raises(Stopped):
            ingest_stream.load_batch(spark, wh, second)
        again = Warehouse(spark, wh.root)
        ingest_stream.load_batch(spark, again, second)
        assert state(again) == expected, f"stopped after write {stop} of {writes}"


def test_repeated_batches_are_logged_once(spark, loaded):
    root, second = loaded
    # A cut-off document, made up for the test, makes its hour fail.
    batch = second.union(landing(spark, [("2024-01-29-4.json.gz", 0, '{"id": "9", "type"')]))

    def notes(wh):
        log = wh.read("ingest_log").select("archive_hour", "status", "event_count", "error_message")
        bad = wh.read("quarantine").select("archive_file", "line_no", "reject_reason")
        return [sorted((tuple(r.values()) for r in rows(df)), key=str) for df in (log, bad)]

    whole = copy(spark, root, "noted")
    ingest_stream.load_batch(spark, whole, batch, "s", 5)
    expected = notes(whole)
    assert len(expected[1]) == 1
    ingest_stream.load_batch(spark, whole, batch, "s", 5)
    assert notes(whole) == expected
    ingest_stream.load_batch(spark, whole, batch, "another stream", 5)
    assert [len(n) for n in notes(whole)] == [len(expected[0]) + 4, 2]

    wh = copy(spark, root, "noted-stop")
    wh.writes_left = 4
    with pytest.raises(Stopped):
        ingest_stream.load_batch(spark, wh, batch, "s", 5)
    again = Warehouse(spark, wh.root)
    ingest_stream.load_batch(spark, again, batch, "s", 5)
    log, bad = notes(again)
    assert bad == expected[1]
    assert [r for r in log if not (r[3] or "").startswith("Stopped")] == expected[0]


def test_streams_name_their_batches(spark, tmp_path):
    wh = ingest_job.init_warehouse(spark, str(tmp_path / "warehouse"))
    landed = str(tmp_path / "landing")
    for n in range(2):
        landing(spark, [(f"2024-01-29-{n}.json.gz", 0, line(n, f"2024-01-29T0{n}:00:00Z"))]).write.mode("append").parquet(landed)
        stream = ingest_stream.landing_table_stream(spark, landed)
        ingest_stream.start_ingest_stream(spark, wh, stream, str(tmp_path / "checkpoint")).awaitTermination()
    found = rows(wh.read("stream_batches").orderBy("batch_id"))
    assert [r["batch_id"] for r in found] == [0, 1]
    assert len({r["stream_id"] for r in found}) == 1 and found[0]["stream_id"]


def test_latest_events_read_only_the_newest_days(spark, tmp_path):
    wh = ingest_job.init_warehouse(spark, str(tmp_path / "warehouse"))
    refresh.register_views(spark, wh)
    assert spark.table("latest_events").count() == 0
    days = {"2024-01-27": 300, "2024-01-28": 150, "2024-01-29": 120, "2024-01-30": 80}
    for n, (day, count) in enumerate(days.items()):
        stored = spark.range(count).selectExpr(
            f"id + {1000 * n} as id", f"timestamp'{day} 00:00:00' + make_interval(0, 0, 0, 0, 0, cast(id as int)) as created_at", f"date'{day}' as event_date"
        )
        wh.append("events", stored.select([F.col(c) if c in stored.columns else F.lit(None).alias(c) for c in wh.read("events").columns]))
        expected = wh.read("events").orderBy(F.desc("created_at"), F.desc("id")).limit(200)
        assert [r["id"] for r in spark.table("latest_events").collect()] == [r["id"] for r in expected.collect()]
    read = metrics.latest_stored_events(wh.read("events"))
    read.collect()
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert read.select("id").distinct().count() == 200
