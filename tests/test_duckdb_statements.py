"""Each report against its independent DuckDB statement on the sf0.01 snapshot."""

from __future__ import annotations

import duckdb
import pytest

from eventide import queries as q
from eventide.plans.duckdb_sql import ORACLES
from tests.helpers import norm

TABLES = ["archive_lines", "raw_events", "ingest_log", "push_details"]


@pytest.fixture(scope="module")
def con(small_dir):
    c = duckdb.connect()
    c.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return c


def _key(row):
    return tuple((v is None, str(type(v)), v) if v is not None else (True, "", 0) for v in row)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_statement_matches_report(spark, small_dir, con, name):
    df = getattr(q, name)(spark, small_dir)
    cols = [c for c in df.columns if c not in ("parsed_at", "ingested_at")]
    actual = sorted((tuple(norm(r[c]) for c in cols) for r in df.select(cols).collect()), key=_key)
    result = con.execute(ORACLES[name])
    names = [d[0] for d in result.description]
    expected = sorted((tuple(norm(dict(zip(names, r))[c]) for c in cols) for r in result.fetchall()), key=_key)
    assert len(actual) == len(expected)
    diffs = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diffs, f"{len(diffs)} rows differ; first: {diffs[0]}"
