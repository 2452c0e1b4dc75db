"""Comparison helpers for the tests."""

from __future__ import annotations

import json
import math
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=timezone.utc) if v.tzinfo is None else v.astimezone(timezone.utc)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(df, columns=None) -> list[dict]:
    cols = columns or df.columns
    return [{c: norm(r[c]) for c in cols} for r in df.select(cols).collect()]


def keyed(records: list[dict], key: tuple[str, ...]) -> dict:
    out = {}
    for r in records:
        k = tuple(r[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = r
    return out


def normalise_records(records: list[dict], columns) -> list[dict]:
    return [{c: norm(r[c]) for c in columns} for r in records]


def assert_same(actual: list[dict], expected: list[dict], key: tuple[str, ...]):
    cols = list(expected[0].keys()) if expected else list(actual[0].keys()) if actual else []
    a = keyed(normalise_records(actual, cols), key)
    e = keyed(normalise_records(expected, cols), key)
    missing = sorted(set(e) - set(a), key=str)[:5]
    extra = sorted(set(a) - set(e), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = [(k, a[k], e[k]) for k in e if a[k] != e[k]]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"


def json_value(text: str):
    return json.loads(text)
