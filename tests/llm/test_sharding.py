import numpy as np
import pytest

from eventide.llm import sharding
from tests.llm.helpers import documents


@pytest.mark.parametrize("dims,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    index = sharding.hilbert_index(list(grid.T), bits)
    assert sorted(index) == list(range(len(grid)))
    path = grid[np.argsort(index)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def check(rows, shards):
    sizes = np.bincount([r["shard"] for r in rows], minlength=shards)
    assert sizes.max() - sizes.min() <= 1 and len(sizes) == shards
    for s in range(shards):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sizes[s]))


def test_shards_are_even_and_tight(spark):
    rows = [(i, "x" * (i * 7 % 97), "en de fr".split()[i % 3], f"s{i % 11}") for i in range(1003)]
    got = sharding.hilbert_shards(documents(spark, rows), ["lang", "source", "n_chars"], 8).collect()
    check(got, 8)
    assert sorted(r["doc_id"] for r in got) == list(range(1003))
    order = sorted(got, key=lambda r: (r["shard"], r["slot"]))
    assert all(a["curve"] <= b["curve"] for a, b in zip(order, order[1:]))
    langs = [{r["lang"] for r in got if r["shard"] == s} for s in range(8)]
    assert min(map(len, langs)) == 1


def test_nulls_repeats_hot_cells_and_clashing_columns(spark):
    rows = [(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a")] + [(7, "same", "en", "hot")] * 500
    docs = documents(spark, rows).selectExpr("*", "'mine' as shard", "5 as _row0")
    got = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], 8)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row0", "curve", "shard", "slot"]
    check(got.collect(), 8)
    assert got.count() == 503
    assert sharding.hilbert_shards(docs.limit(0), ["lang"], 8).count() == 0


def test_written_shards_read_back(spark, tmp_path):
    docs = documents(spark, [(i, "t" * i, "en", "a") for i in range(64)])
    sharding.write_shards(sharding.hilbert_shards(docs, ["n_chars"], 4), str(tmp_path / "out"))
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.where("shard = 3").agg({"n_chars": "min"}).first()[0] == 48
    assert back.count() == 64


def test_strings_with_a_long_common_start_lie_apart(spark):
    names = [f"common_crawl_{c}" for c in "abcdefgh"]
    rows = [(i, names[i % 8] if i % 9 else None) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, source string")
    got = sharding.hilbert_shards(df, ["source"], 8).collect()
    cells = {(r["source"], r["curve"]) for r in got}
    assert len(cells) == len({c for _, c in cells}) == 9
    assert [s for s, _ in sorted(cells, key=lambda c: c[1])] == [None, *names]
