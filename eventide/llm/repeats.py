"""Remove passages that occur more than once in a corpus, to the byte.

A byte goes if some string of ``length`` bytes around it also starts anywhere else, in the
same text or another. Comparing all such strings would mean a row for every byte, so they are
compared in stretches. Every string has a marker: its short gram with the smallest hash.
Strings in a row that share one marker form a stretch of text. Equal strings have equal
markers, hence:

* a marker that occurs once has no repeated string, and most text is settled here;
* a stretch that occurs twice is repeated as a whole;
* where different stretches share a marker, at the edges of repeated passages, each different
  stretch is cut into short runs of strings, however many copies it has, and these are settled
  in the same way by the longer text that their strings share;
* single strings are compared only where different runs still share that text.

All comparisons are counts by 128 bits of hashes over the whole corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.words import _tables

#: Bytes of the grams that markers are chosen from.
GRAM = 40
#: Strings looked at in one piece of a long text.
PIECE = 1 << 20
#: Strings in a run, at most. Longer runs are fewer, but more strings lie at their edges.
RUN = 8
#: What tells rows apart: the id, and a hash of the text where ids repeat.
ROW = ["doc_id", "mark"]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


class _Hashes:
    """Hashes of any part of some bytes, from running sums."""

    def __init__(self, raw: np.ndarray):
        power, self.inverse = _tables(len(raw) + 1)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[: len(raw)])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def stretches(raw: np.ndarray, length: int, gram: int = GRAM, piece: int = PIECE) -> Iterator[tuple[np.ndarray, ...]]:
    """First string, number of strings, marker and hash of each stretch of a text."""
    gram = min(gram, length)
    width = length - gram + 1
    for first in range(0, len(raw) - length + 1, piece):
        part = raw[first : first + piece + length - 1]
        hashes = _Hashes(part)
        grams = hashes.of(np.arange(len(part) - gram + 1), np.arange(gram, len(part) + 1))
        least, span = grams, 1
        while span < width:
            step = min(span, width - span)
            least, span = np.minimum(least[:-step], least[step:]), span + step
        new = np.ones(len(least), bool)
        # A stretch ends where the smallest hash changes or its gram is left behind.
        new[1:] = (least[1:] != least[:-1]) | (grams[: len(least) - 1] == least[:-1])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(least))
        yield starts + first, ends - starts, least[starts], hashes.of(starts, ends + length - 1)


def _raw(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the maximal runs of bytes under ``counts`` strings from ``starts`` on."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + counts + length - 1, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change[:-1]) > 0, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _finer(pieces: pd.DataFrame, length: int, gram: int, width: int) -> pd.DataFrame:
    """Cut stretches into runs of at most ``width`` strings that share more than the marker.

    Runs are laid out from the marker's place, so equal strings fall into runs with an equal
    core: the bytes that all strings of a full run have in common. ``pieces`` has the bytes of each
    stretch and the part of it (``first``, ``n``) to cut."""
    sizes = pieces["piece"].map(len).to_numpy()
    begins = np.cumsum(sizes) - sizes
    hashes = _Hashes(np.frombuffer(b"".join(pieces["piece"]), np.uint8))
    at = np.arange(sizes.sum() - gram + 1)
    owner = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
    same = hashes.of(at, at + gram).view(np.int64) == pieces["marker"].to_numpy()[owner]
    same &= at + gram <= (begins + sizes)[owner]
    marked, places = np.unique(owner[same], return_index=True)
    marker_at = np.zeros(len(sizes), np.int64)
    marker_at[marked] = at[same][places]

    n = pieces["n"].to_numpy()
    row = np.repeat(np.arange(len(n)), n)
    string = np.arange(n.sum()) + np.repeat(begins + pieces["first"].to_numpy() - (np.cumsum(n) - n), n)
    run = (marker_at[row] - string) // width
    starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(run, prepend=-1) != 0))
    counts = np.diff(starts, append=len(row))
    row, string, run = row[starts], string[starts], run[starts]
    core = marker_at[row] - run * width
    return pd.DataFrame(
        {c: pieces[c].to_numpy()[row] for c in ("id", "mark", "of", "marker", "alone")}
        | {"start": string - begins[row] + pieces["of"].to_numpy()[row], "n": counts}
        | {"core": hashes.of(core, core + length - width + 1).view(np.int64)}
        | {"stretch": hashes.of(string, string + counts + length - 1).view(np.int64)}
    )


def _settled(cuts: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """Stretches that are repeated as a whole, and one place for each different stretch whose
    core others have, too. Only stretches that are ``alone`` are still to be settled; the rest
    is known to be repeated and serves for comparison."""
    core = ["marker", "core"]
    shared = (
        cuts.groupBy(*core)
        .agg(F.count(F.lit(1)).alias("times"), (F.min("stretch") != F.max("stretch")).alias("differ"))
        .where("times > 1")
        .select(*core, "differ")
    )
    candidates = staging.stage(cuts.join(shared, core), f"shared-{label}")
    differing = candidates.where("differ")
    place = F.min(F.struct(*ROW, "start", "n", "of", "alone"))
    opened = differing.groupBy(*core, "stretch").agg(place.alias("at"), F.count(F.lit(1)).alias("times"))
    opened = staging.stage(opened, f"different-{label}")
    again = opened.where("times > 1").select(*core, "stretch")
    whole = candidates.where("not differ").unionByName(differing.join(again, [*core, "stretch"]).select(*candidates.columns))
    alone = (F.col("at.alone") & (F.col("times") == 1)).alias("alone")
    return whole.where("alone").select(*ROW, "start", "n"), opened.select("marker", *[f"at.{c}" for c in (*ROW, "start", "n", "of")], alone)


def repeated_strings(docs: DataFrame, length: int) -> DataFrame:
    """Rows (``doc_id``, ``mark``, ``start``, ``n``): from byte ``start`` on, ``n`` strings of
    ``length`` bytes occur elsewhere, too. ``docs`` has ``doc_id``, ``mark`` and ``text``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: list[tuple] = []
            for i, text in enumerate(batch["text"]):
                found += [(np.full(len(s[0]), i), *s) for s in stretches(_raw(text), length, GRAM, PIECE)]
            if found:
                row, start, n, marker, stretch = (np.concatenate(x) for x in zip(*found, strict=True))
                yield pd.DataFrame(
                    {"id": batch["id"].to_numpy(object)[row], "mark": batch["mark"].to_numpy()[row], "start": start, "n": n}
                    | {"marker": marker.view(np.int64), "stretch": stretch.view(np.int64)}
                )

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, mark, text, places in batch.itertuples(index=False):
                raw = _raw(text)
                rows = [(p["start"], p["n"], p["marker"], p["alone"], raw[p["start"] : p["start"] + p["n"] + length - 1].tobytes()) for p in places]
                yield pd.DataFrame(rows, columns=["of", "n", "marker", "alone", "piece"]).assign(id=doc_id, mark=mark, first=0)

    def finer(width: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            yield from (_finer(batch, length, min(GRAM, length), width) for batch in batches if len(batch))

        return run

    def numbered(df: DataFrame) -> DataFrame:
        return df.withColumn("id", F.col("id").cast("long")).withColumnRenamed("id", "doc_id")

    scratch = staging.Scratch(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("string").alias("id"), "mark", "text")
    cuts = named.mapInPandas(cut, "id string, mark long, start int, n int, marker long, stretch long")
    cuts = scratch.stage(numbered(cuts), "stretches")
    first = cuts.withColumns({"core": F.lit(0), "of": F.col("start"), "alone": F.lit(True)})
    whole, opened = _settled(first, "stretches")
    scratch.release()

    places = opened.groupBy(*ROW).agg(F.collect_list(F.struct("start", "n", "marker", "alone")).alias("places"))
    texts = _joined(docs, places).select(F.col("doc_id").cast("string").alias("id"), "mark", "text", "places")
    # Ids travel as text: pandas would turn a column with nulls into inexact floats.
    pieces = texts.mapInPandas(take, "id string, mark long, of int, first int, n int, marker long, alone boolean, piece binary")
    pieces = staging.stage(pieces, "pieces")
    runs = "id string, mark long, of int, start int, n int, marker long, core long, stretch long, alone boolean"
    width = min(RUN, length)
    runs_found, edges = _settled(staging.stage(numbered(pieces.mapInPandas(finer(width), runs)), "runs"), "runs")

    edges = edges.select(
        F.col("doc_id").cast("string").alias("_id"), F.col("mark").alias("_mark"), F.col("of").alias("_of"),
        (F.col("start") - F.col("of")).alias("first"), "n", "alone",
    )
    at_edge = F.col("id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")) & (F.col("of") == F.col("_of"))
    cut_again = pieces.drop("first", "n", "alone").join(edges, at_edge).drop("_id", "_mark", "_of")
    strings = staging.stage(numbered(cut_again.mapInPandas(finer(1), runs)).drop("of", "stretch"), "strings")
    again = strings.groupBy("marker", "core").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    single = strings.where("alone").join(again, ["marker", "core"]).select(*ROW, "start", "n")
    return whole.unionByName(runs_found).unionByName(single)


def _joined(docs: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``docs`` with what was found for each row; null ids match null ids."""
    other = found.withColumnsRenamed({"doc_id": "_doc_id", "mark": "_mark"})
    return docs.join(other, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("mark") == F.col("_mark")), how)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``spans`` (begin and end of
    every removed run of bytes), ``n_bytes``, ``kept`` (the remaining bytes).

    Texts are taken as UTF-8, null as empty; texts shorter than ``length`` lose nothing. All
    occurrences of a repeated string go, the first included, and repeated rows are each
    other's repeats. Strings never cross from one text to the next. Other columns are ignored.
    An empty table gives an empty result.
    """
    staging.prepare(docs.sparkSession)
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("mark"))
    found = repeated_strings(marked, length).groupBy(*ROW).agg(F.collect_list(F.struct("start", "n")).alias("found"))

    @F.pandas_udf("n_bytes long, spans array<struct<begin:int,end:int>>, kept binary")
    def remove(texts: pd.Series, starts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, s, n in zip(texts, starts, counts, strict=True):
            raw, spans = _raw(text), []
            if s is not None and len(s):
                begins, ends = covered(len(raw), np.asarray(s), np.asarray(n), length)
                spans = [{"begin": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist(), strict=True)]
            edges = [0, *(x for s in spans for x in (s["begin"], s["end"])), len(raw)]
            kept = b"".join(raw[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((len(raw), spans, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])

    out = remove("text", F.col("found.start"), F.col("found.n"))
    return _joined(marked, found, "left").select("doc_id", out.alias("out")).select("doc_id", "out.*")
