"""How far the word use of each source lies from that of the others in its language.

A source's share of a term is its smoothed relative frequency in whole billionths, and two
shares ``p`` and ``q`` differ by ``(p - q)^2 / (p + q)``. Comparing two sources takes this sum over
the whole vocabulary of their language. Most terms are rare, and rare terms have few different
counts, so the vocabulary is put in an order that brings equal counts together. Each source
then is a column of runs, and two columns are compared run by run instead of term by term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.words import parts

#: Different terms of all sources that a task counts before it passes them on.
COUNTED_TOGETHER = 1_000_000
#: Counts in one block of the vocabulary. Blocks are compared apart and their sums added.
BLOCK_COUNTS = 500_000
#: Sources, the largest first, whose counts decide the order of a block's terms.
ORDERED_BY = 8
#: Terms are runs of ASCII letters and characters beyond ASCII; A-Z count as small letters.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)).lower()


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents of each term by language and source, in part sums."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def found() -> Iterator[pa.RecordBatch]:
            for (lang, source), (times, documents) in counts.items():
                group = [pa.repeat(name, len(times)) for name in (lang, source)]
                terms = pa.array(times, pa.binary()).cast(pa.string())
                numbers = [pa.array(list(times.values()), pa.int64()), pa.array([documents[t] for t in times], pa.int64())]
                yield pa.RecordBatch.from_arrays([*group, terms, *numbers], ["lang", "source", "term", "n", "documents"])

        for batch in batches:
            langs, sources = batch["lang"].to_pylist(), batch["source"].to_pylist()
            for lang, source, text in zip(langs, sources, batch["text"].cast(pa.binary()), strict=True):
                times, documents = counts[lang, source]
                terms: set[bytes] = set()
                for part in parts(text.as_py().translate(_LETTERS)):
                    words = part.split()
                    times.update(words)
                    terms.update(words)
                documents.update(terms)
            if sum(len(times) for times, _ in counts.values()) >= COUNTED_TOGETHER:
                yield from found()
                counts.clear()
        yield from found()

    return docs.mapInArrow(count, "lang string, source string, term string, n long, documents long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed relative frequency in billionths, as an exact whole number above zero."""
    whole = lambda c: c.cast("decimal(19)")
    return 1 + F.call_function("div", F.lit(1_000_000_000).cast("decimal(10)") * whole(n + 2), whole(total + 2 * terms))


def _differ(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def run_columns(term: np.ndarray, source: np.ndarray, share: np.ndarray, absent: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each source's shares over one order of all terms, as starts of runs and their values.

    Terms and sources are numbers from 0; terms that a source lacks have its share ``absent``."""
    n = int(term.max()) + 1 if len(term) else 0
    by_source = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[by_source], np.arange(len(absent) + 1))

    def column(s: int) -> np.ndarray:
        dense, rows = np.full(n, absent[s]), by_source[cuts[s] : cuts[s + 1]]
        dense[term[rows]] = share[rows]
        return dense

    largest = np.argsort(-np.diff(cuts), kind="stable")[:ORDERED_BY]
    order = np.lexsort([column(s) for s in largest[::-1]]) if n else np.zeros(0, np.int64)
    runs = []
    for s in range(len(absent)):
        dense = column(s)[order]
        starts = np.flatnonzero(np.concatenate(([True], dense[1:] != dense[:-1]))) if n else np.zeros(0, np.int64)
        runs.append((starts, dense[starts]))
    return runs


def compare_runs(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> int:
    """The difference of two columns of ``n`` terms, summed over the stretches where neither changes."""
    starts = np.union1d(a[0], b[0])
    p, q = (values[np.searchsorted(at, starts, "right") - 1] for at, values in (a, b))
    return int(np.sum((p - q) ** 2 // (p + q) * np.diff(starts, append=n)))


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sums of differences for each pair of sources (``a`` before ``b``) of a language.

    ``counts`` has a row for each term that a source has; ``groups`` one for each source."""

    def compare(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        number = pd.Series(sources.index, sources["source"])
        terms, different = pd.factorize(counts["term"])
        columns = run_columns(terms, number[counts["source"]].to_numpy(), counts["share"].to_numpy(np.int64), sources["absent"].to_numpy(np.int64))
        names, lang = sources["source"], sources["lang"].iloc[0]
        rows = [(lang, names[i], names[j], compare_runs(columns[i], columns[j], len(different))) for j in range(len(names)) for i in range(j)]
        return pd.DataFrame(rows, columns=["lang", "a", "b", "value"])

    every = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    blocks = counts.withColumn("block", F.pmod(F.xxhash64("term"), "blocks").cast("int")).select("lang", "block", "source", "term", "share")
    compared = blocks.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInPandas(compare, "lang string, a string, b string, value long")
    return compared.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit(docs: DataFrame, least_documents: int = 10, first_terms: int = 10) -> DataFrame:
    """Compare the sources of each language: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` ranks the other sources of the language by how much they differ over all
    terms that ``least_documents`` of its documents or more hold. Part ``term`` gives the
    ``first_terms`` terms that the source uses more than its language does. Null text, ``lang`` and
    ``source`` count as empty, repeated rows count each time, and other columns are ignored. A
    source without terms is compared like any other; a source alone in its language has no
    pairs, and an empty table gives no rows.
    """
    staging.prepare(docs.sparkSession)
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # One shuffle by term serves the sums of each source and those of the language.
    counts = _term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    term = Window.partitionBy("lang", "term").orderBy("source")
    whole = term.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = counts.select(
        "lang", "source", "term", "n", F.sum("documents").over(whole).alias("in_documents"), F.sum("n").over(whole).alias("in_lang"),
        (F.row_number().over(term) == 1).cast("long").alias("is_first"),
    )
    counts = staging.stage(counts.where(F.col("in_documents") >= least_documents).drop("in_documents"), "term-counts")

    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("is_first").alias("terms"), F.count("*").alias("rows"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select("lang", "source", zero("total"), zero("terms"), zero("rows"))
    lang = Window.partitionBy("lang")
    groups = groups.select(
        "lang", "source", "total", F.sum("total").over(lang).alias("lang_total"), F.sum("terms").over(lang).alias("terms"),
        (1 + F.call_function("div", F.sum("rows").over(lang), F.lit(BLOCK_COUNTS))).cast("int").alias("blocks"),
    )
    # Without any term there is nothing to share, and no row that would need a share.
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    groups = staging.stage(groups.withColumn("absent", absent.cast("long")), "sources")
    counts = counts.drop("is_first").join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    pairs = _pairs(counts, groups)
    pairs = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(pairs.select("lang", "b", "a", "value"))
    common = _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    own = counts.withColumn("common", common).where("share > common")
    own = own.select("lang", "source", F.col("term").alias("item"), _differ(F.col("share"), F.col("common")).alias("value"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value)
    parts_of = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return parts_of(pairs, "pair").union(parts_of(own, "term").where(F.col("rank") <= first_terms))
