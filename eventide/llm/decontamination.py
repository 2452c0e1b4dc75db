"""Find benchmark items in documents, also where they were reworded.

Items are cut into passages and weighted by TF-IDF, with document frequencies counted over
the whole corpus. A randomised singular value decomposition of the passages, computed from
sums over their rows, gives a latent space. Every window of every document is folded into
that space and compared by cosine with all passages. Close windows are confirmed by the
longest common subsequence of words with the item, and by that with the item's answer if
the benchmark names one. Items of a few words, which windows cannot tell from chance, are
searched as exact sequences of words.

Items are searched in blocks of bounded size, so what each task holds does not grow with
the benchmark; documents are read once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.words import hash_texts, hash_words

#: Words in a window; windows start every half window.
WINDOW = 48
#: Latent dimensions, extra random directions, and passes that sharpen them.
RANK, EXTRA, PASSES = 64, 16, 2
#: Items searched in one pass over the documents.
BLOCK = 2000
#: Cosine from which a window is a candidate, and the shares of an item's and its answer's
#: words that must occur in order.
COSINE, COMMON, ANSWER = 0.5, 0.7, 0.6
#: Items with fewer words are searched verbatim.
LEAST_WORDS = 8
#: Words on either side of a window in which the words of an item of up to this length lie.
NEARBY = 2 * WINDOW
FOUND = "array<struct<item_id:long,cosine:double,common:double,answer:double>>"


def common_words(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``masks`` has the positions of each word
    of the other sequence as bits."""
    full = (1 << length) - 1
    row = full
    for w in words:
        hit = row & masks.get(w, 0)
        if hit:
            row = (row + hit | row - hit) & full
    return length - row.bit_count()


def _masks(words: list[int]) -> dict[int, int]:
    masks: dict[int, int] = {}
    for i, w in enumerate(words):
        masks[w] = masks.get(w, 0) | 1 << i
    return masks


@dataclass
class Index:
    """Latent space and items of one block."""

    vocabulary: np.ndarray
    folding: np.ndarray  # term x latent dimension, scaled by the term's weight
    passages: np.ndarray  # passage x latent dimension, unit length
    owners: np.ndarray  # item of each passage
    items: list[tuple[int, int, dict[int, int], int, dict[int, int]]]
    item_terms: np.ndarray  # vocabulary numbers of all items' words, one item after the other
    item_starts: np.ndarray
    lengths: np.ndarray

    def search(self, words: np.ndarray) -> list[tuple[int, float, float, float | None]]:
        if not len(words) or not len(self.passages):
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == words)
        half = WINDOW // 2
        sums = np.zeros((len(words) // half + 2, self.folding.shape[1]), np.float32)
        blocks = known // half
        first = np.flatnonzero(np.diff(blocks, prepend=-1))
        if len(first):
            sums[blocks[first]] = np.add.reduceat(self.folding[at[known]], first, axis=0)
        windows = sums[:-1] + sums[1:]
        norms = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-9
        cosines = windows @ self.passages.T / norms[:, None]
        best: dict[int, tuple[int, float, float, float | None]] = {}
        present = np.zeros(len(self.vocabulary) + 1, bool)
        terms = np.where(self.vocabulary[at] == words, at, len(self.vocabulary))

        def enough(within: np.ndarray) -> np.ndarray:
            """Items of whose words enough occur at all, in any order: a bound for those in order."""
            present[within] = True
            hits = np.add.reduceat(present[self.item_terms], self.item_starts, dtype=np.int64)
            present[within] = False
            return hits >= COMMON * self.lengths

        close = (cosines >= COSINE) & enough(terms)[self.owners]
        for w in np.flatnonzero(close.any(axis=1)).tolist():
            nearby = terms[max(0, w * half - NEARBY) : w * half + WINDOW + NEARBY]
            possible = enough(nearby) | (self.lengths > NEARBY)
            for p in np.flatnonzero(close[w] & possible[self.owners]).tolist():
                owner = self.owners[p]
                item_id, length, masks, answer_length, answer_masks = self.items[owner]
                reach = max(half, length)
                near = words[max(0, w * half - reach) : w * half + WINDOW + reach].tolist()
                share = common_words(masks, length, near) / length
                if share < COMMON or share <= best.get(owner, (0, 0, 0.0, 0))[2]:
                    continue
                answer = common_words(answer_masks, answer_length, near) / answer_length if answer_length else None
                if answer is None or answer >= ANSWER:
                    best[owner] = (item_id, float(cosines[w, p]), share, answer)
        return list(best.values())


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each place on."""
    n = max(len(words) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return total


@dataclass
class ShortItems:
    """Items found only verbatim, and with their whole answer nearby if they name one: id,
    length and hash of the words, length and hash of the answer's words."""

    items: list[tuple[int, int, np.uint64, int, np.uint64]]

    @classmethod
    def of(cls, items: list[tuple[int, str, str | None]]) -> ShortItems:
        found = []
        for item_id, text, answer in items:
            words, said = hash_words(text), hash_words(answer)
            if 0 < len(words) < LEAST_WORDS:
                whole = _runs(said, len(said))[0] if len(said) else np.uint64(0)
                found.append((item_id, len(words), _runs(words, len(words))[0], len(said), whole))
        return cls(found)

    def search(self, words: np.ndarray) -> list[tuple[int, float, float, float | None]]:
        sorted_runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def places(length: int, run: np.uint64) -> np.ndarray:
            if length not in sorted_runs:
                runs = _runs(words, length)
                order = np.argsort(runs, kind="stable")
                sorted_runs[length] = runs[order], order
            runs, order = sorted_runs[length]
            return order[np.searchsorted(runs, run) : np.searchsorted(runs, run, side="right")]

        found = []
        for item_id, length, run, answer_length, answer_run in self.items:
            at = places(length, run)
            if len(at) and answer_length:
                said = places(answer_length, answer_run)
                first = np.searchsorted(said, at - NEARBY - answer_length)
                last = np.searchsorted(said, at + length + NEARBY, side="right")
                at = at[last > first]
            if len(at):
                found.append((item_id, 1.0, 1.0, 1.0 if answer_length else None))
        return found


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        counts, n = np.zeros(len(terms) + 1, np.int64), 0
        for batch in batches:
            n += len(batch)
            for words in hash_texts(batch["text"]):
                at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
                seen = np.zeros(len(terms), bool)
                seen[at[terms[at] == words]] = True
                counts[:-1] += seen
        counts[-1] = n
        some = np.flatnonzero(counts)
        yield pd.DataFrame({"term": some, "n": counts[some]})

    totals = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(vocabulary) + 1)
    for r in totals:
        counts[r["term"]] = r["n"]
    return counts[:-1], int(counts[-1])


def _latent_space(passages: DataFrame, terms: int, rank: int) -> np.ndarray:
    """Orthonormal directions (term x dimension) that hold most of the passages' weight.
    ``passages`` has sparse rows ``terms`` and ``values``; each pass sums ``row' (row X)``."""
    directions = np.linalg.qr(np.random.default_rng(0).standard_normal((terms, min(rank + EXTRA, terms))))[0]
    context = passages.sparkSession.sparkContext
    for _ in range(PASSES + 1):
        shared = context.broadcast(directions)

        def multiply(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            x = shared.value
            total = np.zeros_like(x)
            for batch in batches:
                for t, v in zip(batch["terms"], batch["values"], strict=True):
                    total[t] += np.outer(v, v @ x[t])
            yield pd.DataFrame({"part": [total.tobytes()]})

        parts = [np.frombuffer(r["part"]).reshape(directions.shape) for r in passages.mapInPandas(multiply, "part binary").collect()]
        product = np.sum(parts, axis=0)
        small = directions.T @ product
        directions = np.linalg.qr(product)[0]
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    del values
    return (directions @ vectors)[:, ::-1][:, :rank]


def build_index(docs: DataFrame, items: list[tuple[int, str, str | None]]) -> Index | None:
    """Index the longer items (id, text, answer or none) of one block."""
    kept, owners, passages, whole = [], [], [], []
    for item_id, text, answer in items:
        words = hash_words(text)
        if len(words) < LEAST_WORDS:
            continue
        said = hash_words(answer).tolist()
        for start in range(0, max(1, len(words) - WINDOW // 2), WINDOW // 2):
            passages.append(words[start : start + WINDOW])
            owners.append(len(kept))
        whole.append(words)
        kept.append((item_id, len(words), _masks(words.tolist()), len(said), _masks(said)))
    if not kept:
        return None
    vocabulary = np.unique(np.concatenate(passages))
    frequency, n = _document_frequencies(docs, vocabulary)
    weight = np.log((n + 1) / (frequency + 1)) + 0.1
    rows = []
    for words in passages:
        terms, tf = np.unique(np.searchsorted(vocabulary, words), return_counts=True)
        values = tf * weight[terms]
        rows.append((terms.tolist(), (values / np.linalg.norm(values)).tolist()))
    table = docs.sparkSession.createDataFrame(rows, "terms array<int>, values array<double>").repartition(max(1, len(rows) // 500))
    space = _latent_space(table, len(vocabulary), RANK)
    folded = np.stack([np.asarray(v) @ space[t] for t, v in rows])
    folded /= np.linalg.norm(folded, axis=1, keepdims=True) + 1e-9
    lengths = np.array([len(w) for w in whole])
    return Index(
        vocabulary=vocabulary,
        folding=(space * weight[:, None]).astype(np.float32),
        passages=folded.astype(np.float32),
        owners=np.array(owners),
        items=kept,
        item_terms=np.searchsorted(vocabulary, np.concatenate(whole)),
        item_starts=np.cumsum(lengths) - lengths,
        lengths=lengths,
    )


def found_items(docs: DataFrame, benchmark: DataFrame) -> Column:
    """A column over ``docs``: the benchmark items found in ``text``, each with its cosine
    and the shares of its words and of its answer's words found in order.

    ``benchmark`` has ``item_id``, ``text`` and, if it names them, ``answer``. The share of an
    answer that is not named or has no words is null, and the item's words decide alone. Items of fewer than ``LEAST_WORDS`` words are found wherever
    they stand word for word, so one common word as an item is found in most texts. Null and
    empty texts hold nothing, and items without words are never found. Equal items are all reported. An empty table on either side
    gives empty lists.
    """
    spark = staging.prepare(docs.sparkSession)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).where("text is not null")
    columns, block = [], []

    def search_column(block: list) -> None:
        indexes = [i for i in (build_index(docs, block), ShortItems.of(block)) if i is not None]
        shared = spark.sparkContext.broadcast(indexes)

        @F.pandas_udf(FOUND)
        def search(texts: pd.Series) -> pd.Series:
            names = ("item_id", "cosine", "common", "answer")
            return pd.Series([[dict(zip(names, f, strict=True)) for i in shared.value for f in i.search(w)] for w in hash_texts(texts)])

        columns.append(search(F.col("text")))

    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK:
            search_column(block)
            block = []
    if block:
        search_column(block)
    return reduce(F.concat, columns) if columns else F.array().cast(FOUND)
