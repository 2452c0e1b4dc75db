"""Score documents by the difference of their cross-entropy under two language models.

A target model (texts one wants more of) and a background model (the whole corpus) are word
bigram models over one vocabulary with the same smoothing, and the background's counts are
brought to the target's size. A document's score is its mean loss per word under the
background model less that under the target model: above zero, it is more like the target.
What a text itself adds to the counts of its pairs, contexts and rarer words is taken off when
it is scored. Texts that the models were made from are thus judged like all others.

Every text and every word is counted. Pairs of two frequent words are scored from a table of
fixed size that is sent to every task. All other pairs hold a rarer word, and are dealt out by
it together with the documents they occur in: whatever a pair's loss needs is then in one
place, and no such word has more than a small share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.words import hash_texts

#: Entries of the table of frequent words. Number 0 stands for any rarer word, number 1 for
#: the start of a text.
FREQUENT = 2048
#: Pseudo-counts of the single-word model that each context starts with.
SMOOTHING = 20.0
#: Words and texts (at most 2^16) that are dealt out at once, and words scored in one group.
CHUNK_WORDS, CHUNK_TEXTS, GROUP_WORDS = 2_000_000, 50_000, 500_000
#: What is noted of each dealt pair: its rarer word comes first, it ends its text, its text
#: counts for the background, and for the target.
LEADS, ENDS, COUNTED, TARGET = 1, 2, 4, 8


def _vocabulary(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the most frequent words in ascending order, and the number of all words."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words, n = np.unique(np.concatenate([*hash_texts(batch["text"]), np.zeros(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "n": n})

    counts = docs.where("marks > 0").select("text").mapInPandas(count, "word long, n long")
    counts = staging.stage(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT - 2).collect()
    return np.sort(np.array([r["word"] for r in top], np.int64).view(np.uint64)), counts.count()


def _pairs(texts: list[np.ndarray], vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each word of the texts: its hash and number, those of the word before it, and its
    text."""
    lengths = np.array([len(t) for t in texts], np.int64)
    words = np.concatenate([*texts, np.zeros(0, np.uint64)])
    numbers = np.zeros(len(words), np.int64)
    if len(vocabulary):
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        numbers = np.where(vocabulary[at] == words, at + 2, 0)
    before, number_before = np.roll(words, 1), np.roll(numbers, 1)
    number_before[(np.cumsum(lengths) - lengths)[lengths > 0]] = 1
    return words, numbers, before, number_before, np.repeat(np.arange(len(texts)), lengths)


def _frequent_pairs(docs: DataFrame, vocabulary: np.ndarray, distinct: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of all pairs of frequent words in both models, the background's brought to the
    target's size; the chance of each frequent word; and the sizes of both."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    size = FREQUENT

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, size**2), np.int64)
        for batch in batches:
            _, b, _, a, text = _pairs(hash_texts(batch["text"]), shared.value)
            pairs, marks = a * size + b, batch["marks"].to_numpy()[text]
            for k, mark in enumerate((COUNTED, TARGET)):
                some, n = np.unique(pairs[marks & mark > 0], return_counts=True)
                counts[k, some] += n
        some = np.flatnonzero(counts[0])
        for at in np.array_split(some, len(some) // 100_000 + 1):
            yield pd.DataFrame({"a": at // size, "b": at % size, "everywhere": counts[0, at], "target": counts[1, at]})

    pairs = docs.where("marks > 0").select("text", "marks").mapInPandas(count, "a int, b int, everywhere long, target long")
    pairs = staging.stage(pairs.groupBy("a", "b").agg(F.sum("everywhere").alias("everywhere"), F.sum("target").alias("target")), "word-pairs")
    single = np.zeros((2, size))
    for r in pairs.groupBy("b").agg(F.sum("everywhere").alias("n"), F.sum("target").alias("t")).collect():
        single[:, r["b"]] = r["n"], r["t"]
    # Each word of the vocabulary, and one that is not in it, count once more than they occur.
    sizes = single.sum(axis=1) + distinct + 1
    match = sizes[1] / sizes[0]
    single = (single + 1) / sizes[:, None]

    def row(rows: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((2, size), np.float32)
        counts[0, rows["b"]], counts[1, rows["b"]] = rows["everywhere"] * match, rows["target"]
        return pd.DataFrame({"a": [rows["a"].iloc[0]], "counts": [counts.tobytes()]})

    table = np.zeros((2, size, size), np.float32)
    for r in pairs.where("a > 0").groupBy("a").applyInPandas(row, "a int, counts binary").toLocalIterator():
        table[:, r["a"]] = np.frombuffer(r["counts"], np.float32).reshape(2, size)
    return table, single, sizes


def _repeats(keys: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """A number for each key and text, the same wherever both are."""
    return np.unique(keys * (int(texts.max(initial=0)) + 1) + texts, return_inverse=True)[1]


def _frequent_losses(text: np.ndarray, a: np.ndarray, b: np.ndarray, marks: np.ndarray, counts: np.ndarray, single: np.ndarray, match: float) -> np.ndarray:
    """Background less target loss for words ``b`` after frequent words ``a``. Of a rarer word,
    number 0, it is the part that depends on ``a``."""
    contexts = counts.sum(axis=2, dtype=np.float64)
    pair, context = _repeats(a * FREQUENT + b, text), _repeats(a, text)
    own_pair, own_context = np.bincount(pair)[pair], np.bincount(context)[context]
    chance, around = [], []
    for k, (mark, scale) in enumerate(((COUNTED, match), (TARGET, 1.0))):
        own = (marks & mark > 0) * scale
        chance.append(np.where(b > 0, np.maximum(counts[k, a, b] - own * own_pair, 0) + SMOOTHING * single[k, b], 1))
        around.append(np.maximum(contexts[k, a] - own * own_context, 0) + SMOOTHING)
    return np.log(chance[1] / chance[0]) - np.log(around[1] / around[0])


def _deal(docs: DataFrame, vocabulary: np.ndarray, table: np.ndarray, single: np.ndarray, sizes: np.ndarray, groups: int) -> DataFrame:
    """Pairs with a rarer word, packed by chunk of texts and group of words; and for each chunk
    a row of its own (negative group) with its texts' ids, lengths and sums over the table."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, table, single))
    match = sizes[1] / sizes[0]

    def pack(ids: list[int], marks: list[int], texts: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        vocabulary, table, single = shared.value
        b, number, a, number_before, text = _pairs(texts, vocabulary)
        lengths = np.array([len(t) for t in texts], np.int64)
        notes = np.array(marks, np.uint8)[text]
        at = np.flatnonzero(number_before > 0)
        losses = _frequent_losses(text[at], number_before[at], number[at], notes[at], table, single, match)
        sums = np.bincount(text[at], losses, len(texts))
        yield pd.DataFrame({"group": [-1 - ids[0]], "chunk": [ids[0]], "words": [np.array(ids, np.int64).tobytes()],
                            "times": [lengths.tobytes()], "others": [sums.tobytes()], "texts": [b""], "notes": [b""]})
        notes[np.cumsum(lengths)[lengths > 0] - 1] |= ENDS
        second, first = np.flatnonzero(number == 0), np.flatnonzero((number > 0) & (number_before == 0))
        words = np.concatenate((b[second], a[first]))
        order = np.argsort(words)
        words = words[order]
        known = number_before[second]
        others = np.concatenate((np.where(known > 0, known.astype(np.uint64), a[second]), number[first].astype(np.uint64)))[order]
        notes = np.concatenate((notes[second], notes[first] | LEADS))[order].astype(np.uint8)
        text = text[np.concatenate((second, first))[order]].astype(np.uint16)
        starts = np.flatnonzero(np.concatenate(([True], words[1:] != words[:-1]))) if len(words) else np.zeros(0, np.int64)
        distinct, times = words[starts], np.diff(starts, append=len(words)).astype(np.uint32)
        group = ((distinct >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(group, prepend=-1, append=groups))
        ends = np.append(starts, len(words))
        rows = [
            (group[i], ids[0], distinct[i:j].tobytes(), times[i:j].tobytes(), *(x[ends[i] : ends[j]].tobytes() for x in (others, text, notes)))
            for i, j in zip(cuts[:-1], cuts[1:], strict=True)
        ]
        yield pd.DataFrame(rows, columns=["group", "chunk", "words", "times", "others", "texts", "notes"])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, marks, texts, size = [], [], [], 0
        for batch in batches:
            for i, mark, words in zip(batch["_row"], batch["marks"], hash_texts(batch["text"]), strict=True):
                ids.append(i)
                marks.append(mark)
                texts.append(words)
                size += len(words)
                if size >= CHUNK_WORDS or len(ids) == CHUNK_TEXTS:
                    yield from pack(ids, marks, texts)
                    ids, marks, texts, size = [], [], [], 0
        if ids:
            yield from pack(ids, marks, texts)

    schema = "group long, chunk long, words binary, times binary, others binary, texts binary, notes binary"
    return docs.select("_row", "marks", "text").mapInPandas(deal, schema)


def _rarer_pairs(dealt: DataFrame, single: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """Sums per text over the pairs of each group; the chunks' own rows stay as they are."""
    shared = dealt.sparkSession.sparkContext.broadcast(single)
    match = sizes[1] / sizes[0]

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["group"].iloc[0] < 0:
            return rows[["chunk", "words", "times", "others"]].rename(columns={"words": "ids", "times": "lengths", "others": "sums"})
        read = lambda name, kind: np.frombuffer(b"".join(rows[name]), kind)
        words = np.repeat(read("words", np.uint64), read("times", np.uint32))
        others, texts, notes = read("others", np.uint64), read("texts", np.uint16), read("notes", np.uint8)
        leads, ends = notes & LEADS > 0, notes & ENDS > 0
        document = np.repeat(np.arange(len(rows)), rows["notes"].map(len)) << 16 | texts
        _, word = np.unique(words, return_inverse=True)
        mixed = (words ^ words >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + others * np.uint64(0xD6E8FEB86659FD93) + leads
        _, pair = np.unique(mixed, return_inverse=True)
        own_word, own_pair = _repeats(word, document), _repeats(pair, document)
        elsewhere = lambda key, own, some: np.bincount(key, some)[key] - np.bincount(own, some)[own]
        chance, context = [], []
        for k, (mark, scale) in enumerate(((COUNTED, match), (TARGET, 1.0))):
            counted = notes & mark > 0
            alone = (elsewhere(word, own_word, counted & ~leads) + 1) / sizes[k]
            alone[leads] = shared.value[k, others[leads].astype(np.int64)]
            chance.append(elsewhere(pair, own_pair, counted) * scale + SMOOTHING * alone)
            context.append(elsewhere(word, own_word, counted & ~leads & ~ends) * scale + SMOOTHING)
        # A rarer word's part as a context is added where it is the second of its pair.
        losses = np.log(chance[1] / chance[0]) - np.where(leads | ends, 0, np.log(context[1] / context[0]))
        out, at = [], 0
        for chunk, packed in zip(rows["chunk"], rows["notes"], strict=True):
            here = slice(at, at + len(packed))
            at += len(packed)
            some, text = np.unique(texts[here], return_inverse=True)
            out.append((chunk, None, some.tobytes(), np.bincount(text, losses[here]).astype(np.float32).tobytes()))
        return pd.DataFrame(out, columns=["chunk", "ids", "lengths", "sums"])

    return dealt.groupBy("group").applyInPandas(score, "chunk long, ids binary, lengths binary, sums binary")


def _means(rows: pd.DataFrame) -> pd.DataFrame:
    """Scores of one chunk's texts from all sums over their words."""
    own = rows[rows["ids"].notna()].iloc[0]
    sums = np.frombuffer(own["sums"]).copy()
    for texts, part in rows.loc[rows["ids"].isna(), ["lengths", "sums"]].itertuples(index=False):
        sums[np.frombuffer(texts, np.uint16)] += np.frombuffer(part, np.float32)
    return pd.DataFrame({"_row": np.frombuffer(own["ids"], np.int64), "score": sums / np.maximum(np.frombuffer(own["lengths"], np.int64), 1)})


def scores(docs: DataFrame) -> DataFrame:
    """``docs`` with ``score`` in place of ``text``, ``target`` and ``counted``.

    ``target`` is true for texts of the target. Rows whose ``counted`` is false, if there is
    such a column, are scored by models that do not know them. Null and empty texts score
    zero, and so does every text if there is no target. Repeated rows are counted each time. A
    column ``score`` that ``docs`` has already is replaced; all others stay."""
    staging.prepare(docs.sparkSession)
    counted = F.coalesce("counted", F.lit(True)) if "counted" in docs.columns else F.lit(True)
    marks = F.when(~counted, 0).when(F.col("target"), COUNTED | TARGET).otherwise(COUNTED)
    marked = docs.withColumns({"_marks": marks, "_row": F.monotonically_increasing_id()}).drop("target", "counted", "score")
    marked = staging.stage(marked, "marked-texts")
    rest = marked.drop("text", "_marks")
    docs = marked.select("_row", F.col("_marks").alias("marks"), "text")
    if docs.where(F.col("marks") > COUNTED).isEmpty():
        return rest.drop("_row").withColumn("score", F.lit(0.0))
    vocabulary, distinct = _vocabulary(docs)
    table, single, sizes = _frequent_pairs(docs, vocabulary, distinct)
    groups = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), int(sizes[0]) // GROUP_WORDS)
    sums = _rarer_pairs(_deal(docs, vocabulary, table, single, sizes, groups), single, sizes)
    return rest.join(sums.groupBy("chunk").applyInPandas(_means, "_row long, score double"), "_row").drop("_row")
