"""Phrases whose words keep company more often than chance would have it.

Every run of one to four words is hashed to one of many partitions. A partition keeps a
Misra-Gries summary: when it holds more runs than its capacity, the same number is taken off
all of them and those left with nothing go. Its capacity exceeds the runs it gets divided by the
least frequency that matters, so every frequent run stays in it, whatever order and number of
tasks delivers the counts. A second pass over the texts counts the runs that stayed exactly, as
words, not as hashes.

The runs that stayed reach the second pass as a table of bits of fixed size. It may let other
runs pass, which are then counted for nothing; it never holds one back.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm import staging
from eventide.llm.words import parts

#: Words in the longest phrase.
LONGEST = 4
#: Bytes of text whose runs of words are counted together.
CHUNK = 8 << 20
#: How many times the least capacity a summary has: the more, the fewer runs stay by mistake.
ROOM = 4
#: Bits in the table of runs that stayed, for all partitions together (32 MB).
TABLE_BITS = 1 << 28
#: Parts into which the first rows of a language are searched before one task ranks them.
RANKED_APART = 32

#: Small letters for A-Z, a line break for what ends a piece, and a space for a tab.
_PLAIN = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c for c in range(256)).lower()
#: Stands between pieces as a word of its own. No text in UTF-8 holds this byte.
_END = b"\xff"
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def _plain(text: str | None) -> bytes:
    """A text ready to be split at spaces, ending with the end of a piece."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
    return data.replace(b"\n", b" \xff ") + b" \xff "


class Stretch:
    """Words of one language in order, and the runs that start at each."""

    def __init__(self, lang: str, data: bytes, seen: list[bytes]):
        """``seen``: words that came before, whose own runs are counted already."""
        self.lang, self.seen = lang, len(seen)
        self.words = seen + data.split()
        known = {word: xxhash.xxh64_intdigest(word) for word in set(self.words)}
        self.hashes = np.fromiter(map(known.__getitem__, self.words), np.uint64, len(self.words))
        self.is_word = self.hashes != np.uint64(xxhash.xxh64_intdigest(_END))

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each number of words: where its runs start, and their hashes."""
        mixed = np.uint64(xxhash.xxh64_intdigest(self.lang.encode("utf-8", "surrogatepass")))
        whole = True
        for n in range(1, LONGEST + 1):
            size = max(0, len(self.words) - n + 1)
            last = slice(len(self.words) - size, None)
            mixed = ((mixed if n == 1 else mixed[:size]) ^ self.hashes[last]) * _MIX[n - 1]
            mixed ^= mixed >> np.uint64(29)
            whole = (whole if n == 1 else whole[:size]) & self.is_word[last]
            at = np.flatnonzero(whole)
            at = at[at + n > self.seen]
            yield n, at, mixed[at]


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[Stretch]:
    """All texts, many at a time; a long one in several stretches."""
    waiting: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            data = _plain(text)
            if len(data) <= CHUNK:
                waiting.setdefault(lang, []).append(data)
                size += len(data)
                if size >= CHUNK:
                    yield from (Stretch(lang, b"".join(some), []) for lang, some in waiting.items())
                    waiting, size = {}, 0
                continue
            seen: list[bytes] = []
            for part in parts(data, CHUNK):
                stretch = Stretch(lang, part, seen)
                yield stretch
                seen = stretch.words[-LONGEST + 1 :]
    yield from (Stretch(lang, b"".join(some), []) for lang, some in waiting.items())


def _place(hashes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition of each run, and the 32 bits that name it there."""
    return (hashes >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32), hashes.astype(np.uint32)


def _bit(names: np.ndarray, width: int) -> np.ndarray:
    """The place of each run among the bits of its partition."""
    return (names.astype(np.uint64) * np.uint64(width) >> np.uint64(32)).astype(np.int64)


class Summary:
    """A Misra-Gries summary: counts that are at most ``lost`` too low."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.names, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, names: np.ndarray, counts: np.ndarray) -> None:
        """Merge further counts, or those of another summary."""
        self.names, at = np.unique(np.concatenate((self.names, names)), return_inverse=True)
        self.counts = np.bincount(at, np.concatenate((self.counts, counts))).astype(np.int64)
        if len(self.names) > self.capacity:
            off = np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1]
            stay = self.counts > off
            self.names, self.counts, self.lost = self.names[stay], self.counts[stay] - off, self.lost + int(off)


def _frequent_table(docs: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """Bits of all runs that may occur ``least`` times or more, and the number of partitions."""
    partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = TABLE_BITS // partitions

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mass = np.zeros(partitions, np.int64)
        for stretch in _stretches(batches):
            hashes, counts = np.unique(np.concatenate([h for _, _, h in stretch.runs()]), return_counts=True)
            partition, names = _place(hashes, partitions)
            cuts = np.flatnonzero(np.diff(partition.astype(np.int64), prepend=-1, append=partitions))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                mass[partition[a]] += counts[a:b].sum()
                yield pd.DataFrame({"partition": [int(partition[a])], "mass": 0, "names": [names[a:b].tobytes()], "counts": [counts[a:b].astype(np.uint32).tobytes()]})
        yield pd.DataFrame({"partition": np.arange(partitions), "mass": mass, "names": b"", "counts": b""}).query("mass > 0")

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, mass, summary, waiting, size = None, 0, Summary(0), [], 0

        def merge() -> None:
            summary.add(*(np.concatenate([x[i] for x in waiting]) for i in range(2)))

        def bits() -> pd.DataFrame:
            if waiting:
                merge()
            table = np.zeros(width, bool)
            table[_bit(summary.names[summary.counts + summary.lost >= least], width)] = True
            return pd.DataFrame({"partition": [now], "bits": [np.packbits(table).tobytes()]})

        for batch in batches:
            for partition, more, names, counts in batch.itertuples(index=False):
                if partition != now:
                    if now is not None:
                        yield bits()
                    now, mass, summary, waiting, size = partition, 0, None, [], 0
                # How many runs a partition gets from each task comes before the runs.
                mass += more
                if names:
                    summary = summary or Summary(ROOM * (mass // least + 1))
                    waiting.append((np.frombuffer(names, np.uint32), np.frombuffer(counts, np.uint32)))
                    size += len(waiting[-1][0])
                    if size > summary.capacity:
                        merge()
                        waiting, size = [], 0
        if now is not None:
            yield bits()

    dealt = docs.mapInPandas(deal, "partition int, mass long, names binary, counts binary").repartition("partition")
    tables = dealt.sortWithinPartitions("partition", F.desc("mass")).mapInPandas(summarise, "partition int, bits binary")
    table = np.zeros((partitions, -(-width // 8)), np.uint8)
    for row in tables.collect():
        table[row["partition"]] = np.frombuffer(row["bits"], np.uint8)
    return table, partitions


def frequent_runs(docs: DataFrame, least: int) -> DataFrame:
    """Runs of one to four words that occur ``least`` times or more in their language: ``lang``,
    ``phrase``, ``n_words`` and the exact count ``f``. A row without phrase for each language has
    the number of all its words."""
    table, partitions = _frequent_table(docs, least)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    width = TABLE_BITS // partitions

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stretch in _stretches(batches):
            words, total = stretch.words, 0
            for n, at, hashes in stretch.runs():
                total += len(at) if n == 1 else 0
                partition, names = _place(hashes, partitions)
                bit = _bit(names, width)
                at = at[shared.value[partition.astype(np.int64), bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1 > 0].tolist()
                found = Counter(words[i] for i in at) if n == 1 else Counter(b" ".join(words[i : i + n]) for i in at)
                phrases = [phrase.decode("utf-8", "surrogatepass") for phrase in found]
                yield pd.DataFrame({"lang": stretch.lang, "n_words": n, "phrase": phrases, "f": list(found.values())}, dtype=object)
            yield pd.DataFrame({"lang": [stretch.lang], "n_words": 0, "phrase": None, "f": total}, dtype=object)

    found = docs.mapInPandas(count, "lang string, n_words int, phrase string, f long")
    return found.groupBy("lang", "n_words", "phrase").agg(F.sum("f").alias("f")).where(f"f >= {least} or n_words = 0")


def collocations(docs: DataFrame, least: int = 30, first: int = 2000, covered: float = 0.8) -> DataFrame:
    """The ``first`` phrases of each language that hold together best.

    A phrase has two to four words within one piece of a text and occurs ``a >= least`` times.
    Cut in two, its parts occur ``l`` and ``r`` times; ``score`` is ``2000000 a / (l + r)`` at the
    cut where it is lowest. A phrase goes if a longer one that holds it occurs at least
    ``covered`` times as often. Null texts count as empty, a null ``lang`` as ``und``; repeated
    rows count each time, other columns are ignored, and an empty table gives no rows.
    """
    staging.prepare(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    runs = staging.stage(frequent_runs(texts, least), "frequent-runs")
    phrases = runs.where("n_words > 1").withColumnRenamed("f", "a")
    known = runs.where("n_words between 1 and 3")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.select("*", F.expr("substring_index(phrase, ' ', cut)").alias("head"), F.expr("substring_index(phrase, ' ', cut - n_words)").alias("tail"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    score = F.expr("(2000000BD * a) div (cast(l as decimal(20)) + r)").cast("long")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    begin, length = F.explode(F.sequence(F.lit(0), F.col("n_words") - 2)).alias("begin"), F.explode(F.sequence(F.lit(2), F.col("n_words") - F.col("begin"))).alias("length")
    inner = phrases.where("n_words > 2").select("*", begin).select("*", length).where("length < n_words")
    inner = inner.select("lang", F.expr("array_join(slice(split(phrase, ' '), begin + 1, length), ' ')").alias("phrase"), F.col("a").alias("longer"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    percent = round(100 * covered)
    kept = scored.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100BD * longer < {percent}BD * a")

    # Each language's first rows are picked in many tasks, and only those are ranked in one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    kept = kept.select("lang", "phrase", "a", "best.*", (F.abs(F.xxhash64("phrase")) % RANKED_APART).alias("part"))
    apart = Window.partitionBy("lang", "part").orderBy(*order)
    ranked = kept.withColumn("rank", F.row_number().over(apart)).where(F.col("rank") <= first)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= first)
    total = runs.where("n_words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(F.broadcast(total), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut")
