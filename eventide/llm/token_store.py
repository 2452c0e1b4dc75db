"""Token ids of documents in compressed files that answer questions without unpacking.

Documents are tokenised in ascending ``doc_id`` order and cut into shards. A shard is a
wavelet matrix: one plane of bits per binary digit of the ids, each plane in the order that
the planes above sort it into. Counting ones up to a place (rank) and finding the n-th one
(select) then give the id at any position, how often an id occurs, and where. Spark writes
the shards as rows of Parquet files, so a lost task is simply written again.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm import staging

#: Tokens in a shard, at about; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 21
#: Words whose ids a tokenizing process remembers.
KNOWN_WORDS = 1_000_000
#: Characters of text whose words are looked up, and tokenised if new, together.
TOGETHER = 1 << 22
#: A word put after each new word, so that one text brings the ids of ``IN_A_ROW`` of them.
BETWEEN = "|"
IN_A_ROW = 100
#: Whether a word has only small letters that no normalising changes.
LETTERS_ONLY = re.compile("[a-zß-öø-ÿ]+").fullmatch
#: Every byte with ASCII white space as a space; also with ASCII letters small.
SPACES = bytes(32 if 9 <= c <= 13 else c for c in range(256))
SMALL = SPACES.lower()
#: A byte's kind: 1 for small ASCII letters, 2 for ASCII marks, else 0.
KINDS = bytes(1 if 97 <= c <= 122 else 2 if 32 < c < 127 and not chr(c).isalnum() else 0 for c in range(256))
FORMAT = (
    "part int, number int, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "zeros array<long>, planes array<binary>"
)


class WaveletMatrix:
    """Planes from the highest binary digit down; ``zeros`` counts the zeros of each."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.words = [np.frombuffer(p, np.uint64) for p in planes]
        self._ones: dict[int, np.ndarray] = {}

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(int(ids.max()).bit_length(), 1) if len(ids) else 1
        row = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        zeros, planes = [], []
        for digit in range(digits - 1, -1, -1):
            bit = row & row.dtype.type(1 << digit) != 0
            # Places are several times faster than masks, which stumble over random bits.
            low, high = np.flatnonzero(~bit), np.flatnonzero(bit)
            packed = np.packbits(bit, bitorder="little").tobytes()
            planes.append(packed + bytes(-len(packed) % 8))
            zeros.append(len(low))
            row = np.concatenate((row.take(low), row.take(high)))
        return cls(len(ids), zeros, planes)

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones of a plane before each position."""
        if level not in self._ones:
            counts = np.bitwise_count(self.words[level]).astype(np.int64)
            self._ones[level] = np.concatenate(([0], np.cumsum(counts)))
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        padded = np.append(self.words[level], np.uint64(0))
        return self._ones[level][word] + np.bitwise_count(padded[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def access(self, positions: np.ndarray) -> np.ndarray:
        """The ids at some positions."""
        at, ids = np.asarray(positions, np.int64), np.zeros(len(positions), np.int64)
        for level, zeros in enumerate(self.zeros):
            one = (self.words[level][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            before = self._rank(level, at)
            at = np.where(one, zeros + before, at - before)
            ids = ids << 1 | one
        return ids

    def _range(self, token: int) -> tuple[int, int]:
        """Where the lowest order holds the token."""
        ends = np.array([0, self.n if 0 <= token >> len(self.zeros) < 1 else 0])
        for level, zeros in enumerate(self.zeros):
            before = self._rank(level, ends)
            ends = zeros + before if token >> (len(self.zeros) - 1 - level) & 1 else ends - before
        return int(ends[0]), int(ends[1])

    def count(self, token: int) -> int:
        start, end = self._range(token)
        return end - start

    def occurrences(self, token: int) -> np.ndarray:
        """Positions of a token, ascending, by selecting upwards plane by plane."""
        at = np.arange(*self._range(token))
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.unpackbits(self.words[level].view(np.uint8), count=self.n, bitorder="little")
            one = token >> (len(self.zeros) - 1 - level) & 1
            at = np.flatnonzero(bits == one)[at - self.zeros[level] * one]
        return at

    def decode(self) -> np.ndarray:
        """All ids in order, rebuilt from the lowest plane upwards."""
        row = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = np.unpackbits(self.words[level].view(np.uint8), count=self.n, bitorder="little").view(bool)
            up = np.empty_like(row)
            up[np.flatnonzero(~bit)] = row[: self.zeros[level]]
            up[np.flatnonzero(bit)] = row[self.zeros[level] :] | row.dtype.type(1 << (len(self.zeros) - 1 - level))
            row = up
        return row.astype(np.uint32)


class Encoder:
    """Texts to ids as bytes. With ``by_word``, for byte-level tokenizers that lower-case, drop
    white space and never join across it or from a letter to a mark, each word is tokenised
    once and remembered."""

    def __init__(self, tokenizer_file: str, by_word: bool):
        # Spark already runs a task on every core; threads of the tokenizer would compete with
        # them, and cost more than they bring on batches of a few words.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Words of small letters need neither normalising nor splitting, which take half the time,
        # if their last tokens can be told by a suffix.
        self.for_letters = Tokenizer.from_file(tokenizer_file)
        self.for_letters.normalizer = normalizers.Sequence([])
        self.for_letters.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(BETWEEN)
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {i: spelled(chr(i))[0][0] for i in range(ord("ß"), ord("ÿ") + 1)}
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.by_word = by_word
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str], tokenizer=None) -> list[bytes]:
        found = (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in found]

    def _learn(self, words: set[str]) -> None:
        letters = [w for w in words if LETTERS_ONLY(w)] if self.is_last.any() else []
        rows = [BETWEEN.join(letters[i : i + IN_A_ROW]).translate(self.spelling) for i in range(0, len(letters), IN_A_ROW)]
        ids = np.frombuffer(b"".join(self._ids(rows, self.for_letters)), np.uint32)
        words = words.difference(self._keep(letters, ids, np.flatnonzero(self.is_last[ids]) + 1, 0))
        others = [w for w in words if BETWEEN not in w]
        rows = [f" {BETWEEN} ".join([*others[i : i + IN_A_ROW], ""]) for i in range(0, len(others), IN_A_ROW)]
        mark, *found = self._ids([BETWEEN, *rows])
        ids = np.frombuffer(b"".join(found), np.uint32)
        if len(mark) == 4:
            words = words.difference(self._keep(others, ids, np.flatnonzero(ids == np.frombuffer(mark, np.uint32)[0]), 1))
        alone = list(words)
        self.known.update(zip(alone, self._ids(alone), strict=True))

    def _keep(self, words: list[str], ids: np.ndarray, ends: np.ndarray, between: int) -> list[str]:
        """Remember the words' ids, with some ``between`` them, if each word has an end; the words kept."""
        if len(ends) != len(words):
            return []
        joined, ends = ids.tobytes(), 4 * ends
        starts = [0, *(ends[:-1] + 4 * between).tolist()]
        self.known.update((w, joined[a:b]) for w, a, b in zip(words, starts, ends.tolist()))
        return words

    def _as_written(self, text: bytes) -> bool:
        """Whether a text's capitals and marks must stay: it has special tokens, whose spelling
        counts, or combining accents, which join small letters only."""
        small = text.lower()
        return b"\xcc" in small or b"\xcd" in small or any(s in small for s in self.special)

    def _words(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The texts cut at white space, and how many words come before each text and before the
        end. Letters are made small, and marks after them cut off, where the tokenizer treats that
        alike: it leaves fewer different words."""
        small = bytearray().join(texts).translate(SMALL)
        row, kinds = np.frombuffer(small, np.uint8), np.frombuffer(small.translate(KINDS), np.uint8)
        bounds = np.cumsum([0, *map(len, texts)])
        latin = np.flatnonzero(row[:-1] == 0xC3) + 1  # The second bytes of À to ÿ.
        letter = row[latin]
        kinds[latin] = (letter != 0x97) & (letter != 0xB7)  # All but × and ÷.
        row[latin] += np.where((letter < 0x9F) & (letter != 0x97), np.uint8(32), np.uint8(0))
        for i, text in enumerate(texts):
            if self._as_written(text):
                here = slice(bounds[i], bounds[i + 1])
                row[here], kinds[here] = np.frombuffer(text.translate(SPACES), np.uint8), 0
        solid = row != 32
        first = np.ones(len(row) + 1, bool)
        first[1:-1] = ~solid[:-1] | (kinds[:-1] == 1) & (kinds[1:] == 2)
        first[bounds] = True
        kept = np.flatnonzero(solid)
        starts = np.flatnonzero(first[kept])
        offsets = np.append(starts, len(kept))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(row[kept]))
        return words, np.searchsorted(starts, np.searchsorted(kept, bounds))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        if not self.by_word:
            yield from (self._ids([text or ""])[0] for text in texts)
            return
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            waiting.append((text or "").encode())
            size += len(waiting[-1])
            if size >= TOGETHER:
                yield from self._looked_up(waiting)
                waiting, size = [], 0
        yield from self._looked_up(waiting)

    def _looked_up(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each different word is looked up once; its ids are then copied to all its places."""
        split, bounds = self._words(texts)
        coded = split.dictionary_encode()
        words, places = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        found = list(map(self.known.get, words))
        new = {w for w, ids in zip(words, found, strict=True) if ids is None}
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = set(words)
        if new:
            self._learn(new)
            found = [self.known[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        n = lengths[places]
        ends = np.concatenate(([0], np.cumsum(n)))
        source = np.repeat(starts[places] - ends[:-1], n)
        source += np.arange(len(source))
        ids = np.frombuffer(b"".join(found), np.uint32)[source]
        cuts = ends[bounds].tolist()
        for start, end in zip(cuts, cuts[1:]):
            yield ids[start:end].tobytes()


@functools.cache
def encoder(tokenizer_file: str, by_word: bool) -> Encoder:
    """The process's encoder. Tasks reach it by this function's name: a variable of this module
    that their own code used would be copied to each of them, empty."""
    return Encoder(tokenizer_file, by_word)


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False) -> None:
    """Write the ids of every whole ``text``, each followed by ``end_id``, to ``path``.

    The tokenizer's file must exist on every executor. Null texts count as empty; rows with a
    null ``doc_id`` come first, and repeated rows are all written. Other columns are ignored.
    An empty table gives no shards."""
    staging.prepare(docs.sparkSession)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, end = TaskContext.get().partitionId(), 0, np.uint32(end_id).tobytes()
        names: list = []
        texts: list[bytes] = []
        size = 0

        def shard() -> pd.DataFrame:
            m = WaveletMatrix.build(np.frombuffer(b"".join(texts), np.uint32))
            row = (part, number, m.n, names, [len(t) // 4 for t in texts], m.zeros, [w.tobytes() for w in m.words])
            return pd.DataFrame([row], columns=["part", "number", "n_tokens", "doc_ids", "lengths", "zeros", "planes"])

        for batch in batches:
            for doc_id, ids in zip(batch["id"], encoder(tokenizer_file, by_word).encode(batch["text"]), strict=True):
                names.append(int(doc_id) if doc_id else None)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= SHARD_TOKENS:
                    yield shard()
                    number, names, texts, size = number + 1, [], [], 0
        if texts:
            yield shard()

    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # Ids travel as text: pandas would turn a column with nulls into inexact floats.
    named = rows.select(F.col("doc_id").cast("string").alias("id"), "text")
    named.mapInPandas(build, FORMAT).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """What the files at ``path`` hold per document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` over its ids as little-endian 32-bit integers."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                ids = WaveletMatrix(r.n_tokens, r.zeros, r.planes).decode().astype("<u4").tobytes()
                ends = np.cumsum(r.lengths)
                starts = ends - r.lengths
                sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(starts, ends, strict=True)]
                yield pd.DataFrame({"part": r.part, "number": r.number, "id": r.names, "at": starts, "n_tokens": r.lengths, "ids_crc32": sums})

    shards = spark.read.schema(FORMAT).parquet(path)
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, "2")
    try:
        named = shards.withColumn("names", F.transform("doc_ids", lambda i: i.cast("string"))).drop("doc_ids")
        found = staging.stage(named.mapInPandas(digest, "part int, number int, id string, at long, n_tokens long, ids_crc32 long"), "token-digests")
    finally:
        spark.conf.set(batch, usual)
    return found.join(starts, ["part", "number"]).select(
        F.col("id").cast("long").alias("doc_id"), (F.col("first") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """The documents that hold a token, with how often (``n``), straight from the planes."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                at = WaveletMatrix(r.n_tokens, r.zeros, r.planes).occurrences(token)
                owner, n = np.unique(np.searchsorted(np.cumsum(r.lengths), at, side="right"), return_counts=True)
                yield pd.DataFrame({"id": np.asarray(r.names, object)[owner], "n": n})

    shards = spark.read.schema(FORMAT).parquet(path).withColumn("names", F.transform("doc_ids", lambda i: i.cast("string")))
    return shards.drop("doc_ids").mapInPandas(find, "id string, n long").select(F.col("id").cast("long").alias("doc_id"), "n")
