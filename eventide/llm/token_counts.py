"""How many tokens texts have, without keeping the tokens.

Texts reach Python in Arrow batches that are limited by their bytes, and only lengths go back.
A text is cut where no entry of the vocabulary could reach across: before the spaces that
follow a word, or between two characters that no entry has side by side. Tokens on both sides
of such a cut are the same as in the whole text, so each different stretch is encoded once and
long texts take no more memory than short ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm import staging

#: Bytes of text in an Arrow batch; a longer text has a batch of its own.
BATCH_BYTES = 16 << 20
#: Stretches whose lengths a worker remembers, and the longest of them in characters.
KNOWN, KNOWN_LENGTH = 1_000_000, 64
#: Characters of text whose new stretches are encoded together.
TOGETHER = 1 << 20
#: Characters after which a stretch without spaces is cut as soon as it can be.
LONG = 100_000

SPACE = "▁"
_STRETCH = re.compile(" +[^ ]*")


class TokenCounter:
    """Counts the tokens of a SentencePiece model, with no start, end or added special tokens."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not self.model.is_byte(i)]
        self.pairs = {piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self.known = {" ": 1}
        # Models that rewrite their input, or whose entries run on past a word, get whole texts.
        sample = " a  " + "".join(map(chr, range(1, 0xD800)))
        runs_on = any(pair[1] == SPACE != pair[0] for pair in self.pairs)
        self.whole = runs_on or self.model.normalize(sample) != (" " + sample).replace(" ", SPACE)

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.model.encode(texts, num_threads=1)))

    def _long(self, text: str) -> int:
        """Tokens of a stretch without inner spaces, part by part."""
        parts, at = [], 0
        while at < len(text):
            end = at + LONG
            while end < len(text) and text[end - 1 : end + 1].replace(" ", SPACE) in self.pairs:
                end += 1
            parts.append(text[at:end])
            at = end
        # The model puts a space before each text. A line break keeps it off the later parts;
        # it is never joined with anything, so both can be taken off again.
        lead = self._lengths(["\n"])[0]
        return self._lengths(parts[:1])[0] + sum(self._lengths([f"\n{part}"])[0] - lead for part in parts[1:])

    def _learn(self, new: list[str]) -> None:
        """Note the lengths of new stretches."""
        short = [s for s in new if len(s) <= LONG]
        # One call for all of them: each call of the model has a cost of its own.
        self.known.update(zip(short, self._lengths([s[1:] for s in short]), strict=True))
        self.known.update((s, self._long(s[1:])) for s in new if len(s) > LONG)

    def _counted(self, texts: list[str]) -> list[int]:
        if self.whole:
            return self._lengths(texts)
        found = [_STRETCH.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = list(set().union(*found).difference(self.known))
        if new:
            self._learn(new)
        counts = [sum(map(self.known.__getitem__, stretches)) for stretches in found]
        for s in new:
            if len(s) > KNOWN_LENGTH:
                del self.known[s]
        if len(self.known) > KNOWN:
            self.known = {" ": 1}
        return counts

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """The number of tokens of each text; a null text has none."""
        counts: list[int] = []
        waiting: list[str] = []
        size = 0
        for text in texts:
            waiting.append(text or "")
            size += len(text or "")
            if size >= TOGETHER:
                counts += self._counted(waiting)
                waiting, size = [], 0
        return counts + self._counted(waiting)


_counters: dict[str, TokenCounter] = {}


def token_count(spark: SparkSession, model_file: str) -> Callable[[Column | str], Column]:
    """A column function that gives the number of tokens of each whole text.

    The model's file must exist on every executor. Null and empty texts have no tokens."""
    staging.prepare(spark).conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counters.get(model_file) or _counters.setdefault(model_file, TokenCounter(model_file))
        return pa.array(counter.count(texts.to_pylist()), pa.int64())

    return count
