"""Words of many texts as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: Everything but ASCII letters, digits and the bytes of other characters separates words;
#: ASCII capitals count as small letters.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Bytes hashed at once; a longer text is cut at a space near this size.
PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, 2 * PIECE), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def _hash_piece(data: bytes) -> np.ndarray:
    raw = np.frombuffer(b" " + data + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(raw == 32))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _tables(len(raw))
    sums = np.cumsum(raw * power[: len(raw)])
    h = (sums[ends] - sums[starts]) * inverse[starts]
    h = (h ^ h >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def hash_words(text: str | None) -> np.ndarray:
    """The words of a text in order, as unsigned 64-bit hashes."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS)
    found, at = [], 0
    while at < len(data) or not found:
        end = at + PIECE
        if end < len(data):
            end = max(data.rfind(b" ", at, end), 0) or data.find(b" ", end)
            end = len(data) if end <= at else end
        found.append(_hash_piece(data[at:end]))
        at = end
    return np.concatenate(found) if len(found) > 1 else found[0]


def hash_texts(texts: Iterable[str | None]) -> list[np.ndarray]:
    """:func:`hash_words` of each text; short texts are hashed many at a time."""
    out: list[np.ndarray] = []
    waiting: list[bytes] = []
    size = 0

    def flush() -> None:
        if waiting:
            # A separator word that no text holds marks where each text ends.
            hashes = _hash_piece(b" \x00 ".join(waiting) + b" \x00")
            cuts = np.flatnonzero(hashes == _END)
            out.extend(hashes[a:b] for a, b in zip([0, *(cuts[:-1] + 1)], cuts, strict=True))
            waiting.clear()

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(LETTERS)
        if len(data) > PIECE // 4:
            flush()
            size = 0
            out.append(hash_words(text))
            continue
        waiting.append(data)
        size += len(data)
        if size > PIECE:
            flush()
            size = 0
    flush()
    return out


_END = _hash_piece(b"\x00")[0]


def parts(data: bytes, size: int = PIECE) -> Iterator[bytes]:
    """``data`` in parts of about ``size`` bytes, each but the first starting with a space."""
    at = 0
    while at < len(data):
        end = -1 if len(data) - at > size else len(data)
        if end < 0:
            end = data.rfind(b" ", at + 1, at + size)
        if end < 0:
            end = data.find(b" ", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end
