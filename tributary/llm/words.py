"""Words of many texts at once, as arrays: where they lie, and a 64-bit hash of each word or window.

Texts are handled as UTF-8 bytes. The separators are ASCII characters only, so cutting bytes cuts
characters in the same places, and no text is decoded or split into Python strings.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: Every ASCII character that is neither a digit nor a lower-case letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not (48 <= b <= 57 or 97 <= b <= 122))

_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_SLAB = 1 << 18  # bytes hashed at once, so that working memory does not grow with a text


@functools.lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of a few texts in order; word ``i`` is ``data[start[i]:end[i]]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  #: of each text, its first word; one more entry ends the last text

    def text(self, i: int, j: int) -> bytes:
        """The bytes from the start of word ``i`` to the end of word ``j - 1``."""
        return self.data[self.start[i] : self.end[j - 1]].tobytes() if j > i else b""

    def hashes(self, most: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, or of each word's first ``most`` bytes."""
        out = np.zeros(len(self.start), np.uint64)
        at = 0
        while at < len(out):
            base = self.start[at]
            to = max(at + 1, int(np.searchsorted(self.end, base + _SLAB, "right")))
            start, end = self.start[at:to] - base, self.end[at:to] - base
            part = self.data[base : base + end[-1]]
            if most is not None:
                end = np.minimum(end, start + most)
            # A word's polynomial is a difference of prefix sums, shifted back by the inverse power.
            room = max(_SLAB, len(part)) + 1
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part + np.uint64(1)) * _powers(_BASE, room)[: len(part)], out=sums[1:])
            value = (sums[end] - sums[start]) * _powers(pow(_BASE, -1, 1 << 64), room)[start]
            out[at:to] = value + (end - start).astype(np.uint64) * np.uint64(_STEP)
            at = to
        return mix(out)

    def windows(self, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        return windows(self.hashes() if hashes is None else hashes, self.first, size)


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First element and hash of every run of ``size`` elements that does not cross a bound in ``first``."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, power in enumerate(_powers(_STEP, size)):
        total += hashes[k : k + n] * power
    at = np.arange(n)
    at = at[np.searchsorted(first, at, "right") == np.searchsorted(first, at + size - 1, "right")]
    return at, mix(total[at])


def read_words(texts: Iterable[str | None], separators: bytes = WHITE_SPACE, lower: bool = False) -> Words:
    """The words of ``texts``: runs without a separator. ``lower`` turns A-Z into a-z first; null has no words."""
    parts = [(t or "").encode() for t in texts]
    raw = b" ".join(parts) + b" "
    data = np.frombuffer(raw.lower() if lower else raw, np.uint8)  # bytes.lower() changes A-Z only
    is_word = np.ones(256, np.int8)
    is_word[np.frombuffer(separators + b" ", np.uint8)] = 0
    edge = np.diff(is_word[data], prepend=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    ends = np.cumsum([len(p) + 1 for p in parts]) if parts else np.zeros(0, np.int64)
    return Words(data, start, end, np.append(0, np.searchsorted(start, ends)).astype(np.int64))


def in_groups(lengths: Iterable[int], most: int = 1 << 19) -> Iterator[slice]:
    """Cut a sequence of texts into runs of at most ``most`` characters; a longer text is a run of its own.

    After the last run, memory that Arrow keeps for later batches is given back: a worker may serve many jobs.
    """
    begin = total = 0
    i = -1
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield slice(begin, i)
            begin, total = i, 0
        total += n + 1
    if i >= begin:
        yield slice(begin, i + 1)
    pa.default_memory_pool().release_unused()
