"""Words of many texts as arrays of 64-bit hashes.

Tasks that compare words or word sequences work on a batch of texts at once: the texts
are laid end to end as UTF-8 bytes, and numpy finds the words and their hashes without a
Python loop over words.  Equal words have equal hashes on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Texts are handled together up to about this many bytes; a longer text is handled alone.
BATCH_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2 ** 64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers of the base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BATCH_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_table(separators: bytes) -> bytes:
    """A byte translation: A-Z to a-z, ``separators`` to zero, all else unchanged."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for b in separators:
        table[b] = 0
    return bytes(table)


#: Words as runs without white space, and as runs of letters and digits.
SPACED = word_table(b" \t\n\v\f\r")
ALPHANUMERIC = word_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of a batch of texts: ``hashes``, byte positions ``starts`` and ``ends`` in
    ``data``, and for text k the words ``bounds[k]`` up to ``bounds[k + 1]``.  ``sums`` are
    the running sums over bytes that any part of a word gets its hash from."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: bytes
    sums: np.ndarray

    def stems(self, size: int) -> np.ndarray:
        """Hashes of the words' first ``size`` bytes."""
        ends = np.minimum(self.starts + size, self.ends)
        return mix((self.sums[ends] - self.sums[self.starts]) * _power("down", len(self.sums))[self.starts])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words within one text, and their first words."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        combined = self.hashes[:n].copy()
        for k in range(1, size):
            combined = combined * np.uint64(_BASE) + self.hashes[k:k + n]
        room = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n]
        first = np.flatnonzero(np.arange(n) + size <= room)
        return mix(combined[first]), first

    def text_of(self, first: int, size: int) -> bytes:
        """The given words, separated by single spaces."""
        return b" ".join(self.data[self.starts[i]:self.ends[i]] for i in range(first, first + size))


def split_words(texts: list[bytes], table: bytes) -> Words:
    """Words of ``texts`` under a translation made by :func:`word_table`."""
    data = b"\0".join(texts).translate(table) + b"\0"
    raw = np.frombuffer(data, np.uint8)
    inside = np.empty(len(raw) + 1, np.int8)
    inside[0], inside[1:] = 0, raw != 0
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power("up", len(raw)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", len(sums))[starts])
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return Words(hashes, starts, ends, bounds, data, sums)


def in_batches(texts: Iterable[str | None], limit: int = BATCH_BYTES, rows: int = 10_000) -> Iterator[list[bytes]]:
    """Consecutive texts as UTF-8 bytes (null as empty), up to ``limit`` bytes and ``rows`` texts at a time."""
    batch, size = [], 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass") if text else b""
        if batch and (size + len(raw) > limit or len(batch) == rows):
            yield batch
            batch, size = [], 0
        batch.append(raw)
        size += len(raw) + 1
    if batch:
        yield batch


def distinct_per_text(values: np.ndarray, owners: np.ndarray, n_texts: int) -> list[np.ndarray]:
    """Sorted distinct ``values`` of each text; ``owners`` ascend."""
    cuts = np.searchsorted(owners, np.arange(1, n_texts))
    return [np.unique(part) for part in np.split(values, cuts)]


def span_hashes(raw: bytes, size: int) -> np.ndarray:
    """The hash of every run of ``size`` bytes."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1)) * _power("up", len(raw)), out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * _power("down", len(sums) - size))
