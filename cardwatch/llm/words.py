"""Vectorised words and hashes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to so many bytes, or one at a time if longer.
STEP_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, STEP_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


@dataclass
class Words:
    """Words of some texts: ``hashes`` of all words; text i has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def runs(self, n: int) -> np.ndarray:
        """A hash of the n words from each position on, across text ends too."""
        total = np.zeros(max(0, len(self.hashes) - n + 1), np.uint64)
        for i in range(n if len(total) else 0):
            total += self.hashes[i : i + len(total)] * np.uint64((_BASE * (2 * i + 3) | 1) % (1 << 64))
        return mix64(total)


def words_of(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, Words]]:
    """Words (runs of bytes other than ASCII white space) of consecutive groups of texts, with each group's first index.

    A null text has none.  ``lower`` folds A-Z.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
        yield at, _hashed(data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at], lower)
        at = end


def _hashed(data: np.ndarray, offsets: np.ndarray, lower: bool) -> Words:
    n = len(data)
    space = np.ones(n + 1, bool)
    space[:n] = _SPACE[data]
    before, after = np.ones(n + 1, bool), space[1:].copy()
    before[1:] = space[:n]
    before[offsets] = True
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(~space[:n] & before[:n])
    ends = np.flatnonzero(~space[:n] & after) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, n), out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _powers_of(pow(_BASE, -1, 1 << 64), n + 1)[starts]
    return Words(mix64(hashes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets))
