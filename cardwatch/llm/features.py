"""Hashed byte trigrams of texts, the features of the text models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to so many bytes, or one at a time if longer.
STEP_BYTES = 1 << 20
#: Stands before and after each text, so that a text of one byte has a trigram.
_EDGE = np.zeros(1, np.uint8)


def trigrams(texts: pa.Array, bits: int) -> Iterator[np.ndarray]:
    """For each text, the hashes (below 2 ** ``bits``) of its UTF-8 bytes three by three; none for a null or empty one."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data, at = np.frombuffer(data or b"", np.uint8), 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + STEP_BYTES, "right")) - 1)
        part = np.concatenate([_EDGE, data[offsets[at] : offsets[end]], _EDGE]).astype(np.uint32)
        hashes = (part[:-2] + (part[1:-1] << np.uint32(8)) + (part[2:] << np.uint32(16))) * np.uint32(2654435761) >> np.uint32(32 - bits)
        for a, b in zip(offsets[at:end] - offsets[at], offsets[at + 1 : end + 1] - offsets[at]):
            yield hashes[a:b]
        at = end


def summed(table: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Sum of the table's rows for all hashes of a text, in steps of bounded memory."""
    total = np.zeros(table.shape[1])
    for at in range(0, len(found), 1 << 18):
        total += table[found[at : at + (1 << 18)]].sum(axis=0)
    return total
