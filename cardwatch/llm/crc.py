"""CRC-32 of many byte spans at once, by a table of each byte's share at each distance from the end.

CRC-32 is linear up to a constant that depends on the length alone.  So a span's CRC is the XOR of one
table entry per byte, chosen by the byte and its distance from the span's end, and of its length's
constant.  Spans longer than the table are cut into blocks from the end on; a block's XOR is moved past
the blocks behind it by tables for 1, 2, 4, ... blocks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Distances from the end that the table covers, which is also the length of a block.
BLOCK = 64
_POLYNOMIAL = 0xEDB88320
_EIGHT = np.uint32(8)


def _past_zeros() -> np.ndarray:
    """Entry [d, b]: what byte b adds to the CRC when d bytes follow it."""
    table = np.empty((BLOCK, 256), np.uint32)
    first = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        first = (first >> np.uint32(1)) ^ np.where(first & np.uint32(1), np.uint32(_POLYNOMIAL), np.uint32(0))
    table[0] = first
    for d in range(1, BLOCK):
        table[d] = (table[d - 1] >> _EIGHT) ^ first[table[d - 1] & np.uint32(255)]
    return table


SHARES = _past_zeros()


def _moved(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """CRC registers after the number of zero bytes that ``tables`` stand for."""
    parts = [tables[i][(values >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4)]
    return parts[0] ^ parts[1] ^ parts[2] ^ parts[3]


@lru_cache(maxsize=None)
def _mover(power: int) -> np.ndarray:
    """Four tables, one for each byte of a register, that move it past 2 ** ``power`` zero bytes."""
    registers = np.arange(256, dtype=np.uint32) << (np.arange(4, dtype=np.uint32) * _EIGHT)[:, None]
    if power == 0:
        return (registers >> _EIGHT) ^ SHARES[0][registers & np.uint32(255)]
    half = _mover(power - 1)
    return _moved(_moved(registers, half), half)


def _past(values: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Each register moved past its own number of zero bytes."""
    values = values.copy()
    for power in range(int(n_bytes.max(initial=0)).bit_length()):
        chosen = (n_bytes >> power & 1).astype(bool)
        values[chosen] = _moved(values[chosen], _mover(power))
    return values


#: CRC-32 of so many zero bytes, the constant of each length up to a block's.
_CONSTANTS = ~_past(np.full(BLOCK + 1, 0xFFFFFFFF, np.uint32), np.arange(BLOCK + 1))


def _short(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XOR of the byte shares of spans of 1 to ``BLOCK`` bytes."""
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    left = np.repeat(first + lengths - 1, lengths) - np.arange(int(lengths.sum()))
    found = SHARES.ravel()[left * 256 + data[np.repeat(ends - 1, lengths) - left]]
    return np.bitwise_xor.reduceat(found, first) if len(first) else np.empty(0, np.uint32)


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span ``data[start:end]`` of unsigned bytes; spans may overlap but not be empty."""
    lengths = ends - starts
    long = np.flatnonzero(lengths > BLOCK)
    if not len(long):
        return _short(data, starts, ends) ^ _CONSTANTS[lengths]
    found = np.empty(len(starts), np.uint32)
    short = lengths <= BLOCK
    found[short] = _short(data, starts[short], ends[short]) ^ _CONSTANTS[lengths[short]]
    blocks = -(-lengths[long] // BLOCK)
    first = np.cumsum(blocks) - blocks
    behind = np.repeat(first + blocks - 1, blocks) - np.arange(int(blocks.sum()))  # blocks between this one and the end
    last = np.repeat(ends[long], blocks) - behind * BLOCK
    parts = _short(data, np.maximum(last - BLOCK, np.repeat(starts[long], blocks)), last)
    constants = ~_past(np.full(len(long), 0xFFFFFFFF, np.uint32), lengths[long])
    found[long] = np.bitwise_xor.reduceat(_past(parts, behind * BLOCK), first) ^ constants
    return found
