"""Many texts as one byte array, so that numpy handles an Arrow batch without a loop over words.

A block holds the UTF-8 bytes of whole texts, one after another, and the offset
at which each text starts.  A text longer than the block size forms a block of
its own, so texts are never cut and memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
# Odd multiplier of the polynomial hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, row after the last, bytes, offsets) over a text column; NULL has no bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    _, starts, data = column.buffers()
    at = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def byte_class(characters: bytes) -> np.ndarray:
    """A table of 256 flags, true at the given bytes."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


# Letters and digits of ASCII, and every byte of other characters.
WORD_BYTES = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))
                        + bytes(range(0x80, 0x100)))
SPACE_BYTES = byte_class(b" \t\n\v\f\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case; other bytes stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every longest run of ``member`` bytes; runs end where a text ends."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = member[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    here = inside[1:-1]
    starts = np.flatnonzero(here & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(here & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int, base: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    bits = max(20, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(bits, BASE)[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(bits, BASE_INVERSE)[starts])


def windows(values: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every ``width`` consecutive values of one text, and the index of its first value.

    ``values`` are span hashes; the hash depends on their order.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(BASE) + values[k:k + n]
    whole = np.flatnonzero(owner[:n] == owner[width - 1:])
    return mix(total[whole]), whole
