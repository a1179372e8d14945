"""Arrow batches as flat NumPy arrays, for the operators that run NumPy inside Spark's tasks.

A batch of texts becomes one byte array and offsets, cut into runs of a few megabytes so that
temporary arrays stay small whatever the batch holds. A single longer text forms a run of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 2_000_000


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a string or binary column; null is empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def text_runs(column: pa.Array, most: int = RUN_BYTES, rows: int = 2**31) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and offsets of successive runs of at most ``most`` bytes and ``rows`` rows."""
    flat, at = text_buffers(column)
    row, n = 0, len(at) - 1
    while row < n:
        end = min(row + rows, max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1))
        yield row, flat[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column with ``counts`` values per row."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finalizer of MurmurHash3)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def bytes_numbers(seed: int) -> np.ndarray:
    """A random 64-bit number for each byte value, the same in every process."""
    return mixed(np.arange(256, dtype=np.uint64) + np.uint64(seed * 1000 + 1))


BYTE_NUMBERS = bytes_numbers(1)
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
BASE = np.uint64(0x9E3779B97F4A7C15)


def powers(n: int) -> np.ndarray:
    """``BASE`` to the powers 0 to n - 1, modulo 2 to the 64."""
    out = np.full(n, BASE)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(
    flat: np.ndarray, at: np.ndarray, gaps: np.ndarray = IS_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in ``flat``) of every word, and the number of words before each text.

    Words are the longest runs of bytes that ``gaps`` doesn't mark, and never cross texts. The last array
    has one more entry than there are texts.
    """
    solid = ~gaps[flat]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    edges = at[1:-1][at[1:-1] < len(flat)]
    first[edges] = solid[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, np.zeros(len(at), np.int64)
    index = np.cumsum(first, dtype=np.int32)
    inside = np.flatnonzero(solid)
    order = index[inside] - 1
    place = inside - starts[order]
    table = powers(int(place.max()) + 1)
    values = BYTE_NUMBERS[flat[inside]] * table[place]
    heads = np.flatnonzero(place == 0)
    hashes = mixed(np.add.reduceat(values, heads))
    ends = starts + np.diff(np.append(heads, len(inside)))
    return hashes, starts, ends, np.searchsorted(starts, at)
