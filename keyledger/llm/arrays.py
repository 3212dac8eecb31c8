"""Text as byte arrays: the numpy groundwork of the text operators.

An Arrow batch of texts is one long byte buffer with offsets, so words, hashes and windows
of thousands of documents come from a few array operations instead of a loop over words.
Nulls count as empty texts.  Every hash depends only on the bytes it covers, never on the
batch or the machine, so hashes from different tasks can be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from keyledger.session import run_dir

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096

_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def materialise(df, purpose: str, compression: str | None = None):
    """``df`` written as Parquet below the shared folder and read back: its lineage ends there."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(texts: pa.Array, limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: (first row, bytes, offsets into the bytes).

    A text longer than the limit is a run of its own; no run has over ``rows`` texts.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string() if pa.types.is_string(texts.type) else texts.type)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_large_string(texts.type) else b"")
    if not len(texts):
        return
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        last = min(last, first + rows, len(texts))
        yield first, data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + (((data - np.uint8(65)) < 26).astype(np.uint8) << 5)


def space_table() -> np.ndarray:
    """For each byte value, whether it separates words: space, tab to carriage return."""
    table = np.zeros(256, bool)
    table[[9, 10, 11, 12, 13, 32]] = True
    return table


def symbol_table() -> np.ndarray:
    """For each byte value, whether it is neither an ASCII letter or digit nor part of a wider character."""
    table = np.ones(256, bool)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        table[low:high] = False
    return table


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every maximal run of non-separators within a text: (starts, ends, words before each text)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    heads, tails = edges[edges < len(data)], edges[edges > 0] - 1
    opens[heads] = inside[heads + 1]
    closes[tails] = inside[tails + 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int = 0) -> np.ndarray:
    """A random 64-bit value for each byte value."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD[seed % 2]) + np.uint64(seed))


class RollingHash:
    """Hashes of any stretches of a sequence of 64-bit values, from one running sum.

    A value's place in its stretch sets its weight, a power of an odd base; dividing by the
    base's power at the stretch's start makes equal stretches hash alike wherever they are.
    The tables of powers grow with the longest sequence seen.
    """

    def __init__(self, seed: int = 0):
        self.base = (_ODD[seed % 2] * (2 * seed + 1)) % 2**64 | 5
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, base in (("up", self.base), ("down", pow(self.base, -1, 2**64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.cumprod(table, dtype=np.uint64))

    def sums(self, values: np.ndarray) -> np.ndarray:
        self._grow(len(values) + 1)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], dtype=np.uint64, out=out[1:])
        return out

    def stretches(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        length = (ends - starts).astype(np.uint64)
        return mix((sums[ends] - sums[starts]) * self.down[starts] + length * np.uint64(_ODD[1]))

    def whole(self, data: bytes, values: np.ndarray) -> int:
        """The hash of all of ``data`` as one stretch, with a value per byte, in bounded memory."""
        total = 0
        for at in range(0, len(data), SLICE_BYTES):
            part = np.frombuffer(data, np.uint8, min(SLICE_BYTES, len(data) - at), at)
            total += int(self.sums(values[part])[-1]) * pow(self.base, at, 2**64)
        return int(mix(np.array([(total + len(data) * _ODD[1]) % 2**64], np.uint64))[0])


def row_of(counts_before: np.ndarray) -> np.ndarray:
    """For each item, the text it belongs to, given the number of items before each text."""
    return np.repeat(np.arange(len(counts_before) - 1), np.diff(counts_before))


def windows(counts_before: np.ndarray, width: int) -> np.ndarray:
    """The first item of every run of ``width`` consecutive items that stays within one text."""
    n = int(counts_before[-1])
    ends = np.repeat(counts_before[1:], np.diff(counts_before))
    return np.flatnonzero(np.arange(n) + width <= ends)


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of intervals sorted by start, as disjoint maximal intervals."""
    if not len(starts):
        return starts, ends
    reach = np.maximum.accumulate(ends)
    new = np.r_[True, starts[1:] > reach[:-1]]
    last = np.r_[np.flatnonzero(new)[1:] - 1, len(starts) - 1]
    return starts[new], reach[last]


def whole_groups(batches, key: str) -> Iterator[pa.Table]:
    """Batches sorted by an integer ``key``, cut anew so that no group spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def group_cuts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the end."""
    return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
