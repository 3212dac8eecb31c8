"""Order MinHash fingerprints: similar where texts are close in edit distance.

Every stretch of ``K`` bytes is numbered by how often it occurred before, so repeats count.
For each of ``PARTS`` hash functions the two stretches with the least hashes are taken, put
back into the order in which the text has them, and hashed as a pair.  Two fingerprints agree
in a part when both texts share those stretches in the same order; moved text lowers the
likeness although the set of stretches stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.arrays import RollingHash, byte_values, mix, slices

K = 8
PARTS = 32
_DIGITS = 8
_CELLS = 1 << 19


def numbered_stretches(hashes: np.ndarray) -> np.ndarray:
    """Each stretch's hash combined with the number of equal stretches before it."""
    order = np.argsort(hashes, kind="stable")
    run = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
    earlier = np.empty(len(hashes), np.uint64)
    earlier[order] = np.arange(len(hashes)) - np.repeat(run, np.diff(np.r_[run, len(hashes)]))
    return mix(hashes + earlier * np.uint64(0x9E3779B97F4A7C15))


def order_minhash(hashes: np.ndarray) -> np.ndarray:
    """The parts of a fingerprint, from the hashes of a text's stretches in order."""
    seeds = mix(np.arange(1, 2 * PARTS + 1, dtype=np.uint64))
    if len(hashes) < 2:
        return mix(seeds[:PARTS] ^ (hashes[0] if len(hashes) else np.uint64(0)))
    numbered = numbered_stretches(hashes)
    short = (numbered >> np.uint64(32)).astype(np.uint32)
    factors, masks = seeds[:PARTS].astype(np.uint32) | np.uint32(1), seeds[PARTS:].astype(np.uint32)
    pairs = np.empty((PARTS, 2), np.int64)
    at_once = max(1, _CELLS // len(short))
    for a in range(0, PARTS, at_once):
        cells = (short[None, :] ^ masks[a : a + at_once, None]) * factors[a : a + at_once, None]
        pairs[a : a + at_once, 0] = least = cells.argmin(1)
        cells[np.arange(len(cells)), least] = np.uint32(0xFFFFFFFF)
        pairs[a : a + at_once, 1] = cells.argmin(1)
    pairs.sort(1)
    return mix(numbered[pairs[:, 0]] * np.uint64(3) + mix(numbered[pairs[:, 1]]))


def fingerprint_texts(docs: DataFrame, text_column: str = "text", fingerprint_column: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text, as ``PARTS`` groups of hex digits.

    Equal texts have equal fingerprints.  A text shorter than a stretch is one stretch; null
    and empty texts share a fingerprint.  A column that bears the new name is replaced.
    """
    kept = docs.drop(fingerprint_column)
    schema = T.StructType([*kept.schema.fields, T.StructField(fingerprint_column, T.StringType())])

    def run(batches):
        rolling, values = RollingHash(), byte_values()
        for batch in batches:
            prints = []
            for _, data, offsets in slices(batch.column(text_column)):
                sums = rolling.sums(values[data])
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    at = np.arange(a, max(b - K + 1, min(a + 1, b)))
                    parts = order_minhash(rolling.stretches(sums, at, np.minimum(at + K, b)))
                    prints.append((parts >> np.uint64(32)).astype(">u4").tobytes().hex())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(prints, pa.string())], [*batch.schema.names, fingerprint_column])

    return kept.mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """The share of parts, from 0 to 1, in which two fingerprints agree."""
    def part(x: Column, i: Column) -> Column:
        return F.substring(x, i * _DIGITS + 1, F.lit(_DIGITS))

    agree = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: part(a, i) == part(b, i))
    return F.size(agree) / PARTS
