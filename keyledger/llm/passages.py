"""Places where long strings of a corpus may repeat, found without comparing documents.

Of every ``length`` items in a row (bytes or words), the stretch of ``anchor`` items with the
least hash is the string's anchor.  Equal strings have equal anchors, so a string can only
repeat where its anchor does.  The strings that share one anchor start next to each other;
together they are a segment.  Segments that are equal as a whole form a class, and a class
needs no closer look.  Different segments around the same anchor are the edges of repeated
passages: they may still share some of their strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.arrays import RollingHash, byte_values, slices, space_table, windows, words

_PLACE_BITS = 24
#: A task holds about a hundred bytes for each byte of a run.
_RUN_BYTES = 1 << 19


def byte_items():
    """Every byte of a text is an item."""
    values = byte_values()
    return lambda data, offsets: (values[data], offsets)


def word_items():
    """Every word of a text is an item: a run of bytes other than white space."""
    rolling, values, separators = RollingHash(), byte_values(), space_table()

    def items(data, offsets):
        starts, ends, before = words(data, offsets, separators)
        return rolling.stretches(rolling.sums(values[data]), starts, ends), before

    return items


def least_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by running minima within blocks."""
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = keys
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def shared_anchors(docs: DataFrame, items, length: int, anchor: int) -> DataFrame:
    """(anchor, segment, doc_id, low, high): hashes, and the segment's items from low to high.

    ``items`` makes a function that turns a run of texts (bytes, offsets) into one 64-bit value
    per item and the number of items before each text.
    """

    def find(batches):
        rolling, values_of = RollingHash(2), items()
        for batch in batches:
            for first, data, offsets in slices(batch.column("text"), _RUN_BYTES):
                values, before = values_of(data, offsets)
                if len(values) < length:
                    continue
                sums = rolling.sums(values)
                at = np.arange(len(values) - anchor + 1)
                hashes = rolling.stretches(sums, at, at + anchor)
                bits = np.uint64(max(_PLACE_BITS, len(values).bit_length()))
                least = least_in_windows(hashes >> bits << bits | at.astype(np.uint64), length - anchor + 1)
                start = windows(before, length)
                least = least[start]
                if not len(least):
                    continue
                new = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
                place = (least[new] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                low, high = start[new], start[np.r_[new[1:], len(start)] - 1] + length
                row = np.searchsorted(before, place, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[place].view(np.int64)), pa.array(rolling.stretches(sums, low, high).view(np.int64)),
                    batch.column("doc_id").take(pa.array(row + first)), pa.array((low - before[row]).astype(np.int32)),
                    pa.array((high - before[row]).astype(np.int32)),
                ], ["anchor", "segment", "doc_id", "low", "high"])

    return docs.select("doc_id", "text").mapInArrow(find, "anchor long, segment long, doc_id long, low int, high int")


def shared_segments(anchors: DataFrame) -> DataFrame:
    """The rows of ``anchors`` whose anchor occurs twice or more, with what they share.

    ``n`` counts the equal segments and (first_doc, first_low) is the first of them; ``segments``
    counts the different ones around the anchor, and ``alone`` tells whether any has no equal.
    """
    classes = anchors.groupBy("anchor", "segment").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low")).alias("first"))
    groups = classes.groupBy("anchor").agg(
        F.count("*").alias("segments"), F.max(F.col("n") == 1).alias("alone"), F.sum("n").alias("times"))
    classes = classes.join(groups.where("times > 1"), "anchor").select(
        "anchor", "segment", "n", "segments", "alone", F.col("first.doc_id").alias("first_doc"), F.col("first.low").alias("first_low"))
    return anchors.join(classes, ["anchor", "segment"])


def edges_of(edges: DataFrame, shard_segments: int, *more: Column) -> DataFrame:
    """(doc_id, edges): each document's segments that need comparing, with the shard that does it.

    All segments around an anchor go to one shard, but for anchors with over ``shard_segments``
    of them: those are ``spread`` over shards of their own.
    """
    shards = 1 + 2 * edges.count() // shard_segments
    spread = F.col("segments") > shard_segments
    shard = F.when(spread, shards + F.pmod(F.xxhash64("segment"), F.lit(shards))).otherwise(F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    return edges.groupBy("doc_id").agg(F.collect_list(
        F.struct(shard.cast("long").alias("shard"), spread.alias("spread"), "low", "high", *more)).alias("edges"))
