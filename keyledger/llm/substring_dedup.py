"""Repeated word passages, found by relative Lempel-Ziv factors.

Documents are parsed greedily against the passages of documents with smaller ids.  A factor is
a stretch of words that continues one reference passage as far as it can.  Only factors of
``length`` words or more matter, so one opens where a whole window of that many words is in the
reference.  Behind a factor's end the parse goes back to the first window that the factor does
not hold, because another reference may cover the words across the end.

The reference is indexed in blocks.  Blocks are keyed by anchors (see ``passages``), so each
part of a document meets just the blocks that can hold it, and parts whose anchor is unique
meet none.  A passage that equals a reference as a whole is one factor and is settled by its
digest, so that thousands of copies of a passage never meet in one block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.arrays import RollingHash, group_cuts, materialise, slices, spans, whole_groups, windows
from keyledger.llm.passages import edges_of, shared_segments, shared_anchors, word_items
from keyledger.sources.tables import read_table

LENGTH = 50
ANCHOR = 12
BLOCK_SEGMENTS = 8192


def held_by_smaller(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which windows a document with a smaller id holds too, looked up in the sorted reference."""
    order = np.lexsort((docs, hashes))
    reference, owners = hashes[order], docs[order]
    return owners[np.searchsorted(reference, hashes)] < docs if len(order) else np.empty(0, bool)


def parse_factors(values: np.ndarray, before: np.ndarray, docs: np.ndarray, length: int, rolling: RollingHash):
    """The factors (segment, start, end) of each segment, and the windows (segment, start, digest) in none.

    Segment k has the words ``values[before[k]:before[k + 1]]`` of document ``docs[k]``.  All
    segments are parsed in step, each against every segment of a smaller document.
    """
    sums, reach = rolling.sums(values), before[1:]
    starts = windows(before, length)
    hashes = rolling.stretches(sums, starts, starts + length)
    owner = np.searchsorted(before, starts, "right") - 1
    order = np.lexsort((docs[owner], hashes))
    order = order[np.r_[True, np.diff(hashes[order]) != 0]] if len(order) else order
    index, source = hashes[order], owner[order]
    at, live = before[:-1].copy(), np.flatnonzero(np.diff(before) >= length)
    factors, alone = [np.empty((3, 0), np.int64)], [np.empty((3, 0), np.int64)]
    while len(live):
        here = at[live]
        digests = rolling.stretches(sums, here, here + length)
        entry = np.searchsorted(index, digests)
        held = docs[source[entry]] < docs[live]
        alone.append(np.stack([live[~held], here[~held], digests[~held].view(np.int64)]))
        at[live[~held]] += 1

        segment, start, there = live[held], here[held], starts[order[entry[held]]]
        low = np.full(len(start), length)
        high = np.minimum(reach[segment] - start, reach[source[entry[held]]] - there)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = rolling.stretches(sums, start, start + middle) == rolling.stretches(sums, there, there + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        factors.append(np.stack([segment, start, start + low]))
        at[segment] = start + low - length + 1
        live = live[at[live] + length <= reach[live]]
    return np.concatenate(factors, axis=1), np.concatenate(alone, axis=1)


def _factors(segments: DataFrame, length: int) -> DataFrame:
    """Spans (doc_id, low, high) of words that smaller documents hold, among segments
    (shard, spread, doc_id, low, words)."""

    def parse(batches):
        rolling = RollingHash(3)
        for table in whole_groups(batches, "shard"):
            cuts = group_cuts(table.column("shard").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield from parse_block(table.slice(a, b - a), rolling)

    def parse_block(block, rolling):
        lists = block.column("words").combine_chunks()
        before = lists.offsets.to_numpy().astype(np.int64)
        before = before - before[0]
        doc, low = block.column("doc_id").to_numpy(), block.column("low").to_numpy()
        factors, alone = parse_factors(lists.flatten().to_numpy().view(np.uint64), before, doc, length, rolling)

        def rows(segment, starts, ends, listed, digests):
            shift = low[segment] - before[segment]
            return pa.RecordBatch.from_arrays([
                pa.array(digests), pa.array(np.full(len(segment), listed)), pa.array(doc[segment]),
                pa.array((starts + shift).astype(np.int32)), pa.array((ends + shift).astype(np.int32)),
            ], ["digest", "listed", "doc_id", "low", "high"])

        segment, starts, ends = factors
        yield rows(segment, starts, ends, False, doc[segment])
        if block.column("spread")[0].as_py():
            segment, starts, digests = alone
            yield rows(segment, starts, starts + length, True, digests)

    def merge(batches):
        for table in whole_groups(batches, "digest"):
            listed, doc = table.column("listed").to_numpy(), table.column("doc_id").to_numpy()
            held = np.zeros(len(doc), bool)
            held[listed] = held_by_smaller(table.column("digest").to_numpy()[listed], doc[listed])
            yield from table.filter(pa.array(held | ~listed)).select(["doc_id", "low", "high"]).combine_chunks().to_batches()

    return (
        segments.repartition("shard").sortWithinPartitions("shard")
        .mapInArrow(parse, "digest long, listed boolean, doc_id long, low int, high int")
        .repartition("digest").sortWithinPartitions("digest").mapInArrow(merge, "doc_id long, low int, high int")
    )


def repeated_passages(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, block_segments: int = BLOCK_SEGMENTS,
                      settle_copies: bool = True) -> DataFrame:
    """(doc_id, spans): ranges of words covered by ``length`` words that a smaller document has too.

    ``spans`` lists (low, high) word numbers that may overlap and come in no order.  Windows are
    judged on the texts as given.  ``docs`` has a unique ``doc_id`` and ``text``; null texts
    hold no words.  Without ``settle_copies`` passages equal as a whole are parsed too: the result
    is the same, but all copies of a passage then meet in one block.
    """
    if not 1 <= anchor <= length:
        raise ValueError("an anchor takes at least one word and at most the length of a passage")
    texts = docs.select("doc_id", "text")
    anchors = materialise(shared_anchors(texts, word_items, length, anchor), "substring-dedup-anchors")
    shared = materialise(shared_segments(anchors), "substring-dedup-shared")
    edges = edges_of(shared.where("segments > 1 and first_doc = doc_id") if settle_copies else shared, block_segments)

    def cut(batches):
        items = word_items()
        for batch in batches:
            for first, data, offsets in slices(batch.column("text")):
                values, before = items(data, offsets)
                part = batch.slice(first, len(offsets) - 1)
                edges = part.column("edges")
                row = np.repeat(np.arange(len(part)), np.diff(edges.offsets.to_numpy()))
                shard, spread, low, high = edges.flatten().flatten()
                begin, size = before[row] + low.to_numpy(), high.to_numpy() - low.to_numpy()
                ends = np.cumsum(size, dtype=np.int64)
                words = values[np.repeat(begin - (ends - size), size) + np.arange(size.sum())]
                yield pa.RecordBatch.from_arrays([
                    shard, spread, part.column("doc_id").take(pa.array(row)), low,
                    pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), words.view(np.int64)),
                ], ["shard", "spread", "doc_id", "low", "words"])

    segments = texts.join(edges, "doc_id").mapInArrow(
        cut, "shard long, spread boolean, doc_id long, low int, words array<long>")
    found = _factors(segments, length)
    if settle_copies:
        found = found.union(shared.where("first_doc < doc_id").select("doc_id", "low", "high"))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def without_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, n_removed and ``kept``: the other words, joined by spaces."""

    def keep(batches):
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                rest = words
                if found.is_valid and len(found.values):
                    low, high = (x.to_numpy() for x in found.values.flatten())
                    order = np.argsort(low, kind="stable")
                    rest, at = [], 0
                    for a, b in zip(*(x.tolist() for x in spans(low[order], high[order]))):
                        rest += words[at:a]
                        at = b
                    rest += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    docs = docs.select("doc_id", "text").where("doc_id is not null")
    return docs.join(repeated_passages(docs, length), "doc_id", "left").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept string")


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat passages of earlier documents, and a digest of the rest."""
    return without_passages(read_table(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
