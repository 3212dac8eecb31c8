"""Repeated byte strings in documents, found with suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts elsewhere, in another
document or the same one, is found; or, to keep one copy of everything, only those covered by
a string that also starts earlier: in a document with a smaller id, or further up in the same.

1.  One pass over the texts picks anchors: of every ``length`` bytes in a row, the stretch of
    ``ANCHOR`` bytes with the least hash.  Equal strings have equal anchors, so only places
    whose anchor occurs twice can repeat; they are a small part of ordinary text.  The strings
    that share one anchor, which start next to each other, are its segment.  Segments with an
    equal twin are repeated throughout.
2.  What is left are the edges of repeated passages: segments that share an anchor and differ
    further out.  They are sorted into shards by anchor.  Each shard gets a suffix array
    (Larsson-Sadakane refinement) and common prefix lengths (Kasai's rule, in step over all
    segments), which show every string that starts twice.
3.  An anchor with more segments than a shard holds is spread over several shards.  Each lists
    the distinct strings around that anchor by digest, and lists from different shards are
    merged by binary search.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.arrays import RollingHash, byte_values, group_cuts, materialise, slices, space_table, spans, whole_groups, words
from keyledger.llm.passages import byte_items, edges_of, shared_segments, shared_anchors
from keyledger.llm.substring_dedup import repeated_passages
from keyledger.sources.tables import read_table

LENGTH = 400
ANCHOR = 192
#: A task holds about a hundred bytes for each byte of a shard, whose segments have under 800 bytes.
SHARD_SEGMENTS = 2048
_CUT_ROWS = 256


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in order, and the eight bytes at every place as one number.

    Larsson-Sadakane refinement: suffixes sorted by their first h bytes are sorted by 2h bytes
    with the ranks at distance h as keys; only groups that are still tied are sorted again.
    """
    n = len(text)
    padded = np.zeros(n + 8, np.uint64)
    padded[:n] = text
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words |= padded[k : k + n] << np.uint64(56 - 8 * k)
    order = np.argsort(words)
    ranks = np.full(n + 1, -1, np.int64)
    tied, keys, h = np.arange(n), words[order], 8
    while len(tied):
        first = np.r_[True, keys[1:] != keys[:-1]]
        heads = np.flatnonzero(first)
        group = np.cumsum(first) - 1
        ranks[order[tied]] = tied[heads][group]
        tied = tied[np.diff(np.r_[heads, len(tied)])[group] > 1]
        if not len(tied):
            break
        suffixes = order[tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + h, n)] + 1
        sorting = np.argsort(keys)
        order[tied], keys, h = suffixes[sorting], keys[sorting], 2 * h
    return order, words


def repeated_starts(text: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each place, whether its ``length`` bytes start elsewhere too; and its predecessor then.

    Segment k offers the places from ``starts[k]`` on, ``counts[k]`` of them.  By Kasai's rule a
    suffix shares at most one byte less with its predecessor than the suffix before it did, so
    each comparison goes on where the last one stopped.  All segments advance together.
    """
    order, words = suffix_array(text)
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    twin, repeated = np.full(len(text), -1), np.zeros(len(text), bool)
    shared = np.zeros(len(starts), np.int64)
    for step in range(int(counts.max(initial=0))):
        live = np.flatnonzero((counts > step) & (before[np.minimum(starts + step, len(text) - 1)] >= 0))
        shared = np.maximum(shared - 1, 0)
        here, there = starts[live] + step, before[starts[live] + step]
        while len(live):
            at = np.minimum(shared[live], length - 8)
            inside = there + at < len(text)
            same = inside & (words[here + at] == words[np.minimum(there + at, len(text) - 1)])
            live, here, there, at = live[same], here[same], there[same], at[same]
            shared[live] = at + 8
            done = at + 8 >= length
            twin[here[done]] = there[done]
            repeated[here[done]] = repeated[there[done]] = True
            live, here, there = live[~done], here[~done], there[~done]
    return repeated, twin


def _later_copies(repeated: np.ndarray, twin: np.ndarray, doc: np.ndarray, low: np.ndarray) -> np.ndarray:
    """``repeated`` without the first place, by document and byte, of each string.

    ``doc`` and ``low`` tell where the repeated places are in the documents.  Equal strings are
    chained by ``twin``; following the chains in doubled steps leads all of them to one place.
    """
    head = np.where(twin < 0, np.arange(len(twin)), twin)
    while not np.array_equal(head, further := head[head]):
        head = further
    places = np.flatnonzero(repeated)
    later = repeated.copy()
    later[places[_firsts(head[places], doc, low)]] = False
    return later


def _firsts(group: np.ndarray, doc: np.ndarray, low: np.ndarray) -> np.ndarray:
    """The row of each group that comes first by document and byte."""
    order = np.lexsort((low, doc, group))
    return order[group_cuts(group[order])[:-1]] if len(order) else order


def _digests(text: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    rolling = RollingHash(1)
    return rolling.stretches(rolling.sums(byte_values(1)[text]), places, places + length).view(np.int64)


def _repeats_in_edges(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans (doc_id, low, high) of repeated strings among segments (shard, spread, lone, doc_id, low, bytes)."""
    schema = "digest long, listed boolean, lone boolean, doc_id long, low int, high int"

    def search(batches):
        for table in whole_groups(batches, "shard"):
            cuts = group_cuts(table.column("shard").to_numpy())
            for a, b in zip(cuts[:-1], cuts[1:]):
                yield from search_shard(table.slice(a, b - a))

    def search_shard(shard):
        (_, data, offsets), = slices(shard.column("bytes"), 1 << 40, len(shard))
        size = np.diff(offsets)
        starts = offsets[:-1] + np.arange(len(size))  # a separator after each segment
        text = np.full(len(data) + len(size), 255, np.uint8)
        text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data
        counts = size - length + 1
        repeated, twin = repeated_starts(text, starts, counts, length)
        lone, doc, low = (shard.column(c).to_numpy() for c in ("lone", "doc_id", "low"))

        def rows(places, ends, listed, digests):
            segment = np.searchsorted(starts, places, "right") - 1
            shift = low[segment] - starts[segment]
            return pa.RecordBatch.from_arrays([
                pa.array(digests), pa.array(np.full(len(places), listed)), pa.array(lone[segment]), pa.array(doc[segment]),
                pa.array((places + shift).astype(np.int32)), pa.array((ends + shift).astype(np.int32)),
            ], ["digest", "listed", "lone", "doc_id", "low", "high"])

        listed = twin < 0
        if keep_first:
            places = np.flatnonzero(repeated)
            segment = np.searchsorted(starts, places, "right") - 1
            repeated = _later_copies(repeated, twin, doc[segment], places + low[segment] - starts[segment])
            listed = ~repeated
        found = np.flatnonzero(repeated)
        found, ends = spans(found, found + length)
        yield rows(found, ends, False, doc[np.searchsorted(starts, found, "right") - 1])
        if shard.column("spread")[0].as_py():
            places = np.repeat(starts, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            places = places[listed[places]]
            yield rows(places, places + length, True, _digests(text, places, length))

    def merge(batches):
        for table in whole_groups(batches, "digest"):
            listed = table.column("listed").to_numpy()
            every, digests = table.column("digest").to_numpy()[listed], table.column("digest").to_numpy()
            if keep_first:
                rows = np.flatnonzero(listed)
                again = np.ones(len(listed), bool)
                again[rows[_firsts(every, *(table.column(c).to_numpy()[rows] for c in ("doc_id", "low")))]] = False
            else:
                again = ~listed | (np.searchsorted(every, digests, "right") - np.searchsorted(every, digests, "left") > 1)
            keep = table.column("lone").to_numpy() & again
            yield from table.filter(pa.array(keep)).select(["doc_id", "low", "high"]).combine_chunks().to_batches()

    return (
        segments.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, schema)
        .repartition("digest").sortWithinPartitions("digest").mapInArrow(merge, "doc_id long, low int, high int")
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, shard_segments: int = SHARD_SEGMENTS,
                   settle_copies: bool = True, keep_first: bool = False) -> DataFrame:
    """(doc_id, spans) of the documents that hold a repeated string of ``length`` bytes.

    ``spans`` lists (low, high) byte ranges that may overlap and come in no order.  ``docs`` has
    a unique ``doc_id`` and ``text``; null texts hold nothing.  Without ``settle_copies`` segments
    equal as a whole go through the suffix arrays too: the result is the same, but all copies of a
    segment then meet in one shard.  With ``keep_first`` the first copy of a string, by ``doc_id``
    and place, is no repeat; only the later ones are.
    """
    if not 8 <= anchor <= length:
        raise ValueError("an anchor takes at least 8 bytes and at most the length of a repeat")
    texts = docs.select("doc_id", "text")
    anchors = materialise(shared_anchors(texts, byte_items, length, anchor), "suffix-dedup-anchors")
    shared = materialise(shared_segments(anchors), "suffix-dedup-shared")
    first = (F.col("first_doc") == F.col("doc_id")) & (F.col("first_low") == F.col("low"))
    if settle_copies:
        # The first of equal segments may repeat strings of an earlier, different one, so it is judged like a lone one.
        judged = F.lit(True) if keep_first else F.col("n") == 1
        compared = shared.where("segments > 1" if keep_first else "segments > 1 and alone").where((F.col("n") == 1) | first)
        edges = edges_of(compared, shard_segments, judged.alias("lone"))
    else:
        edges = edges_of(shared, shard_segments, F.lit(True).alias("lone"))

    def cut(batches):
        for batch in (b.slice(first, _CUT_ROWS) for b in batches for first in range(0, b.num_rows, _CUT_ROWS)):
            edges = batch.column("edges")
            of = np.repeat(np.arange(batch.num_rows), np.diff(edges.offsets.to_numpy()))
            parts = dict(zip(("shard", "spread", "low", "high", "lone"), edges.flatten().flatten()))
            whole = [x.as_buffer() for x in batch.column("text").cast(pa.binary())]
            segments = pa.array([memoryview(whole[k])[a:b].tobytes() for k, a, b in zip(
                of.tolist(), parts["low"].to_pylist(), parts["high"].to_pylist())], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [parts["shard"], parts["spread"], parts["lone"], batch.column("doc_id").take(pa.array(of)), parts["low"], segments],
                ["shard", "spread", "lone", "doc_id", "low", "bytes"])

    segments = texts.join(edges, "doc_id").mapInArrow(
        cut, "shard long, spread boolean, lone boolean, doc_id long, low int, bytes binary")
    found = _repeats_in_edges(segments, length, keep_first)
    if settle_copies:
        copies = shared.where("n > 1")
        found = found.union((copies.where(~first) if keep_first else copies).select("doc_id", "low", "high"))
    return found.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def cut_spans(batch: pa.RecordBatch, whole_characters: bool = False, column: str = "spans"):
    """For each row of ``text`` and its spans in ``column``: (bytes in all, removed runs, remaining bytes).

    With ``whole_characters`` a run gives up the parts of characters at its ends.
    """
    for text, found in zip(batch.column("text"), batch.column(column)):
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        if not found.is_valid or not len(found.values):
            yield len(data), 0, data
            continue
        low, high = (x.to_numpy() for x in found.values.flatten())
        order = np.argsort(low, kind="stable")
        kept, at, runs = [], 0, 0
        for a, b in zip(*(x.tolist() for x in spans(low[order], high[order]))):
            if whole_characters:
                while a < b and data[a] & 0xC0 == 0x80:
                    a += 1
                while b > a and b < len(data) and data[b] & 0xC0 == 0x80:
                    b -= 1
            kept.append(data[at:a])
            at, runs = b, runs + 1
        yield len(data), runs, b"".join([*kept, data[at:]])


def _with_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with the word ranges in ``_passages`` added to the byte ranges in ``_repeats``."""
    separators, merged = space_table(), []
    for text, found, passages in zip(batch.column("text"), batch.column("_repeats"), batch.column("_passages")):
        ranges = found.values.to_pylist() if found.is_valid else []
        if passages.is_valid and len(passages.values):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            starts, ends, _ = words(data, np.array([0, len(data)]), separators)
            low, high = (x.to_numpy() for x in passages.values.flatten())
            ranges += [{"low": a, "high": b} for a, b in zip(starts[low].tolist(), ends[high - 1].tolist())]
        merged.append(ranges)
    at = batch.schema.get_field_index("_repeats")
    return batch.set_column(at, "_repeats", pa.array(merged, batch.schema.field(at).type)).drop_columns(["_passages"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, passage_words: int | None = None) -> DataFrame:
    """``docs`` with repeated strings of ``length`` bytes cut out of ``text``, by whole characters.

    The first copy of each string, by ``doc_id`` and place, stays, so nothing is lost altogether.
    With ``passage_words``, passages of that many words that a document with a smaller id has too
    are cut as well, however few bytes they take and whatever white space is between their words.
    Other columns stay as they are, and so do documents without repeats and null texts.
    """
    found = repeated_spans(docs, length, keep_first=True).select(F.col("doc_id").alias("_repeat_id"), F.col("spans").alias("_repeats"))

    def clean(batches):
        for batch in batches:
            if passage_words:
                batch = _with_passages(batch)
            texts = batch.column("text")
            rest = [rest if text.is_valid else None for text, (_, _, rest) in zip(
                texts, cut_spans(batch, whole_characters=True, column="_repeats"))]
            yield batch.drop_columns(["_repeats"]).set_column(
                batch.schema.get_field_index("text"), "text", pa.array(rest, pa.binary()).view(pa.string()))

    # One pass for all documents: taking those with repeats apart would search and shuffle all texts twice.
    joined = docs.join(found, docs["doc_id"] == found["_repeat_id"], "left").drop("_repeat_id")
    if passage_words:
        passages = repeated_passages(docs, passage_words).select(F.col("doc_id").alias("_passage_id"), F.col("spans").alias("_passages"))
        joined = joined.join(passages, docs["doc_id"] == passages["_passage_id"], "left").drop("_passage_id")
    return joined.mapInArrow(clean, docs.schema)


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much of it repeats strings of 400 bytes, and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").where("doc_id is not null")

    def digest(batches):
        for batch in batches:
            rows = [(size, size - len(rest), runs, hashlib.sha256(rest).hexdigest()) for size, runs, rest in cut_spans(batch)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
