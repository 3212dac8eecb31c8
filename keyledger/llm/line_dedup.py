"""Lines that several documents share, kept only in the first document that holds them.

Two lines are the same if their keys are: the line without white space at either end and with
A-Z in lower case.  Short keys say too little and are never compared.

1.  One pass over the texts gives the hash of every key with its document and line number.
2.  These rows are range-partitioned by hash and document and sorted by hash, document and
    line, so a task reads each key's first document first and streams through the rest in
    bounded memory.  A key as frequent as a licence line spans many partitions: each names the
    first document that it has seen at its edges, and a small join settles those.
3.  What is left of a document is a compressed bitmap over its lines.  Texts meet the bitmaps
    once, at the end, and never enter the search.

Equal 64-bit hashes stand for equal keys.  A document is a row's ``doc_id``: rows that share one
are one document whose lines don't drop each other, and each has a bitmap of its own, told
apart by the checksum of its text.  Rows without an id keep all lines and cost no other row any.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.arrays import SLICE_BYTES, RollingHash, byte_values, lower_ascii, materialise, slices, space_table
from keyledger.sources.tables import read_table

LEAST_CHARACTERS = 10
_SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"


class _LineKeys:
    """The hash of every line's key, for lines whose key is long enough."""

    def __init__(self, least: int):
        self.least, self.rolling, self.values, self.spaces = least, RollingHash(), byte_values(), space_table()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, line number within it, hash) for a run of texts."""
        breaks = np.flatnonzero(data == 10)
        text = np.r_[np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1]
        start = np.r_[offsets[:-1], breaks + 1]
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        last = np.r_[text[1:] != text[:-1], True]
        end = np.where(last, offsets[text + 1], np.r_[start[1:] - 1, 0])
        number = np.arange(len(text)) - np.searchsorted(text, text)
        ink = np.flatnonzero(~self.spaces[data])
        low, high = np.searchsorted(ink, start), np.searchsorted(ink, end)
        full = np.flatnonzero(high > low)
        start, end = ink[low[full]], ink[high[full] - 1] + 1
        characters = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=characters[1:])
        long = characters[end] - characters[start] >= self.least
        sums = self.rolling.sums(self.values[lower_ascii(data)])
        return text[full][long], number[full][long], self.rolling.stretches(sums, start[long], end[long])

    def long_text(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(line number, hash) of one text of any length, a few lines at a time."""
        at, lines, numbers, hashes = 0, 0, [], []
        text = data.tobytes()
        while at <= len(text):
            end = len(text) if at + SLICE_BYTES >= len(text) else text.rfind(b"\n", at, at + SLICE_BYTES)
            if end < 0:  # a line longer than a slice
                end = text.find(b"\n", at)
                end = len(text) if end < 0 else end
                key = text[at:end].strip(_SPACES).lower()
                if len(key) >= 4 * self.least or len(key.decode()) >= self.least:
                    numbers.append([lines])
                    hashes.append(np.array([self.rolling.whole(key, self.values)], np.uint64))
                lines += 1
            else:
                part = data[at:end]
                _, number, found = self(part, np.array([0, len(part)]))
                numbers.append(number + lines)
                hashes.append(found)
                lines += int(np.count_nonzero(part == 10)) + 1
            at = end + 1
        return np.concatenate(numbers or [[]]).astype(np.int64), np.concatenate(hashes or [np.empty(0, np.uint64)])


def _keys(docs: DataFrame, least: int) -> DataFrame:
    """(key, doc_id, text_sum, line) of every line with a key of ``least`` characters or more."""

    def find(batches):
        keys = _LineKeys(least)
        for batch in batches:
            ids, sums = batch.column("doc_id"), batch.column("text_sum")
            for first, data, offsets in slices(batch.column("text")):
                if len(data) > SLICE_BYTES:
                    number, found = keys.long_text(data)
                    text = np.zeros(len(number), np.int64)
                else:
                    text, number, found = keys(data, offsets)
                at = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), ids.take(at), sums.take(at), pa.array(number.astype(np.int32))],
                    ["key", "doc_id", "text_sum", "line"])

    return docs.where("doc_id is not null").select("doc_id", _text_sum(), "text").mapInArrow(
        find, "key long, doc_id long, text_sum long, line int")


def _text_sum():
    return F.crc32(F.coalesce("text", F.lit(""))).alias("text_sum")


def _later_lines(keys: DataFrame) -> DataFrame:
    """(doc_id, text_sum, line, edge) of lines whose key a smaller ``doc_id`` holds too.

    Rows with an ``edge`` are open: a former partition may hold the same key, ``edge``.  They are
    the lines of the first document that holds the partition's first key.  A row without a line
    only tells which document is the first to hold the partition's last key.
    """

    def stream(batches):
        opening = key = least = None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, docs = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
            firsts = docs[starts]
            if key == keys[0]:
                firsts[0] = least
            opening = keys[0] if opening is None else opening
            later = docs > np.repeat(firsts, np.diff(np.r_[starts, len(keys)]))
            found = np.flatnonzero(later | (keys == opening))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(found)) for c in ("doc_id", "text_sum", "line")), pa.array(keys[found], mask=later[found])],
                ["doc_id", "text_sum", "line", "edge"])
            key, least = keys[-1], firsts[-1]
        if key != opening:
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": least, "edge": key}], pa.schema([("doc_id", pa.int64()), ("text_sum", pa.int64()), ("line", pa.int32()), ("edge", pa.int64())]))

    return (
        keys.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id", "line")
        .mapInArrow(stream, "doc_id long, text_sum long, line int, edge long")
    )


def repeated_line_bitmaps(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """(doc_id, text_sum, keep) of the documents that lose lines.

    ``docs`` has an integer ``doc_id`` and ``text``.  Lines end at \\n; a null or empty text is one
    empty line.  ``keep`` is a zlib-compressed bitmap with a bit per line, the first line's
    highest, set where the line stays; lines beyond its end stay.  ``text_sum`` is the CRC-32 of
    the text.
    """
    found = materialise(_later_lines(_keys(docs, least)), "line-dedup-later")
    edges = found.where("edge is not null")
    firsts = edges.groupBy("edge").agg(F.min("doc_id").alias("first"))
    open_lines = edges.join(firsts, "edge").where("doc_id > first and line is not null")
    later = found.where("edge is null").drop("edge").union(open_lines.select("doc_id", "text_sum", "line"))

    def compress(batches):
        for batch in batches:
            keeps = []
            for lines in batch.column("lines"):
                lines = lines.values.to_numpy()
                bits = np.ones(int(lines.max()) + 1, bool)
                bits[lines] = False
                keeps.append(zlib.compress(np.packbits(np.r_[bits, np.ones(-len(bits) % 8, bool)]).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_sum"), pa.array(keeps, pa.binary())], ["doc_id", "text_sum", "keep"])

    return later.groupBy("doc_id", "text_sum").agg(F.collect_list("line").alias("lines")).mapInArrow(
        compress, "doc_id long, text_sum long, keep binary")


def keep_lines(text: bytes, keep: bytes | None) -> tuple[bytes, int]:
    """What a bitmap leaves of ``text``, and the number of lines that go."""
    if keep is None:
        return text, 0
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[: len(lines)]
    gone = np.flatnonzero(bits == 0)
    for line in gone[::-1].tolist():
        lines[line] = None
    return b"\n".join(line for line in lines if line is not None), len(gone)


def _with_bitmaps(docs: DataFrame, least: int, keep: str) -> DataFrame:
    """``docs`` with each row's bitmap, or null, in the last column, ``keep``."""
    bitmaps = repeated_line_bitmaps(docs, least).select(F.col("doc_id").alias(f"{keep}_id"), F.col("text_sum").alias(f"{keep}_sum"), F.col("keep").alias(keep))
    same = (docs["doc_id"] == bitmaps[f"{keep}_id"]) & (F.crc32(F.coalesce(docs["text"], F.lit(""))) == bitmaps[f"{keep}_sum"])
    return docs.join(bitmaps, same, "left").drop(f"{keep}_id", f"{keep}_sum")


def drop_repeated_lines(docs: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``docs`` without the lines that a document with a smaller ``doc_id`` holds too.

    All other columns pass through, whatever their names, and so do null texts.  A text that
    loses every line is empty.
    """
    keep = "keep"
    while any(c.lower().startswith(keep) for c in docs.columns):
        keep = f"_{keep}"

    def clean(batches):
        for batch in batches:
            texts = [None if t is None else keep_lines(t, k)[0].decode() for t, k in zip(
                batch.column("text").cast(pa.binary()).to_pylist(), batch.column(keep).to_pylist())]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns([keep])

    return _with_bitmaps(docs, least, keep).mapInArrow(clean, docs.schema)


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, those that an earlier document holds too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")

    def digest(batches):
        for batch in batches:
            rows = []
            for text, keep in zip(batch.column("text").cast(pa.binary()), batch.column("keep").to_pylist()):
                text = text.as_buffer().to_pybytes() if text.is_valid else b""
                rest, gone = keep_lines(text, keep)
                rows.append((text.count(b"\n") + 1, gone, hashlib.sha256(rest).hexdigest()))
            lines, gone, digests = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lines, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_lines", "n_dropped", "kept_sha256"])

    return _with_bitmaps(docs, LEAST_CHARACTERS, "keep").mapInArrow(
        digest, "doc_id long, n_lines long, n_dropped long, kept_sha256 string")
