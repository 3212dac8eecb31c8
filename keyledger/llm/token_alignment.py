"""Tokens of two tokenizers matched by the bytes that they cover.

The first tokenizer is a byte-level BPE of the tokenizers library, the second a sentencepiece
model.  Both read the text with a space before it.  Where a token of each ends on the same
byte, the text is cut; the tokens between two cuts are a group, and two tokens are linked if
they share a byte.

1.  Neither tokenizer joins what stands before a space to what follows it, so a task takes
    texts apart there, encodes every different chunk once, and puts texts together from chunks.
2.  The spans that the libraries report are coarse cuts: characters after which one token ends
    and the next one starts.  Spans can't tell where tokens end inside a character of several
    bytes, so there the tokens' own bytes decide.
3.  How often two ids are linked is counted over the corpus, summed per task first.  The most
    frequent pairs, ``KNOWN_PAIRS`` at most, then go to every task.  Links of rarer pairs are
    joined to the counts by shuffle, so nothing grows with the number of pairs.

A text that either tokenizer changes (by normalising, say) has no tokens, and neither has a null
or empty one.  Memory grows with the longest stretch of a text that holds no space.
"""

from __future__ import annotations

import gc
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.arrays import materialise, slices
from keyledger.sources.tables import read_table

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
KNOWN_PAIRS = 1_000_000
CACHED_CHUNKS = 500_000
RUN_BYTES = 8 << 20
RUN_LINKS = 1_000_000
A, B = 1, 2
_CUT = b"\xff"  # no text in UTF-8 holds this byte
_SPACE = "▁"


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The two tokenizers' files in ``folder`` (by default the one TOKENIZER_DIR names), unparsed."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    files = []
    for name in (BYTE_LEVEL, PIECES):
        with open(os.path.join(folder, name), "rb") as file:
            files.append(file.read())
    return files[0], files[1]


def _bytes_of_characters() -> dict[str, int]:
    """Byte-level vocabularies write a byte as its Latin-1 character if that can be seen, else as one from 256 on."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Pool:
    """Lists of small numbers, one per chunk, end to end."""

    def __init__(self, kind: type):
        self.values, self.starts = np.zeros(0, kind), np.zeros(1, np.int64)

    def add(self, values: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(sizes)]
        self.values = np.r_[self.values, values.astype(self.values.dtype)]

    def lists(self, chunks: np.ndarray, before: np.ndarray) -> pa.BinaryArray:
        """The lists of each text's chunks joined, given the chunks before each text."""
        size = self.starts[chunks + 1] - self.starts[chunks]
        ends = np.r_[0, np.cumsum(size)]
        flat = self.values[np.repeat(self.starts[chunks] - ends[:-1], size) + np.arange(ends[-1])]
        offsets = (ends[before] * flat.itemsize).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(before) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(flat)])


def _numbers(lists: pa.BinaryArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in packed lists, end to end, and how many each list has."""
    ends = np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1]
    size = np.dtype(kind).itemsize
    if ends[0] == ends[-1]:
        return np.zeros(0, kind), np.zeros(len(lists), np.int64)
    return np.frombuffer(lists.buffers()[2], kind, (ends[-1] - ends[0]) // size, ends[0]), np.diff(ends).astype(np.int64) // size


class _Aligner:
    """Chunks of text seen so far: their ids in both vocabularies and the steps between them."""

    def __init__(self, files: tuple[bytes, bytes]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_buffer(files[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files[1])
        characters, vocabulary = _bytes_of_characters(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(characters[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << 16:
            raise ValueError("ids take 16 bits, which is too little for this vocabulary")
        self.widths = [np.array([len(t) for t in table]) for table in (self.a_bytes, self.b_bytes)]
        self.separable = not any(_SPACE in p.lstrip(_SPACE) for p in pieces)
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.a_ids, self.b_ids, self.steps = _Pool(np.uint16), _Pool(np.uint16), _Pool(np.uint8)
        self.changed = np.zeros(0, bool)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.BinaryArray, pa.BinaryArray, pa.BinaryArray]:
        """For each of a run of texts: its ids in both vocabularies, and its steps."""
        if len(self.known) > CACHED_CHUNKS:
            self.forget()  # so that memory stays bounded
        chunks, before = self._chunks(data, offsets)
        changed = np.diff(np.r_[0, np.cumsum(self.changed[chunks])][before]) > 0
        kept = ~np.repeat(changed, np.diff(before))
        before = np.r_[0, np.cumsum(np.where(changed, 0, np.diff(before)))]
        return tuple(pool.lists(chunks[kept], before) for pool in (self.a_ids, self.b_ids, self.steps))

    def _chunks(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number of every chunk in order, chunks before each text)."""
        at = np.flatnonzero(data == 32) if self.separable else np.empty(0, np.int64)
        at = at[at > 0]
        one, two, three = (data[np.maximum(at - k, 0)] for k in (1, 2, 3))
        # Blocks that hold white space beyond ASCII; a cut too few does no harm.
        blank = (two == 0xC2) | (three == 0xE2) & (two & 0xFE == 0x80) | (three == 0xE3) & (two == 0x80) | (three == 0xE1) & (two == 0x9A)
        at = at[(one > 32) & ~((one >= 128) & blank)]
        edges = np.zeros(len(data) + 1, bool)
        edges[offsets] = True
        at = at[~edges[at] & ~edges[at + 1]]
        marked = data.copy()
        marked[at] = _CUT[0]
        starts = np.sort(np.r_[offsets[:-1][np.diff(offsets) > 0], at + 1])
        before = np.searchsorted(starts, offsets)
        if not len(starts):
            return np.empty(0, np.int64), before
        coded = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(starts), [None, pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)), pa.py_buffer(marked)],
        ).dictionary_encode()
        bodies = [v.rstrip(_CUT) for v in coded.dictionary.to_pylist()]
        new = list(dict.fromkeys(b for b in bodies if b not in self.known))
        gc.disable()  # spans are millions of short-lived tuples, which hold no cycles
        for first in range(0, len(new), 8192):
            self._encode(new[first : first + 8192])
        gc.enable()
        return np.array([self.known[b] for b in bodies], np.int64)[coded.indices.to_numpy()], before

    def _encode(self, bodies: list[bytes]) -> None:
        """Add chunks, given without the space before them."""
        texts = [b.decode() for b in bodies]
        a = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
        a, b = [(x.ids, x.offsets) for x in a], [(x["ids"], x["offsets"]) for x in self.b.encode(texts, return_type="offset_mapping", num_threads=1)]
        text, same = b" " + b" ".join(bodies), np.ones(len(bodies), bool)
        for tokens, table in ((a, self.a_bytes), (b, self.b_bytes)):
            if b"".join(map(table.__getitem__, chain.from_iterable(ids for ids, _ in tokens))) != text:
                same &= [b"".join([table[i] for i in ids]) == b" " + body for (ids, _), body in zip(tokens, bodies)]
        # A changed chunk has no tokens and covers no bytes.
        if not same.all():
            text = b"".join([b" " + body for body, ok in zip(bodies, same) if ok])
            a, b = ([t if ok else ((), ()) for t, ok in zip(tokens, same)] for tokens in (a, b))
        data = np.frombuffer(text, np.uint8)
        width = np.where(same, [len(body) + 1 for body in bodies], 0)
        first = np.cumsum(width) - width
        characters = np.r_[np.flatnonzero(data & 0xC0 != 0x80), len(data)]
        marks = np.zeros(len(data) + 1, np.uint8)
        for pool, tokens, widths, mark, shift in ((self.a_ids, a, self.widths[0], A, 0), (self.b_ids, b, self.widths[1], B, 1)):
            size = np.array([len(ids) for ids, _ in tokens])
            ids = np.array(list(chain.from_iterable(ids for ids, _ in tokens)), np.int64)
            spans = np.array(list(chain.from_iterable(chain.from_iterable(own for _, own in tokens))), np.int64).reshape(-1, 2)
            low, high = spans.T + np.repeat(np.searchsorted(characters, first) + shift, size)
            marks[_ends(low, high, np.cumsum(widths[ids]), characters, size)] |= mark
            pool.add(ids, size)
        ends = np.flatnonzero(marks)
        self.steps.add(marks[ends], np.diff(np.searchsorted(ends, np.r_[first, len(data)], "right")))
        self.known.update(zip(bodies, range(len(self.changed), len(self.changed) + len(bodies))))
        self.changed = np.r_[self.changed, ~same]


def _ends(low: np.ndarray, high: np.ndarray, decoded: np.ndarray, characters: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The byte on which each token ends, from its span of characters or else from decoded bytes."""
    after = np.r_[low[1:], 0]
    last = np.cumsum(size)[size > 0] - 1
    after[last] = high[last]
    return np.where((low < high) & (high == after), characters[high], decoded)


def align_tokens(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """``docs`` with its tokens in two vocabularies and how they match, in place of ``text``.

    ``a_ids`` and ``b_ids`` list the ids in order, as little-endian 16-bit numbers.  ``steps`` has a
    byte per link: 1 if only the first tokenizer's token ends with it, 2 if only the second's does,
    3 if both do, which ends a group.  Texts without tokens have empty lists.  Other columns pass through; those that
    bear a new column's name are replaced.
    """
    new = ["a_ids", "b_ids", "steps"]
    docs = docs.drop(*new)
    schema = T.StructType([*(f for f in docs.schema.fields if f.name != "text"), *(T.StructField(c, T.BinaryType()) for c in new)])

    def align(batches):
        aligner = _Aligner(files)
        for batch in batches:
            others = batch.drop_columns(["text"])
            for first, data, offsets in slices(batch.column("text"), RUN_BYTES):
                yield pa.RecordBatch.from_arrays([*others.slice(first, len(offsets) - 1).columns, *aligner(data, offsets)], names=schema.names)

    return docs.mapInArrow(align, schema)


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about ``RUN_LINKS`` links in all, a row at least."""
    total, first = np.r_[0, np.cumsum(_numbers(batch.column("steps"), np.uint8)[1])], 0
    while first < len(batch):
        last = max(first + 1, int(np.searchsorted(total, total[first] + RUN_LINKS, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def _links(batch: pa.RecordBatch):
    """(ids, steps, sizes, codes): both vocabularies' ids, all steps, and each row's number of ids and
    links; the two ids of every link are one code."""
    (a, n_a), (b, n_b), (steps, n_links) = (_numbers(batch.column(c), k) for c, k in (("a_ids", np.uint16), ("b_ids", np.uint16), ("steps", np.uint8)))
    of_a, of_b = (np.cumsum(steps & side > 0) - (steps & side > 0) for side in (A, B))
    return (a, b), steps, (n_a, n_b, n_links), a[of_a].astype(np.int64) << 32 | b[of_b]


def linked_pairs(aligned: DataFrame) -> DataFrame:
    """(a_id, b_id, links, best): how often two ids are linked in all of ``aligned``.

    ``best`` marks the pairs that no other pair of the same ``b_id`` outnumbers.
    """

    def merged(parts):
        codes, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        new = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][: len(codes)])
        return codes[new], np.add.reduceat(counts[order], new) if len(new) else counts

    def count(batches):
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for batch in batches:
            for run in _runs(batch):
                parts.append(np.unique(_links(run)[3], return_counts=True))
                if len(parts) > 16:
                    parts = [merged(parts)]
                    if len(parts[0][0]) > 4 * RUN_LINKS:
                        yield rows(*parts.pop())
                        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        yield rows(*merged(parts))

    def rows(codes, counts):
        return pa.RecordBatch.from_arrays([pa.array((codes >> 32).astype(np.int32)), pa.array(codes.astype(np.int32)), pa.array(counts)], ["a_id", "b_id", "links"])

    counts = aligned.select("a_ids", "b_ids", "steps").mapInArrow(count, "a_id int, b_id int, links long")
    counts = materialise(counts.groupBy("a_id", "b_id").agg(F.sum("links").alias("links")), "token-alignment-pairs")
    most = counts.groupBy("b_id").agg(F.max("links").alias("most"))
    return counts.join(most, "b_id").select("a_id", "b_id", "links", (F.col("links") == F.col("most")).alias("best"))


def _frequent(pairs: DataFrame, limit: int) -> pa.Table:
    """The most frequent pairs, ``limit`` at most: code, links, best."""
    size = F.floor(F.log2("links"))
    total, least = 0, 64
    for r in pairs.groupBy(size.alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("size")).collect():
        total += r.n
        if total > limit:
            break
        least = r.size
    code = F.shiftleft(F.col("a_id").cast("long"), 32) + F.col("b_id")
    return pairs.where(size >= least).select(code.alias("code"), "links", "best").toArrow()


def group_text(batch: pa.RecordBatch) -> pa.LargeStringArray:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``: decimal ids of both vocabularies in order."""
    (a, b), steps, (n_a, n_b, _), _ = _links(batch)
    both = np.flatnonzero(steps == A | B)
    a_ends, b_ends = (np.cumsum(steps & side > 0)[both] for side in (A, B))
    ids, signs = np.zeros(len(a) + len(b), np.uint16), np.full(len(a) + len(b), ord(","), np.uint8)
    a_size, b_size = np.diff(np.r_[0, a_ends]), np.diff(np.r_[0, b_ends])
    ids[np.arange(len(a)) + np.repeat(b_ends - b_size, a_size)] = a
    ids[np.arange(len(b)) + np.repeat(a_ends, b_size)] = b
    signs[a_ends + b_ends - b_size - 1] = ord("|")
    signs[a_ends + b_ends - 1] = ord(";")
    tokens = np.r_[0, np.cumsum(n_a + n_b)]
    signs[tokens[1:][np.diff(tokens) > 0] - 1] = 0
    numbers = np.arange(1 << 16)
    digits = [np.where((numbers >= 10**k) | (k == 0), numbers // 10**k % 10 + 48, 0) for k in (4, 3, 2, 1, 0)]
    table = np.c_[np.array(digits, np.uint8).T[ids], signs]
    written = np.r_[0, np.cumsum(np.count_nonzero(table, axis=1))]
    return pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(written[tokens].astype(np.int64)), pa.py_buffer(table[table > 0]))


def alignment_figures(aligned: DataFrame, pairs: DataFrame, known_pairs: int = KNOWN_PAIRS, digests: bool = False) -> DataFrame:
    """Per row of ``aligned``, in place of its lists: ``groups`` as text, counts, and support in the corpus.

    With ``digests``, ``groups`` is the SHA-256 of that text, and still empty without tokens.

    ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and links.  ``pairs`` comes
    from ``linked_pairs``: ``n_best`` counts the links whose pair is marked as best, and ``count_sum``
    adds up how often the pair of each link is linked.  At most ``known_pairs`` pairs go to every
    task; links of others are in ``rare`` (a_id, b_id, times) until ``add_rare_pairs`` counts them.
    """
    known, counts = _frequent(pairs, known_pairs), ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    rest = aligned.drop("groups", "rare", *counts)
    rare = T.StructType([T.StructField("a_id", T.IntegerType()), T.StructField("b_id", T.IntegerType()), T.StructField("times", T.LongType())])
    lists = ("a_ids", "b_ids", "steps")
    schema = T.StructType([
        *(f for f in rest.schema.fields if f.name not in lists), T.StructField("groups", T.StringType()),
        *(T.StructField(c, T.LongType()) for c in counts), T.StructField("rare", T.ArrayType(rare))])

    def figures(batches):
        import pandas as pd

        index = pd.Index(known.column("code").to_numpy())
        links, best = np.r_[known.column("links").to_numpy(), 0], np.r_[known.column("best").to_numpy(), False]
        for batch in batches:
            for run in _runs(batch):
                _, _, (n_a, n_b, n_links), codes = _links(run)
                before = np.r_[0, np.cumsum(n_links)]
                at = index.get_indexer(codes)
                best_before, sum_before = np.r_[0, np.cumsum(best[at])], np.r_[0, np.cumsum(links[at])]
                unknown = np.flatnonzero(at < 0)
                row = np.searchsorted(before, unknown, "right") - 1
                order = np.lexsort((codes[unknown], row))
                row, code = row[order], codes[unknown][order]
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (code[1:] != code[:-1])][: len(row)])
                times = np.diff(np.r_[new, len(row)])
                rare = pa.StructArray.from_arrays(
                    [pa.array((code[new] >> 32).astype(np.int32)), pa.array(code[new].astype(np.int32)), pa.array(times)], ["a_id", "b_id", "times"])
                values = (n_a, n_b, n_a + n_b - n_links, n_links, np.diff(best_before[before]), np.diff(sum_before[before]))
                groups = group_text(run)
                if digests:
                    groups = pa.array([hashlib.sha256(g.as_buffer()).hexdigest() if n else "" for g, n in zip(groups, n_a)], pa.string())
                yield pa.RecordBatch.from_arrays([
                    *run.drop_columns(list(lists)).columns, groups.cast(pa.string()), *(pa.array(v.astype(np.int64)) for v in values),
                    pa.ListArray.from_arrays(np.searchsorted(row[new], np.arange(len(run) + 1)).astype(np.int32), rare)], names=schema.names)

    return rest.mapInArrow(figures, schema)


def add_rare_pairs(figures: DataFrame, pairs: DataFrame) -> DataFrame:
    """``figures`` with its ``rare`` pairs counted in ``n_best`` and ``count_sum``."""
    rows = materialise(figures.withColumn("_row", F.monotonically_increasing_id()), "token-alignment-rows")
    found = (
        rows.select("_row", F.explode("rare").alias("rare")).select("_row", "rare.*").join(pairs, ["a_id", "b_id"])
        .groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("_best"), F.sum(F.col("links") * F.col("times")).alias("_sum"))
    )
    more = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return rows.join(found, "_row", "left").withColumns(more).drop("_row", "_best", "_sum", "rare")


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how its tokens in two vocabularies match, and how common their links are in the corpus."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    aligned = materialise(align_tokens(docs, read_tokenizers()), "token-alignment-tokens", "zstd")
    pairs = materialise(linked_pairs(aligned), "token-alignment-counts")
    figures = add_rare_pairs(alignment_figures(aligned, pairs, digests=True), pairs)
    return figures.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
