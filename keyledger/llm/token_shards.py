"""Token sequences written in training order, as binary files with a fixed stride.

Texts become token ids, and each text's ids are cut into sequences.  A keyed Feistel
permutation gives every sequence its slot among all N: it shuffles the next power of four, and
numbers that land beyond N walk on along their cycle until they are back below it.  The order
needs no sort, can be computed for any sequence alone, and changes with the key.

Slot s lies in file s // R at byte (s % R) * stride, so a reader goes through the files in
sequence, and resumes anywhere by its slot.  Each file is written by one task under a
temporary name and renamed at the end; a repeated task replaces it with the same bytes.

The first pass over the texts counts the sequences of every input split, so that the second
can number them; a split that changes in between is an error.
"""

from __future__ import annotations

import uuid
from array import array

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.arrays import mix
from keyledger.llm.bpe import SPLIT_PATTERN, parse_ranks, read_ranks
from keyledger.session import run_dir
from keyledger.sources.tables import read_table

SEQUENCE = 256
SHARD_BYTES = 16 << 20
ROUNDS = 6


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1, applied to ``numbers``."""
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.uint64(key % 2**64) + np.arange(1, ROUNDS + 1, dtype=np.uint64))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def _tokenizer(ranks: bytes):
    import tiktoken

    return tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=parse_ranks(ranks), special_tokens={})


def write_token_shards(docs: DataFrame, folder: str, ranks: bytes, key: int = 0, sequence: int = SEQUENCE) -> DataFrame:
    """Write all ``docs`` (doc_id, text) as ``shard-NNNNN.bin`` files below the new ``folder``.

    A record is ``sequence`` little-endian 16-bit ids.  Every text ends with the id after the
    vocabulary's last, which also fills the record of its last sequence; null and empty texts
    are one such record.  ``docs`` must be read straight from storage, so that both passes see
    the same splits.  Returns an index with a row per sequence: doc_id, part (its number within
    the text), slot, shard, byte_offset and n_tokens, without the filling.
    """
    texts = docs.select("doc_id", "text")
    stride = 2 * sequence

    def count(batches):
        encoding, total = _tokenizer(ranks), 0
        for batch in batches:
            total += sum(len(encoding.encode_ordinary(text or "")) // sequence + 1 for text in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_pydict({"split": [TaskContext.get().partitionId()], "n": [total]})

    counts = dict(sorted(map(tuple, texts.mapInArrow(count, "split long, n long").collect())))
    starts = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist()))
    n = sum(counts.values())
    per_shard = max(1, SHARD_BYTES // stride)

    def place(batches):
        encoding, split = _tokenizer(ranks), TaskContext.get().partitionId()
        number, stop = starts.get(split, 0), starts.get(split, 0) + counts.get(split, 0)
        for batch in batches:
            ids = [array("H", [*encoding.encode_ordinary(text or ""), end_id]) for text in batch.column("text").to_pylist()]
            parts = np.array([-(-len(x) // sequence) for x in ids], np.int64)
            if number + parts.sum() > stop:
                break
            row = np.repeat(np.arange(len(ids)), parts)
            part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            slots = permute(number + np.arange(len(row)), n, key)
            number += len(row)
            pieces = [ids[r][p * sequence : (p + 1) * sequence].tobytes() for r, p in zip(row.tolist(), part.tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(part), pa.array(slots),
                pa.array((slots // per_shard).astype(np.int32)), pa.array(pieces, pa.binary())], ["doc_id", "part", "slot", "shard", "ids"])
        if number != stop:
            raise RuntimeError("the input was split differently on the second pass; write it to a table first")

    def write(batches):
        from pyarrow import fs

        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(path, recursive=True)
        shard, file, name = None, None, ""
        filling = None

        def close():
            if file is not None:
                file.close()
                store.move(name, f"{path}/shard-{shard:05d}.bin")

        for batch in batches:
            shards, pieces = batch.column("shard").to_pylist(), batch.column("ids").to_pylist()
            if filling is None and pieces:
                filling = np.full(sequence, end_id, np.uint16).tobytes()
            for k, piece in zip(shards, pieces):
                if k != shard:
                    close()
                    shard, name = k, f"{path}/.shard-{k:05d}-{uuid.uuid4().hex}"
                    file = store.open_output_stream(name)
                file.write(piece + filling[len(piece):])
            slot = batch.column("slot").to_numpy()
            sizes = np.diff(np.frombuffer(batch.column("ids").buffers()[1], np.int32)[batch.column("ids").offset :][: len(batch) + 1]) // 2
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("doc_id", "part", "slot", "shard")), pa.array(slot % per_shard * stride),
                pa.array(sizes.astype(np.int32))], ["doc_id", "part", "slot", "shard", "byte_offset", "n_tokens"])
        close()

    end_id = len(ranks.splitlines())
    placed = texts.mapInArrow(place, "doc_id long, part long, slot long, shard int, ids binary")
    return (
        placed.repartitionById(max(1, -(-n // per_shard)), "shard").sortWithinPartitions("slot")
        .mapInArrow(write, "doc_id long, part long, slot long, shard int, byte_offset long, n_tokens int")
    )


def documents_as_token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards below the shared folder; returns where each sequence went."""
    folder = run_dir(spark, "token-shards")
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return write_token_shards(docs, folder, read_ranks()).withColumn("folder", F.lit(folder))
