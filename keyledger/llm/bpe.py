"""Byte-level BPE: texts to token ids and back, in DuckDB tables within each Spark task.

Spark splits the texts into words.  A task collects the distinct words of a batch, lays them
out as (word, place, token) rows and runs a recursive query: each round joins neighbouring
tokens to the merge table and contracts every word's leftmost pair of least rank, until no
pair merges.  Words are independent, so a batch's documents are then put together from them.
Decoding joins token rows to the vocabulary and aggregates the bytes in order.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Contractions, then letters, digits or signs with at most one space before them, then white space.
SPLIT_PATTERN = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
QUERY_WORDS = 50_000
LONG_WORD = 512
BATCH_TOKENS = 500_000

#: ``pieces`` (word, place, width, id, follower) holds one token a byte; 65535 follows the last.
ENCODE_SQL = """
WITH RECURSIVE state AS (
  SELECT 0 AS round, word, place, width, id, follower FROM pieces
  UNION ALL
  (WITH best AS (
     SELECT word, min((rank << 32) + (place << 16) + width) AS best
     FROM state JOIN merges ON pair = (id << 16) + follower GROUP BY word),
   contraction AS (
     SELECT b.word, best >> 32 AS merged, (best >> 16) & 65535 AS head,
            r.place AS tail, r.width AS tail_width, r.follower AS beyond
     FROM best b JOIN state r ON r.word = b.word AND r.place = ((best >> 16) & 65535) + (best & 65535))
   SELECT round + 1, s.word, place,
          CASE WHEN place = head THEN width + tail_width ELSE width END,
          CASE WHEN place = head THEN merged ELSE id END,
          CASE WHEN place = head THEN beyond WHEN place + width = head THEN merged ELSE follower END
   FROM state s JOIN contraction c ON s.word = c.word WHERE place <> tail)
)
SELECT word, list(id::INTEGER ORDER BY place) AS ids
FROM state JOIN (SELECT word, max(round) AS round FROM state GROUP BY word) USING (word, round)
GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT doc, string_agg(token, '' ORDER BY place) AS hex FROM tokens_in JOIN vocabulary USING (id) GROUP BY doc ORDER BY doc
"""


def read_ranks(folder: str | None = None) -> bytes:
    """The vocabulary file of ``folder`` (by default the one TOKENIZER_DIR names), unparsed."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also their ids."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def merge_long_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one long word, with a queue of pairs instead of a pass for each merge."""
    ends = list(range(1, len(word) + 1))
    before = list(range(-1, len(word) - 1))
    queue: list[tuple[int, int, int]] = []

    def offer(a: int) -> None:
        if a >= 0 and ends[a] < len(word):
            end = ends[ends[a]]
            if (rank := ranks.get(word[a:end])) is not None:
                heapq.heappush(queue, (rank, a, end))

    for a in range(len(word)):
        offer(a)
    while queue:
        _, a, end = heapq.heappop(queue)
        tail = ends[a]
        if tail == 0 or tail >= len(word) or ends[tail] != end:
            continue
        ends[a], ends[tail] = end, 0
        if end < len(word):
            before[end] = a
        offer(before[a])
        offer(a)
    ids, a = [], 0
    while a < len(word):
        ids.append(ranks[word[a : ends[a]]])
        a = ends[a]
    return ids


class _Encoder:
    def __init__(self, ranks: bytes):
        import duckdb

        self.ranks = parse_ranks(ranks)
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = np.array([
            (self.ranks[token[:cut]] << 16 | self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items() for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ], np.int64).reshape(-1, 2)
        self.sql = duckdb.connect(config={"threads": 1})
        self.sql.register("pairs", pa.table({"pair": pairs[:, 0], "rank": pairs[:, 1]}))
        self.sql.execute("CREATE TABLE merges AS SELECT * FROM pairs")

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, where each word's ids start)"""
        known = {k: [i] for k, w in enumerate(words) if (i := self.ranks.get(w)) is not None}
        known |= {k: merge_long_word(w, self.ranks) for k, w in enumerate(words) if len(w) > LONG_WORD and k not in known}
        rest = [k for k in range(len(words)) if k not in known]
        parts, sizes = [np.array([i for ids in known.values() for i in ids], np.int32)], np.zeros(len(words), np.int64)
        for k, ids in known.items():
            sizes[k] = len(ids)
        order = [*known, *rest]
        for first in range(0, len(rest), QUERY_WORDS):
            some = rest[first : first + QUERY_WORDS]
            ids = self._contract([words[k] for k in some])
            sizes[some] = np.diff(ids.offsets.to_numpy())
            parts.append(ids.flatten().to_numpy())
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate(parts), np.stack([starts, sizes])

    def _contract(self, words: list[bytes]) -> pa.ListArray:
        width = np.array([len(w) for w in words])
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(width)
        follower = np.r_[tokens[1:], 0]
        follower[ends - 1] = 65535
        self.sql.register("pieces", pa.table({
            "word": np.repeat(np.arange(len(words)), width), "place": np.arange(len(tokens)) - np.repeat(ends - width, width),
            "width": np.ones(len(tokens), np.int64), "id": tokens, "follower": follower}))
        return self.sql.sql(ENCODE_SQL).to_arrow_table().column("ids").combine_chunks()


def _runs(counts: np.ndarray):
    """Runs of rows with about ``BATCH_TOKENS`` items in all, a row at least."""
    total, first = np.r_[0, np.cumsum(counts)], 0
    while first < len(counts):
        last = max(first + 1, int(np.searchsorted(total, total[first] + BATCH_TOKENS, "right")) - 1)
        yield first, last
        first = last


def encode(docs: DataFrame, ranks: bytes, ids_column: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole ``text``, as the tiktoken library gives them.

    Special tokens are ordinary text.  Null and empty texts have no ids.  Other columns pass
    through; one that already bears the new column's name is replaced.
    """
    docs = docs.drop(ids_column, "_words")
    schema = T.StructType([*docs.schema.fields, T.StructField(ids_column, T.ArrayType(T.IntegerType()))])
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))

    def run(batches):
        encoder = _Encoder(ranks)
        for batch in batches:
            lists = batch.column("_words")
            coded = lists.flatten().cast(pa.binary()).dictionary_encode()
            ids, (starts, sizes) = encoder(coded.dictionary.to_pylist())
            codes, at = coded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            rest = batch.drop_columns(["_words"])
            for a, b in _runs(np.diff(at)):
                code = codes[at[a] : at[b]]
                size = sizes[code]
                ends = np.r_[0, np.cumsum(size)]
                flat = ids[np.repeat(starts[code] - ends[:-1], size) + np.arange(ends[-1])]
                tokens = pa.ListArray.from_arrays(ends[at[a : b + 1] - at[a]].astype(np.int32), flat)
                yield pa.RecordBatch.from_arrays([*rest.slice(a, b - a).columns, tokens], [*rest.schema.names, ids_column])

    return docs.withColumn("_words", words).mapInArrow(run, schema)


def decode(tokens: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """``tokens`` with the bytes that its token ids stand for; no ids or a null give no bytes.

    Ids outside the vocabulary are an error.
    """
    tokens = tokens.drop(bytes_column)
    schema = T.StructType([*tokens.schema.fields, T.StructField(bytes_column, T.BinaryType())])

    def run(batches):
        import duckdb

        vocabulary = parse_ranks(ranks)
        sql = duckdb.connect(config={"threads": 1})
        sql.register("ranks", pa.table({"id": pa.array(vocabulary.values(), pa.int32()), "token": [t.hex() for t in vocabulary]}))
        sql.execute("CREATE TABLE vocabulary AS SELECT * FROM ranks")
        for batch in batches:
            sizes = np.array(batch.column(ids_column).value_lengths().fill_null(0))
            for a, b in _runs(sizes):
                part = batch.slice(a, b - a)
                flat = part.column(ids_column).flatten()
                if len(flat) and not 0 <= flat.to_numpy().min() <= flat.to_numpy().max() < len(vocabulary):
                    raise ValueError("a token id lies outside the vocabulary")
                sql.register("tokens_in", pa.table({
                    "doc": np.repeat(np.arange(b - a, dtype=np.int32), sizes[a:b]), "place": np.arange(len(flat), dtype=np.int32), "id": flat}))
                texts = [b""] * (b - a)
                for doc, hexadecimal in sql.execute(DECODE_SQL).fetchall():
                    texts[doc] = bytes.fromhex(hexadecimal)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, bytes_column])

    return tokens.mapInArrow(run, schema)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    ranks = read_ranks()
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    tokens = encode(docs, ranks).drop("text")
    return decode(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
