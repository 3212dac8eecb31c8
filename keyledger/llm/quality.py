"""Text quality from a small convolutional network over bytes.

Filters of eight bytes slide over the whole text in steps of four, so neighbouring chunks
overlap.  Each filter keeps its strongest response anywhere in the text, and a logistic layer
combines those into the probability that the text is good.  Training and scoring are numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.arrays import slices
from keyledger.sources.tables import read_table

STEP = 4
FILTERS = 16
TRAINING_ROWS = 4_000
TRAINING_BYTES = 65_536
THRESHOLD = 0.3
_RUN_BYTES = 1 << 17


def byte_features() -> np.ndarray:
    """Sixteen features of each byte value: its bits, its kind, and a constant."""
    b = np.arange(256)
    kinds = [(b >= 97) & (b < 123), (b >= 65) & (b < 91), (b >= 48) & (b < 58), b == 32, b == 10, b >= 128]
    sign = (b > 32) & (b < 127) & ~kinds[0] & ~kinds[1] & ~kinds[2]
    bits = [((b >> k) & 1) * 0.5 for k in range(8)]
    return np.stack([*bits, *kinds, sign, np.ones(256)], 1).astype(np.float32)


@dataclass
class QualityModel:
    """``filters`` (two chunks of features, filters), their biases, and the logistic layer."""

    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: float


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as rows of ``STEP`` bytes, filled up with spaces, and each text's first row.

    Every text gets a blank row at its end, so that the last bytes are in two chunks as well.
    """
    size = np.diff(offsets)
    rows = -(-size // STEP) + 2
    first = np.cumsum(rows) - rows
    padded = np.full(int(rows.sum()) * STEP, 32, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first * STEP - offsets[:-1], size)] = data
    return padded.reshape(-1, STEP), first


def _responses(chunks: np.ndarray, first: np.ndarray, features: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Each filter's response at every chunk and its successor; none across two texts."""
    x = features[chunks].reshape(len(chunks), -1)
    half = len(filters) // 2
    out = x @ filters[:half]
    out[:-1] += (x @ filters[half:])[1:]
    out[np.r_[first[1:], len(chunks)] - 1] = -np.inf
    return out


def fit_network(texts: list[bytes], labels: np.ndarray, passes: int = 12, batch: int = 32, rate: float = 0.01) -> QualityModel:
    """Adam on the logistic loss; only the chunks with the strongest responses pass gradients on."""
    random, features = np.random.default_rng(0), byte_features()
    width = 2 * STEP * features.shape[1]
    share = float(np.clip(labels.mean(), 0.01, 0.99))
    values = [random.normal(0, 0.15, (width, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
              random.normal(0, 0.3, FILTERS).astype(np.float32), np.array([np.log(share / (1 - share))], np.float32)]
    means, squares, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(passes):
        order = random.permutation(len(texts))
        for a in range(0, len(order), batch):
            some = order[a : a + batch]
            data = np.frombuffer(b"".join(texts[k] for k in some), np.uint8)
            chunks, first = _chunks(data, np.r_[0, np.cumsum([len(texts[k]) for k in some])])
            out = _responses(chunks, first, features, values[0])
            peaks = np.stack([p + out[p:q].argmax(0) for p, q in zip(first, np.r_[first[1:], len(chunks)])])
            hidden = np.maximum(out[peaks, np.arange(FILTERS)] + values[1], 0)
            error = (1 / (1 + np.exp(-(hidden @ values[2] + values[3]))) - labels[some]) / len(some)
            back = error[:, None] * values[2] * (hidden > 0)
            seen = features[np.concatenate([chunks[peaks], chunks[np.minimum(peaks + 1, len(chunks) - 1)]], -1)]
            gradients = [np.einsum("df,dfw->wf", back, seen.reshape(len(some), FILTERS, width)) + 1e-4 * values[0],
                         back.sum(0), error @ hidden + 1e-4 * values[2], error.sum(keepdims=True)]
            step += 1
            for v, m, s, g in zip(values, means, squares, gradients):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return QualityModel(values[0], values[1], values[2], float(values[3][0]))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_bytes: int = TRAINING_BYTES) -> QualityModel | None:
    """Train on at most ``max_rows`` labelled documents of up to ``max_bytes`` characters each.

    The rows with the smallest id digests are taken; null texts and labels are left out.  One
    task trains on this bounded sample.  Without labelled rows there is no model.
    """
    chosen = (
        labels.where("quality is not null").select("doc_id", F.col("quality").cast("int").alias("label"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id").limit(max_rows))

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("text", "ascending")])
        model = fit_network([t.encode() for t in table.column("text").to_pylist()], table.column("label").to_numpy().astype(np.float32))
        parts = [model.filters, model.biases, model.weights, np.array([model.intercept], np.float32)]
        return pa.table({"model": [np.concatenate([p.ravel() for p in parts]).tobytes()]})

    sample = docs.select("doc_id", "text").where(F.length("text") <= max_bytes).join(chosen, "doc_id").select("place", "label", "text")
    row = sample.groupBy(F.lit(0).alias("all")).applyInArrow(fit, "model binary").first()
    if row is None:
        return None
    flat = np.frombuffer(row[0], np.float32)
    cut = len(flat) - 2 * FILTERS - 1
    return QualityModel(flat[:cut].reshape(-1, FILTERS), flat[cut : cut + FILTERS], flat[cut + FILTERS : -1], float(flat[-1]))


def score_quality(docs: DataFrame, model: QualityModel | None, score_column: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole ``text`` is good.

    Other columns pass through; one that bears the score's name is replaced.  Null texts score
    as empty ones, and without a model every score is a half.
    """
    kept = docs.drop(score_column)
    if model is None:
        return kept.withColumn(score_column, F.lit(0.5))
    schema = T.StructType([*kept.schema.fields, T.StructField(score_column, T.DoubleType())])

    def score(batches):
        features = byte_features()
        for batch in batches:
            scores = np.empty(batch.num_rows)
            for at, data, offsets in slices(batch.column("text"), _RUN_BYTES):
                peaks = _strongest(data, offsets, features, model.filters)
                hidden = np.maximum(peaks + model.biases, 0)
                scores[at : at + len(offsets) - 1] = 1 / (1 + np.exp(-np.clip(hidden @ model.weights + model.intercept, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_column])

    return kept.mapInArrow(score, schema)


def _strongest(data: np.ndarray, offsets: np.ndarray, features: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Each filter's strongest response in each text; a long text is read in overlapping parts."""
    if len(data) <= 2 * _RUN_BYTES:
        chunks, first = _chunks(data, offsets)
        return np.maximum.reduceat(_responses(chunks, first, features, filters), first)
    parts = [_strongest(part, np.array([0, len(part)]), features, filters)
             for part in (data[a : a + _RUN_BYTES + STEP] for a in range(0, len(data), _RUN_BYTES))]
    return np.max(parts, 0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labels; the rest measures accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "quality").where(fold != 0)
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
