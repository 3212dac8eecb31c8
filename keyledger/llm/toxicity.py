"""Toxicity scores from a sparse logistic model over hashed word features.

Features are single words, neighbouring pairs and pairs that skip a word, each present or
absent in a document.  FTRL-proximal training gives every feature its own learning rate and
sets most weights to exactly zero, so the trained model is a few thousand (feature, weight)
pairs, small enough to travel with each task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyledger.llm.arrays import (
    RollingHash, byte_values, lower_ascii, mix, row_of, slices, symbol_table, words,
)
from keyledger.sources.tables import read_table

FEATURE_BITS = 20
TRAINING_ROWS = 12_000
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights of the model, by feature number, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


class _Features:
    """(text, feature) pairs of a run of texts; a feature may repeat within a text."""

    def __init__(self):
        self.hash, self.values, self.separators = RollingHash(), byte_values(), symbol_table()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data = lower_ascii(data)
        starts, ends, before = words(data, offsets, self.separators)
        word = self.hash.stretches(self.hash.sums(self.values[data]), starts, ends)
        row = row_of(before)
        found = [(row, word)]
        for gap in (1, 2):
            same = row[gap:] == row[:-gap]
            pair = mix(word[:-gap] * np.uint64(2 * gap + 1) + (word[gap:] ^ np.uint64(gap)))
            found.append((row[gap:][same], pair[same]))
        return (np.concatenate([r for r, _ in found]),
                (np.concatenate([h for _, h in found]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0,
    l1: float = 6.0, l2: float = 1.0, passes: int = 4,
) -> ToxicityModel:
    """FTRL-proximal over rows of present features, in the given order."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
    rate = min(max(float(np.mean(labels)) if len(labels) else 0.0, 1e-3), 1 - 1e-3)
    intercept = bias = float(np.log(rate / (1 - rate)))
    squares = 1.0

    def weights(at):
        zi = z[at]
        step = -(zi - np.sign(zi) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(zi) <= l1, 0.0, step)

    for _ in range(passes):
        for at, label in zip(rows, labels):
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(intercept + w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha * w
            n[at] += error * error
            squares += error * error
            intercept -= 0.1 * error / np.sqrt(squares)
            intercept = min(max(intercept, bias - 3), bias + 3)
    kept = np.flatnonzero(np.abs(z) > l1)
    return ToxicityModel(kept.astype(np.int32), weights(kept), float(intercept))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled documents, those with the smallest id digests.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; rows with a null label are
    left out, null texts are empty.  The chosen ids, ``max_rows`` at most, go to every task, so
    no text is shuffled to find them.  One task trains on the bounded sample and only the weights
    return.  Without labelled rows the model scores every text alike.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("label"), F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id").limit(max_rows)
    )

    def extract(batches):
        features = _Features()
        for batch in batches:
            lists = []
            for _, data, offsets in slices(batch.column("text")):
                row, feature = features(data, offsets)
                pairs = np.unique(row.astype(np.int64) << 32 | feature)
                cuts = np.searchsorted(pairs, np.arange(len(offsets), dtype=np.int64) << 32)
                lists += [pairs[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("place"), batch.column("label"), pa.array(lists, pa.binary())], ["place", "label", "features"])

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("place", "ascending"), ("features", "ascending")])
        rows = [np.frombuffer(x, np.int32) for x in table.column("features").to_pylist()]
        model = fit_ftrl(rows, table.column("label").to_numpy())
        return pa.table({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()], "intercept": [model.intercept]})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "label", "text")
    fitted = (
        sample.mapInArrow(extract, "place long, label int, features binary")
        .groupBy(F.lit(0).alias("all")).applyInArrow(fit, "features binary, weights binary, intercept double").first()
    )
    if fitted is None:
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), -3.0)
    return ToxicityModel(np.frombuffer(fitted[0], np.int32), np.frombuffer(fitted[1]), fitted[2])


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_column: str = "score") -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1 of each whole ``text``.

    Every other column passes through; one that already bears the score's name is replaced.
    Null and empty texts get the model's base rate.
    """
    kept = docs.drop(score_column)
    schema = T.StructType([*kept.schema.fields, T.StructField(score_column, T.DoubleType())])

    def score(batches):
        features, table = _Features(), np.zeros(1 << FEATURE_BITS)
        table[model.features] = model.weights
        for batch in batches:
            scores = np.full(batch.num_rows, model.intercept)
            for first, data, offsets in slices(batch.column("text")):
                row, feature = features(data, offsets)
                weighs = table[feature] != 0
                pairs = np.unique(row[weighs].astype(np.int64) << 32 | feature[weighs])
                scores[first : first + len(offsets) - 1] += np.bincount(
                    pairs >> 32, table[pairs & 0xFFFFFFFF], len(offsets) - 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30))))], [*batch.schema.names, score_column])

    return kept.mapInArrow(score, schema)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labels.

    A quarter of the ids, by checksum, is held out so that accuracy can be measured on it.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    labels = read_table(spark, data_dir, "labels", "doc_id", "toxic").where(fold != 2)
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
