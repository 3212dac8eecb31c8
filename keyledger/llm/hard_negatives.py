"""Hard negatives: vectors of another label that score almost as high as a positive example.

A vector's components are scaled and rounded down to whole numbers, so scores are exact.  The
anchors, a part of all vectors, meet every vector in blocks of bounded size, dealt by hash.

1.  Every vector stores its length and its angles to a few reference directions, a bounded
    sample of the vectors themselves.
2.  Angles obey the triangle inequality: the angle between two vectors lies between the
    difference and the sum of their angles to a reference.  Within a block, vectors of similar
    angles form tiles; a tile's least and greatest angles and lengths bound all its scores with
    an anchor.  Bounds are widened by more than rounding can cost.
3.  Only tiles whose bounds reach into an anchor's window are scored: first those that can still
    hold one of its best positives, then those between ``least_share`` of a positive's score and
    the score itself.  Blocks send a few rows per anchor on, and the best of all blocks remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyledger.llm.arrays import materialise
from keyledger.operators.ranking import top_n_per_group

SCALE = 256
REFERENCES = 16
TILE = 256
BLOCK_VALUES = 1 << 20
ANCHOR_VALUES = 1 << 17
_LONGEST = 2.0**31


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(id, label, vector, length) of rows that can be scored: ``vector`` holds floor(scale * x).

    ``vectors`` has an integer ``id``, a ``label`` and an array ``vector``.  Rows with a null in any of
    them, with a component that is null, NaN or infinite, or so long that a score might not fit 64
    bits (2**31 and more after scaling) take no part.  Of rows that share an id, the one with the
    greatest label and vector counts.
    """
    x = F.transform("vector", lambda v: F.floor(F.lit(scale) * v.cast("double")).cast("double"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < _LONGEST))
    return (
        vectors.where("id is not null and label is not null and vector is not null").where(finite)
        .select("id", F.col("label").cast("long").alias("label"), x.alias("vector"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v))).where(F.col("length") < _LONGEST)
        .groupBy("id").agg(F.max(F.struct("label", "vector", "length")).alias("row")).select("id", "row.*")
    )


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1) if len(lists) else np.zeros((0, 0))


def _angles(vectors: np.ndarray, lengths: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles to every reference direction; a vector without length is at a right angle to all."""
    return np.arccos(np.clip(vectors @ references.T / np.where(lengths > 0, lengths, 1)[:, None], -1, 1))


def with_angles(vectors: DataFrame, references: int = REFERENCES) -> DataFrame:
    """``vectors`` with ``angles`` to as many reference directions: the vectors with the least id hashes."""
    chosen = vectors.where("length > 0").orderBy(F.xxhash64("id"), "id").limit(references).select("vector", "length").toArrow()
    directions = [np.array(v) / n for v, n in zip(chosen.column("vector").to_pylist(), chosen.column("length").to_pylist())]
    if len({len(d) for d in directions}) > 1:
        raise ValueError("vectors differ in their number of components")

    def measure(batches):
        for batch in batches:
            x, length = _matrix(batch.column("vector")), batch.column("length").to_numpy()
            found = _angles(x, length, np.array(directions)) if directions and len(x) else np.zeros((len(x), 1))
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["id", "label", "vector", "length", "angles"])

    return vectors.mapInArrow(measure, "id long, label long, vector array<double>, length double, angles array<double>")


def _score_bounds(angles: np.ndarray, lengths: np.ndarray, tile_angles: np.ndarray, tile_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that each anchor can have with any vector of a tile."""
    low, high = tile_angles.min(0), tile_angles.max(0)
    nearest = np.clip(np.maximum(angles - high, low - angles).max(1) - 1e-6, 0, np.pi)
    farthest = np.clip(np.minimum(angles + high, 2 * np.pi - angles - low).min(1) + 1e-6, 0, np.pi)
    least, most = np.cos(farthest), np.cos(nearest)
    short, long = tile_lengths.min(), tile_lengths.max()
    spare = 1 + 1e-9 * lengths * long
    return lengths * np.where(least < 0, long, short) * least - spare, lengths * np.where(most > 0, long, short) * most + spare


def _scores(anchors: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products: in floating point while every sum stays a whole number there."""
    if longest < 2.0**52:
        return (anchors @ vectors.T).astype(np.int64)
    return np.einsum("ik,jk->ij", anchors.astype(np.int64), vectors.astype(np.int64))


_NONE = np.iinfo(np.int64).min


class _Best:
    """The ``n`` best (score descending, id ascending) finds of every row so far."""

    def __init__(self, rows: int, n: int):
        self.n, self.score, self.id = n, np.full((rows, n), _NONE), np.full((rows, n), np.iinfo(np.int64).max)

    @property
    def worst(self) -> np.ndarray:
        return self.score[:, -1]

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` of vectors ``ids``, one row for each of ``rows``; ``_NONE`` stands for no score."""
        hit = (scores >= np.maximum(self.worst[rows], _NONE + 1)[:, None]).any(1)
        rows, scores = rows[hit], scores[hit]
        scores = np.concatenate([self.score[rows], scores], axis=1)
        ids = np.concatenate([self.id[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores.clip(_NONE + 1)), axis=1)[:, : self.n]
        self.score[rows], self.id[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _in_blocks(vectors: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search(vectors, anchors)`` for every block of vectors with every block of ``anchors``."""
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-n * (width or 1) // BLOCK_VALUES))
    columns = max(1, -(-anchors.count() * (width or 1) // ANCHOR_VALUES))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = vectors.withColumns({"row": F.pmod(F.xxhash64("id"), F.lit(rows)).cast("int"), "column": every(columns)})
    # Anchors come from the same table; new names for their columns keep the two sides apart.
    right = anchors.select(*(F.col(c).alias(f"anchor_{c}") for c in anchors.columns)).toDF(*anchors.columns).withColumns({"column": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(columns)).cast("int"), "row": every(rows)})

    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(search, schema)


def _columns(block: pa.Table) -> tuple[np.ndarray, ...]:
    lists = (_matrix(block.column(c).combine_chunks()) for c in ("angles", "vector"))
    return (*lists, *(block.column(c).to_numpy() for c in ("length", "label", "id")))


def _tiles(block: pa.Table):
    """Vectors of similar angles, ``TILE`` at a time: (angles, lengths, vectors, labels, ids)."""
    angles, vectors, length, label, ids = _columns(block)
    order = np.lexsort((angles.min(1), angles.argmin(1))) if len(ids) else np.zeros(0, np.int64)
    for first in range(0, len(ids), TILE):
        at = order[first : first + TILE]
        yield angles[at], length[at], vectors[at], label[at], ids[at]


def best_positives(vectors: DataFrame, anchors: DataFrame, positives: int) -> DataFrame:
    """(anchor_id, rank, positive_id, positive_score): the highest-scoring other vectors of each anchor's label."""

    def search(block, queries):
        angles, matrix, length, label, ids = _columns(queries)
        best = _Best(len(ids), positives)
        if len(ids):
            for tile_angles, tile_length, tile, tile_label, tile_ids in _tiles(block):
                _, most = _score_bounds(angles, length, tile_angles, tile_length)
                open_ = np.flatnonzero(most >= best.worst)
                if len(open_):
                    scores = _scores(matrix[open_], tile, length.max() * tile_length.max())
                    scores[(label[open_, None] != tile_label) | (ids[open_, None] == tile_ids)] = _NONE
                    best.add(open_, scores, tile_ids)
        row, place = np.nonzero(best.score > _NONE)
        return pa.table({"anchor_id": ids[row], "positive_id": best.id[row, place], "positive_score": best.score[row, place]})

    found = _in_blocks(vectors, anchors, search, "anchor_id long, positive_id long, positive_score long")
    return top_n_per_group(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_share: tuple[int, int] = (4, 5), scale: int = SCALE
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)

    ``vectors`` (id, label, vector) are read as ``whole_vectors`` says; those where ``is_anchor`` holds
    are compared with all.  For each of an anchor's ``positives`` best others of its label come the
    first ``negatives`` vectors of other labels that score at most as high as the positive and at
    least ``least_share`` (a fraction) of it.  Higher scores come first, then smaller ids.
    """
    vectors = materialise(with_angles(whole_vectors(vectors, scale)), "hard-negatives-vectors")
    anchors = vectors.where(is_anchor)
    found = materialise(best_positives(vectors, anchors, positives), "hard-negatives-positives")
    wanted = found.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).drop("anchor_id")
    over, under = least_share

    def search(block, queries):
        angles, matrix, length, label, ids = _columns(queries)
        lists = queries.column("positives").combine_chunks()
        pairs, of = lists.flatten(), np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        positive, high = (pairs.field(c).to_numpy() for c in ("positive_id", "positive_score"))
        low = high // under * over - -(high % under) * over // under
        best = _Best(len(of), negatives)
        for tile_angles, tile_length, tile, tile_label, tile_ids in _tiles(block) if len(of) else ():
            least, most = _score_bounds(angles, length, tile_angles, tile_length)
            open_ = np.flatnonzero((low <= high) & (least[of] <= high) & (most[of] >= np.maximum(low, best.worst)))
            if len(open_):
                rows, at = np.unique(of[open_], return_inverse=True)
                scores = _scores(matrix[rows], tile, length.max() * tile_length.max())
                scores[label[rows, None] == tile_label] = _NONE
                scores = scores[at]
                scores[(scores < low[open_, None]) | (scores > high[open_, None])] = _NONE
                best.add(open_, scores, tile_ids)
        row, place = np.nonzero(best.score > _NONE)
        return pa.table({
            "anchor_id": ids[of[row]], "positive_id": positive[row], "positive_score": high[row],
            "negative_id": best.id[row, place], "negative_score": best.score[row, place]})

    near = _in_blocks(vectors, anchors, search, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    ranked = top_n_per_group(near, ["anchor_id", "positive_id"], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
