"""Near copies among documents: a set similarity join on word shingles along chosen paths.

Two documents are linked when the Jaccard similarity of their shingle sets reaches the
threshold, and linked documents form components.

1.  One pass over the texts gives each document a digest of its shingle set and a signature
    of minwise tokens.  Documents with equal sets collapse into one representative, so
    thousands of copies cost as much as one.
2.  Documents with the same values in a few minwise tokens share a node.  There are as many
    nodes a document as it takes for a pair exactly at the threshold to share one with
    probability ``RECALL``.
3.  Crowds are linked first.  Where very many representatives share a node, they are compared
    in blocks that all hold one of them, which joins a family of thousands of near copies at
    once.  From then on its members need not be compared with each other, only with documents
    outside the family.
4.  A node up to ``LEAF_SIZE`` is a leaf.  In a larger one that is nearly one family, the family
    is dealt over leaves and the few others meet all of them.  Documents in other large nodes
    enter more nodes, of twice as many tokens each, which part all but the most similar.  What
    is still large then is compared block by block, which is exhaustive.
5.  Within a leaf all pairs are compared by signature, and what could reach the threshold is
    compared again on full shingle sets, fetched for those documents alone.
"""

from __future__ import annotations

from fractions import Fraction
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyledger.llm.arrays import (
    RollingHash, byte_values, group_cuts, lower_ascii, materialise, mix, slices, space_table, whole_groups, windows, words,
)
from keyledger.llm.components import connected_components
from keyledger.sources.tables import read_table

TOKENS = 64
RECALL = 0.9999
LEAF_SIZE = 1024
SLACK = 0.2
#: Crowds are looked for among so many of a document's first nodes.
CROWD_NODES = 4
_HASH_BITS = 52
#: A task holds about a hundred bytes for each byte of a run of texts.
_RUN_BYTES = 1 << 19


class _Shingles:
    """Distinct shingle hashes of a run of texts, each below its text's row number."""

    def __init__(self, width: int):
        self.width, self.words, self.shingles = width, RollingHash(), RollingHash(1)
        self.values, self.separators = byte_values(), space_table()

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hashes in ascending order by text, where each text's hashes start)"""
        starts, ends, before = words(data, offsets, self.separators)
        word = self.words.stretches(self.words.sums(self.values[lower_ascii(data)]), starts, ends)
        sums = self.shingles.sums(word)
        first = windows(before, self.width)
        row = np.searchsorted(before, first, "right") - 1
        count = np.diff(before)
        short = np.flatnonzero((count > 0) & (count < self.width))
        found = np.concatenate([
            self.shingles.stretches(sums, first, first + self.width),
            self.shingles.stretches(sums, before[short], before[short + 1]),
        ]) >> np.uint64(64 - _HASH_BITS)
        keys = np.sort(np.concatenate([row, short]).astype(np.uint64) << np.uint64(_HASH_BITS) | found)
        if len(keys):
            keys = keys[np.r_[True, keys[1:] != keys[:-1]]]
        cuts = np.r_[np.searchsorted(keys, np.arange(len(offsets) - 1, dtype=np.uint64) << np.uint64(_HASH_BITS)), len(keys)]
        return keys & np.uint64((1 << _HASH_BITS) - 1), cuts


def _profiles(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, a two-part digest of the shingle set, and its minwise tokens."""

    def profile(batches):
        shingles = _Shingles(width)
        seeds = mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)).astype(np.uint32)
        factors, masks = seeds[:TOKENS] | np.uint32(1), seeds[TOKENS:]
        for batch in batches:
            for first, data, offsets in slices(batch.column("text"), _RUN_BYTES):
                hashes, cuts = shingles(data, offsets)
                n = np.diff(cuts)
                full = np.flatnonzero(n)
                digests = np.zeros((2, len(n)), np.uint64)
                tokens = np.zeros((len(n), TOKENS), np.uint32)
                if len(full):
                    at = cuts[:-1][full]
                    for k in range(2):
                        digests[k, full] = np.add.reduceat(mix(hashes + np.uint64(k << 60)), at)
                    low = (hashes ^ hashes >> np.uint64(20)).astype(np.uint32)
                    for k in range(TOKENS):
                        tokens[full, k] = np.minimum.reduceat((low ^ masks[k]) * factors[k], at)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(n)), pa.array(n.astype(np.int64)),
                    *(pa.array(d.view(np.int64)) for d in digests),
                    pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * TOKENS, tokens.view(np.int32).ravel()),
                ], ["doc_id", "n_shingles", "set_a", "set_b", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, set_a long, set_b long, tokens array<int>")


def _width(threshold: float) -> int:
    """How many tokens a node takes: as many as a pair at the threshold shares in two cases of five."""
    return max(n for n in range(1, TOKENS // 4 + 1) if n == 1 or threshold**n >= 0.4)


def _picks(threshold: float, width: int) -> np.ndarray:
    """Sets of ``width`` tokens, enough for a pair at the threshold, if its signatures are near enough, to agree on one with probability RECALL."""
    equal = np.arange(TOKENS + 1)
    chance = np.array([comb(TOKENS, int(k)) * threshold**k * (1 - threshold) ** (TOKENS - k) for k in equal])
    chance[equal < (threshold - SLACK) * TOKENS] = 0
    apart = np.array([1 - comb(int(k), width) / comb(TOKENS, width) for k in equal])
    count = 1
    while chance @ apart**count > 1 - RECALL:
        count += 1
    # Sets cut from one shuffled row of all tokens have none in common.
    lots, each = np.random.default_rng(width), TOKENS // width
    return np.concatenate([lots.permutation(TOKENS)[: each * width].reshape(each, width) for _ in range(0, count, each)])[:count]


def _nodes(documents: DataFrame, picks: np.ndarray) -> DataFrame:
    """(node, id, family) for documents (id, family, tokens), all rows of a node in one partition."""
    nodes = [F.xxhash64(F.lit(k), *(F.get("tokens", F.lit(int(t))) for t in pick)) for k, pick in enumerate(picks)]
    return documents.select("id", "family", F.explode(F.array(*nodes)).alias("node")).repartition("node")


def _crowds(documents: DataFrame, threshold: float) -> DataFrame:
    """(node, id): documents of crowds in blocks, each block with its crowd's least id; a document takes part in its largest crowd."""
    node = Window.partitionBy("node")
    members = _nodes(documents, _picks(threshold, _width(threshold))[:CROWD_NODES]).select(
        "node", "id", F.count("*").over(node).alias("size"), F.min("id").over(node).alias("least")).where(F.col("size") > LEAF_SIZE)
    own = members.groupBy("id").agg(F.max(F.struct("size", "node", "least")).alias("own")).select("id", "own.*")
    blocks = F.ceil(F.col("size") / LEAF_SIZE)
    block = F.xxhash64("node", F.pmod(F.xxhash64("id"), blocks))
    return own.select(block.alias("node"), F.explode(F.array("id", "least")).alias("id")).distinct()


def _leaves(documents: DataFrame, threshold: float) -> DataFrame:
    """(node, id) of all leaves with two families or more, for documents (id, family, tokens)."""
    half, node = LEAF_SIZE // 2, Window.partitionBy("node")
    others = F.col("size") - F.col("head.n")
    crowded = (F.col("size") > LEAF_SIZE) & (others > half)

    def sized(entering: DataFrame, width: int) -> DataFrame:
        nodes = _nodes(entering, _picks(threshold, width)).withColumn("n", F.count("*").over(Window.partitionBy("node", "family")))
        return materialise(nodes.select(
            "node", "id", "family", F.count("*").over(node).alias("size"), F.max(F.struct("n", "family")).over(node).alias("head"),
            F.bit_xor(F.xxhash64("id")).over(node).alias("members")).where(others > 0), "near-dedup-nodes")

    nodes = sized(documents, _width(threshold))
    rest = nodes.where(crowded)
    if not rest.isEmpty():
        entering = documents.join(rest.select("id").distinct(), "id", "left_semi")
        nodes = nodes.where(~crowded).union(sized(entering, 2 * _width(threshold)))
    blocks = F.ceil(F.col("size") / half)
    every, own = F.sequence(F.lit(0).cast("long"), blocks - 1), F.pmod(F.xxhash64("id"), blocks)
    # Leaves are named after a node's members, because the same documents often share several nodes.
    leaves = (
        F.when(F.col("size") <= LEAF_SIZE, F.array("members"))
        .when(crowded, F.transform(every, lambda other: F.xxhash64("members", F.least(own, other), F.greatest(own, other))))
        .when(F.col("family") == F.col("head.family"), F.array(F.xxhash64("members", own)))
        .otherwise(F.transform(every, lambda block: F.xxhash64("members", block))))
    return nodes.select(F.explode(leaves).alias("node"), "id").distinct()


def _likely(leaves: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """Members of leaves that signatures put near the threshold, as groups without repeats.

    Only documents (id, family, tokens) of different families are candidates for each other.
    The lowest byte of each token is enough here: chance matches can only add a candidate.  The
    highest would not do, since minima all begin with zeros.
    """

    def shorten(batches):
        for batch in batches:
            tokens = batch.column("tokens").flatten().to_numpy().view(np.uint32)
            marks = pa.FixedSizeBinaryArray.from_buffers(pa.binary(TOKENS), batch.num_rows, [None, pa.py_buffer(tokens.astype(np.uint8))])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("family"), marks.cast(pa.binary())], ["id", "family", "marks"])

    def compare(batches):
        for table in whole_groups(batches, "node"):
            nodes, ids, families = (table.column(c).to_numpy() for c in ("node", "id", "family"))
            tokens = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, TOKENS)
            cuts = group_cuts(nodes)
            groups, members = [], []
            for a, b in zip(cuts[:-1], cuts[1:]):
                near = np.zeros((b - a, b - a), np.int16)
                for k in range(TOKENS):
                    near += tokens[a:b, k, None] == tokens[None, a:b, k]
                apart = families[a:b, None] != families[None, a:b]
                for one in _joined(apart & (near >= (threshold - SLACK) * TOKENS)):
                    found = np.sort(ids[a:b][one])
                    members.append(found)
                    groups.append(np.full(len(found), np.bitwise_xor.reduce(mix(found.view(np.uint64))).view(np.int64)))
            if members:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(groups)), pa.array(np.concatenate(members))], ["leaf", "id"])

    return (
        leaves.join(documents.select("id", "family", "tokens").mapInArrow(shorten, "id long, family long, marks binary"), "id").repartition("node").sortWithinPartitions("node")
        .mapInArrow(compare, "leaf long, id long").distinct()
    )


def _joined(linked: np.ndarray) -> list[np.ndarray]:
    """The components of two nodes or more of a small graph given as a symmetric matrix."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label[None, :], len(linked)).min(1).clip(max=label)
        new = new[new]
        if (new == label).all():
            break
        label = new
    order = np.argsort(label, kind="stable")
    return [x for x in np.split(order, np.flatnonzero(np.diff(label[order])) + 1) if len(x) > 1]


def _links(likely: DataFrame, docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Links (a, b) confirmed on full shingle sets; within a leaf, as many as connect it."""

    def attach(batches):
        shingles = _Shingles(width)
        for batch in batches:
            for first, data, offsets in slices(batch.column("text"), _RUN_BYTES):
                hashes, cuts = shingles(data, offsets)
                sets = pa.LargeListArray.from_arrays(cuts.astype(np.int64), hashes.view(np.int64))
                n = len(offsets) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("leaf").slice(first, n), batch.column("id").slice(first, n), sets.cast(pa.list_(pa.int64()))], ["leaf", "id", "shingles"])

    def confirm(batches):
        for table in whole_groups(batches, "leaf"):
            leaves, ids = table.column("leaf").to_numpy(), table.column("id").to_numpy()
            sets = table.column("shingles").combine_chunks()
            at, shingles = sets.offsets.to_numpy(), sets.values.to_numpy()
            cuts, a_s, b_s = group_cuts(leaves), [], []
            for a, b in zip(cuts[:-1], cuts[1:]):
                size = np.diff(at[a : b + 1]).astype(np.int64)
                shared = _intersections(shingles[at[a] : at[b]], np.repeat(np.arange(b - a), size), b - a)
                union = size[:, None] + size[None, :] - shared
                for one in _joined(threshold.denominator * shared >= threshold.numerator * union):
                    a_s.append(ids[a:b][one])
                    b_s.append(np.full(len(one), ids[a:b][one].min()))
            if a_s:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a_s)), pa.array(np.concatenate(b_s))], ["a", "b"])

    # Candidates grow with the corpus, and their compressed files look small enough to broadcast long before they are.
    texts = docs.select(F.col("doc_id").alias("id"), "text").hint("merge")
    return (
        likely.join(texts, "id").mapInArrow(attach, "leaf long, id long, shingles array<long>")
        .repartition("leaf").sortWithinPartitions("leaf").mapInArrow(confirm, "a long, b long")
    )


def _intersections(shingles: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many shingles each two of ``n`` sets share, by products of membership matrices."""
    order = np.argsort(shingles, kind="stable")
    new = np.r_[True, np.diff(shingles[order]) != 0]
    column = np.cumsum(new) - 1
    owner = owner[order]
    shared = np.zeros((n, n), np.int64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((n, 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Words are runs of non-space characters with A-Z in lower case.  A text with fewer words
    than a shingle is one shingle; null, empty and blank texts have none and link to nothing.
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the document
    that bears it.  Rows that share an id are judged alike; a row without id stays on its own.
    """
    profiles = materialise(_profiles(docs, shingle_words), "near-dedup-profiles")
    representatives = materialise(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("tokens").alias("tokens")), "near-dedup-representatives")

    def links(nodes: DataFrame, documents: DataFrame) -> DataFrame:
        likely = materialise(_likely(nodes, documents, threshold), "near-dedup-likely")
        return materialise(_links(likely, docs, shingle_words, Fraction(str(threshold))), "near-dedup-links")

    documents = representatives.select("id", F.col("id").alias("family"), "tokens")
    crowds = materialise(_crowds(documents, threshold), "near-dedup-crowds")
    if crowds.isEmpty():
        components = connected_components(links(_leaves(documents, threshold), documents))
    else:
        families = connected_components(links(crowds, documents))
        documents = materialise(
            representatives.select("id", "tokens").join(families, "id", "left").select("id", F.coalesce("component", "id").alias("family"), "tokens"),
            "near-dedup-families")
        components = connected_components(links(_leaves(documents, threshold), documents).union(families.toDF("a", "b")))
    component = F.coalesce("component", "id", "doc_id")
    return (
        profiles.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(representatives.select("set_a", "set_b", "id"), ["set_a", "set_b"], "left")
        .join(components, "id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"), 0.85, 3)
