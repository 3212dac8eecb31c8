"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over neighbouring words: the words it keeps are hashed together, the
others may be anything, so a passage is still found after some of its words were changed.
Seeds of benchmark items and documents are joined by hash.  Each hit lines an item up with a
part of a document, and the two are compared word by word there.  An item has leaked where
enough of ``overlap`` words in a row agree.

Everything is built from DataFrame functions.  Document seeds stream past the benchmark's
seeds without a shuffle as long as those are few; see ``BROADCAST_SEEDS``.  Beyond that, seeds
are joined by shuffle with nothing but their places, and texts are fetched for the hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.arrays import materialise
from keyledger.sources.tables import read_table

#: The words each seed keeps, counted from its first; each has six of up to ten words.
SEEDS = ((0, 1, 2, 3, 4, 5), (0, 1, 3, 4, 6, 8), (0, 2, 3, 6, 8, 9))
#: Wide masks have few places in items of 8 to 12 words; with these, any fifth of the words may differ there too.
SHORT_SEEDS = ((0, 1, 3, 5, 6, 7), (0, 2, 3, 4, 6, 7), (0, 1, 2, 5, 6, 7))
#: (seed, fewest words, most words) of the items it is for; under six words the whole item is the seed.
_USES = (
    *((seed, 6, None) for seed in SEEDS), *((seed, 8, 12) for seed in SHORT_SEEDS), *((tuple(range(n)), n, n) for n in range(1, 6)))
#: The benchmark's seeds go to every task up to this many rows, about 40 bytes each; more are joined by shuffle.
BROADCAST_SEEDS = 500_000


def _word_hashes(text: str):
    """Hashes of a text's runs of letters and digits, in lower case; null has none."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, uses: list[tuple], items: bool = False) -> DataFrame:
    """One row per seed of ``texts`` (words, ...): its hash, and the place of its first word.

    Near a text's end, where a wide mask does not fit, only the narrower ones apply.  Benchmark
    ``items`` have only the seeds meant for their length.
    """
    size = F.size("words")
    placed = texts.select("*", F.explode(F.sequence(F.lit(0), F.greatest(size - min(len(seed) for seed, _, _ in uses), F.lit(0)))).alias("place"))
    hashes = []
    for seed, fewest, most in uses:
        fits = F.col("place") + seed[-1] < size
        if items:
            fits &= size.between(fewest, most) if most else size >= fewest
        hashes.append(F.when(fits, F.xxhash64(F.lit(str(seed)), *(F.get("words", F.col("place") + i) for i in seed))))
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed")).where("seed is not null")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, overlap: int = 13, agreement: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_agreeing): benchmark items found in documents.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  An item counts as found when
    ``agreement`` of ``overlap`` words in a row are the same; an item with fewer words has to
    agree over its whole length, and one with fewer than eight has to occur word for word.  For
    each pair the place with most agreeing words is returned, the earliest of equals.  Texts
    without words match nothing; rows of ``docs`` that share an id count as one document.
    """
    items = materialise(
        benchmark.select("item_id", _word_hashes("text").alias("words")).where(F.size("words") > 0).distinct(), "decontamination-items")
    lengths = [n for n, in items.select(F.least(F.size("words"), F.lit(13))).distinct().collect()]
    uses = [use for use in _USES if any(use[1] <= n <= (use[2] or n) for n in lengths)] or [_USES[0]]
    wanted = materialise(
        _seeds(items, uses, items=True).select("seed", "item_id", F.col("place").alias("item_place"), F.size("words").alias("item_words"),
                             F.xxhash64("words").alias("version")).distinct(), "decontamination-seeds")
    texts = docs.select("doc_id", _word_hashes("text").alias("words"))
    shift = F.col("place") - F.col("item_place")
    if wanted.count() <= BROADCAST_SEEDS:
        hits = _seeds(texts, uses).join(F.broadcast(wanted), "seed").withColumn("shift", shift)
    else:
        contents = F.xxhash64("words").alias("contents")
        places = _seeds(texts.select("words", contents), uses).select("contents", "place", "seed").distinct()
        hits = places.join(wanted, "seed").select("contents", "item_id", "version", "item_words", shift.alias("shift")).distinct()
        hits = docs.select("doc_id", "text", F.xxhash64(_word_hashes("text")).alias("contents")).join(hits, "contents").withColumn("words", _word_hashes("text"))
    begin, end = F.greatest("shift", F.lit(0)), F.least(F.col("shift") + F.col("item_words"), F.size("words"))
    aligned = hits.select(
        "doc_id", "item_id", "version", begin.alias("first_word"), (begin - F.col("shift")).alias("skipped"),
        F.slice("words", begin + 1, F.greatest(end - begin, F.lit(0))).alias("found")).distinct()
    items = items.select("item_id", "words", F.xxhash64("words").alias("version"))
    same = F.zip_with("found", F.slice("words", F.col("skipped") + 1, F.size("found")), lambda a, b: (a == b).cast("int"))
    width = F.least(F.lit(overlap), F.size("words"))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("same") - width + 1),
        lambda i: F.aggregate(F.slice("same", i, width), F.lit(0), lambda a, b: a + b)))
    enough = F.when(F.size("words") < 8, width).otherwise(F.ceil(width * agreement))
    return (
        aligned.join(items, ["item_id", "version"]).withColumn("same", same)
        .where(F.size("same") >= width).where(best >= enough)
        .select("doc_id", "item_id", "first_word", F.size("same").alias("n_words"),
                F.aggregate("same", F.lit(0), lambda a, b: a + b).alias("n_agreeing"))
        .groupBy("doc_id", "item_id")
        .agg(F.max_by(F.struct("first_word", "n_words", "n_agreeing"), F.struct("n_agreeing", -F.col("first_word"))).alias("best"))
        .select("doc_id", "item_id", "best.*")
    )


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus, with its place."""
    return benchmark_leaks(
        read_table(spark, data_dir, "documents", "doc_id", "text"), read_table(spark, data_dir, "benchmark", "item_id", "text"))
