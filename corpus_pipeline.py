"""A corpus cleaning pipeline: each stage takes documents and returns those it keeps.

``STAGES`` names the stages in order.  Every function takes (spark, docs, data_dir), where
``docs`` has the columns of the documents table, and returns a DataFrame that the caller may
write and read back before the next stage.  The last stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.llm.arrays import materialise
from keyledger.llm.bpe import decode, encode, read_ranks
from keyledger.llm.decontamination import benchmark_leaks
from keyledger.llm.near_dedup import near_duplicates
from keyledger.llm.substring_dedup import LENGTH as PASSAGE_WORDS
from keyledger.llm.suffix_dedup import remove_repeats
from keyledger.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from keyledger.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = train_toxicity(docs, read_table(spark, data_dir, "labels", "doc_id", "toxic"))
    return score_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents; of passages that occur more than once in the corpus, only the first copy stays.

    A passage has 400 bytes, or 50 words: those are often shorter.
    """
    return remove_repeats(docs, passage_words=PASSAGE_WORDS)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    leaks = benchmark_leaks(docs, read_table(spark, data_dir, "benchmark", "item_id", "text"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids, and whether they decode to its exact text."""
    ranks = read_ranks()
    tokens = decode(encode(docs, ranks), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return tokens.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), same.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("suffix_dedup", cut_repeats),
    ("decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
