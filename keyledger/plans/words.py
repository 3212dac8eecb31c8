"""Token jobs over tab-separated text lines: counts, top-k, rendering and estimates.

Lines are split on a literal tab the way the JVM's ``String.split`` does (trailing
empty fields dropped, an empty line gives one empty token, a line of only tabs gives
none).  Tokens are exact strings: case, spaces and Unicode form matter, and the empty
string is a token.  Counting combines map-side, so a token holding a tenth of all
tokens costs one row per task in the shuffle.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from keyledger.functions.text import format_pair, split_fields
from keyledger.operators.approx import approx_distinct, heavy_hitters
from keyledger.operators.ranking import top_k
from keyledger.operators.udfs import apply_flat
from keyledger.plans.sql_fragments import PAIR_TOKENS, WORD_TOKENS, split_sql
from keyledger.session import run_dir
from keyledger.sources.tables import read_lines
from keyledger.sources.text_records import tokens


def count_tokens(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Per distinct token: ``word`` and ``n``, unordered."""
    return tokens(lines, sep).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n"))


def by_frequency(counts: DataFrame) -> DataFrame:
    """Counts ordered by ``n`` descending, then ``word`` ascending by code point."""
    return counts.orderBy(F.col("n").desc(), F.col("word").asc())


def top_tokens(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` greatest (n, word) pairs: ties in ``n`` go to the greater word string."""
    return top_k(counts, [F.col("n").desc(), F.col("word").desc()], k).select("rank", "n", "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tab-separated token of the word lines with its count, most frequent first."""
    return by_frequency(count_tokens(read_lines(spark, data_dir, "word_lines")))


WORD_COUNT_SQL = f"WITH {WORD_TOKENS} SELECT word, count(*) AS n FROM word_tokens GROUP BY word"


def pair_token_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the number-pair lines; tokens are never parsed or trimmed."""
    return by_frequency(count_tokens(read_lines(spark, data_dir, "pair_lines")))


PAIR_TOKEN_COUNT_SQL = f"WITH {PAIR_TOKENS} SELECT word, count(*) AS n FROM pair_tokens GROUP BY word"


def top_words(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent word tokens; ties go to the greater token string."""
    return top_tokens(count_tokens(read_lines(spark, data_dir, "word_lines")), k)


TOP_WORDS_SQL = f"""WITH {WORD_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, n, word
FROM (SELECT word, count(*) AS n FROM word_tokens GROUP BY word) ORDER BY n DESC, word DESC LIMIT 3"""


def pair_top_tokens(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent tokens of the number-pair lines; ties go to the greater string."""
    return top_tokens(count_tokens(read_lines(spark, data_dir, "pair_lines")), k)


PAIR_TOP_TOKENS_SQL = f"""WITH {PAIR_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, n, word
FROM (SELECT word, count(*) AS n FROM pair_tokens GROUP BY word) ORDER BY n DESC, word DESC LIMIT 3"""


def render_word_counts(spark: SparkSession, data_dir: str, separator: str = "==") -> DataFrame:
    """Word counts rendered as lines ``word<separator>count``, most frequent first."""
    counts = by_frequency(count_tokens(read_lines(spark, data_dir, "word_lines")))
    return counts.select(format_pair("word", separator, "n").alias("line"))


RENDER_WORD_COUNTS_SQL = f"""WITH {WORD_TOKENS}
SELECT word || '==' || CAST(count(*) AS VARCHAR) AS line FROM word_tokens GROUP BY word"""


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every word line, with its zero-based place in the line."""
    return tokens(read_lines(spark, data_dir, "word_lines"), "\t", with_position=True)


TOKENIZE_LINES_SQL = f"""SELECT token, CAST(pos - 1 AS INTEGER) AS pos FROM (
  SELECT unnest(f) AS token, unnest(generate_series(1, len(f))) AS pos
  FROM (SELECT {split_sql('line', 9)} AS f FROM word_lines))"""


def split_pair_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each number-pair line with its tab-separated fields, trailing empty fields dropped."""
    lines = read_lines(spark, data_dir, "pair_lines")
    return lines.select("line", split_fields("line", "\t").alias("fields"))


SPLIT_PAIR_FIELDS_SQL = f"SELECT line, {split_sql('line', 9)} AS fields FROM pair_lines"


def jvm_tab_split(line: str) -> list[str]:
    """Python version of the tab split, used as the example user function."""
    if line == "":
        return [""]
    parts = line.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def udf_tokenize(spark: SparkSession, data_dir: str, fn=jvm_tab_split) -> DataFrame:
    """One row per string that the user function ``fn`` emits for each word line."""
    return apply_flat(read_lines(spark, data_dir, "word_lines"), "line", fn, "token")


UDF_TOKENIZE_SQL = f"WITH {WORD_TOKENS} SELECT word AS token FROM word_tokens"


def normalize_token(token: str) -> str:
    """NFC form, stripped of white space at both ends, lower-cased (not case-folded)."""
    return unicodedata.normalize("NFC", token).strip().lower()


@F.pandas_udf(StringType())
def _normalize(tokens_: pd.Series) -> pd.Series:
    return tokens_.map(normalize_token)


def normalized_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts after Unicode NFC normalisation, trimming and lower-casing.

    Exact tokens are counted first inside the JVM; only the distinct tokens (far fewer
    than tokens) pass through the Python normaliser, and their counts are then summed
    per normalised form.  Tokens that normalise to the empty string are dropped.
    """
    exact = count_tokens(read_lines(spark, data_dir, "word_lines"))
    normal = exact.select(_normalize(F.col("word")).alias("word"), "n").where(F.col("word") != "")
    return normal.groupBy("word").agg(F.sum("n").alias("n"))


@F.pandas_udf(ArrayType(StringType()))
def _normal_tokens(lines: pd.Series) -> pd.Series:
    known = lru_cache(100_000)(normalize_token)
    return lines.map(lambda line: [t for t in map(known, line.split("\t")) if t])


def phrases_of(lines: DataFrame, min_count: int = 5, min_lift: int = 2) -> DataFrame:
    """Pairs of neighbouring tokens that occur ``min_lift`` times as often as by chance, or more.

    Pairs are counted once into a stored table, which also gives the counts by first and by second
    token.  By chance, a pair occurs as often as its first token leads a pair times the share of
    pairs that end with its second.
    """
    spark = lines.sparkSession
    words = lines.select(_normal_tokens("line").alias("w")).where(F.size("w") > 1)
    pair = F.explode(F.arrays_zip(F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second")))
    counts = words.select(pair.alias("p")).groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n"))
    path = run_dir(spark, "phrases")
    counts.write.parquet(path)
    stored = spark.read.schema(counts.schema).parquet(path)
    total = stored.agg(F.sum("n")).first()[0] or 0
    firsts, seconds = (stored.groupBy(c).agg(F.sum("n").alias(f"n_{c}")) for c in ("first", "second"))
    whole = "decimal(19,0)"  # products of two such counts are exact
    often = F.col("n").cast(whole) * F.lit(total).cast(whole) >= (F.col("n_first") * min_lift).cast(whole) * F.col("n_second").cast(whole)
    lift = F.col("n").cast("double") * total / (F.col("n_first").cast("double") * F.col("n_second"))
    return stored.where(F.col("n") >= min_count).join(firsts, "first").join(seconds, "second").where(often).select(
        "first", "second", "n", lift.alias("lift"))


def fixed_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed phrases: word pairs that stand next to each other at least twice as often as by chance."""
    return phrases_of(read_lines(spark, data_dir, "word_lines"))


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rsd: float = 0.004) -> DataFrame:
    """Estimated number of distinct word tokens (HyperLogLog++)."""
    return approx_distinct(tokens(read_lines(spark, data_dir, "word_lines")), "token", rsd)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 10, capacity: int = 10_000) -> DataFrame:
    """The ``k`` most frequent word tokens estimated in bounded memory."""
    hitters = heavy_hitters(tokens(read_lines(spark, data_dir, "word_lines")), "token", k, capacity)
    return hitters.select(F.col("token").alias("word"), "n_est")
