"""Jobs over named score lines (``name score``, space-separated): leaderboards and stats.

A line is valid when field 1, exactly as written, is an integer within 32 bits; other
lines are quarantined.  Names are exact strings.  One name may hold a tenth (or a third)
of all lines: the top-N is cut per task before the shuffle and statistics combine
map-side, so that name never has to fit in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.ranking import top_n_per_group
from keyledger.operators.udfs import apply_grouped
from keyledger.plans.sql_fragments import NAMED_SCORES
from keyledger.sources.tables import read_lines
from keyledger.sources.text_records import accept, parse_score_lines

TOP_N = 5


def named_scores(spark: SparkSession, data_dir: str, job: str, work_path: str | None = None) -> DataFrame:
    """Valid (name, score) rows of the score lines; invalid lines are quarantined."""
    parsed = parse_score_lines(read_lines(spark, data_dir, "group_score_lines"))
    return accept(spark, parsed, job, work_path)


def leaderboard(scores: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per name, its ``n`` largest scores, largest first, names in ascending order."""
    ranked = top_n_per_group(scores, ["name"], [F.col("score").desc()], n)
    grouped = ranked.groupBy("name").agg(F.sort_array(F.collect_list("score"), asc=False).alias("top"))
    return grouped.orderBy("name")


def group_leaderboard(spark: SparkSession, data_dir: str, n: int = TOP_N, work_path: str | None = None) -> DataFrame:
    """The ``n`` highest scores of every name, names ascending."""
    return leaderboard(named_scores(spark, data_dir, "group_leaderboard", work_path), n)


GROUP_LEADERBOARD_SQL = f"""WITH {NAMED_SCORES}
SELECT name, list(score ORDER BY score DESC) AS top FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rk FROM named_scores)
WHERE rk <= 5 GROUP BY name"""


def largest_five(values: np.ndarray) -> list[int]:
    """The example user function: the five largest values, largest first."""
    return [int(x) for x in np.sort(np.asarray(values, dtype="int64"))[::-1][:TOP_N]]


def udf_group_top_n(
    spark: SparkSession, data_dir: str, fn=largest_five, work_path: str | None = None, combinable: bool | None = None
) -> DataFrame:
    """Per name, the user function applied to all its scores.

    The example function is combinable and reduces each task's scores first; say so of others.
    """
    combinable = fn is largest_five if combinable is None else combinable
    scores = named_scores(spark, data_dir, "udf_group_top_n", work_path)
    return apply_grouped(scores, "name", "score", fn, "int", "top", combinable=combinable)


UDF_GROUP_TOP_N_SQL = GROUP_LEADERBOARD_SQL


def score_stats_per_name(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Per name: row count, minimum, maximum, exact 64-bit total and mean score."""
    scores = named_scores(spark, data_dir, "score_stats_per_name", work_path)
    stats = scores.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.sum(F.col("score").cast("long")).alias("total"),
    )
    return stats.withColumn("mean", F.col("total").cast("double") / F.col("n"))


SCORE_STATS_PER_NAME_SQL = f"""WITH {NAMED_SCORES}
SELECT name, count(*) AS n, min(score) AS min_score, max(score) AS max_score,
       CAST(sum(score) AS BIGINT) AS total, CAST(sum(score) AS DOUBLE) / count(*) AS mean
FROM named_scores GROUP BY name"""
