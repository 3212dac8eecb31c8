"""Estimates in bounded memory: distinct counts, heavy hitters and quantiles.

* Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): a fixed-size
  sketch per group and task, merged after the shuffle.
* Heavy hitters use Spark's mergeable frequent-items sketches (``approx_top_k``): every
  task keeps a bounded number of counters, and only these are shuffled.
* Quantiles use Spark's mergeable Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, k: int, capacity: int = 10_000) -> DataFrame:
    """The ``k`` values of ``column`` with the largest estimated counts (``n_est``).

    With N rows, an estimate is off by at most 3.5 N / ``capacity``, the number of values
    counted at a time, and exact as long as no more than that occur.  Nulls do not count.
    """
    rows = df.where(F.col(column).isNotNull())
    top = rows.agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(capacity)).alias("top"))
    return top.select(F.inline("top")).toDF(column, "n_est")


def approx_distinct(df: DataFrame, column: str, rsd: float = 0.004) -> DataFrame:
    """One row: ``distinct_est``, the estimated number of distinct values of ``column``."""
    return df.agg(F.approx_count_distinct(column, rsd).cast("double").alias("distinct_est"))


def approx_quantiles(df: DataFrame, key: str, value: str, quantiles: dict[str, float], accuracy: int = 10000) -> DataFrame:
    """Per key: ``n`` and, for each named quantile, a value of the key whose rank is close to it.

    A returned value's rank is within n/accuracy of the exact rank.
    """
    probs = list(quantiles.values())
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    return agg.select(key, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])
