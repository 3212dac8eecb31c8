"""Global sorts, global top-k and per-key top-N.

* ``top_k`` keeps the k first rows of a total order.  Spark plans it as
  TakeOrderedAndProject: every task keeps its own k best rows, so only k rows per task
  cross the network, whatever the input size.
* ``top_n_per_group`` numbers rows within each key and keeps places 1..n.  Spark inserts
  a WindowGroupLimit before the shuffle, so even a key holding a third of all rows sends
  at most n rows per task.
* ``sort_spread`` is a global sort whose range partitions can split a hot key: a
  per-row tie-breaker (a hash of the row) goes last in the sort key, so rows sharing a
  key are spread over several sort tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TIE = "_keyledger_tie"


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with their place 1..k in ``rank_col``."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Places 1..n of every group of ``keys`` in ``order``; ties take separate places."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def sort_spread(df: DataFrame, order: Sequence[Column], place: Sequence[str] | None = None) -> DataFrame:
    """``df`` sorted globally by ``order``; rows equal on ``order`` come in any order.

    The tie-breaker is a hash of the whole row, so it is the same on every attempt of a
    task, wherever the rows come from: a task recomputed after a lost executor sends
    every row to the same range as before.  Exact duplicates of one row share a tie value
    and stay together, unless ``place`` names columns that tell them apart in a way that
    lasts, such as the file and row they were read from.
    """
    return (
        df.withColumn(_TIE, F.xxhash64(*[F.col(c) for c in place or df.columns]))
        .orderBy(*order, F.col(_TIE))
        .drop(_TIE)
    )
