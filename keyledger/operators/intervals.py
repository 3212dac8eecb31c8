"""Intervals of dates: joining neighbours into longer ones, and finding those that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(rows: DataFrame, key: list[str], first: str, last: str, gap: int, sums: tuple[str, ...] = ()) -> DataFrame:
    """Join the intervals of a key that start at most ``gap`` days after an earlier one ends.

    An interval covers the dates ``first`` to ``last``.  The result holds the longest runs, with
    the ``sums`` columns added up.  Callers reduce a key to a row per date first, so that a key's
    rows are bounded by the calendar.
    """
    ordered = Window.partitionBy(*key).orderBy(first, last)
    reach = F.max(last).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col(first) <= F.date_add(reach, gap), 0).otherwise(1)
    runs = rows.withColumn("_starts", starts).withColumn(
        "_run", F.sum("_starts").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy(*key, "_run").agg(
        F.min(first).alias(first), F.max(last).alias(last), *[F.sum(c).alias(c) for c in sums]).drop("_run")


def overlapping_pairs(rows: DataFrame, key: list[str], item: str, first: str, last: str, bin_days: int = 28) -> DataFrame:
    """Pairs of intervals of one key and different items that cover a common date.

    Each pair comes once, as ``<item>_a`` < ``<item>_b`` with ``shared_days``, the number of common
    dates.  Time is cut into bins of ``bin_days``; intervals meet only within a bin, and the bin
    with the pair's first common date reports it.
    """
    def place(date):
        return F.floor(F.unix_date(date) / bin_days)

    binned = rows.select(*key, item, first, last, F.explode(F.sequence(place(F.col(first)), place(F.col(last)))).alias("_bin"))
    a, b = (
        binned.select(*key, "_bin", *[F.col(c).alias(f"{c}_{side}") for c in (item, first, last)]) for side in "ab")
    start, end = F.greatest(f"{first}_a", f"{first}_b"), F.least(f"{last}_a", f"{last}_b")
    pairs = a.join(b, [*key, "_bin"]).where(
        (F.col(f"{item}_a") < F.col(f"{item}_b")) & (start <= end) & (place(start) == F.col("_bin")))
    return pairs.select(*key, f"{item}_a", f"{item}_b", (F.datediff(end, start) + 1).alias("shared_days"))
