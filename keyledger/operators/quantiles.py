"""Exact quantiles per key in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 16


def exact_quantiles(rows: DataFrame, key: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per key, a column for each of ``quantiles``: the value at place ceil(share * n), counted from 1.

    ``value`` is a column of 32-bit integers; nulls do not count, and a key without values has no
    row.  The values are never sorted or listed.  A first pass counts them by their upper 16 bits,
    which tells in which of these classes each place lies; a second counts the lower 16 bits within
    these classes.  So a key comes to at most 65,536 counts a class, however many rows it has.
    """
    spots = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(q)).alias("share")) for n, q in quantiles.items()]))
    values = rows.where(F.col(value).isNotNull()).select(
        *key, F.shiftright(value, _LOW_BITS).alias("_high"), F.col(value).bitwiseAND((1 << _LOW_BITS) - 1).alias("_low"))

    def counted(counts: DataFrame, group: list[str], by: str) -> DataFrame:
        """Add how many values lie before each row and up to it."""
        so_far = F.sum("_n").over(Window.partitionBy(*group).orderBy(by).rowsBetween(Window.unboundedPreceding, 0))
        return counts.withColumn("_upto", so_far).withColumn("_before", F.col("_upto") - F.col("_n"))

    classes = counted(values.groupBy(*key, "_high").agg(F.count(F.lit(1)).alias("_n")), key, "_high")
    total = F.sum("_n").over(Window.partitionBy(*key))
    wanted = (
        classes.withColumn("_total", total).select("*", spots.alias("_spot"))
        .withColumn("_place", F.ceil(F.col("_spot.share") * F.col("_total")))
        .where("_place > _before and _place <= _upto")
        .groupBy(*key, "_high").agg(F.collect_list(F.struct("_spot.name", (F.col("_place") - F.col("_before")).alias("place"))).alias("_spots")))
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"w.{c}")) for c in [*key, "_high"]]
    inside = values.alias("v").join(wanted.select(*key, "_high").alias("w"), same, "left_semi").groupBy(*key, "_high", "_low").agg(
        F.count(F.lit(1)).alias("_n"))
    low = counted(inside, [*key, "_high"], "_low")
    found = (
        low.alias("v").join(wanted.alias("w"), same).select("v.*", F.explode("w._spots").alias("_spot"))
        .where("_spot.place > _before and _spot.place <= _upto"))
    result = F.shiftleft("_high", _LOW_BITS).bitwiseOR(F.col("_low"))
    return found.groupBy(*key).agg(*[F.max(F.when(F.col("_spot.name") == n, result)).alias(n) for n in quantiles])
