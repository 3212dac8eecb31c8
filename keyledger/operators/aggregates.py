"""Keyed aggregates that stay correct and balanced when one key holds a third of the rows.

Every aggregate here is decomposable, so Spark computes a partial result per task
before the shuffle (map-side combine); a hot key then costs one row per task in the
exchange.  Lists of values, which cannot be combined that way, are first reduced to
(value, multiplicity) pairs and only expanded in the final projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1


def sum_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: ``total``, the exact 64-bit sum of ``value``, and ``n``, its row count."""
    return df.groupBy(key).agg(
        F.sum(F.col(value).cast("long")).alias("total"),
        F.count(F.lit(1)).alias("n"),
    )


def narrow_int32(value: Column) -> Column:
    """``value`` as a 32-bit integer when it fits, else null; never wraps."""
    return F.when(value.between(_INT32_MIN, _INT32_MAX), value.cast("int"))


def expand_counted(pairs: Column, value_field: str = "v", count_field: str = "n") -> Column:
    """Turn a sorted array of (value, count) structs back into the list of values."""
    return F.flatten(
        F.transform(pairs, lambda p: F.array_repeat(p[value_field], p[count_field].cast("int")))
    )


def collect_sorted(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, every ``value`` of its rows (repeats kept), sorted ascending, nulls first.

    Rows are first counted per (key, value) with a map-side combine, so the shuffle
    carries one row per distinct value instead of one per input row; the full list is
    only built in the final projection of each key.
    """
    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n"))))
    return counted.groupBy(key).agg(pairs.alias("_pairs")).select(
        key, expand_counted(F.col("_pairs")).alias(alias)
    )


def two_level_aggregate(
    df: DataFrame, key: str, value: str, bucket: str, seed: int = 1, alias: str = "total"
) -> DataFrame:
    """Per key, the sum over buckets of the greater of ``seed`` and the bucket's maximum.

    The bucket is a column of the data (the slice a row was loaded into), so the result
    depends on the data alone and never on how Spark partitions it.
    """
    partials = df.groupBy(key, bucket).agg(
        F.greatest(F.lit(seed), F.max(value)).cast("long").alias("_partial")
    )
    return partials.groupBy(key).agg(F.sum("_partial").alias(alias))


def collect_sorted_chunks(df: DataFrame, key: str, value: str, alias: str, max_list: int) -> DataFrame:
    """Like ``collect_sorted``, but each key's sorted list is cut into parts of at most
    ``max_list`` values: one row per (key, ``part``), parts numbered from 0 in order.

    Concatenating a key's parts in part order gives exactly ``collect_sorted``'s list, so
    no output row grows with the hottest key.  Values are counted per (key, value) first;
    each count is then placed by its running offset within the key, and a count that
    straddles a part boundary is split between the parts it covers.
    """
    from pyspark.sql import Window

    counted = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))
    # Running offset of each distinct value within its key; the window holds one row per
    # distinct value of a key, not one per input row.
    w = Window.partitionBy(key).orderBy(F.col(value).asc_nulls_first())
    placed = counted.withColumn("_end", F.sum("n").over(w)).withColumn("_start", F.col("_end") - F.col("n"))
    m = F.lit(max_list).cast("long")
    spans = placed.withColumn(
        "part", F.explode(F.sequence(F.floor(F.col("_start") / m), F.floor((F.col("_end") - 1) / m)))
    )
    in_part = F.least(F.col("_end"), (F.col("part") + 1) * m) - F.greatest(F.col("_start"), F.col("part") * m)
    pieces = spans.select(key, F.col("part").cast("int").alias("part"), F.col(value).alias("v"), in_part.alias("n"))
    grouped = pieces.groupBy(key, "part").agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("_pairs"))
    return grouped.select(key, "part", expand_counted(F.col("_pairs")).alias(alias))
