"""Joins and cogroups on a key column.

Spark chooses the physical join: it broadcasts a side only when that side's measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (checked again at run time by
adaptive execution) and otherwise shuffles both sides; with adaptive execution a
skewed key's partition is split.  None of these joins forces a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.operators.aggregates import expand_counted


def join_on(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Inner equi-join on ``key``; repeated keys multiply.

    With ``null_safe`` a null key matches a null key (as a keyed join of pairs does);
    otherwise nulls never match, as in SQL.  The key appears once in the output.
    """
    if not null_safe:
        return left.join(right, key, "inner")
    r = right.withColumnRenamed(key, "_right_key")
    joined = left.join(r, left[key].eqNullSafe(r["_right_key"]), "inner")
    return joined.drop("_right_key")


def salted_join(left: DataFrame, right: DataFrame, key: str, salts: int) -> DataFrame:
    """Inner equi-join on ``key`` that spreads every key of ``left`` over ``salts`` tasks.

    Each left row takes one of ``salts`` salt values from a hash of the whole row (the
    same on every task attempt, so a recomputed task routes rows as before); the right
    side is repeated once per salt value, and the join runs on (key, salt).  A key holding a third of the left rows is then split over ``salts`` tasks
    even where adaptive skew handling is off.  The right side grows ``salts`` times, so
    use it when the right side is the smaller one.  The result equals ``join_on``.
    """
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts)))
    salted_right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted_left.join(salted_right, [key, "_salt"], "inner").drop("_salt")


def semi_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose non-null ``key`` occurs in ``right``; each kept once."""
    return left.join(right.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` with a non-null ``key`` that no non-null ``key`` of ``right`` equals."""
    candidates = left.where(F.col(key).isNotNull())
    return candidates.join(right.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def filter_in_list(df: DataFrame, column: str, values: list | DataFrame) -> DataFrame:
    """Rows whose ``column`` equals some element of ``values``.

    A Python list becomes a literal IN list (fine for lists known at run time and of
    modest size; an empty list keeps nothing).  A DataFrame of values is used as the
    right side of a semi-join instead, so a long list never passes through the driver.
    """
    if isinstance(values, DataFrame):
        right = values.select(F.col(values.columns[0]).alias(column)).where(F.col(column).isNotNull())
        return df.join(right, column, "left_semi")
    return df.where(F.col(column).isin(list(dict.fromkeys(values))))


def cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_alias: str,
    right_alias: str,
) -> DataFrame:
    """One row per key found on either side, with both sides' values as sorted lists.

    A side without the key gives an empty list, never null; null values stay as null
    elements (sorted first); all null keys form one group.  Both sides are unioned and
    counted per (key, side, value) before the single shuffle, so a popular key costs
    one row per distinct value rather than one per input row.
    """
    left_type = left.schema[left_value].dataType
    right_type = right.schema[right_value].dataType
    tagged = left.select(
        key, F.lit(0).alias("_side"), F.col(left_value).alias("_lv"), F.lit(None).cast(right_type).alias("_rv")
    ).unionByName(
        right.select(
            key, F.lit(1).alias("_side"), F.lit(None).cast(left_type).alias("_lv"), F.col(right_value).alias("_rv")
        )
    )
    counted = tagged.groupBy(key, "_side", "_lv", "_rv").agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.groupBy(key).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("_side") == 0, F.struct(F.col("_lv").alias("v"), F.col("n"))))
        ).alias("_l"),
        F.sort_array(
            F.collect_list(F.when(F.col("_side") == 1, F.struct(F.col("_rv").alias("v"), F.col("n"))))
        ).alias("_r"),
    )
    return grouped.select(
        key,
        expand_counted(F.col("_l")).alias(left_alias),
        expand_counted(F.col("_r")).alias(right_alias),
    )


def cogroup_chunks(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_value: str,
    right_value: str,
    left_alias: str,
    right_alias: str,
    max_list: int,
) -> DataFrame:
    """``cogroup`` with each side's list cut into numbered parts of at most ``max_list``.

    One row per (key, ``part``); concatenating a key's parts in order gives each side's
    ``cogroup`` list, and a side with fewer parts has empty lists in the rest.  No row
    grows with the hottest key.
    """
    from keyledger.operators.aggregates import collect_sorted_chunks

    lefts = collect_sorted_chunks(left, key, left_value, left_alias, max_list)
    rights = collect_sorted_chunks(right, key, right_value, right_alias, max_list).select(
        F.col(key).alias("_rk"), F.col("part").alias("_rp"), right_alias
    )
    on = lefts[key].eqNullSafe(rights["_rk"]) & (lefts["part"] == rights["_rp"])
    joined = lefts.join(rights, on, "full")
    left_type = left.schema[left_value].dataType.simpleString()
    right_type = right.schema[right_value].dataType.simpleString()
    return joined.select(
        F.coalesce(F.col(key), F.col("_rk")).alias(key),
        F.coalesce(F.col("part"), F.col("_rp")).alias("part"),
        F.coalesce(F.col(left_alias), F.array().cast(f"array<{left_type}>")).alias(left_alias),
        F.coalesce(F.col(right_alias), F.array().cast(f"array<{right_type}>")).alias(right_alias),
    )
