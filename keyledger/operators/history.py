"""Tables that keep their history: rows carry the versions from which and up to which they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = 100_000


def _repeat(rows: DataFrame, times: str) -> DataFrame:
    """Each row ``times`` times, without a list longer than ``_PART``."""
    parts = rows.where(F.col(times) > 0).withColumn("_part", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / _PART))))
    copies = F.sequence(F.lit(1), F.least(F.lit(_PART), F.col(times) - F.col("_part") * _PART))
    return parts.withColumn("_copy", F.explode(copies)).drop("_part", "_copy", times)


def as_of_version(history: DataFrame, version: int) -> DataFrame:
    """The rows that the table held in ``version``."""
    return history.where((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version))).drop(
        "valid_from", "valid_to")


def merge_version(history: DataFrame, changes: DataFrame, key: str, version: int) -> DataFrame:
    """The history after ``version`` replaced the rows of every ``key`` in ``changes``.

    These keys then have exactly the rows of ``changes``, repeats counted, and others keep theirs.
    Rows that stay are stored once, from the version that first had them; of equal rows the oldest
    stay.  ``valid_to`` is the first version without the row.  Nulls equal each other.  Equal rows
    are counted before anything is compared, so a row repeated very often costs no more than others.
    """
    columns = changes.columns
    held = history.where("valid_to is null").groupBy(*columns, "valid_from").agg(F.count(F.lit(1)).alias("_held")).withColumn("_wanted", F.lit(None).cast("long"))
    given = changes.groupBy(*columns).agg(F.count(F.lit(1)).alias("_wanted")).select(
        *columns, F.lit(version).alias("valid_from"), F.lit(0).cast("long").alias("_held"), "_wanted")
    same = Window.partitionBy(*columns)
    older = F.coalesce(F.sum("_held").over(same.orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = held.unionByName(given).select(
        "*", F.max(F.col("_wanted").isNotNull()).over(Window.partitionBy(key)).alias("_replaced"),
        F.coalesce(F.max("_wanted").over(same), F.lit(0)).alias("_target"), older.alias("_older"))
    left = F.greatest(F.col("_target") - F.col("_older"), F.lit(0))
    stay = F.when(F.col("_wanted").isNotNull(), left).when(F.col("_replaced"), F.least("_held", left)).otherwise(F.col("_held"))
    end = F.lit(None).cast("int")
    counted = rows.withColumn("_stay", stay).select(*columns, "valid_from", F.explode(F.array(
        F.struct(end.alias("valid_to"), F.col("_stay").alias("_times")),
        F.struct(F.lit(version).alias("valid_to"), F.when(F.col("_wanted").isNull(), F.col("_held") - F.col("_stay")).otherwise(0).alias("_times")),
    )).alias("_rows")).select(*columns, "valid_from", "_rows.*")
    return history.where("valid_to is not null").unionByName(_repeat(counted, "_times"))
