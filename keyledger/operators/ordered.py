"""Running totals and as-of joins for keys of any size.

A plain window puts all rows of a key into one task.  Here a key with more rows than one task
should hold is cut into blocks of consecutive rows, which different tasks take.  Each block opens
with one more row that carries forward what the key's earlier blocks come to, as a page of an
account book does.  Other keys stay whole, so they cost one shuffle and no further rows.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a key that one task may hold.
BLOCK_ROWS = 1_000_000
#: At most this many keys are cut; beyond it, blocks grow instead.
MAX_KEYS = 10_000

_BLOCK, _OPENING, _PLACE, _LARGE = "_block", "_opening", "_place", "_large"


def _in_blocks(rows: DataFrame, key: list[str], order: str, block_rows: int) -> DataFrame:
    """``rows`` with their block of consecutive rows: -1 for keys that stay whole.

    The cuts are quantiles of ``order`` over all rows of large keys together, so no block of a
    single key holds more than about ``block_rows`` of them, however its rows lie in time.
    """
    share = max(block_rows, rows.count() // MAX_KEYS)
    sizes = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > share)
    large = sizes.collect()
    if not large:
        return rows.withColumn(_BLOCK, F.lit(-1))
    names = [f"_key_{i}" for i in range(len(key))]
    keys = rows.sparkSession.createDataFrame(large, sizes.schema).toDF(*names, "rows").select(*names, F.lit(True).alias(_LARGE))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(n)) for k, n in zip(key, names)])
    placed = rows.withColumn(_PLACE, F.col(order).cast("double")).join(F.broadcast(keys), same, "left").drop(*names)
    blocks = ceil(sum(r["rows"] for r in large) / share)
    cuts = placed.where(_LARGE).approxQuantile(_PLACE, [i / blocks for i in range(1, blocks)], 0.25 / blocks)
    bucket = Bucketizer(splits=[-inf, *sorted(set(cuts)), inf], inputCol=_PLACE, outputCol=_BLOCK).transform(placed)
    return bucket.withColumn(_BLOCK, F.when(F.col(_LARGE), F.col(_BLOCK).cast("int")).otherwise(-1)).drop(_PLACE, _LARGE)


def running_totals(rows: DataFrame, key: list[str], order: str, totals: dict[str, str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add, per new column of ``totals``, the sum so far of an integer expression over the row's key.

    Rows count in ascending ``order``, an integer column without nulls; rows of equal order all get
    the sum that includes each of them.  Nulls add nothing, and null keys are one key.
    """
    terms = {name: f"_term_{i}" for i, name in enumerate(totals)}
    cut = _in_blocks(rows.select("*", *[F.expr(totals[n]).cast("long").alias(t) for n, t in terms.items()]), key, order, block_rows)
    earlier = Window.partitionBy(*key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    openings = (
        cut.where(F.col(_BLOCK) >= 0).groupBy(*key, _BLOCK).agg(*[F.sum(t).alias(t) for t in terms.values()])
        .select(*key, _BLOCK, *[F.sum(t).over(earlier).alias(t) for t in terms.values()], F.lit(True).alias(_OPENING)))
    entries = cut.withColumn(_OPENING, F.lit(False)).unionByName(openings, allowMissingColumns=True)
    so_far = Window.partitionBy(*key, _BLOCK).orderBy(F.desc(_OPENING), order)
    return (
        entries.select("*", *[F.sum(t).over(so_far).alias(n) for n, t in terms.items()])
        .where(~F.col(_OPENING)).drop(_BLOCK, _OPENING, *terms.values()))


def as_of_join(left: DataFrame, right: DataFrame, key: list[str], order: str, values: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each row of ``left`` with the ``values`` of its key's last row of ``right`` of a lesser ``order``.

    They are null where there is none.  ``order`` is an integer column without nulls on both sides.
    Of several last rows with equal order the one with the greatest values counts.  Null keys are
    one key.  Both sides go through one shuffle together, and no pair is formed but the result's.
    """
    rows = left.select(*key, order, F.struct("*").alias("_row")).unionByName(
        right.select(*key, order, F.struct(*values).alias("_found")), allowMissingColumns=True)
    cut = _in_blocks(rows, key, order, block_rows)
    earlier = Window.partitionBy(*key).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max(F.when(F.col("_found").isNotNull(), F.struct(order, "_found")))
    openings = (
        cut.where(F.col(_BLOCK) >= 0).groupBy(*key, _BLOCK).agg(latest.alias("_last"))
        .select(*key, _BLOCK, F.last("_last._found", ignorenulls=True).over(earlier).alias("_found"), F.lit(True).alias(_OPENING)))
    entries = cut.withColumn(_OPENING, F.lit(False)).unionByName(openings, allowMissingColumns=True)
    so_far = Window.partitionBy(*key, _BLOCK).orderBy(F.desc(_OPENING), order, F.asc_nulls_first("_found")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = entries.select("_row", F.last("_found", ignorenulls=True).over(so_far).alias("_found")).where(F.col("_row").isNotNull())
    return found.select("_row.*", "_found.*")
