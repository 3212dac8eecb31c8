"""Running user code: per value, per line, per group, as a fold, and per slice.

User Python runs in Arrow-batched pandas functions, never in row-at-a-time UDFs.  Where
user logic can be written as column expressions (folds), it runs inside the JVM.

Grouped functions are the risky case: a key holding a third of the rows cannot be
handed to one Python call.  When the function is *combinable* — applying it to the
concatenation of its own results on parts gives its result on the whole, as "the n
largest values" does — each task first applies it to its own part of every group,
and only those partial results are shuffled and combined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

_CHUNK = "_keyledger_chunk"


def apply_scalar(
    df: DataFrame,
    column: str,
    fn: Callable,
    return_type: DataType | str,
    alias: str,
    vectorized: bool = False,
) -> DataFrame:
    """Add ``alias`` = ``fn`` applied to every value of ``column``.

    ``fn`` takes one value (or, with ``vectorized``, a pandas Series); a null input is
    passed as None, and a None result stays null.
    """

    @F.pandas_udf(return_type)
    def run(values: pd.Series) -> pd.Series:
        if vectorized:
            return fn(values)
        out = [fn(None if v is None or v is pd.NA else v) for v in values.astype(object).where(values.notna(), None)]
        return pd.Series(out, dtype=object)

    return df.withColumn(alias, run(F.col(column)))


def apply_flat(df: DataFrame, column: str, fn: Callable[[str], list], alias: str) -> DataFrame:
    """One row per string that ``fn`` emits for each value of ``column`` (none for an empty list)."""

    @F.pandas_udf(ArrayType(StringType()))
    def run(values: pd.Series) -> pd.Series:
        return pd.Series([fn(v) for v in values], dtype=object)

    return df.select(F.explode(run(F.col(column))).alias(alias))


def _apply_to_groups(values: pd.Series, keys: pd.Series, fn: Callable, state: dict) -> None:
    for key, part in values.groupby(keys, sort=False, dropna=False):
        previous = state.get(key)
        chunk = part.to_numpy()
        if previous is not None:
            chunk = np.concatenate([np.asarray(previous), chunk])
        state[key] = list(fn(chunk))


def apply_grouped(
    df: DataFrame,
    key: str,
    value: str,
    fn: Callable[[np.ndarray], list],
    value_type: str,
    alias: str,
    combinable: bool = False,
) -> DataFrame:
    """Per key, ``fn`` applied to all values of that key (one row: key and ``alias``).

    Declare a function ``combinable`` only if applying it to its own results on parts gives its
    result on the whole, as "the n largest" does and a count does not.  Each task then reduces its share of every key with ``fn`` first
    (bounded by the task's input), and ``fn`` is then applied once more per key to the
    concatenated partial results.  Without it the whole group is handed to one call,
    which needs the largest group to fit in one task's memory.
    """
    out_type = f"array<{value_type}>"
    key_type = df.schema[key].dataType.simpleString()
    if not combinable:
        def whole(pdf: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({key: [pdf[key].iloc[0]], alias: [list(fn(pdf[value].to_numpy()))]})

        return df.select(key, value).groupBy(key).applyInPandas(whole, f"{key} {key_type}, {alias} {out_type}")

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state: dict = {}
        for batch in batches:
            _apply_to_groups(batch[value], batch[key], fn, state)
        if state:
            keys = [None if isinstance(k, float) and k != k else k for k in state]
            yield pd.DataFrame({key: keys, "_partial": list(state.values())})

    partials = df.select(key, value).mapInPandas(local, f"{key} {key_type}, _partial {out_type}")
    combined = partials.groupBy(key).agg(F.flatten(F.collect_list("_partial")).alias("_all"))

    @F.pandas_udf(out_type)
    def finish(lists: pd.Series) -> pd.Series:
        return pd.Series([list(fn(np.asarray(v))) for v in lists], dtype=object)

    return combined.select(key, finish(F.col("_all")).alias(alias))


def _tail(array: str) -> Column:
    """All elements of a non-empty array but the first."""
    return F.slice(array, 2, F.size(array) - 1)


def user_fold(
    df: DataFrame,
    key: str,
    value: str,
    bucket: str,
    seed: int,
    step: Callable[[Column, Column], Column],
    merge: Callable[[Column, Column], Column],
    combine: Callable[[Column, Column], Column] | None = None,
    neutral: int | None = None,
    alias: str = "result",
    chunk_rows: int = 100_000,
) -> DataFrame:
    """Per key, fold every bucket's values from ``seed`` with ``step``, then merge the
    bucket partials in ascending bucket order with ``merge``.

    ``step`` and ``merge`` are column functions, so the folds run inside the JVM.  When
    ``combine`` is given (a function joining two partial folds of the same bucket, such
    as the greater of two for a maximum), each bucket is folded in chunks of at most
    ``chunk_rows`` consecutive input rows and the chunk results are combined in row order,
    so no list longer than a chunk is ever built.  Chunks start from ``neutral``, the value
    that changes nothing (zero for a sum; for a maximum the seed itself, which is the
    default), and the seed enters each bucket once.  Without it a bucket is folded as one list.
    Chunks follow the row order of the input splits, which is stable when ``df`` is read
    from files; a combine such as the greater of two gives the same result however rows
    are chunked.
    """
    seed_col = F.lit(seed).cast("long")
    start = seed_col if neutral is None else F.lit(neutral).cast("long")
    if combine is None:
        partials = df.groupBy(key, bucket).agg(
            F.aggregate(F.collect_list(F.col(value).cast("long")), seed_col, step).alias("_p")
        )
    else:
        chunked = df.withColumn(_CHUNK, F.floor(F.monotonically_increasing_id() / F.lit(chunk_rows)))
        per_chunk = chunked.groupBy(key, bucket, _CHUNK).agg(
            F.aggregate(F.collect_list(F.col(value).cast("long")), start, step).alias("_c")
        )
        partials = per_chunk.groupBy(key, bucket).agg(F.sort_array(F.collect_list(F.struct(_CHUNK, "_c"))).alias("_cs")).select(
            key, bucket, F.aggregate("_cs", seed_col, lambda acc, c: combine(acc, c["_c"])).alias("_p")
        )
    ordered = partials.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(bucket).alias("b"), F.col("_p").alias("p")))).alias("_ps")
    )
    folded = F.aggregate(
        _tail("_ps"),
        F.col("_ps")[0]["p"],
        lambda acc, x: merge(acc, x["p"]),
    )
    return ordered.select(key, folded.alias(alias))
