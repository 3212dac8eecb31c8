"""Jobs over keyed integer rows (k, v, bucket): maps, filters, sums, lists, sorts, top-N.

``bucket`` is the slice a row was loaded into, kept as data so that results which
depend on slices (the two-level aggregate) depend on the data alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.aggregates import collect_sorted, collect_sorted_chunks, narrow_int32, sum_by_key, two_level_aggregate
from keyledger.operators.ranking import sort_spread, top_n_per_group
from keyledger.operators.udfs import apply_scalar, user_fold
from keyledger.sources.tables import read_table

SEED = 1  # the floor value of the two-level aggregate and of floor_values


def keyed_ints(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_ints", *(columns or ("k", "v", "bucket")))


def double_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with ``doubled`` = 2 * v, exact in 64 bits."""
    return keyed_ints(spark, data_dir, "k", "v").withColumn("doubled", F.col("v").cast("long") * 2)


DOUBLE_VALUES_SQL = "SELECT k, v, CAST(v AS BIGINT) * 2 AS doubled FROM keyed_ints"


def multiples_of_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose value divides by three (zero and negative multiples included)."""
    return keyed_ints(spark, data_dir).where(F.col("v") % 3 == 0)


MULTIPLES_OF_THREE_SQL = "SELECT k, v, bucket FROM keyed_ints WHERE v % 3 = 0"


def value_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, remainder (sign of the dividend), sum and difference of value and bucket."""
    v = F.col("v").cast("long")
    return keyed_ints(spark, data_dir).select(
        "k",
        "v",
        "bucket",
        (v * 2).alias("times2"),
        (F.col("v") % 3).alias("mod3"),
        (v + F.col("bucket")).alias("plus_bucket"),
        (v - F.col("bucket")).alias("minus_bucket"),
    )


VALUE_ARITHMETIC_SQL = """SELECT k, v, bucket, CAST(v AS BIGINT) * 2 AS times2, CAST(v % 3 AS INTEGER) AS mod3,
  CAST(v AS BIGINT) + bucket AS plus_bucket, CAST(v AS BIGINT) - bucket AS minus_bucket FROM keyed_ints"""


def floor_values(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Every row with ``floored``, the greater of ``seed`` and v."""
    return keyed_ints(spark, data_dir, "k", "v").withColumn("floored", F.greatest(F.lit(seed), F.col("v")))


FLOOR_VALUES_SQL = "SELECT k, v, greatest(1, v) AS floored FROM keyed_ints"


def sum_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: the exact 64-bit sum of its values and its row count."""
    return sum_by_key(keyed_ints(spark, data_dir, "k", "v"), "k", "v")


SUM_BY_KEY_SQL = "SELECT k, CAST(sum(v) AS BIGINT) AS total, count(*) AS n FROM keyed_ints GROUP BY k"


def narrow_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: the 64-bit sum and the same sum as a 32-bit integer when it fits, else null."""
    sums = sum_by_key(keyed_ints(spark, data_dir, "k", "v"), "k", "v")
    return sums.select("k", "total", narrow_int32(F.col("total")).alias("total32"))


NARROW_SUMS_SQL = """SELECT k, total, CASE WHEN total BETWEEN -2147483648 AND 2147483647 THEN CAST(total AS INTEGER) END AS total32
FROM (SELECT k, CAST(sum(v) AS BIGINT) AS total FROM keyed_ints GROUP BY k)"""


def group_values_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: every value of its rows, repeats kept, sorted ascending."""
    return collect_sorted(keyed_ints(spark, data_dir, "k", "v"), "k", "v", "vs")


GROUP_VALUES_BY_KEY_SQL = "SELECT k, list(v ORDER BY v) AS vs FROM keyed_ints GROUP BY k"


def value_list_parts(spark: SparkSession, data_dir: str, max_list: int = 100_000) -> DataFrame:
    """The lists of ``group_values_by_key`` in numbered parts of at most ``max_list`` values."""
    return collect_sorted_chunks(keyed_ints(spark, data_dir, "k", "v"), "k", "v", "vs", max_list)


VALUE_LIST_PARTS_SQL = """SELECT k, CAST((place - 1) // 100000 AS INTEGER) AS part, list(v ORDER BY v) AS vs
FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v) AS place FROM keyed_ints) GROUP BY 1, 2"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row, ordered by k ascending across the whole output."""
    rows = keyed_ints(spark, data_dir).select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return sort_spread(rows, [F.col("k").asc()], ["_file", "_row"]).drop("_file", "_row")


SORT_BY_KEY_SQL = "SELECT k, v, bucket FROM keyed_ints"


def top_n_per_key(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` largest values of every key with their places 1..n; ties take separate places."""
    ranked = top_n_per_group(keyed_ints(spark, data_dir, "k", "v"), ["k"], [F.col("v").desc()], n)
    return ranked.select("k", "rank", "v")


TOP_N_PER_KEY_SQL = """SELECT k, CAST(rank AS INTEGER) AS rank, v FROM (
  SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v DESC) AS rank FROM keyed_ints) WHERE rank <= 5"""


def two_level_aggregate_job(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per key: the sum over its buckets of the greater of ``seed`` and the bucket's maximum."""
    return two_level_aggregate(keyed_ints(spark, data_dir), "k", "v", "bucket", seed)


TWO_LEVEL_AGGREGATE_SQL = """SELECT k, CAST(sum(p) AS BIGINT) AS total FROM (
  SELECT k, bucket, greatest(1, max(v)) AS p FROM keyed_ints GROUP BY k, bucket) GROUP BY k"""


def greater(a, b):
    return F.greatest(a, b)


def added(a, b):
    return a + b


def udf_two_level_aggregate(
    spark: SparkSession, data_dir: str, seed: int = SEED, step=greater, merge=added, combine=greater, neutral: int | None = None
) -> DataFrame:
    """The two-level aggregate through the generic fold: by default the greater value, then sums.

    A ``step`` of your own needs its own ``combine`` and ``neutral``, or ``combine=None``.
    """
    return user_fold(keyed_ints(spark, data_dir), "k", "v", "bucket", seed, step, merge, combine, neutral)


UDF_TWO_LEVEL_AGGREGATE_SQL = TWO_LEVEL_AGGREGATE_SQL.replace("AS total", "AS result")


def double(v):
    """The example user function: twice the value, exact (Python integers do not wrap)."""
    return None if v is None else 2 * int(v)


def udf_scalar_double(spark: SparkSession, data_dir: str, fn=double) -> DataFrame:
    """Every row with ``result`` = the user function applied to v."""
    return apply_scalar(keyed_ints(spark, data_dir, "k", "v"), "v", fn, "long", "result")


UDF_SCALAR_DOUBLE_SQL = "SELECT k, v, CAST(v AS BIGINT) * 2 AS result FROM keyed_ints"
