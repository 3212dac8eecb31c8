"""Jobs over the tab-separated integer-pair lines: lenient parsing and the secondary sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.ranking import sort_spread
from keyledger.plans.sql_fragments import int32_sql, split_sql
from keyledger.sources.tables import read_lines
from keyledger.sources.text_records import accept, parse_int_pairs


def parse_pair_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its first two fields read as 32-bit integers, null where they do not parse."""
    return parse_int_pairs(read_lines(spark, data_dir, "pair_lines")).select("line", "first", "second")


_PAIR_FIELDS = f"(SELECT line, {split_sql('line', 9)} AS f FROM pair_lines)"

PARSE_PAIR_INTS_SQL = f"""SELECT line, {int32_sql('f[1]')} AS first, {int32_sql('f[2]')} AS second
FROM {_PAIR_FIELDS}"""


def secondary_sort(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """Valid pair lines ordered by first, then second, both descending, in numeric order.

    Lines without two integers are quarantined.  The global sort range-partitions the
    rows; a per-row tie-breaker lets equal (first, second) pairs, such as the hot first
    value, spread over several sort tasks.
    """
    parsed = parse_int_pairs(read_lines(spark, data_dir, "pair_lines"))
    valid = accept(spark, parsed, "secondary_sort", work_path, keep_line=True)
    ordered = sort_spread(valid, [F.col("first").desc(), F.col("second").desc()])
    return ordered.select("first", "second", "line")


SECONDARY_SORT_SQL = f"""SELECT first, second, line FROM (
  SELECT line, {int32_sql('f[1]')} AS first, {int32_sql('f[2]')} AS second FROM {_PAIR_FIELDS})
WHERE first IS NOT NULL AND second IS NOT NULL"""
