"""Data-quality report across every parsed line table.

Each line table has its own parsing rules (see ``sources.text_records`` and
``sources.json_lines``); this job counts, per table and reason, the lines those rules
reject, so a team sees at a glance how much input every job quarantines and why.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.plans.sql_fragments import int32_sql, split_sql
from keyledger.sources.json_lines import parse_json_lines
from keyledger.sources.tables import read_lines
from keyledger.sources.text_records import parse_int_pairs, parse_score_lines, parse_visit_lines


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line table and reason: the number of lines its parser rejects."""
    parsers = {
        "visit_log": parse_visit_lines,
        "group_score_lines": parse_score_lines,
        "pair_lines": parse_int_pairs,
        "score_json": lambda lines: parse_json_lines(lines, {"name": "string", "score": "int64"}),
        "age_json": lambda lines: parse_json_lines(lines, {"name": "string", "age": "int64"}),
    }
    counts = [
        parse(read_lines(spark, data_dir, table))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(table).alias("table"), "reason", "n")
        for table, parse in parsers.items()
    ]
    return reduce(DataFrame.unionByName, counts)


_VISIT_REASON = f"""(SELECT CASE WHEN line = '' THEN 'blank' WHEN len(f) < 4 THEN 'short'
  WHEN {int32_sql('f[2]')} IS NULL THEN 'visitor' WHEN {int32_sql('f[4]')} IS NULL THEN 'amount' END AS reason
  FROM (SELECT line, {split_sql('line', 44)} AS f FROM visit_log))"""
_SCORE_REASON = f"""(SELECT CASE WHEN {int32_sql('f[2]', trim=False)} IS NULL THEN 'score' END AS reason
  FROM (SELECT {split_sql('line', 32)} AS f FROM group_score_lines))"""
_PAIR_REASON = f"""(SELECT CASE WHEN {int32_sql('f[1]')} IS NULL OR {int32_sql('f[2]')} IS NULL
  THEN 'not two integers' END AS reason FROM (SELECT {split_sql('line', 9)} AS f FROM pair_lines))"""


def _json_reason(table: str) -> str:
    return f"""(SELECT CASE WHEN (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT'
  THEN NULL ELSE 'malformed' END AS reason FROM {table})"""


REJECTION_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS \"table\", reason, count(*) AS n FROM {source} WHERE reason IS NOT NULL GROUP BY reason"
    for table, source in [
        ("visit_log", _VISIT_REASON),
        ("group_score_lines", _SCORE_REASON),
        ("pair_lines", _PAIR_REASON),
        ("score_json", _json_reason("score_json")),
        ("age_json", _json_reason("age_json")),
    ]
)
