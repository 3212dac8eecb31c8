"""Typed records from raw text lines, with a quarantine for lines that do not parse.

Each parser adds a ``reason`` column: null for a line that parses, otherwise a short
word naming the first rule it breaks.  ``accept`` writes the parse once, split into
accepted records and quarantined lines (their original text and reason), and returns
the accepted records, so no line is silently lost: accepted plus quarantined lines
equal the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.text import parse_int32, split_fields
from keyledger.session import run_dir

VISIT_FIELDS = ("day", "visitor", "url", "amount")


def observed(parsed: DataFrame, label: str) -> DataFrame:
    """Attach data-quality metrics (lines read, lines rejected) to a parsed DataFrame.

    The metrics node also marks the end of parsing for the optimizer: a later filter
    on ``reason`` stays above it instead of being pushed into the parse, where it would
    re-evaluate the split and number parsing once per reference to a field.
    """
    return parsed.observe(
        f"{label}_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("lines"),
        F.count(F.col("reason")).alias("rejected"),
    )


def parse_visit_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Shop access-log lines ``day,visitor,url,amount`` as typed columns plus ``reason``.

    The columns named in ``keep`` pass through.

    Fields are split on ',' keeping inner empty fields and dropping trailing ones.  A
    line needs at least four fields, and the visitor and amount (after trimming spaces)
    must be integers within 32 bits; further fields are ignored.  Reasons, first match
    wins: blank, short, visitor, amount.
    """
    fields = lines.select("line", *keep, split_fields("line", ",").alias("f"))
    typed = fields.select(
        "line",
        *keep,
        F.size("f").alias("n_fields"),
        F.get("f", 0).alias("day"),
        parse_int32(F.get("f", 1)).alias("visitor"),
        F.get("f", 2).alias("url"),
        parse_int32(F.get("f", 3)).alias("amount"),
    )
    reason = (
        F.when(F.col("line") == "", "blank")
        .when(F.col("n_fields") < 4, "short")
        .when(F.col("visitor").isNull(), "visitor")
        .when(F.col("amount").isNull(), "amount")
    )
    return observed(typed.select("line", *keep, *VISIT_FIELDS, reason.alias("reason")), "visit_lines")


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """``name score`` lines split on a single space: columns line, name, score, reason.

    The score is field 1 exactly as written (no trimming), an optionally signed integer
    within 32 bits; further fields are ignored.  Names are kept as exact strings.
    """
    fields = lines.select("line", split_fields("line", " ").alias("f"))
    typed = fields.select(
        "line",
        F.get("f", 0).alias("name"),
        parse_int32(F.get("f", 1), trim=False).alias("score"),
    )
    return observed(typed.withColumn("reason", F.when(F.col("score").isNull(), "score")), "score_lines")


def parse_int_pairs(lines: DataFrame) -> DataFrame:
    """Tab-separated integer pairs: columns line, first, second, reason.

    Both fields are read after trimming spaces; either may be null when it is missing
    or not an integer within 32 bits.  ``reason`` is null when both are present.
    """
    fields = lines.select("line", split_fields("line", "\t").alias("f"))
    typed = fields.select(
        "line",
        parse_int32(F.get("f", 0)).alias("first"),
        parse_int32(F.get("f", 1)).alias("second"),
    )
    reason = F.when(F.col("first").isNull() | F.col("second").isNull(), "not two integers")
    return observed(typed.withColumn("reason", reason), "pair_lines")


_TEXT_READERS = {
    "string": lambda f: f,
    "int": lambda f: parse_int32(f),
    "bigint": lambda f: F.when(F.trim(f).rlike(r"^[+-]?[0-9]+\z"), F.trim(f).try_cast("bigint")),
    "double": lambda f: F.when(
        F.trim(f).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), F.trim(f).try_cast("double")
    ),
    "date": lambda f: F.try_to_date(F.trim(f), "yyyy-M-d"),
}


def parse_delimited(lines: DataFrame, sep: str, schema: str, min_fields: int | None = None) -> DataFrame:
    """Delimited lines typed by position: columns ``line``, one per schema field, ``reason``.

    ``schema`` is a DDL list such as ``"day string, visitor int, amount bigint"``; field
    types are string, int, bigint, double and date (year-month-day, padding optional).
    Fields are split on the literal ``sep`` with trailing empty fields dropped; numbers
    and dates are read after trimming spaces.  A line with fewer than ``min_fields``
    fields (default: all of them) is rejected as ``short``; otherwise a line is
    rejected with the name of its first present field that does not read.  Missing
    optional fields are null.
    """
    columns = [tuple(part.strip().split(None, 1)) for part in schema.split(",")]
    for name, kind in columns:
        if kind not in _TEXT_READERS:
            raise ValueError(f"unsupported field type {kind!r} for {name!r}")
    required = len(columns) if min_fields is None else min_fields
    fields = lines.select("line", split_fields("line", sep).alias("f"))
    typed = fields.select(
        "line",
        F.size("f").alias("_n"),
        *[F.get("f", i).alias(f"_raw_{i}") for i in range(len(columns))],
        *[_TEXT_READERS[kind](F.get("f", i)).alias(name) for i, (name, kind) in enumerate(columns)],
    )
    reason = F.when(F.col("_n") < required, F.lit("short"))
    for i, (name, _) in enumerate(columns):
        reason = reason.when(F.col(f"_raw_{i}").isNotNull() & F.col(name).isNull(), F.lit(name))
    result = typed.select("line", *[name for name, _ in columns], reason.alias("reason"))
    return observed(result, "delimited_lines")


def tokens(lines: DataFrame, sep: str = "\t", with_position: bool = False) -> DataFrame:
    """One row per field of every line (column ``token``; ``pos`` when asked)."""
    parts = split_fields("line", sep)
    if with_position:
        return lines.select(F.posexplode(parts).alias("pos", "token")).select("token", "pos")
    return lines.select(F.explode(parts).alias("token"))


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason", "line")


STATUS = "status"


def accept(
    spark: SparkSession,
    parsed: DataFrame,
    job: str,
    work_path: str | None = None,
    keep_line: bool = False,
    columns: list[str] | tuple[str, ...] | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Write ``parsed`` once, marked accepted or rejected, and return the accepted records.

    With ``columns`` only those record columns are written (besides the quarantine's
    text and reason), so a job that needs three fields does not store the rest.

    The input is parsed in a single pass into a table at ``work_path`` with a
    ``status`` column; its rejected rows (original text and reason) are the quarantine
    and the accepted records are read back from it, so later steps start from the
    written table instead of the raw text (lineage is cut there).  ``status`` is a plain
    column rather than a folder partition, which would make every task sort its rows
    before writing.  The original text of accepted lines is kept only
    with ``keep_line``.  With ``materialize=False`` only the quarantine is written and the
    accepted records stay a lazy parse of the input (read and parsed again by each
    action), which suits a single pass over a small input.  ``work_path`` defaults to a new folder for this run below the
    shared checkpoint folder.
    """
    root = work_path or run_dir(spark, f"parsed/{job}")
    keep = F.lit(True) if keep_line else F.col("reason").isNotNull()
    if columns is not None:
        parsed = parsed.select(*columns, "line", "reason")
    if not materialize:
        rejected(parsed).withColumn(STATUS, F.lit("rejected")).write.mode("errorifexists").parquet(root)
        good = parsed.where(F.col("reason").isNull()).drop("reason")
        return good if keep_line else good.drop("line")
    table = parsed.withColumn("line", F.when(keep, F.col("line"))).withColumn(
        STATUS, F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    )
    table.write.mode("errorifexists").parquet(root)
    stored = spark.read.schema(table.schema).parquet(root)
    good = stored.where(F.col(STATUS) == "accepted").drop(STATUS, "reason")
    return good if keep_line else good.drop("line")


def quarantine(spark: SparkSession, work_path: str) -> DataFrame:
    """The rejected lines (text and reason) of a parse written by ``accept``."""
    return spark.read.parquet(work_path).where(F.col(STATUS) == "rejected").select("line", "reason")
