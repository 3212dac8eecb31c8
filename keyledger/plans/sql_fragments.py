"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs return.

Tests run each job's SQL over the same tables, registered as views under their names,
and compare results.  The fragments spell out the line-splitting and number rules once.
"""


def split_sql(col: str, sep_chr: int) -> str:
    """Fields of ``col`` split on chr(sep_chr), trailing empty fields dropped."""
    sep = f"chr({sep_chr})"
    esc = {9: r"\t", 44: ",", 32: " "}[sep_chr]
    trimmed = f"regexp_replace({col}, '({esc})+$', '')"
    return (
        f"(CASE WHEN {col} = '' THEN [''] WHEN {trimmed} = '' THEN []::VARCHAR[] "
        f"ELSE string_split({trimmed}, {sep}) END)"
    )


def int32_sql(expr: str, trim: bool = True) -> str:
    """The 32-bit integer written in ``expr`` (optionally after trimming spaces), else NULL."""
    t = f"trim({expr})" if trim else expr
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def delimited_int_sql(expr: str) -> str:
    """Integer part of a decimal number, as a delimited warehouse table reads it."""
    ip = f"regexp_extract({expr}, '^([+-]?[0-9]*)', 1)"
    return (
        f"(CASE WHEN {expr} <> '\\N' AND regexp_full_match({expr}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN TRY_CAST(CASE WHEN regexp_matches({ip}, '[0-9]') THEN {ip} ELSE '0' END AS INTEGER) END)"
    )


def visits_parsed(table: str, *keep: str) -> str:
    """The access log in ``table``, parsed: one row per line with its fields and their number.

    The columns named in ``keep`` pass through.
    """
    kept = "".join(f"{c}, " for c in keep)
    return f"""
visit_fields AS (SELECT {kept}line, {split_sql('line', 44)} AS f FROM {table}),
visit_parsed AS (
  SELECT {kept}line, len(f) AS n_fields, f[1] AS day, {int32_sql('f[2]')} AS visitor,
         f[3] AS url, {int32_sql('f[4]')} AS amount
  FROM visit_fields),
visits AS (
  SELECT {kept}day, visitor, url, amount FROM visit_parsed
  WHERE line <> '' AND n_fields >= 4 AND visitor IS NOT NULL AND amount IS NOT NULL),
dated_visits AS (
  SELECT *, CAST(try_strptime(day, '%Y-%m-%d') AS DATE) AS date FROM visits)
"""


VISITS_PARSED = visits_parsed("visit_log")

# Tab-separated tokens of the word lines.
WORD_TOKENS = f"""
word_tokens AS (SELECT unnest({split_sql('line', 9)}) AS word FROM word_lines)
"""

PAIR_TOKENS = f"""
pair_tokens AS (SELECT unnest({split_sql('line', 9)}) AS word FROM pair_lines)
"""

# Named scores: valid (name, score) rows of the space-separated score lines.
NAMED_SCORES = f"""
score_fields AS (SELECT line, {split_sql('line', 32)} AS f FROM group_score_lines),
named_scores AS (
  SELECT name, score FROM (
    SELECT f[1] AS name, {int32_sql('f[2]', trim=False)} AS score FROM score_fields)
  WHERE score IS NOT NULL)
"""
