"""Enrichment pipelines: JSON lines in and out, and tab-delimited warehouse tables.

``json_enrich`` reads scores and ages from JSON lines, keeps scores above a bound,
attaches ages by name and writes the pairs as JSON lines into a new folder.
``warehouse_enrich`` rebuilds two delimited warehouse tables from text files, joins
them in SQL with the same filter and replaces a result table.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.functions.text import delimited_int
from keyledger.operators.history import merge_version
from keyledger.operators.joins import join_on
from keyledger.plans.people import BOUND, ages
from keyledger.session import run_dir
from keyledger.sources.json_lines import parse_json_lines
from keyledger.sources.sinks import write_json_lines
from keyledger.sources.tables import read_lines
from keyledger.sources.text_records import accept, quarantine
from keyledger.sources.warehouse import create_delimited_table, in_database, load_lines, save_table
from keyledger.streaming.common import BATCH, read_batches, write_batch

log = logging.getLogger(__name__)


def json_records(
    spark: SparkSession, data_dir: str, table: str, members: dict[str, str], job: str,
    work_path: str | None = None,
) -> DataFrame:
    """Typed members of the JSON lines of ``table``; malformed lines are quarantined."""
    parsed = parse_json_lines(read_lines(spark, data_dir, table), members)
    return accept(spark, parsed, f"{job}/{table}", work_path)


def read_score_json(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """(name, score) of every JSON score line; score null unless a JSON integer."""
    return json_records(spark, data_dir, "score_json", {"name": "string", "score": "int64"}, "read_score_json", work_path)


def _json_sql(table: str, member: str, bits: int) -> str:
    lo, hi = (-(2**31), 2**31 - 1) if bits == 32 else (-(2**63), 2**63 - 1)
    cast = "INTEGER" if bits == 32 else "BIGINT"
    # Every JSON function sits inside CASE WHEN json_valid(line): DuckDB may evaluate
    # pushed-down filters before the WHERE clause, and JSON functions raise on bad text.
    return f"""(SELECT
  CASE WHEN json_valid(line) THEN
    CASE WHEN json_type(line, '$.name') = 'VARCHAR' THEN json_extract_string(line, '$.name') END END AS name,
  CASE WHEN json_valid(line) THEN
    CASE WHEN json_type(line, '$.{member}') IN ('BIGINT', 'UBIGINT')
          AND TRY_CAST(json_extract(line, '$.{member}') AS HUGEINT) BETWEEN {lo} AND {hi}
         THEN CAST(json_extract(line, '$.{member}') AS {cast}) END END AS {member}
FROM {table} WHERE (CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT')"""


READ_SCORE_JSON_SQL = f"SELECT name, score FROM {_json_sql('score_json', 'score', 64)}"


def parse_age_json(spark: SparkSession, data_dir: str, work_path: str | None = None) -> DataFrame:
    """(name, age) of every JSON age document; logs how many documents were malformed."""
    path = work_path or run_dir(spark, "parsed/parse_age_json")
    rows = json_records(spark, data_dir, "age_json", {"name": "string", "age": "int64"}, "parse_age_json", path)
    log.warning("parse_age_json: %d malformed documents quarantined in %s", quarantine(spark, path).count(), path)
    return rows


PARSE_AGE_JSON_SQL = f"SELECT name, age FROM {_json_sql('age_json', 'age', 64)}"


def enrich_high_scores(score_rows: DataFrame, age_rows: DataFrame, bound: int = BOUND) -> DataFrame:
    """Score rows above ``bound`` paired with every age row of an equal, non-null name."""
    high = score_rows.where(F.col("score") > bound)
    return join_on(high, age_rows, "name").select("name", "age", "score")


def json_enrich(
    spark: SparkSession, data_dir: str, bound: int = BOUND, out_path: str | None = None
) -> DataFrame:
    """Ages attached to scores above ``bound``, written as JSON lines and read back."""
    score_rows = json_records(spark, data_dir, "score_json", {"name": "string", "score": "int32"}, "json_enrich")
    age_rows = json_records(spark, data_dir, "age_json", {"name": "string", "age": "int32"}, "json_enrich")
    path = out_path or run_dir(spark, "json_enrich")
    write_json_lines(enrich_high_scores(score_rows, age_rows, bound), path)
    return spark.read.schema("name string, age int, score int").json(path)


JSON_ENRICH_SQL = f"""SELECT s.name, a.age, s.score FROM {_json_sql('score_json', 'score', 32)} s
JOIN {_json_sql('age_json', 'age', 32)} a ON s.name = a.name WHERE s.score > 90"""


def load_delimited_table(spark: SparkSession, data_dir: str, table: str = "loaded_scores") -> DataFrame:
    """Recreate the delimited table ``table`` (name, score), load the score file, read it back."""
    create_delimited_table(spark, table, [("name", "string"), ("score", "int")])
    load_lines(read_lines(spark, data_dir, "score_tsv"), table)
    return spark.table(table)


def _delimited_sql(table: str, value: str) -> str:
    from keyledger.plans.sql_fragments import delimited_int_sql

    return f"""(SELECT CASE WHEN f[1] = '\\N' THEN NULL ELSE f[1] END AS name, {delimited_int_sql('f[2]')} AS {value}
FROM (SELECT string_split(line, chr(9)) AS f FROM {table}))"""


LOAD_DELIMITED_TABLE_SQL = f"SELECT name, score FROM {_delimited_sql('score_tsv', 'score')}"


def warehouse_enrich(
    spark: SparkSession,
    data_dir: str,
    bound: int = BOUND,
    people_table: str = "people_table",
    score_table: str = "score_table",
    result_table: str = "high_scorers_with_age",
    database: str | None = None,
) -> DataFrame:
    """Rebuild both delimited tables, join scores above ``bound`` with ages in SQL,
    replace ``result_table`` with the pairs and read it back.

    With ``database`` the tables live in that database (created when missing); the
    session's current database is restored afterwards.
    """
    with in_database(spark, database):
        create_delimited_table(spark, people_table, [("name", "string"), ("age", "int")])
        load_lines(read_lines(spark, data_dir, "person_tsv"), people_table)
        create_delimited_table(spark, score_table, [("name", "string"), ("score", "int")])
        load_lines(read_lines(spark, data_dir, "score_tsv"), score_table)
        pairs = spark.sql(
            "SELECT p.name, p.age, s.score FROM IDENTIFIER(:scores) s "
            "JOIN IDENTIFIER(:people) p ON s.name = p.name WHERE s.score > :bound",
            args={"scores": score_table, "people": people_table, "bound": bound},
        )
        qualified = f"{spark.catalog.currentDatabase()}.{result_table}"
        return save_table(pairs, qualified)


WAREHOUSE_ENRICH_SQL = f"""SELECT p.name, p.age, s.score FROM {_delimited_sql('score_tsv', 'score')} s
JOIN {_delimited_sql('person_tsv', 'age')} p ON s.name = p.name WHERE s.score > 90"""


def reconcile(*sources: DataFrame) -> DataFrame:
    """One row per name in any of the ``sources`` (name, age): where it is held, and its ages.

    ``sources`` counts the inputs with the name, ``ages`` lists its different ages in ascending
    order, and ``age`` is the age all inputs agree on, else null.  Null names are left out.
    """
    held = [s.select("name", "age", F.lit(1 << i).alias("source")) for i, s in enumerate(sources)]
    rows = reduce(DataFrame.unionAll, held).where(F.col("name").isNotNull())
    merged = rows.groupBy("name").agg(
        F.bit_count(F.bit_or("source")).cast("int").alias("sources"), F.sort_array(F.collect_set("age")).alias("ages"))
    return merged.withColumn("age", F.when(F.size("ages") == 1, F.get("ages", F.lit(0))))


def delimited_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age of every line of the tab-delimited people file."""
    fields = F.split("line", "\t", -1)
    return read_lines(spark, data_dir, "person_tsv").select(
        F.nullif(F.get(fields, F.lit(0)), F.lit("\\N")).alias("name"), delimited_int(F.get(fields, F.lit(1))).alias("age"))


def reconcile_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People of the database, the JSON file and the tab-delimited file merged into one row per name."""
    documents = json_records(spark, data_dir, "age_json", {"name": "string", "age": "int32"}, "reconcile_people")
    return reconcile(ages(spark, data_dir), documents, delimited_people(spark, data_dir))


RECONCILE_PEOPLE_SQL = f"""WITH held AS (
  SELECT name, age, 1 AS source FROM person_ages
  UNION ALL SELECT name, age, 2 FROM {_json_sql('age_json', 'age', 32)}
  UNION ALL SELECT name, age, 3 FROM {_delimited_sql('person_tsv', 'age')}),
merged AS (
  SELECT name, CAST(count(DISTINCT source) AS INTEGER) AS sources,
         coalesce(list(DISTINCT age ORDER BY age) FILTER (age IS NOT NULL), []::INTEGER[]) AS ages
  FROM held WHERE name IS NOT NULL GROUP BY name)
SELECT name, sources, ages, CASE WHEN len(ages) = 1 THEN ages[1] END AS age FROM merged"""


HISTORY = "name string, age int, valid_from int, valid_to int"


def stored_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of the people table at ``root``, as its latest version left it."""
    states = read_batches(spark, root, HISTORY)
    return states.where(F.col(BATCH) == F.lit(states.agg(F.max(BATCH)).first()[0])).drop(BATCH)


def merge_people(spark: SparkSession, root: str, changes: DataFrame) -> int:
    """Merge people over the table at ``root``; returns its version, a new one only if a row changes."""
    history = stored_history(spark, root)
    version = history.agg(F.max(F.greatest("valid_from", "valid_to"))).first()[0] or 0
    merged = merge_version(history, changes, "name", version + 1)
    if merged.where(F.greatest("valid_from", "valid_to") > version).isEmpty():
        return version
    write_batch(merged, root, version + 1)
    return version + 1


def people_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The people table with its history: the database's people, and the tab-delimited file merged over them."""
    root = out_root or run_dir(spark, "people_history")
    if stored_history(spark, root).isEmpty():
        merge_people(spark, root, ages(spark, data_dir))
    merge_people(spark, root, delimited_people(spark, data_dir))
    return stored_history(spark, root)


PEOPLE_HISTORY_SQL = f"""WITH old AS (
  SELECT name, age, row_number() OVER (PARTITION BY name, age) AS copy FROM person_ages),
given AS (SELECT name, age, row_number() OVER (PARTITION BY name, age) AS copy FROM {_delimited_sql('person_tsv', 'age')}),
names AS (SELECT DISTINCT name, true AS replaced FROM given)
SELECT coalesce(o.name, g.name) AS name, coalesce(o.age, g.age) AS age, CAST(CASE WHEN o.copy IS NULL THEN 2 ELSE 1 END AS INTEGER) AS valid_from,
       CAST(CASE WHEN o.copy IS NOT NULL AND g.copy IS NULL AND n.replaced THEN 2 END AS INTEGER) AS valid_to
FROM old o FULL JOIN given g ON o.name IS NOT DISTINCT FROM g.name AND o.age IS NOT DISTINCT FROM g.age AND o.copy = g.copy
LEFT JOIN names n ON o.name IS NOT DISTINCT FROM n.name"""
