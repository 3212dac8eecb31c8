"""Jobs over the people (name, age) and test-score (name, score) tables.

Names match as exact strings (case, spaces and Unicode form matter) and null names
never match, except in ``database_enrich``, which pairs null with null as a keyed join
of pairs does.  Repeated rows and names multiply in joins.  Where a job only needs
per-name figures, scores are aggregated per name before the join, so a popular name
is one row on the join's score side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyledger.operators.approx import approx_quantiles
from keyledger.operators.joins import anti_join, cogroup, cogroup_chunks, filter_in_list, join_on, semi_join
from keyledger.operators.ranking import top_n_per_group
from keyledger.session import run_dir
from keyledger.sources.sinks import FolderStore, export_batches, write_json_lines
from keyledger.sources.tables import read_table
from keyledger.sources.warehouse import append_table

BOUND = 90  # scores strictly above this bound count as high

# Names looked up by names_in_list when no list is given: apostrophes, an accent, a
# hyphen, a repeat, the same name in capitals (which matches nothing, since names
# compare exactly) and a name with a space, which no person has.
DEFAULT_NAME_LIST = ("Ba'ba", "Bu'gi", "Nofi", "Nofi", "NOFI", "Pohé", "Zofo-Fabi", "Nobody Here")


def ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_ages", "name", "age")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_scores", "name", "score")


def high_scores(spark: SparkSession, data_dir: str, bound: int = BOUND) -> DataFrame:
    """Score rows with a score strictly above ``bound``; null scores never qualify."""
    return scores(spark, data_dir).where(F.col("score") > bound)


HIGH_SCORES_SQL = "SELECT name, score FROM person_scores WHERE score > 90"


def sql_over_views(spark: SparkSession, data_dir: str, bound: int = BOUND, view: str = "person_scores_view") -> DataFrame:
    """High scorers selected in SQL over a temporary view; the bound is a query parameter."""
    scores(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT name, score FROM IDENTIFIER(:view) WHERE score > :bound",
        args={"view": view, "bound": bound},
    )


SQL_OVER_VIEWS_SQL = HIGH_SCORES_SQL


def names_in_list(spark: SparkSession, data_dir: str, names=DEFAULT_NAME_LIST) -> DataFrame:
    """People whose name equals an element of ``names`` (a list, or a DataFrame of names)."""
    return filter_in_list(ages(spark, data_dir), "name", list(names) if not isinstance(names, DataFrame) else names)


NAMES_IN_LIST_SQL = """SELECT name, age FROM person_ages
WHERE name IN ('Ba''ba', 'Bu''gi', 'Nofi', 'NOFI', 'Pohé', 'Zofo-Fabi', 'Nobody Here')"""


def semi_join_high_scorers(spark: SparkSession, data_dir: str, bound: int = BOUND) -> DataFrame:
    """People with at least one score above ``bound``; each kept row appears as often as in the table."""
    return semi_join(ages(spark, data_dir), high_scores(spark, data_dir, bound), "name")


SEMI_JOIN_HIGH_SCORERS_SQL = """SELECT name, age FROM person_ages
WHERE name IN (SELECT name FROM person_scores WHERE score > 90 AND name IS NOT NULL)"""


def unmatched_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rows whose non-null name matches no non-null name of the people table."""
    return anti_join(scores(spark, data_dir), ages(spark, data_dir), "name")


UNMATCHED_SCORES_SQL = """SELECT name, score FROM person_scores s WHERE name IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM person_ages a WHERE a.name = s.name)"""


def one_edit_apart(left: DataFrame, right: DataFrame, column: str, match: str) -> DataFrame:
    """Rows of ``left`` with every distinct non-null name of ``right`` (as ``match``) one edit away.

    An edit inserts, deletes or replaces one code point.  Two such names are equal once a code point
    is deleted from one or both, so only names that share a shortened form meet.  The shortened forms
    take many times the room of the names that Spark sizes them by, so they are always shuffled.
    """
    def forms(names: DataFrame, name: str) -> DataFrame:
        shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
            F.substr(F.col(name), F.lit(1), i - 1), F.substr(F.col(name), i + 1)))
        every = F.when(F.length(name) > 0, F.array_distinct(F.concat(F.array(name), shorter))).otherwise(F.array(name))
        return names.select(name, F.explode(every).alias("_form"))

    wanted = left.select(column).where(F.col(column).isNotNull()).distinct()
    known = right.select(F.col(column).alias(match)).where(F.col(match).isNotNull()).distinct()
    pairs = forms(wanted, column).join(forms(known, match).hint("merge"), "_form").where(F.levenshtein(column, match) == 1).select(column, match).distinct()
    return left.join(pairs, column)


def name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom a misspelt name may mean: people one edit away from names that only have scores."""
    counts = unmatched_scores(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("scores"))
    return one_edit_apart(counts, ages(spark, data_dir), "name", "suggestion").select("name", "suggestion", "scores")


def cogroup_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every name on either side, its ages and its scores as sorted lists (empty when absent)."""
    return cogroup(ages(spark, data_dir), scores(spark, data_dir), "name", "age", "score", "ages", "scores")


def people_list_parts(spark: SparkSession, data_dir: str, max_list: int = 100_000) -> DataFrame:
    """The lists of ``cogroup_people`` in numbered parts of at most ``max_list`` ages and scores."""
    return cogroup_chunks(ages(spark, data_dir), scores(spark, data_dir), "name", "age", "score", "ages", "scores", max_list)


COGROUP_PEOPLE_SQL = """SELECT coalesce(a.name, s.name) AS name, coalesce(a.ages, []::INTEGER[]) AS ages,
  coalesce(s.scores, []::INTEGER[]) AS scores
FROM (SELECT name, list(age ORDER BY age NULLS FIRST) AS ages FROM person_ages GROUP BY name) a
FULL JOIN (SELECT name, list(score ORDER BY score NULLS FIRST) AS scores FROM person_scores GROUP BY name) s
ON a.name IS NOT DISTINCT FROM s.name"""


def leaderboard_with_age(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each person's ``n`` best scores, paired with every age row of the same name."""
    valid = scores(spark, data_dir).where(F.col("name").isNotNull() & F.col("score").isNotNull())
    best = top_n_per_group(valid, ["name"], [F.col("score").desc()], n)
    return join_on(best, ages(spark, data_dir), "name").select("name", "rank", "score", "age")


LEADERBOARD_WITH_AGE_SQL = """SELECT b.name, CAST(b.rank AS INTEGER) AS rank, b.score, a.age FROM (
  SELECT name, score, row_number() OVER (PARTITION BY name ORDER BY score DESC) AS rank
  FROM person_scores WHERE name IS NOT NULL AND score IS NOT NULL) b
JOIN person_ages a ON a.name = b.name WHERE b.rank <= 3"""


def age_band_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ten-year age band: score/age pairs, distinct names and mean score over the pairs.

    Scores are reduced to (count, total) per name before the join, so the join and the
    band aggregate see one row per name and age row, not one per score.
    """
    per_name = (
        scores(spark, data_dir)
        .where(F.col("score").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("k"), F.sum(F.col("score").cast("long")).alias("t"))
    )
    people = ages(spark, data_dir).where(F.col("age").isNotNull())
    pairs = join_on(per_name, people, "name")
    banded = pairs.withColumn("band", (F.floor(F.col("age") / 10) * 10).cast("int"))
    return banded.groupBy("band").agg(
        F.sum("k").alias("pairs"),
        F.count_distinct("name").alias("people"),
        (F.sum("t").cast("double") / F.sum("k")).alias("mean_score"),
    )


AGE_BAND_SCORES_SQL = """SELECT CAST(floor(a.age / 10) * 10 AS INTEGER) AS band, count(*) AS pairs,
  count(DISTINCT s.name) AS people, avg(s.score) AS mean_score
FROM person_scores s JOIN person_ages a ON s.name = a.name
WHERE s.score IS NOT NULL AND a.age IS NOT NULL GROUP BY 1"""


def approx_score_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per name: exact score count and estimated median and 90th percentile."""
    valid = scores(spark, data_dir).where(F.col("name").isNotNull() & F.col("score").isNotNull())
    return approx_quantiles(valid, "name", "score", {"p50": 0.5, "p90": 0.9}, accuracy)


def enrich_scores_with_ages(score_rows: DataFrame, age_rows: DataFrame) -> DataFrame:
    """Every score row paired with every age row of the same name; null names pair with each other."""
    return join_on(score_rows, age_rows, "name", null_safe=True).select("name", "age", "score")


def append_to_table(df: DataFrame, table: str, staging_path: str) -> DataFrame:
    """Append ``df`` to the catalog table ``table`` and return exactly the appended rows.

    The rows are computed once into ``staging_path``; the append and the returned
    DataFrame both read that copy, so they agree even if inputs change meanwhile.
    """
    df.write.mode("errorifexists").parquet(staging_path)
    staged = df.sparkSession.read.parquet(staging_path)
    append_table(staged, table)
    return staged


def database_enrich(spark: SparkSession, data_dir: str, target: str = "enriched_people") -> DataFrame:
    """Score rows joined with age rows on name (null matching null), appended to ``target``.

    The tables are read from the data folder; ``keyledger.sources.jdbc`` reads the same
    tables from a database in parallel slices and appends to a database table.
    """
    enriched = enrich_scores_with_ages(scores(spark, data_dir), ages(spark, data_dir))
    return append_to_table(enriched, target, run_dir(spark, "database_enrich"))


DATABASE_ENRICH_SQL = """SELECT s.name, a.age, s.score FROM person_scores s
JOIN person_ages a ON s.name IS NOT DISTINCT FROM a.name"""


def export_json(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the score table as JSON lines into a new folder and read it back."""
    path = out_path or run_dir(spark, "export_json")
    write_json_lines(scores(spark, data_dir), path)
    return spark.read.schema("name string, score int").json(path)


EXPORT_JSON_SQL = "SELECT name, score FROM person_scores"


def per_partition_export(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Hand every slice of the score table, in Arrow batches, to a per-slice connection of a folder store.

    Returns the rows the store holds afterwards, read back as JSON lines.
    """
    store = FolderStore(folder or run_dir(spark, "per_partition_export"))
    export_batches(scores(spark, data_dir), store.open, FolderStore.write_frame, store.close, store.abort)
    return spark.read.schema("name string, score int").json(store.folder + "/slice-*.json")


PER_PARTITION_EXPORT_SQL = EXPORT_JSON_SQL
