"""People, score and enrichment jobs against their reference SQL on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from keyledger.plans import enrich, people, scores
from tests.conftest import assert_matches_sql, duckdb_rows


def ODD():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


CASES = [
    (scores.group_leaderboard, scores.GROUP_LEADERBOARD_SQL),
    (scores.udf_group_top_n, scores.UDF_GROUP_TOP_N_SQL),
    (scores.score_stats_per_name, scores.SCORE_STATS_PER_NAME_SQL),
    (people.high_scores, people.HIGH_SCORES_SQL),
    (people.sql_over_views, people.SQL_OVER_VIEWS_SQL),
    (people.names_in_list, people.NAMES_IN_LIST_SQL),
    (people.semi_join_high_scorers, people.SEMI_JOIN_HIGH_SCORERS_SQL),
    (people.unmatched_scores, people.UNMATCHED_SCORES_SQL),
    (people.cogroup_people, people.COGROUP_PEOPLE_SQL),
    (people.leaderboard_with_age, people.LEADERBOARD_WITH_AGE_SQL),
    (people.age_band_scores, people.AGE_BAND_SCORES_SQL),
    (people.database_enrich, people.DATABASE_ENRICH_SQL),
    (people.export_json, people.EXPORT_JSON_SQL),
    (people.per_partition_export, people.PER_PARTITION_EXPORT_SQL),
    (enrich.read_score_json, enrich.READ_SCORE_JSON_SQL),
    (enrich.parse_age_json, enrich.PARSE_AGE_JSON_SQL),
    (enrich.json_enrich, enrich.JSON_ENRICH_SQL),
    (enrich.load_delimited_table, enrich.LOAD_DELIMITED_TABLE_SQL),
    (enrich.warehouse_enrich, enrich.WAREHOUSE_ENRICH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    assert_matches_sql(job(spark, ODD()), ODD(), sql)


def test_group_leaderboard_names_ascending(spark):
    names = [r.name for r in scores.group_leaderboard(spark, ODD()).collect()]
    assert [n.encode() for n in names] == sorted(n.encode() for n in names)


def test_warehouse_enrich_twice_gives_same_table(spark):
    first = sorted(map(tuple, enrich.warehouse_enrich(spark, ODD()).collect()), key=repr)
    second = sorted(map(tuple, enrich.warehouse_enrich(spark, ODD()).collect()), key=repr)
    assert first == second


def test_delimited_rules_on_made_up_lines(spark):
    from keyledger.sources.warehouse import create_delimited_table, load_lines

    # Made-up delimited lines, one per reading rule.
    lines = ["B\tx", "C", "D\t4\textra", "\\N\t5", '"E"\t6', "G\t 8", "\t7", "", "F\t1.5", "H\t-3.9", "I\t1e3"]
    create_delimited_table(spark, "rules_case", [("name", "string"), ("age", "int")])
    load_lines(spark.createDataFrame([(x,) for x in lines], "line string"), "rules_case")
    got = sorted(map(tuple, spark.table("rules_case").collect()), key=repr)
    expected = [("B", None), ("C", None), ("D", 4), (None, 5), ('"E"', 6), ("G", None), ("", 7),
                ("", None), ("F", 1), ("H", -3), ("I", None)]
    assert got == sorted(expected, key=repr)


def test_export_json_fails_on_existing_folder(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, "out")
    people.export_json(spark, sf_small, path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        people.export_json(spark, sf_small, path)
    assert sorted(os.listdir(path)) == before


def test_database_enrich_appends(spark, sf_small):
    table = "enrich_append_case"
    first = people.database_enrich(spark, sf_small, target=table).count()
    held = spark.table(table).count()
    second = people.database_enrich(spark, sf_small, target=table).count()
    assert first == second > 0 and spark.table(table).count() == held + second


def test_names_in_list_edge_cases(spark):
    assert people.names_in_list(spark, ODD(), names=[]).count() == 0
    via_frame = people.names_in_list(spark, ODD(), names=spark.createDataFrame([("Ba'ba",), (None,)], "n string"))
    assert {r.name for r in via_frame.collect()} == {"Ba'ba"}


def test_cogroup_keeps_null_values_and_empty_sides(spark):
    from keyledger.operators.joins import cogroup

    # Made-up pairs with a missing side, a null key and a null value.
    left = spark.createDataFrame([(1, "hadoop"), (2, "hbase"), (3, "spark"), (None, "x"), (5, None)], "id int, name string")
    right = spark.createDataFrame([(1, 100), (1, 90), (2, 90), (2, 800), (3, 70), (3, 80), (4, 60), (4, 70), (None, 1)],
                                  "id int, score int")
    got = {r.id: (r.names, r.scores) for r in cogroup(left, right, "id", "name", "score", "names", "scores").collect()}
    assert got == {1: (["hadoop"], [90, 100]), 2: (["hbase"], [90, 800]), 3: (["spark"], [70, 80]),
                   4: ([], [60, 70]), None: (["x"], [1]), 5: ([None], [])}


def test_approx_score_quantiles_within_rank_bound(spark):
    import math

    got = {r.name: r for r in people.approx_score_quantiles(spark, ODD()).collect()}
    _, rows = duckdb_rows(ODD(), "SELECT name, score FROM person_scores WHERE name IS NOT NULL AND score IS NOT NULL")
    by_name = {}
    for name, score in rows:
        by_name.setdefault(name, []).append(score)
    assert set(got) == set(by_name)
    for name, values in by_name.items():
        values.sort()
        n = len(values)
        assert got[name].n == n
        for q, v in ((0.5, got[name].p50), (0.9, got[name].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_udf_group_top_n_reduces_before_shuffle(spark):
    from keyledger.operators.udfs import apply_grouped

    # A made-up hot key spread over many slices, plus a small key.
    rows = [("hot", i % 97) for i in range(3000)] + [("cold", 5), ("cold", 5)]
    df = spark.createDataFrame(rows, "name string, score int").repartition(7)
    got = {r.name: r.top for r in apply_grouped(df, "name", "score", scores.largest_five, "int", "top").collect()}
    assert got == {"hot": [96, 96, 96, 96, 96], "cold": [5, 5]}
    whole = apply_grouped(df, "name", "score", scores.largest_five, "int", "top", combinable=False).collect()
    assert {r.name: r.top for r in whole} == got


def test_warehouse_enrich_in_named_database_restores_current(spark):
    before = spark.catalog.currentDatabase()
    got = enrich.warehouse_enrich(spark, ODD(), database="shop_case")
    assert spark.catalog.currentDatabase() == before
    assert spark.catalog.tableExists("shop_case.high_scorers_with_age")
    assert got.count() == spark.table("shop_case.high_scorers_with_age").count()


def test_json_files_and_text_files_read_line_by_line(spark, scratch_dir):
    from keyledger.sources.json_lines import read_json_files
    from keyledger.sources.tables import read_text_lines

    path = os.path.join(scratch_dir, "docs.json")
    # Made-up documents: a valid one, a quoted number, a broken line and a carriage return.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{"name":"A","age":3}\n{"name":"B","age":"4"}\n{"name":\n{"name":"C\\r","age":5}\n')
    rows = {r.line: (r.name, r.age, r.reason) for r in read_json_files(spark, path, {"name": "string", "age": "int64"}).collect()}
    assert rows['{"name":"A","age":3}'] == ("A", 3, None)
    assert rows['{"name":"B","age":"4"}'] == ("B", None, None)
    assert rows['{"name":'][2] == "malformed"
    assert read_text_lines(spark, path).count() == 4


def test_grouped_user_function_keeps_a_null_key(spark):
    from keyledger.operators.udfs import apply_grouped

    # Made-up rows: a null key next to an ordinary one.
    df = spark.createDataFrame([(None, 3), (None, 9), ("a", 1)], "name string, score int")
    got = {r.name: r.top for r in apply_grouped(df, "name", "score", scores.largest_five, "int", "top").collect()}
    assert got == {None: [9, 3], "a": [1]}


def test_delimited_int_rejects_a_trailing_carriage_return(spark):
    from keyledger.sources.warehouse import create_delimited_table, load_lines

    create_delimited_table(spark, "cr_case", [("name", "string"), ("age", "int")])
    # Made-up line ending in a carriage return, as a Windows-written file would have.
    load_lines(spark.createDataFrame([("A\t95\r",), ("B\t7",)], "line string"), "cr_case")
    assert sorted(map(tuple, spark.table("cr_case").collect())) == [("A", None), ("B", 7)]


@pytest.mark.parametrize("sep", ["|", ",", ".", "\t"])
def test_delimited_table_with_other_separators(spark, sep):
    from keyledger.sources.warehouse import create_delimited_table, load_lines

    name = "sep_case_" + str(ord(sep))
    create_delimited_table(spark, name, [("name", "string"), ("age", "int")], sep=sep)
    # Made-up lines: a plain row, a fractional age and a name only.
    load_lines(spark.createDataFrame([(f"A{sep}3",), (f"B{sep}4x",), ("C",)], "line string"), name)
    assert sorted(map(tuple, spark.table(name).collect())) == [("A", 3), ("B", None), ("C", None)]


def test_json_enrich_refuses_an_existing_output_folder(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "pairs")
    first = enrich.json_enrich(spark, sf_small, out_path=out).count()
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        enrich.json_enrich(spark, sf_small, out_path=out)
    assert sorted(os.listdir(out)) == before
    assert spark.read.schema("name string, age int, score int").json(out).count() == first


def test_parse_age_json_reports_malformed_documents(spark, caplog, scratch_dir):
    import logging

    from keyledger.sources.text_records import quarantine

    # Made-up documents: two good ones, a truncated one and one that is not an object.
    docs = ['{"name":"A","age":3}', '{"name":"B"}', '{"name":"C","age":', '[1, 2]']
    data = os.path.join(scratch_dir, "data")
    spark.createDataFrame([(d,) for d in docs], "line string").write.parquet(os.path.join(data, "age_json.parquet"))
    work = os.path.join(scratch_dir, "ages")
    with caplog.at_level(logging.WARNING, logger="keyledger.plans.enrich"):
        rows = sorted(map(tuple, enrich.parse_age_json(spark, data, work_path=work).collect()), key=repr)
    assert rows == [("A", 3), ("B", None)]
    assert quarantine(spark, work).count() == 2
    assert "2 malformed documents" in caplog.text
