"""Name suggestions, the people table's history and fixed phrases, against SQL and brute force."""

import os
from collections import Counter

import pytest

from keyledger.operators.history import as_of_version, merge_version
from keyledger.plans import enrich, people, words
from tests.conftest import assert_matches_sql, normalise


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def test_names_one_edit_apart(spark):
    # Made-up names: empty, composed and decomposed letters, a swap, characters beyond 16 bits.
    names = ["", "a", "A", "ab", "ba", "é", "é", "e", "😀a", "😀", "aa", "aaa", "abcd", "abxd", None]
    df = spark.createDataFrame([(n,) for n in names * 2], "name string")
    left = df.distinct().selectExpr("name", "1 as n")
    got = sorted((r.name, r.other) for r in people.one_edit_apart(left, df, "name", "other").collect())
    real = [n for n in names if n is not None]
    assert got == sorted((a, b) for a in real for b in real if one_edit(a, b))


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_suggestions_equal_comparing_all_names(spark, data):
    known = {r.name for r in people.ages(spark, folder(data)).collect()} - {None}
    missing = Counter(r.name for r in people.unmatched_scores(spark, folder(data)).collect())
    got = sorted(map(tuple, people.name_suggestions(spark, folder(data)).collect()))
    assert got == sorted((a, b, n) for a, n in missing.items() for b in known if one_edit(a, b))


@pytest.mark.parametrize("data", ["odd", "sf0.001", "sf0.01"])
def test_people_history_matches_sql_and_reads_back(spark, data, scratch_dir):
    got = enrich.people_history(spark, folder(data), scratch_dir)
    assert_matches_sql(got, folder(data), enrich.PEOPLE_HISTORY_SQL)
    assert normalise(as_of_version(got, 1).collect()) == normalise(people.ages(spark, folder(data)).select("name", "age").collect())
    assert enrich.merge_people(spark, scratch_dir, enrich.delimited_people(spark, folder(data))) == 2
    assert normalise(enrich.people_history(spark, folder(data), scratch_dir).collect()) == normalise(got.collect())


def test_history_over_many_versions(spark):
    # Made-up states of a table, each merged over the one before; "b" comes back after it was gone.
    schema = "k string, v int"
    merges = [
        [("a", 1)] * 3 + [("b", 2), (None, None), (None, None), ("c", None)],
        [("a", 1)] * 2 + [("a", 5), ("b", 3), (None, 7)],
        [("b", 2), ("b", 2), ("a", 1), ("a", 1), ("a", 1)],
    ]
    history, state, states = spark.createDataFrame([], schema + ", valid_from int, valid_to int"), [], []
    for version, rows in enumerate(merges, 1):
        history = merge_version(history, spark.createDataFrame(rows, schema), "k", version)
        state = [r for r in state if r[0] not in {k for k, _ in rows}] + rows
        states.append(state)
    for version, rows in enumerate(states, 1):
        assert normalise(as_of_version(history, version).collect()) == normalise(rows)


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_phrases_equal_counting_in_python(spark, data):
    pairs = Counter()
    for r in spark.read.parquet(f"{folder(data)}/word_lines.parquet").collect():
        line = [t for t in map(words.normalize_token, r.line.split("\t")) if t]
        pairs.update(zip(line, line[1:]))
    total, firsts, seconds = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    got = {(r.first, r.second): (r.n, round(r.lift, 6)) for r in words.fixed_phrases(spark, folder(data)).select("*").collect()}
    assert got == {
        (a, b): (n, round(n * total / (firsts[a] * seconds[b]), 6)) for (a, b), n in pairs.items()
        if n >= 5 and n * total >= 2 * firsts[a] * seconds[b]}
