"""Token, pair and keyed-integer jobs against their reference SQL on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from keyledger.plans import keyed, pairs, words
from tests.conftest import assert_matches_sql, duckdb_rows


def ODD():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")

CASES = [
    (words.word_count, words.WORD_COUNT_SQL),
    (words.pair_token_count, words.PAIR_TOKEN_COUNT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.pair_top_tokens, words.PAIR_TOP_TOKENS_SQL),
    (words.render_word_counts, words.RENDER_WORD_COUNTS_SQL),
    (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (words.split_pair_fields, words.SPLIT_PAIR_FIELDS_SQL),
    (words.udf_tokenize, words.UDF_TOKENIZE_SQL),
    (pairs.parse_pair_ints, pairs.PARSE_PAIR_INTS_SQL),
    (pairs.secondary_sort, pairs.SECONDARY_SORT_SQL),
    (keyed.double_values, keyed.DOUBLE_VALUES_SQL),
    (keyed.multiples_of_three, keyed.MULTIPLES_OF_THREE_SQL),
    (keyed.value_arithmetic, keyed.VALUE_ARITHMETIC_SQL),
    (keyed.floor_values, keyed.FLOOR_VALUES_SQL),
    (keyed.sum_by_key_job, keyed.SUM_BY_KEY_SQL),
    (keyed.narrow_sums, keyed.NARROW_SUMS_SQL),
    (keyed.group_values_by_key, keyed.GROUP_VALUES_BY_KEY_SQL),
    (keyed.sort_by_key, keyed.SORT_BY_KEY_SQL),
    (keyed.top_n_per_key, keyed.TOP_N_PER_KEY_SQL),
    (keyed.two_level_aggregate_job, keyed.TWO_LEVEL_AGGREGATE_SQL),
    (keyed.udf_two_level_aggregate, keyed.UDF_TWO_LEVEL_AGGREGATE_SQL),
    (keyed.udf_scalar_double, keyed.UDF_SCALAR_DOUBLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, job, sql):
    assert_matches_sql(job(spark, ODD()), ODD(), sql)


def _in_order(rows, key):
    return all(key(a) <= key(b) for a, b in zip(rows, rows[1:]))


def test_word_count_order(spark):
    rows = words.word_count(spark, ODD()).collect()
    assert _in_order(rows, lambda r: (-r.n, r.word.encode("utf-8")))


def test_render_word_counts_order_and_format(spark):
    counts = words.word_count(spark, ODD()).collect()
    lines = [r.line for r in words.render_word_counts(spark, ODD()).collect()]
    assert lines == [f"{r.word}=={r.n}" for r in counts]


def test_secondary_sort_order(spark):
    rows = pairs.secondary_sort(spark, ODD()).collect()
    assert _in_order(rows, lambda r: (-r.first, -r.second))


def test_sort_by_key_order_across_output(spark):
    ks = [r.k for r in keyed.sort_by_key(spark, ODD()).collect()]
    assert ks == sorted(ks)


def test_split_matches_jvm_rules(spark):
    from keyledger.functions.text import split_fields

    cases = {"a  b": ["a", "", "b"], " a": ["", "a"], "": [""], "a b  ": ["a", "b"], "  ": []}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.f for r in df.select("line", split_fields("line", " ").alias("f")).collect()}
    assert got == cases


def test_two_level_aggregate_depends_on_buckets_only(spark):
    # Made-up keyed rows, one slice per bucket as four slices would load them.
    rows = [(1, 3, 0), (1, 2, 1), (1, 4, 2), (2, 1, 3), (2, 4, 3)]
    from keyledger.operators.aggregates import two_level_aggregate

    for parts in (1, 3, 5):
        df = spark.createDataFrame(rows, "k int, v int, bucket int").repartition(parts)
        got = {r.k: r.total for r in two_level_aggregate(df, "k", "v", "bucket", 1).collect()}
        assert got == {1: 9, 2: 4}


def test_fold_in_chunks_equals_whole_fold(spark):
    from keyledger.operators.udfs import user_fold

    df = spark.createDataFrame([(1, v % 17 - 3, v % 3) for v in range(500)], "k int, v int, bucket int")
    kw = dict(step=lambda a, v: F.greatest(a, v), merge=lambda a, b: a + b)
    whole = user_fold(df, "k", "v", "bucket", 1, **kw).collect()
    chunked = user_fold(df, "k", "v", "bucket", 1, combine=lambda a, b: F.greatest(a, b), chunk_rows=7, **kw).collect()
    assert whole == chunked == [(1, 39)]


def test_normalized_word_count_equals_brute_force(spark):
    import unicodedata

    # Made-up tokens: case variants, composed and decomposed forms, padding, only spaces.
    lines = ["Kalo\tKALO\tkalo", "café\tcafé\t CAFÉ ", "STRASSE\tstraße\t  \t"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    from keyledger.plans.words import count_tokens

    exact = count_tokens(df)
    got = {r.word: r.n for r in exact.select(words._normalize(F.col("word")).alias("word"), "n")
           .where(F.col("word") != "").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    expected = {}
    for line in lines:
        for t in words.jvm_tab_split(line):
            w = unicodedata.normalize("NFC", t).strip().lower()
            if w:
                expected[w] = expected.get(w, 0) + 1
    assert got == expected
    assert got["kalo"] == 3 and got["café"] == 3 and "strasse" in got and "straße" in got


def test_normalized_word_count_total(spark):
    got = words.normalized_word_count(spark, ODD())
    _, toks = duckdb_rows(ODD(), words.UDF_TOKENIZE_SQL)
    import unicodedata

    expected = {}
    for (t,) in toks:
        w = unicodedata.normalize("NFC", t).strip().lower()
        if w:
            expected[w] = expected.get(w, 0) + 1
    assert {r.word: r.n for r in got.collect()} == expected


def test_approx_token_estimates_within_bounds(spark):
    _, toks = duckdb_rows(ODD(), words.UDF_TOKENIZE_SQL)
    exact = {}
    for (t,) in toks:
        exact[t] = exact.get(t, 0) + 1
    distinct = words.approx_distinct_tokens(spark, ODD()).collect()[0].distinct_est
    assert abs(distinct - len(exact)) <= 0.02 * len(exact)
    total = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    top = words.approx_top_words(spark, ODD()).collect()
    assert len(top) <= 10
    for r in top:
        assert abs(r.n_est - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= c10 - 0.002 * total
    returned = {r.word for r in top}
    assert all(w in returned for w, n in exact.items() if n > c10 + 0.002 * total)


def test_split_with_a_longer_or_special_separator(spark):
    from keyledger.functions.text import split_fields

    df = spark.createDataFrame([("a::b::::",), ("::",), ("",), ("x|y||",)], "line string")
    got = [r.f for r in df.select(split_fields("line", "::").alias("f")).collect()]
    assert got == [["a", "b"], [], [""], ["x|y||"]]
    piped = [r.f for r in df.select(split_fields("line", "|").alias("f")).collect()]
    assert piped == [["a::b::::"], ["::"], [""], ["x", "y"]]
