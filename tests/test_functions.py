"""Column rules on made-up values: integers, delimited decimals and JSON members."""

from pyspark.sql import functions as F

from keyledger.functions.json_members import json_int_member, json_object, json_string_member
from keyledger.functions.text import delimited_int, parse_int32


def test_strict_integers(spark):
    cases = {
        "42": 42, "+5": 5, "-7": -7, "00042": 42, " 12 ": 12, "\t12": None, "12\n": None, "1.0": None,
        "0x1F": None, "": None, "-": None, "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "1e3": None, "١٢": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_int32("s").alias("v")).collect()}
    assert got == cases
    untrimmed = {r.s: r.v for r in df.select("s", parse_int32("s", trim=False).alias("v")).collect()}
    assert untrimmed[" 12 "] is None and untrimmed["42"] == 42


def test_delimited_integer_part(spark):
    cases = {"95": 95, "95.5": 95, "-3.9": -3, "95.": 95, ".5": 0, "+7": 7, " 95": None, "x": None,
             "\\N": None, "": None, "1e3": None, "99999999999": None, "9.9.9": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.v for r in df.select("s", delimited_int("s").alias("v")).collect()} == cases


def test_json_members_count_only_their_own_type(spark):
    # Made-up documents, one per rule.
    docs = {
        '{"name":"Kalo","score":88}': (True, "Kalo", 88),
        '{"score": 93, "name": "Foho"}': (True, "Foho", 93),
        '{"name":"B","score":"31"}': (True, "B", None),
        '{"name":"C","score":31.5}': (True, "C", None),
        '{"name":null,"score":null}': (True, None, None),
        '{"name":5}': (True, None, None),
        '{"name":"Z\\u00e9","score":-4,"tags":["a"],"city":"x"}': (True, "Zé", -4),
        '{"name":"E","score":99999999999}': (True, "E", 99999999999),
        '{"name":"F","score":99999999999999999999}': (True, "F", None),
        '{"name":"D"': (False, None, None),
        '[1,2]': (False, None, None),
        '"just text"': (False, None, None),
        "": (False, None, None),
    }
    df = spark.createDataFrame([(k,) for k in docs], "line string").withColumn("doc", json_object("line"))
    rows = df.select(
        "line", F.col("doc").isNotNull().alias("ok"), json_string_member(F.col("doc"), "name").alias("name"),
        json_int_member(F.col("doc"), "score").alias("score"), json_int_member(F.col("doc"), "score", 32).alias("s32"),
    ).collect()
    for r in rows:
        assert (r.ok, r.name, r.score) == docs[r.line], r.line
        assert r.s32 == (r.score if r.score is not None and abs(r.score) < 2**31 else None)


def test_array_top_n_and_pair_rendering(spark):
    from keyledger.functions.text import format_pair, top_n_desc

    df = spark.createDataFrame([([65, 99, 60, 98, 97, 96, 69], "Hadoop", 3), ([5], "x", 1), ([], "", 0)],
                               "v array<int>, k string, n bigint")
    rows = df.select(top_n_desc("v", 5).alias("top"), format_pair("k", "===", "n").alias("line")).collect()
    assert [r.top for r in rows] == [[99, 98, 97, 96, 69], [5], []]
    assert [r.line for r in rows] == ["Hadoop===3", "x===1", "===0"]


def test_user_scalar_function_per_value_and_vectorized(spark):
    from keyledger.operators.udfs import apply_scalar

    df = spark.createDataFrame([(1, 2147483647), (2, None), (3, -2147483648)], "k int, v int")

    def double_or_none(v):
        return None if v is None else 2 * int(v)

    per_value = {r.k: r.d for r in apply_scalar(df, "v", double_or_none, "long", "d").collect()}
    assert per_value == {1: 4294967294, 2: None, 3: -4294967296}
    vectorized = {r.k: r.d for r in apply_scalar(df, "v", lambda s: s.astype("Int64") * 2, "long", "d", vectorized=True).collect()}
    assert vectorized == per_value


def test_inferred_json_members(spark):
    from keyledger.sources.json_lines import infer_members, parse_json_lines

    # Made-up documents: ints, strings, a fraction, an array and a broken line.
    docs = ['{"name":"A","age":3,"tags":["x"]}', '{"age":5,"name":"B","w":1.5}', '{"name":"C"}', '{"name":']
    df = spark.createDataFrame([(d,) for d in docs], "line string")
    members = infer_members(df)
    assert members == {"age": "int64", "name": "string"}
    rows = sorted((r.name, r.age) for r in parse_json_lines(df, members).where("reason IS NULL").collect())
    assert rows == [("A", 3), ("B", 5), ("C", None)]
