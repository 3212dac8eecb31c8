"""Repeated lines against a brute-force search, with odd rows and lines that fill many partitions."""

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm import arrays, line_dedup

SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def kept_lines(texts):
    """For each id, the lines that stay of its text."""
    first = {}
    for k in sorted(texts):
        for line in (texts[k] or "").split("\n"):
            first.setdefault(line.strip(SPACES).translate(LOWER), k)
    return {k: [x for x in (t or "").split("\n") if len(key := x.strip(SPACES).translate(LOWER)) < 10 or first[key] == k]
            for k, t in texts.items()}


TEXTS = {
    1: "All rights reserved.\n  all RIGHTS reserved.\t\nshort\nÉtude in the morning",
    2: "all rights reserved.\nshort\nétude in the morning\nsomething of its own",
    3: "\x0ball rights reserved.\r\n\nnine char\nten chars!",
    4: "nine char\nten chars!\n\n\nall rights reserved.", 5: "all rights reserved.", 6: None, 7: "", 8: "\n\n", 9: "日本語の行は十文字ある",
    10: "日本語の行は十文字ある\n日本語の行は十文字\n日本語の行は十文字", 11: "日本語の行は十文字\n  ten chars!\nall rights reserved.\n",
}


def test_lines_of_later_documents_go(spark):
    docs = spark.createDataFrame([(t, k, "x", "y") for k, t in TEXTS.items()], "text string, doc_id long, Keep string, line string").repartition(3)
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns
    want = {k: None if TEXTS[k] is None else "\n".join(lines) for k, lines in kept_lines(TEXTS).items()}
    assert {r.doc_id: (r.text, r.Keep, r.line) for r in got.collect()} == {k: (t, "x", "y") for k, t in want.items()}
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_rows_without_an_id_or_with_a_shared_one(spark):
    line, other = "a line that repeats", "another line that repeats"
    rows = [(None, line), (None, line), (2, f"{line}\nx"), (2, f"y\n{line}\n{other}"), (2, f"{line}\nx"), (3, f"{other}\n{line}\nz")]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([*rows[:5], (3, "z")], key=repr)


def test_a_line_in_every_document_spans_partitions(spark):
    text = F.concat(F.lit("the same licence line\nnumber "), F.col("id") % 900, F.lit(" of the lines\nThe same licence line"))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text"))
    keys = line_dedup._keys(docs, 10).repartitionByRange(8, "key", "doc_id").withColumn("part", F.spark_partition_id())
    assert keys.groupBy("key").agg(F.count_distinct("part").alias("n")).agg(F.max("n")).first()[0] > 3
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == {k: "\n".join(v) for k, v in kept_lines({r.doc_id: r.text for r in docs.collect()}).items()}
    assert got[0].count("\n") == 2 and got[899].count("\n") == 0 and got[900] == ""


def test_a_long_text_is_read_in_parts(monkeypatch):
    # Made-up lines, some longer than a part.
    text = "\n".join(f"  Line {i} " + "Wörd " * (i % 40) for i in range(60)).encode() + b"\n\n"
    data = np.frombuffer(text, np.uint8)
    keys = line_dedup._LineKeys(10)
    _, number, hashes = keys(data, np.array([0, len(data)]))
    monkeypatch.setattr(line_dedup, "SLICE_BYTES", 100)
    monkeypatch.setattr(arrays, "SLICE_BYTES", 100)
    got = keys.long_text(data)
    assert (got[0] == number).all() and (got[1] == hashes).all() and len(number) == 58  # two lines are too short


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_digests_equal_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()}
    want = {}
    for k, lines in kept_lines(texts).items():
        n = (texts[k] or "").count("\n") + 1
        want[k] = (n, n - len(lines), hashlib.sha256("\n".join(lines).encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in line_dedup.repeated_lines_removed(spark, path).collect()} == want
