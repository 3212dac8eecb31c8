"""Each stage of the corpus pipeline on planted rows, and all of them in a row.

The texts, labels and the benchmark are made up for these tests.
"""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC, COPIES, LEAKS, SHARED, ODD = range(0, 300, 3), (1001, 1002), (1010, 1011), (1020, 1021), (1030, 1031, 1032, 1033)


def prose(random_, n):
    return " ".join("".join(random_.choices("aeiounrst", k=random_.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """(folder, texts by id, the shared passage)"""
    r = random.Random(8)
    texts = {k: prose(r, 30) + (" vile muck!! $$$ " if k in TOXIC else " ") + prose(r, 30) for k in range(300)}
    original, item, passage = prose(r, 120), prose(r, 30), prose(r, 120)
    changed = original.split()
    changed[60] = "another"
    texts |= {1000: original, 1001: original, 1002: " ".join(changed)}
    texts |= {1010: prose(r, 40) + " " + item + " " + prose(r, 40), 1011: item.upper()}
    texts |= {k: prose(r, 150) + "\n" + passage + "\n" + prose(r, 150) for k in SHARED}
    texts |= dict(zip(ODD, (None, None, "", " \n")))
    folder = str(tmp_path_factory.mktemp("planted"))
    rows = [(k, t, "en", None if k % 2 else "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, int(k in TOXIC)) for k in range(240)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, passage


def after(stage, spark, planted):
    docs = spark.read.parquet(f"{planted[0]}/documents.parquet")
    result = stage(spark, docs, planted[0])
    assert result.columns == docs.columns
    rows = result.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r.text for r in rows}


def test_toxic_documents_go_and_clean_ones_stay(spark, planted):
    kept = after(corpus_pipeline.drop_toxic, spark, planted)
    unlabelled = set(range(240, 300))
    assert len(unlabelled & set(TOXIC) & kept.keys()) <= 1
    assert len((unlabelled - set(TOXIC)) - kept.keys()) <= 1
    assert set(ODD) <= kept.keys()


def test_one_of_each_group_of_near_copies_stays(spark, planted):
    assert after(corpus_pipeline.drop_near_copies, spark, planted) == {k: t for k, t in planted[1].items() if k not in COPIES}


def test_shared_passages_go_and_all_documents_stay(spark, planted):
    _, texts, passage = planted
    got = after(corpus_pipeline.cut_repeats, spark, planted)
    assert got.keys() == texts.keys()
    first, later = SHARED
    assert got[first] == texts[first] and got[later] == texts[later].replace("\n" + passage + "\n", "")
    assert all(got[k] == t for k, t in texts.items() if k not in {*COPIES, later})


def test_shared_passages_of_few_bytes_go(spark):
    """60 words in under 400 bytes, once with other white space; 49 shared words are no passage. All made up."""
    r = random.Random(9)
    passage, few = " ".join("".join(r.choices("aeiounrst", k=4)) for _ in range(60)), prose(r, 49)
    own = [prose(r, 80) for _ in range(10)]
    texts = {k: f"{own[2 * k]} é{k}\n{p}\n{k}日 {own[2 * k + 1]}" for k, p in enumerate([passage, passage, passage.replace(" ", "\n "), few, few])}
    docs = spark.createDataFrame([(k, t, "en", None, len(t)) for k, t in texts.items()] + [(9, None, "en", None, 0)], SCHEMA)
    got = {row.doc_id: row.text for row in corpus_pipeline.cut_repeats(spark, docs.repartition(3), "").collect()}
    assert len(passage) < 400
    assert got == texts | {k: f"{own[2 * k]} é{k}\n\n{k}日 {own[2 * k + 1]}" for k in (1, 2)} | {9: None}


def test_documents_with_benchmark_passages_go(spark, planted):
    assert after(corpus_pipeline.drop_leaks, spark, planted) == {k: t for k, t in planted[1].items() if k not in LEAKS}


def test_all_stages_in_a_row(spark, planted):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, planted[0]).collect()}
    assert all(r.exact and r.n_tokens == len(r.ids) for r in rows.values())
    assert not rows.keys() & {*COPIES, *LEAKS} and {1000, *SHARED, *ODD} <= rows.keys()
    assert len(rows.keys() & set(TOXIC)) <= 5 and len(rows.keys() & set(range(300))) >= 190
