"""Aligned tokens against whole texts encoded by the libraries and matched token by token."""

import collections
import os
import random

import numpy as np
import pytest

from keyledger.llm import token_alignment as alignment

# Made-up texts: characters of several bytes, byte-fallback tokens, spaces of all kinds, names of special tokens.
TEXTS = [
    "Hello  world, it's a test.", "héllo wörld 😀 日本語 🫠🫠 x", "<|endoftext|> <s> </s> <0x0A> ends", "tabs\t and\n  lines \n\n", " leading", "trailing ",
    "  ", " ", "", None, "x", "a  b  c　 d\u0085 e", "pi▁ece", "ｆｕｌｌ width ﬁ é", "\x00 nul \x7f", "“quoted” — dashes…  done", "日本語。 終わり、 です " * 3,
    "Hello world " * 40, "  ogham", "🏳️‍🌈 flag", "0123456789 12 345",
]


@pytest.fixture(scope="module")
def files():
    return alignment.read_tokenizers()


def matched(text, aligner):
    """Groups and links of a text encoded as a whole; nothing if its bytes change."""
    if not text:
        return [], []
    a, b, whole = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text), (" " + text).encode()
    spans = []
    for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
        if b"".join(table[i] for i in ids) != whole:
            return [], []
        ends = np.cumsum([len(table[i]) for i in ids]).tolist()
        spans.append(list(zip(ids, [0, *ends], ends)))
    cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [tuple([i for i, s, e in side if low <= s and e <= high] for side in spans) for low, high in zip([0, *cuts], cuts)]
    return groups, [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]


@pytest.mark.parametrize("known_pairs", [0, 20, 10**6])
def test_figures_equal_a_match_of_whole_texts(spark, files, known_pairs):
    docs = spark.createDataFrame([(k, t, "clash", 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, steps string, n int").repartition(3)
    aligned = alignment.align_tokens(docs, files)
    pairs = alignment.linked_pairs(aligned)
    figures = alignment.alignment_figures(aligned, pairs, known_pairs)
    assert (figures.selectExpr("sum(size(rare))").first()[0] == 0) == (known_pairs == 10**6)
    aligner = alignment._Aligner(files)
    want = {k: matched(t, aligner) for k, t in enumerate(TEXTS)}
    times = collections.Counter(link for _, links in want.values() for link in links)
    best = collections.Counter()
    for (_, b), n in times.items():
        best[b] = max(best[b], n)
    assert {(r.a_id, r.b_id): (r.links, r.best) for r in pairs.collect()} == {p: (n, n == best[p[1]]) for p, n in times.items()}
    for r in alignment.add_rare_pairs(figures, pairs).collect():
        groups, links = want[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (r.n, r.n_groups, r.n_links) == (1, len(groups), len(links))
        assert (r.n_best, r.count_sum) == (sum(times[x] == best[x[1]] for x in links), sum(times[x] for x in links))
    assert sum(not g for g, _ in want.values()) >= 3


def test_spans_and_decoded_bytes_agree(files, monkeypatch):
    ends = alignment._ends

    def checked(low, high, decoded, characters, size):
        found = ends(low, high, decoded, characters, size)
        assert (found == decoded).all()
        return found

    monkeypatch.setattr(alignment, "_ends", checked)
    r = random.Random(3)
    aligner = alignment._Aligner(files)
    bodies = {"".join(r.choices("abü日😀🫠.,'1 \n", k=r.randint(1, 12))).encode() for _ in range(2000)}
    aligner._encode([b for b in bodies])
    assert len(aligner.changed) == len(bodies) and not aligner.changed.any()


def test_no_documents(spark, files):
    aligned = alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), files)
    pairs = alignment.linked_pairs(aligned)
    assert pairs.count() == alignment.add_rare_pairs(alignment.alignment_figures(aligned, pairs), pairs).count() == 0


def test_documents_have_a_row_each(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = alignment.token_alignments(spark, folder).collect()
    empty = {r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").where("coalesce(text, '') = ''").collect()}
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert {r.doc_id for r in rows if r.n_a == 0} >= empty
    assert all((r.n_links == r.n_a + r.n_b - r.n_groups) and (r.groups_sha256 == "") == (r.n_a == 0) for r in rows)
