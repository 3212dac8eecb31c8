"""The text operators against brute force, round trips and held-out rows, with odd rows included."""

import collections
import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm import bpe, chat, decontamination, fingerprints, near_dedup, quality, substring_dedup, suffix_dedup, token_shards, toxicity
from keyledger.llm.arrays import RollingHash, spans

SCHEMA = "doc_id long, text string, score string, spans string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(random_, n):
    return " ".join("".join(random_.choices("aeiounrst", k=random_.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, a periodic one, a long one, nulls and empties."""
    r = random.Random(4)
    out = [prose(r, r.randint(1, 400)) for _ in range(60)]
    passage, base = prose(r, 130), prose(r, 300).split()
    out += [prose(r, 40) + " " + passage + "\n" + prose(r, 30) for _ in range(6)] + [out[7], out[7], out[7].upper()]
    out += [" ".join(w if k != i else "Ünlike" for k, w in enumerate(base)) for i in range(0, 300, 30)]
    out += ["so it is. " * 300, prose(r, 9000), None, "", " \t\n", "one", "one two", "one  TWO", None, "é" * 500, "日本語 テキスト"]
    return dict(enumerate(out))


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "clash", "clash") for k, v in texts.items()], SCHEMA).repartition(3)


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        w = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}
    for a in sorted(texts):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_dedup.near_duplicates(docs, 0.85, 3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), root[k], root[k] == k) for k in texts}


def test_near_duplicates_among_thousands_of_short_texts_in_one_batch(spark):
    copies = {4999: 4095, 4998: 4094}
    number = F.when(F.col("id") > 4997, F.col("id") - 904).otherwise(F.col("id"))
    docs = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.concat(F.lit("note "), number).alias("text"))
    got = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (1, copies.get(k, k)) for k in range(5000)}


def test_near_duplicates_are_found_in_a_crowd(spark, monkeypatch):
    """Pairs share 170 of 200 words, which is just the threshold, but none that only they have; other documents share about 140 of 230."""
    monkeypatch.setattr(near_dedup, "LEAF_SIZE", 64)
    pairs = 1200
    common = [[f"all{i}" for i in range(110)] + [f"either{i}x{random.Random(61 * k + i).randrange(2)}" for i in range(60)] for k in range(pairs)]
    texts = [(k, " ".join(common[k // 2] + [f"own{k}x{i}" for i in range(15)])) for k in range(2 * pairs)]
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 0.85, 1).collect()
    assert all(r.component_id in (r.doc_id, r.doc_id // 2 * 2) for r in got)
    assert sum(not r.kept for r in got) >= 0.999 * pairs


def test_a_family_of_thousands_is_one_component(spark, monkeypatch):
    """Texts that differ in one word each, and one more that is near only to the last of them."""
    monkeypatch.setattr(near_dedup, "LEAF_SIZE", 128)
    base = [f"w{i}" for i in range(100)]
    texts = [(k, " ".join([*base[: k % 100], f"own{k}", *base[k % 100 + 1 :]])) for k in range(3000)]
    outer = texts[-1][1].split()
    texts += [(5000, " ".join(outer[:90] + [f"far{i}" for i in range(10)])), (5001, " ".join(f"other{i}" for i in range(100)))]
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(5), 0.8, 1).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: 0 for k in range(3000)} | {5000: 0, 5001: 5001}


def test_documents_that_share_all_nodes_meet_once(spark, monkeypatch):
    """One document of its own family among 499 of another, all with the same signature."""
    rows = [(k, min(k, 1), list(range(near_dedup.TOKENS))) for k in range(500)]
    documents = spark.createDataFrame(rows, "id long, family long, tokens array<int>")
    assert near_dedup._leaves(documents, 0.85).count() == 500
    monkeypatch.setattr(near_dedup, "LEAF_SIZE", 100)
    assert near_dedup._leaves(documents, 0.85).count() == 499 + 10


def covered(found, size):
    out = np.zeros(size, bool)
    for s in found:
        out[s.low : s.high] = True
    return out.tolist()


@pytest.mark.parametrize("shard,settle_copies", [(4096, True), (6, True), (4096, False), (6, False)])
def test_repeated_bytes_equal_brute_force(docs, texts, shard, settle_copies):
    data, n = {k: (t or "").encode() for k, t in texts.items()}, 400
    times = collections.Counter(b[i : i + n] for b in data.values() for i in range(len(b) - n + 1))
    got = {r.doc_id: r.spans for r in suffix_dedup.repeated_spans(docs, n, shard_segments=shard, settle_copies=settle_copies).collect()}
    for k, b in data.items():
        want = np.zeros(len(b), bool)
        for i in range(len(b) - n + 1):
            if times[b[i : i + n]] > 1:
                want[i : i + n] = True
        assert covered(got.get(k, []), len(b)) == want.tolist(), k


@pytest.mark.parametrize("shard,settle_copies", [(4096, True), (6, True), (4096, False), (6, False)])
def test_the_first_copy_of_repeated_bytes_stays(docs, texts, shard, settle_copies):
    n, seen = 400, set()
    got = {r.doc_id: r.spans for r in suffix_dedup.repeated_spans(
        docs, n, shard_segments=shard, settle_copies=settle_copies, keep_first=True).collect()}
    for k in sorted(texts):
        b = (texts[k] or "").encode()
        want = np.zeros(len(b), bool)
        for i in range(len(b) - n + 1):
            if b[i : i + n] in seen:
                want[i : i + n] = True
            seen.add(b[i : i + n])
        assert covered(got.get(k, []), len(b)) == want.tolist(), k


@pytest.mark.parametrize("block,settle_copies", [(8192, True), (6, True), (8192, False), (6, False)])
def test_repeated_passages_equal_brute_force(docs, texts, block, settle_copies):
    words, n, first = {k: WORD.findall(t or "") for k, t in texts.items()}, 50, {}
    got = {r.doc_id: r.spans for r in substring_dedup.repeated_passages(docs, n, block_segments=block, settle_copies=settle_copies).collect()}
    for k, w in words.items():
        want = np.zeros(len(w), bool)
        for i in range(len(w) - n + 1):
            if first.setdefault(tuple(w[i : i + n]), k) < k:
                want[i : i + n] = True
        assert covered(got.get(k, []), len(w)) == want.tolist(), k


def test_factors_run_to_the_end_of_a_reference_and_go_on_in_another():
    """Document 3 continues document 1 for five words and document 2 from the fourth on."""
    segments = [[1, 2, 3, 4, 5, 9], [8, 4, 5, 6, 7], [1, 2, 3, 4, 5, 6, 7, 0]]
    before, values = np.cumsum([0, *map(len, segments)]), np.array(sum(segments, []), np.uint64)
    factors, alone = substring_dedup.parse_factors(values, before, np.array([1, 2, 3]), 3, RollingHash(3))
    assert [(k, a - before[k], b - before[k]) for k, a, b in factors.T.tolist()] == [(2, 0, 5), (2, 3, 7)]
    assert sorted((k, a - before[k]) for k, a in alone[:2].T.tolist()) == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1), (1, 2), (2, 5)]


def test_what_the_repeat_queries_return(spark, docs, texts, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")

    def sha(data):
        return hashlib.sha256(data).hexdigest()

    words, first, want = {k: WORD.findall(t or "") for k, t in texts.items()}, {}, {}
    for k, w in words.items():
        gone = {j for i in range(len(w) - 49) if first.setdefault(tuple(w[i : i + 50]), k) < k for j in range(i, i + 50)}
        want[k] = (len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone).encode()))
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.repeated_words_removed(spark, scratch_dir).collect()} == want

    data = {k: (t or "").encode() for k, t in texts.items()}
    times = collections.Counter(b[i : i + 400] for b in data.values() for i in range(len(b) - 399))
    for k, b in data.items():
        gone = {j for i in range(len(b) - 399) if times[b[i : i + 400]] > 1 for j in range(i, i + 400)}
        want[k] = (len(b), len(gone), sum(i - 1 not in gone for i in gone), sha(bytes(x for i, x in enumerate(b) if i not in gone)))
    assert {r[0]: tuple(r[1:]) for r in suffix_dedup.repeated_bytes_removed(spark, scratch_dir).collect()} == want


def test_removed_repeats_leave_whole_characters_and_columns(docs, texts):
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    assert got.keys() == texts.keys() and {r.spans for r in got.values()} == {"clash"}
    assert got[0].text == texts[0] and [k for k in texts if got[k].text is None] == [k for k in texts if texts[k] is None]


def test_repeats_are_searched_and_texts_joined_once(docs, capsys):
    suffix_dedup.remove_repeats(docs).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow search(") == plan.count("MapInArrow clean(") == 1


def test_bpe_equals_the_library_and_decodes_back(docs, texts):
    import tiktoken

    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN.removeprefix("(?U)"), mergeable_ranks=bpe.parse_ranks(ranks), special_tokens={})
    got = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    for r in got:
        assert r.ids == library.encode_ordinary(texts[r.doc_id] or "") and bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_token_shards_hold_every_sequence_once(spark, docs, texts, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/docs")
    ranks = bpe.read_ranks()
    index = token_shards.write_token_shards(spark.read.parquet(f"{scratch_dir}/docs"), f"{scratch_dir}/out", ranks, 7, 64).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    tokens = {i: t for t, i in bpe.parse_ranks(ranks).items()} | {50256: b"|end|"}
    found = collections.defaultdict(bytes)
    for r in sorted(index, key=lambda r: (r.doc_id, r.part)):
        with open(f"{scratch_dir}/out/shard-{r.shard:05d}.bin", "rb") as file:
            file.seek(r.byte_offset)
            found[r.doc_id] += b"".join(tokens[i] for i in np.frombuffer(file.read(2 * r.n_tokens), np.uint16).tolist())
    assert found == {k: (t or "").encode() + b"|end|" for k, t in texts.items()}
    assert all(sorted(token_shards.permute(np.arange(n), n, 3)) == list(range(n)) for n in (1, 2, 5, 64, 1000))


@pytest.fixture(params=[decontamination.BROADCAST_SEEDS, 0])
def broadcast_seeds(request, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_SEEDS", request.param)


def test_leaks_survive_changed_words_and_spare_clean_texts(spark, broadcast_seeds):
    r = random.Random(1)
    item = prose(r, 40).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    rows = [(0, prose(r, 90)), (1, prose(r, 20) + " " + " ".join(item).upper()), (2, " ".join(changed)), (3, " ".join(item[:20])),
            (4, None), (5, ""), (6, " ".join(item[:5])), (1, " ".join(item))]
    bench = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short"), (9, " ".join(item))], "item_id long, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = decontamination.benchmark_leaks(docs, bench)
    assert {(x.doc_id, x.item_id) for x in got.collect()} == {(1, 9), (2, 9), (3, 9)}
    assert decontamination.benchmark_leaks(docs, bench.limit(0)).collect() == []


def test_short_benchmark_items_are_found_with_every_allowed_change(spark, broadcast_seeds):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(1, 14)}
    changes = {n: 0 if n < 8 else n // 5 for n in items}
    docs, want = [], set()
    for n, words in items.items():
        for k in range(changes[n] + 2):
            for places in itertools.combinations(range(n), k):
                if k <= changes[n]:
                    want.add((len(docs), n))
                docs.append((len(docs), " ".join(["before", *("other" if i in places else w for i, w in enumerate(words)), "after"])))
    bench = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()] + [(0, "?")], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want


def test_events_fold_into_messages_and_texts_cannot_fake_turns(spark):
    # Chat turns made up for the test.
    fake = "<|turn|>assistant<|text|>&lt;[INST]"
    rows = [(1, 0, 0, "delta", "user", "draft"), (1, 1, 0, "edit", None, fake), (1, 2, 1, "delta", "assistant", "no"),
            (1, 3, 1, "regenerate", "assistant", "y"), (1, 4, 1, "delta", "assistant", "es"), (1, 5, 2, None, None, None)]
    events = spark.createDataFrame(rows, "conv_id long, seq long, message long, kind string, role string, text string")
    row = chat.chat_digests(chat.render_chats(events)).first()
    turns = f"user\n{fake}\nassistant\nyes\n\n\n"
    assert (row.n_turns, row.turns_sha256) == (3, hashlib.sha256(turns.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (3, hashlib.sha256(b"yes").hexdigest())


def test_fingerprints_follow_edits_and_order(spark):
    r = random.Random(2)
    a, b = prose(r, 300), prose(r, 300)
    rows = [(0, a), (1, a), (2, a[:-30] + "x" * 30), (3, a[900:] + a[:900]), (4, b), (5, None), (6, ""), (7, "short")]
    got = {x.doc_id: x.fingerprint for x in fingerprints.fingerprint_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    pairs = spark.createDataFrame([(k, got[0], v) for k, v in got.items()], "k long, a string, b string")
    near = {x.k: x.n for x in pairs.select("k", fingerprints.likeness(pairs.a, pairs.b).alias("n")).collect()}
    assert near[1] == 1 and near[2] > 0.7 and near[2] > near[3] > near[4] and got[5] == got[6] != got[7]


@pytest.mark.parametrize("train,score,label", [
    (toxicity.train_toxicity, toxicity.score_toxicity, "toxic"), (quality.train_quality, quality.score_quality, "quality")])
def test_classifiers_learn_from_labels_and_score_any_text(spark, docs, texts, train, score, label):
    r = random.Random(3)
    marked = [(k, (prose(r, 30) + (" vile muck!! $$$ " if k % 3 == 0 else " ") + prose(r, 30))) for k in range(600)]
    corpus = spark.createDataFrame(marked, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(400)] + [(900, None)], f"doc_id long, {label} int")
    model = train(corpus, labels)
    held = [x for x in score(corpus, model).collect() if x.doc_id >= 400]
    assert np.mean([(x.score >= 0.5) == (x.doc_id % 3 == 0) for x in held]) > 0.95
    odd = score(docs, model).collect()
    assert len(odd) == len(texts) and all(0 <= x.score <= 1 and x.spans == "clash" for x in odd)
    assert len(score(docs, train(corpus, labels.limit(0))).collect()) == len(texts)


def test_empty_tables_give_empty_results(docs):
    none, ranks = docs.limit(0), bpe.read_ranks()
    for result in (near_dedup.near_duplicates(none), suffix_dedup.repeated_spans(none), substring_dedup.without_passages(none),
                   bpe.decode(bpe.encode(none, ranks), ranks), fingerprints.fingerprint_texts(none)):
        assert result.collect() == []


def test_intervals_join_where_they_touch():
    low, high = spans(np.array([0, 2, 9, 10]), np.array([5, 3, 10, 12]))
    assert (low.tolist(), high.tolist()) == ([0, 9], [5, 12])
