"""Corpus jobs over whole tables: near copies and word counts by brute force, classifiers on held-out rows."""

import pickle
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from starmart.llm import jaccard, lm, queries, rules
from starmart.llm.jaccard import Region
from starmart.llm.labelled import without_copies
from starmart.llm.shingles import shingle_sets, signatures

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def components(sets, percent=85):
    """Smallest id that pairs with a Jaccard similarity of `percent` % connect each id with."""
    found, parent = defaultdict(list), {i: i for i in sets}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, s in sorted(sets.items()):
        for other, both in Counter(o for g in s for o in found[g]).items():
            if 100 * both >= percent * (len(s) + len(sets[other]) - both):
                a, b = top(i), top(other)
                parent[max(a, b)] = min(a, b)
        for g in s:
            found[g].append(i)
    return {i: top(i) for i in sets}


def shingles(text, n=4):
    w = words(text)
    return {tuple(w[j : j + n]) for j in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_near_copies_equal_brute_force(spark, medium, n, percent):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text")
    sets = {r.doc_id: shingles(r.text, n) for r in docs.collect()}
    got = jaccard.join_similar(docs, n, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == components(sets, percent)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_signatures_leave_a_task_in_a_few_bytes_each():
    texts = pa.array([" ".join(f"w{i}-{k}" for i in range(3000)) for k in range(20)])
    count = len(signatures(*shingle_sets(texts))[0])
    sent = list(jaccard._signed(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), 4, 85))
    assert count > 10_000 and sum(c.nbytes for b in sent for c in b.columns) < 14 * count


def test_large_regions_are_joined_in_tiles(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 60)] + [None, "", "one two", "one two"]
    monkeypatch.setattr(jaccard, "TILE_SETS", 10)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.join_similar(docs).collect()}
    assert got == components({i: shingles(t) for i, t in enumerate(texts)})
    assert jaccard.join_similar(docs.limit(0)).count() == 0


def test_voronoi_cells_lose_no_link():
    pick = np.random.default_rng(5)
    sets = []
    for _ in range(40):
        base = pick.integers(1, 1 << 62, 80, np.uint64)
        for _ in range(12):
            copy = base.copy()
            copy[pick.integers(0, 80, pick.integers(0, 9))] = pick.integers(1, 1 << 62)
            sets.append(np.unique(copy))
    region = Region(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    wanted = components({i: set(s.tolist()) for i, s in enumerate(sets)})
    labels = region.join()
    assert len(region._cells(np.arange(len(sets)))) > 1
    assert len({(a, b) for a, b in zip(labels, wanted.values())}) == len(set(labels)) == len(set(wanted.values()))


def test_language_model_counts_equal_brute_force(spark, small):
    docs = {r.doc_id: [*words(r.text), None] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    seen = Counter(w for i, ws in docs.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    total, distinct = sum(seen.values()), len(seen)
    rows = queries.language_model_scores(spark, small).collect()
    assert len(rows) == len(docs)
    for r in rows:
        ws = docs[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in seen for w in ws), total)
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 1) / (total + distinct + 1)) for w in ws))
        assert r.score < 0


def test_tokens_are_counted_over_all_texts(spark):
    tokenizer = queries.load_tokenizer()
    texts = ["one two " * 3000, *["three four"] * 2500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = lm.train_model(lm.encode_words(docs, tokenizer), tokenizer)
    one, two, three, four = (model.inputs[tokenizer.encode(w)[0]] for w in ("one", "two", "three", "four"))
    assert (model.pairs[one, two], model.pairs[two, one], model.pairs[three, four]) == (3000, 2999, 2500)


def test_stored_tokens_are_narrow_and_whole(spark):
    tokenizer = queries.load_tokenizer()
    texts = ["One two,three one", "7" * 700 + " it's", "x \u00a0\u00a0 y<|endoftext|>z", "", None, "5" * 255 + " \u00c9t\u00e9 two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    for _ in range(2):  # the second time all words are known
        rows = lm.encode_words(docs, tokenizer).orderBy("doc_id").toArrow().combine_chunks().to_batches()[0]
        sizes, count = lm._sizes(rows.column("sizes"))
        assert count.tolist() == [len(WORD.findall(t or "")) for t in texts]
        assert sizes.tolist() == [len(tokenizer.encode(w)) for t in texts for w in WORD.findall(t or "")]
        assert [np.frombuffer(t, np.uint16).tolist() for t in rows.column("tokens").to_pylist()] == [tokenizer.encode(t) for t in texts]


def test_scores_do_not_depend_on_which_words_are_frequent(spark, small, monkeypatch):
    wanted = {r.doc_id: r.score for r in queries.language_model_scores(spark, small).collect()}
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 50)
    got = {r.doc_id: r.score for r in queries.language_model_scores(spark, small).collect()}
    assert got == pytest.approx(wanted)


def test_all_good_documents_are_trusted_text(spark, tmp_path, monkeypatch):
    spark.range(7000).selectExpr("id AS doc_id", "'some words' AS text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(7000).selectExpr("id AS doc_id", "1 AS quality").write.parquet(f"{tmp_path}/labels.parquet")
    counted, ratios = [], rules.log_ratios
    monkeypatch.setattr(rules, "log_ratios", lambda *counts: counted.extend(c.sum() for c in counts) or ratios(*counts))
    assert queries.quality_rules(spark, str(tmp_path)).count() == 7000
    assert counted == [21000, 21000]


@pytest.mark.parametrize(("job", "label"), [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, medium, job, label):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    held = job(spark, medium).where("held_out").join(labels, "doc_id").toPandas()
    usual = max(held[label].mean(), 1 - held[label].mean())
    assert (held.predicted == held[label]).mean() >= usual
    assert held.score.between(0, 1).all()


def test_short_labelled_texts_count_each(spark):
    long = "one two three four five six seven"
    rows = [("bad", 1), ("very bad", 1), ("Very  bad", 1), ("good", 0), (long, 0), (long, 0), (long + " else", 1)]
    kept = without_copies(spark.createDataFrame(rows, "text string, label int")).collect()
    short = sorted(" ".join(r.text.lower().split()) for r in kept if len(r.text.split()) < 4)
    assert short == ["bad", "good", "very bad"]
    assert sum(r.text == long for r in kept) <= 1 <= sum(r.text.startswith(long) for r in kept) <= 2
