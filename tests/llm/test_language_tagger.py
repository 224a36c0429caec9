"""Word languages: forward-backward against a sum over all labelings, held-out documents, mixed texts."""

import itertools

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import language, queries
from starmart.llm.labelled import fold


def test_probabilities_equal_a_sum_over_all_labelings(monkeypatch):
    pick = np.random.default_rng(2)
    tagger = language.Tagger(["a", "b", "c"], np.zeros((1, 3)), pick.normal(size=(3, 3)))
    lengths = np.array([5, 0, 1, 7, 2])
    spoken = pick.uniform(0.1, 1, (lengths.sum(), 3))
    wanted, done = [], 0
    for n in lengths:
        total = np.zeros((n, 3))
        for labels in itertools.product(range(3), repeat=int(n)):
            p = np.prod([spoken[done + i, k] for i, k in enumerate(labels)])
            p *= np.exp(sum(tagger.transitions[a, b] for a, b in zip(labels, labels[1:])))
            total[np.arange(n), labels] += p
        wanted.append(total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300))
        done += n
    for block in (1, 2, 3, 64):
        monkeypatch.setattr(language, "_BLOCK", block)
        assert tagger.word_probabilities(spoken, lengths) == pytest.approx(np.concatenate(wanted), abs=1e-5)


def test_held_out_documents_and_mixed_texts(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held = queries.document_languages(spark, medium).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (held.lang_pred == held.lang).mean() > 0.97
    assert held.score.between(0, 1).all()

    tagger = language.train_tagger(docs.where(fold("doc_id", 3) != 1))
    parts = {r.lang: r.text for r in docs.where(fold("doc_id", 3) == 1).where("length(text) > 2000").collect()}
    (a, first), (b, second) = sorted(parts.items())[:2]
    n = len(language.split_words(pa.array([first]), language.PUNCTUATION).hashes)
    spans = tagger.tag(pa.array([f"{first} {second}"]))[2][0]
    labels = [s["language"] for s in spans for _ in range(s["n_words"])]
    assert np.mean([x == a for x in labels[:n]]) > 0.9 and np.mean([x == b for x in labels[n:]]) > 0.9


def test_odd_texts_and_no_training_text(spark):
    texts = [None, "", "123 -- !", "x", "one two " * 50_000, "漢字"]
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, Language int")
    untaught = language.tag_languages(docs, language.train_tagger(docs)).collect()
    assert {(r.language, r.language_score) for r in untaught} == {("und", 0.0)}
    taught = language.train_tagger(docs.selectExpr("doc_id", "text", "'xx' AS lang"))
    found = {r.doc_id: (r.language, round(r.language_score, 6)) for r in language.tag_languages(docs, taught).collect()}
    assert found == {0: ("und", 0), 1: ("und", 0), 2: ("und", 0), 3: ("xx", 1), 4: ("xx", 1), 5: ("xx", 1)}
    assert language.tag_languages(docs.limit(0), taught).count() == 0
