"""Periodic runs against a search through every stretch of short texts made up for the tests."""

import random

from starmart.llm.periodic import find_runs


def brute_force(words):
    """Every run by its definition: (first word, length, period)."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            stretch = words[start:end]
            least = next(p for p in range(1, q + 1) if all(stretch[i] == stretch[i - p] for i in range(p, len(stretch))))
            if len(stretch) >= max(6, 4 * q) and least == q:
                found.append((start, end - start, q))
            start = end - q + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    pick = random.Random(3)
    for _ in range(1500):
        words = []
        while len(words) < pick.choice([5, 40, 150]):
            part = [pick.choice("abc"[: pick.randint(1, 3)]) for _ in range(pick.randint(1, 9))]
            words += part * pick.choice([1, 1, 2, 3, 5, 9])
        yield words


def test_runs_equal_brute_force(spark):
    texts = list(made_up_texts())
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    rows = find_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        wanted = brute_force(texts[r.doc_id])
        assert [tuple(run) for run in r.runs] == wanted
        assert r.collapsed == collapse(texts[r.doc_id], wanted)


def test_odd_texts(spark):
    texts = [None, "", " \n ", "one", "A a A a A a A a", "no\x85break " * 3, "x " * 200_000, "same  same\tsame\nsame same same"]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, Runs string")
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert [len(found[i].runs) for i in range(8)] == [0, 0, 0, 0, 1, 0, 1, 1]
    assert [found[i].collapsed for i in range(8)] == ["", "", "", "one", "A a", " ".join(["no\x85break"] * 3), "x", "same"]
    assert tuple(found[6].runs[0]) == (0, 200_000, 1)
    assert find_runs(docs.limit(0)).count() == 0
