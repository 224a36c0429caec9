"""Quality classifier: naive Bayes features under a linear support vector machine.

A document is the set of its n-grams: words and word pairs, and up to three neighbouring word shapes
(letters, digits and signs in a row, and whether a word repeats the last one).  Each n-gram's
indicator is scaled by the log ratio of its smoothed counts in the two classes, and a hinge-loss
model over the scaled indicators is fitted by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.batches import add_columns
from starmart.llm.words import distinct, hash_runs, mix, ngrams, split_words

BUCKETS = 1 << 18
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = ord("a")
_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_CLASS[ord("0") : ord("9") + 1] = ord("0")


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, and the first place of each text's buckets."""
    words = split_words(texts)
    kinds = _CLASS[words.data]
    change = np.ones(len(kinds), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[words.starts] = True
    before = np.concatenate([[0], np.cumsum(change)])
    shapes = hash_runs(kinds[change], before[words.starts], before[words.ends])
    again = np.zeros(len(shapes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    keys = []
    for kind, (source, n) in enumerate([(words.hashes, 1), (words.hashes, 2), (shapes, 1), (shapes, 2), (shapes, 3)]):
        source = source + again.astype(np.uint64) if source is shapes else source
        h, rows = ngrams(words.__class__(source, words.rows, words.starts, words.ends, words.data, words.n_rows), n)
        keys.append((rows.astype(np.uint64) << np.uint64(18)) | (mix(h + np.uint64(kind)) >> np.uint64(46)))
    keys = distinct(np.concatenate(keys)).astype(np.int64)
    return keys & (BUCKETS - 1), np.searchsorted(keys >> 18, np.arange(len(texts) + 1))


@dataclass
class Model:
    """Weights of the n-gram buckets, a bias, and the slope that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float = 3.0

    def margins(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        count = np.maximum(1, starts[1:] - starts[:-1])
        return (total[starts[1:]] - total[starts[:-1]]) / np.sqrt(count) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        """Between 0 and 1, higher where label 1 is likelier."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*indicators(texts)), -500, 500)))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 20) -> Model:
    """Fit the model to each document's buckets and its label (0 or 1).

    With no rows, or labels of one class only, every document gets that class's side of an even score.
    """
    positive = np.ones(BUCKETS)
    negative = np.ones(BUCKETS)
    for features, label in zip(rows, labels):
        (positive if label else negative)[features] += 1
    ratio = np.log(positive / positive.sum()) - np.log(negative / negative.sum())
    sign = np.where(np.asarray(labels, int) == 1, 1.0, -1.0)
    if len(set(sign)) < 2:
        return Model(np.zeros(BUCKETS), float(sign[0]) if len(sign) else 0.0)
    share = {s: len(sign) / (2 * np.count_nonzero(sign == s)) for s in (1.0, -1.0)}
    weights, bias = np.zeros(BUCKETS), 0.0
    values = [ratio[f] / np.sqrt(max(1, len(f))) for f in rows]
    square = np.array([v @ v + 1 for v in values])
    dual = np.zeros(len(rows))
    order = np.random.default_rng(5)
    for _ in range(passes):
        moved = 0.0
        for i in order.permutation(len(rows)):
            slack = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / square[i], 0.0), cost * share[sign[i]])
            if step := (new - dual[i]) * sign[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    return Model(weights * ratio, bias)


def train_quality(sample: DataFrame) -> Model:
    """Fit on `text` and `label` of a bounded sample; only the n-gram buckets leave the executors."""

    def task():
        def compute(texts):
            features, starts = indicators(texts)
            return [[features[a:b] for a, b in zip(starts, starts[1:])]]

        return compute

    rows = add_columns(sample, ["text"], "features array<int>", task).select("features", "label").toArrow()
    features = [np.asarray(f.values, np.int64) for f in rows.column("features")]
    return fit(features, rows.column("label").to_numpy())


def score_quality(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`docs` with `score double`.  Null and empty texts get the model's score for no n-grams."""
    return add_columns(docs, [text], "score double", lambda: lambda texts: [model.score(texts)])
