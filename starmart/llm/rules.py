"""Quality rules: plain counts per document, and how much its n-grams look like trusted text.

The second part compares two multinomials over hashed n-grams, one counted on trusted documents and
one on the whole corpus.  A document's log-likelihood ratio, divided by its number of n-grams, is
held against one fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, slices
from starmart.llm.words import TOKENS, mix, ngrams, split_words

BUCKETS = 1 << 16
REPEAT_WINDOW = 8
#: Mean log ratio per n-gram below which a document looks unlike trusted text.
LEAST_RATIO = -0.4

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1

RULE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def count_rules(texts: pa.Array) -> list[np.ndarray]:
    """The columns of `RULE_COLUMNS` for each text."""
    words = split_words(texts, fold=False)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n_words = words.per_row()
    first = np.concatenate([[0], np.cumsum(n_words)])
    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    word_chars = _sums(characters[words.ends] - characters[words.starts], first)

    hashes, rows = ngrams(words, REPEAT_WINDOW)
    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    if len(hashes):
        whole = np.flatnonzero(words.rows[: 1 - REPEAT_WINDOW] == words.rows[REPEAT_WINDOW - 1 :])
        keys = mix(hashes + rows.astype(np.uint64))
        ordered = np.sort(keys)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        twice = np.isin(keys, again) if len(again) else np.zeros(len(keys), bool)
        np.add.at(repeated, whole[twice], 1)
        np.add.at(repeated, whole[twice] + REPEAT_WINDOW, -1)
    inside = np.cumsum(repeated)[:-1] > 0
    lines = [_repeated_lines(t) for t in texts.to_pylist()]
    return [n_words, word_chars, _sums(_SYMBOL[words.data], offsets), lines, _sums(inside, first)]


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    tokens = split_words(texts, TOKENS)
    grams = [ngrams(tokens, n) for n in (1, 2)]
    return np.concatenate([(h >> np.uint64(48)).astype(np.int64) for h, _ in grams]), np.concatenate([r for _, r in grams])


def count_ngrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each n-gram bucket occurs in all of `docs`; every task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(_buckets(part.column(text))[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counted = docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS)
    total[counted.column("bucket").to_numpy()] = counted.column("n").to_numpy()
    return total


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Log of each bucket's share of the trusted n-grams over its share of the corpus, both smoothed.

    Without trusted text nothing is unlike it: all ratios are 0.
    """
    if not trusted.sum():
        return np.zeros(BUCKETS)
    share = (corpus + 1) / (corpus + 1).sum()
    return np.log((trusted + share * BUCKETS) / (trusted.sum() + BUCKETS)) - np.log(share)


def apply_rules(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """`docs` with `RULE_COLUMNS`, `ratio`, `base_failed` and `kept`.

    A document fails the base rules with fewer than 20 words, or with over 30 % of its words in
    passages of eight words that it repeats.  The others are kept if their n-grams are, on average,
    no less likely in trusted text than `LEAST_RATIO` allows.  A null text has no words.
    """

    def compute(texts):
        grams, rows = _buckets(texts)
        total = np.bincount(rows, weights=ratios[grams], minlength=len(texts))
        return [*count_rules(texts), total / np.maximum(1, np.bincount(rows, minlength=len(texts)))]

    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        add_columns(docs, [text], f"{RULE_COLUMNS}, ratio double", lambda: compute)
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("ratio") >= LEAST_RATIO))
    )
