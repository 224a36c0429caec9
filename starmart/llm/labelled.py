"""Held-out folds and bounded samples of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns
from starmart.llm.shingles import shingle_sets
from starmart.llm.words import mix

#: Labelled documents that a model is fitted on, at most.
MOST_LABELLED = 6_000


def fold(key: str, parts: int) -> Column:
    """Which of `parts` folds a document belongs to, from the CRC-32 of its id as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> DataFrame:
    """`text` and `label` (0 or 1) of at most `most` documents, spread evenly by a hash of their ids.

    Documents without a label or text, and labels without a document, are left out.  The ids are
    few enough to broadcast, so the documents are not shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")


def _origin(texts: pa.Array) -> list[np.ndarray]:
    """A hash of each text's two smallest shingles of four words, the same for most near copies.

    A shorter text goes by all its words, and texts without words by 0.
    """
    hashes, starts = shingle_sets(texts, 4)
    first, size = starts[:-1], np.diff(starts)
    least = np.zeros((2, len(texts)), np.uint64)
    for k in range(2):
        least[k, size > k] = hashes[first[size > k] + k]
    return [np.where(size > 0, mix(least[0] + mix(least[1])), np.uint64(0)).view(np.int64)]


def without_copies(sample: DataFrame) -> DataFrame:
    """One `text` and `label` of each group of near copies, so that words of one text don't count as many."""
    marked = add_columns(sample, ["text"], "origin long", lambda: _origin)
    return marked.groupBy("origin").agg(F.min_by(F.struct("text", "label"), F.struct("text", "label")).alias("one")).select("one.*")
