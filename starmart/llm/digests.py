"""Digests of rows that belong together, without gathering them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def digest_lines(rows: DataFrame, key: str, order: list[str], line: str) -> DataFrame:
    """`key` and `sha256`, in lower-case hex, of each key's `line` texts in `order`, joined by line feeds.

    The lines of a key are hashed as they stream by, so memory doesn't grow with their number.  Null lines
    count as empty ones; rows with a null key form one group.
    """
    schema = rows.select(key, F.lit("").alias("sha256")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or k != current:
                    if digest is not None:
                        keys.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = k, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update((text or "").encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, batch.schema.field(0).type), pa.array(digests, pa.string())], names=[key, "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_pydict({key: pa.array([current], batch.schema.field(0).type), "sha256": [digest.hexdigest()]})

    return rows.repartition(key).sortWithinPartitions(key, *order).select(key, line).mapInArrow(run, schema)
