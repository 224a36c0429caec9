"""Drop most rows whose key a large table lacks, before an exact join shuffles the rest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, 8 MB.  With 10 million keys about 7 % of the other rows pass, with far more nearly all do.
FILTER_BITS = 26
_MASK = (1 << FILTER_BITS) - 1


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return hashes & _MASK, (hashes >> 32) & _MASK


def key_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A Bloom filter over the `key` column: two of its bits are set for each key.

    The bits are set in Spark, and at most 2**20 numbers of 64 bits come back, however many keys there are.
    """
    hashed = F.xxhash64(key)
    places = keys.select(F.explode(F.array(hashed.bitwiseAND(_MASK), F.shiftright(hashed, 32).bitwiseAND(_MASK))).alias("at"))
    bit = F.expr("shiftleft(1L, CAST(at & 63 AS INT))")
    found = places.groupBy(F.shiftright("at", 6).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return bits


def rows_with_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The `rows` whose `key` is among the `keys`; a null key is none.

    The filter comes first and the exact join follows by shuffle, in the same way at every size.
    """
    bits = key_filter(keys, key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passes = np.ones(batch.num_rows, bool)
            for at in _places(batch.column(batch.num_columns - 1).to_numpy()):
                passes &= (bits[at >> 6] >> (at & 63)) & 1 == 1
            yield batch.filter(pa.array(passes)).select(batch.schema.names[:-1])

    likely = rows.select("*", F.xxhash64(key).alias("_hash")).mapInArrow(run, rows.schema)
    return likely.join(keys.select(key).distinct().hint("merge"), key, "left_semi")
