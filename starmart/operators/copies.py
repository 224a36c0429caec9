"""Find the few rows of a large table that share a key with others, and leave the rest where they are.

A filter holds one bit for the hash of each wanted key, `FILTER_BITS` bits in all however many keys there are, and
goes to every task.  A row whose bit is not set has none of the keys, so only the others are shuffled and compared
exactly.  A full filter costs time but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import cut_lineage

#: Bits of a filter, 64 to a row: at most 2**20 small rows go to a task.
FILTER_BITS = 1 << 26
#: Keys that one task counts.
COUNTED_KEYS = 1 << 18


def _place(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(FILTER_BITS - 1))


def _filter(hashes: DataFrame) -> DataFrame:
    """The bits of all `_hash`; computed once, however often it is used."""
    places = hashes.select(_place(F.col("_hash")).alias("_at"))
    bit = F.expr("shiftleft(1L, CAST(_at & 63 AS INT))")
    return cut_lineage(places.groupBy(F.shiftright("_at", 6).alias("_slot")).agg(F.bit_or(bit).alias("_bits")))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """A filter of all values of `key` in `keys`."""
    return _filter(keys.select(F.xxhash64(key).alias("_hash")))


def _key_counts(rows: DataFrame, key: str) -> DataFrame:
    """How often each hash of a `key` occurs, counted in as many tasks as the `rows` need.

    Most keys occur once, so counts before the shuffle would take memory for every key and save nothing.
    """
    hashes = rows.select(F.xxhash64(key).alias("_hash"))
    dealt = hashes.repartition(rows.count() // COUNTED_KEYS + 1, "_hash")
    return dealt.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))


def repeated_filter(rows: DataFrame, key: str) -> DataFrame:
    """A filter of the values of `key`, NULL included, that stand in more than one of the `rows`."""
    return _filter(_key_counts(rows, key).where("_n > 1"))


def split_rows(rows: DataFrame, found: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows that may have a key of the filter `found`, and those that certainly have none."""
    at = _place(F.xxhash64(rows[key]))
    bit = F.call_function("shiftright", F.col("_bits"), at.bitwiseAND(F.lit(63)).cast("int"))
    is_set = (F.shiftright(at, 6) == F.col("_slot")) & (bit.bitwiseAND(F.lit(1)) == 1)
    return rows.join(F.broadcast(found), is_set, "left_semi"), rows.join(F.broadcast(found), is_set, "left_anti")


def unsigned_zeros(rows: DataFrame) -> DataFrame:
    """`rows` with 0.0 for -0.0, which it equals, as `distinct` returns them."""
    kinds = dict(rows.dtypes)
    floats = {c: F.col(f"`{c}`") + F.lit(0.0).cast(kinds[c]) for c in rows.columns if kinds[c] in ("double", "float")}
    return rows.withColumns(floats) if floats else rows


def distinct_by_key(rows: DataFrame, key: str, found: DataFrame | None = None) -> DataFrame:
    """`rows.distinct()`, shuffling whole rows only where several have the same `key`.

    `found` is a filter of at least all repeated keys, if there is one already.
    """
    again, once = split_rows(rows, repeated_filter(rows, key) if found is None else found, key)
    return unsigned_zeros(once).unionByName(again.distinct())


def without_keys(rows: DataFrame, keys: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """The `rows` whose `key` is not among the `keys`, of which `found` is the filter; a NULL is among none."""
    likely, others = split_rows(rows, found, key)
    return others.unionByName(likely.join(keys, key, "left_anti"))
