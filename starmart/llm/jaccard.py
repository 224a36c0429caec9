"""Join documents whose word-shingle sets have at least a given Jaccard similarity.

The Jaccard distance is a metric, and the join works on regions around pivots.  Equal sets are one
point.  Similar points have sizes in one band or in two neighbouring ones, so each point has a place in its
own band and in the one below.  Places of a band that share a signature (see `shingles`) go to the region of
the smallest of them, and regions that share a place are one, so no similar pair is ever parted.  Within a region further
pivots make Voronoi cells: a point goes to its nearest pivot's cell, and by the triangle inequality
also to each cell that can hold a point similar to it.  Cells are joined in the same way, and
compared in full once cutting them no longer saves work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, slices
from starmart.llm.membership import rows_with_keys
from starmart.llm.shingles import PERCENT, SHINGLE, set_keys, shingle_sets, signatures, size_bands
from starmart.llm.words import mix
from starmart.operators.graph import connected_components
from starmart.session import cut_lineage

_PIVOTS = 16
_SMALL = 256
_BLOCK = 64
#: Sets and shingles that one task compares; the points of a larger region are dealt to pairs of tiles.
TILE_SETS = 4_096
TILE_SHINGLES = 2_000_000
_FLUSH = 1_000_000
#: Signatures and links leave a task in so many groups, packed into a few bytes each.
_GROUPS = 1 << 10
_PLACE_BYTES = 6
_SIGNATURE_BYTES = 5
_PACKED = "group int, signatures binary, places binary, links binary"


class Region:
    """Shingle sets as rows of a sparse matrix; shingles that only one set has are left out."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, percent: int = PERCENT):
        self.percent = percent
        self.sizes = np.diff(starts)
        order = np.argsort(hashes).astype(np.int32)
        ordered = hashes[order]
        first = np.ones(len(order), bool)
        first[1:] = ordered[1:] != ordered[:-1]
        del ordered
        columns = np.empty(len(order), np.int32)
        columns[order] = np.cumsum(first, dtype=np.int32) - 1
        keep = np.zeros(len(order), bool)
        keep[order] = ~(first & np.append(first[1:], True))
        self.columns, self.n_columns = columns[keep], int(first.sum())
        self.starts = np.concatenate([[0], np.cumsum(keep)])[starts]
        self.labels = np.arange(len(self.sizes))

    def _entries(self, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length = self.starts[sets + 1] - self.starts[sets]
        ahead = np.cumsum(length) - length
        places = np.arange(length.sum()) + np.repeat(self.starts[sets] - ahead, length)
        return np.repeat(np.arange(len(sets)), length), self.columns[places]

    def common(self, sets: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Shingles that each set has in common with each pivot."""
        rows, columns = self._entries(pivots)
        used = np.zeros(self.n_columns, bool)
        used[columns] = True
        place = np.cumsum(used) - 1
        right = np.zeros((int(used.sum()), len(pivots)), np.float32)
        right[place[columns], rows] = 1
        out = np.empty((len(sets), len(pivots)), np.int64)
        for at in range(0, len(sets), 512):
            rows, columns = self._entries(sets[at : at + 512])
            inside = used[columns]
            left = np.zeros((len(sets[at : at + 512]), len(right)), np.float32)
            left[rows[inside], place[columns[inside]]] = 1
            out[at : at + 512] = np.rint(left @ right)
        return out

    def _compare(self, sets: np.ndarray) -> None:
        """Link similar sets, comparing each pair."""
        for at in range(0, len(sets), _BLOCK):
            pivots, rest = sets[at : at + _BLOCK], sets[at:]
            common = self.common(rest, pivots)
            union = self.sizes[rest][:, None] + self.sizes[pivots][None, :] - common
            similar = 100 * common >= self.percent * union
            for k in np.flatnonzero(similar.sum(axis=0) > 1):
                joined = np.unique(self.labels[rest[similar[:, k]]])
                if len(joined) > 1:
                    mark = np.zeros(len(self.labels), bool)
                    mark[joined] = True
                    self.labels[mark[self.labels]] = joined[0]

    def join(self, sets: np.ndarray | None = None) -> np.ndarray:
        """A label per set, the same for all sets that links connect."""
        sets = np.arange(len(self.sizes)) if sets is None else sets
        cells = self._cells(sets) if len(sets) > _SMALL else []
        if cells and 2 * sum(len(c) ** 2 for c in cells) <= len(sets) ** 2:
            for cell in cells:
                self.join(cell)
        else:
            self._compare(sets)
        return self.labels

    def _cells(self, sets: np.ndarray) -> list[np.ndarray]:
        """Voronoi cells around some of the sets, with the points near their borders in each cell."""
        pivots = np.random.default_rng(len(sets)).choice(sets, _PIVOTS, replace=False)
        common = self.common(sets, pivots)
        distance = 1 - common / (self.sizes[sets][:, None] + self.sizes[pivots][None, :] - common)
        home = distance.argmin(axis=1)
        nearest = distance.min(axis=1)
        apart = 1 - self.percent / 100 + 1e-9
        cells = []
        for k in range(_PIVOTS):
            own = home == k
            if own.any():
                radius = distance[own, k].max()
                near = (distance[:, k] <= nearest + 2 * apart) & (distance[:, k] <= radius + apart)
                cells.append(sets[own | near])
        return cells


def _places(points: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """One number for each point in a band of set sizes; two that share one by chance only make a larger region."""
    return (mix(points.view(np.uint64) + mix(bands.astype(np.uint64))) >> np.uint64(64 - 8 * _PLACE_BYTES)).view(np.int64)


def _pack(numbers: np.ndarray, width: int) -> np.ndarray:
    """The lowest `width` bytes of each number."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])


def _unpack(rows: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and how many each row has."""
    data = rows.to_pylist()
    packed = np.frombuffer(b"".join(data), np.uint8).reshape(-1, width)
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :width] = packed
    return out.view("<i8").ravel(), np.array([len(d) // width for d in data], np.int64)


def _to_smallest(signature: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (signature, point), and the smallest point of each signature."""
    order = np.lexsort([points, signature])
    signature, points = signature[order], points[order]
    new = np.ones(len(order), bool)
    new[1:] = (signature[1:] != signature[:-1]) | (points[1:] != points[:-1])
    signature, points = signature[new], points[new]
    first = np.ones(len(signature), bool)
    first[1:] = signature[1:] != signature[:-1]
    return signature, points, points[first][np.cumsum(first) - 1] if len(first) else points


def _signed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Every signature with its smallest place, and the links of other places to that one.

    A signature thus leaves a task once however many places share it.  Signatures are grouped by their first
    bits, and links by those of their place.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        signature, points, peers = _to_smallest(*(np.concatenate(c) for c in zip(*held)))
        held.clear()
        alone = points == peers
        links = np.unique(np.stack([points[~alone], peers[~alone]], axis=1), axis=0)
        signature, places = signature[alone], points[alone]
        group = np.arange(_GROUPS + 1)
        ends = np.searchsorted((signature >> np.uint64(54)).astype(np.int64), group)
        link_ends = np.searchsorted(links[:, 0] >> (8 * _PLACE_BYTES - 10), group)
        columns = (
            (_pack(signature, _SIGNATURE_BYTES), ends),
            (_pack(places, _PLACE_BYTES), ends),
            (_pack(links.ravel(), _PLACE_BYTES), 2 * link_ends),
        )
        used = np.flatnonzero((np.diff(ends) > 0) | (np.diff(link_ends) > 0))
        packed = [pa.array([c[e[k] : e[k + 1]].tobytes() for k in used], pa.binary()) for c, e in columns]
        return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *packed], names=["group", "signatures", "places", "links"])

    for batch in batches:
        for part in slices(batch, "text"):
            hashes, starts = shingle_sets(part.column("text"), words)
            signature, rows, bands = signatures(hashes, starts, percent)
            held.append((signature, _places(set_keys(hashes, starts)[rows], bands)))
            if sum(len(s) for s, _ in held) >= _FLUSH:
                yield flush()
    if held:
        yield flush()


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the places that share a signature to the smallest of them, from all tasks' rows."""
    found, links = [], []
    for batch in batches:
        signature, count = _unpack(batch.column("signatures"), _SIGNATURE_BYTES)
        group = np.repeat(batch.column("group").to_numpy().astype(np.int64), count)
        found.append((signature + (group << (8 * _SIGNATURE_BYTES)), _unpack(batch.column("places"), _PLACE_BYTES)[0]))
        links.append(_unpack(batch.column("links"), _PLACE_BYTES)[0].reshape(-1, 2))
    if found:
        _, points, peers = _to_smallest(*(np.concatenate(c) for c in zip(*found)))
        apart = points != peers
        links.append(np.stack([points[apart], peers[apart]], axis=1))
        src, dst = np.concatenate(links).T
        yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], names=["point", "peer"])


def _joined(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Each set of a region, or of two of its tiles, with one set it is connected to."""
    keys, sets, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for batch in table.select(["text"]).to_batches():
        for part in slices(batch, "text"):
            hashes, starts = shingle_sets(part.column("text"), words)
            keys.append(set_keys(hashes, starts))
            sets.append(hashes)
            sizes.append(np.diff(starts))
    del table
    labels = Region(np.concatenate(sets), np.cumsum(np.concatenate(sizes)), percent).join()
    points = np.concatenate(keys)
    return pa.table({"point": points, "peer": points[labels]})


def join_similar(docs: DataFrame, words: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for each row of `docs` (`doc_id`, `text`).

    A set holds the distinct runs of `words` words, or all words of a shorter text.  Sets are similar if
    their intersection is at least `percent` % of their union.  The component of a document is the
    smallest `doc_id` that similar pairs connect it with.  Null, empty and wordless
    texts have no shingles and are components of their own.
    """
    docs = docs.select("doc_id", "text")

    def keys(texts):
        hashes, starts = shingle_sets(texts, words)
        points, bands = set_keys(hashes, starts), size_bands(np.diff(starts), percent)
        return [np.diff(starts), points, _places(points, bands), _places(points, bands - 1)]

    schema = "n_shingles long, point long, own long, below long"
    points = cut_lineage(add_columns(docs, ["text"], schema, lambda: keys).drop("text"))
    links = (
        docs.select("text")
        .mapInArrow(lambda batches: _signed(batches, words, percent), _PACKED)
        .repartition("group")
        .mapInArrow(_linked, "point long, peer long")
        .select(F.col("point").alias("src"), F.col("peer").alias("dst"))
    )
    links = cut_lineage(links.distinct())
    ends = links.select(F.col("src").alias("node")).union(links.select("dst"))
    regions = connected_components(ends, links).select(F.col("node").alias("place"), F.col("label").alias("region"))
    one = points.groupBy("point", "own", "below").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    home = F.struct(F.col("own").alias("place"), F.lit(True).alias("home"))
    places = F.explode(F.array(home, F.struct(F.col("below").alias("place"), F.lit(False).alias("home"))))
    members = one.select("doc_id", "point", "n", places.alias("at")).select("doc_id", "point", "n", "at.*")
    members = cut_lineage(members.join(regions, "place"))
    # Sets that all come from the band above meet there.
    size = members.groupBy("region").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles"), F.max("home").alias("home"))
    tiles = F.greatest(F.ceil(F.col("sets") / TILE_SETS), F.ceil(F.col("shingles") / TILE_SHINGLES))
    size = cut_lineage(size.where("home").select("region", tiles.alias("tiles")))
    own = F.pmod(F.xxhash64("point"), F.col("tiles"))
    dealt = cut_lineage(
        members.join(size, "region")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        .select("doc_id", "region", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    pairs = (
        rows_with_keys(docs, dealt, "doc_id")
        .distinct()
        .join(dealt.hint("merge"), "doc_id")
        .groupBy("region", "low", "high")
        .applyInArrow(lambda table: _joined(table, words, percent), "point long, peer long")
        .select(F.col("point").alias("src"), F.col("peer").alias("dst"))
    )
    groups = connected_components(members.select(F.col("point").alias("node")), pairs)
    grouped = points.join(groups, F.col("point") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "point").alias("group")
    )
    grouped = cut_lineage(grouped)
    first = cut_lineage(grouped.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(first, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
