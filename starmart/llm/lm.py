"""Score documents with word counts of the whole corpus and with an attention model over subwords.

A text is a sequence of words between ASCII white space, A-Z read as a-z, and one end.  The base score
is that of add-one smoothed word frequencies.  The model's score gives each word a weighted mean of two
probabilities: the product of its subwords' under the attention model, and its share of the corpus.

Frequent words, a bounded number of them, go to every task.  All others leave it with their probability
under the attention model, and get their counts and with them their share by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.attention import AttentionModel, start_model
from starmart.llm.batches import SLICE_BYTES, add_columns, slices
from starmart.llm.bpe import Tokenizer
from starmart.llm.words import mix, split_words
from starmart.session import cut_lineage

#: Words whose counts every task holds.
FREQUENT_WORDS = 400_000
#: The attention weights are averaged over all tasks so many times; each text is trained in one of these rounds.
ROUNDS = 4
#: Tokens that a task trains at least in a round, by repeating what it has.
LEAST_TRAINED = 1 << 18
_GROUPS = 32

#: Weight of a word's share of the corpus against the attention model.
MEMORY = 0.4

_END = np.uint64(1)
_FLUSH = 1_000_000
#: Words whose tokens a Python worker remembers, about 50 bytes each.
_MOST_KNOWN = 1 << 20
#: Tokens of texts that are read together.
_SLICE_TOKENS = 1 << 20
#: Tokens that a task holds while it trains.
_TRAINED_AT_ONCE = 1_000_000
#: Probability of a word at least.
_LEAST = 1e-300


def _counted(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(hashes)
    hashes, counts = hashes[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    return hashes[first], np.add.reduceat(counts, first)


def _count(
    rows: DataFrame, column: str, keys: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], limit: int = SLICE_BYTES
) -> DataFrame:
    """`key` and `n`, the sum of the counts that `keys` gives for slices of `rows` of about `limit` bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch, column, limit):
                found = keys(part)
                if len(found[0]):
                    held.append(_counted(*found))
            if sum(len(h) for h, _ in held) > _FLUSH:
                held = [_counted(*map(np.concatenate, zip(*held)))]
                if len(held[0][0]) > _FLUSH // 2:
                    yield _batch(*held.pop())
        if held:
            yield _batch(*_counted(*map(np.concatenate, zip(*held))))

    def _batch(found: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["key", "n"])

    return rows.select(column).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def count_words(docs: DataFrame) -> DataFrame:
    """`word` (its hash) and `n` over all texts of `docs`, with one end per text."""

    def keys(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        hashes = split_words(part.column("text")).hashes
        return np.append(hashes, _END), np.append(np.ones(len(hashes), np.int64), len(part))

    return _count(docs, "text", keys).withColumnRenamed("key", "word")


class _KnownWords:
    """Tokens of words seen before, found by the words' hashes."""

    def __init__(self) -> None:
        self.hashes, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the `hashes` are not known."""
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)] != hashes

    def add(self, hashes: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> None:
        """Learn words, none of them known, in the order of their `hashes`."""
        place = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.starts = np.insert(self.starts, place, len(self.tokens) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])


#: By tokenizer; a Python worker keeps them between tasks.
_KNOWN: dict[str, _KnownWords] = {}


def encode_words(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """`docs` with the `tokens` of every text, of the type `token_type`, and how many each word has (`sizes`).

    A size is a run of bytes that add up to it, of which only the last is below 255.
    """
    width = token_type(tokenizer)

    def rows(values: np.ndarray, per_row: np.ndarray) -> pa.Array:
        """The `values` as one binary value per row."""
        ends = np.concatenate([[0], values.itemsize * np.cumsum(per_row)]).astype(np.int64)
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.large_binary(), len(per_row), buffers)

    def sums(values: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        """The sum of the `values` of each row."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(per_row)])])

    def compute(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts, fold=False)
        hashes, first, same = np.unique(words.hashes, return_index=True, return_inverse=True)
        known = _KNOWN.setdefault(tokenizer.digest, _KnownWords())
        if len(known.hashes) > _MOST_KNOWN:
            known = _KNOWN[tokenizer.digest] = _KnownWords()
        # Each new word is encoded once, and its tokens are copied to wherever it stands.
        new = known.lacks(hashes)
        data = words.data.tobytes()
        lines = [data[a:b] for a, b in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())]
        known.add(hashes[new], *tokenizer.encode_lines(b"\n".join([*lines, b""]).decode()))
        at = np.searchsorted(known.hashes, hashes)[same]
        sizes = known.sizes[at]
        place = np.arange(int(sizes.sum())) + np.repeat(known.starts[at] - np.cumsum(sizes) + sizes, sizes)
        count = words.per_row()
        full = sizes // 255 + 1
        packed = np.full(int(full.sum()), 255, np.uint8)
        packed[np.cumsum(full) - 1] = sizes % 255
        return [rows(known.tokens[place].astype(width), sums(sizes, count)), rows(packed, sums(full, count))]

    return add_columns(docs, ["text"], "tokens binary, sizes binary", lambda: compute)


def token_type(tokenizer: Tokenizer) -> np.dtype:
    """The narrowest numbers that hold every token."""
    return np.min_scalar_type(max(tokenizer.names))


def _numbers(column: pa.Array, width: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and how many each row has."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), width).astype(np.int64), np.array([len(r) // width.itemsize for r in rows], np.int64)


def _sizes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sizes of all words, and how many words each row has."""
    parts, length = _numbers(column, np.dtype(np.uint8))
    last = np.flatnonzero(parts < 255)
    total = np.cumsum(parts)[last]
    return np.diff(total, prepend=0), np.diff(np.searchsorted(last, np.cumsum(length)), prepend=0)


def _stream(column: pa.Array, end: int, width: np.dtype) -> np.ndarray:
    """The tokens of all rows with an end before, between and after them."""
    tokens, length = _numbers(column, width)
    return np.insert(tokens, np.concatenate([[0], np.cumsum(length)]), end)


def train_model(encoded: DataFrame, tokenizer: Tokenizer) -> AttentionModel:
    """Fit the attention model to all rows of `encoded` (`doc_id`, `tokens`).

    Tokens and pairs are counted over all texts.  The weights start at random.  Texts are dealt to rounds by a
    hash of their ids; in each round every task goes on with all its texts of that round, and the mean is taken.
    """
    end, size, width = tokenizer.special["<|endoftext|>"], max(tokenizer.names) + 1, token_type(tokenizer)

    def keys(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        stream = _stream(part.column("tokens"), end, width)
        return stream[:-1] * size + stream[1:], np.ones(len(stream) - 1, np.int64)

    pairs = cut_lineage(_count(encoded, "tokens", keys, _SLICE_TOKENS * width.itemsize))

    def sums(cells: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], n_cells: int) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = cells(*np.divmod(batch.column("key").to_numpy(), size))
                total = _counted(np.concatenate(found), np.tile(batch.column("n").to_numpy(), len(found))) if len(batch) else ([], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in total], names=["cell", "n"])

        rows = pairs.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        out = np.zeros(n_cells)
        out[rows.column("cell").to_numpy()] = rows.column("n").to_numpy()
        return out

    model = start_model(sums(lambda a, b: [b], size), sums)
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    for k in range(ROUNDS):
        _train_round(model, encoded.where(turn == k).select("tokens"), end, width, rate=0.01 / (k + 1))
    return model


def _train_round(model: AttentionModel, encoded: DataFrame, end: int, width: np.dtype, rate: float) -> None:
    """Replace the weights by the mean of what all tasks make of them with their rows of `encoded`."""

    start = model.for_training()

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = start.for_training()
        held, seen = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held += [_stream(part.column("tokens"), end, width) for part in slices(batch, "tokens", _SLICE_TOKENS * width.itemsize)]
            if held and (batch is None or sum(map(len, held)) > _TRAINED_AT_ONCE):
                text = np.concatenate(held)
                own.train(text, max(1, LEAST_TRAINED // len(text)) if not seen else 1, rate=rate)
                seen += len(text)
                held = []
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(np.float64) * seen
            group = TaskContext.get().partitionId() % _GROUPS
            yield pa.RecordBatch.from_pydict({"part": [group], "seen": [seen], "total": [flat.tobytes()]})

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(r) for r in rows.column("total").to_pylist())
        return pa.table({"seen": [sum(rows.column("seen").to_pylist())], "total": [total.tobytes()]})

    trained = encoded.mapInArrow(go_on, "part long, seen long, total binary")
    found = trained.groupBy("part").applyInArrow(add, "seen long, total binary").collect()
    if found:
        mean, at = sum(np.frombuffer(r.total) for r in found) / sum(r.seen for r in found), 0
        for name, w in model.weights.items():
            model.weights[name] = mean[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size


class _Scorer:
    """Everything a task needs to score texts."""

    def __init__(self, model: AttentionModel, tokenizer: Tokenizer, words: np.ndarray, counts: np.ndarray, total: int):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.model, self.total = model, max(1, total)
        self.end, self.width = tokenizer.special["<|endoftext|>"], token_type(tokenizer)

    def _subwords(self, tokens: pa.Array, sizes: pa.Array) -> np.ndarray:
        """Log probability of every word and end under the attention model."""
        tokens, length = _numbers(tokens, self.width)
        size, words = _sizes(sizes)
        size = np.insert(size, np.cumsum(words), 1)
        total = np.concatenate([[0.0], np.cumsum(self.model.score(tokens, length, self.end), dtype=np.float64)])
        stops = np.cumsum(size)
        return total[stops] - total[stops - size]

    def score(self, texts: pa.Array, tokens: pa.Array, sizes: pa.Array) -> tuple[np.ndarray, ...]:
        """Per text: words with end, and of the frequent ones the model score, number and log10 counts.

        Then row, hash and attention probability of every rare word.
        """
        found = split_words(texts)
        n = found.per_row()
        ends = np.cumsum(n)
        words = np.insert(found.hashes, ends, _END)
        rows = np.insert(found.rows, ends, np.arange(len(texts)))
        place = np.minimum(np.searchsorted(self.words, words), max(0, len(self.words) - 1))
        frequent = self.words[place] == words if len(self.words) else np.zeros(len(words), bool)
        count = np.where(frequent, self.counts[place], 0) if len(self.words) else np.zeros(len(words))
        chance = np.exp(self._subwords(tokens, sizes))
        both = (1 - MEMORY) * chance + MEMORY * count / self.total
        model = np.where(frequent, np.log10(np.maximum(both, _LEAST)), 0)
        rare = np.flatnonzero(~frequent)
        totals = [np.bincount(rows, weights=w, minlength=len(texts)) for w in (model, frequent, np.log10(count + 1))]
        return n + 1, *totals, rows[rare], words[rare], chance[rare]


_ROWS = "row long, word long, n long, doc_id long, n_tokens long, n_known long, logs double, score double, chance double"


def score_documents(docs: DataFrame, training: Column, tokenizer: Tokenizer) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`), after learning from those where `training` holds.

    Columns: `doc_id`, `n_tokens`, `n_known` (tokens that training texts have), `train_tokens`,
    `base_score` and `score`, both log10 probabilities.  A null or empty text is its end alone.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    docs = cut_lineage(encode_words(docs, tokenizer))
    seen = docs.where(training)
    counts = cut_lineage(count_words(seen))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words = head.column("word").to_numpy().view(np.uint64)
    scorer = _Scorer(train_model(seen, tokenizer), tokenizer, words, head.column("n").to_numpy(), total)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids = part.column("row").to_numpy()
                n_tokens, score, known, logs, rows, rare, chance = scorer.score(*map(part.column, ("text", "tokens", "sizes")))
                blank = np.zeros(len(rows), np.int64)
                columns = [
                    np.concatenate([ids, ids[rows]]),
                    np.concatenate([mix(ids.view(np.uint64)), rare]).view(np.int64),
                    np.concatenate([np.zeros(len(ids), np.int64), blank + 1]),
                    pa.concat_arrays([part.column("doc_id").cast(pa.int64()), pa.nulls(len(rows), pa.int64())]),
                    *(np.concatenate([c, blank.astype(c.dtype)]) for c in (n_tokens, known.astype(np.int64), logs, score)),
                    np.concatenate([np.zeros(len(ids)), chance]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[f.split()[0] for f in _ROWS.split(", ")])

    scored = docs.mapInArrow(run, _ROWS)
    joined = scored.join(counts.withColumnRenamed("n", "c"), "word", "left")
    rare = F.when(F.col("c").isNotNull(), F.col("n")).otherwise(0)
    both = (1 - MEMORY) * F.col("chance") + MEMORY * F.coalesce("c", F.lit(0)) / max(1, total)
    mixed = F.when(F.col("n") > 0, F.log10(F.greatest(both, F.lit(_LEAST)))).otherwise(0)
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + rare).alias("n_known"),
            F.sum(F.col("logs") + rare * F.log10(F.coalesce("c", F.lit(0)) + 1)).alias("logs"),
            F.sum(F.col("score") + mixed).alias("score"),
        )
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("logs") - F.col("n_tokens") * F.log10(F.lit(total + distinct + 1).cast("double"))).alias("base_score"),
            "score",
        )
    )
