"""Language of every word of a text, also where languages alternate, and of the text as a whole.

A linear-chain conditional random field labels the words.  A word speaks for a language by itself (the
learned lexicon), by its first and last letters and by its letter n-grams; learned transitions tell how
readily one language follows another.  Forward-backward sums give each word's probability of each language.
Texts are cut into blocks of words whose transfer matrices are multiplied first, so that all blocks of a
batch advance together, and a very long text takes no longer than many short ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns
from starmart.llm.words import PUNCTUATION, Words, hash_runs, mix, split_words

UNKNOWN = "und"

#: Documents that the model is fitted on, about as many of each language, and stretches taken from each.
MOST_DOCUMENTS = 2_000
STRETCHES, STRETCH = 8, 12
#: Longer words aren't learned from.
LONGEST_LEARNED = 64

_BITS = 18
_AFFIXES = (1, 2, 3)
_BLOCK = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Features:
    """Weighted buckets of words: those of word i are at `firsts[i]` up to `firsts[i + 1]`."""

    buckets: np.ndarray
    values: np.ndarray
    firsts: np.ndarray


def word_features(words: Words, chosen: np.ndarray) -> Features:
    """The features of the chosen words; n-grams of a word together weigh as much as two other features."""
    starts, ends, data = words.starts[chosen], words.ends[chosen], _LOWER[words.data]
    whole = [words.hashes[chosen]]
    for k in _AFFIXES:
        whole.append(hash_runs(data, starts, np.minimum(starts + k, ends)))
        whole.append(hash_runs(data, np.maximum(ends - k, starts), ends))
    n, lengths = len(whole), ends - starts
    counts = np.stack([np.maximum(lengths - 1, 0), np.maximum(lengths - 2, 0)])
    firsts = np.concatenate([[0], np.cumsum(n + counts.sum(0))])
    buckets, values = np.empty(firsts[-1], np.uint64), np.ones(firsts[-1], np.float32)
    for k, hashes in enumerate(whole):
        buckets[firsts[:-1] + k] = mix(hashes + np.uint64(k))
    offset = firsts[:-1] + n
    for size, count in zip((2, 3), counts):
        inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place = np.repeat(starts, count) + inner
        gram = np.full(len(place), size, np.uint64)
        for k in range(size):
            gram = (gram << np.uint64(8)) | data[place + k]
        at = np.repeat(offset, count) + inner
        buckets[at] = mix(mix(gram))
        values[at] = np.repeat(1 / np.sqrt(np.maximum(count, 1)), count)
        offset = offset + count
    return Features((buckets >> np.uint64(64 - _BITS)).astype(np.int64), values, firsts)


def _normal(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


@dataclass
class Tagger:
    """Weights of the feature buckets for each language, and scores of one language after another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def speak(self, features: Features) -> np.ndarray:
        """How strongly each word speaks for each language; the strongest is 1."""
        weighed = self.weights[features.buckets] * features.values[:, None]
        scores = np.add.reduceat(weighed, features.firsts[:-1], axis=0) if len(weighed) else weighed
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def word_probabilities(self, spoken: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's probability of each language; `lengths` are the numbers of words of the texts."""
        lengths = lengths[lengths > 0]
        n_labels, step = len(self.languages), np.exp(self.transitions).astype(np.float32)
        blocks = -(-lengths // _BLOCK)
        first_block = np.cumsum(blocks) - blocks
        first_word = np.cumsum(lengths) - lengths
        place = np.arange(len(spoken)) - np.repeat(first_word, lengths) + np.repeat(first_block * _BLOCK, lengths)
        total = int(blocks.sum())
        used = np.zeros(total * _BLOCK, bool)
        used[place] = True
        used = used.reshape(total, _BLOCK)
        filled = np.ones((total * _BLOCK, n_labels), np.float32)
        filled[place] = spoken
        filled = filled.reshape(total, _BLOCK, n_labels)
        opens = np.zeros(total, bool)
        opens[first_block] = True

        def through(state: np.ndarray, t: int) -> np.ndarray:
            """States (rows of any shape) after word t of each block; padding changes nothing."""
            wide = (slice(None),) + (None,) * (state.ndim - 2)
            moved = state @ step
            if t == 0:  # nothing comes before the first word of a text
                moved[opens] = 1
            moved = moved * filled[:, t][wide]
            moved /= moved.max(axis=tuple(range(1, moved.ndim)), keepdims=True)
            return np.where(used[:, t][wide + (None,)], moved, state)

        transfer = np.broadcast_to(np.eye(n_labels, dtype=np.float32), (total, n_labels, n_labels))
        for t in range(_BLOCK):
            transfer = through(transfer, t)

        # One step per block: what enters each block from before, and from behind.
        before, behind = np.ones((2, total, n_labels), np.float32)
        deepest = np.argsort(-blocks, kind="stable")
        ranked = -blocks[deepest]
        for k in range(1, int(blocks.max(initial=0))):
            texts = deepest[: np.searchsorted(ranked, -k)]
            here = first_block[texts] + k
            before[here] = _normal(np.einsum("bi,bij->bj", before[here - 1], transfer[here - 1]))
            last = first_block[texts] + blocks[texts] - k
            behind[last - 1] = _normal(np.einsum("bij,bj->bi", transfer[last], behind[last]))

        forward = np.empty_like(filled)
        for t in range(_BLOCK):
            before = forward[:, t] = through(before, t)
        for t in reversed(range(_BLOCK)):
            forward[:, t] *= behind
            back = (behind * filled[:, t]) @ step.T
            behind = np.where(used[:, t, None], back / back.max(axis=1, keepdims=True), behind)
        return _normal(forward.reshape(-1, n_labels)[place])

    def tag(self, texts: pa.Array) -> list:
        """Language, its mean probability, and stretches of words of one language, for each text."""
        words = split_words(texts, PUNCTUATION)
        counts = words.per_row()
        if not self.languages or not len(words.hashes):
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [[]] * len(texts)]
        _, chosen, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        likely = self.word_probabilities(self.speak(word_features(words, chosen))[which], counts)
        means = np.stack([np.bincount(words.rows, weights=p, minlength=len(texts)) for p in likely.T], axis=1)
        means /= np.maximum(counts, 1)[:, None]
        names = np.array([*self.languages, UNKNOWN], object)
        best = np.where(counts > 0, means.argmax(axis=1), len(self.languages))

        label = likely.argmax(axis=1)
        change = np.ones(len(label), bool)
        change[1:] = (label[1:] != label[:-1]) | (words.rows[1:] != words.rows[:-1])
        at = np.flatnonzero(change)
        sizes = np.diff(np.append(at, len(label)))
        spans: list[list] = [[] for _ in range(len(texts))]
        for row, language, size in zip(words.rows[at].tolist(), names[label[at]], sizes.tolist()):
            spans[row].append({"language": language, "n_words": size})
        return [names[best].tolist(), np.clip(means.max(axis=1), 0, 1), spans]


def fit(features: Features, labels: np.ndarray, languages: list[str], passes: int = 4, rate: float = 0.3) -> Tagger:
    """Fit to a stream of words in which languages alternate, by gradient steps on its likelihood."""
    size, n = len(languages), len(labels)
    tagger = Tagger(languages, np.zeros((1 << _BITS, size), np.float32), np.zeros((size, size)))
    long = 64 * _BLOCK
    for done in range(passes if size > 1 else 0):
        for a in range(0, n, long):
            b = min(n, a + long)
            rows = max(1, (b - a) // _BLOCK)
            length = (b - a) // rows
            b = a + rows * length
            low, high = features.firsts[a], features.firsts[b]
            part = Features(features.buckets[low:high], features.values[low:high], features.firsts[a : b + 1] - low)
            spoken, truth = tagger.speak(part).reshape(rows, length, size), labels[a:b].reshape(rows, length)
            step = np.exp(tagger.transitions)
            ahead, behind = np.empty((rows, length, size)), np.ones((rows, length, size))
            state = ahead[:, 0] = _normal(spoken[:, 0])
            for t in range(1, length):
                state = ahead[:, t] = _normal((state @ step) * spoken[:, t])
            for t in range(length - 1, 0, -1):
                behind[:, t - 1] = _normal((behind[:, t] * spoken[:, t]) @ step.T)
            likely = _normal(ahead * behind)
            pairs = ahead[:, :-1, :, None] * step * (spoken * behind)[:, 1:, None, :]
            pairs /= pairs.sum(axis=(2, 3), keepdims=True)
            miss = (np.eye(size)[truth] - likely).reshape(-1, size)
            seen = np.zeros((size, size))
            np.add.at(seen, (truth[:, :-1], truth[:, 1:]), 1)
            pace = rate / (1 + done)
            pull = np.repeat(miss, np.diff(part.firsts), axis=0) * part.values[:, None]
            at = part.buckets[:, None] * size + np.arange(size)
            np.add.at(tagger.weights.reshape(-1), at.ravel(), (pace * pull).astype(np.float32).ravel())
            tagger.transitions += 10 * pace * (seen - pairs.sum(axis=(0, 1))) / max(1, rows * (length - 1))
    return tagger


def _stretches(texts: pa.Array) -> list[list[str]]:
    """A few stretches of words from all over each text, one per line."""
    words = split_words(texts, PUNCTUATION)
    firsts = np.concatenate([[0], np.cumsum(words.per_row())])
    out = []
    for low, high in zip(firsts, firsts[1:]):
        places = np.unique(np.linspace(low, max(low, high - STRETCH), STRETCHES).astype(int)) if high > low else []
        lines = []
        for a in places:
            spans = zip(words.starts[a : min(a + STRETCH, high)], words.ends[a : min(a + STRETCH, high)])
            lines.append(b" ".join(words.data[s:e].tobytes() for s, e in spans if e - s <= LONGEST_LEARNED).decode())
        out.append("\n".join(lines))
    return out


def train_tagger(docs: DataFrame, most: int = MOST_DOCUMENTS) -> Tagger:
    """Learn from `text` and `lang` of about `most` documents, spread evenly over languages and by a hash of their ids.

    Every word of a document is taken to be in its language.  Documents without text or language are left
    out; without any others nothing is learned, and every text stays unknown.  Short stretches of all sampled
    documents are strung together in mixed order, so that the model sees languages alternate.
    """
    known = docs.where("text is not null and lang is not null")
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    share = F.lit(most / max(1, counts.count())) / F.col("n")
    spread = F.pmod(F.xxhash64("doc_id", "lang"), F.lit(1 << 20)) / (1 << 20)
    # A tagger holds a column of weights for each language, so a table with a row for each is small.
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(counts), "lang").where(spread < share).select("text", "lang")
    made = add_columns(sample, ["text"], "stretches string", lambda: lambda texts: [_stretches(texts)])
    rows = made.select("lang", F.explode(F.split("stretches", "\n")).alias("line")).where("line != ''").toPandas()
    rows = rows.sort_values(["lang", "line"]).sample(frac=1, random_state=3)
    languages = sorted(set(rows.lang))
    if not languages:
        return Tagger([], np.zeros((1, 0), np.float32), np.zeros((0, 0)))
    words = split_words(pa.array(rows.line.tolist(), pa.string()), PUNCTUATION)
    labels = np.searchsorted(languages, rows.lang.to_numpy(str))[words.rows]
    return fit(word_features(words, np.arange(len(words.hashes))), labels, languages)


def tag_languages(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """`docs` with `language`, `language_score` and `language_spans` of each text.

    The language is the likeliest one over all words, and the score its mean probability.  The spans give
    the languages of successive words (runs of letters and digits).  A null text, or one without letters, is
    `und` with a score of 0 and no spans.  Columns of these names are replaced; repeated rows stay.
    """
    schema = "language string, language_score double, language_spans array<struct<language: string, n_words: int>>"
    tagged = add_columns(docs, [text], schema, lambda: tagger.tag)
    spoken = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return tagged.withColumns(
        {
            "language": F.when(spoken, F.col("language")).otherwise(UNKNOWN),
            "language_score": F.when(spoken, F.col("language_score")).otherwise(0.0),
            "language_spans": F.when(spoken, F.col("language_spans")).otherwise(F.array()),
        }
    )
