"""Toxicity scores from a weighted lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents, on top of a few plain insults.  Its terms form a
trie; a Levenshtein automaton walked along the trie finds the terms that a word equals or misses by
one letter.  Each hit counts less if the words around it quote or report it, and fully if they
address someone or hold more terms.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns
from starmart.llm.labelled import without_copies

#: Insults that count before any label is seen.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting", "imbecile", "bastard")

#: Labelled toxic documents that must hold a term, and terms kept at most.
LEAST_DOCUMENTS = 5
MOST_TERMS = 5_000
LEAST_PRECISION = 0.6

#: Terms of fewer letters must be spelled right.
SHORTEST_FUZZY = 5
#: Weight of a misspelled term before labels tell: of a plain insult, and of a learned term.
FUZZY_INSULT = 0.7
FUZZY_LEARNED = 0.2
QUOTED = 0.3
CONTEXT = 12
_MOST_KEPT = 500_000

_WORD = re.compile(r"[^\W_]+")
_TOKEN = re.compile(r"[^\W_]+|[\"“”„«»]")
_QUOTES = frozenset("\"“”„«»")
_REPORTS = frozenset("said says called calls wrote writes quote quoted quotes reported term word insult slur".split())
_ADDRESS = frozenset("you your youre yours u ur".split())


@dataclass
class Lexicon:
    """Terms with their weights (0 to 1), spelled right and misspelled, and ordinary words like them."""

    weights: dict[str, float]
    fuzzy: dict[str, float]
    ordinary: frozenset[str] = frozenset()
    trie: dict = field(init=False, repr=False)

    def __post_init__(self):
        self.trie = {}
        for term in self.weights:
            node = self.trie
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = term
        self.kept: dict[str, float] = {}
        self.live: dict[str, bool] = {}

    def _walk(self, word: str, prefix: bool) -> list[tuple[int, str]]:
        """Terms within one edit of `word` with their distance; for a prefix, any state left at its end."""
        found = []
        todo = [(self.trie, 0, 0)]
        while todo:
            node, i, edits = todo.pop()
            if i == len(word):
                if prefix:
                    return [(edits, word)]
                if "" in node and (not edits or len(node[""]) >= SHORTEST_FUZZY):
                    found.append((edits, node[""]))
            elif word[i] in node:
                todo.append((node[word[i]], i + 1, edits))
            if not edits:
                if i < len(word):
                    todo.append((node, i + 1, 1))
                for letter, child in node.items():
                    if letter:
                        todo.append((child, i, 1))
                        if i < len(word) and letter != word[i]:
                            todo.append((child, i + 1, 1))
        return found

    def near(self, word: str) -> list[tuple[int, str]]:
        """Terms that a lower-case word equals (0) or misses by one letter (1)."""
        start = word[:4]
        if start not in self.live:
            self.live[start] = bool(self._walk(start, True))
        return self._walk(word, False) if self.live[start] else []

    def weight(self, word: str) -> float:
        """Weight of the heaviest term that a lower-case word stands for; 0 if none."""
        known = self.kept.get(word)
        if known is None:
            known = self.weights.get(word)
            if known is None:
                found = [] if word in self.ordinary else self.near(word)
                known = max((self.fuzzy[term] for _, term in found), default=0.0)
            if len(self.kept) >= _MOST_KEPT:
                self.kept.clear()
            self.kept[word] = known
        return known

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": {}, "live": {}}

    def score(self, text: str | None) -> float:
        """Chance, from 0 to 1, that at least one term in the text is meant as abuse."""
        text = (text or "").lower()
        if not any(map(self.weight, set(_WORD.findall(text)))):
            return 0.0
        tokens = _TOKEN.findall(text)
        hits = [i for i, t in enumerate(tokens) if t not in _QUOTES and self.weight(t)]
        clean = 1.0
        for n, i in enumerate(hits):
            near = tokens[max(0, i - CONTEXT) : i + CONTEXT + 1]
            before = sum(t in _QUOTES for t in tokens[max(0, i - CONTEXT) : i])
            after = any(t in _QUOTES for t in tokens[i + 1 : i + CONTEXT + 1])
            quoted = (before % 2 and after) or any(t in _REPORTS for t in near)
            more = (n and i - hits[n - 1] <= CONTEXT) or (n + 1 < len(hits) and hits[n + 1] - i <= CONTEXT)
            abuse = more or any(t in _ADDRESS for t in near)
            clean *= 1 - self.weight(tokens[i]) * (QUOTED if quoted and not abuse else 1.0)
        return 1 - clean


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learn terms from `text` and `label` (1: toxic) of a bounded sample.

    Near copies count once.  A term occurs in at least `LEAST_DOCUMENTS` toxic documents and hardly in others.  A misspelled
    term weighs what the sample's own near misses of it say, and words of other documents that are
    one letter away from a term are kept as ordinary words.  Without labels the lexicon is `INSULTS`.
    """
    words = (
        without_copies(sample).select("label", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word"))
        .where("word != ''")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("clean") + 1)
    terms = (
        words.where((F.col("toxic") >= LEAST_DOCUMENTS) & (precision >= LEAST_PRECISION))
        .orderBy(F.desc("toxic"), "word")
        .limit(MOST_TERMS)
        .select("word", precision.alias("weight"))
    )
    weights = dict.fromkeys(INSULTS, 0.9) | {r.word: r.weight for r in terms.collect()}
    prior = {t: FUZZY_INSULT if t in INSULTS else FUZZY_LEARNED for t in weights}
    plain = Lexicon(weights, prior)

    def near(texts):
        return [[[t for edits, t in plain.near(w) if edits] if w not in weights else [] for w in texts.to_pylist()]]

    misses = add_columns(words, ["word"], "terms array<string>", lambda: near).where("size(terms) > 0").collect()
    toxic, clean = Counter(), Counter()
    for row in misses:
        for term in set(row.terms):
            toxic[term] += row.toxic
            clean[term] += row.clean
    fuzzy = {t: (toxic[t] + 2 * p) / (toxic[t] + clean[t] + 2) for t, p in prior.items()}
    return Lexicon(weights, fuzzy, frozenset(r.word for r in misses if r.clean))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """`docs` with `score double`; null and empty texts score 0."""
    return add_columns(docs, [text], "score double", lambda: lambda texts: [[lexicon.score(t) for t in texts.to_pylist()]])
