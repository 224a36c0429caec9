"""Byte-pair encoding and decoding of whole texts in constant memory.

Encoding is a streaming transducer.  Whether a pair merges depends on what follows it only through
pairs that merge earlier in the merge list, so the list itself bounds how far ahead any token can
look.  The transducer keeps one window of a word, merges it, and emits its leading tokens once that
many symbols follow them.  Words that fit in one window are merged side by side, many at a time.  Decoding feeds the tokens' bytes to a state machine that turns bytes into
text and holds back an unfinished character.

The file format is the JSON of the `tokenizers` library for a lower-casing BPE whose words end in an
end-of-word suffix; results equal that library's.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from starmart.llm.batches import add_columns

#: What separates words: Unicode white space.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_PIECE = 1 << 16
#: Words of text whose unknown ones are merged together.
_RUN = 1 << 18
_LONGEST_KEPT = 64
_MOST_KEPT = 200_000
_NEVER = 1 << 60

#: Tokens of short words seen before, by tokenizer; a Python worker keeps them between tasks.
_SEEN: dict[str, dict[str, tuple[int, ...]]] = {}


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


class Tokenizer:
    """Vocabulary and merge list of a tokenizer file; small enough to send with every task."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            content = f.read()
        self.digest = hashlib.sha256(content).hexdigest()
        spec = json.loads(content)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: t for t, i in (vocab | self.special).items()}
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + self.suffix] for s in symbols]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.words_and_lines = regex.compile(f"(?:{split['pattern']['Regex']})|\\n")
        self.specials = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self.ranks: dict[tuple[int, int], int] = {}
        self.made: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[vocab[a], vocab[b]] = rank
            self.made.append(vocab[a + b])
        keys = np.array([a << 32 | b for a, b in self.ranks])
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], np.array(list(self.ranks.values()))[order]
        self._measure()
        self._recall()

    def _recall(self) -> None:
        self.kept = _SEEN.setdefault(self.digest, {})

    def _measure(self) -> None:
        """How many symbols each token spans, and how many after it can still change it.

        A merge (a, b) can be undone from the right only if an earlier merge takes b, or a part of b
        or of a that ends there, together with what follows; that merge again depends only on still
        earlier ones.  One pass in merge order therefore gives every token its lookahead.
        """
        width = dict.fromkeys([*self.inner, *self.final], 1)
        forming = dict.fromkeys(width, 0)
        leaving = dict.fromkeys(width, 0)
        for (a, b), rank in self.ranks.items():
            made = self.made[rank]
            width[made] = width[a] + width[b]
            ahead = max(forming[b], leaving[b], forming[a] - width[b])
            forming[made] = max(forming.get(made, 0), ahead)
            leaving.setdefault(made, 0)
            leaving[a] = max(leaving[a], width[b] + ahead)
        self.width = width
        self.lookahead = {t: max(forming[t], leaving[t]) for t in width}
        self.window = max(self.lookahead.values()) + max(width.values())

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "kept"}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._recall()

    def merge(self, tokens: list[int]) -> list[int]:
        """Join the pair that stands first in the merge list, leftmost first, until none is left."""
        rank_of = self.ranks.get
        ranks = [rank_of(pair, _NEVER) for pair in zip(tokens, tokens[1:])]
        while ranks and (rank := min(ranks)) < _NEVER:
            i = ranks.index(rank)
            tokens[i : i + 2] = [self.made[rank]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), _NEVER)
        return tokens

    def stream(self, symbols: Iterable[int]) -> Iterator[int]:
        """The tokens of one word, each as soon as no later symbol can change it."""
        symbols = iter(symbols)
        window: list[int] = []
        while more := list(islice(symbols, 2 * self.window - len(window))):
            window += more
            if len(window) < 2 * self.window:
                break
            done = 0
            for token in self.merge(window[:]):
                end = done + self.width[token]
                if end + self.lookahead[token] > len(window):
                    break
                yield token
                done = end
            window = window[done:]
        yield from self.merge(window)

    def _rank(self, tokens: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the merge list of the pairs that start at `at`; _NEVER for none and across words."""
        after = np.minimum(at + 1, len(tokens) - 1)
        keys = tokens[at] << 32 | tokens[after]
        found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        joined = (self.pairs[found] == keys) & (word[at] == word[after]) & (after > at)
        return np.where(joined, self.pair_ranks[found], _NEVER)

    def _merge_all(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """`merge` for many words side by side: each pass joins one pair in every word that has one."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        last = np.cumsum(sizes) - 1
        tokens = np.array(self.inner)[data]
        tokens[last] = np.array(self.final)[data[last]]
        word = np.repeat(np.arange(len(words)), sizes)
        ranks = self._rank(tokens, word, np.arange(len(tokens)))
        made = np.array(self.made)
        finished = []
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            going = least < _NEVER
            finished.append((word[~going], tokens[~going]))
            word, tokens, ranks, least = word[going], tokens[going], ranks[going], least[going]
            hits = np.flatnonzero(ranks == least)
            hits = hits[np.diff(word[hits], prepend=-1) != 0]
            tokens[hits] = made[ranks[hits]]
            stay = np.ones(len(word), bool)
            stay[hits + 1] = False
            word, tokens, ranks = word[stay], tokens[stay], ranks[stay]
            hits -= np.arange(len(hits))
            near = np.concatenate([hits, hits[hits > 0] - 1])
            ranks[near] = self._rank(tokens, word, near)
        owner = np.concatenate([w for w, _ in finished])
        order = np.argsort(owner, kind="stable")
        flat = np.concatenate([t for _, t in finished])[order].tolist()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        return [tuple(flat[a:b]) for a, b in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> dict[str, tuple[int, ...]]:
        """Tokens of each of `words`, which are cut as the split pattern does or special."""
        found, short, data = {}, [], []
        for word in words:
            symbols = word.encode("utf-8", "replace")
            if word in self.special:
                found[word] = (self.special[word],)
            elif len(symbols) < 2 * self.window:
                short.append(word)
                data.append(symbols)
            else:
                found[word] = tuple(self.stream(chain(map(self.inner.__getitem__, symbols[:-1]), [self.final[symbols[-1]]])))
        if short:
            found.update(zip(short, self._merge_all(data)))
        _keep(self.kept, found)
        return found

    def _tokens(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """Tokens of each word that `_cut` gave; the new ones are merged together."""
        found = list(map(self.kept.get, words))
        if None not in found:
            return iter(found)
        new = self._learn({w for w, f in zip(words, found) if f is None})
        return (new[w] if f is None else f for w, f in zip(words, found))

    def _plain(self, text: str, words: regex.Pattern) -> list[str]:
        """What `words` finds in a text without special tokens."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Only a capital sigma has a lower case that depends on its neighbours, which the tokenizer ignores.
        return words.findall(text.replace("\u03a3", "\u03c3").lower())

    def _cut(self, text: str, lines: bool = False) -> list[str]:
        """Words and special tokens of a text, and with `lines` its line feeds."""
        words = self.words_and_lines if lines else self.words
        out: list[str] = []
        at = 0
        if any(s in text for s in self.special):
            for m in self.specials.finditer(text):
                out += [*self._plain(text[at : m.start()], words), m[0]]
                at = m.end()
        return out + self._plain(text[at:], words)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of a whole text; null counts as empty."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each whole text, a bounded run of text at a time."""
        out: list[list[int]] = [[] for _ in texts]
        run: list[tuple[list[int], int]] = []
        words: list[str] = []

        def flush() -> None:
            found = self._tokens(words)
            for ids, n in run:
                ids.extend(chain.from_iterable(islice(found, n)))
            run.clear()
            words.clear()

        for ids, text in zip(out, texts):
            for piece in _pieces(text or ""):
                cut = self._cut(piece)
                run.append((ids, len(cut)))
                words += cut
                if len(words) >= _RUN:
                    flush()
        flush()
        return out

    def encode_lines(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all lines of `text`, each taken as a text of its own, and how many each line has.

        Every line ends with a line feed, whose token nothing else has and which merges with nothing.
        """
        tokens = np.fromiter(chain.from_iterable(self._tokens(self._cut(text, lines=True))), np.int64)
        ends = np.flatnonzero(tokens == self.final[ord("\n")])
        return np.delete(tokens, ends), np.diff(ends, prepend=-1) - 1


def _keep(kept: dict[str, tuple[int, ...]], new: dict[str, tuple[int, ...]]) -> None:
    """Remember short words; when there are too many, forget the earlier ones."""
    if len(kept) + len(new) > _MOST_KEPT:
        kept.clear()
    kept.update((k, v) for k, v in islice(new.items(), _MOST_KEPT) if len(k) <= _LONGEST_KEPT)


def _pieces(text: str) -> Iterator[str]:
    """`text` in parts that end at white space."""
    at = 0
    while len(text) - at > _PIECE:
        gap = _SPACE.search(text, at + _PIECE)
        stop = gap.end() if gap else len(text)
        yield text[at:stop]
        at = stop
    yield text[at:]


class Decoder:
    """Token ids back to text.

    As the tokenizer file names no decoder, `decode` gives what its library gives: the tokens' own
    names with spaces between.  `decode_text` gives readable text: end-of-word marks become spaces.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.names = {i: name.encode() for i, name in tokenizer.names.items()}
        byte = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
        special = set(tokenizer.special.values())
        suffix = tokenizer.suffix
        self.raw = {
            i: name.encode() + b" "
            if i in special
            else b"".join(byte[c] for c in name.removesuffix(suffix)) + b" " * (name.endswith(suffix))
            for i, name in tokenizer.names.items()
        }

    @staticmethod
    def _run(parts: Iterator[bytes], between: bytes) -> str:
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        out, gap = [], b""
        while block := list(islice(parts, _PIECE)):
            out.append(machine.decode(gap + between.join(block)))
            gap = between
        return "".join([*out, machine.decode(b"", True)])

    def decode(self, ids: Iterable[int]) -> str:
        return self._run(map(self.names.__getitem__, ids), b" ")

    def decode_text(self, ids: Iterable[int]) -> str:
        return self._run(map(self.raw.__getitem__, ids), b"")


def encode_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """`docs` with `token_ids array<int>`: the tokens of the whole text, none for a null or empty one.

    Rows are independent: repeated rows stay, an empty table stays empty.
    """

    def task():
        return lambda texts: [tokenizer.encode_all(texts.to_pylist())]

    return add_columns(docs, [text], "token_ids array<int>", task)


def round_trip_documents(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """`docs` with `token_ids` and, decoded from them in the same task, `decoded` (token names)."""

    def task():
        decode = Decoder(tokenizer).decode

        def compute(texts):
            ids = tokenizer.encode_all(texts.to_pylist())
            return [ids, [decode(i) for i in ids]]

        return compute

    return add_columns(docs, [text], "token_ids array<int>, decoded string", task)


def decode_documents(docs: DataFrame, tokenizer: Tokenizer, names: bool = True) -> DataFrame:
    """`docs`, which have `token_ids`, with `decoded string`: token names joined by spaces, or readable text.

    A null list decodes to the empty text.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(tokenizer)
        decode = decoder.decode if names else decoder.decode_text
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.slice(row, 1)
                ids = part.column("token_ids")[0]
                text = decode(ids.values.to_numpy().tolist() if ids.is_valid else ())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([text])], names=[*part.schema.names, "decoded"])

    docs = docs.drop("decoded")
    return docs.mapInArrow(decode_batches, StructType([*docs.schema, StructField("decoded", StringType())]))
