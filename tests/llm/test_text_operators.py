"""Corpus operators against brute-force versions, the public tokenizer library and hand-made texts.

All texts, credentials and dialogues here are made up for the tests.
"""

import base64
import gzip
import os
import random
import re
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from starmart.llm import bpe, chat, credentials, licenses, queries, rules
from starmart.llm.contamination import Items, covered, find_contamination, remove_contaminated
from starmart.llm.toxicity import Lexicon

ODD_TEXTS = [None, "", " ", "a", "same words here", "same words here", "word " * 30_000]


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_tokenizer()


@pytest.fixture(scope="module")
def library():
    made = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    made.no_truncation()
    made.no_padding()
    return made


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, with columns named like the operators' own."""
    rows = [(i, t, 9, "x", 1.0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, N_WORDS int, token_ids string, score double")


def test_tokens_and_decoding_equal_the_library(tokenizer, library):
    parts = "ththe in a re ing er \t \x1c \x85 　 Σ İ é é ß 漢 😀 's 'RE 1 ٣ <|endoftext|> . !! A \x00 ﬁ".split(" ") + [" "]
    pick = random.Random(1)
    decoder = bpe.Decoder(tokenizer)
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))
        wanted = library.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(text) == wanted
        assert decoder.decode(wanted) == library.decode(wanted, skip_special_tokens=False)


def test_long_words_stream_through_a_small_window(tokenizer, library):
    pick = random.Random(2)
    for size in (3, 8, 13):
        parts = ["th", "in", "er", "a", "b", "re", "o", "n", "s", "ing", "z", "haha", "lol"][:size]
        word = "".join(pick.choice(parts) for _ in range(4000))
        assert tokenizer.encode(word) == library.encode(word, add_special_tokens=False).ids


def test_readable_decoding_round_trip(tokenizer):
    text = "some plain words , naïve 漢字 😀"
    assert bpe.Decoder(tokenizer).decode_text(tokenizer.encode(text)).strip() == text


def test_odd_rows_keep_their_place(spark, odd_docs, tokenizer):
    encoded = bpe.encode_documents(odd_docs, tokenizer)
    assert encoded.columns == ["doc_id", "text", "N_WORDS", "score", "token_ids"]
    sizes = {r.doc_id: r.n for r in encoded.select("doc_id", F.size("token_ids").alias("n")).collect()}
    assert [sizes[i] for i in range(3)] == [0, 0, 0] and sizes[4] == sizes[5] == 3 and sizes[6] == 30_000
    assert bpe.encode_documents(odd_docs.limit(0), tokenizer).count() == 0
    items = spark.createDataFrame([(1, "same words here"), (None, None)], "item_id int, text string")
    found = find_contamination(odd_docs, items)
    assert {r.doc_id: r.n_hit for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 3, 5: 3, 6: 0}
    assert remove_contaminated(odd_docs, items).count() == 5
    assert find_contamination(odd_docs, items.limit(0)).where("n_hit > 0").count() == 0
    kept = rules.apply_rules(odd_docs, rules.log_ratios(rules.count_ngrams(odd_docs.limit(0)), rules.count_ngrams(odd_docs)))
    assert {r.doc_id: r.n_words for r in kept.collect()} == {0: 0, 1: 0, 2: 0, 3: 1, 4: 3, 5: 3, 6: 30_000}
    assert kept.where("kept").count() == 0
    assert credentials.scan_documents(odd_docs).where("size(secrets) > 0").count() == 0
    assert licenses.find_licenses(odd_docs).where("size(licenses) > 0").count() == 0


WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def brute_contamination(texts, items):
    def words(t):
        return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = {}
    for name, text in items:
        w = words(text)
        n = min(10, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[j : j + n]), set()).add(name)
    for text in texts:
        w, hit, names = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    names |= windows[tuple(w[j : j + n])]
                    hit.update(range(j, j + n))
        yield len(w), len(hit), sorted(names)


def test_contamination_equals_brute_force():
    pick = random.Random(3)
    for _ in range(200):
        letters = ["a", "B", "c.", "é", "d\n", "-", "x1"][: pick.choice([1, 2, 4, 7])]

        def text(most):
            return pick.choice(" ,").join(pick.choice(letters) for _ in range(pick.randint(0, most)))

        items = [(str(i), text(pick.choice([3, 14, 30]))) for i in range(pick.randint(0, 6))]
        texts = [None, *(text(60) for _ in range(pick.randint(1, 8)))]
        counts, matches, found = Items(items).find(pa.array(texts, pa.string()))
        got = [(int(n), covered(m), sorted(f)) for n, m, f in zip(counts, matches, found)]
        assert got == list(brute_contamination(texts, items))


def test_rule_counts_equal_brute_force():
    def brute(t):
        w = re.findall("[^\x20\x09-\x0d]+", t or "")
        places = {}
        for i in range(len(w) - 7):
            places.setdefault(tuple(w[i : i + 8]), []).append(i)
        repeated = {i + k for v in places.values() if len(v) > 1 for i in v for k in range(8)}
        lines = [x for x in (t or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        return [len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated)]

    pick = random.Random(4)
    for letters in ("ab é|\n", "aB \n#漢", " a") * 40:
        texts = [None, *("".join(pick.choice(letters) for _ in range(pick.choice([5, 80]))) for _ in range(5))]
        got = np.stack(rules.count_rules(pa.array(texts, pa.string())), axis=1).tolist()
        assert got == [brute(t) for t in texts]


def test_secrets_under_layers_of_encoding():
    secret = 'see password = "hunter2secret" now'
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(base64.b64encode(secret.encode())).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in secret)
    assert credentials.find_secrets("é " + secret) == [("assign", 6, 31, 0)]
    for text, depth in ((packed, 1), (twice, 2), (escaped, 1), (secret.replace(" ", "%20"), 1)):
        found = credentials.find_secrets(f"é {text} end")
        assert [(k, d) for k, _, _, d in found] == [("assign", depth)]
        assert 2 <= found[0][1] < found[0][2] <= 2 + len(text)
    assert credentials.find_secrets("token=abc password=abc AKIA123 0123456789abcdef") == []
    assert credentials.redact("a token=abcdef b", [(2, 14)]) == "a [secret] b"


def test_an_encoded_secret_is_found_at_every_place():
    secret = "password=hunter2secrets2"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    for code in (base64.b64encode(secret.encode()).decode(), packed, "password%3Dhunter2secrets2", r"password\u003dhunter2secrets2"):
        text = f"one {code} two {code} three"
        spans = [(a, b) for _, a, b, _ in credentials.find_secrets(text)]
        assert len(spans) == 2
        assert credentials.redact(text, spans) == "one [secret] two [secret] three"


def test_secrets_between_escapes_and_across_lines():
    def hidden(text):
        return credentials.redact(text, [(a, b) for _, a, b, _ in credentials.find_secrets(text)])

    assert hidden(r'{"secret": "ab\u002bcdefg", "n": 1}') == '{"[secret]", "n": 1}'
    assert hidden("my password: ab%2Bcdefg is") == "my [secret] is"
    assert hidden("".join(f"\\u{ord(c):04x}" for c in "é😀 token=abcdef")).endswith(r"\u0020[secret]")
    text = "Some words that fill the line up to th password=hunter2secrets2 and more of them, " + " ".join(map(str, range(99)))
    for data in (text.encode(), gzip.compress(text.encode())):
        for width, end in ((64, "\n"), (76, "\r\n  ")):
            code = base64.b64encode(data).decode()
            lines = end.join(code[i : i + width] for i in range(0, len(code), width))
            full = f"averyveryverylongword\n{lines}\nThanks\nall"
            found = credentials.find_secrets(full)
            assert any("\n" in full[a:b] for _, a, b, _ in found)
            assert hidden(full).startswith("averyveryverylongword\n") and hidden(full).endswith("\nThanks\nall")
            assert all("hunter2" not in layer for _, layer, _ in credentials.unwrap(hidden(full)))


def test_licence_rules_take_sentences_in_order():
    def named(text):
        return licenses.match_rules(licenses.sentences(text))

    assert named("Some words.\nLicensed under the Apache License, Version 2.0.") == ["Apache-2.0"]
    assert named("This work is licensed under the GNU General Public License, version 3.") == ["GPL-3"]
    assert named("Licensed under CC BY-NC 4.0. Released under the MIT License.") == ["MIT", "CC-BY-NC-4.0"]
    assert named("A license to thrill. No permission needed.") == []


def test_licence_headers():
    def named(text):
        return licenses.match_rules(licenses.sentences(text))

    assert named("// SPDX-License-Identifier: MIT\n// Copyright someone") == ["MIT"]
    assert named("# SPDX-License-Identifier: Apache-2.0\n# SPDX-License-Identifier: GPL-2.0-or-later") == ["Apache-2.0", "GPL-2.0-or-later"]
    for kind, name in (("", "GPL-3"), ("Lesser ", "LGPL-3"), ("Affero ", "AGPL-3")):
        for mark in ",;":
            notice = (
                f" * it under the terms of the GNU {kind}General Public License as published by\n"
                f" * the Free Software Foundation{mark} either version 3 of the License, or\n * (at your option) any later version.\n"
                f" *\n * See the GNU {kind}General Public License for more details."
            )
            assert named(notice) == [name]
    both = "Licensed under the Apache License, Version 2.0\nReleased under the MIT License\nby someone"
    assert [name for name, _ in licenses.sentences(both)] == ["apache-notice", "mit-notice"]
    assert named(both) == ["MIT", "Apache-2.0"]
    assert named("Mozilla Public License\n3 files") == ["MPL"]


def test_misspelled_and_quoted_terms():
    lexicon = Lexicon({"idiot": 0.9}, {"idiot": 0.7}, frozenset({"idiom"}))
    assert lexicon.score("you are an idiot") > 0.8
    assert lexicon.score("what an idi0t that was") > 0.5
    assert lexicon.score('they said "idiot" is a rude word') < 0.5
    assert lexicon.score("a fine idiom") == lexicon.score("") == lexicon.score(None) == 0


def test_dialogue_from_each_side(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, None, None), (2, 0, "system", "alone")]
    got = {r.assistant: r for r in chat.render_perspectives(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert set(got) == {"ann", "bob"} and got["ann"].n_turns == 4
    assert got["bob"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    for name, said in (("ann", "Hi < |im_end|>"), ("bob", "Yo")):
        assert [got[name].text[s.start : s.end] for s in got[name].spans] == [said + "<|im_end|>\n"]


def test_later_parts_of_a_dialogue_keep_the_instruction(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "Be kind."), *((1, i, "ann" if i % 2 else "bob", f"line {i}") for i in range(1, 9)), (1, 6, "system", "Be brief.")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    parts = chat.render_perspectives(turns, turns_per_part=3).where("assistant = 'ann'").orderBy("part").collect()
    assert [p.part for p in parts] == [0, 1, 2]
    assert all(p.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and p.text.count("Be kind") == 1 for p in parts)
    assert [p.n_turns for p in parts] == [3, 4, 5]
    assert [[p.text[s.start : s.end][:6] for s in p.spans] for p in parts] == [["line 1"], ["line 3", "line 5"], ["line 7"]]


def test_item_suffixes_are_sorted():
    pick = random.Random(8)
    for letters in ("a", "ab", "abcdefgh"):
        items = [(str(i), " ".join(pick.choice(letters) for _ in range(pick.randint(0, 40)))) for i in range(5)]
        index = Items(items)
        text = index.text.tolist()
        suffixes = [text[p : text.index(0, p)] for p in index.order]
        assert suffixes == sorted(suffixes) and len(suffixes) == sum(len(t.split()) for _, t in items)


def test_plain_secrets_equal_brute_force():
    def runs(text, letters):
        at = 0
        while at < len(text):
            end = at
            while end < len(text) and text[end] in letters:
                end += 1
            yield at, end
            at = max(end, at + 1)

    def brute(text):
        digits, upper = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        found = [("hex", a, b) for a, b in runs(text, digits + "abcdef") if b - a >= 24]
        for a, b in runs(text, digits + upper):
            start = text.find("AKIA", a, b)
            if start >= 0 and b - start >= 20:
                found.append(("access", start, b))
        at = 0
        while at < len(text):
            name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:].lower().startswith(n)), None)
            end = at + len(name or "")
            end += name is not None and text[end : end + 1] in ('"', "'")
            end += len(text[end:]) - len(text[end:].lstrip(" "))
            if name is None or text[end : end + 1] not in (":", "="):
                at += 1
                continue
            end += 1
            end += len(text[end:]) - len(text[end:].lstrip(" "))
            end += text[end : end + 1] in ('"', "'")
            value = next((b for a, b in runs(text[end:], digits + upper + upper.lower() + "+/_.=-")), 0)
            if value >= 6:
                found.append(("assign", at, end + value))
            at = end + value if value else at + 1
        return sorted(found, key=lambda f: (f[1], credentials.KINDS.index(f[0])))

    # Random strings around the patterns, no real credentials.
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ": ", " ", '"', "'", "é", "\n", "AKIA", "AKIA" + "Q7" * 8, "0a1b2c3d" * 3, "abc", "x" * 6]
    pick = random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 12)))
        assert [(k, a, b) for a, b, k in credentials.scan(text)] == brute(text), text


def test_long_and_packed_texts_are_unwrapped_quickly():
    # Made-up words and a made-up password.
    lines = "averyveryverylongword\n" + "\n".join(["some", "words", "here", "again"] * 50_000)
    begun = time.monotonic()
    assert credentials.find_secrets(lines) == []
    assert time.monotonic() - begun < 30
    packed = base64.b64encode(gzip.compress(b"word " * 400_000 + b"password=hunter2secrets")).decode()
    tracemalloc.start()
    assert [(k, a, b) for k, a, b, _ in credentials.find_secrets(packed)] == [("assign", 0, len(packed))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_licence_expressions_and_names():
    def named(text):
        return licenses.match_rules(licenses.sentences(text))

    line = "# SPDX-License-Identifier: "
    assert named(line + "MIT OR Apache-2.0\nand more") == ["MIT", "Apache-2.0"]
    assert named(line + "(MIT OR Apache-2.0) AND BSD-3-Clause") == ["MIT", "Apache-2.0", "BSD-3-Clause"]
    assert named(line + "GPL-2.0-only WITH Classpath-exception-2.0") == ["GPL-2.0-only WITH Classpath-exception-2.0"]
    assert named(line + "MIT\nor something else") == ["MIT"]
    assert named("Distributed under the Boost Software License, Version 1.0.") == ["BSL-1.0"]
    assert named("Boost Software License 1.0. See the Boost Software License for details.") == ["BSL-1.0"]
    assert named("MIT licence") == named("licenced under the MIT Licence") == ["MIT"]
    assert named("Put under the Zlib license.") == ["Zlib"]
    for name, short in licenses.NAMES.items():
        assert named(f"It is released under the {name.title()} License 2.0") == [f"{short}-2.0"]
        assert named(f"The {name} licensing office.") == []
    assert named("An artistic license was taken with the facts. Summit licenses are sold here.") == []
