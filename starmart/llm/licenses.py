"""Recognise software and content licences by their sentences.

A text is cut into sentences, each sentence is normalised and mapped to the identifiers of the known
licence sentences in it, as notices on neighbouring lines need no full stops, and the sequence of identifiers is matched against ordered rules.  A rule names a
licence by the sentences that state it, in order, with other text allowed between them; the first
rule that matches takes its sentences, and the rest goes on to the next rules.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from starmart.llm.batches import add_columns

_VERSION = r",? ?\(?(?:version |v)?(\d+(?:\.\d+)*)?"
_PUBLISHED = r"(?: as published by the free software foundation)?(?:[;,] either)?"

_ID = r"[\w+-]+(?:\.[\w+-]+)*"

#: Licences that are known by their names, and their SPDX identifiers without version.
NAMES = {
    "academic free": "AFL",
    "apple public source": "APSL",
    "artistic": "Artistic",
    "blue oak model": "BlueOak",
    "boost software": "BSL",
    "business source": "BUSL",
    "common development and distribution": "CDDL",
    "common public": "CPL",
    "common public attribution": "CPAL",
    "eclipse public": "EPL",
    "educational community": "ECL",
    "elastic": "Elastic",
    "european union public": "EUPL",
    "gnu free documentation": "GFDL",
    "ibm public": "IPL",
    "isc": "ISC",
    "latex project public": "LPPL",
    "microsoft public": "MS-PL",
    "microsoft reciprocal": "MS-RL",
    "open database": "ODbL",
    "open software": "OSL",
    "openldap public": "OLDAP",
    "openssl": "OpenSSL",
    "php": "PHP",
    "postgresql": "PostgreSQL",
    "python software foundation": "PSF",
    "q public": "QPL",
    "ruby": "Ruby",
    "server side public": "SSPL",
    "sil open font": "OFL",
    "sleepycat": "Sleepycat",
    "universal permissive": "UPL",
    "w3c software": "W3C",
    "x11": "X11",
    "zlib": "Zlib",
    "zope public": "ZPL",
}
#: Names of one word only count where something is put under that licence.
_LONG = "|".join(n for n in NAMES if " " in n)
_SHORT = "|".join(n for n in NAMES if " " not in n)

#: Known licence sentences, with single spaces and straight quotes, in any case and spelling; a group is a version.
SENTENCES = {
    "spdx": rf"spdx-license-identifier: ((?:\( ?)*{_ID}(?:(?: ?\))* (?-i:AND|OR|WITH) (?:\( ?)*{_ID})*)",
    "named": rf"\b(?:({_LONG})|under the (?:terms of the )?({_SHORT})) license" + _VERSION,
    "apache-notice": r"licensed under the apache license" + _VERSION,
    "apache-copy": r"you may obtain a copy of the license at",
    "mit-notice": r"\bmit license()",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy()",
    "mit-keep": r"the above copyright notice and this permission notice shall be included()",
    "isc-grant": r"permission to use, copy, modify, and/or distribute this software for any purpose()",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification, are permitted()",
    "bsd-source": r"redistributions of source code must retain the above copyright notice()",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice()",
    "bsd-names": r"neither the name of .*? nor the names of its contributors may be used to endorse()",
    "lgpl-notice": r"gnu (?:lesser|library) general public license" + _PUBLISHED + _VERSION,
    "agpl-notice": r"gnu affero general public license" + _PUBLISHED + _VERSION,
    "gpl-notice": r"gnu general public license" + _PUBLISHED + _VERSION,
    "mpl-notice": r"mozilla public license" + _VERSION,
    "cc-notice": r"licensed under (?:a )?(?:cc|creative commons)[ -](by(?:-nc)?(?:-sa|-nd)?|zero)" + _VERSION,
    "public-domain": r"released into the public domain()",
}

#: Ordered rules: licence name, and the sentences that state it.
RULES = (
    ("{0}", ("spdx",)),
    ("{0}", ("named",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-keep")),
    ("MIT", ("mit-notice",)),
    ("ISC", ("isc-grant",)),
    ("Apache-{0}", ("apache-notice", "apache-copy")),
    ("Apache-{0}", ("apache-notice",)),
    ("AGPL-{0}", ("agpl-notice",)),
    ("LGPL-{0}", ("lgpl-notice",)),
    ("GPL-{0}", ("gpl-notice",)),
    ("MPL-{0}", ("mpl-notice",)),
    ("CC-{0}", ("cc-notice",)),
    ("public-domain", ("public-domain",)),
)

_KNOWN = {name: re.compile(pattern.replace("license", "licen[sc]e"), re.I) for name, pattern in SENTENCES.items()}
_HINT = re.compile(r"licen[sc]e|permission|redistribution|public domain", re.I)
#: A notice also ends with its line if the next one starts with a number, which is no version then.
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n\s*\n|(?<=licen[sc]e)[ \t\r]*\n(?=[ \t]*\d)", re.I)
_COMMENT = re.compile(r"^[ \t]*(?://+|#+|\*+|/\*+|--)[ \t]?", re.M)

LICENSE_COLUMNS = "licenses array<string>, license_sentences array<string>"


def _versions(name: str, match: re.Match) -> list[str]:
    """What a sentence says besides its identifier: a version, or the licences that it names."""
    said = [g for g in match.groups() if g]
    if name == "spdx":
        return re.split(" AND | OR ", " ".join(re.sub("[()]", " ", said[0]).split()))
    if name == "named":
        said[0] = NAMES[said[0].lower()]
    return ["-".join(said)]


def sentences(text: str) -> list[tuple[str, str]]:
    """Identifier and version of every known licence sentence, in order of the text.

    An SPDX expression counts once for each of its licences; an exception stays with its licence.
    """
    found = []
    for sentence in _SENTENCE.split(_COMMENT.sub("", text)):
        if _HINT.search(sentence):
            plain = " ".join(sentence.replace("’", "'").split())
            known = [(m.start(), name, m) for name, pattern in _KNOWN.items() for m in pattern.finditer(plain)]
            found += [(name, v) for _, name, m in sorted(known, key=lambda k: k[0]) for v in _versions(name, m)]
    return found


def match_rules(found: list[tuple[str, str]]) -> list[str]:
    """Names of the licences that the sentences state, in the order of the rules, each once.

    A licence named without a version is the one that another sentence names with it.
    """
    left, names = list(found), []
    for name, needed in RULES:
        while True:
            places, at = [], 0
            for wanted in needed:
                at = next((i for i in range(at, len(left)) if left[i][0] == wanted), -1) + 1
                if not at:
                    break
                places.append(at - 1)
            if len(places) < len(needed):
                break
            version = left[places[0]][1]
            names.append((name, version if name == "{0}" else version.upper()))
            left = [s for i, s in enumerate(left) if i not in places]
    versioned = {name for name, version in names if version}
    named = [n.format(v) if v else n.replace("-{0}", "") for n, v in names if v or n not in versioned]
    bare = {n for n in NAMES.values() if any(other.startswith(n + "-") for other in named)}
    return [n for n in dict.fromkeys(named) if n not in bare]


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `licenses`, and `license_sentences` found in order; both empty where there are none."""

    def compute(texts):
        found = [sentences(t) if t and _HINT.search(t) else [] for t in texts.to_pylist()]
        return [[match_rules(f) for f in found], [[name for name, _ in f] for f in found]]

    return add_columns(docs, [text], LICENSE_COLUMNS, lambda: compute)
