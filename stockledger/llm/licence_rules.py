"""Licence detection by known sentences and ordered rules over them.

Licence notices are edited by filling in names and by changing a few set
phrases. Known phrases are found however their lines are wrapped or commented
out, and mapped to identifiers. A licence is recognised where the identifiers
follow one of its rules in order, so a long licence with an extra sentence is
still found, and variants differ by the sentences that they add or leave out.
SPDX tags name theirs directly. Notices that say that a licence does not apply
are left out.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of licences that have no versions, normalised, by identifier.
PLAIN_NAMES = {
    "MIT": ("mit license", "mit x11 license", "expat license"),
    "MIT-0": ("mit 0", "mit 0 license", "mit no attribution license", "mit no attribution"),
    "BSD-2-Clause": ("bsd 2 clause", "bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "freebsd license"),
    "BSD-3-Clause": ("bsd 3 clause", "bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"),
    "BSD-4-Clause": ("bsd 4 clause", "bsd 4 clause license", "4 clause bsd license", "original bsd license"),
    "ISC": ("isc license",),
    "Zlib": ("zlib license", "zlib libpng license"),
    "Unlicense": ("unlicense",),
}

#: Names of licences that have versions, by the beginning of their identifiers, which stands alone where no version is named.
VERSIONED_NAMES = {
    "Apache": ("apache license", "apache software license", "apache"),
    "GPL": ("gnu general public license", "general public license", "gnu gpl", "gpl"),
    "LGPL": ("gnu lesser general public license", "gnu library general public license", "lesser general public license", "gnu lgpl", "lgpl"),
    "AGPL": ("gnu affero general public license", "affero general public license", "gnu agpl", "agpl"),
    "MPL": ("mozilla public license", "mpl"),
    "EPL": ("eclipse public license", "epl"),
    "EUPL": ("european union public license", "eupl"),
    "BSL": ("boost software license",),
    "OFL": ("sil open font license", "open font license"),
    "Artistic": ("artistic license",),
    "CC0": ("cc0", "creative commons zero"),
    "CC-BY": ("cc by", "creative commons attribution"),
    "CC-BY-SA": ("cc by sa", "creative commons attribution share alike"),
    "CC-BY-NC": ("cc by nc", "creative commons attribution non commercial"),
    "CC-BY-ND": ("cc by nd", "creative commons attribution no derivatives"),
    "CC-BY-NC-SA": ("cc by nc sa", "creative commons attribution non commercial share alike"),
    "CC-BY-NC-ND": ("cc by nc nd", "creative commons attribution non commercial no derivatives"),
}

#: Beginnings of sentences in licence texts, normalised, and their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit-grant",
    "the above copyright notice and this permission notice shall be included": "mit-notice",
    "the software is provided as is without warranty of any kind": "mit-warranty",
    "redistribution and use in source and binary forms with or without modification": "bsd-grant",
    "redistributions of source code must retain the above copyright notice": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display": "bsd-advertising",
    "neither the name of": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose": "isc-grant",
    "you may not use this file except in compliance with the license": "apache-terms",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-header",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "anyone is free to copy modify publish use compile sell or distribute this software": "unlicense-freedom",
    "this software is provided as is without any express or implied warranty": "zlib-warranty",
    "permission is granted to anyone to use this software for any purpose": "zlib-grant",
    "the origin of this software must not be misrepresented": "zlib-origin",
}

#: Licences by the sentences that must follow each other; the first rule that matches wins.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT-0", ("mit-grant", "mit-warranty")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("under Apache-2.0", "apache-terms")),
    ("MPL-2.0", ("mpl-header",)),
    ("Unlicense", ("unlicense-grant", "unlicense-freedom")),
    ("Unlicense", ("unlicense-grant",)),
    ("Zlib", ("zlib-warranty", "zlib-grant", "zlib-origin")),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
)

#: Unknown sentences allowed between two sentences of a rule.
GAP = 2

_GAP = r"[\W_]+"
_MONTHS = "january|february|march|april|may|june|july|august|september|october|november|december"


def _phrase(words: str, gap: str = _GAP) -> str:
    """A pattern for the words with any white space, marks and comment signs between them."""
    return gap.join(words.split()).replace("license", "licen[cs]e")


def _names(table: dict[str, tuple[str, ...]]) -> str:
    """A pattern for the names of a table, the longest first, with or without gaps."""
    return "|".join(_phrase(name, r"[\W_]*") for name in sorted(chain(*table.values()), key=len, reverse=True))


def _compact(name: str) -> str:
    return re.sub(_GAP, "", name.lower()).replace("licence", "license")


_PLAIN = {_compact(name): licence for licence, names in PLAIN_NAMES.items() for name in names} | {"mit": "MIT"}
_VERSIONED = {_compact(name): licence for licence, names in VERSIONED_NAMES.items() for name in names}
#: Names that mean a licence without a version, too; "apache" alone doesn't.
_UNMISTAKABLE = re.compile("license|gpl$|^mpl$|^eupl$|^creativecommons|^cc")

#: Sentences end at a mark before white space, or at a line without words.
_END = re.compile(r"[.!?:;](?=\s|$)|\n[^\w\n]*(?=\n|$)")
_HINT = re.compile(
    "licen[cs]e|permission|redistribution|free software|unencumbered|(?:licen[cs]ed|released|distributed|available|published)[\\W_]+under", re.I
)
_NAME = (
    rf"(?:(?P<plain>{_names(PLAIN_NAMES)}|mit(?=[ \t]*(?:[^\w\s-]|$|\n|(?:and|or)\b)))"
    rf"|(?P<versioned>{_names(VERSIONED_NAMES)})(?:(?:{_GAP}(?:international|unported|public{_GAP}license|license))*"
    rf"[\W_]*(?:version|ver|v)?[\W_]*(?P<version>\d(?:\.\d)?))?)(?![^\W_])"
)
_KNOWN = re.compile(
    rf"\b(?:(?P<under>licen[cs]ed|released|distributed|available|published){_GAP}under{_GAP}(?:(?:the|a){_GAP})?(?:terms{_GAP}of{_GAP})?(?:either{_GAP})?(?:of{_GAP})?(?:the{_GAP})?{_NAME}"
    rf"|(?P<sentence>{'|'.join(map(_phrase, SENTENCES))})(?![^\W_]))",
    re.I,
)
#: Another licence after one that a notice names.
_ALSO = re.compile(rf"[\W_]*\b(?:and|or)\b{_GAP}(?:(?:or|the){_GAP})*{_NAME}", re.I)
#: The title of a licence text: its name, version and date.
_TITLE = re.compile(
    rf"\b(?P<name>{'|'.join(_phrase(name) for names in VERSIONED_NAMES.values() for name in names[:1] if name.endswith('license'))})"
    rf"{_GAP}version{_GAP}(?P<version>\d(?:\.\d)?),?{_GAP}(?:\d+{_GAP})?(?:{_MONTHS}){_GAP}\d{{4}}\b",
    re.I,
)
#: Words that deny what follows them closely.
_DENIED = re.compile(r"(?:\b(?:not|never|neither|nor|no longer)|n['\u2019]t)(?:\s+\w+){0,2}\s*$", re.I)
_TAG = re.compile(r"SPDX-Licen[cs]e-Identifier:[ \t]*(\(*[a-z0-9][\w.+-]*(?:\)*[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9][\w.+-]*)*)", re.I)
_IDENTIFIERS = {name.lower(): name for name in (*PLAIN_NAMES, *VERSIONED_NAMES)}
_GNU = re.compile(
    rf"\b{_phrase('is free software you can redistribute it and or modify it under the terms of the gnu')}{_GAP}"
    rf"(?:(?P<kind>lesser|library|affero){_GAP})?{_phrase('general public license')}{_GAP}"
    rf"(?:{_phrase('as published by the free software foundation')}{_GAP})?(?:either{_GAP})?version{_GAP}(?P<version>\d(?:\.\d)?)",
    re.I,
)
_GNU_KINDS = {None: "GPL", "lesser": "LGPL", "library": "LGPL", "affero": "AGPL"}


def _versioned(name: str, version: str | None) -> str | None:
    """The identifier for a name and a version; without a version the family's, if the name can mean nothing else."""
    compact = _compact(name)
    if version:
        return f"{_VERSIONED[compact]}-{version if '.' in version else version + '.0'}"
    return _VERSIONED[compact] if _UNMISTAKABLE.search(compact) else None


def _tagged(expression: str) -> list[str]:
    """The licences of an SPDX expression; names that aren't known stay as they are written."""
    names = re.sub(r"\bWITH\s+\S+", "", expression, flags=re.I).replace("(", " ").replace(")", " ").split()
    plain = [re.sub(r"(-only|-or-later|\+)$", "", name, flags=re.I) for name in names if name.upper() not in ("AND", "OR")]
    parts = [re.fullmatch(r"(.+?)(-\d[\d.]*)?", name) for name in plain]
    return list(dict.fromkeys(_IDENTIFIERS.get(m[1].lower(), m[1]) + (m[2] or "") for m in parts))


def _normal(text: str) -> str:
    return re.sub(_GAP, " ", text.lower()).replace("licence", "license").strip()


def find_licences(text: str | None) -> list[dict]:
    """Licences in a text, each with the start and end of its sentences."""
    if not text or not _HINT.search(text):
        return []
    out = [{"licence": name, "start": m.start(), "end": m.end()} for m in _TAG.finditer(text) for name in _tagged(m[1])]
    for m in _GNU.finditer(text):
        out.append({"licence": _versioned(_GNU_KINDS[m["kind"] and m["kind"].lower()], m["version"]), "start": m.start(), "end": m.end()})
    out += [{"licence": _versioned(m["name"], m["version"]), "start": m.start(), "end": m.end()} for m in _TITLE.finditer(text)]
    phrases = list(_KNOWN.finditer(text))
    ends = [m.end() for m in _END.finditer(text)] if phrases else []
    known = []
    for m in phrases:
        place, last = bisect_right(ends, m.start()), bisect_right(ends, m.end() - 1)
        line, line_end = text.rfind("\n", 0, m.start()) + 1, text.find("\n", m.end())
        end = ends[last] if last < len(ends) else len(text)
        before = ends[place - 1] if place else 0
        if m["sentence"]:
            known.append((place, SENTENCES[_normal(m["sentence"])], max(line, before), end))
        elif not _DENIED.search(text[max(before, m.start() - 60) : m.start()]):
            end = min(end, line_end) if line_end >= 0 else end
            while m:
                if name := _PLAIN[_compact(m["plain"])] if m["plain"] else _versioned(m["versioned"], m["version"]):
                    known.append((place, f"under {name}", max(line, before), max(end, m.end())))
                m = _ALSO.match(text, m.end())
    at = 0
    while at < len(known):
        named = known[at][1].removeprefix("under ")
        for licence, rule in (*RULES, (named, (f"under {named}",))):
            if last := _follow(known, at, rule):
                out.append({"licence": licence, "start": known[at][2], "end": known[last - 1][3]})
                at = last
                break
        else:
            at += 1
    return sorted(out, key=lambda x: x["start"])


def _follow(known: list[tuple], at: int, rule: tuple[str, ...]) -> int | None:
    """The place after the rule's last sentence if its sentences follow in order from here."""
    if known[at][1] != rule[0]:
        return None
    last = at
    for wanted in rule[1:]:
        step = last + 1
        while step < len(known) and known[step][1] != wanted and known[step][0] - known[last][0] <= GAP:
            step += 1
        if step == len(known) or known[step][1] != wanted or known[step][0] - known[last][0] > GAP + 1:
            return None
        last = step
    return last + 1


def with_licences(docs: DataFrame, text_col: str = "text", column: str = "licences") -> DataFrame:
    """Add the licences that each text states: licence, start, end. A null text states none."""
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<licence:string,start:int,end:int>>")
    def licences(text: pa.Array) -> pa.Array:
        return pa.array([find_licences(x.as_py()) for x in text], kind)

    return docs.withColumn(column, licences.asNondeterministic()(F.col(text_col)))
