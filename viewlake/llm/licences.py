"""Licence evidence in documents: identifier tags and notice phrases found in one scan, tag expressions evaluated.

An Aho-Corasick automaton over the normalised words finds every phrase at once. Behind an identifier tag stands an
expression such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a shunting-yard parser
turns it into postfix order, which gives its licences and whether a set of allowed licences satisfies it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from .texts import annotate, words

#: Names whose words mark a licence, by label.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Sentences of licence notices and further names, by label.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "isc license": "isc",
    "boost software license": "bsl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under the apache license": "apache",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "gnu free documentation license": "gfdl",
    "common development and distribution license": "cddl",
    "european union public licence": "eupl",
    "creative commons zero": "cc0",
    "the artistic license": "artistic",
    "microsoft public license": "ms-pl",
    "sil open font license": "ofl",
    "permission is granted to anyone to use this software for any purpose": "zlib",
}
#: Licence families and exceptions that an identifier tag can name; ``LicenseRef-`` and what follows names a licence of one's own.
FAMILIES = frozenset("""0bsd afl agpl apache apsl artistic beerware blueoak bsd bsl busl bzip2 cc-by cc-by-nc cc-by-nc-nd
cc-by-nc-sa cc-by-nd cc-by-sa cc-pddc cc0 cddl cecill cpal cpl curl ecl efl elastic epl eupl fsfap ftl gfdl gpl hpnd ibm-pibs
icu ijg intel ipl isc jasper json lgpl libpng libtiff lppl mit mit-0 mpl ms-pl ms-rl mulanpsl naist ncsa netcdf nosl npl
odbl odc-by ofl openssl osl pddl php postgresql psf python qpl ruby sgi-b sissl sspl tcl unicode unicode-dfs unlicense upl vim w3c
watcom wtfpl x11 zlib zpl""".split())
#: Tags that an expression follows on the same line, as their words.
TAGS = ("spdx license identifier", "license expression")
_TAG = re.compile(rb"(?:spdx-license-identifier|license-expression)[ \t]*[:=][ \t]*([^\r\n]*)", re.I)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_VERSION = re.compile(r"-(?:v?\d+\..*|\d+-clause.*|v?\d{2,}|v\d+|[1-9]|only|or-later)$")
#: How far one kind of evidence speaks for a licence.
WEIGHTS = {"name": 0.6, "notice": 0.8, "tag": 0.95}
_BINDS = {"OR": 1, "AND": 2, "WITH": 3}
#: Licences that let text and code be reused with attribution at most.
PERMISSIVE = frozenset({"mit", "mit-0", "bsd", "apache", "isc", "bsl", "cc-by", "cc0", "unlicense", "0bsd", "zlib"})


def family(licence: str) -> str:
    """``gpl`` for ``GPL-2.0-or-later``: the identifier without version and form."""
    name = licence.lower().rstrip("+")
    while (short := _VERSION.sub("", name)) != name:
        name = short
    return name


def is_known(licence: str) -> bool:
    """Whether an identifier names a licence, rather than being a placeholder or the start of a sentence."""
    return licence.lower().startswith("licenseref-") or family(licence) in FAMILIES


def postfix(expression: str) -> list[str] | None:
    """A licence expression in postfix order, WITH binding before AND before OR; None if it is malformed.

    Text behind a complete expression, such as the end of a comment, is ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand = True  # whether a licence or an opening bracket must come next
    for token in _TOKEN.findall(expression):
        if operand:
            if token == "(":
                waiting.append(token)
            elif token == ")" or token.upper() in _BINDS:
                return None
            else:
                out.append(token)
                operand = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token.upper() in _BINDS:
            token = token.upper()
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return None
    return out + waiting[::-1]


def licences(order: list[str]) -> set[str]:
    """The licence families named in a postfix expression, exceptions left out."""
    stack: list[set[str]] = []
    for token in order:
        if token in _BINDS:
            right = stack.pop()
            stack.append(stack.pop() | (right if token != "WITH" else set()))
        else:
            stack.append({family(token)})
    return stack[0]


def satisfied(order: list[str], allowed: Collection[str]) -> bool:
    """Whether a postfix expression can be met with ``allowed`` families: OR needs one side, AND both."""
    stack: list[bool] = []
    for token in order:
        if token in _BINDS:
            right, left = stack.pop(), stack.pop()
            stack.append(left or right if token == "OR" else left and right if token == "AND" else left)
        else:
            stack.append(family(token) in allowed)
    return stack[0]


def scanner(allowed: Collection[str]) -> Callable[[bytes | None], tuple]:
    """The function that scans one text."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for kind, phrases in (("name", NAMES), ("notice", NOTICES), ("tag", dict.fromkeys(TAGS))):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    automaton.make_automaton()

    def scan(text: bytes | None) -> tuple:
        found = words(text)
        line = f" {b' '.join(found).decode('latin-1')} "
        starts, evidence, expressions, tagged = [], set(), [], False
        at = word = 0
        for end, (kind, label, length) in automaton.iter(line):
            start = end + 1 - length
            word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
            at = start
            if kind == "tag":
                tagged = True
                continue
            evidence.add((kind, label))
            if kind == "name":
                starts.append((word, label))
        allow = None
        for written in _TAG.findall(text) if tagged else ():
            order = postfix(written.decode("utf-8", "replace"))
            if order and all(map(is_known, licences(order))):
                expressions.append(" ".join(order))
                evidence |= {("tag", x) for x in licences(order)}
                allow = satisfied(order, allowed) and allow is not False
        doubt = 1.0
        for kind, _ in evidence:
            doubt *= 1 - WEIGHTS[kind]
        spots = [w for w, _ in starts]
        return (len(found), len(spots), min(spots, default=None), max(spots, default=None),
                ",".join(sorted({x for _, x in starts})), ",".join(sorted({x for _, x in evidence})),
                1 - doubt, expressions, allow)

    return scan


def scan_licences(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                  allowed: Collection[str] = PERMISSIVE) -> DataFrame:
    """Licence evidence per document, one row for each row of ``docs``.

    n_words; n_base, first_word, last_word and base_labels: the places of licence names (word numbers from 0, null
    if there are none) and their labels; labels: those of names, notices and tags; score: 0 without evidence, near
    1 with several kinds; expressions: the tags' expressions in postfix order; allowed: whether ``allowed`` meets
    them all, null without a tag. Null and empty texts have no words. Malformed expressions, and those that name anything but
    known licences, give no label.
    """
    schema = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
              "score double, expressions array<string>, allowed boolean")
    allowed = frozenset(allowed)
    narrow = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    return annotate(narrow, ["text"], schema, lambda: partial(map, scanner(allowed))).select("doc_id", "found.*")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names, notices and tags in every document."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet"))
