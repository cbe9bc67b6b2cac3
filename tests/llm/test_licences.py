import re

from viewlake.llm.licences import NAMES, licences, postfix, satisfied, scan_licences

from .rows import SCHEMA, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def names_by_force(text):
    found = WORD.findall(lower(text))
    hits = [(k, label) for phrase, label in NAMES.items() for k in range(len(found))
            if found[k:k + len(phrase.split())] == phrase.split()]
    return len(found), hits


def test_names_match_a_plain_search(spark):
    rows = documents()
    rows += [(1000 + k, t, None, None, None, None) for k, t in enumerate([
        "MIT License", "mit\n** license, MIT-License;Apache  License", "mitt license", "cc by cc by cc", "CC BY-SA",
        "éGNU General Public License", "the GNU\x00General/public_license v2", "gnu general public licenses"])]
    got = {(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in
           scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = set()
    for doc, text, *_ in rows:
        n, hits = names_by_force(text)
        starts = [k for k, _ in hits]
        want.add((doc, n, len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits}))))
    assert got == want


def test_tags_and_notices(spark):
    rows = [(1, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause */"),
            (2, "# spdx-license-identifier: GPL-3.0-or-later WITH Classpath-exception-2.0"),
            (3, "SPDX-License-Identifier: AND MIT"),
            (4, "Permission is hereby granted, free of charge, to any person obtaining a copy")]
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].labels, got[1].allowed) == ("bsd,gpl,mit", True)
    assert (got[2].labels, got[2].allowed) == ("gpl", False)
    assert (got[3].labels, got[3].allowed, got[3].expressions) == ("", None, [])
    assert (got[4].labels, got[4].base_labels, got[4].n_base) == ("mit", "", 0)
    assert all(0 <= r.score <= 1 for r in got.values())


def test_only_licences_become_labels(spark):
    rows = [(1, "License-Expression: see the file COPYING"), (2, "SPDX-License-Identifier: NOASSERTION"), (3, "SPDX-License-Identifier: <SPDX-ID>"),
            (4, "SPDX-License-Identifier: MIT OR whatever"), (5, "SPDX-License-Identifier: LicenseRef-Acme-2 AND CC-BY-SA-4.0"),
            (6, "SPDX-License-Identifier: BSD-3-Clause-Clear OR 0BSD OR CC0-1.0 OR MIT-0")]
    got = {r.doc_id: r.labels for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "", 2: "", 3: "", 4: "", 5: "cc-by,cc-by-sa,licenseref-acme", 6: "0bsd,bsd,cc0,mit-0"}


def test_expressions():
    assert postfix("A or B and C") == ["A", "B", "C", "AND", "OR"]
    assert postfix("(A OR B) AND C WITH D") == ["A", "B", "OR", "C", "D", "WITH", "AND"]
    assert postfix("MIT --> <html>") == ["MIT"]
    assert [postfix(x) for x in ("", "(", "A OR", "(A", "OR A", "()")] == [None] * 6
    assert licences(postfix("GPL-2.0+ WITH E OR CC-BY-4.0")) == {"gpl", "cc-by"}
    assert satisfied(postfix("A OR B AND C"), {"b", "c"}) and not satisfied(postfix("(A OR B) AND C"), {"a", "b"})


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).count() == 0
