import re
from collections import Counter

from viewlake.llm.line_quality import rate_documents

from .rows import SCHEMA, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_by_force(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {k + j for k, r in enumerate(runs) if times[r] > 1 for j in range(3)}
    lines = text.split("\n")
    dup = sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


def test_counts_match_plain_ones(spark):
    rows = documents() + [(900, "#a *b\n#a *b\nx\n#a *b <>", None, None, None, None)]
    got = rate_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == sorted(
        (str(d), *base_by_force(t)) for d, t, *_ in rows)
    assert not any(r.kept and r.base_failed for r in got)


def test_documents_of_shared_lines_are_rejected(spark):
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    menu = own("menu", 60)
    rows = [(k, f"{menu}\n{own(k, 100 if k else 5)}", "a") for k in range(12)] + [(50 + k, f"{menu.upper()}\n{own(k, 5)}", None) for k in range(3)]
    got = {r.doc_id: r for r in rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [got[k].n_shared_words for k in (0, 5, 50)] == [60, 60, 0]
    assert not got[0].kept and got[5].kept and got[50].kept


def test_lines_shared_by_few_of_a_large_source_go(spark):
    own = lambda k, n: " ".join(f"w{k}x{j}" for j in range(n))
    rows = [(k, f"{own('menu', 60)}\n{own(k, 5)}" if k < 12 else own(k, 60), "a") for k in range(3000)]
    rows += [(5000 + k, own("copy", 60), "a") for k in range(40)]
    got = {r.doc_id: r for r in rate_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert {k for k, r in got.items() if r.n_shared_words} == {k for k, r in got.items() if not r.kept} == set(range(12))


def test_empty_table(spark):
    assert rate_documents(spark.createDataFrame([], SCHEMA)).count() == 0
