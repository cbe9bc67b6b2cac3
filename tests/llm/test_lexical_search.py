import math
import random
import re
from collections import Counter

import pytest

from viewlake.llm.lexical_search import search

from .rows import SCHEMA, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def by_force(docs, items, top):
    """Every document scored for every item, straight from the formula."""
    found = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    n_docs, n_words = len(found), sum(sum(c.values()) for _, c in found)
    holding = Counter(t for _, c in found for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, times in found:
            m = 100 - 25 + (25 * sum(times.values()) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * ((10**9 * times[t]) // (1000 * times[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, -2**63 if doc is None else doc))
        out += [(item, k + 1, None if d == -2**63 else d, -s) for k, (s, d) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


def items_of(seed):
    rng = random.Random(seed)
    own = [(k, sentence(rng, rng.randint(1, 30))) for k in range(25)]
    return own + [(90, None), (91, ""), (92, "!?"), (93, "MANY many Kan, kan"), (94, "unseen"), own[0], (0, "loran tux")]


@pytest.mark.parametrize("top,per_pass,chunk,block", [(20, 1000, 1024, 16), (3, 10, 7, 2), (1, 1000, 64, 1)])
def test_ranks_match_a_full_scan(spark, top, per_pass, chunk, block):
    docs, items = documents(seed=top, n=300), items_of(top)
    got = search(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(items, "item_id long, text string"),
                 top=top, items_per_pass=per_pass, chunk=chunk, block=block).collect()
    assert sorted(map(tuple, got), key=str) == by_force([(d[0], d[1]) for d in docs], [i for i in items if i[1]], top)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(documents(n=3), SCHEMA)
    items = spark.createDataFrame([(1, "kan")], "item_id long, text string")
    assert search(none, items).count() == search(some, items.limit(0)).count() == 0
