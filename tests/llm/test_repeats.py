import random
from collections import Counter

import numpy as np
import pytest

from viewlake.llm.repeats import remove_repeats, repeated_starts

from .rows import SCHEMA, documents


def by_force(texts, length):
    texts = [(t or "").encode() for t in texts]
    times = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, bool)
        for k in range(len(t) - length + 1):
            if times[t[k:k + length]] > 1:
                gone[k + 1:k + 1 + length] = True
        kept = bytes(np.frombuffer(t, np.uint8)[~gone[1:-1]])
        out.append((kept, len(t), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum())))
    return sorted(out)


@pytest.mark.parametrize("length,gram,kinds", [(400, 100, 1000), (60, 9, 1000), (12, 5, 1000), (60, 9, 2), (13, 5, 1)])
def test_matches_a_plain_search(spark, length, gram, kinds):
    rng = random.Random(length)
    rows = [r for r in documents(n=40) if not r[1] or len(r[1]) < 5000]
    for k in range(40):  # edited copies and pasted passages
        text = rows[rng.randrange(20)][1]
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "é", "changed "]) + text[at + rng.randint(0, 3):]
        other = rows[rng.randrange(20)][1]
        rows.append((500 + k, text + other[rng.randrange(len(other)):], None, None, None, None))
    rows += [(800, "a" * 900, *[None] * 4), (801, "ab" * 300 + "漢" * 200, *[None] * 4)]
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length=length, gram=gram, group_kinds=kinds).collect()
    assert sorted((bytes(r.cut.kept), r.cut.n_bytes, r.cut.n_removed, r.cut.n_spans) for r in got) == by_force([r[1] for r in rows], length)


def test_columns_stay(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumnRenamed("found", "hash").withColumnRenamed("lang", "runs")
    assert remove_repeats(docs).columns == [*docs.columns, "cut"]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_induced_order():
    texts = np.full((3, 8), 255, np.uint8)
    texts[0, 2:7] = list(b"xyabc")  # its anchor is the a
    texts[1, 3:8] = list(b"yabcd")
    texts[2, 3:7] = list(b"zabc")
    found = repeated_starts(texts, np.array([2, 1, 1]), np.array([2, 2, 1]), 4)
    assert found.tolist() == [[False, True, False], [False, True, False], [False, False, False]]
