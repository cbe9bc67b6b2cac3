import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from viewlake.llm import simhash
from viewlake.llm.components import connected_components

from .rows import SCHEMA, documents, sentence
from .test_licences import lower


def print_by_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashed = [xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))


def components_by_force(prints, distance):
    root = dict.fromkeys(prints)
    for start in prints:
        if root[start] is None:
            root[start], stack = start, [start]
            while stack:
                here = stack.pop()
                for x in [x for x in prints if root[x] is None and (x ^ here).bit_count() <= distance]:
                    root[x] = start
                    stack.append(x)
    return root


def test_groups_match_a_plain_search(spark):
    rng = random.Random(9)
    rows = [r for r in documents() if not r[1] or len(r[1]) < 5000]
    for k in range(40):  # near copies
        words = rows[k % 8][1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((500 + k, " ".join(words), None, None, None, None))
    rows.append((900, sentence(rng, 300), None, None, None, None))
    prints = [print_by_force(t) for _, t, *_ in rows]
    root = components_by_force(list(dict.fromkeys(prints)), 3)
    first = {}
    for (doc, *_), p in zip(rows, prints):
        if doc is not None:
            first[root[p]] = min(doc, first.get(root[p], doc))
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted((str(r.doc_id), r.print % 2**64, r.component_id) for r in got) == sorted(
        (str(d), p, first.get(root[p])) for (d, *_), p in zip(rows, prints))


@pytest.mark.parametrize("groups", [(2,), (3,), (4,), simhash.GROUPS])
def test_no_link_is_lost(spark, monkeypatch, groups):
    monkeypatch.setattr(simhash, "GROUPS", groups)
    rng = random.Random(4)
    prints = [rng.getrandbits(64) & ~0xF0F0 for _ in range(60)]  # some bits never vary
    prints += [prints[k % 12] ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))}) for k in range(300)]
    prints = list(dict.fromkeys(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.link(spark.createDataFrame([(x,) for x in signed], "print long").repartition(4), 3)
    found = {r.node % 2**64: r.root for r in connected_components(links).collect()}
    want = components_by_force(prints, 3)
    groups_of = lambda root: sorted(sorted(x for x in prints if root.get(x, x) == r) for r in {root.get(x, x) for x in prints})
    assert groups_of(found) == groups_of(want)


def test_components_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(200)] + [(500, 500), (900, 700), (700, 900)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {k: 0 for k in range(201)} | {700: 700, 900: 700}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumnRenamed("found", "gone")
    kept = simhash.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs).where("doc_id is not null").select("component_id").distinct().count()
    assert kept.where("doc_id is not null").count() == groups
    assert simhash.without_near_duplicates(spark, docs.limit(0), "").count() == 0
