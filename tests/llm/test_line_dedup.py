import re
from collections import defaultdict

import numpy as np
import pytest

from viewlake.llm.line_dedup import Shard, drop_repeated_lines, levels_of, with_unique_lines

from .rows import SCHEMA, documents
from .test_licences import lower


def by_force(rows):
    key = lambda line: lower(re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line))
    holders = defaultdict(list)
    for doc, text, *_ in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k].append(doc)
    out = []
    for doc, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or doc is not None and doc == max(d for d in holders[key(x)] if d is not None)]
        out.append((str(doc), len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"shard_lines": 3, "shards_per_pass": 2}])
def test_matches_a_plain_search(spark, sizes):
    rows = documents()
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), **sizes).collect()
    assert sorted((str(r.doc_id), r.lines.n_lines, r.lines.n_dropped, r.lines.text) for r in got) == by_force(rows)


def test_columns_stay(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumnRenamed("found", "lines")
    assert with_unique_lines(spark, docs, "").columns == docs.columns
    assert with_unique_lines(spark, docs.limit(0), "").count() == 0


def test_the_hash_is_minimal_and_perfect():
    values = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    assert sorted(Shard(levels_of(values)).index(values)) == list(range(5000))
