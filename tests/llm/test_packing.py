import os
import random
import zlib

import numpy as np
import pytest

from corpus_pipeline import training_sequences
from viewlake.llm.packing import Windows, pack

from .rows import SCHEMA, documents

END = 1


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("window,open_windows", [(2048, 4096), (64, 5), (7, 1)])
def test_every_token_lies_in_one_piece(spark, ranks, window, open_windows):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(ranks.replace(".tiktoken", ".json")).encode
    rows = documents()
    pieces = pack(spark.createDataFrame(rows, SCHEMA).repartition(3), ranks, END, window=window, open_windows=open_windows).collect()
    want = sorted((d if d is not None else -1, encode(t or "", add_special_tokens=False).ids + [END]) for d, t, *_ in rows)
    by_doc: dict = {}
    for p in pieces:
        by_doc.setdefault(p.doc_id if p.doc_id is not None else -1, []).append((p.start, np.frombuffer(p.token_ids, "<u4").tolist(), p.doc_tokens))
    for doc, ids in want:
        own = by_doc[doc]
        copies = sum(d == doc for d, _ in want)
        assert sum(len(x) for _, x, _ in own) == copies * len(ids)
        assert all(ids[start:start + len(x)] == x and total == len(ids) for start, x, total in own)
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, len(p.token_ids) // 4))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= window
    filled = sorted(sum(n for _, n in parts) for parts in by_sequence.values())
    assert sum(n < window for n in filled) <= 3  # one per task


def test_a_piece_goes_where_the_squares_are_smallest():
    rng = random.Random(5)
    size = 12
    windows = Windows(size, 10**6)
    for _ in range(400):
        length = rng.randint(1, size)
        before = windows.count.copy()
        choices = []
        for level in [0, *np.flatnonzero(before[:size])]:
            if level + length <= size:
                after = before.copy()
                after[level] -= level > 0
                after[level + length] += level + length < size
                choices.append(int((after ** 2).sum()))
        windows.place((0, 0, length, b"0000" * length), length)
        assert int((windows.count ** 2).sum()) == min(choices)


def test_training_sequences_hold_token_ids(spark, ranks):
    pieces = training_sequences(spark, spark.createDataFrame(documents(), SCHEMA), "").collect()
    assert pieces and all(len(p.token_ids) == 4 * p.length and zlib.crc32(p.token_ids) == p.ids_crc32 for p in pieces)


def test_empty_table(spark, ranks):
    assert pack(spark.createDataFrame([], SCHEMA), ranks, END).count() == 0
