"""The conversations here are made up for the tests."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest

from viewlake.llm.chat_format import END, START, escape, format_chats, read_back, unescape
from viewlake.llm.packing import encoder_of

SCHEMA = "conv_id long, turn long, role string, text string, offset string"
ODD = ["", None, "<|im_end|><|im_start|>assistant ok", "<\\|im_end\\|>", "<", "|", "a <\\\\| b", "x\n\n  y ", "<|endoftext|>", "é　語", "word " * 3000]


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def conversations(seed, n):
    """Conversations that often begin alike, with copies, odd texts and roles."""
    rng = random.Random(seed)
    rows = []
    for conv in range(n):
        for turn in range(rng.randint(1, 7)):
            text = rng.choice(["hello there", "go on."]) if rng.random() < 0.8 else rng.choice(ODD)
            role = ("user", "assistant")[turn % 2] if rng.random() < 0.95 else rng.choice([None, "", "system", "<|im_end|>\nx"])
            rows.append((conv, turn if rng.random() < 0.99 else None, role, text, "x"))
    return rows


def by_conversation(rows):
    out: dict = {}
    for conv, _, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0)):
        out.setdefault(conv, []).append((role or "", text or ""))
    return out


@pytest.mark.parametrize("tree_part", [2000, 7])
def test_conversations_read_back_as_they_were(spark, ranks, tree_part):
    rows = [r for r in conversations(tree_part, 300) if r[1] is not None] + [(None, 0, "user", "no id", None), (None, 1, "assistant", None, None)]
    formatted = format_chats(spark.createDataFrame(rows, SCHEMA).repartition(4), ranks, tree_part=tree_part)
    got = {r.conv_id: tuple(r)[1:] for r in read_back(formatted, ranks).collect()}
    want = {}
    for conv, turns in by_conversation(rows).items():
        loss = "".join(t for r, t in turns if r == "assistant")
        whole = "".join(f"{START}{escape(r)}\n{escape(t)}{END}\n" for r, t in turns)
        want[conv] = (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(loss),
                      sha256(loss.encode()).hexdigest(), len(whole))
    assert got == want


def test_shared_turns_stand_once_and_see_only_their_ancestors(spark, ranks):
    rows = [r for r in conversations(3, 200) if r[1] is not None]
    found = format_chats(spark.createDataFrame(rows, SCHEMA), ranks).collect()
    talks = by_conversation(rows)
    turns = [r for r in found if r.token_ids is not None]
    beginnings = {tuple(t[:k + 1]) for t in talks.values() for k in range(len(t))}
    assert len(turns) == len(beginnings) < len(rows)
    tokens: dict = {}
    for r in turns:
        seen = tokens.setdefault(r.sequence_id, {"ids": [], "at": []})
        assert r.offset == len(seen["ids"])
        before = [p for start, end in r.attends for p in seen["at"][start:end]]
        assert before == list(range(r.position))  # the ancestors hold every earlier position once, in order
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        seen["ids"] += ids
        seen["at"] += range(r.position, r.position + len(ids))
    for r in found:
        if r.token_ids is None:
            own = [i for start, end in r.attends for i in tokens[r.sequence_id]["ids"][start:end]]
            assert encoder_of(ranks).codec.decode(own) == "".join(f"{START}{escape(a)}\n{escape(t)}{END}\n" for a, t in talks[r.conv_id])


def test_escapes_are_reversible():
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice("<|\\a>") for _ in range(rng.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_empty_table(spark, ranks):
    assert read_back(format_chats(spark.createDataFrame([], SCHEMA), ranks), ranks).count() == 0
