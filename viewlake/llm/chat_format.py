"""Chat formatting as prefix trees: conversations that begin with the same turns share the tokens of those turns.

Conversations with a common first turn are put in the order of their turns, so that those sharing more stand closer
together. Each tree then becomes one token sequence, depth first: a turn is written where it first occurs, with the
position it has in its conversation and with the parts of the sequence it may attend to, its ancestors.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType, _parse_datatype_string

from ..operators.ordinal import with_ordinal
from .packing import encoder_of
from .texts import small_enough, stored, stream

START, END, SPOKEN = "<|im_start|>", "<|im_end|>", "assistant"
#: Conversations of a tree that one task writes; larger trees are written in several parts.
TREE_PART = 250
#: Conversations in shared trees up to this number are sent to every executor (16 bytes each); more are joined by a shuffle.
BROADCAST_CONVERSATIONS = 1_000_000
_OPENING, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
FORMATTED = ("sequence_id long, offset long, position long, attends array<struct<start:long,end:long>>, text_start int, "
             "text_end int, loss boolean, token_ids binary")


def escape(text: str) -> str:
    r"""``text`` without control strings: ``<|`` becomes ``<\|``, and one backslash more is added where some stood there."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class Node(NamedTuple):
    """A turn on the way to the one at hand: what it says, where the next turn's positions begin, and the parts of the sequence up to it."""

    key: bytes
    position: int
    covers: list[tuple[int, int]]


def extended(covers: list[tuple[int, int]], start: int, end: int) -> list[tuple[int, int]]:
    """``covers`` with one more part behind, joined to the last where they touch."""
    return [*covers[:-1], (covers[-1][0], end)] if covers and covers[-1][1] == start else [*covers, (start, end)]


def paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, first): each conversation's turns as eight bytes each, and its first turn alone."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        current, labels, started = None, bytearray(), False
        for key, _, _, label in rows:
            if started and key != current:
                yield current, bytes(labels), bytes(labels[:8])
                labels = bytearray()
            current, started = key, True
            labels += label.to_bytes(8, "big", signed=True)
        if started:
            yield current, bytes(labels), bytes(labels[:8])

    rows = turns.select("conv_id", "turn", "role", "label").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "label")
    return stream(rows, StructType([turns.schema["conv_id"], StructField("path", BinaryType()), StructField("first", BinaryType())]), run)


def format_chats(turns: DataFrame, rank_file: str, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", tree_part: int = TREE_PART) -> DataFrame:
    """Conversations as token sequences in which turns that several conversations begin with stand once.

    A turn is written as ``<|im_start|>role``, a line break, its text and ``<|im_end|>`` with a line break. Control
    strings inside roles and texts are escaped (see :func:`escape`), so only the template writes them.

    Two kinds of rows, those of a sequence in order in one partition. A turn has token_ids (little-endian unsigned
    32-bit), its sequence_id and offset there, the position id of its first token, the parts of the sequence that its
    tokens attend to besides the turn's own earlier tokens, its text's place among the tokens, and whether the text
    counts for the loss (assistant turns). A conversation has no token_ids: conv_id, sequence_id, and in ``attends``
    the parts of the sequence that make it up.

    A tree of more than ``tree_part`` conversations is written in parts, each of them complete in itself. Turns are
    taken by ``turn``, nulls first, then by role. Null roles and texts count as empty; rows without a ``conv_id`` form
    a conversation. Repeated rows are turns of their own. An empty table gives no rows.
    """
    rows = turns.select(turns[conv_id].alias("conv_id"), turns[turn].alias("turn"), F.coalesce(turns[role], F.lit("")).alias("role"),
                        F.coalesce(turns[text], F.lit("")).alias("text"))
    rows = rows.withColumn("label", F.xxhash64("role", "text"))
    ways = stored(paths(rows), "conversation-paths")
    several = ways.groupBy("first").count().where("count > 1").select("first")
    shared = with_ordinal(ways.join(several, "first", "left_semi"), ["path", "conv_id"], "place").select(F.col("conv_id").alias("id"), "place")
    rows = rows.join(small_enough(shared, BROADCAST_CONVERSATIONS), F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
    # Conversations that share nothing go anywhere.
    part = F.coalesce(F.floor(F.col("place") / tree_part), -1 - F.pmod(F.xxhash64("conv_id"), F.lit(1 << 40)))
    order = ["part", "place", "conv_id", "turn", "role", "label"]
    rows = rows.withColumn("part", part).repartition("part").sortWithinPartitions(*order).select("conv_id", "role", "text")

    def run(found: Iterator[tuple]) -> Iterator[tuple]:
        encode = lru_cache(1000)(encoder_of(rank_file))
        encode_text, end = encoder_of(rank_file), encode(END + "\n")
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        way: list[Node] = []
        current, depth = None, 0
        for key, own_role, content in found:
            if depth and key != current:
                yield current, sequence, None, None, way[depth - 1].covers, None, None, None, None
                depth = 0
            current = key
            says = blake2b(f"{len(own_role)} {own_role}{content}".encode(), digest_size=16).digest()
            if depth < len(way) and way[depth].key == says:
                depth += 1
                continue
            del way[depth:]
            if not way:
                sequence, offset = sequence + 1, 0
            _, position, attends = way[-1] if way else Node(b"", 0, [])
            head, body = encode(f"{START}{escape(own_role)}\n"), encode_text(escape(content))
            n_head, n_body, n = len(head) // 4, len(body) // 4, (len(head) + len(body) + len(end)) // 4
            yield None, sequence, offset, position, attends, n_head, n_head + n_body, own_role == SPOKEN, head + body + end
            way.append(Node(says, position + n, extended(attends, offset, offset + n)))
            offset, depth = offset + n, depth + 1
        if depth:
            yield current, sequence, None, None, way[depth - 1].covers, None, None, None, None

    return stream(rows, StructType([rows.schema["conv_id"], *_parse_datatype_string(FORMATTED)]), run)


class Reading:
    """What a conversation says up to one of its turns."""

    def __init__(self, before: "Reading | None"):
        self.covers: list[tuple[int, int]] = []
        self.turns, self.loss = (before.turns.copy(), before.loss.copy()) if before else (sha256(), sha256())
        self.n_turns, self.n_loss, self.n_chars = (before.n_turns, before.n_loss, before.n_chars) if before else (0, 0, 0)


def read_back(formatted: DataFrame, rank_file: str) -> DataFrame:
    """One row per conversation, decoded from the tokens that :func:`format_chats` returns.

    n_turns and turns_sha256 (role, line break, text, line break of each turn); loss_chars and loss_sha256 of the text
    that counts for the loss, unescaped; formatted_chars with the template and its escapes.
    """
    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        decode = encoder_of(rank_file).codec.decode
        way: list[Reading] = []
        current = None
        for key, sequence, offset, _, attends, start, end, loss, token_ids in rows:
            parts = [(a["start"], a["end"]) for a in attends]
            if sequence != current:
                current, way = sequence, []
            if token_ids is None:
                read = next(r for r in reversed(way) if r.covers == parts)
                yield (key, read.n_turns, read.turns.hexdigest(), read.n_loss, read.loss.hexdigest(), read.n_chars)
                continue
            while way and way[-1].covers != parts:
                way.pop()
            read = Reading(way[-1] if way else None)
            ids = np.frombuffer(token_ids, "<u4").tolist()
            head, body, tail = decode(ids[:start]), decode(ids[start:end]), decode(ids[end:])
            role, text = unescape(head[len(START):-1]), unescape(body)
            read.covers = extended(parts, offset, offset + len(ids))
            read.turns.update(f"{role}\n{text}\n".encode())
            read.n_turns += 1
            read.n_chars += len(head) + len(body) + len(tail)
            if loss:
                read.loss.update(text.encode())
                read.n_loss += len(text)
            way.append(read)

    schema = _parse_datatype_string("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return stream(formatted, StructType([formatted.schema["conv_id"], *schema]), run)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats ``turns`` with the byte-level BPE vocabulary of ``TOKENIZER_DIR`` and reads each conversation back."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_back(format_chats(turns, rank_file), rank_file)
