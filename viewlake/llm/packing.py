"""Packing tokenised documents into fixed windows by the sum-of-squares rule.

A document goes into the partly filled window whose level, once changed, leaves the smallest sum of squared
counts of windows per level. That keeps levels spread out, so later documents find a window they complete.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, BinaryType

from .texts import SLICE_ROWS

WINDOW = 2048
#: Partly filled windows that one task holds before it completes them with cut documents.
OPEN_WINDOWS = 4096
#: Cached encodings of space-separated chunks, and the longest chunk that is cached.
CACHED_CHUNKS, CACHED_CHARS = 600_000, 48
#: How byte-level BPE splits text before it merges bytes, and the one special string, whose id follows the ranks.
TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
_BESIDE_SPACE = re.compile(r"\s\s")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class TokenEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit values, by a rank file of a byte-level BPE.

    Byte-level BPE never joins characters across a single space that stands between two others (the space
    starts the next token), so chunks cut there are encoded once and reused.
    """

    def __init__(self, rank_file: str):
        from tiktoken import Encoding

        with open(rank_file, encoding="ascii") as lines:
            ranks = {b64decode(piece): int(rank) for piece, rank in map(str.split, lines)}
        self.codec = Encoding("ranks", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        self.known: dict[str, bytes] = {}

    def chunk(self, text: str) -> bytes:
        ids = self.codec.encode(text, allowed_special="all") if END_OF_TEXT in text else self.codec.encode_ordinary(text)
        packed = array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()
        if len(text) <= CACHED_CHARS:
            if len(self.known) >= CACHED_CHUNKS:
                self.known.clear()
            self.known[text] = packed
        return packed

    def __call__(self, text: str) -> bytes:
        first, *rest = _BETWEEN_WORDS.split(text) if _BESIDE_SPACE.search(text) else text.split(" ")
        known, chunk = self.known, self.chunk
        chunks = [first, *[" " + c for c in rest]]
        return b"".join([known.get(c) or chunk(c) for c in chunks if c])


@lru_cache(maxsize=1)
def encoder_of(rank_file: str) -> TokenEncoder:
    """The worker's encoder: it keeps the chunks it knows from task to task."""
    return TokenEncoder(rank_file)


class Windows:
    """The windows that one task fills: ``add`` places a piece, ``closed`` holds full windows to emit."""

    def __init__(self, size: int, open_windows: int):
        self.size, self.most = size, open_windows
        self.count = np.zeros(size + 1, np.int64)  # open windows by level
        self.at: list[list[list]] = [[] for _ in range(size + 1)]
        self.n_open, self.closed = 0, []

    def place(self, piece: tuple, length: int) -> None:
        """Put a piece that fits one window where the sum of squared level counts ends lowest."""
        size, count = self.size, self.count
        best, level = (2 * count[length] + 1 if length < size else 0), 0
        if length < size:
            before, after = count[1:size - length + 1], count[length + 1:size + 1]
            change = 2 * (after - before) + 2
            change[-1] = 1 - 2 * before[-1]  # a full window leaves the array
            change[before == 0] = best + 1
            at = len(change) - 1 - int(np.argmin(change[::-1]))  # ties go to the fullest window
            if change[at] <= best:
                level = at + 1
        window = self.take(level) if level else []
        window.append(piece)
        self.put(window, level + length)

    def take(self, level: int) -> list:
        self.count[level] -= 1
        self.n_open -= 1
        return self.at[level].pop()

    def put(self, window: list, level: int) -> None:
        if level == self.size:
            self.closed.append(window)
            return
        self.count[level] += 1
        self.at[level].append(window)
        self.n_open += 1
        if self.n_open > self.most:
            self.complete()

    def complete(self) -> None:
        """Fill the open windows, fullest first, with pieces cut from the emptiest; at most one stays open."""
        left = [w for level in self.at for w in level]
        for level in self.at:
            level.clear()
        self.count[:], self.n_open = 0, 0
        low, spare = 0, []
        while low < len(left):
            window = left.pop()
            room = self.size - filled(window)
            while room and (spare or low < len(left)):
                if not spare:
                    spare, low = left[low], low + 1
                doc, start, total, ids = spare.pop()
                window.append((doc, start, total, ids[:4 * room]))
                if len(ids) > 4 * room:
                    spare.append((doc, start + room, total, ids[4 * room:]))
                room -= min(room, len(ids) // 4)
            self.put(window, self.size - room)
        if spare:
            self.put(spare, filled(spare))

    def finish(self) -> None:
        self.complete()
        self.closed += [w for level in self.at for w in level]


def filled(window: list[tuple]) -> int:
    return sum(len(ids) // 4 for *_, ids in window)


def pack(docs: DataFrame, rank_file: str, end_id: int, text: str = "text", doc_id: str = "doc_id",
         window: int = WINDOW, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence of at most ``window`` tokens.

    A document is its text's ids and then ``end_id``; a null or empty text is ``end_id`` alone. Documents over
    one window are cut into whole windows and a rest. Each task packs the rows it has read, in order, so nothing
    is shuffled, and a rerun task makes the same sequences; only its last sequence may be partly filled.
    Repeated rows are packed as often as they come; an empty table gives no pieces.

    Columns: the document's id, start (its tokens before the piece), doc_tokens, token_ids (little-endian unsigned
    32-bit), sequence_id, offset (tokens before the piece in its sequence).
    """
    key = docs.schema[doc_id].dataType
    out = StructType([StructField("doc_id", key), StructField("start", LongType()), StructField("doc_tokens", LongType()),
                      StructField("token_ids", BinaryType()), StructField("sequence_id", LongType()),
                      StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = encoder_of(rank_file), Windows(window, open_windows)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40

        def emit(kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in windows.closed:
                offset = 0
                for doc, start, total, ids in pieces:
                    rows.append((doc, start, total, ids, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            windows.closed = []
            columns = list(zip(*rows)) or [()] * 6
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=out.names)

        kind = None
        for whole in batches:
            for k in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(k, SLICE_ROWS)
                kind = batch.column(0).type
                for doc, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    ids = encoder(content or "") + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start:4 * (start + window)]
                        windows.place((doc, start, total, piece), len(piece) // 4)
                yield emit(kind)
        if kind is not None:
            windows.finish()
            yield emit(kind)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(run, out)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens over all documents, one row per piece with a checksum of its ids."""
    return training_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("token_ids")


def training_pieces(docs: DataFrame) -> DataFrame:
    """Packs ``docs`` with the byte-level BPE vocabulary of ``TOKENIZER_DIR`` and end id 1; ids come with a checksum."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), end_id=1)
    return pieces.select("doc_id", "start", (F.length("token_ids") / 4).cast("long").alias("length"),
                         F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "token_ids")
