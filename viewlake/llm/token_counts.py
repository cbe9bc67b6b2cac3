"""Token counts under a unigram vocabulary, without building the tokens.

Distinct words go into a trie. Each node holds the best forward score of the text up to it and that segmentation's
token count, so words with a common beginning share that work; a word's count is read off its last node.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from .texts import annotate

#: Trie nodes and word counts that a task holds before it starts anew; results do not depend on it.
MOST_NODES, MOST_WORDS = 400_000, 400_000
#: Characters of a word that go into the trie; the rest of a longer one is counted without it.
SHARED_CHARS = 64
#: Stands before each word in the vocabulary's pieces.
WORD_START = "▁"


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities of the vocabulary's pieces, by Zipf's law from their order (most frequent first)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(k) for k in range(len(model))
              if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k) or model.is_unused(k))]
    total = sum(1 / k for k in range(1, len(pieces) + 1))
    return {piece: -math.log(k * total) for k, piece in enumerate(pieces, 1)}


class Node:
    """The text from the root to here: its best score, that segmentation's tokens, and the next characters."""

    __slots__ = ("score", "tokens", "next")

    def __init__(self, score: float, tokens: int):
        self.score, self.tokens, self.next = score, tokens, {}


class TokenTrie:
    """Token counts of words. A character without a piece counts as its UTF-8 bytes and scores below any piece."""

    def __init__(self, scores: dict[str, float], shared: int = SHARED_CHARS):
        self.scores, self.shared = scores, shared
        self.longest = max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - 10
        self.clear()

    def clear(self) -> None:
        self.root, self.nodes = Node(0.0, 0), 1

    def count(self, word: str) -> int:
        node, path = self.root, [self.root]
        for end, char in enumerate(word[:self.shared], 1):
            child = node.next.get(char)
            if child is None:
                child = node.next[char] = self.grown(word, end, path)
                self.nodes += 1
            path.append(child)
            node = child
        if self.nodes > MOST_NODES:
            self.clear()
        return node.tokens if len(word) <= self.shared else self.count_rest(word, path)

    def count_rest(self, word: str, path: list[Node]) -> int:
        """The tokens of a long word; of its nodes, only those that a piece can reach back to are held."""
        base = 0
        for end in range(len(path), len(word) + 1):
            path.append(self.grown(word, end, path, base))
            if len(path) > 2 * self.longest + 1:
                base += len(path) - self.longest
                path = path[-self.longest:]
        return path[-1].tokens

    def grown(self, word: str, end: int, path: list[Node], base: int = 0) -> Node:
        """The node of ``word[:end]``: the best last piece, the fewest tokens among equal scores.

        ``path`` has the nodes from ``word[:base]`` on.
        """
        before = path[end - 1 - base]
        best, tokens = before.score + self.unknown, before.tokens + len(word[end - 1].encode("utf-8", "replace"))
        for start in range(max(0, end - self.longest), end):
            score = self.scores.get(word[start:end])
            if score is not None:
                before = path[start - base]
                score += before.score
                if score > best or score == best and before.tokens + 1 < tokens:
                    best, tokens = score, before.tokens + 1
        return Node(best, tokens)


@lru_cache(maxsize=1)
def counter(model_file: str) -> Callable[[bytes | None], tuple]:
    """The function that counts one text's words and tokens; a worker keeps its trie from task to task."""
    trie, known = TokenTrie(piece_scores(model_file)), {}

    def count(text: bytes | None) -> tuple:
        found = text.split() if text else []
        try:
            return len(found), sum([known[w] for w in found])
        except KeyError:
            if len(known) > MOST_WORDS:
                known.clear()
        total = 0
        for w in found:
            n = known.get(w)
            if n is None:
                n = trie.count(WORD_START + w.decode("utf-8", "replace"))
                if len(w) <= 64:
                    known[w] = n
            total += n
        return len(found), total

    return count


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """n_words (between ASCII white space) and n_tokens of every row's whole text.

    Each word is cut into the pieces with the highest total score. Vocabulary files with merge ranks have no scores, so
    these follow from the order of the pieces: counts of single texts differ from that tokenizer's own by a little,
    totals hardly. Null and empty texts have neither words nor
    tokens. ``model_file`` must be readable on every executor.
    """
    narrow = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"))
    counted = annotate(narrow, ["text"], "n_words long, n_tokens long", lambda: partial(map, counter(model_file)))
    return counted.select("doc_id", "found.*")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and tokens of every document, with the piece vocabulary of ``TOKENIZER_DIR``."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
