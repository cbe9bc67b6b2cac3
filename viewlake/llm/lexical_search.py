"""Ranked lexical search: the best documents for each item by its words, through blocked posting lists.

Documents are indexed once per batch of items, with only the terms those items use. Every task holds some documents at
a time. There each term's posting list is clustered by document similarity into blocks, and a block stores the largest
impact per term of its documents. An item's words times those maxima bound the score of the whole block, so a block is
skipped only when nothing in it can reach the item's best documents so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import annotate, stored, words

TOP = 20
#: Items searched in one pass over the documents: more items take more passes.
ITEMS_PER_PASS = 500
#: Documents that a task indexes at a time, and postings per block.
CHUNK_DOCUMENTS, BLOCK_POSTINGS = 1024, 16
#: Stands for a missing document id, which sorts first.
NO_ID = -2**63


def counter_of(vocabulary: dict[bytes, int]) -> Callable[..., Iterator[tuple]]:
    """The function that counts the words of some texts: all of them, and each term of ``vocabulary``."""
    def count(texts: list[bytes | None]) -> Iterator[tuple]:
        for text in texts:
            found = words(text)
            times = Counter(found)
            terms = times.keys() & vocabulary.keys()
            yield len(found), [vocabulary[t] for t in terms], [times[t] for t in terms]
    return count


def weights(n_documents: int, holding: np.ndarray) -> np.ndarray:
    """Each term's weight, from the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * int(df) + 1))) for df in holding], np.int64)


class Chunk:
    """Some documents with the impact of every term in each, and blocked posting lists built where a search needs them.

    ``beside`` has the terms that items use together with each term: a list's blocks are told apart and bounded by those.
    """

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, beside: list[np.ndarray], block: int):
        self.ids, self.impacts, self.beside, self.block = ids, impacts, beside, block
        self.ceiling = impacts.max(axis=0, initial=0)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in order of their blocks, where each block ends, and each block's largest impacts."""
        if term not in self.lists:
            docs = np.flatnonzero(self.impacts[:, term])
            vectors = self.impacts[np.ix_(docs, self.beside[term])]
            starts = np.zeros(min(len(docs), 1), int)
            if len(docs) > self.block:
                unit = vectors.astype(np.float32)
                centres = unit[::self.block]
                closest = (unit @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T).argmax(axis=1)
                order = np.argsort(closest, kind="stable")
                docs, vectors, closest = docs[order], vectors[order], closest[order]
                starts = np.flatnonzero(np.append(True, closest[1:] != closest[:-1]))
            largest = np.maximum.reduceat(vectors, starts) if len(docs) else vectors
            self.lists[term] = docs, np.append(starts[1:], len(docs)), largest
        return self.lists[term]


class Search:
    """One item's terms, in order, with their counts, and the best documents found so far."""

    def __init__(self, terms: np.ndarray, times: np.ndarray, top: int):
        self.terms, self.times, self.top = terms, times, top
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def floor(self) -> int:
        """The least score that can still be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, chunk: Chunk, docs: np.ndarray) -> None:
        scores = chunk.impacts[np.ix_(docs, self.terms)] @ self.times
        good = scores >= self.floor
        scores, ids = np.append(self.scores, scores[good]), np.append(self.ids, chunk.ids[docs[good]])
        best = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[best], ids[best]

    def run(self, chunk: Chunk) -> None:
        """Take in a chunk's documents, the terms that can add most first."""
        most = chunk.ceiling[self.terms] * self.times
        order = np.argsort(-most, kind="stable")
        left = most[order][::-1].cumsum()[::-1]  # what documents without the terms before can reach
        seen = np.zeros(len(chunk.ids), bool)
        for at, bound in zip(order, left):
            if bound < self.floor:
                return
            term = int(self.terms[at])
            docs, ends, largest = chunk.postings(term)
            bounds = largest[:, np.searchsorted(chunk.beside[term], self.terms)] @ self.times
            for k in np.argsort(-bounds, kind="stable"):
                if bounds[k] < self.floor:
                    break
                own = docs[ends[k - 1] if k else 0:ends[k]]
                own = own[~seen[own]]
                seen[own] = True
                if len(own):
                    self.add(chunk, own)


def chunks(batches: Iterable[pa.RecordBatch], weight: np.ndarray, beside: list[np.ndarray], n_documents: int,
           n_words: int, size: int, block: int) -> Iterator[Chunk]:
    """Indexed documents (doc_id, n, terms, times) as chunks of at most ``size`` rows with their impacts."""
    for whole in batches:
        for k in range(0, whole.num_rows, size):
            ids, n, terms, times = whole.slice(k, size).columns
            n, lengths = n.to_numpy(), np.diff(terms.offsets.to_numpy())
            row, term = np.repeat(np.arange(len(n)), lengths), terms.flatten().to_numpy()
            tf = times.flatten().to_numpy().astype(np.int64)
            m = 100 - 25 + (25 * n * n_documents) // n_words
            impacts = np.zeros((len(n), len(weight)), np.int64)
            impacts[row, term] = weight[term] * ((1_000_000_000 * tf) // (1000 * tf + 12 * m[row]))
            yield Chunk(ids.fill_null(NO_ID).to_numpy(), impacts, beside, block)


def search_items(docs: DataFrame, items: list[str | None], text: str, doc_id: str, top: int, chunk: int,
                 block: int) -> DataFrame:
    """(item, doc_id, score) of each item's best documents per task; ``item`` is the place in ``items``."""
    spark = docs.sparkSession
    asked = [Counter(words((t or "").encode())) for t in items]
    vocabulary = {t: k for k, t in enumerate(sorted(set().union(*asked)))}
    known = spark.sparkContext.broadcast(vocabulary)
    narrow = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    counted = annotate(narrow, ["text"], "n long, terms array<int>, times array<int>", lambda: counter_of(known.value))
    index = stored(counted.select("doc_id", "found.*").where("n > 0"), "term-index")
    n_documents, n_words = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    # One row per term of the items at hand.
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weight = weights(n_documents, holding)
    queries = [(k, np.array([vocabulary[t] for t in sorted(times)]), np.array([times[t] for t in sorted(times)]))
               for k, times in enumerate(asked) if times]
    together: list[set[int]] = [set() for _ in vocabulary]
    for _, terms, _ in queries:
        for term in terms:
            together[term].update(terms.tolist())
    plan = spark.sparkContext.broadcast((weight, queries, [np.array(sorted(t)) for t in together]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, queries, beside = plan.value
        searches = [(k, Search(terms, times, top)) for k, terms, times in queries]
        for part in chunks(batches, weight, beside, n_documents, n_words, chunk, block):
            for _, search in searches:
                search.run(part)
        for k, search in searches:
            ids = pa.array(search.ids, mask=search.ids == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), k, np.int32)), ids, pa.array(search.scores)],
                                             names=["item", "doc_id", "score"])

    return index.mapInArrow(run, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text",
           item_id: str = "item_id", top: int = TOP, items_per_pass: int = ITEMS_PER_PASS,
           chunk: int = CHUNK_DOCUMENTS, block: int = BLOCK_POSTINGS) -> DataFrame:
    """The ``top`` documents for each item: item_id, rank from 1, doc_id, score; equal scores by ascending doc_id.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A document's score adds up
    its impact for each word of the item, repeats included; the impact grows with the word's rarity and its count, and
    falls with the document's length. Documents that share no word with an item are not returned for it.

    Null and empty texts have no words, as documents and as items. Document ids are integers; rows without one come
    first among equal scores. Repeated documents are ranked one by one, repeated items once. Different texts under one
    item id are items of their own.
    """
    spark = docs.sparkSession
    wanted = items.select(items[item_id].alias("item_id"), items[item_text].alias("text")).distinct()
    rows = wanted.where("text is not null").sort("item_id", "text").toLocalIterator()
    found = None
    while batch := list(islice(rows, items_per_pass)):
        best = search_items(docs, [r.text for r in batch], text, doc_id, top, chunk, block)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")  # at most ``top`` rows per task and item
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        ids = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(batch)],
                                    f"item int, item_id {wanted.schema['item_id'].dataType.simpleString()}")
        best = best.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.union(best)
    if found is None:
        kind = wanted.schema["item_id"].dataType.simpleString()
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    return found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
