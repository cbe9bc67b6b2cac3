"""Quality rules: word and repetition counts per document, and lines that too many of a source's documents share.

Lines are normalised and hashed, the different documents with a line are counted per source, and lines that reach the
limit are taken as boilerplate. A document that keeps too few words without them is depleted and rejected.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import annotate, small_enough, stored, words

#: A line is boilerplate if at least so many different documents of its source have it, however large the source is.
LINE_DOCUMENTS = 10
#: A document is depleted if less than this share of its words is left.
LEFT_SHARE = 0.3
SYMBOLS = b"#*$%&|<>"
#: Frequent lines up to this number are sent to every executor; more are joined by a shuffle.
BROADCAST_LINES = 1_000_000


def repeated_words(found: list[bytes]) -> int:
    """Words in runs of three that occur at least twice in ``found``, the first occurrence included."""
    runs = list(zip(found, found[1:], found[2:]))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, end = Counter(runs), 0, 0
    for at, run in enumerate(runs):
        if times[run] > 1:
            covered += at + 3 - max(end, at)
            end = at + 3
    return covered


def measurer() -> Callable[..., map]:
    """The function that measures some texts; rows get numbers that are unique across tasks."""
    from xxhash import xxh3_64_intdigest

    row = TaskContext.get().partitionId() << 40

    def measure(text: bytes | None) -> tuple:
        nonlocal row
        row += 1
        text = text or b""
        found = text.split()
        seen, lines, n_dup = set(), {}, 0
        for line in text.split(b"\n"):
            if not line.strip():
                continue
            n_dup += line in seen
            seen.add(line)
            normal = b" ".join(words(line)) or line.strip()
            key = xxh3_64_intdigest(normal) - (1 << 63)
            lines[key] = lines.get(key, 0) + len(line.split())
        return (row, len(found), len(b"".join(found).decode("utf-8", "replace")),
                len(text) - len(text.translate(None, SYMBOLS)), n_dup, repeated_words(found), list(lines),
                list(lines.values()), xxh3_64_intdigest(array("q", sorted(lines)).tobytes()) - (1 << 63))

    return lambda texts: map(measure, texts)


def rate_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                   line_documents: int = LINE_DOCUMENTS, left_share: float = LEFT_SHARE) -> DataFrame:
    """Counts and a verdict for every row of ``docs``.

    n_words, word_chars, n_symbols, n_dup_lines (lines with a word that equal an earlier line), n_repeat_words
    (words in three-word runs found twice or more); base_failed: under 50 words, or over half of them repeated;
    n_shared_words: words in lines that ``line_documents`` documents of the row's source have; kept: neither base_failed nor depleted.

    Null and empty texts have no words and fail. Rows without a source form a source of their own. Documents of
    a source with the same lines count once, so copies do not turn their own text into boilerplate.
    """
    narrow = docs.select(docs[doc_id].alias("doc_id"), docs[text].alias("text"),
                         F.xxhash64(docs[source], docs[source].isNull()).alias("host"))
    schema = ("row long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "lines array<long>, line_words array<long>, print long")
    rated = stored(annotate(narrow, ["text"], schema, measurer).select("doc_id", "host", "found.*"), "line-counts")
    lines = rated.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("x"))
    lines = lines.select("row", "host", F.col("x.lines").alias("line"), F.col("x.line_words").alias("n"))
    different = rated.select("host", "print", "lines").dropDuplicates(["host", "print"])
    shared = (different.select("host", F.explode("lines").alias("line")).groupBy("host", "line")
              .agg(F.count("*").alias("documents")).where(F.col("documents") >= line_documents))
    shared = small_enough(stored(shared.select("host", "line"), "shared-lines"), BROADCAST_LINES)
    removed = lines.join(shared, ["host", "line"]).groupBy("row").agg(F.sum("n").alias("n_shared_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.col("n_shared_words")
    return (rated.drop("lines", "line_words", "host", "print").join(removed, "row", "left")
            .withColumn("n_shared_words", F.coalesce("n_shared_words", F.lit(0)))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (left >= left_share * F.col("n_words")))
            .drop("row"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition, symbols and shared lines of every document, and whether it is worth keeping."""
    return rate_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
