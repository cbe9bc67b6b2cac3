"""Language identification by compression: a text belongs to the language whose sample text compresses it best.

Each language has a raw-content zstandard dictionary of sample text. A text is encoded block by block with every
dictionary; the smallest total wins, and a win by a narrow margin is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import annotate, free_name

#: Sample text per language: bytes in its dictionary, and characters taken from one document.
DICTIONARY_BYTES, SAMPLE_CHARS = 64_000, 400
#: Documents of a language that are drawn for its dictionary.
SAMPLE_ROWS = 600
BLOCK_BYTES, LEVEL = 4096, 6
#: A prediction needs to save this share of the runner-up's size.
MIN_MARGIN = 0.005
UNDETERMINED = "und"
#: ASCII letters (lower-cased before) and non-ASCII bytes stay, the rest becomes a space.
_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
_LETTER = re.compile(r"[^\W\d_]")


def letters(text: str) -> bytes:
    """The lower-cased words of a text without digits and ASCII punctuation."""
    return b" ".join(text.lower().encode().translate(_LETTERS).split())


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        sample_rows: int = SAMPLE_ROWS) -> dict[str, bytes]:
    """A dictionary of sample text per language, from about ``sample_rows`` documents of each, drawn by a hash.

    The sample is bounded whatever the size of the table; rows without text, language or id are not used.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(doc_id).alias("draw"),
                           F.col(doc_id).isNotNull().alias("known"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("known"))
    totals = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not totals:
        return {}
    share = F.create_map(*[F.lit(x) for k, n in totals.items() for x in (k, min(1.0, sample_rows / n))])
    drawn = rows.where((F.pmod("draw", F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")]) & F.col("text").isNotNull())
    parts: dict[str, list[bytes]] = {}
    for r in sorted(drawn.select("lang", "draw", F.substring("text", 1, 2 * SAMPLE_CHARS).alias("text")).collect(),
                    key=lambda r: (r["draw"], r["text"])):
        parts.setdefault(r["lang"], []).append(letters(r["text"])[:SAMPLE_CHARS])
    return {k: b" ".join(v)[:DICTIONARY_BYTES] for k, v in parts.items() if any(v)}


def classifier(dictionaries: dict[str, bytes], min_margin: float) -> Callable[[bytes | None], tuple]:
    """The function that classifies one text."""
    import zstandard

    encoders = {}
    for lang, sample in sorted(dictionaries.items()):
        content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        encoders[lang] = zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False).compress

    def classify(text: bytes | None) -> tuple:
        written = text.decode("utf-8", "replace") if text else ""
        if not encoders or not _LETTER.search(written):
            return UNDETERMINED, 0.0, False
        plain = letters(written)
        blocks = [plain[k:k + BLOCK_BYTES] for k in range(0, len(plain), BLOCK_BYTES)]
        sizes = sorted((sum(len(encode(b)) for b in blocks), lang) for lang, encode in encoders.items())
        best = sizes[0][0]
        margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], min(1.0, 10 * margin), margin >= min_margin

    return classify


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", into: str = "language",
             min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with a struct ``into``: lang, score (0 to 1, full if a tenth smaller than the runner-up), accepted.

    Null texts and texts without a letter get ``und`` and are not accepted; ties go to the first language in
    alphabetical order and are not accepted either. One row per row of ``docs``, whole texts.
    """
    return annotate(docs, [text], "lang string, score double, accepted boolean",
                    lambda: partial(map, classifier(dictionaries, min_margin)), into)


def held_out(doc_id: str = "doc_id"):
    """A fixed quarter of all documents that the dictionaries never see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, with the held-out quarter marked for measuring accuracy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    learned = fit(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), learned)
            .select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
                    "language.score", "language.accepted"))


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without those whose language cannot be told."""
    into = free_name(docs, "language")
    judged = identify(docs, fit(docs.where(~held_out())), into=into)
    return judged.where(F.col(into)["accepted"]).select(*docs.columns)
