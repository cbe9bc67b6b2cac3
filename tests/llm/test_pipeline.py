"""The whole corpus pipeline on invented documents: what goes, what stays, and whole texts in the sequences."""

import os
import random

import numpy as np

import corpus_pipeline

from .rows import sentence


def test_copies_and_leaks_go_and_the_rest_is_packed_whole(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(3)
    texts = [" ".join(sentence(rng, 12) for _ in range(8)) for _ in range(30)]
    item = sentence(rng, 25)
    texts += [texts[0], texts[1] + " more", f"{texts[2][:200]} {item} {texts[3][:200]}", None, ""]
    docs = [(k, t, "en" if t else None, "s", len(t or "")) for k, t in enumerate(texts)]
    root = str(tmp_path)
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, root).orderBy("doc_id", "start").collect()
    tokens = {}
    for p in pieces:
        tokens.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
    assert 30 not in tokens and 32 not in tokens and 33 not in tokens
    assert len(set(tokens) & set(range(30))) == 30
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    assert tokens[5] == encode(texts[5], add_special_tokens=False).ids + [1]
