import os
import random

from viewlake.llm.token_counts import TokenTrie, count_tokens, piece_scores

from .rows import SCHEMA, WORDS, documents


def test_counts_match_a_unigram_tokenizer(spark):
    from tokenizers import Tokenizer
    from tokenizers.models import Unigram

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = piece_scores(model)
    tokenizer = Tokenizer(Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    trie = TokenTrie(scores)
    for word in [*WORDS, "international", "unbelievably", "straßen,", "12,000.50", "antidisestablishmentarianism"]:
        assert trie.count("▁" + word) == len(tokenizer.encode("▁" + word).ids), word
    got = count_tokens(spark.createDataFrame(documents(), SCHEMA), model)
    want = [(str(d), len((t or "").encode().split()), sum(trie.count("▁" + w.decode()) for w in (t or "").encode().split()))
            for d, t, *_ in documents()]
    assert sorted((str(r.doc_id), r.n_words, r.n_tokens) for r in got.collect()) == sorted(want)


def test_shared_beginnings_and_unknown_characters():
    trie = TokenTrie({"a": -1.0, "b": -1.0, "ab": -1.5, "abb": -4.0})
    assert [trie.count(w) for w in ("ab", "abb", "abab", "aé", "", "é漢")] == [1, 2, 2, 3, 0, 5]
    assert trie.nodes == 9  # the root, a, ab, abb, aba, abab, aé, é, é漢


def test_long_words_are_counted_without_the_trie():
    rng = random.Random(4)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 6))): -rng.random() * 9 for _ in range(80)}
    whole = TokenTrie(scores, shared=10**9)
    for shared in (1, 5, 64):
        trie = TokenTrie(scores, shared)
        for _ in range(60):
            word = "".join(rng.choices("abcd", k=rng.choice([shared - 1, shared, shared + 1, 40, 300])))
            assert trie.count(word) == whole.count(word)
        assert trie.nodes <= 1 + 60 * shared


def test_empty_table(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert count_tokens(spark.createDataFrame([], SCHEMA), model).count() == 0
