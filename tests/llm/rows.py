"""Invented documents for the tests: random words, copies, repeated lines, nulls, empty and long texts."""

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "ser", "van", "é") for b in ("n", "ra", "del", "x", "t")]
SCHEMA = "doc_id long, text string, lang string, source string, found string, n_words long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """Rows of SCHEMA: the last two columns only have names that results use too."""
    rng = random.Random(seed)
    shared = [sentence(rng, k) for k in (3, 5, 9, 30)]
    texts = []
    for _ in range(n):
        lines = [rng.choice(shared) if rng.random() < 0.3 else sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 9))]
        texts.append("\n".join(lines))
    texts += texts[:5] + [texts[0]] * 6  # copies
    texts += [None, None, "", " \n\t\n", "x", "\r\n" + shared[3].upper() + " \t", "a b c a b c a b c", "\x00 \x85 　 é",
              "<|endoftext|> end  of\n\n text ", sentence(rng, 9000), "many " * 70]
    rows = [(k * 3, t, "en" if k % 7 else None, rng.choice(["s1", "s2", None]), "x", 1) for k, t in enumerate(texts)]
    return rows + [rows[1], rows[1], (None, "no id", None, None, None, None)]
