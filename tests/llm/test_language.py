import random

from viewlake.llm.language import fit, identify, with_known_language

from .rows import SCHEMA, documents

#: Invented languages: endings that only one of them uses.
ENDINGS = {"xa": ["ing", "the", "was", "ness"], "yb": ["cion", "ado", "illa", "que"], "zc": ["keit", "sch", "ung", "ß"]}


def labelled(seed, n):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        lang = rng.choice(list(ENDINGS))
        word = lambda: "".join(rng.choice(ENDINGS[lang]) for _ in range(rng.randint(1, 3)))
        rows.append((k, " ".join(word() for _ in range(rng.randint(8, 300))), lang))
    return rows


def test_held_out_accuracy(spark):
    schema = "doc_id long, text string, lang string"
    learned = fit(spark.createDataFrame(labelled(1, 200), schema))
    assert set(learned) == set(ENDINGS)
    rows = identify(spark.createDataFrame(labelled(2, 200), schema), learned).collect()
    assert sum(r.language.lang == r.lang and r.language.accepted for r in rows) >= 198
    assert all(0 <= r.language.score <= 1 for r in rows)


def test_odd_texts(spark):
    schema = "doc_id long, text string, lang string"
    learned = fit(spark.createDataFrame(labelled(1, 100) + [(None, "a", "en"), (1, None, "q"), (2, "b", None)], schema))
    assert set(learned) == set(ENDINGS)
    rows = identify(spark.createDataFrame([(1, None), (2, ""), (3, " 12 !\n"), (4, "é")], "doc_id long, text string"), learned).collect()
    assert [r.language.lang for r in rows[:3]] == ["und"] * 3 and rows[3].language.lang in ENDINGS
    assert not any(r.language.accepted for r in rows[:3])
    assert identify(spark.createDataFrame([(1, "word")], "doc_id long, text string"), {}).first().language.lang == "und"


def test_filter_keeps_columns(spark):
    docs = spark.createDataFrame(documents() + [], SCHEMA).withColumnRenamed("found", "language")
    kept = with_known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.where("text is null").count() == 0
    assert with_known_language(spark, docs.limit(0), "").count() == 0
