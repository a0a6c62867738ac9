"""Language identification: accuracy on held-out texts and odd rows. The texts are made up of syllables."""

from __future__ import annotations

import random

from paintflow.llm.language import identify, keep_known_languages, train

SYLLABLES = {"aa": "the ing ion er th st".split(), "bb": "ung sch ein ß ich der".split(), "cc": "ción os ñ ado ll ez".split()}


def sentence(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, lang, rng.randint(3, 60)), lang) for i in range(200) for lang in SYLLABLES]
    learned = spark.createDataFrame([*rows, (1, None, "aa"), (2, "text", None)], "doc_id long, text string, lang string")
    model = train(learned, rows_per_language=150)
    assert model.languages == ["aa", "bb", "cc"]
    fresh = [(i, sentence(rng, lang, rng.randint(5, 60)), lang) for i in range(100) for lang in SYLLABLES]
    tests = spark.createDataFrame(fresh, "doc_id long, text string, score string")
    found = identify(tests.withColumnRenamed("score", "want"), model).collect()
    assert len(found) == len(fresh) and sum(r.lang_pred == r.want for r in found) >= 0.99 * len(fresh)
    assert all(0 <= r.score <= 1 for r in found)
    odd = [None, "", "123 %%% \n", sentence(rng, "bb", 200_000), "ñ"]
    got = [tuple(r)[1:] for r in identify(spark.createDataFrame(list(enumerate(odd)), "score long, text string"), model).collect()]
    assert sorted(lang for lang, _ in got) == ["bb", "cc", "und", "und", "und"]


def test_filter_keeps_documents_with_a_language(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, lang, 20), lang, "x") for i in range(30) for lang in SYLLABLES]
    docs = spark.createDataFrame([*rows, (500, sentence(rng, "aa", 9), None, "x"), (501, "### 12", "aa", "x"), (502, None, "aa", "x")], "doc_id long, text string, lang string, score string")
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*(r[0] for r in rows), 500])
    assert keep_known_languages(docs.limit(0)).count() == 0


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    row = identify(docs, train(docs)).first()
    assert (row.lang_pred, row.score) == ("und", 0.0)


def test_filter_drops_languages_that_no_row_teaches(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, lang, 30), lang) for i in range(100) for lang in SYLLABLES]
    unknown = [
        "Вчера вечером мы долго гуляли по набережной.",
        "昨天晚上我们在河边散步，谈论天气和工作。",
        "Wczoraj wieczorem długo spacerowaliśmy nad rzeką.",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)),
    ]
    docs = spark.createDataFrame([*rows, *((1000 + i, text, None) for i, text in enumerate(unknown))], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in keep_known_languages(docs).collect()) == sorted(r[0] for r in rows)
