"""Benchmark windows in documents against a plain scan of word lists."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from pyspark.sql import functions as F

from paintflow.llm.decontamination import contamination, drop_contaminated, words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def scan(docs, items, size):
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) by comparing every position."""
    result = []
    for doc_id, text in docs:
        own, hit, ids = split(text), set(), set()
        for item_id, passage in items:
            item = split(passage)
            for at in range(max(1, len(item) - size + 1) if item else 0):
                window = item[at : at + size]
                for place in range(len(own) - len(window) + 1):
                    if own[place : place + len(window)] == window:
                        hit |= set(range(place, place + len(window)))
                        ids.add(item_id)
        named = sorted(str(i) for i in ids if i is not None)
        result.append((doc_id, len(own), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("short_items", [False, True])
def test_matches_a_plain_scan(spark, short_items):
    rng = random.Random(2)
    vocabulary = ["the", "of", "Été", "x1", *(f"w{i}" for i in range(30))]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 25)))) for i in range(12)]
    items += [(3, items[2][1]), (None, items[4][1]), (50, None), (51, " -- ")]
    items += [(60, "Solo"), (61, "two Words")] if short_items else []
    docs = [(1, None), (2, ""), (3, "..."), (None, items[5][1]), (4, "solo TWO words"), (4, "solo TWO words"), (4, "other text")]
    for i in range(40):
        own = rng.choices(vocabulary, k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(items)[1] or ""
            own[rng.randint(0, len(own)) :] = re.split(r"\s+", passage.upper())[rng.randint(0, 3) :] + own[:5]
        docs.append((100 + i, ", ".join(own)))
    table = spark.createDataFrame([(*d, "s") for d in docs], "doc_id long, text string, w string")
    bench = spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, window int")
    got = contamination(table, bench, 8)
    rows = got.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    want = scan(docs, items, 8)
    assert sorted(map(tuple, rows), key=repr) == want
    clean = drop_contaminated(table, bench, 8)
    assert clean.columns == table.columns
    assert sorted((r.doc_id for r in clean.collect()), key=repr) == sorted((w[0] for w in want if not w[5]), key=repr)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    assert contamination(docs, items.limit(0)).first().contaminated is False
    assert contamination(docs.limit(0), items).count() == 0
    assert contamination(docs, items).first().n_hit == 10


def test_words_are_found_fast(spark):
    """The same words as the negated class finds, in less than half its time."""
    every = "".join(f"{chr(c)}a" for c in [*range(1, 0xD800), *range(0xE000, 0x11000), 0x1F600, 0x10FFFF])
    row = spark.createDataFrame([(every,)], "text string").select(words(F.col("text"))).first()
    assert row[0] == split(every)
    texts = spark.range(0, 4000, 1, 4).select(F.repeat(F.concat(F.lit("some Été words, "), "id"), 200).alias("text")).localCheckpoint()

    def seconds(found):
        taken = []
        for _ in range(3):
            started = time.monotonic()
            texts.agg(F.sum(F.size(found))).first()
            taken.append(time.monotonic() - started)
        return min(taken)

    assert seconds(words(F.col("text"))) < seconds(F.regexp_extract_all("text", F.lit(WORD.pattern), F.lit(0))) / 2
