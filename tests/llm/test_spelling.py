"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from paintflow.llm.spelling import near_words, spelling_variants


def is_near(a, b):
    """Whether one inserted, deleted or replaced letter makes `a` into `b`."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(texts, min_length, min_count, ratio):
    runs = Counter("".join(c.lower() if c < "\x7f" else c for c in run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {w: c for w, c in runs.items() if len(w) >= min_length and c >= min_count}
    near = {w: [x for x in n if is_near(w, x)] for w in n}
    form = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return [(w, form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n]


def test_matches_a_comparison_of_all_words(spark):
    rng = random.Random(11)
    stems = ["".join(rng.choices("abeÉßé÷t", k=rng.randint(3, 7))) for _ in range(60)]
    texts = []
    for _ in range(500):
        words = []
        for stem in rng.choices(stems, [100 / (i + 1) for i in range(60)], k=30):
            at = rng.randrange(len(stem))
            words.append(stem if rng.random() < 0.8 else stem[:at] + rng.choice(["", "a", "ÿ", stem[at] * 2]) + stem[at + 1 :])
        texts.append(rng.choice([" ", "\n", "1", "€"]).join(words).replace("e", rng.choice("eE")))
    texts += [None, "", "x" * 50_000 + " " + "x" * 50_001, "x" * 50_000 + " " + "x" * 50_001]
    texts += ["bbbbbb"] * 2 + ["bbbbba"] * 8 + ["bbbbaa"] * 40
    docs = spark.createDataFrame([(t, i, "x") for i, t in enumerate(texts)], "text string, n int, word string")
    got = spelling_variants(docs, min_length=4, ratio=3).collect()
    want = plain(texts, 4, 2, 3)
    assert sum(w[1] != w[2] for w in want if w[1]) > 0
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert spelling_variants(docs.limit(0)).isEmpty()


def test_large_files_are_dealt_into_blocks(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.sample("abcdefg", 7)) + rng.choice(["", "t", "s", "tt"]) for _ in range(1500)})
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = sorted(tuple(sorted((r.word, r.near))) for r in near_words(table, block_rows=50, group_rows=500).collect())
    assert got == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if is_near(a, b)]
