"""The word-pair model against its formulas written out over counted words, and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from paintflow.llm import perplexity
from paintflow.llm.perplexity import Discounts, score, train


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in lowered.replace("\n", " ").replace("\t", " ").split(" ") if w] + [None]


def plain_model(texts):
    """Probability of a word after another by the definition of the model."""
    pairs = Counter(pair for text in texts for own in [tokens(text)] for pair in zip(["<begin>", *own], own, strict=False))
    followers, endings = defaultdict(Counter), Counter()
    for (first, second), n in pairs.items():
        followers[first][second] = n
        endings[second] += 1
    vocabulary = len(endings)

    def cut(counts):
        having = Counter(counts)
        return Discounts.of(*(having[i] for i in range(1, 5)))

    of_pairs, of_endings = cut(pairs.values()), cut(endings.values())
    off = lambda discounts, n: 0 if not n else discounts[min(n, 3) - 1]
    total = sum(endings.values())
    free = sum(off(of_endings, n) for n in endings.values()) / total

    def probability(first, second):
        lower = (endings[second] - off(of_endings, endings[second])) / total + free / (vocabulary + 1)
        own = followers.get(first)
        if not own:
            return lower
        size = sum(own.values())
        return (own[second] - off(of_pairs, own[second])) / size + sum(off(of_pairs, n) for n in own.values()) / size * lower

    return probability, [*endings, "unseen word"]


@pytest.mark.parametrize("split_bytes", [1 << 30, 500])
def test_scores_match_the_formulas(spark, split_bytes, monkeypatch):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "The"]
    make = lambda n: " \n".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    learned = [make(rng.randint(0, 30)) for _ in range(200)] + [None]
    tests = [None, "", "  ", "new words only", "THE the tHe", "ÉTÉ été Été", *(make(20) for _ in range(20)), make(3000)]
    model = train(spark.createDataFrame([(t,) for t in learned], "text string"), split_bytes)
    probability, outcomes = plain_model(learned)
    assert all(sum(probability(first, x) for x in outcomes) == pytest.approx(1) for first in ("<begin>", "w0", "w39", "unseen"))
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", 4000)
    counts = Counter(t for text in learned for t in tokens(text))
    n, v = sum(counts.values()), len(counts)
    rows = score(spark.createDataFrame([(i, t, "x") for i, t in enumerate(tests)], "doc_id long, text string, score string"), model).collect()
    assert len(rows) == len(tests)
    for row in rows:
        own = tokens(tests[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(t in counts for t in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own))
        assert row.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip(["<begin>", *own], own, strict=False)), rel=1e-5)


def test_held_out_text_is_likelier_than_by_frequencies(spark):
    rng = random.Random(7)
    follow = {i: [rng.randrange(100) for _ in range(4)] for i in range(100)}

    def make():
        at, words = rng.randrange(100), []
        for _ in range(60):
            at = rng.choice(follow[at])
            words.append(f"w{at}")
        return (" ".join(words),)

    rows = score(spark.createDataFrame([make() for _ in range(50)], "text string"), train(spark.createDataFrame([make() for _ in range(500)], "text string"))).collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_long_texts_are_hashed_alike_in_pieces(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"word{i}" for i in range(5000)) + " " + "x" * 9000
    whole = next(perplexity.token_batches(pa.array([text])))[2]
    monkeypatch.setattr(perplexity, "CHUNK_BYTES", 1000)
    assert np.array_equal(whole, next(perplexity.token_batches(pa.array([text])))[2])


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    row = score(docs, train(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0.0)
