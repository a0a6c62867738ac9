"""SimHash links and components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from paintflow.llm.components import connected_components
from paintflow.llm.simhash import code_keys, drop_near_duplicates, fingerprint_links, near_duplicates


def smallest_reachable(ids, linked):
    """Smallest id reachable from each position, by plain search over all pairs."""
    label = {}
    for start in sorted(range(len(ids)), key=lambda i: ids[i]):
        stack = [] if start in label else [start]
        while stack:
            at = stack.pop()
            if at not in label:
                label[at] = ids[start]
                stack += [other for other in range(len(ids)) if other not in label and linked(at, other)]
    return label


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_every_pair_within_four_bits_shares_a_key():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64) * np.uint64(2)
    flipped = prints.copy()
    for row in range(len(prints)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            flipped[row] ^= np.uint64(1) << np.uint64(bit)
    keys = [[set() for _ in prints] for _ in range(2)]
    for side, values in zip(keys, (prints, flipped), strict=True):
        for at, key in zip(*code_keys(values), strict=True):
            side[at].add(key)
    assert all(a & b for a, b in zip(*keys, strict=True))


def test_components_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", "  \n", "Été À", "été À", "ÉTÉ À", "one", "ONE", "a b c d", "a\tb  c\nd"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.choice([3, 30, 400]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(words)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(i * 7 % 1009, text, "extra") for i, text in enumerate(texts)] + [(7, "", "repeated id"), (0, None, "repeated row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    prints = [plain_fingerprint(text) for _, text, _ in rows]
    want = smallest_reachable([row[0] for row in rows], lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    got = sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect())
    assert got == sorted((row[0], prints[i], want[i]) for i, row in enumerate(rows))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_large_bucket_is_dealt_into_blocks_without_losing_links(spark):
    """Fingerprints in chains of close neighbours; blocks of 16 rows force pairs of blocks."""
    rng = random.Random(3)
    prints = {0}
    while len(prints) < 300:
        prints.add(rng.choice(sorted(prints)) ^ sum(1 << bit for bit in rng.sample(range(12), 2)))
    prints |= {1 << 40 | 1 << 41 | 1 << 42 | 1 << 43 | 1 << 44}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = fingerprint_links(df, 2, block_rows=16, group_rows=500)
    got = {r.node: r.component for r in connected_components(links).collect()}
    ids = sorted(prints)
    want = smallest_reachable(ids, lambda i, j: (ids[i] ^ ids[j]).bit_count() <= 2)
    assert {p: got.get(p, p) for p in ids} == {ids[i]: c for i, c in want.items()}


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (None, "x y z"), (None, None)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(docs).collect()} == {None}
    assert drop_near_duplicates(docs).count() == 3
    assert near_duplicates(docs.limit(0)).count() == drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 200)] + [(5, i) for i in range(300, 400)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 201)}, **{i: 5 for i in (5, *range(300, 400))}}
