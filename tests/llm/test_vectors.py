"""Embedding links against all cosines computed outright."""

from __future__ import annotations

import numpy as np
import pytest

from paintflow.llm.vectors import code_shape, learn_rotation, near_vectors


def at_cosine(rng, vector, cosine):
    """A random vector at the given cosine to `vector`."""
    side = rng.normal(size=len(vector))
    side -= side @ vector / (vector @ vector) * vector
    return cosine * vector / np.linalg.norm(vector) + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def brute_force(rows, least):
    """vec_id -> (n_links, component_id) for unique ids and usable vectors."""
    units = np.array([v for _, v, _ in rows], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([label for _, _, label in rows])
    linked = (units @ units.T >= least) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    component = np.array([i for i, _, _ in rows])
    while True:
        lower = np.minimum(component, np.where(linked, component, component.max()).min(axis=1))
        if (lower == component).all():
            return {i: (int(n), int(c)) for (i, _, _), n, c in zip(rows, linked.sum(axis=1), component, strict=True)}
        component = lower


def test_groups_of_copies_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    rows = []
    for group in (1, 1, 2, 5, 150):
        for label in (0, 1):
            center = rng.normal(size=32)
            rows += [(0, at_cosine(rng, center, 0.99).tolist(), label) for _ in range(group)]
            rows += [(0, center.tolist(), label)] * 2
    rows = [(int(i), vector, label) for i, (_, vector, label) in zip(rng.permutation(len(rows)), rows, strict=True)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table, block_rows=40).collect()}
    assert got == brute_force(rows, 0.93)


@pytest.mark.parametrize("bucket_rows", [128, 1])
def test_recall_just_above_the_limit(spark, bucket_rows):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        center = rng.normal(size=64)
        rows += [(2 * i, center.tolist(), 0), (2 * i + 1, at_cosine(rng, center, 0.9301).tolist(), 0)]
        rows += [(10_000 + i, at_cosine(rng, center, 0.92).tolist(), 0)] if i % 3 == 0 else []
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    want = sum(n for n, _ in brute_force(rows, 0.93).values())
    found = sum(r.n_links for r in near_vectors(table, bucket_rows=bucket_rows).collect())
    assert want * 0.97 <= found <= want


def test_odd_rows(spark):
    one, nan, inf = [1.0, 2.0], [1.0, float("nan")], [float("inf"), 1.0]
    rows = [(1, one, 0), (1, one, 0), (2, one, 0), (3, one, 1), (4, one, None), (5, one, None), (6, None, 0), (7, [], 0), (8, [0.0, 0.0], 0)]
    rows += [(9, nan, 0), (10, nan, 0), (11, inf, 0), (12, [1.0, None], 0), (13, [1.0, 2.0, 0.0], 0), (14, [2.0, 4.0], 0), (None, one, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as node", "2 as links")
    got = sorted((tuple(r) for r in near_vectors(table).collect()), key=repr)
    alone = [(i, 0, i, True) for i in range(4, 14)]
    want = [(1, 3, 1, True)] * 2 + [(2, 3, 1, False), (14, 3, 1, False), (3, 1, 3, True), (None, 1, 3, False), *alone]
    assert got == sorted(want, key=repr)
    assert near_vectors(table.limit(0)).count() == 0


def test_larger_tables_keep_recall_and_candidates_level():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    others = np.array([at_cosine(rng, v, 0.9301) for v in vectors[:1000]])
    for rows in (50_000, 500_000, 50_000_000):
        tables, bits = code_shape(rows, 128)
        more_tables, more_bits = code_shape(10 * rows, 128)
        assert more_tables * 10 * rows / 2**more_bits < 2 * tables * rows / 2**bits
        mean, projection = learn_rotation(vectors, tables * bits)
        codes, near = (((x - mean) @ projection >= 0).reshape(-1, tables, bits) for x in (vectors[:1000], others))
        assert (codes == near).all(axis=2).any(axis=1).mean() >= 0.97
