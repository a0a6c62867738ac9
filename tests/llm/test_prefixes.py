"""The prefix trie against a plain count of all prefixes."""

from __future__ import annotations

import random

from paintflow.llm import prefixes
from paintflow.llm.prefixes import prefix_trie
from paintflow.llm.queries import trie_nodes


def plain(convs):
    """Figures of each prefix of `convs` {conv_id: [(role, text), ...]} by looking at all of them."""
    members = {}
    for conv_id, turns in convs.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    rows = []
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        parent = min(members[prefix[:-1]]) if prefix else None
        ends = sorted(c for c in ids if len(convs[c]) == len(prefix))
        rows.append((min(ids), len(prefix), parent, len(ids), len(children), len(leaves), saved, ends))
    return rows


def found(trie):
    ends = {}
    for row in trie.ends.collect():
        ends.setdefault(bytes(row.node), []).append(row.conv_id)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    return [(*(r[c] for c in columns), sorted(ends.get(bytes(r.node), []))) for r in trie.nodes.collect()]


def made_up(rng, n):
    """Conversations of made-up turns, many of which share their beginning or are the same."""
    convs = {}
    for conv_id in rng.sample(range(10 * n), n):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "é", "hi", "𝄞 ok", "a long text"])) for _ in range(rng.choice([0, 1, 1, 2, 3, 5]))]
        convs[conv_id] = turns if rng.random() < 0.7 else [("user", "hi"), ("assistant", "é")]
    convs[10 * n] = [("user", "hi")] * 70
    return convs


def table(spark, convs):
    rows = [(c, i or None, r, t, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string"), ids


def test_matches_a_count_of_all_prefixes(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "FORESTS", 2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        convs = made_up(random.Random(13), 300)
        trie = prefix_trie(*table(spark, convs))
        assert sorted(found(trie), key=repr) == sorted(plain(convs), key=repr)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_forests_merge_alike_wherever_they_are_cut():
    rng = random.Random(3)

    def figures(paths, cuts):
        done, forests = [], []
        for start, end in zip([0, *cuts], [*cuts, len(paths)], strict=True):
            rows, edge = prefixes.grow(paths[start:end], list(range(start, end)))
            done += rows
            forests.append(edge)
        rows, edge = prefixes.merge(forests[:2], whole=False)
        more, left = prefixes.merge([edge, *forests[2:]], whole=True)
        assert not left
        return {row[0]: (row[4], *row[6:10]) for row in done + rows + more}

    for _ in range(200):
        paths = sorted(b"".join(rng.choice("ab").encode() * prefixes.TURN_BYTES for _ in range(rng.randint(0, 4))) for _ in range(12))
        assert figures(paths, sorted(rng.sample(range(1, 12), 3))) == figures(paths, [6])


def test_nulls_repeated_rows_and_empty_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(5, None, None, None), (5, 1, "user", "a"), (5, 1, "user", "a"), (7, 0, "", ""), (None, 0, "user", "lost")], schema)
    want = [(5, 0, None, 2, 1, 1, 0, []), (5, 1, 5, 2, 1, 1, 0, [7]), (5, 2, 5, 1, 1, 1, 0, []), (5, 3, 5, 1, 0, 1, 0, [5])]
    assert sorted(found(prefix_trie(turns))) == sorted(want, key=lambda r: r[1])
    empty = prefix_trie(turns.limit(0))
    assert empty.nodes.count() == empty.ends.count() == 0


def test_digests_of_the_conversations_that_end(spark):
    import hashlib

    convs = {i * 3000: [("user", "same")] for i in range(50)} | {-7: [("user", "same")], 1: []}
    got = {r.depth: r.ends_sha256 for r in trie_nodes(*table(spark, convs)).collect()}
    joined = ",".join(map(str, sorted(c for c in convs if convs[c])))
    assert got == {0: hashlib.sha256(b"1").hexdigest(), 1: hashlib.sha256(joined.encode()).hexdigest()}
