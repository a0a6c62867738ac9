"""Reply paths and transcripts against plain walks; all chat turns are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paintflow.llm.replies import format_conversations, linear_links, linear_replies, reply_paths, transcript, turns_of


def test_paths_match_a_walk_up_from_each_leaf(spark):
    rng = random.Random(12)
    rows, parents, scores = [], {}, {}
    for tree in range(30):
        for i in range(rng.randint(1, 25)):
            parent = rng.choice([i - 1, rng.randrange(i)]) if i and rng.random() < 0.95 else rng.choice([None, 999])
            parents[tree, i], scores[tree, i] = parent, rng.choice([None, 0, 1, 2])
            rows.append((tree, i, parent, scores[tree, i]))
    rows += [(50, 1, 2, 5), (50, 2, 1, 5), (50, 3, 2, 5), (51, 1, 1, 0), (52, None, 1, 0), (None, 1, None, 0)]
    links = spark.createDataFrame(rows + rows[:9], "conv_id long, message_id long, parent_id long, score int")
    want = {}
    for tree, leaf in parents:
        if (tree, leaf) not in {(t, p) for (t, _), p in parents.items()}:
            path = [leaf]
            while (tree, parents[tree, path[0]]) in parents:
                path.insert(0, parents[tree, path[0]])
            want.setdefault(tree, []).append((-sum(scores[tree, m] or 0 for m in path), leaf, path))
    want = {(tree, leaf, rank): path for tree, paths in want.items() for rank, (_, leaf, path) in enumerate(sorted(paths), 1)}
    got = {}
    for r in reply_paths(links).orderBy("place").collect():
        got.setdefault((r.conv_id, r.leaf, r.rank), []).append(r.message_id)
    assert got == want
    assert {(r.conv_id, r.rank) for r in reply_paths(links, best=2).collect()} == {(tree, rank) for tree, _, rank in want if rank <= 2}


def test_any_text_can_be_read_back(spark):
    texts = ["", None, "\n", "a\nb", "<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<|", "|>", "<", "\\", "$1 %0A é 𝄞", "<" * 3 + "|" * 3]
    roles = ["user", "assistant", None, "", "a\nb%", "<|im_start|>"]
    rows = [(c, t, role, text) for c, text in enumerate(texts) for t, role in enumerate(roles)] + [(90, None, "user", "first"), (90, 0, "user", "next"), (90, 0, "user", "next")]
    turns = linear_replies(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3))
    made = format_conversations(turns, linear_links(turns)).withColumn("all", transcript(F.col("pieces")))
    got = {r.conv_id: r for r in made.withColumn("turns", turns_of(F.col("all"))).collect()}
    want = {}
    for conv_id, _, role, text in rows:
        want.setdefault(conv_id, []).append((role or "", text or ""))
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    for r in got.values():
        assert r.all.count("<|im_start|>") == r.all.count("<|im_end|>") == r.n_turns == len(want[r.conv_id])
        assert [p.learn for p in r.pieces][1::3] == [role == "assistant" for role, _ in want[r.conv_id]]


def test_long_threads_and_empty_tables(spark):
    turns = linear_replies(spark.range(900).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.col("id").cast("string").alias("text")))
    row = format_conversations(turns, linear_links(turns)).select(turns_of(transcript(F.col("pieces"))).alias("turns")).first()
    assert [int(t.text) for t in row.turns] == list(range(900))
    assert format_conversations(turns.limit(0), linear_links(turns.limit(0))).isEmpty()
