"""Line removal against a comparison of each line with all earlier ones."""

from __future__ import annotations

import random
import time

from pathlib import Path

from pyspark.sql import functions as F

from paintflow.llm import common
from paintflow.llm.common import possibly_among, shared_dir
from paintflow.llm.lines import drop_repeated_lines, segment_keys, without_repeated_lines


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(docs, min_chars, max_edits, near_chars):
    """(doc_id, text, n_lines, n_dropped) by comparing each line with every earlier one."""
    seen, result = [], []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        kept = []
        for line in (text or "").split("\n"):
            near = [x for x in seen if x == line or min(len(x), len(line)) >= near_chars and abs(len(x) - len(line)) <= max_edits and edits(x, line) <= max_edits]
            if len(line) < min_chars or not near:
                kept.append(line)
            if len(line) >= min_chars:
                seen.append(line)
        n = text.count("\n") + 1 if text is not None else 0
        result.append((doc_id, None if text is None else "\n".join(kept), n, n - len(kept) if n else 0))
    return result


def test_matches_a_comparison_of_all_lines(spark):
    rng = random.Random(8)
    pool = ["", "short", "é" * 12]
    pool += ["".join(rng.choices("abcdé ", k=rng.randint(8, 40))) for _ in range(60)]

    def edited(line):
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(line))
            line = line[:at] + rng.choice(["", "x", "ß"]) + line[at + rng.randint(0, 1) :]
        return line

    docs = [(i * 31 % 97, "\n".join(edited(rng.choice(pool)) for _ in range(rng.randint(0, 12)))) for i in range(90)]
    docs += [(200, None), (201, ""), (None, "\n".join(pool))]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, n_lines int, line int")
    got = without_repeated_lines(table, 6, 2, 16).select("doc_id", "text", "n_lines", "n_dropped").collect()
    want = plain(docs, 6, 2, 16)
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    left = drop_repeated_lines(table, 6, 2, 16)
    assert left.columns == table.columns
    assert sorted((r.doc_id for r in left.collect()), key=repr) == sorted((w[0] for w in want if not w[3] or w[1].strip(" ")), key=repr)


def test_lines_within_the_limit_share_a_key(spark):
    rng = random.Random(1)
    pairs = []
    for _ in range(4000):
        line = "".join(rng.choices("ab", k=rng.randint(24, 60)))
        for limit in (1, 2, 3):
            copy = line
            for _ in range(limit):
                at = rng.randrange(len(copy))
                copy = copy[:at] + rng.choice(["", "x", copy[at] + "y"]) + copy[at + 1 :]
            pairs.append((limit, line, copy))
    df = spark.createDataFrame(pairs, "edits int, a string, b string")
    for limit in (1, 2, 3):
        shared = F.arrays_overlap(segment_keys(F.col("a"), limit), segment_keys(F.col("b"), limit))
        assert df.where(F.col("edits") == limit).where(~shared).isEmpty()


def test_long_lines_with_other_words(spark):
    """Up to two words exchanged, added or left out of lines of 15 to 90 words."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(2000)]
    docs, copies = [], set()
    for i in range(300):
        line = rng.choices(words, k=rng.randint(16, 90))
        copy = list(line)
        for _ in range(rng.randint(1, 2)):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        line, copy = " ".join(line), " ".join(copy)
        docs += [(i, line), (1000 + i, copy)]
        if line == copy or edits(line, copy) <= max(2, int(min(len(line), len(copy)) * 0.05)):
            copies.add(1000 + i)
    got = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).where("n_dropped = 1").collect()
    assert {r.doc_id for r in got} == copies and 100 < len(copies) < 300


def test_texts_are_stored_once_and_not_for_each_key(spark):
    """Made-up lines, each with a copy in which one word differs."""
    rng = random.Random(5)
    docs = []
    for i in range(300):
        words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
        docs += [(i, " ".join(words)), (1000 + i, " ".join([*words[:200], "other", *words[201:]]))]

    def size():
        folder = Path(shared_dir(spark).removeprefix("file:"))
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    table = without_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert size() - before < 2 * sum(len(text) for _, text in docs)
    assert table.where("n_dropped = 1").count() == 300


def test_bitmap_keeps_all_hashes_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    wanted = rows.where("id < 2000").select("hash")
    kept = {r.id for r in possibly_among(rows, "hash", wanted).collect()}
    assert kept >= set(range(2000)) and len(kept) < 2000 + 18_000 * 0.3


def test_bitmap_of_bounded_size_keeps_all_hashes(spark, monkeypatch):
    """One in ten other rows at most as long as the bitmap may grow; more later, but never fewer of those wanted."""
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    wanted = rows.where("id < 2000").select("hash")
    assert possibly_among(rows, "hash", wanted).count() < 2000 + 18_000 * 0.1
    monkeypatch.setattr(common, "BITMAP_WORDS", 100)
    kept = {r.id for r in possibly_among(rows, "hash", wanted).collect()}
    assert kept >= set(range(2000)) and len(kept) < 2000 + 18_000 * 0.5


def test_repeated_rows_many_copies_and_empty_tables(spark):
    line = "a line of boilerplate that stands in every document, number "
    docs = spark.createDataFrame([(i, f"{line}{i % 10}\nown text {i:05}") for i in range(500)] + [(0, f"{line}0\nown text 00000")], "doc_id long, text string")
    texts = [r.text for r in without_repeated_lines(docs).collect()]
    assert sorted(t for t in texts if line in t) == [f"{line}0\nown text 00000"] * 2
    assert len(texts) == 501 and all("own text" in t for t in texts)
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_time_grows_with_the_length_of_a_text(spark):
    """A text of 200,000 lines, of which every other one is repeated."""
    text = "\n".join(f"line number {i - i % 4 * (i % 2)} of a very long text" for i in range(200_000))
    started = time.monotonic()
    row = without_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string"), max_edits=2, near_chars=1000).first()
    lines = text.split("\n")
    assert row.text.split("\n") == list(dict.fromkeys(lines)) and row.n_dropped == len(lines) - len(set(lines)) > 40_000
    assert time.monotonic() - started < 60
