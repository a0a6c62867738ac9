"""Groups spelling variants: rare words that are one edit away from a much more frequent one.

One edit changes the counts of at most two letters, each by one. So the squared distance of two words'
letter counts is 1 or 2, and a matrix product gives it for whole blocks of words at once.
The letters are dealt into five sets, of which an edit leaves three as they are. Words are
filed under their counts in each three sets, and only those in one file are multiplied, by
blocks of equal and adjacent length.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.blocks import block_pairs
from paintflow.llm.common import lower_ascii, stored

WORD = r"([A-Za-zÀ-ÿ]+)"
#: Sets of letters that are about equally frequent; accented ones are dealt by their code.
LETTER_SETS = ("eodfgx", "alcwvz", "irupbq", "nhmykj", "ts")
#: The sets in which words must agree, by number of the file.
FILES = tuple(combinations(range(5), 3))
BLOCK = 256


def _set_weights() -> np.ndarray:
    """A weight per letter (by its Latin-1 code) and set; sums of weights name the counts in a set."""
    weights = np.zeros((256, 5), np.uint64)
    numbers = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
    for code in range(256):
        dealt = [number for number, letters in enumerate(LETTER_SETS) if chr(code) in letters]
        weights[code, dealt[0] if dealt else code % 5] = numbers[code]
    return weights


SET_WEIGHTS = _set_weights()
#: For each combination of sets in which two words agree (one bit each), the first file they share.
FIRST_FILE = np.array([next((n for n, sets in enumerate(FILES) if all(agree >> s & 1 for s in sets)), -1) for agree in range(32)])


class Words:
    """Words as one array of letters, with their counts."""

    def __init__(self, words: pa.Array):
        encoded = [word.encode("latin-1") for word in words.to_pylist()]
        self.size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        self.start = np.cumsum(self.size) - self.size
        self.letters = np.frombuffer(b"".join(encoded), np.uint8)

    def set_sums(self) -> np.ndarray:
        """One number for each word and set of letters; equal counts give equal numbers."""
        return np.add.reduceat(SET_WEIGHTS[self.letters], self.start) if len(self.size) else np.zeros((0, 5), np.uint64)

    def counts(self, order: np.ndarray) -> np.ndarray:
        """Letter counts of the words in `order`, one row each."""
        used, column = np.unique(self.letters, return_inverse=True)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        exact = np.float32 if self.size.max() < 2048 else np.float64
        table = np.zeros((len(order), len(used)), exact)
        np.add.at(table, (np.repeat(place, self.size), column), 1)
        return table

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words `a` and `b` differ by one replaced letter, or one that only `b` has."""
        size = self.size[a]
        offset = np.cumsum(size) - size
        pair = np.repeat(np.arange(len(a)), size)
        place = np.arange(len(pair)) - offset[pair]
        own = self.letters[self.start[a][pair] + place]
        longer = self.size[b] - size
        from_start = own != self.letters[self.start[b][pair] + place]
        from_end = own != self.letters[(self.start[b] + longer)[pair] + place]
        first = np.minimum.reduceat(np.where(from_start, place, size[pair]), offset)
        last = np.maximum.reduceat(np.where(from_end, place, -1), offset)
        return np.where(longer == 0, first == last, last < first)


def _near(table: pa.Table) -> pa.Table:
    """Pairs of words of one work at one edit, each from the first file that they share."""
    words = Words(table["word"].combine_chunks())
    work, file = table["work"].to_numpy(), table["file"].to_numpy()
    side, cross = table["side"].to_numpy(), table["cross"].to_numpy()
    order = np.lexsort((words.size, work))
    _, run = np.unique(work[order], return_inverse=True)
    code = run * (int(words.size.max()) + 2) + words.size[order]
    end = np.searchsorted(code, code + 1, "right")
    counts, sums = words.counts(order), words.set_sums()
    square = (counts * counts).sum(axis=1)
    left, right = [], []
    for at in range(0, len(order), BLOCK):
        to = min(at + BLOCK, len(order))
        for start in range(at, end[to - 1], 64 * BLOCK):
            stop = min(end[to - 1], start + 64 * BLOCK)
            apart = square[at:to, None] + square[start:stop] - 2 * (counts[at:to] @ counts[start:stop].T)
            i, j = np.nonzero((apart > 0.5) & (apart < 2.5))
            i, j = i + at, j + start
            fits = (j > i) & (j < end[i])
            a, b = order[i[fits]], order[j[fits]]
            agree = ((sums[a] == sums[b]) << np.arange(5)).sum(axis=1)
            fits = (FIRST_FILE[agree] == file[a]) & (~cross[a] | (side[a] != side[b]))
            a, b = a[fits], b[fits]
            if len(a):
                fits = words.one_edit(a, b)
                left.append(a[fits])
                right.append(b[fits])
    a, b = (np.concatenate(found) if found else np.empty(0, np.int64) for found in (left, right))
    return pa.table({"word": table["word"].take(a), "n": table["n"].take(a), "near": table["word"].take(b), "near_n": table["n"].take(b)})


def _file(batches):
    """Each word under the counts of its letters in each three sets."""
    for batch in batches:
        sums = Words(batch.column(0)).set_sums()
        keys = np.stack([sums[:, list(sets)].astype(np.uint64) @ np.array([1, 3, 5], np.uint64) for sets in FILES], axis=1)
        at = np.repeat(np.arange(batch.num_rows), len(FILES))
        files = np.tile(np.arange(len(FILES), dtype=np.int32), batch.num_rows)
        columns = [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(files), pa.array(keys.ravel().view(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n", "file", "key"])


def near_words(words: DataFrame, block_rows: int = 4096, group_rows: int = 200_000) -> DataFrame:
    """(word, n, near, near_n) for each pair of `words` (word, n) at one edit, in one of both orders.

    Words are distinct runs of Latin-1 letters. Files of many words are dealt into blocks that are compared in tasks of their own.
    """
    filed = words.select("word", "n").mapInArrow(_file, "word string, n long, file int, key long")
    works = block_pairs(filed, ["file", "key"], "word", block_rows, group_rows, len(FILES) * words.count())
    return works.drop("key").groupBy("part").applyInArrow(_near, "word string, n long, near string, near_n long")


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of the words in `docs` (text) of some length that occur often enough."""
    words = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), 1)).alias("word"))
    words = words.where(F.char_length("word") >= min_length).select(lower_ascii(F.col("word")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in `docs` (text) that occurs at least `min_count` times.

    Words are runs of Latin letters, accented ones included, of at least `min_length` letters; only A-Z are lower-cased.
    `n_near` counts the words at one inserted, deleted or replaced letter. `form` is the most frequent of them, ties
    by code points, if it occurs at least `ratio` times as often as the word, else null; `root` is the last
    form when forms are followed. Null texts have no words; an empty table gives no rows.
    """
    words = stored(word_counts(docs, min_length, min_count))
    pairs = stored(near_words(words))
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    linked = both.groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(linked, "word", "left").withColumn("form_n", F.when(-F.col("best.less") >= ratio * F.col("n"), -F.col("best.less")))
    found = stored(found.withColumn("form", F.when(F.col("form_n").isNotNull(), F.col("best.near"))))

    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = stored(joined)
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            break
    n_near = F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", n_near, "form_n")
