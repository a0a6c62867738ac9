"""Language identification with multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from paintflow.llm.common import broadcast_if_small

ORDERS = (2, 3)
BUCKET_BITS = 15
UNKNOWN = "und"
#: Characters scored at a time.
CHUNK = 1 << 19
#: A text is in no known language if its n-grams are less probable than those of the labelled texts by
#: more than the first, in natural logarithms a n-gram, plus the second over the root of their number.
GAP, SHORT_GAP = 2.0, 5.0
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class LanguageModel(NamedTuple):
    """Log probability of each language, of each n-gram bucket in it, and the mean of these in its texts."""

    languages: list[str]
    prior: np.ndarray
    buckets: np.ndarray
    typical: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def _buckets(codes: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each character; spaces count as 0."""
    mixed = np.zeros(len(codes), np.uint32)
    for place in range(order):
        mixed[: len(codes) - place] += codes[place:] * FACTORS[place]
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text numbers, start of each, characters) of a bounded number of characters at a time.

    What is no letter becomes 0. Each piece ends in zeros, so no n-gram spans two texts. A long
    text comes in several pieces.
    """
    numbers, starts, parts, size = [], [], [], 0
    for number, text in enumerate(texts):
        text = (text.as_py() or "").lower()
        for at in range(0, max(1, len(text)), CHUNK):
            codes = np.frombuffer((text[at : at + CHUNK] + "   ").encode("utf-32-le", "replace"), np.uint32)
            numbers.append(number)
            starts.append(size)
            parts.append(codes)
            size += len(codes)
            if size >= CHUNK:
                codes = np.concatenate(parts)
                yield np.array(numbers), np.array(starts), np.where(_letters()[codes], codes, 0).astype(np.uint32)
                numbers, starts, parts, size = [], [], [], 0
    if parts:
        codes = np.concatenate(parts)
        yield np.array(numbers), np.array(starts), np.where(_letters()[codes], codes, 0).astype(np.uint32)


def train(labelled: DataFrame, rows_per_language: int = 5000) -> LanguageModel:
    """A model of the languages in `labelled` (text, lang), learned from whole texts.

    It learns from a sample of about `rows_per_language` rows of each language, chosen by a
    hash of the text; a language with fewer rows is used whole. Rows without lang or text
    are left out.
    """
    labelled = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    totals = labelled.groupBy("lang").agg(F.count("*").alias("total"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.join(broadcast_if_small(totals, 64), "lang").where(draw < rows_per_language / F.col("total"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for numbers, starts, codes in _chunks(batch.column(1)):
                ends = np.append(starts[1:], len(codes))
                for number, start, end in zip(numbers, starts, ends, strict=True):
                    own = counts.setdefault(languages[number], np.zeros((len(ORDERS), 1 << BUCKET_BITS), np.int64))
                    for place, order in enumerate(ORDERS):
                        own[place] += np.bincount(_buckets(codes[start:end], order), minlength=1 << BUCKET_BITS)
        for language, table in counts.items():
            bucket = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(bucket), pa.string()), pa.array(bucket, pa.int32()), pa.array(table.ravel()[bucket], pa.int64())], ["lang", "bucket", "n"])

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    sizes = {row.lang: row.total for row in totals.collect()}
    languages = sorted(sizes)
    table = np.full((len(languages), len(ORDERS) << BUCKET_BITS), 0.5)
    table[np.searchsorted(languages, rows["lang"].to_numpy(str)) if len(rows) else [], rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    table = table.reshape(len(languages), len(ORDERS), 1 << BUCKET_BITS)
    # N-grams without letters say nothing.
    blank = _buckets(np.zeros(1, np.uint32), 1)[0]
    logs = np.log(table / table.sum(axis=2, keepdims=True))
    logs[:, :, blank] = table[:, :, blank] = 0
    typical = (table * logs).sum(axis=2) / table.sum(axis=2)
    prior = np.log(np.array([sizes[x] for x in languages], float) / max(1, sum(sizes.values())))
    return LanguageModel(languages, prior, logs.astype(np.float32), typical)


def classify(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The most probable language of each text, its probability, and whether the text is like those it was learned from.

    Texts without letters get `und`. The probability only compares the known languages, so it is near 1
    for most texts in any other language too.
    """
    sums = np.tile(model.prior, (len(texts), 1))
    sizes = np.zeros((len(texts), len(ORDERS)))
    lettered = np.zeros(len(texts), bool)
    blank = _buckets(np.zeros(1, np.uint32), 1)[0]
    for numbers, starts, codes in _chunks(texts):
        np.logical_or.at(lettered, numbers, np.logical_or.reduceat(codes > 0, starts))
        for place, order in enumerate(ORDERS):
            buckets = _buckets(codes, order)
            np.add.at(sizes[:, place], numbers, np.add.reduceat(buckets != blank, starts, dtype=np.float64))
            for language in range(len(model.languages)):
                np.add.at(sums[:, language], numbers, np.add.reduceat(model.buckets[language, place][buckets], starts, dtype=np.float64))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    best = sums.argmax(axis=1)
    score = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
    names = [model.languages[at] if known else UNKNOWN for at, known in zip(best, lettered, strict=True)]
    n = np.maximum(1, sizes.sum(axis=1))
    gap = ((sizes * model.typical[best]).sum(axis=1) - (sums.max(axis=1) - model.prior[best])) / n
    return names, np.where(lettered, score, 0.0), lettered & (gap <= GAP + SHORT_GAP / np.sqrt(n))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with `lang_pred` and `score`, its probability from 0 to 1, from the whole `text`.

    Null texts and texts without a letter get `und` and score 0. Columns of `docs` that
    already have these names are replaced; all rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, _ = classify(batch.column(place), shared.value)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(mark, schema)


def keep_known_languages(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """`docs` without the rows whose text is in no language that the labelled rows teach.

    The model learns from the rows of `docs` with a `lang`. Rows without letters go, as do those with a
    score below `min_score` and those whose n-grams are much rarer in their most probable language
    than they are in its labelled texts. A close relative of a known language may pass for it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(train(docs))
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, scores, known = classify(batch.column(place), shared.value)
            yield batch.filter(pa.array(known & (scores >= min_score)))

    return docs.mapInArrow(keep, docs.schema)
