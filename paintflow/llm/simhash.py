"""SimHash near-duplicates, found by fuzzy hashing of fingerprint segments with a Golay code.

A fingerprint is cut into three segments of at most 23 bits. The binary Golay code of length 23
is perfect: each 23-bit word lies within 3 bits of exactly one code word. Two fingerprints
that differ in at most 4 bits have two segments that differ in at most 2 bits together. Then
there is a pair of words within one bit of both, and it decodes to the same code words. So each
fingerprint is filed under the code words of its segment pairs and of all their neighbours at
one bit, which are about 29 keys, and every link shares a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.blocks import block_pairs, forest, runs
from paintflow.llm.common import row_key, stored
from paintflow.llm.components import connected_components

#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 4
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the Golay code.
GENERATOR = 0b110001110101
SEED = 42
#: Runs up to this length are compared pair by pair, longer ones by components.
SHORT_RUN = 32


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """XXH64 of each shingle of `width` words, repeats included; of all words if they are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    spans = zip(starts, ends[width - 1 :], strict=False) if len(words) >= width else [(0, len(joined))]
    return np.fromiter((digest(joined[start:end], SEED) for start, end in spans), np.uint64)


def majority(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of `hashes`; 0 for none."""
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8)
        counts += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, row, fingerprint) of each document; `row` is `common.row_key`."""
    source = docs.select(F.col("doc_id").cast("long"), row_key().alias("row"), F.col("text").cast("string"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [majority(shingle_hashes(text.as_py(), shingle_words)) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())], ["doc_id", "row", "fingerprint"])

    return source.mapInArrow(sketch, "doc_id long, row long, fingerprint long")


@cache
def _code() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error pattern of each 11-bit syndrome."""

    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - 11)
        return word

    checks = np.array([remainder(message << 11) for message in range(1 << 12)], np.uint32)
    errors = np.zeros(1 << 11, np.uint32)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << bit for bit in bits)
            errors[remainder(word)] = word
    return checks, errors


def nearest_code_word(words: np.ndarray) -> np.ndarray:
    """12-bit index of the Golay code word nearest to each 23-bit word."""
    checks, errors = _code()
    return (words ^ errors[checks[words >> 11] ^ (words & 0x7FF)]) >> 11


def code_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in `prints`, key) for each distinct key of each fingerprint."""
    at_center, around = [], []
    for low, width in SEGMENTS:
        words = (prints >> np.uint64(low)).astype(np.uint32) & np.uint32((1 << width) - 1)
        flips = np.array([0, *(1 << bit for bit in range(width))], np.uint32)
        near = nearest_code_word(words[:, None] ^ flips).astype(np.int64)
        at_center.append(near[:, :1])
        around.append(near)
    keys = []
    for number, (i, j) in enumerate(combinations(range(3), 2)):
        keys += [number << 24 | around[i] << 12 | at_center[j], number << 24 | at_center[i] << 12 | around[j]]
    table = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(table.shape, bool)
    new[:, 1:] = table[:, 1:] != table[:, :-1]
    return np.nonzero(new)[0], table[new]


def _links(works: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of linked fingerprints that connect all that link within each work."""
    order = np.lexsort((prints, works))
    works, prints = works[order], prints[order]
    starts, sizes = runs(works)
    size_at = np.repeat(sizes, sizes)
    first = np.flatnonzero((size_at > 1) & (size_at <= SHORT_RUN))
    left, right = [], []
    step = 1
    while len(first):
        first = first[first + step < len(works)]
        first = first[works[first] == works[first + step]]
        near = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= max_bits]
        left.append(prints[near])
        right.append(prints[near + step])
        step += 1
    for start, size in zip(starts[sizes > SHORT_RUN], sizes[sizes > SHORT_RUN], strict=True):
        own = prints[start : start + size]
        for root, members in forest(len(own), lambda some, rest: (np.bitwise_count(own[some][:, None] ^ own[rest]) <= max_bits).any(axis=0)):
            left.append(np.repeat(own[root : root + 1], len(members)))
            right.append(own[members])
    if not left:
        return prints[:0], prints[:0]
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
    return pairs[0], pairs[1]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = 4096, group_rows: int = 200_000) -> DataFrame:
    """(a, b) pairs of `fingerprint`s at `max_bits` or fewer bits that connect all such pairs.

    `prints` holds distinct fingerprints. Within a bucket a spanning forest is returned, not
    every pair, so large groups of copies give few rows.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}: the keys guarantee no more")

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            at, keys = code_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(own[at]), pa.array(keys)], ["fingerprint", "bucket"])

    def compare(table: pa.Table) -> pa.Table:
        a, b = _links(table["work"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    filed = prints.select("fingerprint").mapInArrow(file, "fingerprint long, bucket long")
    works = block_pairs(filed, ["bucket"], "fingerprint", block_rows, group_rows, 29 * prints.count())
    return works.select("part", "work", "fingerprint").groupBy("part").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, row, fingerprint, component, component_id) of each row of `docs` (doc_id, text).

    A fingerprint bit is the majority of that bit over the XXH64 hashes of the text's word
    shingles. Documents link if their fingerprints differ in at most `max_bits` bits.
    `component` is a fingerprint that names all documents reached by links, `component_id`
    their smallest doc_id. Null and empty texts have fingerprint 0 and link like any other.
    Rows without doc_id take part; a component of such rows alone has a null component_id. An
    empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    reached = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = stored(distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(names, "fingerprint").select("doc_id", "row", "fingerprint", "component", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one row of each group of near-duplicates: the one with the smallest doc_id."""
    found = near_duplicates(docs, shingle_words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = found.groupBy("component").agg(first.alias("first")).select(F.col("first.row").alias("__row"))
    return docs.withColumn("__row", row_key()).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
