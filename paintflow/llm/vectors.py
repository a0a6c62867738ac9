"""Near-duplicate embeddings by iterative quantisation.

A rotation learned on a sample turns each vector into a balanced binary code in which near
vectors differ in few bits. The code is cut into parts, each with a hash table of its own.
Vectors that share a part in one of the tables are compared by their cosine.

Parts get one bit longer each time the rows of a label double, so buckets keep their size. A
longer part is less often equal in two near vectors, which a few more tables make up for: ten times
the rows take about one and a half times the tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from paintflow.llm.blocks import block_pairs, forest, runs
from paintflow.llm.common import stored
from paintflow.llm.components import connected_components

ITERATIONS = 50
#: Rows that are compared with a block at a time.
CHUNK = 512
#: Bits of the shortest parts of a code, and how many parts of that length a code has.
PART_BITS, PARTS = 8, 16
#: Share of equal bits that is assumed of near vectors; an angle of 21.6 degrees, cosine 0.93, gives 0.88.
EQUAL_BITS = 0.88


def code_shape(rows: int, bucket_rows: int) -> tuple[int, int]:
    """(tables, bits of a part) that file `rows` in buckets of about `bucket_rows` with equal recall."""
    bits = max(PART_BITS, math.ceil(math.log2(max(1, rows / bucket_rows))))
    return math.ceil(PARTS * EQUAL_BITS ** (PART_BITS - bits)), bits


def learn_rotation(vectors: np.ndarray, bits: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection) whose signs give codes of `bits` bits.

    The vectors are centred, reduced to their main directions and rotated so that they lie close to
    the corners of a cube. Codes longer than the vectors take further rotations of the same space.
    """
    mean = vectors.mean(axis=0)
    size = vectors.shape[1]
    _, axes = np.linalg.eigh(np.cov(vectors - mean, rowvar=False).reshape(size, size))
    rng, parts, left = np.random.default_rng(seed), [], bits
    while left > 0:
        width = min(left, size)
        main = axes[:, ::-1][:, :width]
        reduced = (vectors - mean) @ main
        rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
        for _ in range(ITERATIONS):
            left_axes, _, right_axes = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
            rotation = (left_axes @ right_axes).T
        parts.append(main @ rotation)
        left -= width
    return mean, np.concatenate(parts, axis=1)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(part: pa.Table, size: int, tables: int, min_cosine: float) -> pa.Table:
    """(node, links, other) of a group of works: links counted, and pairs that connect what links.

    A pair that shares several parts is counted only in the table of the first.
    """
    order = np.argsort(part["work"].to_numpy(), kind="stable")
    part = part.take(pa.array(order))
    node, copies, side, cross, table = (part[x].to_numpy() for x in ("node", "copies", "side", "cross", "table"))
    units = _matrix(part["vector"], size)
    codes = np.frombuffer(b"".join(part["code"].to_pylist()), np.uint8)
    codes = codes.view(f"u{len(codes) // len(node) // tables}").reshape(len(node), tables)
    nodes, counts, left, right = [], [], [], []
    for start, length in zip(*runs(part["work"].to_numpy()), strict=True):
        if length == 1:
            continue
        rows = np.arange(start, start + length)
        ones, others = (rows[side[rows] == 0], rows[side[rows] == 1]) if cross[start] else (rows, rows)
        total, linked = np.zeros(length, np.int64), np.zeros(length, bool)
        for at in range(0, len(ones), CHUNK):
            some = ones[at : at + CHUNK]
            near = units[some] @ units[others].T >= min_cosine
            near &= node[some][:, None] != node[others]
            linked[some - start] |= near.any(axis=1)
            linked[others - start] |= near.any(axis=0)
            a, b = np.nonzero(near)
            first = (codes[some[a]] == codes[others[b]]).argmax(axis=1) == table[start]
            a, b = some[a[first]], others[b[first]]
            total += np.bincount(a - start, copies[b], length).astype(np.int64)
            if cross[start]:
                total += np.bincount(b - start, copies[a], length).astype(np.int64)
        own = rows[linked]
        nodes.append(node[own])
        counts.append(total[linked])
        for root, members in forest(len(own), lambda x, y: (units[own[x]] @ units[own[y]].T >= min_cosine).any(axis=0)):
            left.append(np.repeat(node[own[root]], len(members)))
            right.append(node[own[members]])
    none = [np.empty(0, np.int64)]
    nodes, counts, left, right = (np.concatenate(x or none) for x in (nodes, counts, left, right))
    return pa.table({
        "node": np.concatenate([nodes, left]),
        "links": np.concatenate([counts, np.zeros(len(left), np.int64)]),
        "other": pa.array(np.concatenate([np.zeros(len(nodes), np.int64), right]), mask=np.arange(len(nodes) + len(left)) < len(nodes)),
    })


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, bucket_rows: int = 128, sample_rows: int = 20_000, block_rows: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of `vectors` (vec_id, embedding, label).

    Vectors link if they have the same length and the same label, which is not null, and
    their cosine is `min_cosine` or more. `n_links` counts the other rows linked directly,
    `component_id` is the smallest vec_id that links reach, and `kept` marks the row that bears
    it. Null and zero vectors and those with null or non-finite components link with nothing.
    Rotations are learned on about `sample_rows` vectors; every vector is indexed, in buckets
    of about `bucket_rows` where vectors are spread evenly. A pair whose codes have no part in common is missed, which is rare above the limit: see the
    recall in the tests. No pair below the limit is returned.
    """
    length = F.size("embedding")
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce((length > 0) & F.col("label").isNotNull() & usable, F.lit(False)).alias("usable"))
    # Rows that are exact copies are one node; each row that can't link is a node of its own.
    node = F.when(F.col("usable"), F.xxhash64("label", "embedding"))
    marked = stored(rows.select("vec_id", node.alias("node")))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.count("*").alias("copies"))
    distinct = distinct.select(F.xxhash64("label", "embedding").alias("node"), "copies", "label", F.col("embedding").alias("vector"), F.size("embedding").alias("size"))
    parts = []
    sizes = distinct.groupBy("size", "label").count().groupBy("size").agg(F.sum("count").alias("n"), F.max("count").alias("most"))
    for size, n, most in sorted(map(tuple, sizes.collect())):
        own = distinct.where(F.col("size") == size)
        draw = F.pmod(F.xxhash64(F.lit("sample"), "node"), F.lit(1 << 30)) / (1 << 30)
        sample = own.where(draw < sample_rows / n).select("vector").toArrow()["vector"]
        if n > 1 and len(sample) > 1:
            tables, bits = code_shape(most, bucket_rows)
            rotation = learn_rotation(_matrix(sample, size), tables * bits)
            parts.append(_links(own.drop("size"), size, n, tables, rotation, min_cosine, block_rows))
    found = vectors.sparkSession.createDataFrame([], "node long, links long, other long")
    for part in parts:
        found = found.union(part)
    found = stored(found)
    links = found.where("other is null").groupBy("node").agg(F.sum("links").alias("links"))
    reached = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    nodes = marked.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stored(nodes.join(links, "node", "left").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node")))
    names = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = nodes.join(names, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return marked.join(named, "node", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _links(vectors: DataFrame, size: int, n: int, tables: int, rotation: tuple[np.ndarray, np.ndarray], min_cosine: float, block_rows: int) -> DataFrame:
    """What `_compare` finds among all `vectors` (node, copies, label, vector) of one size."""
    shared = vectors.sparkSession.sparkContext.broadcast(rotation)
    bits = rotation[1].shape[1] // tables
    width = 1 << max(0, (bits - 1).bit_length() - 3)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, projection = shared.value
        for batch in batches:
            signs = ((_matrix(batch.column(3), size) - mean) @ projection >= 0).reshape(batch.num_rows, tables, bits)
            codes = (signs @ (1 << np.arange(bits, dtype=np.uint64))).astype(f"u{width}")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary())], [*batch.schema.names, "code"])

    coded = vectors.mapInArrow(encode, StructType([*vectors.schema, StructField("code", BinaryType())]))
    filed = coded.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1))))
    filed = filed.withColumn("piece", F.substring("code", F.col("table") * width + 1, F.lit(width)))
    works = block_pairs(filed, ["label", "table", "piece"], "node", block_rows, 20_000, n * tables)
    columns = works.select("part", "work", "side", "cross", "table", "node", "copies", "code", "vector")
    return columns.groupBy("part").applyInArrow(lambda part: _compare(part, size, tables, min_cosine), "node long, links long, other long")
