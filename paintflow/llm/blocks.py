"""Comparing the rows of each bucket with each other when some buckets are very large.

A large bucket is dealt into blocks, and each pair of blocks becomes a piece of work of its
own. Pieces are packed into groups of even size, so a hot bucket takes many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paintflow.llm.common import broadcast_if_small, stored


def block_pairs(rows: DataFrame, keys: list[str], node: str, block_rows: int, group_rows: int, n_rows: int) -> DataFrame:
    """`rows` with the columns `work`, `side`, `cross` and `part`.

    Rows of equal `work` share a bucket (`keys`). Where `cross` is false the work is to
    compare them all; where it is true, to compare those of `side` 0 with those of `side` 1.
    `part` packs works into groups of about `group_rows` rows out of `n_rows`.
    """
    large = stored(rows.groupBy(*keys).count().where(F.col("count") > block_rows))
    if large.isEmpty():
        dealt = rows.withColumns({"lo": F.lit(0), "hi": F.lit(0), "own": F.lit(0)})
    else:
        blocks = large.select(*keys, F.ceil(F.col("count") / block_rows).cast("int").alias("n_blocks"))
        rows = rows.join(broadcast_if_small(blocks, 64), keys, "left").fillna(1, ["n_blocks"])
        own = F.pmod(F.xxhash64(F.lit("block"), node), "n_blocks").cast("int")
        dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        dealt = dealt.withColumns({"lo": F.least("own", "other"), "hi": F.greatest("own", "other")}).drop("other", "n_blocks")
    return dealt.select(
        *rows.drop("n_blocks").columns,
        F.xxhash64(*keys, "lo", "hi").alias("work"),
        (F.col("own") == F.col("hi")).cast("int").alias("side"),
        (F.col("lo") != F.col("hi")).alias("cross"),
    ).withColumn("part", F.pmod("work", F.lit(max(1, -(-n_rows // group_rows)))))


def runs(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of each run of equal keys."""
    new = np.ones(len(sorted_keys), bool)
    new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=len(sorted_keys))


def forest(n: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> list[tuple[int, np.ndarray]]:
    """Components of n items as (first item, the others), for those with two items or more.

    `linked(some, rest)` says for each of `rest` whether it links with any of `some`.
    """
    found, rest = [], np.arange(n)
    while len(rest) > 1:
        root, rest = rest[:1], rest[1:]
        members, front = [], root
        while len(front) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(front), 256):
                near |= linked(front[at : at + 256], rest)
            front, rest = rest[near], rest[~near]
            members.append(front)
        if members and sum(map(len, members)):
            found.append((int(root[0]), np.concatenate(members)))
    return found
