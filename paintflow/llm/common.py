"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A side of a join is broadcast up to this many bytes, after its rows have been counted.
BROADCAST_BYTES = 8 << 20
#: Words of 64 bits in the largest bitmap of hashes; each takes a row of 32 bytes.
BITMAP_WORDS = BROADCAST_BYTES // 32


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share, from `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing uses yet."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once and kept in the shared folder, where it survives lost executors."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_bytes: int) -> DataFrame:
    """`df` with a broadcast hint if its counted rows fit, else as it is, for a shuffled join."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def possibly_marked(df: DataFrame, column: str, hashes: DataFrame, mark: str) -> DataFrame:
    """`df` with the boolean `mark`: true if its 64-bit hash is among `hashes` (one column of the same name), and for few others.

    Each hash sets two bits in one of many words, which are broadcast. Up to BITMAP_WORDS * 8 hashes about
    one in fifteen other rows is marked. With more hashes that share grows, but not what is broadcast.
    """
    words = min(hashes.count() // 8 + 1, BITMAP_WORDS)

    def word(of: str) -> Column:
        return F.pmod(F.col(of), F.lit(words))

    def bits(of: str) -> Column:
        one, other = (F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(of, at), F.lit(64)).cast("int")) for at in (48, 54))
        return one.bitwiseOR(other)

    bitmap = stored(hashes.groupBy(word(column).alias("__word")).agg(F.bit_or(bits(column)).alias("__bits")))
    joined = df.withColumn("__word", word(column)).join(F.broadcast(bitmap), "__word", "left")
    found = F.coalesce(F.col("__bits").bitwiseAND(bits(column)) == bits(column), F.lit(False))
    return joined.withColumn(mark, found).drop("__word", "__bits")


def possibly_among(df: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """The rows of `df` that `possibly_marked` marks, so few are left for an exact join to shuffle."""
    return possibly_marked(df, column, hashes, "__among").where("__among").drop("__among")


def lower_ascii(text: Column) -> Column:
    """`text` with A-Z in lower case and all other characters as they are."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, lower))


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """64-bit key of a document row; only rows that repeat both id and text share it."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def broadcast_blocks(df: DataFrame, key: str, row_bytes: int) -> list[DataFrame]:
    """`df` cut by `key` into as many blocks as each needs to be broadcast safely."""
    n = -(-df.count() * row_bytes // BROADCAST_BYTES)
    return [F.broadcast(df.where(F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n)) == block)) for block in range(n)]
