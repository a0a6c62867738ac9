"""Documents that repeat passages of benchmark items.

Each item is cut into windows of consecutive words, and a document is contaminated if a
whole window occurs in it. The search is a prefix-filtered set join on word shingles. A window occurs
only where all its shingles do, so it is enough to look for its rarest one. Each
occurrence of that shingle fixes where the window would lie in the document; if it fits between
the document's ends, the words there are compared with the window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.llm.common import broadcast_blocks, broadcast_if_small, lower_ascii, row_key, stored

#: Lower-case ASCII letters, digits, and everything outside ASCII. Java takes ten times as long if the class is written as a negation.
WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
#: Words in a shingle; fewer if an item is shorter.
SHINGLE_WORDS = 3


def words(text: Column) -> Column:
    return F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    """The number of `words`, counted without cutting them out or changing their case."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD.replace("a-z", "A-Za-z"))).cast("long")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """(item_id string, window_id, window array) of each item; one window if it is shorter."""
    split = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - (window_words - 1), F.lit(1)))
    cut = split.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window_words))).alias("window"))
    return cut.select("item_id", F.xxhash64("window").alias("window_id"), "window").distinct()


def _shingled(docs: DataFrame, width: int, *kept: str) -> DataFrame:
    """One row for each word of each document: `kept`, its place from 0, and its shingle's hash."""
    parts = F.arrays_zip(*(F.slice("w", i + 1, F.greatest(F.size("w"), F.lit(1))).alias(f"w{i}") for i in range(width)))
    return docs.select(*kept, F.posexplode(parts).alias("place", "shingle")).select(*kept, "place", F.xxhash64(*(F.col(f"shingle.w{i}") for i in range(width))).alias("hash"))


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(row, start, length, window_id) of each occurrence of a window in `docs` (row, w).

    `windows` has distinct (window_id, window). Windows are broadcast in blocks of bounded
    size; each further block is one more pass over the documents.
    """
    width = min(SHINGLE_WORDS, windows.agg(F.min(F.size("window"))).first()[0])
    places = F.sequence(F.lit(0), F.size("window") - width)
    parts = windows.select("window_id", F.posexplode(F.transform(places, lambda i: F.xxhash64(F.slice("window", i + 1, width)))).alias("offset", "hash"))
    parts = stored(parts)
    seen = [_shingled(docs, width).join(block, "hash").groupBy("hash").count() for block in broadcast_blocks(parts.select("hash").distinct(), "hash", 32)]
    frequency = reduce(DataFrame.union, seen)
    # A shingle that no document has rules its windows out.
    rarest = parts.join(frequency, "hash", "left").groupBy("window_id").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "hash", "offset")).alias("rarest"))
    prefixes = rarest.where("rarest.count > 0").join(windows, "window_id").select(F.col("rarest.hash").alias("hash"), F.col("rarest.offset").alias("offset"), "window_id", "window")
    found = [_shingled(docs, width, "row", "w").join(block, "hash") for block in broadcast_blocks(stored(prefixes), "window_id", 400)]
    if not found:
        return windows.sparkSession.createDataFrame([], "row long, start int, length int, window_id long")
    start, length = F.col("place") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.size("w"))
    same = F.when(fits, F.slice("w", start + 1, length) == F.col("window"))
    return reduce(DataFrame.union, found).where(same).select("row", start.alias("start"), length.alias("length"), "window_id")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """How much of each document (doc_id, text) lies in windows of `items` (item_id, text).

    Returns per row of `docs`: doc_id, row (`common.row_key`), n_words, n_hit (words inside any
    occurrence of a window), n_items, items_sha256 (of the sorted ids of the items that
    occur, joined by commas) and contaminated. Null and empty texts have no words; items
    without words match nothing. An item without id still marks words, but isn't counted. Rows
    that repeat doc_id and text get the same result each.
    """
    split = docs.select(row_key().alias("row"), words(F.col("text")).alias("w"))
    sized = docs.select("doc_id", row_key().alias("row"), word_count(F.col("text")).alias("n_words"))
    windows = stored(item_windows(items, window_words))
    none = F.sha2(F.lit(""), 256)
    if windows.isEmpty():
        found = {"n_hit": F.lit(0).cast("long"), "n_items": F.lit(0).cast("long"), "items_sha256": none}
        return sized.withColumns(found).withColumn("contaminated", F.lit(False))
    hits = stored(window_hits(split, windows.select("window_id", "window").distinct()).distinct())
    covered = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    marked = hits.select("row", covered.alias("place")).distinct().groupBy("row").agg(F.count("*").alias("n_hit"))
    ids = broadcast_if_small(windows.select("window_id", "item_id"), 64)
    named = hits.select("row", "window_id").distinct().join(ids, "window_id").groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("ids"))
    found = broadcast_if_small(stored(marked.join(named, "row")), 256)
    return sized.join(found, "row", "left").select(
        "doc_id",
        "row",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.when(F.col("ids").isNull(), 0).otherwise(F.size("ids")).cast("long").alias("n_items"),
        F.coalesce(F.sha2(F.concat_ws(",", "ids"), 256), none).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """`docs` without the documents in which a window of a benchmark item occurs."""
    found = contamination(docs, items, window_words).where("contaminated").select(F.col("row").alias("__row")).distinct()
    return docs.withColumn("__row", row_key()).join(broadcast_if_small(stored(found), 16), "__row", "left_anti").drop("__row")
