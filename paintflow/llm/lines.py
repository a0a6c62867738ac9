"""Removal of lines that repeat within or across documents, exactly or with a few edits.

Near copies are found by a segment-partition join. If a line is cut into one more segment than
edits are allowed, an edited copy has at least one segment unchanged: the first at the same
distance from the start, the last from the end, one between them moved by a few places. Each line is
filed under its segments and the length class that sets their size. Only lines that share such a
key are compared, with an edit distance that is computed in a band as wide as the limit.

The same is done with words in place of characters. A word that was exchanged is a single edit
then, however many characters it has, so long lines with a few other words are found with as few keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.llm.common import possibly_among, possibly_marked, row_key, stored

#: Lines whose lengths fall into the same range of this width have segments of one size.
CLASS_CHARS = 8
#: The same for lines as words. Lines of fewer than MIN_WORDS would have segments that many lines share.
CLASS_WORDS, MIN_WORDS = 5, 15
#: Of lines that occur more often, only the first one is filed, so that its keys don't fill one task.
OFTEN = 1000


def _classes(length: Column, width: int, least: int, max_edits: int) -> Column:
    """Array of (width, longest, length): the classes of lengths, from `longest` on, in which something of this `length` is filed.

    There is a null in place of a class that doesn't apply.
    """
    longest = length - length % width

    def named(start: Column) -> Column:
        return F.struct(F.lit(width).alias("width"), start.alias("longest"), length.alias("length"))

    # Something just above the edge of its class can have a copy below it.
    both = (length % width < max_edits) & (longest - width >= least)
    return F.array(F.when(length >= least, named(longest)), F.when(both, named(longest - width)))


def _segments(max_edits: int) -> Column:
    """Array of (i, moved, last): segment i, moved by some places, or the last one as counted from the end.

    Take the first segment i that no more than i edits reach: it is unchanged, with i edits
    before it and the rest behind it. So it has moved by i places at most. With up to two edits,
    only the middle one can have moved, and what one line shows to the left the other
    shows to the right, or else its last segment is unchanged. Then moves to the right suffice.
    """
    found = [(0, 0, False), (max_edits, 0, True)]
    found += [(i, moved, False) for i in range(1, max_edits) for moved in range(0 if max_edits <= 2 else -i, i + 1)]
    return F.array(*(F.struct(F.lit(i).alias("i"), F.lit(moved).alias("moved"), F.lit(last).alias("last")) for i, moved, last in found))


def _key(of: Column, segment: Column, max_edits: int, part: Callable[[Column, Column], Column]) -> Column:
    """Hash of a segment in a class; `part` gives the piece at a start and of a size."""
    size = F.floor(of.longest / (max_edits + 1)).cast("int")
    start = F.when(segment.last, of.length - size + 1).otherwise(segment.i * size + segment.moved + 1)
    return F.xxhash64(of.width, of.longest, segment.i, part(start, size))


def segment_keys(line: Column, max_edits: int) -> Column:
    """Array of hashes; lines that are within `max_edits` edits have one in common."""
    classes = F.array_compact(_classes(F.char_length(line), CLASS_CHARS, 0, max_edits))
    keys = F.transform(classes, lambda c: F.transform(_segments(max_edits), lambda s: _key(c, s, max_edits, lambda *at: F.substring(line, *at))))
    return F.flatten(keys)


def filed_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """(hash, key) of `lines` (hash, line): their `segment_keys`, and the same for the words of long ones.

    Lines of MIN_WORDS words or more share a key if they differ in at most `max_edits` words.
    """
    # Lengths and words are columns of their own, as each key needs them.
    measured = lines.select("hash", "line", F.char_length("line").alias("length"), F.split("line", " ").alias("words"))
    classes = F.concat(_classes(F.col("length"), CLASS_CHARS, 0, max_edits), _classes(F.size("words"), CLASS_WORDS, MIN_WORDS, max_edits))
    # Segments become rows before they are hashed, as functions that go through arrays aren't compiled.
    cut = measured.select("hash", "line", "words", F.explode(classes).alias("of")).where("of is not null")
    cut = cut.select("*", F.explode(_segments(max_edits)).alias("segment"))
    of_chars = _key(F.col("of"), F.col("segment"), max_edits, lambda *at: F.substring("line", *at))
    of_words = _key(F.col("of"), F.col("segment"), max_edits, lambda *at: F.slice("words", *at))
    return cut.select("hash", F.when(F.col("of.width") == CLASS_CHARS, of_chars).otherwise(of_words).alias("key"))


def split_lines(docs: DataFrame) -> DataFrame:
    """(at, line, hash) of each line; `at` orders lines by doc_id and place, rows without id last."""
    # The key is taken before the lines are: beside them, the whole text would be hashed for each.
    rows = docs.select("doc_id", row_key().alias("row"), F.split("text", "\n").alias("lines"))
    # Without "outer", a filter that splits each text twice more would be put before this.
    rows = rows.select("doc_id", "row", F.posexplode_outer("lines").alias("place", "line")).where("line is not null")
    at = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "place")
    return rows.select(at.alias("at"), "line", F.xxhash64("line").alias("hash"))


def edited_copies(lines: DataFrame, max_edits: int, max_share: float) -> DataFrame:
    """(hash) of the `lines` (at, line, hash) that are edited copies of a different earlier line.

    Keys are filed with the hash of their line. Texts are fetched once for each line that shares a
    key with another one, so what is shuffled grows with the lines and not with their keys.
    """
    filed = filed_lines(lines, max_edits).repartition("key")
    shared = filed.groupBy("key").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low <> high")
    members = stored(filed.join(shared.select("key").hint("shuffle_hash"), "key").distinct())
    suspects = stored(members.select("hash").distinct())
    # Not a semi join: the optimizer would place it before the bitmap, and all texts would be shuffled.
    texts = possibly_among(lines, "hash", suspects).join(suspects, "hash")
    texts = stored(texts.groupBy("hash").agg(F.min("at").alias("at"), F.any_value("line").alias("line")))

    def near(one: str, other: str) -> Column:
        shorter = F.least(F.char_length(one), F.char_length(other))
        limit = F.greatest(F.lit(max_edits), F.floor(shorter * max_share).cast("int"))
        return F.call_function("levenshtein", F.col(one), F.col(other), limit) > 0

    # Most copies are near the first line of one of their keys. Each such pair is compared once, however many keys it shares.
    placed = members.join(texts.select("hash", "at"), "hash")
    heads = placed.groupBy("key").agg(F.min_by("hash", "at").alias("head"), F.count("*").alias("n"))
    later = stored(members.join(heads, "key").where("hash <> head"))
    pairs = later.select("hash", "head").distinct().join(texts.select("hash", "line"), "hash")
    pairs = pairs.join(texts.select(F.col("hash").alias("head"), F.col("line").alias("first")), "head")
    found = stored(pairs.where(near("line", "first")).select("hash").distinct())
    # The others are compared with all further lines of their keys.
    left = later.where("n > 2").join(found, "hash", "left_anti").join(texts, "hash").alias("a")
    others = later.where("n > 2").join(texts, "hash").alias("b")
    match = (F.col("a.key") == F.col("b.key")) & (F.col("b.at") < F.col("a.at")) & near("a.line", "b.line")
    # A semi join stops at the first match, so a large group of copies does not become pairs.
    return found.union(left.join(others, match, "left_semi").select("hash").distinct()).distinct()


def without_repeated_lines(docs: DataFrame, min_chars: int = 10, max_edits: int = 2, near_chars: int = 40, max_share: float = 0.05) -> DataFrame:
    """`docs` (doc_id, text, ...) with each line kept only where it first occurs.

    Lines of `min_chars` or more characters are dropped if the same line stands earlier in the
    text or in a document with a smaller doc_id. Those of `near_chars` or more also go if they are an
    edited copy of an earlier line, whether or not that one is kept. Such a copy differs by up to
    `max_edits` characters, or `max_share` of the shorter line's characters if that is more. It is
    found if up to `max_edits` characters differ, or in lines of MIN_WORDS words or more up to `max_edits`
    words; with more differences, if one of the compared segments is unchanged. Adds `n_lines` and `n_dropped`. Null texts stay null, with 0 lines; a text that loses all lines becomes
    empty. Rows that repeat doc_id and text are one document and keep the same lines. Columns
    of `docs` with the added names are replaced.
    """
    lines = split_lines(docs).where(F.char_length("line") >= min_chars)
    places = stored(lines.select("at", "hash"))
    firsts = places.groupBy("hash").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts)
    often = F.broadcast(firsts.where(F.col("n") > OFTEN).select("hash", "first"))
    long = lines.where(F.char_length("line") >= near_chars).join(often, "hash", "left")
    long = long.where(F.col("first").isNull() | (F.col("at") == F.col("first"))).drop("first")
    edited = stored(edited_copies(long, max_edits, max_share))
    firsts = firsts.select("hash", "first")
    repeated = firsts.join(edited, "hash", "left_anti").union(edited.select("hash", F.lit(None).alias("first")))
    dropped = places.join(repeated, "hash").where(F.col("first").isNull() | (F.col("at") != F.col("first")))
    dropped = dropped.groupBy(F.col("at.row").alias("__row")).agg(F.collect_set("at.place").alias("__dropped"))
    dropped = stored(dropped)
    # Only texts that may lose lines are shuffled to find out which.
    marked = possibly_marked(docs.withColumn("__row", row_key()), "__row", dropped.select("__row"), "__changed")
    unchanged = marked.where("not __changed").withColumn("__dropped", F.lit(None).cast("array<int>"))
    joined = marked.where("__changed").join(dropped, "__row", "left").unionByName(unchanged).drop("__changed")
    own = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(own) - 1), "__dropped")
    # As a variable of the outer function, the split text is at hand for each line and not split again.
    left = F.transform(F.array(own), lambda all_lines: F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n"))
    text = F.when(F.col("__dropped").isNull(), F.col("text")).otherwise(F.get(left, F.lit(0)))
    counts = {"n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(own)), "n_dropped": F.coalesce(F.array_size("__dropped"), F.lit(0))}
    return joined.withColumns({"text": text, **counts}).drop("__row", "__dropped")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, max_edits: int = 2, near_chars: int = 40, max_share: float = 0.05) -> DataFrame:
    """`docs` without repeated lines, and without the documents of which no other line is left."""
    found = without_repeated_lines(docs, min_chars, max_edits, near_chars, max_share)
    emptied = (F.col("n_dropped") > 0) & (F.trim("text") == "")
    return found.where(~F.coalesce(emptied, F.lit(False))).select(docs.columns)
