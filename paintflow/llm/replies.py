"""Chat transcripts from reply trees: each path from a first message to a last answer is a conversation.

Links are followed by joining them with themselves: each join doubles the distance, so a thread
of a thousand replies takes ten joins. Only ids and scores take part; texts are joined once,
to the paths that were chosen.

A transcript marks each turn like this:

    <|im_start|>user
    How are you?<|im_end|>

Inside roles and texts, `<|` is written `<\\|`, and each such mark that a text already holds gets one backslash
more, so no text can end its turn or begin another, and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paintflow.llm.common import broadcast_if_small, stored

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """`text` without control strings; `unescape` undoes it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def turns_of(transcript: Column) -> Column:
    """The turns (role, text) that a transcript was made of."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.char_length(role) + 2, F.char_length(turn) - F.char_length(role) - len(END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(transcript, r"<\|im_start\|>"), lambda turn: turn != ""), read)


def linear_replies(turns: DataFrame) -> DataFrame:
    """`turns` (conv_id, turn, role, text) as messages that each answer the one before.

    Turns are ordered by number, null first, and those of one number in a fixed order. Each
    copy of a repeated turn stays.
    """
    content = F.xxhash64(*(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")))
    return turns.select("conv_id", "role", "text", F.struct(F.col("turn").isNotNull(), F.coalesce("turn", F.lit(0)), content).alias("message_id"))


def linear_links(messages: DataFrame) -> DataFrame:
    """(conv_id, message_id, parent_id) where each message of a conversation answers the one before."""
    order = Window.partitionBy("conv_id").orderBy("message_id")
    return messages.select("conv_id", "message_id").distinct().withColumn("parent_id", F.lag("message_id").over(order))


def reply_paths(links: DataFrame, best: int | None = None) -> DataFrame:
    """(conv_id, leaf, rank, message_id, place) of the messages on each path from a root to a leaf.

    `links` has conv_id, message_id, parent_id and, if it likes, score. A path's score is the sum of its messages'
    scores, null counting as 0; `rank` counts the paths of a tree from the highest score, ties by leaf, and `best` keeps
    that many of each. A message whose parent is missing begins a tree of its own within the conversation. Messages
    that answer each other in a circle have no beginning and are on no path. A message id
    given twice in a conversation counts once, with the smallest parent and score.
    """
    score = F.coalesce(F.col("score").cast("double"), F.lit(0.0)) if "score" in links.columns else F.lit(0.0)
    nodes = links.select("conv_id", "message_id", F.struct("parent_id", score.alias("score")).alias("up")).where("message_id is not null and conv_id is not null")
    nodes = stored(nodes.groupBy("conv_id", "message_id").agg(F.min("up").alias("up")).select("conv_id", "message_id", "up.*"))
    names = nodes.select("conv_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jump = nodes.join(names, ["conv_id", "parent_id"], "left")
    jump = jump.select("conv_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("up"), "score", F.lit(1).alias("length"))
    answered = jump.where("up is not null").select("conv_id", F.col("up").alias("message_id"), F.lit(True).alias("answered")).distinct()
    jump = stored(jump.join(answered, ["conv_id", "message_id"], "left"))

    ends, jumps = jump.where("up is null"), []
    waiting = jump.where("up is not null").count()
    while waiting:
        moving = jump.where("up is not null")
        jumps.append(moving.select("conv_id", F.col("message_id").alias("at"), F.col("up").alias("next")))
        above = jump.select("conv_id", F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("length").alias("further"))
        score, length = (F.col("score") + F.col("more")).alias("score"), (F.col("length") + F.col("further")).alias("length")
        moved = stored(moving.join(above, ["conv_id", "up"]).select("conv_id", "message_id", F.col("next").alias("up"), score, length, "answered"))
        ends = ends.union(moved.where("up is null"))
        before, waiting = waiting, moved.where("up is not null").count()
        if waiting == before:
            break
        unfinished = moved.where("up is not null").select("conv_id").distinct()
        jump = stored(jump.where("up is null").union(moved).join(unfinished, "conv_id", "left_semi"))

    ends = ends.where("answered is null").withColumn("rank", F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "message_id")))
    if best is not None:
        ends = ends.where(F.col("rank") <= best)
    paths = stored(ends.select("conv_id", F.col("message_id").alias("leaf"), "rank", F.col("message_id").alias("at"), F.col("length").alias("place")))
    for number, step in reversed(list(enumerate(jumps))):
        place = (F.col("place") - (1 << number)).alias("place")
        paths = paths.union(stored(paths.join(step, ["conv_id", "at"]).select("conv_id", "leaf", "rank", F.col("next").alias("at"), place)))
    return paths.withColumnRenamed("at", "message_id")


def format_conversations(messages: DataFrame, links: DataFrame | None = None, best: int | None = None, learn: str = "assistant") -> DataFrame:
    """One transcript for each path of the reply trees in `messages` (conv_id, message_id, role, text).

    Returns conv_id, rank, n_turns, and `pieces`, an array of (text, learn): their texts strung together are the
    transcript, and a model learns from those marked `learn`, the texts of that role. `links` has the parents and scores (see
    `reply_paths`), by default in the columns of `messages`. Null roles and texts are empty. Rows without
    conv_id or message_id are on no path; each copy of a repeated row is a turn. No rows give no transcripts. A
    transcript is one row, so a path must fit in a task's memory; a tree needn't.
    """
    paths = reply_paths(messages if links is None else links, best)
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    turns = messages.select("conv_id", "message_id", role, text).join(broadcast_if_small(paths, 100), ["conv_id", "message_id"])
    grouped = turns.groupBy("conv_id", "leaf", "rank").agg(F.sort_array(F.collect_list(F.struct("place", "role", "text"))).alias("turns"))

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n"))
        parts = [(head, F.lit(False)), (escape(turn["text"]), turn["role"] == learn), (F.lit(f"{END}\n"), F.lit(False))]
        return F.array(*(F.struct(part.alias("text"), learned.alias("learn")) for part, learned in parts))

    return grouped.select("conv_id", "rank", F.size("turns").cast("long").alias("n_turns"), F.flatten(F.transform("turns", pieces)).alias("pieces"))


def transcript(pieces: Column) -> Column:
    """The text that `pieces` make up."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")
