"""Trie of the turns that conversations begin with, for prompt caches and shared-prefix training.

Conversations are sorted by their turns, so those with equal beginnings stand together. Within a
batch, neighbours are joined by union-find in descending order of the turns that they share:
each join of two components creates a branching node at that depth, and the way up to it is a
chain of nodes with one child. Only the prefixes of the first and last conversation of a batch can go
on in its neighbours. These few nodes are the batch's contracted forest; forests are merged
with their neighbours until one is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import md5
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.llm.common import broadcast_if_small, stored

#: A turn is 16 bytes of MD5 of its role and text, then the text's code points in 4 bytes.
TURN_BYTES = 20
ROOT = b""
#: Neighbouring forests that are merged in one task.
FORESTS = 64

SCHEMA = """node binary, parent binary, depth long, n_chars long, conv_id long, parent_conv_id long, n_convs long, n_children long,
    n_leaves long, saved_chars long, forest long, left boolean, right boolean, merged boolean"""
_ARROW = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary())]
    + [(name, pa.int64()) for name in ("depth", "n_chars", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "forest")]
    + [(name, pa.bool_()) for name in ("left", "right", "merged")]
)


class Trie(NamedTuple):
    """`nodes` has a row for each distinct prefix, `ends` the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


class Node:
    """A prefix with what is known of its members; `left` and `right` tell where it may go on."""

    __slots__ = ("key", "parent", "depth", "chars", "first", "convs", "children", "leaves", "saved", "left", "right")

    def __init__(self, key, parent, depth, chars, first, convs, children, leaves, saved, left, right):
        self.key, self.parent, self.depth, self.chars, self.first = key, parent, depth, chars, first
        self.convs, self.children, self.leaves, self.saved = convs, children, leaves, saved
        self.left, self.right = left, right

    def close(self) -> None:
        """Adds the node itself to the figures of its subtree."""
        self.leaves = self.leaves if self.children else 1
        self.saved += (self.convs - 1) * self.chars

    def row(self, parent_first: int | None, forest: int, merged: bool) -> tuple:
        return (
            self.key, self.parent, self.depth, self.chars, self.first, parent_first, self.convs, self.children,
            self.leaves, self.saved, forest, self.left, self.right, merged,
        )


def shared_turns(a: bytes, b: bytes) -> int:
    """How many leading turns two paths share."""
    if b.startswith(a):
        return len(a) // TURN_BYTES
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES : middle * TURN_BYTES] == b[low * TURN_BYTES : middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def grow(paths: list[bytes], ids: list[int]) -> tuple[list[tuple], list[Node]]:
    """Rows of the finished nodes of some sorted conversations, and the open nodes at both ends."""
    n = len(paths)
    shared, stems, born = [], [], []
    trail = [ROOT]
    for i, path in enumerate(paths):
        common = shared_turns(paths[i - 1], path) if i else -1
        del trail[max(common, 0) + 1 :]
        for at in range(max(common, 0) * TURN_BYTES, len(path), TURN_BYTES):
            trail.append(md5(trail[-1] + path[at : at + TURN_BYTES]).digest())
        shared.append(common)
        stems.append(trail[common] if i else None)
        born.append(trail[common + 1 :])

    boss = list(range(n))
    depth = [len(path) // TURN_BYTES for path in paths]
    low, high, first = list(range(n)), list(range(n)), list(ids)
    convs, children, leaves, saved = [1] * n, [0] * n, [0] * n, [0] * n
    waiting: list[list[int]] = [[] for _ in range(n)]
    done: list[Node] = []
    parent_first: list[int | None] = []
    still_open: list[Node] = []

    def find(i: int) -> int:
        while boss[i] != i:
            boss[i] = boss[boss[i]]
            i = boss[i]
        return i

    def climb(c: int, to: int) -> None:
        """Finishes the nodes of component `c` below depth `to`."""
        start = low[c]
        while depth[c] > to:
            at = depth[c]
            place = at - shared[start] - 1
            parent = born[start][place - 1] if place else stems[start]
            chars = int.from_bytes(paths[start][at * TURN_BYTES - 4 : at * TURN_BYTES]) if at else 0
            node = Node(born[start][place], parent, at, chars, first[c], convs[c], children[c], leaves[c], saved[c], start == 0, high[c] == n - 1)
            depth[c] = at - 1
            if node.left or node.right:
                still_open.append(node)
                children[c] = leaves[c] = saved[c] = 0
                waiting[c] = []
                continue
            node.close()
            for child in waiting[c]:
                parent_first[child] = node.first
            waiting[c] = [len(done)]
            done.append(node)
            parent_first.append(None)
            children[c], leaves[c], saved[c] = 1, node.leaves, node.saved

    for i in sorted(range(1, n), key=shared.__getitem__, reverse=True):
        a, b = find(i - 1), find(i)
        climb(a, shared[i])
        climb(b, shared[i])
        if len(waiting[a]) < len(waiting[b]):
            waiting[a], waiting[b] = waiting[b], waiting[a]
        waiting[a] += waiting[b]
        boss[b], high[a], first[a] = a, high[b], min(first[a], first[b])
        for figure in (convs, children, leaves, saved):
            figure[a] += figure[b]
    climb(find(0), -1)
    return [node.row(above, 0, False) for node, above in zip(done, parent_first, strict=True)], still_open


def merge(forests: list[list[Node]], whole: bool) -> tuple[list[tuple], list[Node]]:
    """Rows of the nodes that are finished once neighbouring forests are joined, and those still open.

    `whole` tells that nothing lies beyond these forests.
    """
    joined: dict[bytes, Node] = {}
    for number, forest in enumerate(forests):
        for node in forest:
            node.left &= number == 0 and not whole
            node.right &= number == len(forests) - 1 and not whole
            seen = joined.setdefault(node.key, node)
            if seen is not node:
                seen.first = min(seen.first, node.first)
                seen.convs += node.convs
                seen.children += node.children
                seen.leaves += node.leaves
                seen.saved += node.saved
                seen.left |= node.left
                seen.right |= node.right
    rows, still_open = [], []
    for node in sorted(joined.values(), key=lambda node: -node.depth):
        if node.left or node.right:
            still_open.append(node)
            continue
        node.close()
        rows.append(node.row(None, 0, True))
        if node.depth:
            above = joined[node.parent]
            above.children += 1
            above.leaves += node.leaves
            above.saved += node.saved
    return rows, still_open


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(rows), 50_000):
        columns = zip(*rows[at : at + 50_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, _ARROW, strict=True)], schema=_ARROW)


def _grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest: list[Node] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows, edge = grow(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        yield from _batches(rows)
        if forest:
            rows, edge = merge([forest, edge], whole=False)
            yield from _batches(rows)
        forest = edge
    number = TaskContext.get().partitionId()
    yield from _batches([node.row(None, number, False) for node in forest])


def _merge_neighbours(whole: bool) -> Callable[[pa.Table], pa.Table]:
    names = ["node", "parent", "depth", "n_chars", "conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "left", "right"]

    def join(table: pa.Table) -> pa.Table:
        forests: dict[int, list[Node]] = {}
        for number, *values in zip(table["forest"].to_pylist(), *(table[name].to_pylist() for name in names), strict=True):
            forests.setdefault(number, []).append(Node(*values))
        rows, still_open = merge([forests[number] for number in sorted(forests)], whole)
        rows += [node.row(None, min(forests) // FORESTS, False) for node in still_open]
        return pa.Table.from_batches(list(_batches(rows)), _ARROW)

    return join


def _turn_key() -> Column:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    content = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    return F.concat(content, F.lpad(F.hex(F.char_length(text)), 8, "0"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of each conversation; `path` strings together the keys of its turns."""
    entries = turns.select(F.col("conv_id").cast("long"), F.struct("turn", _turn_key().alias("key")).alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    in_order = F.sort_array(F.collect_list("entry"))
    path = F.unhex(F.array_join(F.transform(in_order, lambda entry: entry["key"]), ""))
    return entries.where("conv_id is not null").groupBy("conv_id").agg(path.alias("path"))


def _end_node() -> Column:
    def down(node: Column, turn: Column) -> Column:
        return F.unhex(F.md5(F.concat(node, F.substring(F.col("path"), turn * TURN_BYTES + 1, F.lit(TURN_BYTES)))))

    n_turns = (F.octet_length("path") / TURN_BYTES).cast("int")
    steps = F.when(n_turns > 0, F.sequence(F.lit(0), n_turns - 1)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.lit(ROOT), down)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all beginnings of the conversations in `turns` (conv_id, turn, role, text).

    `nodes` has one row for each distinct sequence of first turns, and one for the empty sequence at depth 0:
    node (its key), depth, conv_id (the smallest of its members, the conversations that begin
    with it), parent_conv_id (that of its parent), n_convs (its members), n_children, n_leaves
    (nodes without children in its subtree), and saved_chars: the code points that a cache of
    shared prefixes saves in its subtree. `ends` has conv_id and the node that is the whole conversation.

    Turns are ordered by number, null first; turns of one number by role and text in a fixed order.
    Null roles and texts count as empty. Turns without conv_id belong to no conversation. `conversations`
    (conv_id) may add some without turns, which end at depth 0. No conversations give no rows.
    A conversation's turns take 20 bytes each in one row; nothing else is gathered whole.
    """
    paths = stored(conversation_paths(turns, conversations))
    in_order = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    found = stored(in_order.mapInArrow(_grow_partition, SCHEMA))
    is_open = F.col("left") | F.col("right")
    finished, edges = [found.where(~is_open)], found.where(is_open)
    last = edges.agg(F.max("forest")).first()[0]
    while last is not None:
        whole = last < FORESTS
        group = F.floor(F.col("forest") / FORESTS)
        merged = stored(edges.groupBy(group).applyInArrow(_merge_neighbours(whole), SCHEMA))
        finished.append(merged.where(~is_open))
        edges = merged.where(is_open)
        last = None if whole else last // FORESTS
    rows = finished[0]
    for more in finished[1:]:
        rows = rows.unionByName(more)
    above = rows.where("merged").select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    known = rows.where("parent_conv_id is not null or depth = 0")
    rest = rows.where("parent_conv_id is null and depth > 0").join(broadcast_if_small(above, 100), "parent")
    rows = known.unionByName(rest.withColumn("parent_conv_id", F.col("above")).drop("above"))
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    return Trie(rows.select(*columns), paths.select("conv_id", _end_node().alias("node")))
