"""Scores of texts under an interpolated Kneser-Ney word-pair model with modified discounts.

Tasks count pairs of neighbouring words and ship them as sorted arrays of hashes, split by the hash
of the first word. One task merges each split and writes it to the shared folder. Scoring
tasks map these files into memory and look up sorted batches of pairs, so the model
may be larger than a worker's memory.

Words are hashed to 64 bits and pairs to 32 bits a word. Two words with equal halves would share
their pair counts, which shifts a few probabilities slightly. Word counts use all 64 bits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from paintflow.llm.common import new_folder, stored

#: Bytes of text that are hashed at a time, and tokens that a task counts before it ships them.
CHUNK_BYTES = 1 << 20
BUFFERED_TOKENS = 3_000_000
#: Bytes of text for each split of the model.
SPLIT_BYTES = 32 << 20
SPACES = b" \t\n\v\f\r"
#: Odd factor of the rolling hash, and its inverse modulo 2^64.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
BEGIN, END = np.uint64(0x1111111111111111), np.uint64(0xEEEEEEEEEEEEEEEE)
CONTEXT = np.dtype([("context", "u4"), ("total", "f8"), ("once", "u4"), ("twice", "u4"), ("more", "u4")])
KINDS = {"pairs": ("u8", "f4"), "words": ("u8", "u8"), "endings": ("u4", "u4")}
COUNTED = "kind string, split int, keys binary, counts binary"
WRITTEN = f"{COUNTED}, path string, n long, total long, n1 long, n2 long, n3 long, n4 long"


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are spaces, and a random number for each byte; A-Z have those of a-z."""
    numbers = np.random.default_rng(0).integers(1, 1 << 63, 256, dtype=np.uint64)
    numbers[65:91] = numbers[97:123]
    return np.isin(np.arange(256), list(SPACES)), numbers


@cache
def _powers(factor: int, n: int) -> np.ndarray:
    factors = np.full(n, factor, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word in `data`, which ends in a space."""
    spaces, numbers = _tables()
    codes = np.frombuffer(data, np.uint8)
    blank = np.concatenate([[True], spaces[codes]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    n = 1 << max(20, len(codes).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers[codes] * _powers(FACTOR, n)[: len(codes)], dtype=np.uint64)])
    mixed = (sums[ends] - sums[starts]) * _powers(INVERSE, n)[starts]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return starts, mixed ^ (mixed >> np.uint64(32))


def _pieces(data: bytes) -> Iterator[bytes]:
    """`data` cut at spaces into pieces of about CHUNK_BYTES."""
    start = 0
    while len(data) - start > CHUNK_BYTES:
        ends = [at for space in SPACES if (at := data.find(space, start + CHUNK_BYTES)) >= 0]
        if not ends:
            break
        yield data[start : min(ends) + 1]
        start = min(ends) + 1
    yield data[start:] + b" "


def token_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text numbers, start of each, token hashes with an end for each text) of whole texts."""
    numbers, parts, size = [], [], 0

    def hashed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        offsets = np.cumsum([0, *map(len, parts)])
        starts, words = _word_hashes(b"".join(parts))
        before = np.searchsorted(starts, offsets)
        tokens = np.full(len(words) + len(parts), END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(len(parts)), np.diff(before))] = words
        return np.array(numbers), before[:-1] + np.arange(len(parts)), tokens

    for number, text in enumerate(texts):
        data = (text.as_py() or "").encode("utf-8", "replace")
        if len(data) > CHUNK_BYTES:
            tokens = np.concatenate([*(_word_hashes(piece)[1] for piece in _pieces(data)), np.array([END])])
            yield np.array([number]), np.array([0]), tokens
            continue
        numbers.append(number)
        parts.append(data + b" ")
        size += len(data)
        if size >= CHUNK_BYTES:
            yield hashed()
            numbers, parts, size = [], [], 0
    if parts:
        yield hashed()


def _pairs(starts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Each token with the one before it, or with the beginning of its text."""
    before = np.concatenate([[BEGIN], tokens[:-1]])
    before[starts] = BEGIN
    return (before >> np.uint64(32) << np.uint64(32)) | (tokens >> np.uint64(32))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _shipped(kind: str, keys: np.ndarray, counts: np.ndarray, split_bits: int) -> Iterator[dict]:
    """A row for each split of sorted `keys` by their highest bits."""
    splits = keys >> keys.dtype.type(keys.dtype.itemsize * 8 - split_bits) if split_bits else np.zeros(len(keys), int)
    edges = np.searchsorted(splits, np.arange((1 << split_bits) + 1))
    for split, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if end > start:
            yield {"kind": kind, "split": split, "keys": keys[start:end].tobytes(), "counts": counts[start:end].astype("u4").tobytes()}


def _write(folder: str, *arrays: np.ndarray) -> str:
    """Writes arrays as files next to each other; their common path, which no other attempt uses."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    for number, array in enumerate(arrays):
        with store.open_output_stream(f"{root}/{name}-{number}") as out:
            out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    return f"{folder}/{name}"


def _mapped(path: str, kind: np.dtype | str) -> np.ndarray:
    """The array of a file, mapped into memory; from a remote store by way of an unnamed local file."""
    store, own = fs.FileSystem.from_uri(path)
    if not store.get_file_info(own).size:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(own, kind, "r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(own) as source:
        while part := source.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, kind, "r")


class Discounts(NamedTuple):
    """What is taken off counts of one, two, and three or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        """From how many entries have each count; half a count where one of them is missing."""
        if not (n1 and n2 and n3 and n4):
            return cls(0.5, 0.5, 0.5)
        y = n1 / (n1 + 2 * n2)
        found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        return cls(*(min(max(d, 0.05), k) for k, d in zip((0.95, 1.95, 2.95), found, strict=True)))

    def off(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self])[np.minimum(counts, 3).astype(int)]


class Table(NamedTuple):
    """Files of one kind by split, and sums over them."""

    paths: dict[int, str]
    n: int
    total: int
    discounts: Discounts
    mass: tuple[int, int, int]


def _found(kind: str, table: Table, split_bits: int, keys: np.ndarray, files: dict) -> np.ndarray:
    """Count of each of the sorted `keys`, 0 if it is unknown."""
    key_type, count_type = KINDS[kind]
    counts = np.zeros(len(keys))
    shift = np.dtype(key_type).itemsize * 8 - split_bits
    edges = np.searchsorted(keys, np.array([split << shift for split in range(1, 1 << split_bits)], key_type))
    for split, own in enumerate(np.split(np.arange(len(keys)), edges)):
        if len(own) and split in table.paths:
            if (kind, split) not in files:
                files[kind, split] = [_mapped(f"{table.paths[split]}-{i}", t) for i, t in enumerate((key_type, count_type))]
            known, n = files[kind, split]
            at = np.minimum(np.searchsorted(known, keys[own]), len(known) - 1)
            counts[own] = np.where(known[at] == keys[own], n[at], 0)
    return counts


class WordPairModel:
    """Where the parts of a trained model lie. Workers open its files when they need them."""

    def __init__(self, split_bits: int, tables: dict[str, Table]):
        self.split_bits, self.tables = split_bits, tables

    def __getstate__(self) -> dict:
        return {"split_bits": self.split_bits, "tables": self.tables}

    @cached_property
    def _files(self) -> dict:
        return {}

    @property
    def train_tokens(self) -> int:
        return self.tables["words"].total

    def _counts(self, kind: str, keys: np.ndarray) -> np.ndarray:
        unique, back = np.unique(keys, return_inverse=True)
        return _found(kind, self.tables[kind], self.split_bits, unique, self._files)[back]

    def _contexts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the first word of each pair begins one, and the share its discounts set free."""
        table, files = self.tables["pairs"], self._files
        unique, back = np.unique((keys >> np.uint64(32)).astype(np.uint32), return_inverse=True)
        total, free = np.ones(len(unique)), np.ones(len(unique))
        splits = unique >> np.uint32(32 - self.split_bits) if self.split_bits else np.zeros(len(unique), int)
        for split in np.unique(splits).tolist():
            if split in table.paths:
                if ("contexts", split) not in files:
                    files["contexts", split] = _mapped(f"{table.paths[split]}-2", CONTEXT)
                known, own = files["contexts", split], np.flatnonzero(splits == split)
                at = np.minimum(np.searchsorted(known["context"], unique[own]), len(known) - 1)
                hit = known["context"][at] == unique[own]
                own, rows = own[hit], known[at[hit]]
                total[own] = rows["total"]
                free[own] = sum(d * rows[name] for d, name in zip(table.discounts, ("once", "twice", "more"), strict=True)) / rows["total"]
        return total[back], free[back]

    def word_counts(self, tokens: np.ndarray) -> np.ndarray:
        return self._counts("words", tokens)

    def base_log10(self, counts: np.ndarray) -> np.ndarray:
        """Of words with these counts, by frequency alone with half a count added to each."""
        words = self.tables["words"]
        return np.log10((counts + 0.5) / (words.total + 0.5 * (words.n + 1)))

    def log10(self, pairs: np.ndarray) -> np.ndarray:
        """Of the second word of each pair after the first."""
        endings, discounts = self.tables["endings"], self.tables["pairs"].discounts
        seen = self._counts("endings", (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32))
        free = sum(d * n for d, n in zip(endings.discounts, endings.mass, strict=True)) / endings.total if endings.total else 1.0
        lower = (seen - endings.discounts.off(seen)) / max(1, endings.total) + free / (self.tables["words"].n + 1)
        counts = self._counts("pairs", pairs)
        total, back_off = self._contexts(pairs)
        return np.log10((counts - discounts.off(counts)) / total + back_off * lower)


def train(docs: DataFrame, split_bytes: int = SPLIT_BYTES) -> WordPairModel:
    """A model of the words in the whole texts of `docs` (text), written to the shared folder."""
    folder = new_folder(docs.sparkSession, "word-pairs")
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    split_bits = min(16, max(0, int(size // split_bytes).bit_length()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, words, held = [], [], 0

        def ship() -> pa.RecordBatch:
            rows = []
            for kind, keys in (("pairs", pairs), ("words", words)):
                rows += _shipped(kind, *np.unique(np.concatenate(keys), return_counts=True), split_bits)
                keys.clear()
            return pa.RecordBatch.from_pylist(rows, pa.schema([("kind", "string"), ("split", pa.int32()), ("keys", "binary"), ("counts", "binary")]))

        for batch in batches:
            for _, starts, tokens in token_batches(batch.column(0)):
                pairs.append(_pairs(starts, tokens))
                words.append(tokens)
                held += len(tokens)
                if held >= BUFFERED_TOKENS:
                    yield ship()
                    held = 0
        if held:
            yield ship()

    def merge(part: pa.Table) -> pa.Table:
        kind, split = part["kind"][0].as_py(), part["split"][0].as_py()
        key_type, count_type = KINDS[kind]
        keys, counts = (np.concatenate([np.frombuffer(x.as_buffer(), t) for x in part[name]]) for name, t in (("keys", key_type), ("counts", "u4")))
        keys, counts = _summed(keys, counts.astype("i8"))
        arrays, rows = [keys, counts.astype(count_type)], []
        if kind == "pairs":
            context = (keys >> np.uint64(32)).astype("u4")
            first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
            known = np.empty(len(first), CONTEXT)
            known["context"], known["total"] = context[first], np.add.reduceat(counts, first)
            for name, own in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
                known[name] = np.add.reduceat(own.astype("i8"), first)
            arrays.append(known)
            rows += _shipped("endings", *np.unique((keys & np.uint64(0xFFFFFFFF)).astype("u4"), return_counts=True), split_bits)
        sums = {f"n{i}": int((counts == i).sum()) for i in range(1, 5)}
        rows.append({"kind": kind, "split": split, "path": _write(folder, *arrays), "n": len(keys), "total": int(counts.sum()), **sums})
        longs = [(name, pa.int64()) for name in ("n", "total", "n1", "n2", "n3", "n4")]
        return pa.Table.from_pylist(rows, pa.schema([("kind", "string"), ("split", pa.int32()), ("keys", "binary"), ("counts", "binary"), ("path", "string"), *longs]))

    merged = stored(texts.mapInArrow(count, COUNTED).groupBy("kind", "split").applyInArrow(merge, WRITTEN))
    endings = merged.where("path is null").select("kind", "split", "keys", "counts").groupBy("kind", "split").applyInArrow(merge, WRITTEN)
    written = [*merged.where("path is not null").drop("keys", "counts").collect(), *endings.drop("keys", "counts").collect()]
    tables = {}
    for kind in KINDS:
        own = [row for row in written if row.kind == kind]
        n, total, n1, n2, n3, n4 = (sum(row[name] for row in own) for name in ("n", "total", "n1", "n2", "n3", "n4"))
        tables[kind] = Table({row.split: row.path for row in own}, n, total, Discounts.of(n1, n2, n3, n4), (n1, n2, n - n1 - n2))
    return WordPairModel(split_bits, tables)


def score(docs: DataFrame, model: WordPairModel) -> DataFrame:
    """`docs` with n_tokens, n_known, train_tokens, base_score and score for each whole `text`.

    A text's tokens are its words, split at ASCII white space with A-Z in lower case, and one end.
    `n_known` counts those that the model has seen. `score` is the log10 probability of the
    text under the model and `base_score` under word frequencies alone. A null text counts as
    empty. Columns of `docs` with these names are replaced; all rows are kept.
    """
    added = {"n_tokens": LongType(), "n_known": LongType(), "train_tokens": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    docs = docs.drop(*added)
    place = docs.columns.index("text")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            for numbers, starts, tokens in token_batches(batch.column(place)):
                counts = own.word_counts(tokens)
                values = (np.ones(len(tokens)), counts > 0, own.base_log10(counts), own.log10(_pairs(starts, tokens)))
                for row, value in zip(sums, values, strict=True):
                    row[numbers] = np.add.reduceat(value, starts, dtype=float)
            n, known, base, model_score = sums
            train_tokens = np.full(batch.num_rows, own.train_tokens)
            columns = [n.astype(int), known.astype(int), train_tokens, base, model_score]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], [*batch.schema.names, *added])

    return docs.mapInArrow(mark, StructType([*docs.schema, *(StructField(name, kind) for name, kind in added.items())]))
