"""Token counts of texts by a public tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: New pieces that one text for the tokenizer holds, which is fastest at about this length.
JOINED_PIECES = 128
#: Characters of new pieces in one batch of such texts, and pieces whose counts a worker remembers.
BATCH_CHARS = 1 << 16
KNOWN_PIECES = 600_000


@cache
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def count_tokens(texts: pa.Array, definition: str, known: dict[str, int]) -> np.ndarray:
    """Tokens of each text.

    Texts are cut at spaces and line ends, which no token and no rule of the tokenizer spans.
    `known` holds the counts of pieces that came before, so each is encoded once. The new ones
    are joined to short texts, and each token is counted where it begins.
    """
    tokenizer = _tokenizer(definition)
    counts, waiting, new, size = np.zeros(len(texts), np.int64), [], {}, 0

    def flush() -> None:
        pieces = list(new)
        groups = [pieces[at : at + JOINED_PIECES] for at in range(0, len(pieces), JOINED_PIECES)]
        for group, encoded in zip(groups, tokenizer.encode_batch([" ".join(group) for group in groups], add_special_tokens=False), strict=True):
            ends = np.cumsum([len(piece) + 1 for piece in group])
            begun = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded))
            known.update(zip(group, np.bincount(np.searchsorted(ends, begun, "right"), minlength=len(group)).tolist(), strict=True))
        for number, pieces in waiting:
            counts[number] += sum(map(known.__getitem__, pieces))
        waiting.clear()
        new.clear()
        if len(known) > KNOWN_PIECES:
            known.clear()

    for number, text in enumerate(texts):
        pieces = (text.as_py() or "").replace("\n", " ").split(" ")
        found = list(map(known.get, pieces))
        counts[number] = sum(filter(None, found))
        unseen = [piece for piece, n in zip(pieces, found, strict=True) if n is None]
        waiting.append((number, unseen))
        new.update(dict.fromkeys(unseen))
        size += sum(map(len, unseen))
        if size >= BATCH_CHARS:
            flush()
            size = 0
    if waiting:
        flush()
    return counts


def token_counts(docs: DataFrame, tokenizer: str | None = None, max_tokens: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row of `docs` (doc_id, text).

    `tokenizer` is a file of the tokenizers library, by default `word_bpe_49k.json` in the folder
    that TOKENIZER_DIR names; only the driver reads it. Texts are counted whole, without begin,
    end or padding tokens. Null texts count as empty, with 0 tokens.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    source = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    source = source.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            n = count_tokens(batch.column(2), definition.value, known)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(n > max_tokens)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = source.drop("text").schema.add("n_tokens", "long").add("over_limit", "boolean")
    return source.mapInArrow(count, schema)
