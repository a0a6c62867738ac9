"""The corpus operators applied to the whole tables of a folder, with production parameters.

Each function takes the session and the folder that holds `documents.parquet` and its sibling tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.llm import decontamination, language, lines, mixing, pages, perplexity, prefixes, pseudonyms, replies, simhash, spelling, tokens, vectors

#: Names the key of the pseudonyms. Whoever publishes a corpus sets a secret one in `pseudonymize`.
PSEUDONYM_KEY = "corpus"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(folds: int) -> F.Column:
    """Whether a document belongs to the fold that models don't learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words and benchmark items of ten-word windows that it repeats."""
    found = decontamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.drop("row")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that learns from two thirds of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", _held_out(3).alias("held_out"))
    found = language.identify(docs.drop("lang"), language.train(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model that learns from four fifths of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", _held_out(5).alias("held_out"))
    found = perplexity.score(docs, perplexity.train(docs.where("not held_out")))
    return found.drop("text")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of each web page."""
    return pages.extract(_table(spark, tables_dir, "pages"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2,048 tokens."""
    return tokens.token_counts(_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of each embedding to near-duplicates of its label, and the smallest id in its group."""
    return vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with each line kept only where it first occurs in the corpus."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return lines.without_repeated_lines(docs)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that large sources weigh less, in random order."""
    return mixing.mix(_table(spark, tables_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal numbers, dates and addresses replaced by pseudonyms."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, PSEUDONYM_KEY)


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, SHA-256) of the comma-joined `ids` of each node, whose rows follow each other."""
    node, digest = None, None
    for batch in batches:
        found = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key == node:
                digest.update(b",")
            else:
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = key, sha256()
            digest.update(ids.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def trie_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of all beginnings of conversations, each with a digest of those that end there.

    The ids of a node are strung together in pieces of at most 4,096, so copies of one
    conversation, however many, are never gathered in one row.
    """
    trie = prefixes.prefix_trie(turns, conversations)
    pieces = trie.ends.groupBy("node", F.shiftright("conv_id", 12).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ","))
    in_order = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    ends = in_order.mapInArrow(_digest_runs, "node binary, ends_sha256 string")
    nodes = trie.nodes.join(ends, "node", "left").withColumnRenamed("saved_chars", "saved_tokens").drop("node")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Digests of the transcript of each conversation: all turns, and what a model learns, read back from it."""
    messages = replies.linear_replies(turns)
    made = replies.format_conversations(messages, replies.linear_links(messages)).select("conv_id", "pieces")
    text = replies.transcript(F.col("pieces"))
    learned = F.transform(F.filter("pieces", lambda piece: piece["learn"]), lambda piece: replies.unescape(piece["text"]))
    made = made.select("conv_id", text.alias("transcript"), F.array_join(learned, "").alias("learned"))
    lines = F.transform(replies.turns_of(F.col("transcript")), lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return made.withColumn("lines", lines).select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("transcript").cast("long").alias("formatted_chars"),
    )


def spelling_forms(docs: DataFrame) -> DataFrame:
    """The words of at least seven letters in documents, and the more frequent word that each may be a variant of."""
    return spelling.spelling_variants(docs)
