"""From raw documents to a training mixture, in stages that are each written and read again.

    from corpus_pipeline import run
    run(spark, "/folder/with/tables").write.parquet("/folder/for/the/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.llm.common import new_folder
from paintflow.llm.decontamination import drop_contaminated
from paintflow.llm.language import keep_known_languages
from paintflow.llm.lines import drop_repeated_lines
from paintflow.llm.mixing import mix
from paintflow.llm.simhash import drop_near_duplicates


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts in no known language."""
    return keep_known_languages(docs)


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops lines that an earlier document or line has, and documents of which nothing is left."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def unique_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that repeat passages of the benchmark items."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats documents so that large sources weigh less, in random order."""
    return mix(docs)


STAGES = [
    ("language", known_languages),
    ("lines", unique_lines),
    ("near-duplicates", unique_documents),
    ("benchmarks", unseen_benchmarks),
    ("mixture", mixture),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder; the results between them go to the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
