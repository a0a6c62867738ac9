"""Legacy tag log: every data change with a tag and a value, appended as it arrives.

No normalizing, no length check and no routing: the log keeps the raw tag and
the value text. Each micro-batch has a folder of its own in the log, which a
re-delivered batch writes anew. Rows that an earlier batch has logged are left
out, however late their copies land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.operators.tracking import is_data_change, parse_messages
from paintflow.plans.store import read_rows
from paintflow.streaming.common import run_available

TAG_LOG_SCHEMA = "id bigint, tag string, value string, ts timestamp"


def tag_log_rows(messages: DataFrame) -> DataFrame:
    """The log rows of some messages, one for each seq."""
    p = parse_messages(messages).where(is_data_change() & F.col("has_value"))
    rows = p.select(F.col("seq").alias("id"), F.col("raw_tag").alias("tag"), "value", F.col("received_at").alias("ts"))
    return rows.dropDuplicates(["id"])


def read_tag_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The rows logged so far."""
    return read_rows(spark, log_path, f"{TAG_LOG_SCHEMA}, batch bigint").drop("batch")


def archive_tag_log(messages: DataFrame, log_path: str, checkpoint: str, trigger_once: bool = True):
    """Append the tag log to a Parquet folder; returns the streaming query."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        rows = tag_log_rows(batch).persist()
        try:
            low, high = rows.agg(F.min("id"), F.max("id")).first()
            if low is None:
                return
            # Copies share their seq, so only the part of the log with these ids is read.
            logged = read_rows(batch.sparkSession, log_path, f"{TAG_LOG_SCHEMA}, batch bigint")
            logged = logged.where(F.col("id").between(low, high) & (F.col("batch") != batch_id))
            rows.join(logged.select("id"), "id", "left_anti").write.mode("overwrite").parquet(f"{log_path}/batch={batch_id}")
        finally:
            rows.unpersist()

    return run_available(messages, apply_batch, checkpoint, trigger_once)
