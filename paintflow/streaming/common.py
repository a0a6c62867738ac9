"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paintflow.plans.store import TableStore


def already_applied(store: TableStore, table: str, batch_id: int) -> bool:
    return int(store.meta(table).get("batch_id", -1)) >= batch_id


def run_available(stream: DataFrame, apply_batch, checkpoint: str, trigger_once: bool = True, query_name: str | None = None, output_mode: str = "append"):
    """Start a foreachBatch query; with trigger_once, process what is landed and stop."""
    w = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        w = w.queryName(query_name)
    if trigger_once:
        q = w.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return w.start()
