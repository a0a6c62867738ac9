"""Body registry folded from the station-pass stream.

Each micro-batch keeps only passes whose id is above the highest id already
folded (so a pass re-delivered or landed twice never counts twice), folds
them per body, merges them into the stored registry with the batch-dependent
rules of `merge_registry`, re-tags project vehicles and commits the registry
together with its id watermark and the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paintflow.plans.registry_refresh import REGISTRY, fold_into_registry, registry_watermark
from paintflow.plans.store import TableStore
from paintflow.streaming.common import already_applied, run_available


def stream_carbody_registry(spark: SparkSession, store: TableStore, passes: DataFrame, orders: DataFrame, as_of, checkpoint: str, trigger_once: bool = True):
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if already_applied(store, REGISTRY, batch_id):
            return
        w = registry_watermark(store)
        new = batch.where(F.col("id") > w).dropDuplicates(["id"]).persist()
        try:
            fold_into_registry(store, new, orders, as_of, batch_id=batch_id)
        finally:
            new.unpersist()

    return run_available(passes, apply_batch, checkpoint, trigger_once)
