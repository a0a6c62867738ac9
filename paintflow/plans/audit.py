"""Run log of the refresh jobs.

Each run appends one row with its status, counts, id range and watermarks
before and after; failures are recorded too. A run of many batches appends a row for each. The log is an append-only Parquet
folder next to the stored tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paintflow.plans.store import append_rows, now_utc, read_rows

RUN_LOG_SCHEMA = (
    "run_id string, job_name string, status string, message string, started_at timestamp, "
    "finished_at timestamp, candidate_count long, upserted_count long, batch_min_id long, "
    "batch_max_id long, watermark_before string, watermark_after string"
)


def log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_run_log"


class Run:
    """Context manager that records one run, successful or failed."""

    def __init__(self, spark: SparkSession, root: str, job_name: str, watermark_before=None):
        self.spark = spark
        self.root = root
        self.job_name = job_name
        self.started = now_utc()
        self.fields = {
            "candidate_count": 0, "upserted_count": 0, "batch_min_id": None, "batch_max_id": None,
            "watermark_before": None if watermark_before is None else str(watermark_before), "watermark_after": None,
            "message": "",
        }
        self.batches: DataFrame | None = None

    def set(self, **kw):
        for k, v in kw.items():
            if k.startswith("watermark") and v is not None:
                v = str(v)
            self.fields[k] = v

    def set_batches(self, batches: DataFrame):
        """Log a row for each of `batches` (batch and the fields of `set`) if the run succeeds. They share the run's times."""
        self.batches = batches

    def __enter__(self):
        return self

    def __exit__(self, exc_type, exc, tb):
        status = "success" if exc is None else "failed"
        msg = self.fields["message"] if exc is None else f"{type(exc).__name__}: {exc}"
        f = self.fields
        if exc is None and self.batches is not None:
            # Runs of one time are in the order of their ids.
            common = {
                "run_id": F.concat(F.lit(f"{uuid.uuid4().hex}-"), F.lpad(F.col("batch").cast("string"), 12, "0")),
                "job_name": F.lit(self.job_name), "status": F.lit(status), "message": F.lit(msg),
                "started_at": F.lit(self.started), "finished_at": F.lit(now_utc()),
            }
            rows = self.batches.withColumns(common).to(StructType.fromDDL(RUN_LOG_SCHEMA))
            rows.write.mode("append").parquet(log_path(self.root))
            return False
        row = (
            uuid.uuid4().hex, self.job_name, status, msg, self.started, now_utc(),
            int(f["candidate_count"] or 0), int(f["upserted_count"] or 0), f["batch_min_id"], f["batch_max_id"],
            f["watermark_before"], f["watermark_after"] if exc is None else f["watermark_before"],
        )
        append_rows(self.spark, log_path(self.root), [row], RUN_LOG_SCHEMA)
        return False


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    return read_rows(spark, log_path(root), RUN_LOG_SCHEMA)


def refresh_audit(log: DataFrame, job: str | None = None, k: int = 5) -> DataFrame:
    """The latest k runs of a job (of every job when job is None), newest first."""
    runs = log if job is None else log.where(F.col("job_name") == job)
    w = Window.partitionBy("job_name").orderBy(F.desc("started_at"), F.desc("run_id"))
    return runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn").orderBy(
        "job_name", F.desc("started_at"), F.desc("run_id")
    )
