"""Stored tables with atomic publishing.

Every table lives under one root folder (on a cluster: a shared file system
or object store path, such as the folder named by `spark.checkpoint.dir`).
Each write goes to a fresh part folder; the write becomes visible only when
one row is appended to the root's commit log. A reader takes, per table, the
newest committed full snapshot plus the appends committed after it. A job
that fails before appending its commit row therefore leaves every table as it
was, and a commit row carries the table's metadata (its watermark), so data
and watermark change together.

Several tables can be published with one commit row each written in one
append, which makes a multi-table refresh visible at once.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, table_name string, mode string, path string, meta string, committed_at timestamp"
_LogRow = namedtuple("_LogRow", "version table_name mode path meta committed_at")


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="paintflow-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_root(spark: SparkSession, name: str) -> str:
    """A new, empty store folder under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Tables under one root with a commit log.

    One writer per store is assumed (as for the tables it replaces), so the
    log is read once and then kept in memory, extended by this writer's own
    commits; `reload()` re-reads it.
    """

    def __init__(self, spark: SparkSession, root: str, empty: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/_commits"
        # A store known to be new starts with an empty log instead of probing for one.
        self._cache: list | None = [] if empty else None

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "TableStore":
        """A new, empty store in a fresh folder under the work root."""
        return cls(spark, fresh_root(spark, name), empty=True)

    # commit log -----------------------------------------------------------
    def reload(self) -> None:
        self._cache = None

    def _log(self) -> list:
        if self._cache is None:
            try:
                rows = [tuple(r) for r in self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path).collect()]
            except Exception as e:  # no log yet: an empty store
                if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
                    raise
                rows = []
            self._cache = rows
        return [_LogRow(*r) for r in sorted(self._cache, key=lambda r: (r[0], r[1]))]

    def last_version(self) -> int:
        log = self._log()
        return max((r.version for r in log), default=0)

    def entries(self, name: str) -> list:
        entries = [r for r in self._log() if r.table_name == name]
        last_full = max((i for i, r in enumerate(entries) if r.mode == "full"), default=None)
        return [] if last_full is None else entries[last_full:]

    # reading --------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.entries(name))

    def read(self, name: str, schema: str | None = None) -> DataFrame | None:
        entries = self.entries(name)
        if not entries:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*[r.path for r in entries])

    def meta(self, name: str) -> dict:
        entries = self.entries(name)
        return json.loads(entries[-1].meta) if entries else {}

    # writing --------------------------------------------------------------
    def stage(self, name: str, df: DataFrame, folders: str | None = None) -> str:
        """Write a table's new part without committing it, in one folder for each value of the column `folders`; returns its path."""
        path = f"{self.root}/{name}/part-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").partitionBy(*([folders] if folders else [])).parquet(path)
        return path

    def stage_counted(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Like stage, and also returns the row count, observed during the write."""
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        path = self.stage(name, df.observe(obs, F.count(F.lit(1)).alias("rows")))
        return path, int(obs.get["rows"])

    def commit(self, staged: dict[str, str], meta: dict[str, dict] | None = None, mode: dict[str, str] | None = None) -> int:
        """Make staged parts visible with one log append; returns the version."""
        meta = meta or {}
        mode = mode or {}
        version = self.last_version() + 1
        now = dt.datetime.now(dt.timezone.utc)
        rows = [
            (version, name, mode.get(name, "full"), path, json.dumps(meta.get(name, {}), default=str), now)
            for name, path in staged.items()
        ]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)
        if self._cache is not None:
            self._cache.extend(rows)
        return version

    def stage_many(self, tables: dict[str, DataFrame], threads: int = 4) -> dict[str, str]:
        """Stage independent tables with concurrent Spark jobs; returns their paths."""
        if len(tables) <= 1:
            return {name: self.stage(name, df) for name, df in tables.items()}
        with ThreadPoolExecutor(max_workers=threads) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def publish(self, tables: dict[str, DataFrame], meta: dict[str, dict] | None = None, mode: dict[str, str] | None = None) -> int:
        """Write the tables, then commit them with one log append; returns the version.

        mode per table is 'full' (replace) or 'append' (add rows).
        """
        return self.commit(self.stage_many(tables), meta, mode)


def append_rows(spark: SparkSession, path: str, rows: list, schema: str) -> None:
    """Append a few rows (run logs, audit records) to a Parquet folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def read_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def with_comments(df: DataFrame, column_comments: dict[str, str]) -> DataFrame:
    """Attach column descriptions; they are stored in the Parquet schema."""
    return df.select(*(F.col(c).alias(c, metadata={"comment": column_comments[c]}) if c in column_comments else F.col(c) for c in df.columns))
