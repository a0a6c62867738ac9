"""Retention and compaction of the stored defect summary against the plain policy."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paintflow.operators import defects
from paintflow.plans import summary_parts
from paintflow.plans.store import TableStore
from tests.helpers import assert_same, spark_rows

DAY = dt.datetime(2026, 1, 1)


@pytest.fixture(scope="module")
def summary(spark):
    """Sixty inspections, one a day, with gaps, a repeated id and rows without a time."""
    rows = [(i * 3, DAY + dt.timedelta(days=i, microseconds=i % 2 * 500)) for i in range(1, 61)]
    rows += [(90, DAY + dt.timedelta(days=30)), (91, None), (170, None)]
    names = [c.split()[0] for c in summary_parts.SUMMARY_SCHEMA.split(", ")]
    table = spark.createDataFrame(rows, "history_id bigint, date_time timestamp_ntz")
    kinds = dict(c.split() for c in summary_parts.SUMMARY_SCHEMA.split(", "))
    return table.select(*(F.col(c) if c in table.columns else F.lit(None).cast(kinds[c]).alias(c) for c in names)).cache()


def parted(spark, summary, name, edges=(None, 40, 90, 130, None)):
    """A store and parts of the summary; each part also holds ids that the next one replaces."""
    store, parts = TableStore.create(spark, name), []
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        rows = summary.where(F.col("history_id") > low) if low else summary
        rows = rows.where(F.col("history_id") <= high + 10) if high else rows
        parts = (summary_parts.clip_parts(parts, low) if low else parts) + [summary_parts.write_part(store, rows, low, None)[0]]
    return store, parts


@pytest.mark.parametrize(
    ("mode", "n", "months"),
    [("off", 0, 0), ("max_rows", 0, 1), ("max_rows", 1, 1), ("max_rows", 33, 1), ("max_rows", 34, 1), ("max_rows", 500, 1), ("max_months", 1, 1), ("both", 20, 1), ("both", 50, 1)],
)
def test_retained_parts_equal_the_plain_policy(spark, summary, mode, n, months):
    _, parts = parted(spark, summary, "t-retain")
    as_of = DAY + dt.timedelta(days=50)
    kept, report = summary_parts.retain_parts(spark, parts, mode, n, months, as_of)
    want = defects.apply_retention(summary, mode, n, months, as_of)
    assert_same(spark_rows(summary_parts.read_summary_parts(spark, kept)), spark_rows(want), mode)
    assert report == defects.retention_report(summary, want).first().asDict()
    assert {p["path"] for p in kept} <= {p["path"] for p in parts}


def test_retention_reads_only_the_part_at_its_limit(spark, summary, monkeypatch):
    _, parts = parted(spark, summary, "t-border")
    parts = [summary_parts.measured(spark, p) for p in parts]
    read, plain = set(), summary_parts.read_summary_parts
    monkeypatch.setattr(summary_parts, "read_summary_parts", lambda spark, some: read.update(p["path"] for p in some) or plain(spark, some))
    summary_parts.retain_parts(spark, parts, "max_rows", 25)
    assert read == {parts[2]["path"]}


def test_compaction_leaves_the_largest_part(spark, summary):
    store, parts = parted(spark, summary, "t-compact", (None, 130, 150, 170, None))
    merged = summary_parts.compacted(store, parts)
    assert [p["path"] for p in merged[:-1]] == [parts[0]["path"]]
    assert_same(spark_rows(summary_parts.read_summary_parts(spark, merged)), spark_rows(summary), "compacted")
