"""Poisson mixing: shares, exact counts from the distribution, and odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paintflow.llm.mixing import mix, poisson_steps, repetition_rates


def test_steps_are_the_cumulative_distribution(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(poisson_steps(F.lit(rate)).alias("s")).first().s
        exact, total = [], 0.0
        for k in range(len(steps)):
            total += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1)) if rate else float(k == 0)
            exact.append(total)
        assert steps == pytest.approx(exact, abs=1e-9) and steps[-1] == pytest.approx(1, abs=1e-9)


def test_sources_reach_their_shares(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else ("small" if i % 20 else None), 5) for i in range(40_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    weights = spark.createDataFrame([("big", 1.0), ("small", 2.0), (None, 1.0), ("absent", 9.0)], "source string, weight double")
    got = mix(docs, weights, seed=3)
    n = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert n == {"big": pytest.approx(10_000, rel=0.05), "small": pytest.approx(20_000, rel=0.05), None: pytest.approx(10_000, rel=0.05)}
    again = mix(docs.repartition(7), weights, seed=3)
    assert got.exceptAll(again).isEmpty() and again.exceptAll(got).isEmpty()
    copies = got.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last")).where("n <> last")
    assert copies.isEmpty()
    head = [r.doc_id for r in got.limit(50).collect()]
    assert head != sorted(head)


def test_odd_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, None, None), (1, "", "a"), (1, "", "a")], "doc_id long, text string, source string")
    assert set(mix(docs, epochs=50.0).select("source").distinct().toPandas()["source"]) == {None, "a"}
    assert mix(docs.limit(0)).count() == 0
    nothing = spark.createDataFrame([("a", 0.0), (None, -1.0)], "source string, weight double")
    assert mix(docs, nothing).count() == 0 and repetition_rates(docs, nothing).count() == 2
