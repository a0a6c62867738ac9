"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paintflow.llm.common import broadcast_if_small, row_key, stored


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7, epochs: float = 1.0) -> DataFrame:
    """(source, rate): how often the documents of each source must repeat on average.

    The result is to hold `epochs` times the bytes of `docs`, shared out by `weights` (source,
    weight), or without them by size to the power of `temperature`. A source without weight gets
    rate 0, as do weights that are null or negative. Null is a source like any other.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(temperature)))
    else:
        own = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        shares = sizes.join(own, F.col("source").eqNullSafe(F.col("named")), "left").drop("named")
        shares = shares.withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
    shares = stored(shares)
    total = shares.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    if not total.weight:
        return shares.select("source", F.lit(0.0).alias("rate"))
    return shares.select("source", (F.col("weight") * (epochs * total.size / total.weight) / F.col("size")).alias("rate"))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2 ... up to where nothing is left to double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.log(rate) - F.log(k)
        return F.struct(log.alias("log"), F.concat(state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log))).alias("steps"))

    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("steps"))
    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])).otherwise(F.array(F.lit(1.0)))


def mix(docs: DataFrame, weights: DataFrame | None = None, temperature: float = 0.7, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """`docs` (doc_id, text, source, ...) repeated to the target weights, in random order, with `copy`.

    A document comes as often as a Poisson distribution with its source's rate says at a point
    that a hash of `seed` and the document fixes; `copy` counts from 1. A run with the same
    seed so gives the same rows, whatever the partitions. See `repetition_rates` for the
    weights. Rows that repeat doc_id and text are drawn alike. A column `copy` of `docs` is replaced.
    """
    rates = repetition_rates(docs, weights, temperature, epochs)
    steps = broadcast_if_small(rates.select(F.col("source").alias("__source"), poisson_steps(F.col("rate")).alias("__steps")), 1024)
    point = (F.pmod(F.xxhash64(F.lit(seed), "__row"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = docs.drop("copy").withColumn("__row", row_key()).join(steps, F.col("source").eqNullSafe(F.col("__source")))
    drawn = drawn.withColumn("__count", F.size(F.filter("__steps", lambda step: step < point))).where("__count > 0")
    copies = drawn.drop("__source", "__steps").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("__count"))))
    order = F.xxhash64(F.lit(seed), F.lit("order"), "__row", "copy")
    return copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order").drop("__row", "__count", "__order")
