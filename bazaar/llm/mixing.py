"""Mix sources to target weights by drawing how often each document appears.

A source's repetition rate is its target size over its present size. Each document's
count comes from a Poisson distribution with that mean, inverted at a number hashed
from the document and a seed. So documents are drawn independently, without any
global state, and a rerun draws the same.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, staged, text_or_empty

SEED = 17
#: Mean of the largest Poisson distribution that is inverted at once. A higher rate is the sum of several draws.
LARGEST_RATE = 32
#: Most sources whose rates are sent to every task; with more of them, the tables are joined by shuffling, where
#: Spark splits the partitions of large sources.
BROADCAST_SOURCES = 10_000
#: A document with more draws than the last step is split into rows, step by step. So one row, and one task, makes
#: some 30,000 copies and not all of them.
DRAW_STEPS = [1 << 30, 1 << 20, 1 << 10]
#: More than any single draw can give.
DRAW_ROOM = 4 * LARGEST_RATE


def text_bytes() -> Column:
    return F.octet_length(text_or_empty())


def cumulative_poisson(rate: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... as far as a double can tell it from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct(F.lit(0.0).alias("log_factorial"), F.lit(0.0).alias("total"),
                     F.array().cast("array<double>").alias("sums"))

    def add(state: Column, k: Column) -> Column:
        log_factorial = state["log_factorial"] + F.when(k > 0, F.log(k.cast("double"))).otherwise(0.0)
        total = state["total"] + F.exp(k * F.log(rate) - rate - log_factorial)
        return F.struct(log_factorial.alias("log_factorial"), total.alias("total"),
                        F.concat(state["sums"], F.array(total)).alias("sums"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, add, lambda s: s["sums"])).otherwise(
        F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                 total_bytes: float | None = None) -> DataFrame:
    """mix_source, bytes and rate of each source, and its draws: their number and cumulative distribution.

    weights: each source's share of the result's bytes, in any unit; a source that it
    leaves out gets none. By default all sources weigh the same. total_bytes: size of the
    result, by default that of the input. A null source is a source of its own.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_source")).agg(F.sum(text_bytes()).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.lit(1.0))
    else:
        known = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, weight double")
        sizes = (sizes.join(known, F.col("mix_source").eqNullSafe(F.col("name")), "left").drop("name")
                 .fillna(0.0, ["weight"]))
    # A source without any text can't be repeated to a size; it has no part in the weights.
    weight = F.when(F.col("bytes") > 0, F.col("weight")).otherwise(0.0)
    whole = sizes.agg(F.sum(weight).alias("all_weights"), F.sum("bytes").alias("all_bytes"))
    target = F.lit(total_bytes) if total_bytes is not None else F.col("all_bytes")
    rate = F.coalesce(F.try_divide(weight * target, F.col("all_weights") * F.col("bytes")), F.lit(0.0))
    # `whole` is one row.
    return (sizes.crossJoin(F.broadcast(whole)).select("mix_source", "bytes", rate.alias("rate"))
            .withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_RATE)).cast("long"))
            .withColumn("cumulative", cumulative_poisson(F.col("rate") / F.col("draws"))))


def split_draws(rows: DataFrame) -> DataFrame:
    """`rows` with their draws, from `first` to `last`, dealt out to rows of at most DRAW_STEPS[-1] draws."""
    for step in DRAW_STEPS:
        rows = (rows.withColumn("first", F.explode(F.sequence("first", "last", F.lit(step).cast("long"))))
                .withColumn("last", F.least("last", F.col("first") + (step - 1)))
                .repartition("row_hash", "first"))
    return rows


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                total_bytes: float | None = None, seed: int = SEED) -> DataFrame:
    """Each document as often as drawn, in random order over all partitions.

    Adds `copy`, which numbers a document's copies from 1; beyond some 30,000 copies the
    numbers have gaps. Equal rows are drawn alike. Null texts have no bytes, so they are
    drawn at their source's rate but don't count towards its size. A column named copy
    is replaced; all others are kept, whatever their names.
    """
    docs = docs.drop("copy")
    rates = staged(source_rates(docs, weights, total_bytes), "source-rates").select("mix_source", "draws", "cumulative")
    few = rates.count() <= BROADCAST_SOURCES
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("row_source"),
                       F.xxhash64("doc_id", "text").alias("row_hash"))

    def with_draws(some: DataFrame) -> DataFrame:
        return (rows.join(F.broadcast(some) if few else some, F.col("row_source").eqNullSafe(F.col("mix_source")))
                .select("row", "row_hash", "cumulative", F.lit(0).cast("long").alias("first"),
                        (F.col("draws") - 1).alias("last")))

    def drawn(count: Column, i: Column) -> Column:
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, "row_hash"), 11) / float(1 << 53)
        return count + F.size(F.filter("cumulative", lambda c: c <= chance))

    often = F.col("draws") > DRAW_STEPS[-1]
    drawable = with_draws(rates.where(~often))
    if not rates.where(often).isEmpty():
        drawable = drawable.union(split_draws(with_draws(rates.where(often))))
    counted = drawable.select("row", "row_hash", "first", F.aggregate(
        F.sequence("first", "last"), F.lit(0), drawn).alias("times")).where("times > 0")
    copies = F.sequence(F.col("first") * DRAW_ROOM + 1, F.col("first") * DRAW_ROOM + F.col("times"))
    return (counted.select("row", "row_hash", F.explode(copies).alias("copy"))
            .select("row", "copy", F.xxhash64(F.lit(seed + 1), "row_hash", "copy").alias("order"))
            .repartition("order").sortWithinPartitions("order").select("row.*", "copy"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed so that every source has the same share of the text."""
    return mix_sources(read_table(spark, folder, "documents"))
