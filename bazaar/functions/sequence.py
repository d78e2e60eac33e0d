"""Running values per key in seq order, safe for hot keys.

A plain window `partitionBy(key).orderBy(seq)` sends every row of a key to
one task, so a key holding a third of the rows becomes one huge sorted
partition. These helpers compute the same running value in two levels:

1. the input is checkpointed once and cut into seq buckets at the quantiles of
   its seq values, so a few far-off values don't empty the other buckets;
2. each (key, bucket) is summarised by one aggregate (combined map-side);
3. a window over a key's bucket summaries gives the value carried into each
   bucket (at most `buckets` rows per key);
4. a window over each (key, bucket) finishes the running value inside it.

Every window group is bounded by one bucket of one key, and the shuffles are
on (key, bucket), which adaptive execution can split further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import checkpointed

DEFAULT_BUCKETS = 256


def range_index(value: Column, bounds: list[int]) -> Column:
    """How many of the ascending `bounds` are at or below `value`, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    table = F.array(*[F.lit(b).cast("long") for b in bounds])
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]), F.lit(0),
        lambda at, step: F.when(F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def _agg(how: str, value: Column, order: Column) -> Column:
    if how == "last":
        return F.max_by(value, F.when(value.isNotNull(), order))
    if how == "max":
        return F.max(value)
    if how == "sum":
        return F.sum(value)
    raise ValueError(how)


def _window_value(how: str, value: Column, w) -> Column:
    if how == "last":
        return F.last(value, ignorenulls=True).over(w)
    if how == "max":
        return F.max(value).over(w)
    return F.sum(value).over(w)


def _combine(how: str, inside: Column, carried: Column) -> Column:
    if how == "last":
        return F.coalesce(inside, carried)
    if how == "max":
        return F.greatest(inside, carried)
    return F.coalesce(inside, F.lit(0)) + F.coalesce(carried, F.lit(0))


def running(df: DataFrame, keys, order: str, values: dict[str, str], how: str = "last",
            include_current: bool = True, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add one column per `values` entry (output name -> input column): per key,
    over rows in `order`, the running `how` of the input ('last' non-null value,
    'max' or 'sum'), up to and including the current row or only rows before it.
    A sum over no rows is 0.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # The input is used up to three times (bounds, bucket summaries, rows), so it
    # is materialised once in the shared checkpoint folder.
    df = checkpointed(df)
    frame = (Window.unboundedPreceding, 0 if include_current else -1)
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order, shares, 0.1 / buckets) if shares else []
    b = df.withColumn("_bucket", range_index(F.col(order), sorted({int(x) for x in cuts})))
    summary = (b.groupBy(*keys, "_bucket")
               .agg(*[_agg(how, F.col(v), F.col(order)).alias(f"_bv_{o}")
                      for o, v in values.items()]))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = summary.select(*[F.col(k).alias(f"_ck_{k}") for k in keys],
                           F.col("_bucket").alias("_cb"),
                           *[_window_value(how, F.col(f"_bv_{o}"), before).alias(f"_carry_{o}")
                             for o in values])
    match = reduce(lambda a, c: a & c,
                   [F.col(k).eqNullSafe(F.col(f"_ck_{k}")) for k in keys],
                   F.col("_bucket") == F.col("_cb"))
    joined = b.join(carry, match, "left").drop(*[f"_ck_{k}" for k in keys], "_cb")
    inside_w = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(*frame)
    for o, v in values.items():
        joined = joined.withColumn(o, _combine(how, _window_value(how, F.col(v), inside_w),
                                               F.col(f"_carry_{o}")))
    return joined.drop("_bucket", *[f"_carry_{o}" for o in values])
