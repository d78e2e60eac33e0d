"""Stored payment totals that follow changes without reading all payments again.

Payments are totalled once for each month, status and method. A job that changes
payments then takes its old rows out of the totals and adds their new versions.
Amounts are summed as decimals, so that taking one out leaves no rounding error.
Reports over any of the three keys come from the small table of totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["month", "status", "method"]
MONEY = ["amount", "admin_split", "vendor_split"]
DECIMAL = "decimal(28,6)"


def payment_totals(payments: DataFrame) -> DataFrame:
    """Number of payments and sums of their money columns by KEYS. Missing amounts count as 0."""
    return (payments.withColumn("month", F.date_format("created_at", "yyyy-MM")).groupBy(*KEYS)
            .agg(F.count("*").alias("payments"), *[_money(F.col(c).try_cast(DECIMAL)).alias(c) for c in MONEY]))


def _money(values: Column) -> Column:
    return F.coalesce(F.sum(values), F.lit(0)).cast("decimal(38,6)")


def updated_totals(totals: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """`totals` once the payments `removed` are gone and `added` are there. Only these rows are read."""
    less = payment_totals(removed).select(*KEYS, *[(-F.col(c)).alias(c) for c in ["payments", *MONEY]])
    return (totals.unionByName(less).unionByName(payment_totals(added)).groupBy(*KEYS)
            .agg(F.sum("payments").alias("payments"), *[_money(F.col(c)).alias(c) for c in MONEY])
            .where("payments <> 0"))


def status_changes(payments: DataFrame, states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Old and new versions of the payments to which `states` (payment_id, status) gives another status."""
    new = states.where("status is not null").select(F.col("payment_id").alias("id"), F.col("status").alias("new_status"))
    old = payments.join(new, "id").where(~F.col("status").eqNullSafe(F.col("new_status")))
    return old.select(payments.columns), old.withColumn("status", F.col("new_status")).select(payments.columns)


def totals_report(totals: DataFrame, *keys: str) -> DataFrame:
    """Number, total, average and both shares of payments by `keys`, any of KEYS."""
    return totals.groupBy(*keys).agg(
        F.sum("payments").alias("payments"), F.sum("amount").cast("double").alias("total"),
        F.try_divide(F.sum("amount").cast("double"), F.sum("payments")).alias("average"),
        F.sum("admin_split").cast("double").alias("platform_share"), F.sum("vendor_split").cast("double").alias("vendor_share"))
