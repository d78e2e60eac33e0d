"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar.session import scratch_path

#: Stands for a null id where ids are ordered: below every other id.
LOWEST_ID = -(1 << 63)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of `folder`. Python workers will look for this package where the driver found it."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared checkpoint folder and read it back.

    Later steps start from those files, so a lost executor never sends them
    back through the steps before.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def schema_with(df: DataFrame, **added: str) -> T.StructType:
    """The schema of `df` followed by new columns, given as name and type."""
    fields = [T.StructField(name, T.DataType.fromDDL(kind)) for name, kind in added.items()]
    return T.StructType([*df.schema.fields, *fields])


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key(*columns: str) -> list[Column]:
    """128 bits that stand for the values of `columns`: two hashes with different seeds."""
    return [F.xxhash64(F.lit(seed), *columns) for seed in (11, 23)]
