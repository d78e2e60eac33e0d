"""Versions of a snapshot: for each table, the files that hold it.

Parquet files are never changed in place. A new version of the tables is a new list of
files: those of unchanged tables stay where they are, and only what changed is written.
The list comes last and appears as a whole, so a reader sees the version before or
the whole new one, never a half-written one. One job at a time may publish to a folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Subfolder with one list of files for each version, named by its number.
VERSIONS = "_versions"


def latest_version(spark: SparkSession, folder: str) -> int:
    """Number of the newest complete version in `folder`; 0 if there is none."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{VERSIONS}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(status.getPath().getParent().getName()) for status in found or []), default=0)


def version_files(spark: SparkSession, folder: str, number: int | None = None) -> dict[str, tuple[str, ...]]:
    """The files of each table in a version, the newest by default; none for a folder without versions."""
    number = number or latest_version(spark, folder)
    if not number:
        return {}
    rows = spark.read.schema("name string, files array<string>").json(f"{folder.rstrip('/')}/{VERSIONS}/{number}")
    return {row.name: tuple(row.files) for row in rows.collect()}


def publish(spark: SparkSession, folder: str, files: Mapping[str, tuple[str, ...]], number: int | None = None) -> int:
    """Make `files` the next version of `folder`, or version `number`; fails if that exists."""
    number = number or latest_version(spark, folder) + 1
    text = json.dumps([{"name": name, "files": list(paths)} for name, paths in files.items()])
    rows = F.from_json(F.lit(text), "array<struct<name: string, files: array<string>>>")
    spark.range(0, 1, 1, 1).select(F.inline(rows)).write.json(f"{folder.rstrip('/')}/{VERSIONS}/{number}")
    return number


def stored_files(df: DataFrame) -> tuple[str, ...]:
    """Full paths of the files that a stored table is read from."""
    return tuple(sorted(unquote(path) for path in df.inputFiles()))


def write_table(df: DataFrame, folder: str, name: str) -> tuple[str, ...]:
    """Write a table to a new place under `folder`; returns its files."""
    path = f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}.parquet"
    df.write.parquet(path)
    return stored_files(df.sparkSession.read.schema(df.schema).parquet(path))


def rewrite_rows(table: DataFrame, folder: str, name: str, ids: DataFrame,
                 change: Callable[[DataFrame], DataFrame]) -> tuple[str, ...]:
    """The files of a stored table after `change` of the rows that `ids` (id) names.

    Only files with such rows are written anew. `change` gets all rows of those files and
    returns them changed. On a table stored in the order in which its rows arrived, changes
    to recent rows touch recent files only.
    """
    held = table.select("id", F.input_file_name().alias("file")).join(ids, "id", "left_semi")
    touched = {unquote(row.file) for row in held.select("file").distinct().collect()}
    files = stored_files(table)
    if not touched:
        return files
    old = table.sparkSession.read.schema(table.schema).parquet(*sorted(touched))
    return tuple(path for path in files if path not in touched) + write_table(change(old), folder, name)
