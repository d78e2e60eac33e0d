"""Shared pieces of the batch change jobs.

A change job takes the snapshot and a set of commands and returns a
`JobResult`: one outcome row per command (accepted or the first failing
check), the rejected commands, and the next snapshot as a new `Tables`.
Jobs never update in place; `sources.sinks.write_snapshot` persists the new
version. Commands are applied as if one by one in `seq` order: where a
command's fate depends on earlier ones, the dependency is expressed with
aggregates or windows over the command's key, never by looping on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.sources.sinks import write_snapshot
from bazaar.sources.tables import Tables


@dataclass(frozen=True)
class JobResult:
    """What a job did: a report or one outcome per command, and the tables after it."""

    outcomes: DataFrame
    tables: Tables
    #: Rejected commands with their reasons, where `outcomes` doesn't list commands.
    refused: DataFrame | None = None
    #: What accepted commands add or set, each with its seq; the columns depend on the job.
    changes: DataFrame | None = None

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") != "accepted") if self.refused is None else self.refused

    @property
    def accepted(self) -> DataFrame:
        return self.outcomes.where(F.col("outcome") == "accepted")


def new_id(kind: str, seq: Column | str) -> Column:
    """A UUID-shaped id derived from the command, so a retried job makes the same id."""
    h = F.sha2(F.concat(F.lit(kind + ":"), F.col(seq) if isinstance(seq, str) else seq), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def email_key(c) -> Column:
    """Emails compare ignoring case."""
    return F.lower(F.col(c) if isinstance(c, str) else c)


def first_claims(candidates: DataFrame, key: str, taken: DataFrame | None = None) -> DataFrame:
    """Mark the first candidate (lowest seq) per `key` as the winner, unless the
    key is already `taken`. Adds boolean `wins`.

    The earliest seq per key is a partial aggregate, so a key claimed by a
    huge number of commands is combined inside each task before the shuffle.
    """
    first = (candidates.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.min("seq").alias("_first_seq")))
    if taken is not None:
        first = first.join(taken.select(key).distinct(), key, "left_anti")
    return (candidates.join(first, key, "left")
            .withColumn("wins", F.coalesce(F.col("seq") == F.col("_first_seq"), F.lit(False)))
            .drop("_first_seq"))


def actor_clients(t: Tables) -> DataFrame:
    """actor user id -> CLIENT profile id."""
    return t.clients.select(F.col("user_id").alias("actor_user_id"),
                            F.col("id").alias("actor_client_id"))


def write_result(result: JobResult, path: str) -> str:
    """Persist a change job under `path` (a new folder): every outcome, the rejected commands with
    their reasons apart, and the next snapshot version, which refers to unchanged
    tables where they are stored. `load_tables` opens it, so the next job can go on from there."""
    base = path.rstrip("/")
    result.outcomes.write.parquet(f"{base}/outcomes")
    outcomes = result.outcomes.sparkSession.read.schema(result.outcomes.schema).parquet(f"{base}/outcomes")
    replace(result, outcomes=outcomes).rejected.write.parquet(f"{base}/rejected")
    write_snapshot(result.tables, f"{base}/snapshot", include_log=True, whole=False)
    return base


def referenced(table: DataFrame, column: str, commands: DataFrame, key: Column) -> DataFrame:
    """Rows of a large table whose `column` some command refers to (by `key`).

    Commands are few next to the snapshot, so the referenced keys are a small
    set; semi-joining first lets adaptive execution filter the table with a
    broadcast of those keys instead of shuffling all of it.
    """
    keys = commands.select(key.alias(column)).where(F.col(column).isNotNull()).distinct()
    return table.join(keys, column, "left_semi")
