"""Split a table into shards of nearly equal size, equal texts side by side.

Records are ordered by a hash of their text. Splitters are quantiles of a sample in
which a record's chance grows with its size. They cut the order into many small
ranges, whose exact sizes are then counted. A range that is still too full, such as a
text with very many copies, is subdivided by a hash of the id. Shards are filled with
whole ranges in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bazaar.functions.sequence import range_index
from bazaar.llm.common import read_table, staged, text_or_empty

SHARDS = 40
#: Bytes that a record takes besides its text.
RECORD_BYTES = 16
#: Ranges for each shard, and sampled keys for each range. Their product with the shards bounds the sample.
RANGES = 50
SAMPLES = 20


def splitters(records: DataFrame, total: int, shards: int) -> list[int]:
    """Boundaries of about shards * RANGES ranges of `key` with nearly equal `size`."""
    most = shards * RANGES * SAMPLES
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(5), "key", "id_hash"), 11) / float(1 << 53)
    # A record larger than a sample's share is drawn once; subdividing can't help it anyway.
    keys = records.where(chance < F.col("size") * (most / max(total, 1))).select("key")
    cuts = keys.agg(F.percentile_approx("key", [i / (shards * RANGES) for i in range(1, shards * RANGES)],
                                        20 * shards * RANGES)).first()[0]
    return sorted(set(cuts or []))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, `shard` and `slot` (gapless from 0 in its shard) of each row.

    Null texts count as empty. Equal rows get slots of their own. Extra columns are ignored.
    """
    text = text_or_empty()
    records = staged(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.xxhash64(F.lit(3), "doc_id").alias("id_hash")), "shard-records")
    total = records.agg(F.sum("size")).first()[0] or 0
    target = max(total / (shards * RANGES), 1)
    ranged = records.withColumn("range", range_index(F.col("key"), splitters(records, total, shards)))
    # One row for each range from here on: their number depends on the shards only.
    pieces = (ranged.groupBy("range").agg(F.sum("size").alias("range_size"))
              .select(F.col("range").alias("in_range"), F.ceil(F.col("range_size") / (2 * target)).alias("pieces")))
    cells = staged(ranged.join(F.broadcast(pieces), F.col("range") == F.col("in_range")).drop("in_range")
                   .withColumn("piece", F.pmod("id_hash", "pieces")).drop("pieces"), "shard-cells")
    order = W.orderBy("range", "piece")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    counted = cells.groupBy("range", "piece").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    filled = counted.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    starts = filled.select(
        F.col("range").alias("in_range"), F.col("piece").alias("in_piece"), "shard",
        F.coalesce(F.sum("rows").over(W.partitionBy("shard").orderBy("range", "piece")
                                      .rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("start"))
    place = F.row_number().over(W.partitionBy("range", "piece").orderBy("key", "id_hash")) - 1
    return (cells.withColumn("place", place)
            .join(F.broadcast(starts), (F.col("range") == F.col("in_range")) & (F.col("piece") == F.col("in_piece")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in SHARDS shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
