"""Line deduplication against an index of all lines seen so far.

The index is a set of runs: tables of line hashes, bucketed and sorted alike, so that
a new batch meets each run in a merge join without moving the run's rows. A batch
adds the lines that no run holds as a new run, and keeps its counts of known
lines apart. When a level has gathered FANOUT runs they are compacted into one run of
the next level, so a batch never meets more than a few runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import LOWEST_ID, read_table, row_key, staged, text_or_empty
from bazaar.session import scratch_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHARACTERS = 20
MIN_DOCUMENTS = 3
#: Runs of one level that are compacted into the next.
FANOUT = 2
#: Parts in which a whole table is taken in.
BATCHES = 4
KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A to Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.char_length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, upper, upper.lower()))


def long_lines(docs: DataFrame) -> DataFrame:
    """Hash and place of each line whose key has at least MIN_CHARACTERS, with `id` and the text's hash."""
    text = text_or_empty()
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct(i.alias("place"), line_key(line).alias("key")))
    return (docs.select(F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("id"), F.xxhash64(text).alias("text_hash"),
                        F.explode(F.filter(lines, lambda x: F.char_length(x["key"]) >= MIN_CHARACTERS)).alias("line"))
            .select("id", "text_hash", "line.place", *[h.alias(k) for h, k in zip(row_key("line.key"), KEY)]))


class LineIndex:
    """Runs of line hashes in the shared checkpoint folder, with the documents and the largest id of each line.

    Batches must not share documents: an id that comes again in a later batch counts again.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[int, list[DataFrame]] = {}
        self.again: list[DataFrame] = []

    def _run(self, lines: DataFrame, **parts) -> DataFrame:
        """Write `lines` as a run: one sorted file for each bucket."""
        name = f"line_run_{uuid.uuid4().hex[:12]}"
        writer = lines.write.bucketBy(self.buckets, *KEY).sortBy(*KEY).option("path", scratch_path(self.spark, name))
        if parts:
            writer = writer.partitionBy(*parts)
        writer.saveAsTable(name)
        return self.spark.table(name)

    def add(self, lines: DataFrame) -> None:
        """Take in a batch of lines (see `long_lines`)."""
        own = lines.groupBy(*KEY).agg(F.count_distinct("id").alias("documents"), F.max("id").alias("keeper"))
        known = F.lit(False)
        for i, run in enumerate(r for level in self.levels.values() for r in level):
            own = own.join(run.select(*KEY, F.lit(True).alias(f"in_{i}")), KEY, "left")
            known = known | F.col(f"in_{i}").isNotNull()
        batch = self._run(own.select(*KEY, "documents", "keeper", known.alias("known")), known=bool)
        self.again.append(batch.where("known").drop("known"))
        self.levels.setdefault(0, []).append(batch.where("not known").drop("known"))
        self._compact()

    def _compact(self) -> None:
        level = 0
        while len(self.levels.get(level, [])) >= FANOUT:
            runs = self.levels.pop(level)
            merged = runs[0]
            for run in runs[1:]:
                merged = merged.union(run)
            self.levels.setdefault(level + 1, []).append(self._run(merged.repartition(self.buckets, *KEY)))
            level += 1

    def repeated(self, documents: int = MIN_DOCUMENTS) -> DataFrame:
        """Lines found in at least so many documents, with `keeper`, the largest id that holds them."""
        parts = [*self.again, *(r for level in self.levels.values() for r in level)]
        every = parts[0]
        for part in parts[1:]:
            every = every.union(part)
        return (every.groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
                .where(F.col("documents") >= documents))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """`docs` with lines found in MIN_DOCUMENTS or more documents kept only in the one with the largest id.

    Adds n_lines (before) and n_dropped. Lines compare by `line_key`; shorter ones always stay.
    A null or empty text is one empty line, and its text becomes empty. Rows with
    the same doc_id count as one document; a null id is below all others. Every row gives one row.
    """
    docs = docs.drop("n_lines", "n_dropped")
    index = LineIndex(docs.sparkSession)
    for part in range(BATCHES):
        index.add(long_lines(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES)) == part)))
    repeated = staged(index.repeated().select(*KEY, "keeper"), "repeated-lines")
    drops = (long_lines(docs).join(repeated, KEY).where(F.col("id") != F.col("keeper"))
             .groupBy(F.col("id").alias("drop_id"), F.col("text_hash").alias("drop_hash"))
             .agg(F.array_sort(F.collect_set("place")).alias("drop_places")))
    text, gone = text_or_empty(), F.coalesce("drop_places", F.array().cast("array<int>"))
    lines = F.split(text, "\n")
    # The stretches between dropped lines.
    ends = F.concat(gone, F.array(F.size(lines)))
    begins = F.concat(F.array(F.lit(0)), F.transform(gone, lambda p: p + 1))
    kept = F.flatten(F.zip_with(begins, ends, lambda a, b: F.slice(lines, a + 1, b - a)))
    match = ((F.coalesce("doc_id", F.lit(LOWEST_ID)) == F.col("drop_id")) & (F.xxhash64(text) == F.col("drop_hash")))
    return docs.join(drops.hint("shuffle_hash"), match, "left").select(
        *[F.when(F.size(gone) > 0, F.array_join(kept, "\n")).otherwise(text).alias("text") if c == "text" else docs[c]
          for c in docs.columns],
        F.size(lines).cast("long").alias("n_lines"), F.size(gone).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop repeated lines from all documents; report line counts and a digest of the kept text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: What `document_lines` returns, as DuckDB SQL, for tables with one row for each doc_id.
DOCUMENT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
    SELECT k.*, r.key IS NOT NULL AND k.doc_id <> r.keeper AS dropped
    FROM keyed k LEFT JOIN repeated r ON k.key = r.key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
