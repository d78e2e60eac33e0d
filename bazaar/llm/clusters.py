"""Centroid clustering in whole numbers, with the vectors cut into blocks of columns.

A task holds one block of columns of some vectors and the same slice of every centroid.
It gives exact partial distances; their sums over the blocks decide each vector's nearest
centroid. Then each block finds the new values of its own slice. So no task ever needs a whole
vector, and results don't depend on how rows and columns are divided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, staged
from bazaar.session import scratch_path

CLUSTERS = 40
ROUNDS = 5
DIMENSIONS = 64
#: Columns in a block.
SLICE = 16
#: Steps between two whole numbers of a component.
SCALE = 256
#: Distances that a task holds at once.
CELLS = 1 << 16


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id, row (a number for each row) and whole components of the usable vectors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return staged(vectors.where((F.size("embedding") == dimensions) & finite).select(
        "vec_id", F.monotonically_increasing_id().alias("row"), numbers.alias("numbers")), "whole-vectors")


def column_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """row, part (SLICE components) and block, stored with one folder for each block."""
    parts = F.array(*[F.slice("numbers", at + 1, SLICE) for at in range(0, dimensions, SLICE)])
    rows = vectors.select("row", F.posexplode(parts).alias("block", "part"))
    path = scratch_path(vectors.sparkSession, "column-blocks")
    rows.write.partitionBy("block").parquet(path)
    return vectors.sparkSession.read.schema("row long, part array<long>, block int").parquet(path)


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids come first, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("numbers", drawn.alias("drawn")).orderBy("drawn", "numbers").limit(clusters).collect()
    return np.array([row.numbers for row in rows], np.int64)


def nearest_centroids(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """row, cluster and distance (squared) of each vector; of equal distances the first centroid's."""
    names = [f"d{i}" for i in range(len(centroids))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("block").to_numpy()
            width = np.diff(batch.column("part").offsets.to_numpy())
            numbers = batch.column("part").flatten().to_numpy()
            starts = np.cumsum(width) - width
            partial = np.empty((len(centroids), len(block)), np.int64)
            for b in np.unique(block):
                centre = centroids[:, b * SLICE: (b + 1) * SLICE]
                mine = np.flatnonzero(block == b)
                for rows in np.array_split(mine, len(mine) * centroids.size // CELLS + 1):
                    part = numbers[starts[rows][:, None] + np.arange(centre.shape[1])]
                    partial[:, rows] = ((centre[:, None] - part) ** 2).sum(axis=2)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, partial)], names=["row", *names])

    sums = (blocks.mapInArrow(run, ", ".join(["row long", *(f"{d} long" for d in names)]))
            .groupBy("row").agg(*[F.sum(d).alias(d) for d in names]))
    choices = [F.struct(F.col(d).alias("distance"), F.lit(i).alias("cluster")) for i, d in enumerate(names)]
    best = F.array_min(F.array(*choices))
    return sums.select("row", best.alias("best")).select("row", "best.cluster", "best.distance")


def moved_centroids(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; an empty cluster keeps its centroid."""
    width = min(SLICE, centroids.shape[1])
    sums = blocks.join(assigned.select("row", "cluster"), "row").groupBy("block", "cluster").agg(
        F.count("*").alias("n"), *[F.coalesce(F.sum(F.get("part", F.lit(i))), F.lit(0)).alias(f"s{i}") for i in range(width)])
    moved = centroids.copy()
    # One row for each cluster and block.
    for block, cluster, n, *total in sums.collect():
        own = moved[cluster, block * SLICE: (block + 1) * SLICE]
        own[:] = np.array(total[:len(own)], np.int64) // n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 2,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id, cluster and distance of each usable vector, with facts about its cluster.

    cluster_inertia and inertia sum the squared distances of the cluster and of all
    vectors; centroid_sha256 is the hash of the final centroid's components as text.

    Vectors of another length, null ones and those with null or infinite components or NaN
    are left out. Components are multiplied by `scale` and rounded down; they must be small enough
    for squared distances to fit in 64 bits. Repeated rows count one by one. With fewer
    vectors than `clusters`, each starts a cluster of its own.
    """
    spark = vectors.sparkSession
    kept = whole_vectors(vectors, dimensions, scale)
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return kept.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "'' centroid_sha256")
    blocks = column_blocks(kept, dimensions)
    for _ in range(rounds):
        centroids = moved_centroids(blocks, nearest_centroids(blocks, centroids), centroids)
    assigned = staged(nearest_centroids(blocks, centroids), "clusters")
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = spark.createDataFrame(
        [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centre.tolist())).encode()).hexdigest())
         for i, centre in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row for each cluster.
    return (kept.select("vec_id", "row").join(assigned, "row").join(F.broadcast(facts), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
