"""Approximate nearest neighbours by inner product, over neighbour graphs built with NN-descent.

Distinct vectors are dealt into shards of bounded size. Each shard starts with random
neighbours. A round joins every vector's neighbours with their neighbours and keeps the
nearest; a few rounds make a good graph. A query walks each shard's graph greedily: it
always goes on from the nearest vectors seen and stops when these have no new neighbours.

The work of a search grows with queries times shards, as every shard is asked. On data
with little structure this is what keeps recall high. Larger shards (`shard_rows`) suit
data whose neighbours lead to each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, staged

NEAREST = 20
SHARD_ROWS = 1500
DEGREE = 16
ROUNDS = 4
#: Vectors that a walk keeps in view, starts from, and goes on from in one step.
BEAM, STARTS, STEP = 64, 32, 4
#: Lasting random links of each vector, so that walks also reach groups that only link to themselves.
RANDOM_LINKS = 2
QUERY_BLOCK = 4000


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(broken, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, kind=np.float32) -> np.ndarray:
    """Equally long lists as rows."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _link_matrix(at: np.ndarray, near: pa.ChunkedArray, n: int) -> np.ndarray:
    """links[i, j]: whether one of i and j lists the other."""
    near = near.combine_chunks()
    sizes = np.diff(near.offsets.to_numpy())
    links = np.zeros((n, n), bool)
    links[np.repeat(at, sizes), near.flatten().to_numpy()] = True
    return links | links.T


GRAPH = "shard int, at int, near array<int>"


def _nearest_candidates(candidates: pa.Table, vectors: pa.Table) -> pa.Table:
    """The DEGREE nearest of each vector's candidates. candidates: shard, at, near; vectors: shard, at, vector."""
    if not len(vectors):
        return pa.table({"shard": pa.array([], pa.int32()), "at": pa.array([], pa.int32()),
                         "near": pa.array([], pa.list_(pa.int32()))})
    place = vectors.column("at").to_numpy()
    v = np.empty((len(place), len(vectors.column("vector")[0])), np.float32)
    v[place] = _matrix(vectors.column("vector"))
    n = len(v)
    near = candidates.column("near").combine_chunks()
    seen = np.zeros((n, n), bool)
    seen[np.repeat(candidates.column("at").to_numpy(), np.diff(near.offsets.to_numpy())), near.flatten().to_numpy()] = True
    np.fill_diagonal(seen, False)
    best = []
    for i in range(n):
        others = np.flatnonzero(seen[i])
        if len(others) > DEGREE:
            others = others[np.argpartition(-(v[others] @ v[i]), DEGREE)[:DEGREE]]
        best.append(others.astype(np.int32))
    shard = vectors.column("shard")[0].as_py()
    return pa.table({"shard": pa.array([shard] * n, pa.int32()), "at": pa.array(range(n), pa.int32()),
                     "near": pa.array(best, pa.list_(pa.int32()))})


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """GRAPH rows with up to DEGREE near neighbours of each vector. vectors: shard, at (from 0), vector."""
    size = F.max("at").over(W.partitionBy("shard")) + 1
    graph = staged(vectors.withColumn("size", size).select("shard", "at", F.transform(
        F.sequence(F.lit(1), F.lit(DEGREE)),
        lambda i: F.pmod(F.xxhash64("shard", "at", i), F.col("size")).cast("int")).alias("near")), "neighbour-graph")
    for _ in range(ROUNDS):
        out = graph.select("shard", "at", F.explode("near").alias("next"))
        both = out.union(out.select("shard", F.col("next").alias("at"), F.col("at").alias("next")))
        # A shard's size bounds these lists.
        around = both.groupBy("shard", "at").agg(F.collect_set("next").alias("near"))
        further = both.join(around.withColumnRenamed("at", "next"), ["shard", "next"]).select("shard", "at", "near")
        graph = staged(further.union(around.select("shard", "at", "near")).groupBy("shard").cogroup(
            vectors.select("shard", "at", "vector").groupBy("shard")).applyInArrow(_nearest_candidates, GRAPH), "neighbour-graph")
    return graph


def walk(v: np.ndarray, links: np.ndarray, queries: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Inner product of each query with each vector its walk has seen; -inf for the others.

    own: the query's own place among the vectors, where its walk starts too, or -1.
    """
    n = len(v)
    seen = np.full((len(queries), n), -np.inf, np.float32)
    done = np.zeros(seen.shape, bool)
    rows = np.arange(len(queries))
    start = np.unique(np.linspace(0, n - 1, STARTS).astype(int))
    seen[:, start] = queries @ v[start].T
    home = rows[own >= 0]
    seen[home, own[home]] = (queries[home] * v[own[home]]).sum(axis=1)
    while len(rows):
        view = seen[rows]
        floor = np.partition(view, n - BEAM, axis=1)[:, n - BEAM] if n > BEAM else np.full(len(rows), -np.inf)
        view[done[rows] | (view < floor[:, None])] = -np.inf
        step = np.argpartition(-view, min(STEP, n) - 1, axis=1)[:, :STEP]
        fresh = np.take_along_axis(view, step, axis=1) > -np.inf
        rows, step, fresh = (x[fresh.any(axis=1)] for x in (rows, step, fresh))
        who, which = np.nonzero(fresh)
        done[rows[who], step[who, which]] = True
        reached = np.zeros((len(rows), n), bool)
        for k in range(step.shape[1]):
            reached |= links[step[:, k]] & fresh[:, k, None]
        who, which = np.nonzero(reached & (seen[rows] == -np.inf))
        seen[rows[who], which] = np.einsum("ij,ij->i", queries[rows[who]], v[which])
    return seen


HITS = "query_node long, node long, score double"


def _search_shard(nodes: pa.Table, queries: pa.Table, nearest: int) -> pa.Table:
    """The nearest vectors of one shard for a block of queries, scored in double precision."""
    found: list[list] = [[], [], []]
    if len(nodes) and len(queries):
        nodes = nodes.sort_by("at")
        v, ids = _matrix(nodes.column("vector")), nodes.column("node").to_numpy()
        n = len(v)
        links = _link_matrix(nodes.column("at").to_numpy(), nodes.column("near"), n)
        random = np.random.default_rng(n).integers(0, n, (n, RANDOM_LINKS))
        links[np.arange(n)[:, None], random] = True
        q, names = _matrix(queries.column("query")), queries.column("query_node").to_numpy()
        place = {x: i for i, x in enumerate(ids.tolist())}
        own = np.array([place.get(x, -1) for x in names.tolist()])
        for at in range(0, len(q), 256):
            part = slice(at, at + 256)
            seen = walk(v, links, q[part], own[part])
            top = np.argpartition(-seen, min(nearest, n) - 1, axis=1)[:, :nearest]
            who, which = np.nonzero(np.take_along_axis(seen, top, axis=1) > -np.inf)
            hit = top[who, which]
            found[0].append(names[part][who])
            found[1].append(ids[hit])
            found[2].append((q[part][who].astype(float) * v[hit].astype(float)).sum(axis=1))
    a, b, s = (np.concatenate([*x, np.zeros(0, kind)]) for x, kind in zip(found, (np.int64, np.int64, float)))
    return pa.table({"query_node": a.astype(np.int64), "node": b.astype(np.int64), "score": s})


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = NEAREST,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the `nearest` rows found for each row that `queries` marks.

    vectors: vec_id, embedding; all of one length. A row is no neighbour of its own
    id. Equal scores go to the smaller vec_id. Rows with a null id or an unusable
    vector (see `usable`) take no part. Repeated rows count once; a repeated id with
    different vectors has each of them, and as a query its neighbours for each.
    """
    rows = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .select("vec_id", "embedding", F.xxhash64("embedding").alias("node"), queries.alias("asks")))
    # Equal vectors are one node; of its ids the smallest suffice for any answer.
    members = (rows.select("node", "vec_id").distinct()
               .withColumn("nth", F.row_number().over(W.partitionBy("node").orderBy("vec_id")))
               .where(F.col("nth") <= nearest + 1).drop("nth"))
    nodes = staged(rows.groupBy("node").agg(F.any_value("embedding").alias("vector")), "vectors")
    shards = max(1, -(-nodes.count() // shard_rows))
    nodes = staged(nodes.withColumn("shard", F.pmod(F.xxhash64(F.lit(1), "node"), F.lit(shards)).cast("int"))
                   .withColumn("at", F.row_number().over(W.partitionBy("shard").orderBy("node")) - 1), "vector-shards")
    asked = staged(rows.where("asks").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query_node")).distinct(),
                   "queries")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64(F.lit(2), "node"), F.lit(blocks)).cast("int")
    asking = (nodes.join(asked.select(F.col("query_node").alias("node")).distinct(), "node")
              .select(F.col("node").alias("query_node"), F.col("vector").alias("query"), block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    index = nodes.join(neighbour_graph(nodes), ["shard", "at"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    hits = index.groupBy("shard", "block").cogroup(asking.groupBy("shard", "block")).applyInArrow(
        lambda a, b: _search_shard(a, b, nearest + 1), HITS)

    def best(df: DataFrame, key: list[str], most: int) -> DataFrame:
        order = W.partitionBy(*key).orderBy(F.desc("score"), "vec_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    near = W.partitionBy("query_node").orderBy(F.desc("score"), "node")
    top = hits.withColumn("nth", F.row_number().over(near)).where(F.col("nth") <= nearest + 1).drop("nth")
    answers = best(top.join(members, "node"), ["query_node"], nearest + 1).drop("rank")
    own = answers.join(asked, "query_node").where("vec_id <> query_id")
    return best(own, ["query_id", "query_node"], nearest).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
