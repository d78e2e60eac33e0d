"""Near-duplicate documents: an LSH forest finds them, full shingle sets confirm them.

1. Each text's shingle set gets a MinHash signature. Texts with one set become one node.
2. A tree of the forest sorts all signatures in an order of its own. Neighbours with a
   long common prefix meet. Where few texts share a prefix a short one is enough; in a
   crowded region a text meets those with the longest. Sketches of the signatures decide
   which of them may be similar enough.
3. Possible links fall into clusters. The texts of a cluster are brought together and
   compared on their full sets, leaving out pairs that are connected already. A cluster
   too large for one task is compared in parts, see `_parts`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, staged
from bazaar.llm.components import components
from bazaar.llm.words import Words, blocks, mix

SHINGLE_WORDS = 4
#: Least similarity of linked sets, as a percentage: 100 * common >= SIMILAR * all.
SIMILAR = 80
HASHES = 63
#: Hashes that neighbours in a tree share at least. There are HASHES / PREFIX trees.
PREFIX = 3
#: How far apart in a tree's order texts of one region still meet.
REACH = 256
#: Equal hashes of two sketches from which sets may be similar; 80 % similar sets have fewer in 1 of 50,000 cases.
EQUAL_HASHES = 37
#: Texts of one cluster that are compared in one task, and texts of a large cluster that take part in every task.
PART = 1000
GUIDES = 8

_MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted, distinct shingle hashes of each text; none for null or a text without words."""
    for first, end, data, offsets in blocks(texts):
        unit, _, h = Words(data, offsets).sequences(shingle_words)
        order = np.argsort(unit, kind="stable")
        cuts = np.searchsorted(unit[order], np.arange(end - first + 1))
        h = h[order]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(h[a:b])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of HASHES hash functions, as 32-bit numbers."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        np.minimum(least, (shingles[at: at + 4096] * _MULTIPLIERS[:, None]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


SIGNATURES = "doc_id long, text_hash long, n_shingles long, node long, hashes array<int>, sketch binary"


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Set size, node (a hash of the whole set), MinHash values and their low bytes for each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, hashes = [], [], []
            for s in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(s))
                nodes.append(int(mix(mix(s).sum(keepdims=True) ^ mix(mix(s ^ np.uint64(0x5BD1)).sum(keepdims=True)))[0])
                             if len(s) else None)
                hashes.append(signature(s))
            table = np.array(hashes, np.uint32).reshape(-1, HASHES)
            low = table.astype(np.uint8)
            node = pa.array([None if n is None else n - (1 << 63) for n in nodes], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"), pa.array(sizes, pa.int64()), node,
                pa.ListArray.from_arrays(np.arange(0, table.size + 1, HASHES, dtype=np.int32), table.view(np.int32).ravel()),
                pa.array([row.tobytes() for row in low], pa.binary())], names=[c.split()[0] for c in SIGNATURES.split(", ")])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, SIGNATURES)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least index that each of n items is linked to by the pairs (a, b)."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def possible_links(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all nodes whose sketches say they may be similar."""
    trees = HASHES // PREFIX
    rows = [F.struct(F.xxhash64(F.lit(t), *[F.col("hashes")[PREFIX * t + i] for i in range(PREFIX)]).alias("region"),
                     *[F.col("hashes")[(PREFIX * (t + 1) + i) % HASHES].alias(f"next_{i}") for i in range(3)])
            for t in range(trees)]
    order = ["region", "next_0", "next_1", "next_2"]
    # Sorted by range, so that even a region with a large part of all texts spreads over many tasks.
    forest = (nodes.select("node", "sketch", F.explode(F.array(*rows)).alias("place")).select("node", "sketch", "place.*")
              .repartitionByRange(*order).sortWithinPartitions(*order).select("region", "node", "sketch"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, node, sketch = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, HASHES), np.uint8)
        for batch in batches:
            raw = b"".join(batch.column("sketch").to_pylist())
            region = np.concatenate([region[-REACH:], batch.column("region").to_numpy()])
            node = np.concatenate([node[-REACH:], batch.column("node").to_numpy()])
            sketch = np.concatenate([sketch[-REACH:], np.frombuffer(raw, np.uint8).reshape(-1, HASHES)])
            pairs = []
            at = np.arange(len(node))
            for gap in range(1, REACH + 1):
                at = at[at + gap < len(node)]
                at = at[region[at] == region[at + gap]]
                if not len(at):
                    break
                for part in np.array_split(at, len(at) // 20_000 + 1):
                    equal = (sketch[part] == sketch[part + gap]).sum(axis=1)
                    pairs.append(part[equal >= EQUAL_HASHES])
                    pairs.append(pairs[-1] + gap)
            if pairs:
                root = _roots(len(node), np.concatenate(pairs[::2]), np.concatenate(pairs[1::2]))
                tied = np.flatnonzero(root != np.arange(len(node)))
                yield pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[root[tied]])], names=["a", "b"])

    return forest.mapInArrow(run, "a long, b long").distinct()


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach SIMILAR."""
    if 100 * min(len(a), len(b)) < SIMILAR * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR * (len(both) - common)


def link_sets(sets: list[np.ndarray], group: list, label: list) -> list[tuple[int, int]]:
    """Pairs (i, j) of similar sets that connect, within each group, all that similar pairs connect.

    Items with one label are connected already and aren't compared, nor is a pair
    that found pairs have connected meanwhile.
    """
    found, root = [], {}

    def top(x):
        while root.get(x, x) != x:
            root[x] = x = root.get(root[x], root[x])
        return x

    members: dict = {}
    for i, g in enumerate(group):
        # Latest first: a text's nearest relatives tend to come together.
        for j in reversed(members.setdefault(g, [])):
            a, b = top((g, label[i])), top((g, label[j]))
            if a != b and similar(sets[i], sets[j]):
                root[a] = b
                found.append((i, j))
        members[g].append(i)
    return found


def _compare(placed: DataFrame, shingle_words: int) -> DataFrame:
    """Links (a, b) between similar texts of the same `part`. placed: part, bin, node, label, text."""

    def run(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table.column("text").combine_chunks(), shingle_words))
        node = table.column("node").to_pylist()
        pairs = link_sets(sets, table.column("part").to_pylist(), table.column("label").to_pylist())
        return pa.table({"a": pa.array([node[i] for i, _ in pairs], pa.int64()),
                         "b": pa.array([node[j] for _, j in pairs], pa.int64())})

    return placed.groupBy("bin").applyInArrow(run, "a long, b long")


def confirmed_links(texts: DataFrame, clusters: DataFrame, shingle_words: int) -> DataFrame:
    """Links between the texts of each cluster that connect all whose sets are similar.

    texts: node, text. clusters: node, root. A cluster of up to PART texts is compared
    in one task. A larger one is dealt out by hash, with a few guides in every part that
    connect the parts. Texts outside its largest component after that are then
    compared with all the others, so that no link is missed.
    """
    sizes = clusters.groupBy("root").agg(F.count("*").alias("size"))
    parts = F.ceil(F.col("size") / PART).cast("int")
    mixed = F.xxhash64(F.lit(9), "node")
    members = clusters.join(sizes, "root").withColumn("parts", parts)
    placed = staged(texts.join(members, "node").select("root", "node", "parts", "text"), "cluster-texts")
    total = placed.count()
    bins = max(1, total // (PART // 2))
    large = placed.where("parts > 1")
    # GUIDES texts for each large cluster, the ones with the least hash.
    guides = (large.groupBy("root", "parts").agg(F.slice(F.array_sort(F.collect_set(
        F.when(F.pmod(mixed, F.col("parts") * (PART // GUIDES // 4)) == 0, F.col("node")))), 1, GUIDES).alias("nodes"))
        .select(F.explode("nodes").alias("node")))
    own = placed.withColumn("part", F.pmod(mixed, "parts"))
    shared = (large.join(guides, "node", "left_semi")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .where(F.col("part") != F.pmod(mixed, "parts")).select(own.columns))

    def binned(df: DataFrame, *key: str) -> DataFrame:
        """A bin for each part of a large cluster; small clusters share bins."""
        part = F.xxhash64(*key)
        return df.withColumn("bin", F.when(F.col("parts") > 1, part).otherwise(F.pmod(part, F.lit(bins)))).withColumn("part", part)

    first = staged(_compare(binned(own.union(shared), "root", "part").select(
        "part", "bin", "node", F.col("node").alias("label"), "text"), shingle_words), "similar-texts")
    if not large.limit(1).count():
        return first
    # What is not in the largest component of its large cluster meets every part again.
    label = components(first).withColumnRenamed("root", "label")
    named = staged(large.select("root", "node", "parts").join(label, "node", "left")
                   .select("root", "node", "parts", F.coalesce("label", "node").alias("label")), "cluster-labels")
    main = (named.groupBy("root", "label").count().groupBy("root").agg(F.max_by("label", "count").alias("main")))
    rest = named.join(main, "root").where("label <> main")
    blocks_of = rest.groupBy("root").agg(F.ceil(F.count("*") / PART).cast("int").alias("rests"))
    rest = rest.join(blocks_of, "root").select("node", "label", "rests")
    everyone = large.join(named.select("node", "label"), "node").join(blocks_of, "root")
    meets = everyone.withColumn("part", F.pmod(mixed, "parts")).withColumn("rest", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)))
    comes = (large.join(rest, "node").withColumn("rest", F.pmod(F.xxhash64(F.lit(10), "node"), "rests"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where(F.col("part") != F.pmod(mixed, "parts")))
    columns = ["root", "node", "parts", "part", "rest", "label", "text"]
    again = binned(meets.select(columns).union(comes.select(columns)), "root", "part", "rest")
    return first.union(_compare(again.select("part", "bin", "node", "label", "text"), shingle_words))


def grouped_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, root and component_id for each row; see `near_duplicates`.

    root names the component, also where repeated ids give two components one least id.
    """
    signed = staged(signatures(docs, shingle_words), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.any_value("hashes").alias("hashes"), F.any_value("sketch").alias("sketch"), F.min(F.struct("doc_id", "text_hash")).alias("first"))
    clusters = staged(components(possible_links(nodes.select("node", "hashes", "sketch"))), "clusters")
    # One row's text stands for each node.
    chosen = nodes.select("node", "first.*").join(clusters, "node", "left_semi").select(
        "node", F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
    texts = (docs.select("doc_id", "text").join(
        chosen.hint("shuffle_hash"), (F.xxhash64("text") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id")))
        .select("node", "text"))
    links = components(confirmed_links(texts, clusters, shingle_words))
    rows = (signed.select("doc_id", "text_hash", "n_shingles", "node").join(links, "node", "left")
            .withColumn("root", F.coalesce("root", "node")))
    least = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return (rows.join(least, "root", "left")
            .withColumn("component_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")))
            .select("doc_id", "text_hash", "n_shingles", "root", "component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row.

    A text's set holds its distinct runs of `shingle_words` words; a shorter text is one
    shingle. component_id is the least doc_id that links lead to; kept marks the rows
    with that id. Null texts and texts without words have no shingles and no links. Rows
    that repeat an id and a text are alike. A null doc_id takes part, but never
    names a component unless all its ids are null.
    """
    return grouped_rows(docs, shingle_words).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """`docs` with one row of each group of near duplicates: the one with the least doc_id.

    Texts without words have no duplicates but repeated rows, of which one stays.
    """
    rows = grouped_rows(docs, shingle_words)
    alone = F.when(F.col("root").isNull(), F.col("text_hash")).alias("alone")
    kept = (rows.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component_id", "root", alone)
            .agg(F.min("text_hash").alias("kept_hash")).select(F.col("component_id").alias("kept_id"), "kept_hash"))
    match = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_hash"))
    return (docs.join(kept.hint("shuffle_hash"), match).dropDuplicates(["kept_id", "kept_hash"])
            .select(*[docs[c] for c in docs.columns]))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by near-duplicate links."""
    return near_duplicates(read_table(spark, folder, "documents"))
