"""Exact similarity join of documents on word sequences, as a blocked sparse matrix product.

Documents are the rows of a 0/1 matrix and word sequences its columns; the product with its own
transpose counts what two documents share. Only a few cells of it can reach the wanted
similarity, so rows first fall into blocks outside which no pair can link:

1. Documents with one set become one row.
2. Two linked sets of a size class differ in at most d sequences. If the hash range is cut into
   d + 1 pieces, both agree on at least one piece as a whole. So rows that agree on no piece
   never link, and a passage that many documents share brings together only those
   that consist of little else.
3. Among rows that agree, the counts of sequences in fixed hash ranges bound the
   difference from below. Rows within the bound form the blocks.
4. A block is multiplied some columns at a time. Overlaps add up, and a pair is dropped
   as soon as its remaining columns can't lift it to the overlap that the two sizes require.

No step drops a link. Blocks too large for a task are compared in parts, see `linked`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, staged
from bazaar.llm.components import components
from bazaar.llm.near_duplicates import shingle_sets
from bazaar.llm.words import mix

SHINGLE_WORDS = 3
#: Least similarity of linked sets, as a percentage: 100 * common >= SIMILAR * all.
SIMILAR = 90
#: What one part of a team holds at most, about.
PART_ROWS, PART_BYTES = 1000, 8 << 20
#: Members of small teams that share a task, about.
TASK_ROWS = 10_000
#: Members of a large team that take part in each of its parts.
GUIDES = 4
#: Hash ranges in which a set's sequences are counted, and the size beyond which there are more.
RANGES, RANGES_TO = 32, 2000
#: Cells of the incidence matrix in memory at once.
CELLS = 1 << 22


# ------------------------------------------------------------ rows and blocks

def size_classes(similar: int, most: int) -> np.ndarray:
    """Least sizes of the classes up to size `most`. Linked sets are in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(100 * starts[-1] // similar + 1)
    return np.array(starts)


def agreement_keys(grams: np.ndarray, similar: int, classes: np.ndarray) -> np.ndarray:
    """Keys of which any two linked, unequal sets share at least one. grams: sorted hashes of a set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(grams)))
    own = int(np.searchsorted(classes, len(grams), "right")) - 1
    keys = []
    # A partner is in the own class or the next one, or sees this set in the class below its own.
    for c in (own, own + 1):
        pieces = 2 * (int(classes[c + 1]) - 1) * (100 - similar) // (100 + similar) + 1
        if pieces > 1:
            cuts = np.arange(1, pieces, dtype=np.uint64) * np.uint64((1 << 64) // pieces)
            ends = np.concatenate([[0], np.searchsorted(grams, cuts), [len(grams)]])
            name = mix(np.arange(pieces, dtype=np.uint64) + np.uint64(c << 32))
            keys.append(mix((sums[ends[1:]] - sums[ends[:-1]]) ^ name))
    return np.concatenate([*keys, np.zeros(0, np.uint64)]).view(np.int64)


def range_counts(grams: np.ndarray) -> np.ndarray:
    """How many hashes fall into each of RANGES equal ranges, or of twice as many, and so on, for large sets."""
    ranges = RANGES
    while len(grams) * RANGES > RANGES_TO * ranges:
        ranges *= 2
    cuts = np.arange(1, ranges, dtype=np.uint64) * np.uint64((1 << 64) // ranges)
    return np.diff(np.searchsorted(grams, cuts), prepend=0, append=len(grams)).astype(np.uint32)


ROWS = "doc_id long, text_hash long, n_shingles long, node long, keys array<long>, counts binary"


def incidence_rows(docs: DataFrame, shingle_words: int, similar: int) -> DataFrame:
    """Size, node (a hash of the whole set), agreement keys and range counts for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = size_classes(similar, 1 << 40)
        for batch in batches:
            sizes, nodes, keys, counts = [], [], [], []
            for s in shingle_sets(batch.column("text"), shingle_words):
                sizes.append(len(s))
                nodes.append(int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None)
                keys.append(agreement_keys(s, similar, classes) if len(s) else np.zeros(0, np.int64))
                counts.append(range_counts(s).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64())), pa.array(counts, pa.binary())],
                names=[c.split()[0] for c in ROWS.split(", ")])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, ROWS)


# ------------------------------------------------------------ comparing members of a team

def tied(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The least place that each of n places is tied to by the pairs (a, b) and by `root` before."""
    root = np.arange(n) if root is None else root.copy()
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _first_of(values: np.ndarray) -> np.ndarray:
    """For each value, the first place where it occurs."""
    _, first, which = np.unique(values, return_index=True, return_inverse=True)
    return first[which]


def close_counts(team: np.ndarray, label: np.ndarray, counts: pa.Array, similar: int) -> np.ndarray:
    """Ties between members of each team (in order) whose range counts allow a link."""
    n = len(team)
    raw = [np.frombuffer(c, np.uint32) for c in counts.to_pylist()]
    narrow = min(map(len, raw))
    # Counts of halved ranges add up to those of whole ones.
    profile = np.array([c.reshape(narrow, -1).sum(axis=1) for c in raw], np.int32)
    size = profile.sum(axis=1)
    root = tied(n, np.arange(n), _first_of(label))

    def tie(i: np.ndarray, j: np.ndarray) -> None:
        nonlocal root
        apart = root[i] != root[j]
        i, j = i[apart], j[apart]
        for at in range(0, len(i), 50_000):
            a, b = i[at: at + 50_000], j[at: at + 50_000]
            near = (100 + similar) * np.abs(profile[a] - profile[b]).sum(axis=1) <= (100 - similar) * (size[a] + size[b])
            if near.any():
                root = tied(n, a[near], b[near], root)

    at = np.arange(n)
    tie(at, np.searchsorted(team, team))
    gap = 1
    while len(at := at[at + gap < n]) and len(at := at[team[at] == team[at + gap]]):
        tie(at, at + gap)
        gap += 1
    return root


def linked_sets(sets: list[np.ndarray], label: np.ndarray, similar: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of similar sets with different labels, by a product over blocks of columns."""
    rows = np.arange(len(sets))
    size = np.array([len(s) for s in sets])
    need = -(-similar * (size[:, None] + size) // (100 + similar))
    alive = (label[:, None] != label) & (np.minimum(size[:, None], size) >= need)
    grams, row = np.concatenate(sets), np.repeat(rows, size)
    order = np.argsort(grams, kind="stable")
    grams, row = grams[order], row[order]
    # Only columns with at least two entries count.
    again = grams[1:] == grams[:-1]
    row = row[(shared := np.append(again, False) | np.append(False, again))]
    column = np.cumsum(np.append(True, grams[shared][1:] != grams[shared][:-1]))[:len(row)] - 1
    overlap = np.zeros(need.shape, np.int64)
    left = np.bincount(row, minlength=len(sets))
    width = max(1, CELLS // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        if not (alive := alive & (overlap + np.minimum(left[:, None], left) >= need)).any():
            break
        low, high = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), min(width, int(column[high - 1]) - start + 1)), np.float32)
        block[row[low:high], column[low:high] - start] = 1
        # Only rows that still have a possible partner are multiplied.
        open_rows = np.flatnonzero(alive.any(axis=1))
        part = block[open_rows]
        overlap[np.ix_(open_rows, open_rows)] += (part @ part.T).astype(np.int64)
        left -= np.bincount(row[low:high], minlength=len(sets))
    return np.nonzero(np.triu(alive & (overlap >= need), 1))


def close_texts(team: np.ndarray, label: np.ndarray, texts: pa.Array, shingle_words: int, similar: int) -> np.ndarray:
    """Ties between members of each team (in order) whose texts link."""
    sets = list(shingle_sets(texts, shingle_words))
    cuts = np.flatnonzero(np.append(True, team[1:] != team[:-1]))
    a, b = [_first_of(label)], [np.arange(len(team))]
    for low, high in zip(cuts, [*cuts[1:], len(team)]):
        i, j = linked_sets(sets[low:high], label[low:high], similar)
        a.append(i + low)
        b.append(j + low)
    return tied(len(team), np.concatenate(a), np.concatenate(b))


def _ties(placed: DataFrame, compare: Callable) -> DataFrame:
    """Links (a, b) that tie together what `compare` ties. placed: bin, piece, node, label, load."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("piece")
        node, label = table.column("node").to_numpy(), table.column("label").to_numpy()
        root = compare(table.column("piece").to_numpy(), label, table.column("load").combine_chunks())
        moved = np.flatnonzero(node[root] != node)
        return pa.table({"a": node[moved], "b": node[root[moved]]})

    return placed.select("bin", "piece", "node", "label", "load").groupBy("bin").applyInArrow(run, "a long, b long").distinct()


def _parts(rows: Column, size: Column) -> Column:
    return F.greatest(F.ceil(rows / PART_ROWS), F.ceil(size / PART_BYTES), F.lit(1)).cast("int")


def linked(members: DataFrame, compare: Callable) -> DataFrame:
    """Links (a, b) that connect all members of a team that chains of links connect.

    members: team, node, load (what is compared: text or binary). A small team is compared
    in one task. A large one is dealt into parts, with a few guides in each that connect them.
    Members outside its largest connected group after that meet all the others. So nothing
    is missed. The work grows with the members of a team times those outside its largest group.
    """
    members = staged(members.withColumn("size", F.octet_length("load") + 16), "team-members")
    sizes = members.groupBy("team").agg(_parts(F.count("*"), F.sum("size")).alias("parts"),
                                        F.count("*").alias("rows"), F.sum("size").alias("total"))
    sizes = staged(sizes, "team-sizes")
    all_small = sizes.where("parts = 1").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).first()
    bins = max(1, (all_small.rows or 0) // TASK_ROWS, (all_small.total or 0) // PART_BYTES)
    large_teams = sizes.where("parts > 1").select("team", "parts")
    small = members.join(large_teams, "team", "left_anti").select(
        F.pmod(F.xxhash64("team"), F.lit(bins)).alias("bin"), F.col("team").alias("piece"), "node", F.col("node").alias("label"), "load")
    if not large_teams.limit(1).count():
        return _ties(small, compare)
    large = members.join(large_teams, "team").withColumn("part", F.pmod(F.xxhash64(F.lit(3), "node"), "parts"))

    def pieces(df: DataFrame, *key: str) -> DataFrame:
        piece = F.xxhash64(F.lit(5), *key)
        return df.select(piece.alias("bin"), piece.alias("piece"), "node", "label", "load")

    guides = large.groupBy("team").agg(F.array_distinct(F.array(
        *[F.min_by("node", F.xxhash64(F.lit(seed), "node")) for seed in range(GUIDES)])).alias("nodes")).select(
        "team", F.explode("nodes").alias("node"))
    every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    guests = (large.join(guides, ["team", "node"], "left_semi").withColumn("own", F.col("part"))
              .withColumn("part", every_part).where("part <> own").drop("own"))
    first = staged(_ties(small.union(pieces(large.union(guests).withColumn("label", F.col("node")), "team", "part")), compare), "ties")

    label = components(first).withColumnRenamed("root", "label")
    named = staged(large.select("team", "node", "size", "part").join(label, "node", "left")
                   .withColumn("label", F.coalesce("label", "node")), "team-labels")
    main = named.groupBy("team", "label").count().groupBy("team").agg(F.max_by("label", "count").alias("main"))
    rest = named.join(main, "team").where("label <> main")
    turns = rest.groupBy("team").agg(_parts(F.count("*"), F.sum("size")).alias("turns"))
    again = large.join(named.select("team", "node", "label"), ["team", "node"]).join(turns, "team")
    columns = ["team", "node", "label", "load", "part", "turn"]
    meets = again.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).select(columns)
    comes = (again.join(rest.select("team", "node"), ["team", "node"], "left_semi").withColumn("own", F.col("part"))
             .withColumn("turn", F.pmod(F.xxhash64(F.lit(7), "node"), "turns")).withColumn("part", every_part)
             .where("part <> own").select(columns))
    return first.union(_ties(pieces(meets.union(comes), "team", "part", "turn"), compare))


# ------------------------------------------------------------ the join

def overlap_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similar: int = SIMILAR) -> DataFrame:
    """doc_id, n_shingles and component_id for each row.

    A text's set holds its distinct runs of `shingle_words` words; a shorter text is one
    sequence. Sets link if 100 * common >= similar * all. component_id is the least doc_id
    that links lead to. Null texts and texts without words have no sequences and no links.
    Repeated rows are alike. A null doc_id takes part, but names a component only
    if all its ids are null.
    """
    rows = staged(incidence_rows(docs, shingle_words, similar), "incidence-rows")
    nodes = staged(rows.where("node is not null").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.min("doc_id").alias("least"),
        F.any_value("keys").alias("keys"), F.any_value("counts").alias("counts")), "incidence-nodes")
    keyed = nodes.select("node", F.explode("keys").alias("team"))
    agreed = keyed.groupBy("team").agg(F.count("*").alias("n")).where("n > 1").select("team")
    members = keyed.join(agreed, "team").join(nodes.select("node", F.col("counts").alias("load")), "node")
    blocks = staged(components(linked(members, partial(close_counts, similar=similar))), "blocks")
    # One document's text stands for each row of the matrix.
    chosen = nodes.join(blocks, "node").select("node", F.col("root").alias("team"), F.col("first.doc_id").alias("first_id"),
                                               F.col("first.text_hash").alias("first_hash"))
    match = (F.xxhash64("text") == F.col("first_hash")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    texts = (docs.select("doc_id", "text").join(chosen.hint("shuffle_hash"), match)
             .select("team", "node", F.col("text").alias("load")).dropDuplicates(["node"]))
    links = components(linked(texts, partial(close_texts, shingle_words=shingle_words, similar=similar)))
    # Name the components among the few linked nodes; all rows then need one join only.
    named = links.join(nodes.select("node", "least"), "node")
    named = named.join(named.groupBy("root").agg(F.min("least").alias("component")), "root").select("node", "component")
    names = nodes.select("node", "least").join(named, "node", "left").select("node", F.coalesce("component", "least").alias("component"))
    return rows.select("doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    return overlap_groups(read_table(spark, folder, "documents"))
