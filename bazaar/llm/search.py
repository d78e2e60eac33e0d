"""Ranked lexical search turned round: documents stream through an index of the queries.

A few queries against very many documents need no index of the documents. The queries'
terms become a small inverted index that every task holds. Each task reads its documents
once, adds up their scores for all queries and keeps the best few of each query; the
tasks' lists are then merged. Queries too many for one index take turns, in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from bazaar.llm.common import read_table, staged
from bazaar.llm.words import Words, blocks

MOST = 10
#: What one index holds at most, about: terms of all its queries together, and queries.
BLOCK_TERMS, BLOCK_ITEMS = 200_000, 2_000
#: Scores and matches that a task handles at once.
CELLS, MATCHES = 1 << 20, 1 << 21

#: Terms are runs of digits, ASCII letters and all characters beyond ASCII.
GAPS = np.ones(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    GAPS[_first: _last + 1] = False


@dataclass(frozen=True)
class Index:
    """Which items hold each term: items[starts[t]: starts[t + 1]] for the t-th of the sorted `terms`."""

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray

    @classmethod
    def build(cls, item_ids: np.ndarray, terms: np.ndarray) -> Index:
        """From distinct pairs of an item's id and a term's hash."""
        ids, item = np.unique(item_ids, return_inverse=True)
        order = np.lexsort((item, terms))
        known, starts = np.unique(terms[order], return_index=True)
        return cls(ids, known, np.append(starts, len(terms)), item[order])

    def counts(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, term, occurrences) for the known terms of a block of documents, by document."""
        at = np.minimum(np.searchsorted(self.terms, words.hash), len(self.terms) - 1)
        known = self.terms[at] == words.hash
        pairs, times = np.unique(words.unit[known] * len(self.terms) + at[known], return_counts=True)
        return pairs // len(self.terms), pairs % len(self.terms), times


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct (item_id, term) of the queries; a term is the hash of its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id")
            for first, _, data, offsets in blocks(batch.column("text")):
                words = Words(data, offsets, GAPS)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(words.unit + first)), pa.array(words.hash.view(np.int64))], names=["item_id", "term"])

    rows = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    return rows.mapInArrow(run, "item_id long, term long").distinct()


def corpus_counts(docs: DataFrame, index: Index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and documents that hold each term of the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = length = 0
        holders = np.zeros(len(index.terms), np.int64)
        for batch in batches:
            for *_, data, offsets in blocks(batch.column("text")):
                words = Words(data, offsets, GAPS)
                holders += np.bincount(index.counts(words)[1], minlength=len(holders))
                filled += int((words.counts > 0).sum())
                length += len(words.hash)
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[-2, -1], held])),
                                          pa.array(np.concatenate([[filled, length], holders[held]]))], names=["term", "n"])

    # One row for each term of the index, which is bounded.
    sums = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {row.term: row.n for row in sums}
    return found.get(-2, 0), found.get(-1, 0), np.array([found.get(t, 0) for t in range(len(index.terms))], np.int64)


def best_of_each(item: np.ndarray, score: np.ndarray, doc: np.ndarray, most: int) -> np.ndarray:
    """Places of each item's `most` highest scores, equal ones by smaller document."""
    order = np.lexsort((doc, -score, item))
    first = np.searchsorted(item[order], item[order])
    return order[np.arange(len(order)) - first < most]


def scored_documents(docs: DataFrame, index: Index, most: int) -> DataFrame:
    """item_id, doc_id and score: the best documents of each task's share for each item."""
    filled, length, holders = corpus_counts(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    sizes = np.diff(index.starts)
    n_items = len(index.ids)

    def scores(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(document, item, score) above 0, for a few documents at a time."""
        doc, term, times = index.counts(words)
        norm = 10 + 90 * words.counts * filled // max(length, 1)
        gains = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * norm[doc]))
        step = max(1, CELLS // n_items)
        for at in range(0, len(words.counts), step):
            low, high = np.searchsorted(doc, [at, at + step])
            total = np.zeros(step * n_items)
            reach = np.cumsum(sizes[term[low:high]])
            # Whole numbers below 2^53 add up exactly as doubles.
            for a, b in _runs(reach, MATCHES):
                many = sizes[term[low + a: low + b]]
                start = np.repeat(index.starts[term[low + a: low + b]] - (np.cumsum(many) - many), many)
                cell = np.repeat((doc[low + a: low + b] - at) * n_items, many) + index.items[start + np.arange(len(start))]
                total += np.bincount(cell, np.repeat(gains[low + a: low + b], many), len(total))
            cell = np.flatnonzero(total)
            yield at + cell // n_items, cell % n_items, total[cell].astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        floor = np.ones(n_items, np.int64)
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            for first, _, data, offsets in blocks(batch.column("text")):
                for doc, item, score in scores(Words(data, offsets, GAPS)):
                    near = score >= floor[item]
                    best = [np.concatenate(x) for x in zip(best, (item[near], score[near], ids[first + doc[near]]))]
                    keep = best_of_each(*best, most)
                    best = [x[keep] for x in best]
                    full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == most)
                    # Sorted by item and falling score: the last of a full list is its lowest.
                    floor[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(index.ids[best[0]]), pa.array(best[2]), pa.array(best[1])],
                                         names=["item_id", "doc_id", "score"])

    named = docs.where("doc_id is not null").select("doc_id", "text")
    return named.mapInArrow(run, "item_id long, doc_id long, score long")


def _runs(reach: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut positions into runs whose growth of the running total `reach` is about `size` at most."""
    at = 0
    while at < len(reach):
        before = reach[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(reach, before + size, "right")))
        yield at, end
        at = end


def rank_documents(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the `most` best documents for each item.

    items: item_id, text. docs: doc_id, text. Rows of one item id are one item with all
    their terms. Null and empty texts have no terms: such items have no rows in the result,
    such documents don't count. Repeated documents are ranked one by one. Rows with a null
    doc_id count in the statistics but are never returned; items with a null id are left out.
    """
    pairs = staged(item_terms(items), "item-terms")
    size = pairs.agg(F.count("*").alias("terms"), F.count_distinct("item_id").alias("items")).first()
    turns = max(1, -(-size.terms // BLOCK_TERMS), -(-size.items // BLOCK_ITEMS))
    found = []
    for turn in range(turns):
        block = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).toArrow()
        if len(block):
            index = Index.build(block.column("item_id").to_numpy(), block.column("term").to_numpy().view(np.uint64))
            found.append(scored_documents(docs, index, most))
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(W.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= most)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
