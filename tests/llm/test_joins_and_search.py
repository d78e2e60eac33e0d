"""Similarity join, clustering and reversed search against plain versions, on made-up rows."""

import hashlib
import math
import random
import re
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus_tables import DOCUMENTS, documents, odd_documents  # noqa: E402

from bazaar.llm import clusters, overlaps, search


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_groups(rows, size=3, similar=90):
    """(set size, least linked id) by doc_id, from all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] & sets[j] and 100 * len(sets[i] & sets[j]) >= similar * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("part_rows", [1000, 25])
def test_join_matches_all_pairs(spark, monkeypatch, part_rows):
    monkeypatch.setattr(overlaps, "PART_ROWS", part_rows)  # the smaller one compares the large groups in parts
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choice(words) for _ in range(60))
    rows = [(n, passage + " " + " ".join(rng.choice(words) for _ in range(rng.randint(1, 40)))) for n in range(60)]
    for copies in [1] * 10 + [2, 3, 9, 90]:
        base = [rng.choice(words) for _ in range(rng.randint(8, 150))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((len(rows), " ".join(text)))
    rows += [(900, None), (901, " \n"), (902, "two words"), (903, "Two\tWORDS"), (904, "two")]
    got = overlaps.overlap_groups(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows)


def test_linked_sets_always_share_a_key():
    rng = np.random.default_rng(2)
    classes = overlaps.size_classes(90, 1 << 20)
    for size in [*range(10, 60), 333, 4000]:
        large = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        for drop in {1, size // 20, size // 10}:
            small = np.delete(large, rng.choice(len(large), drop, replace=False))
            if 100 * len(small) >= 90 * len(large):
                keys = [set(overlaps.agreement_keys(s, 90, classes).tolist()) for s in (large, small)]
                assert keys[0] & keys[1], (size, drop)


def test_clusters_match_plain_rounds(spark):
    rng = np.random.default_rng(5)
    v = np.round(rng.normal(size=(300, 20)), 3)
    v[50:60] = v[3]
    odd = [(900, None), (901, [0.5] * 19), (902, [float("nan")] * 20), (903, [None] + [0.1] * 19), (904, [float("inf")] * 20)]
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)] + odd, "vec_id long, embedding array<double>")
    got = clusters.cluster_vectors(table.withColumn("row", F.lit("x")), clusters=7, rounds=3, dimensions=20).toPandas().sort_values("vec_id")
    whole = np.floor(256 * v).astype(int)
    centre = whole[sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:7]]
    for moves in range(4):
        distance = ((whole[:, None] - centre) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if moves < 3:
            centre = np.array([whole[nearest == i].sum(axis=0) // max(1, (nearest == i).sum()) if (nearest == i).any() else c
                               for i, c in enumerate(centre)])
    assert got.vec_id.tolist() == list(range(300)) and got.cluster.tolist() == nearest.tolist()
    assert got.distance.tolist() == distance.min(axis=1).tolist() and set(got.inertia) == {distance.min(axis=1).sum()}
    assert set(got.centroid_sha256) == {hashlib.sha256(",".join(map(str, centre[i])).encode()).hexdigest() for i in set(nearest)}
    assert clusters.cluster_vectors(table.limit(0)).count() == 0
    few = clusters.cluster_vectors(table.where("vec_id < 3").union(table.where("vec_id = 2")), dimensions=20)
    assert few.select(F.sum("distance"), F.count("*")).first()[:] == (0, 4)


def plain_ranking(docs, items, most):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    held = [(i, Counter(term.findall(lowered(text)))) for i, text in docs]
    n_docs, length = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    out = []
    for item in {i for i, _ in items if i is not None}:
        terms = {t for i, text in items if i == item for t in term.findall(lowered(text))}
        scores = []
        for i, c in held:
            norm = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t in terms if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("block_items", [2000, 7])
def test_ranking_matches_plain_scores(spark, monkeypatch, block_items):
    monkeypatch.setattr(search, "BLOCK_ITEMS", block_items)
    monkeypatch.setattr(search, "MATCHES", 50)
    rng = random.Random(6)
    words = ["River", "ÉTÉ", "été", "x1", "the", "the", "日本", "hill's", "a_b", "42"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(120)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (202, None), (None, "river x1 the")]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 5)))) for i in range(20)] + [(3, "river"), (3, "river"), (30, None), (31, "-"), (None, "the")]
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("rank", F.lit("x"))
    got = search.rank_documents(documents(spark, docs), queries, 5).select("item_id", "rank", "doc_id", "score").collect()
    assert sorted(map(tuple, got)) == plain_ranking(docs, items, 5)


def test_odd_and_empty_documents(spark):
    odd = odd_documents(spark).withColumn("node", F.lit(1)).withColumn("team", F.lit("x"))
    none, items = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([(1, "one word")], "item_id long, text string")
    assert overlaps.overlap_groups(odd).count() == 9 and overlaps.overlap_groups(none).count() == 0
    assert {r.doc_id for r in search.rank_documents(odd, items).collect()} == {1, 5}
    assert search.rank_documents(none, items).count() == 0 == search.rank_documents(odd, items.limit(0)).count()
