"""Corpus operators against plain versions of the same rules, on small made-up rows."""

import hashlib
import os
import random
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus_tables import DOCUMENTS, documents, odd_documents  # noqa: E402

import corpus_pipeline
from bazaar.llm import (fingerprints, licenses, lines, mixing, near_duplicates, neighbours, quality, secrets,
                        shards, tokens)

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_lines(rows):
    """(n_lines, n_dropped, kept text) by doc_id, for distinct ids."""
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if not (len(holders.get(key(x), ())) >= 3 and i != max(holders[key(x)]))]
        out[i] = (len(all_lines), len(all_lines) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines_stay_in_the_largest_id(spark):
    rng = random.Random(4)
    pool = [f"A shared line with number {i} in it" for i in range(12)] + ["short", "", "  A Shared LINE with number 3 in it\r", "É" * 20, "é" * 20]
    rows = [(i, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 9)))) for i in range(60)] + [(99, None)]
    got = lines.drop_repeated_lines(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got} == plain_lines(rows)


def test_secrets_match_plain_patterns(spark):
    rng = random.Random(5)
    # Made-up credentials, assembled from random parts.
    parts = ["token = ", "Secret:", "api_key=\"", "PASSWD", "= ", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef99", "'", " ",
             "é", "😀", "\n", "k3Jx9/Qp", "zz", "-", "token=a:"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(400)] + [None, ""]
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)

    def plain(t):
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(t) if len(m[1]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24]
        return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))
    rows = {r.doc_id: r for r in secrets.secret_report(documents(spark, texts)).collect()}
    for i, t in enumerate(texts):
        assert rows[i].base_sha256 == hashlib.sha256(plain(t or "").encode()).hexdigest(), t


def test_random_runs_by_window_entropy(spark):
    # Made-up keys: one random, one UUID, one plain long word.
    texts = ["x k3Jx9QpZ7vLw2Rt8YbNc5Mf1 y", "x 123e4567-e89b-12d3-a456-426614174000 y", "x internationalisationsabteilung y", "z" * 60 + "1"]
    got = [r.spans for r in secrets.secret_report(documents(spark, texts)).orderBy("doc_id").collect()]
    assert got[0].startswith("entropy:2:") and got[1:] == ["", "", ""]


def test_prefixes_do_not_hide_random_keys(spark):
    # Keys made up for the test, from a seeded generator.
    rng = random.Random(8)
    keys = ["".join(rng.choice("0123456789ABCDEF") for _ in range(40)) for _ in range(20)]
    texts = [f"x auth={key} y" for key in keys]
    found = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(any(s.kind == "entropy" and len(set(range(s.start, s.end)) & set(range(7, 47))) >= 20 for s in r.secrets) for r in found)


def test_allowed_words_explain_only_themselves(spark):
    # Keys and identifiers made up for the test.
    key, letters = "k3Jx9QpZ7vLw2Rt8YbNc5Mf1", "kGJxWQpZsvLwdRthYbNcuMfa"
    texts = [f"example_auth={key}", f"id=123e4567-e89b-12d3-a456-426614174000/{key}", letters,
             "id=123e4567-e89b-12d3-a456-426614174000", f"{key}EXAMPLE", "docs/guides/getting-started/installation"]
    found = secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    values = ["".join(s.value for s in r.secrets if s.kind == "entropy") for r in found]
    assert all(v.endswith(k) for v, k in zip(values, [key, key, letters])) and values[3:] == ["", "", ""]


def test_fingerprints_add_up(spark):
    a, b = "first paragraph here\nsecond one", "third paragraph"
    both, swapped, one, other = fingerprints.encode(*fingerprints.vectors(pa.array([a + "\n" + b, b + "\n" + a, a, b])))
    assert both == swapped == fingerprints.combine(one, other)
    assert fingerprints.combine(both, other, -1) == one != other


def test_edit_report_takes_the_next_document(spark):
    texts = {i * 3: f"text {i} " * (i % 7) + "é😀" * (i % 3) for i in range(50)}
    got = {r.doc_id: r for r in fingerprints.edit_report(documents(spark, list(texts.items()))).collect()}
    ids = sorted(texts, reverse=True)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        edited = fingerprints.edited_text(texts[i], texts[following])
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].n_chars == len(texts[i]) and 0 <= got[i].near_edited <= 1


def test_license_notices_with_spans(spark):
    # Made-up sentences around real notices.
    texts = ["é start. Released under the MIT License. end", "Licensed under the very Apache License, Version 2.0", "under the license of nothing", None]
    got = licenses.license_notices(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.license) for r in got] == [(0, "MIT"), (1, "Apache-2.0")]
    assert texts[0][got[0].start:got[0].end] == got[0].notice == "Released under the MIT License"


def found_licenses(spark, texts):
    got = {i: [] for i in range(len(texts))}
    for r in licenses.license_notices(documents(spark, texts)).orderBy("doc_id", "start").collect():
        got[r.doc_id].append(r.license)
    return list(got.values())


def test_common_licenses_are_known(spark):
    # Made-up documents around real license texts and notices.
    full = [(name, text) for name, text in licenses.common_templates() if len(text) > 500]
    assert {"MIT", "ISC", "Unlicense", "Apache-2.0", "GPL-3.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause"} <= {n for n, _ in full}
    assert found_licenses(spark, [f"Notes of a walk.\n{text}\nThe end." for _, text in full]) == [[name] for name, _ in full]
    notices = {"Some text.\nAll rights reserved.\nMore text.": "LicenseRef-All-Rights-Reserved",
               "This file is proprietary and confidential.": "LicenseRef-Proprietary",
               "// SPDX-License-Identifier: ISC": "ISC",
               "Licensed under the Mozilla Public License, version 2.0.": "MPL-2.0"}
    assert found_licenses(spark, list(notices)) == [[name] for name in notices.values()]


def test_sibling_licenses_are_told_apart(spark):
    work = "This work is licensed under the GNU %s, version %s."
    notices = {work % ("General Public License", "3"): ["GPL-3.0"], work % ("General Public License", "2"): ["GPL-2.0"],
               work % ("Lesser General Public License", "3"): ["LGPL-3.0"], work % ("Affero General Public License", "3"): ["AGPL-3.0"],
               "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"], "Released under the Sample License.": []}
    assert found_licenses(spark, list(notices)) == list(notices.values())


def test_quality_learns_and_survives_odd_rows(spark):
    rng = random.Random(6)
    words = ["the", "river", "runs", "through", "green", "hills", "and", "old", "towns"]
    good = [" ".join(rng.choice(words) for _ in range(30)) + ".\nThe end of it." for _ in range(80)]
    bad = [" ".join(rng.choice(words) + rng.choice(["$$$", "%%%"]) for _ in range(30)) for _ in range(80)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 80), 0) for i in range(160)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = quality.train(docs, labels)
    held = quality.score_quality(docs, model).where(quality.crc_remainder() == 2).collect()
    assert held and all((r.score >= quality.THRESHOLD) == (r.doc_id < 80) for r in held)
    scores = [r.score for r in quality.score_quality(odd_documents(spark), model).collect()]
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
    empty = quality.train(docs.limit(0), labels.limit(0))
    assert quality.score_quality(docs, empty).count() == 160


def test_long_labelled_documents_take_part(spark):
    docs = documents(spark, ["A good line of plain words.\n" * 150, "$$$ %%% ###\n" * 150] * 10 + ["short"])
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(21)], "doc_id long, quality int, toxic int")
    sample, marks = quality.training_documents(docs, labels)
    assert sorted({len(rows) for rows in sample} | {1}) == [1, quality.TRAIN_LINES] and set(marks) == {0, 1}


def test_corpus_stays_whole_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents(spark, ["one text", "another text", None])
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 3


def test_messages_match_enumeration():
    evidence, tie = np.array([0.5, -1.0, 2.0, 0.3]), 0.7
    text = np.array([0, 0, 0, 1])
    odds = evidence + quality.messages(evidence, text, tie, 1) + quality.messages(evidence, text, tie, -1)
    weight = {}
    for n in range(8):
        y = [(n >> i) & 1 for i in range(3)]
        weight[tuple(y)] = np.exp(sum(e for e, on in zip(evidence, y) if on) + tie * sum(a == b for a, b in zip(y, y[1:])))
    for i in range(3):
        on = sum(w for y, w in weight.items() if y[i])
        assert np.isclose(odds[i], np.log(on / (sum(weight.values()) - on)))
    assert odds[3] == evidence[3]


def test_mixing_meets_weights(spark):
    a, b = documents(spark, ["x" * 100] * 3000, source="a"), documents(spark, ["y" * 100] * 300, 5000, source="b")
    mixed = mixing.mix_sources(a.union(b), {"a": 1, "b": 3}, total_bytes=400_000).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in mixed}
    assert abs(counts["a"] - 1000) < 150 and abs(counts["b"] - 3000) < 300
    many = mixing.mix_sources(documents(spark, ["z" * 10]), total_bytes=20_000.0)
    assert 1700 < many.count() < 2300 and many.select("copy").distinct().count() == many.count()


def test_shards_are_even_and_gapless(spark):
    texts = [f"text {i} " * (i % 40) for i in range(2000)] + ["one text with many copies"] * 1500
    rows = shards.assign_shards(documents(spark, texts), 8).toPandas()
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def plain_components(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 40)  # so that the large group is compared in parts
    rng = random.Random(8)
    words = [f"w{i}" for i in range(4000)]
    rows, n = [], 0
    for copies in [1] * 20 + [2, 3, 5, 8, 120]:
        base = [rng.choice(words) for _ in range(rng.randint(40, 90))]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((n := n + rng.randint(1, 3), " ".join(text)))
    rows += [(n + 1, None), (n + 2, ""), (n + 3, "two words"), (n + 4, "Two\tWORDS"), (n + 5, "two")]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(spark, rows)).collect()}
    assert got == plain_components(rows)


def test_corpus_keeps_texts_with_two_changed_words(spark):
    words = [f"w{i}" for i in range(90)]
    changed = ["other" if i == 30 else "another" if i == 60 else w for i, w in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(changed), " ".join(words) + " end"])
    assert near_duplicates.drop_near_duplicates(docs).count() == 1
    assert {r.doc_id for r in corpus_pipeline.drop_copies(spark, docs, "").collect()} == {0, 1}


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary in TOKENIZER_DIR")
def test_tokens_match_the_library(spark):
    import tokenizers
    library, own = tokenizers.Tokenizer.from_file(VOCABULARY), tokens.Tokenizer(Path(VOCABULARY).read_text(encoding="utf-8"))
    rng = random.Random(9)
    alphabets = ["ab", "aaaa ", "the ing", "ΣςΟδ Éİ", "\x1c\x85\xa0 'sLL", "012²Ⅷ٣a", "日本語漢", "😀🏽‍!?", "AK<|endoftext|>"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.choice([1, 5, 20, 60]))) for _ in range(2000)]
    texts += ["a" * 5000, "thinging" * 2000, "x<|endoftext|>Y <|startoftext|>", ""]
    for text in texts:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert "".join(own.decode(ids, spelled=True)) == library.decode(ids, skip_special_tokens=False)
    row = tokens.encode_documents(documents(spark, ["The river, naïve 😀"]), VOCABULARY).first()
    assert row.decoded.split() == ["the", "river", ",", "naïve", "😀"] and "text" in row


def test_neighbours_reach_the_nearest(spark):
    rng = np.random.default_rng(1)
    v = rng.normal(size=(700, 12)).astype(np.float32)
    v[100:130] = v[7]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (None, v[0].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10, shard_rows=200).toPandas()
    hits = 0
    for q in range(0, 700, 20):
        score = (v.astype(float) * v[q].astype(float)).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(700), -score))[:10]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == list(range(1, 11)) and np.allclose(mine.score, score[mine.vec_id])
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.95 * 350 and set(got.query_id) == set(range(0, 700, 20))


OPERATORS = {
    "lines": lines.drop_repeated_lines, "secrets": secrets.secret_report, "prints": fingerprints.edit_report,
    "print column": fingerprints.fingerprint_documents, "shards": shards.assign_shards, "copies": near_duplicates.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables_keep_their_rows(spark, name):
    odd = odd_documents(spark).withColumn("part", F.lit(1)).withColumn("root", F.lit("x"))
    assert OPERATORS[name](odd).count() == 9
    assert OPERATORS[name](spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_odd_tables_elsewhere(spark):
    odd, none = odd_documents(spark).withColumn("rate", F.lit(1)), spark.createDataFrame([], DOCUMENTS)
    assert licenses.license_notices(odd).count() == 0 == licenses.license_notices(none).count()
    assert mixing.mix_sources(none).count() == 0 and set(mixing.mix_sources(odd).columns) == {*odd.columns, "copy"}
    # Only one of the two equal rows goes.
    assert near_duplicates.drop_near_duplicates(odd).count() == 8
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(vectors, F.lit(True)).count() == 0
