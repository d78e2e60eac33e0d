"""Corpus operators on inputs of extreme shape: very long runs, thousands of findings, tiny sources. All made up for the tests."""

import os
import random
import string
import sys
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from corpus_tables import documents  # noqa: E402

from bazaar.llm import licenses, mixing, secrets, tokens

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def seconds(work):
    start = time.time()
    result = work()
    return time.time() - start, result


def test_one_long_run_is_one_finding(spark):
    rng = random.Random(1)
    runs = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in (20_000, 200_000)]
    times = []
    for run in runs:
        took, rows = seconds(secrets.secret_report(documents(spark, [run])).collect)
        times.append(took)
        assert rows[0].spans.split(",")[-1].startswith("entropy:")
    assert times[1] < 20 * times[0] + 5


def test_many_findings_in_one_text(spark):
    text = "token=abcdef12 \n" * 30_000
    row = secrets.secret_report(documents(spark, [text])).first()
    assert row.n_assign == 30_000 and row.spans.endswith(f"assign:{16 * 29_999}:{16 * 29_999 + 14}")


def test_two_keys_in_one_path_are_two_findings(spark):
    keys = ["k3Jx9QpZ7vLw2Rt8YbNc5Mf1", "Zt5Rw8Kq2Xn7Vb4Hj9Lm3Pc6"]
    text = keys[0] + "/" + "docs/" * 12 + keys[1]
    found = secrets.find_secrets(documents(spark, [text])).first().secrets
    assert len(found) == 2 and all(key in s.value for key, s in zip(keys, found))


def test_thousands_of_notices_in_one_text(spark):
    sentence = "é Released under the MIT License. Then other words follow here, and more of them.\n"
    rows = licenses.license_notices(documents(spark, [sentence * 4_000])).collect()
    assert len(rows) == 4_000 and {r.notice for r in rows} == {"Released under the MIT License"}
    assert [r.start for r in rows] == [2 + len(sentence) * i for i in range(4_000)]


def test_tiny_source_can_fill_a_large_share(spark):
    one = documents(spark, ["x"])
    mixed = mixing.mix_sources(one, total_bytes=400_000.0)
    counted = mixed.agg(F.count("*").alias("rows"), F.countDistinct("copy").alias("copies")).first()
    assert abs(counted.rows - 400_000) < 4_000 and counted.copies == counted.rows
    # The draws for 100 GB fit their type and are dealt out in ranges without a gap.
    draws = mixing.source_rates(one, total_bytes=1e11).first().draws
    assert draws == -(-10 ** 11 // mixing.LARGEST_RATE)
    rows = spark.createDataFrame([(7, 0, 5_000_000)], "row_hash long, first long, last long")
    parts = sorted((r["first"], r["last"]) for r in mixing.split_draws(rows).collect())
    assert parts[0][0] == 0 and parts[-1][1] == 5_000_000 and all(a[1] + 1 == b[0] for a, b in zip(parts, parts[1:]))
    assert max(last - first for first, last in parts) < mixing.DRAW_STEPS[-1]


def test_mixing_keeps_columns_of_any_name(spark):
    names = ["times", "draws", "cumulative", "row_hash", "order", "row", "first", "last", "mix_source"]
    docs = documents(spark, ["a text", "another"] * 20).select("*", *[F.lit(n).alias(n) for n in names])
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert all(r[n] == n for r in mixed.collect() for n in names)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary in TOKENIZER_DIR")
def test_long_runs_are_not_remembered():
    codec = tokens.Tokenizer(Path(VOCABULARY).read_text(encoding="utf-8"))
    codec.encode("日本語の長い段落" * 50 + " short")
    assert set(codec.words) == {"short"} and max(map(len, codec.pieces)) <= tokens.REMEMBERED_LENGTH
