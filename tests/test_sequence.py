"""The two-level running scan equals a plain per-key running value."""

import random

import pandas as pd
import pytest

from bazaar.functions.sequence import running


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_running_matches_plain_scan(spark, buckets):
    rng = random.Random(7)
    rows = []
    for seq in range(400):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        value = rng.choice([None, None, "x", "y", "z"])
        flag = rng.random() < 0.2
        rows.append((key, seq * 3 + 1, value, flag, rng.randint(-2, 2)))
    df = spark.createDataFrame(rows, "k string, seq long, v string, f boolean, n int")
    opts = {"buckets": buckets}
    got = running(df, "k", "seq", {"last_v": "v"}, **opts)
    got = running(got, "k", "seq", {"prev_v": "v"}, include_current=False, **opts)
    got = running(got, "k", "seq", {"any_f": "f"}, how="max", **opts)
    got = running(got, "k", "seq", {"sum_n": "n"}, how="sum", **opts)
    got = {r.seq: (r.last_v, r.prev_v, r.any_f, r.sum_n) for r in got.collect()}

    pdf = pd.DataFrame(rows, columns=["k", "seq", "v", "f", "n"]).sort_values("seq")
    want = {}
    state = {}
    for r in pdf.itertuples():
        last, anyf, total = state.get(r.k, (None, False, 0))
        prev = last
        last = r.v if r.v is not None else last
        anyf = anyf or r.f
        total += r.n
        state[r.k] = (last, anyf, total)
        want[r.seq] = (last, prev, anyf, total)
    assert got == want
