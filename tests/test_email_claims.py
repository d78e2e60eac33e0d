"""Email changes decided all at once against a loop over them. Users and addresses are made up."""

import random

import pytest

from bazaar.plans.accounts import sequential_email_claims


def one_by_one(holders, claims):
    held, taken = dict(holders), {}
    for seq, who, key in sorted(claims):
        taken[seq] = any(k == key for u, k in held.items() if u != who)
        if not taken[seq]:
            held[who] = key
    return taken


@pytest.mark.parametrize("users, keys", [(11, 12), (60, 60)])
def test_claims_match_a_loop(spark, users, keys):
    rng = random.Random(users)
    holders = [(f"u{i}", f"k{i}") for i in range(8 * users // 11)]
    claims = [(seq, f"u{rng.randrange(users)}", f"k{rng.randrange(keys)}") for seq in range(1, 40)]
    got = sequential_email_claims(spark.createDataFrame(claims, "seq long, user_id string, key string"),
                                  spark.createDataFrame(holders, "user_id string, key string"))
    want = one_by_one(holders, claims)
    refused = {r.seq for r in got.collect() if r.taken}
    assert refused == {seq for seq, taken in want.items() if taken}


def test_address_left_for_one_that_nobody_wants(spark):
    claims = [(1, "a", "new"), (2, "b", "old"), (3, "c", "old"), (4, "c", "kept")]
    got = sequential_email_claims(spark.createDataFrame(claims, "seq long, user_id string, key string"),
                                  spark.createDataFrame([("a", "old"), ("z", "kept")], "user_id string, key string"))
    assert {r.seq for r in got.collect() if r.taken} == {3, 4}
