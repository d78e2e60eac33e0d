"""Stored payment totals against totals of all payments. Payments and changes are made up from a seeded generator."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from bazaar import catalog
from bazaar.operators import payment_totals as totals
from bazaar.plans import payments
from bazaar.plans.common import write_result
from bazaar.sources.tables import load_tables
from tables_kit import make_tables


def payment(rng, i):
    at = dt.datetime(2026, rng.randint(1, 3), 5)
    return {"id": f"p{i}", "amount": rng.choice([0.1, 0.2, 1e9 + 0.01, -3.3]), "status": rng.choice(["COMPLETED", "PENDING"]),
            "method": rng.choice(["CHAPA", "cash"]), "user_id": "u", "recipient_id": "v", "created_at": at, "updated_at": at,
            "admin_split": rng.choice([None, 0.01])}


def plain_totals(rows):
    found = defaultdict(lambda: [0, Decimal(0), Decimal(0)])
    for p in rows:
        entry = found[p["created_at"].strftime("%Y-%m"), p["status"], p["method"]]
        entry[0] += 1
        entry[1] += Decimal(str(p["amount"]))
        entry[2] += Decimal(str(p["admin_split"] or 0))
    return {k: tuple(v) for k, v in found.items()}


def as_dict(df):
    return {(r.month, r.status, r.method): (r.payments, r.amount, r.admin_split) for r in df.collect()}


def test_changes_alone_keep_totals_exact(spark):
    rng = random.Random(3)
    first, new = [payment(rng, i) for i in range(60)], [payment(rng, i) for i in range(60, 90)]
    gone = [p for p in first if p["method"] == "cash" or rng.random() < 0.3]
    table = [make_tables(spark, payments=rows).payments for rows in (first, gone, new)]
    stored = totals.payment_totals(table[0])
    assert as_dict(stored) == plain_totals(first)
    left = [p for p in first if p not in gone]
    assert as_dict(totals.updated_totals(stored, table[1], table[2])) == plain_totals(left + new)
    assert as_dict(totals.updated_totals(stored, table[0], table[2].limit(0))) == {}


def test_totals_after_answers_equal_those_of_the_next_version(spark, sf0001, tmp_path):
    folder = write_result(payments.apply_gateway_answers(load_tables(spark, sf0001), catalog.WEBHOOK_SECRET), str(tmp_path / "job"))
    after = load_tables(spark, f"{folder}/snapshot").payments
    want = totals.totals_report(totals.payment_totals(after), "month", "status").collect()
    before = totals.totals_report(totals.payment_totals(load_tables(spark, sf0001).payments), "month", "status").collect()
    got = catalog.payment_totals_after_answers(spark, sf0001).collect()
    assert sorted(got) == sorted(want) != sorted(before)
