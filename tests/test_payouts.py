"""Payout accounts, vendor onboarding and checkout answers. All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from bazaar.plans import payments, payouts
from tables_kit import T0, log, make_tables


def vendor(vid, **extra):
    return {"id": vid, "user_id": f"u-{vid}", "business_name": vid.upper(), "service_type": "x",
            "status": "PENDING_APPROVAL", "account_number": "1" * 13, **extra}


def one_by_one(answers, stored, has_admin):
    """seq -> (outcome, vendor_id, account_id), each answer applied before the next."""
    taken, out = set(stored), {}
    for seq, body in answers:
        owner, account = body.get("vendorId"), body.get("subaccountId")
        if not isinstance(account, str) or not account:
            outcome = "missing_fields"
        elif owner is not None and owner not in ("v1", "v2"):
            outcome = "vendor_not_found"
        elif owner is None and has_admin:
            outcome = "admin_exists"
        elif account in taken:
            outcome = "duplicate_account"
        else:
            outcome = "accepted"
            taken.add(account)
            has_admin = has_admin or owner is None
        out[seq] = (outcome, owner, account) if outcome == "accepted" else (outcome, None, None)
    return out


@pytest.mark.parametrize("seed, has_admin", [(1, False), (2, False), (3, False), (4, True)])
def test_subaccount_results_as_if_one_by_one(spark, seed, has_admin):
    pick = random.Random(seed)
    answers = [(seq, {"vendorId": pick.choice([None, None, "v1", "v2", "gone", ""]),
                      "subaccountId": pick.choice(["a0", "a1", "a1", "a2", "a3", "a4", "", None, 7])})
               for seq in range(1, 41)]
    stored = [{"id": "s0", "account_id": "a0", "type": "ADMIN" if has_admin else "VENDOR", "created_at": T0}]
    rows = [log(seq, "subaccount_result", body) for seq, body in answers]
    t = make_tables(spark, vendor_profiles=[vendor("v1"), vendor("v2", subaccount_id="old")],
                    payout_subaccounts=stored, request_log=[*rows, rows[0], log(99, "subaccount_result", "{} x")])
    result = payouts.subaccount_results(t)
    found = {r.seq: r for r in result.outcomes.collect()}
    want = one_by_one(answers, ["a0"], has_admin)
    assert {s: (r.outcome, r.vendor_id, r.account_id) for s, r in found.items()} == {
        **want, 99: ("malformed", None, None)}
    last = {v: (s, a) for s, (outcome, v, a) in want.items() if outcome == "accepted"}
    assert {s for s, r in found.items() if r.current} == {s for s, _ in last.values()}
    assert {r.id: r.subaccount_id for r in result.tables.vendor_profiles.collect()} == {
        "v1": last.get("v1", (0, None))[1], "v2": last.get("v2", (0, "old"))[1]}
    accounts = [r.account_id for r in result.tables.payout_subaccounts.collect()]
    assert sorted(accounts) == sorted(["a0", *(a for o, _, a in want.values() if o == "accepted")])


def test_onboarding(spark):
    t = make_tables(
        spark,
        vendor_profiles=[vendor("v1"), vendor("v2", subaccount_id="a2"), vendor("v3"), vendor("v4", account_number="1")],
        request_log=[log(1, "vendor_approve", target="v1"), log(2, "vendor_suspend", target="v1"),
                     log(3, "vendor_approve", target="v1"), log(4, "vendor_approve", target="v2"),
                     log(5, "subaccount_result", {"vendorId": "v3", "subaccountId": "a3"}),
                     log(6, "vendor_approve", target="v4")])
    result = payouts.onboard_vendors(t)
    vendors = result.tables.vendor_profiles
    assert sorted(tuple(r) for r in payouts.onboarding_report(result.outcomes, vendors).collect()) == [
        ("v1", "APPROVED", 2, None, False), ("v2", "APPROVED", 1, "a2", True),
        ("v3", "PENDING_APPROVAL", 0, "a3", False)]
    requests = payouts.subaccount_requests(result.outcomes, vendors).orderBy("seq").collect()
    assert [r.seq for r in requests] == [1, 3, 4]
    assert tuple(requests[0])[1:] == ("v1", "V1", "V1", "946", "1" * 13, "percentage", "0.9")


def test_checkout_results(spark):
    def payment(pid, status="PENDING", reference=None):
        return {"id": pid, "amount": 5.0, "status": status, "method": "CHAPA", "transaction_id": reference,
                "user_id": "u", "recipient_id": "v", "created_at": T0, "updated_at": T0}

    def answer(seq, pid, ok, url=None):
        return log(seq, "checkout_result", {"paymentId": pid, "ok": ok, "checkoutUrl": url},
                   at=T0 + dt.timedelta(hours=seq))

    t = make_tables(
        spark, payments=[payment("p1"), payment("p2", "COMPLETED", "ref"), payment("p3"), payment("p4")],
        request_log=[answer(1, "p1", False), answer(2, "p1", True, "one"), answer(3, "p2", True, "two"),
                     answer(4, "p2", True), answer(5, "p3", "true"), answer(6, "gone", True), answer(7, "p4", False),
                     log(8, "checkout_result", "{")])
    result = payments.checkout_results(t)
    assert {r.seq: r.outcome for r in result.outcomes.collect()} == {
        1: "accepted", 2: "accepted", 3: "accepted", 4: "accepted", 5: "invalid_result", 6: "not_found",
        7: "accepted", 8: "malformed"}
    report = {r.payment_id: tuple(r)[1:] for r in payments.checkout_report(
        result.outcomes, result.tables.payments).collect()}
    reference = report["p1"][1]
    assert reference.startswith("payment-p1-")
    assert report == {"p1": ("FAILED", reference, "one", 2), "p2": ("COMPLETED", "ref", None, 4),
                      "p4": ("FAILED", None, None, 7)}
    changed = {r.id: r.updated_at for r in result.tables.payments.collect()}
    assert changed == {"p1": T0 + dt.timedelta(hours=2), "p2": T0 + dt.timedelta(hours=4), "p3": T0,
                       "p4": T0 + dt.timedelta(hours=7)}
