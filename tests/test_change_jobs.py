"""Change jobs against one-command-at-a-time Python replays of the same log."""

import pytest

import bruteforce as B
from bazaar import catalog
from bazaar.plans import accounts, payments, reviews
from bazaar.sources.tables import load_tables

SECRET = catalog.WEBHOOK_SECRET


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_tables(spark, sf001)


def by_seq(df, *cols):
    return {r["seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_register_users(tables, sf001):
    got = by_seq(accounts.register_users(tables).outcomes, "outcome", "email", "role",
                 "profile_kind")
    assert got == B.register_users(sf001)


def test_patch_users_email_claims_in_order(tables, sf001):
    got = by_seq(accounts.patch_users(tables).outcomes, "outcome", "user_id")
    assert got == B.patch_users(sf001)


def test_set_vendor_status(tables, sf001):
    got = by_seq(accounts.set_vendor_status(tables).outcomes, "outcome", "status_after")
    assert got == B.set_vendor_status(sf001)


def test_moderate_users(tables, sf001):
    got = by_seq(accounts.moderate_users(tables).outcomes, "outcome", "user_id", "is_blocked",
                 "is_reported")
    assert got == B.moderate_users(sf001)


def test_delete_accounts(tables, sf001):
    got = by_seq(accounts.delete_accounts(tables).outcomes, "outcome", "user_id")
    assert got == B.delete_accounts(sf001)


def test_admit_feedback(tables, sf001):
    got = by_seq(reviews.admit_feedback(tables).outcomes, *reviews.FEEDBACK_COLUMNS[1:])
    assert got == B.admit_feedback(sf001)


def test_settle_payments(tables, sf001):
    rows = payments.settle_payments(tables, SECRET).outcomes.collect()
    got = {r["payment_id"]: (r["status"], r["ever_completed"], r["booking_id"],
                             r["booking_status"]) for r in rows}
    assert got == B.settle_payments(sf001, SECRET)


def test_apply_presence_events(spark, sf001):
    rows = catalog.apply_presence_events(spark, sf001).collect()
    assert {r["user_id"]: (r["is_online"], r["last_seq"]) for r in rows} == B.presence(sf001)


def test_apply_read_receipts(spark, sf001):
    rows = catalog.apply_read_receipts(spark, sf001).collect()
    got = {r["message_id"]: (r["last_seen"], r["receipts"]) for r in rows}
    want = B.receipts(sf001)
    assert set(got) == set(want)
    for k, (seen, n) in want.items():
        assert got[k][1] == n
        assert got[k][0].replace(tzinfo=None) == seen.tz_convert("UTC").tz_localize(None).to_pydatetime()


def test_read_commands(spark, sf001):
    rows = catalog.read_commands(spark, sf001).collect()
    got = {r.seq: (r.status, list(r.fields) if r.fields is not None else None) for r in rows}
    assert got == B.read_commands(sf001)


def test_create_accounts(tables, sf001):
    got = by_seq(accounts.create_accounts(tables).outcomes, "outcome", "email", "first_name",
                 "last_name")
    assert got == B.create_accounts(sf001)


def test_start_conversations(tables, sf001):
    got = {s: (o, list(m) if m is not None else None) for s, (o, m) in
           by_seq(accounts.start_conversations(tables).outcomes, "outcome",
                  "member_user_ids").items()}
    assert got == B.start_conversations(sf001)


def test_patch_vendors(tables, sf001):
    got = by_seq(accounts.patch_vendors(tables).outcomes, "outcome", "business_name",
                 "service_type", "status")
    assert got == B.patch_vendors(sf001)


def test_admit_bookings(tables, sf001):
    from bazaar.plans import bookings
    got = by_seq(bookings.admit_bookings(tables).outcomes, *bookings.BOOKING_COLUMNS[1:])
    assert got == B.admit_bookings(sf001)


def test_admit_payments_and_checkout_amounts(tables, sf001):
    admitted = by_seq(payments.admit_payments(tables).outcomes, *payments.ADMIT_PAYMENTS_COLUMNS[1:])
    requests = by_seq(payments.checkout_requests(tables).outcomes, "amount_text")
    want = B.admit_payments(sf001)
    assert admitted == {s: (v[0], *v[2:]) for s, v in want.items()}
    assert {s: v[0] for s, v in requests.items()} == {s: v[1] for s, v in want.items()
                                                       if v[0] == "accepted"}


def test_reconcile_outcomes(tables, sf001):
    got = by_seq(payments.gateway_events(tables, SECRET), "outcome", "payment_id", "new_status")
    assert got == B.reconcile(sf001, SECRET)
