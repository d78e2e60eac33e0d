"""Searches, histories and inboxes from small tables made up for the test."""

import datetime as dt
import json

import pytest

from bazaar.operators import documents, listings
from bazaar.plans import dashboards
from tables_kit import T0, make_tables, user


def at(day):
    return T0 + dt.timedelta(days=day)


@pytest.fixture(scope="module")
def tables(spark):
    def stamped(day=0, **row):
        return {"created_at": at(day), "updated_at": at(day), **row}

    def payment(pid, amount, status="COMPLETED", **extra):
        return stamped(1, id=pid, amount=amount, status=status, method="CHAPA",
                       **{"user_id": "u1", "recipient_id": "uv", **extra})

    def service(sid, name, category="Catering", vendor="v1", **extra):
        return stamped(0, id=sid, name=name, description="", base_price=9.0, category=category, vendor_id=vendor, **extra)

    return make_tables(
        spark,
        app_users=[user("u1", first_name="Ana"), user("u2"), user("uv", role="VENDOR", first_name=" Vic ", last_name=" ")],
        member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"}, {"id": "c2", "user_id": "u2", "kind": "CLIENT"}],
        vendor_profiles=[
            {"id": "v1", "user_id": "uv", "business_name": "Hall", "service_type": "venue", "status": "APPROVED"},
            {"id": "v2", "user_id": "ux", "business_name": "Shut", "service_type": "venue", "status": "SUSPENDED"}],
        offered_services=[service("s1", "Búffet 100%"), service("s2", "buffet", " Catering"), service("s3", ""),
                          service("s4", "Buffet", vendor="v2"), service("s5", "Grand BUFFET", "CATERING")],
        service_tiers=[stamped(0, id=f"t-{tier}", service_id="s1", tier=tier, price=price)
                       for tier, price in (("PLATINUM", 4.0), ("BRONZE", 1.0), ("GOLD", 3.0), ("SILVER", 2.0))],
        bookings=[stamped(0, id=bid, client_id="c1", service_id=sid, event_date=at(day), location="x", status=status)
                  for bid, sid, day, status in (
                      ("b1", "s1", 5, "PENDING"), ("b2", "s3", 4, "PENDING"), ("b3", "s1", 4, "PENDING"),
                      ("b4", "gone", 1, "CONFIRMED"), ("b5", "s1", 1, "CANCELLED"))],
        payments=[payment("p1", 1000.0, booking_id="b1"), payment("p2", 999.99), payment("p3", 20000.0),
                  payment("p4", 5000.0, "FAILED"), payment("p5", 2000.0, booking_id="b2", recipient_id="gone"),
                  payment("p6", 3.0, user_id="uv")],
        feedback=[stamped(1, id=fid, rating=rating, comment=comment, booking_id="b1", from_user_id="u1", to_user_id="uv",
                          vendor_id="v1")
                  for fid, rating, comment in (("f1", 4, "Great COFFÉE bar"), ("f2", 4, None), ("f3", 5, "coffee"),
                                               ("f4", 4, "tea"))],
        chat_threads=[stamped(0, id="m1", member_user_ids=["u2", "u1", "u2"]), stamped(0, id="m2", member_user_ids=["u1"])],
        chat_messages=[stamped(day, id=mid, content=" ", from_user_id="u1", to_user_id="u2", conversation_id=thread, read=False)
                       for mid, day, thread in (("x2", 2, "m1"), ("x3", 1, "m1"), ("x1", 2, "m1"), ("x4", 1, None))])


def test_payment_search(tables):
    found = {r.id: r for r in listings.payment_search(tables, "COMPLETED", 1000, 20000).collect()}
    assert set(found) == {"p1", "p3", "p5"}
    assert tuple(found["p1"].booking) == ("b1", at(5), "Búffet 100%")
    assert tuple(found["p1"].payer) == ("u1", "Ana", "Doe", "u1@example.test", None)
    assert (found["p3"].booking, found["p5"].recipient) == (None, None)
    assert found["p5"].booking.service_name == "Unknown Service"
    assert listings.payment_search(tables).count() == 6


def test_client_payment_history(tables):
    found = {r.id: r.booking for r in listings.client_payment_history(tables, "completed").collect()}
    assert set(found) == {"p1", "p2", "p3", "p4", "p5"}
    assert tuple(found["p1"]) == ("b1", at(5), "x", "PENDING", "Búffet 100%", 9.0, "v1", "Hall")
    assert found["p2"] is None
    assert [r.id for r in listings.client_payment_history(tables, "FAILED").collect()] == ["p4"]


def test_client_open_bookings(tables):
    found = {r.client_id: r for r in listings.client_open_bookings(tables).collect()}
    assert [b.id for b in found["c1"].pending] == ["b2", "b3", "b1"]
    assert tuple(found["c1"].pending[1]) == ("b3", at(4), "x", "Búffet 100%", 9.0, "Hall")
    assert [tuple(b) for b in found["c1"].confirmed] == [("b4", at(1), "x", None, None, None)]
    assert (found["c1"].pending_count, found["c1"].confirmed_count) == (3, 1)
    assert tuple(found["c2"]) == ("c2", 0, [], 0, [])


def test_feedback_search(tables):
    row, = listings.feedback_search(tables, 4, "Coffee").collect()
    assert (row.id, row.to_user.role, tuple(row.from_user)) == ("f1", "VENDOR", ("u1", "Ana", "Doe", None, "CLIENT"))
    assert tuple(row.booking) == ("b1", at(5), "Búffet 100%")
    assert listings.feedback_search(tables).count() == 4


def test_browse_services(tables):
    found = {r.id: r for r in listings.browse_services(tables, "catering", "BUFFET").collect()}
    assert set(found) == {"s1", "s5"}
    assert [tuple(x) for x in found["s1"].tiers] == [
        ("BRONZE", 1.0, None), ("SILVER", 2.0, None), ("GOLD", 3.0, None), ("PLATINUM", 4.0, None)]
    assert (found["s5"].tiers, found["s5"].vendor_rating, found["s5"].owner_name) == ([], 0.0, "Vic")
    assert {r.id for r in listings.browse_services(tables, search="0%").collect()} == {"s1"}


def test_conversation_inbox(tables):
    found = {(r.user_id, r.conversation_id): r for r in documents.conversation_inbox(tables).collect()}
    assert set(found) == {("u1", "m1"), ("u2", "m1"), ("u1", "m2")}
    assert found["u1", "m1"].members == ["u1", "u2"]
    assert [m.id for m in found["u2", "m1"].messages] == ["x3", "x1", "x2"]
    assert found["u1", "m2"].messages == []
    assert documents.conversation_inbox(tables, "u2").collect() == [found["u2", "m1"]]


def test_dashboards_hold_each_report(tables):
    rows = dashboards.all_bundles(tables).collect()
    assert {(r.bundle, r.part) for r in rows} <= {(b, p) for b, parts in dashboards.BUNDLES.items() for p in parts}

    def shown(bundle, part):
        return sorted((json.loads(r.row) for r in rows if (r.bundle, r.part) == (bundle, part)), key=str)

    by_status = [tuple(r.values())[:2] for r in shown("planner", "payment_status")]
    assert shown("planner", "payment_status") == shown("payment_insights", "by_status") == shown("payment_stats", "by_status")
    assert ("COMPLETED", 5) in by_status and ("FAILED", 1) in by_status
    assert {r["user_id"]: r["completed_amount"] for r in shown("client", "spend")} == {"u1": 23999.99, "u2": 0.0}
    assert len(shown("client", "open_bookings")) == 2
