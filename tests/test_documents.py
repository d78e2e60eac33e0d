"""Client and vendor documents and account pages, from small tables made up for the test."""

import datetime as dt

import pytest

from bazaar.operators import documents, reports
from tables_kit import T0, make_tables, user


def at(day):
    return T0 + dt.timedelta(days=day)


@pytest.fixture(scope="module")
def tables(spark):
    def stamped(day=0, **row):
        return {"created_at": at(day), "updated_at": at(day), **row}

    return make_tables(
        spark,
        app_users=[user("u1", phone=""), user("u2"), user("uv", role="VENDOR"),
                   user("up", role="EVENT_PLANNER")],
        member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"},
                         {"id": "c2", "user_id": "u2", "kind": "CLIENT"},
                         {"id": "pl", "user_id": "up", "kind": "EVENT_PLANNER", "bio": "Plans"}],
        vendor_profiles=[{"id": "v1", "user_id": "uv", "business_name": "Hall", "service_type": "venue",
                          "status": "APPROVED", "rating": 1.0}],
        offered_services=[stamped(id=i, name=i.upper(), description="", base_price=9.0, category="x",
                                  vendor_id="v1") for i in ("s2", "s1")],
        bookings=[stamped(day, id=i, client_id="c1", service_id="s1", event_date=at(9), location="x",
                          status=status)
                  for i, day, status in (("b1", 1, "PENDING"), ("b3", 2, "COMPLETED"), ("b2", 2, "PENDING"))],
        payments=[stamped(day, id=i, amount=amount, status=status, method="CHAPA", user_id="u1",
                          recipient_id="uv", client_id="c1")
                  for i, day, amount, status in (("p1", 1, 5.0, "COMPLETED"), ("p2", 3, 7.0, "FAILED"),
                                                 ("p3", 2, 2.5, "COMPLETED"))],
        feedback=[stamped(1, id="f1", rating=4, booking_id="b1", from_user_id="u1", to_user_id="uv",
                          vendor_id="v1", client_id="c1"),
                  stamped(2, id="f2", rating=5, booking_id="b3", from_user_id="u2", to_user_id="uv",
                          vendor_id="v1")])


def test_client_document(tables):
    found = {r.client_id: r for r in documents.client_detail(tables).collect()}
    first, second = found["c1"], found["c2"]
    assert [tuple(b) for b in first.bookings] == [
        (i, at(9), status, "S1", "v1", "Hall", "UV Doe")
        for i, status in (("b2", "PENDING"), ("b3", "COMPLETED"), ("b1", "PENDING"))]
    assert [tuple(p) for p in first.payments] == [
        ("p2", 7.0, "FAILED", "CHAPA", at(3)), ("p3", 2.5, "COMPLETED", "CHAPA", at(2)),
        ("p1", 5.0, "COMPLETED", "CHAPA", at(1))]
    assert [tuple(f) for f in first.feedback] == [("f1", 4, None, at(1), "UV Doe")]
    assert tuple(first)[5:] == (7.5, 3, 2, 0, 1, 0)
    assert tuple(second)[2:] == ([], [], [], 0.0, 0, 0, 0, 0, 0)
    assert documents.client_detail(tables, "c1").collect() == [first]


def test_vendor_document(tables):
    row, = documents.vendor_detail(tables).collect()
    assert [s.id for s in row.services] == ["s1", "s2"]
    assert [(f.id, f.author_name) for f in row.feedback] == [("f2", "U2 Doe"), ("f1", "U1 Doe")]
    assert (row.stored_rating, row.average_rating, row.user.email) == (1.0, "4.5", "uv@example.test")
    assert documents.vendor_detail(tables, "v1").collect() == [row]
    assert documents.vendor_detail(tables, "other").count() == 0


def test_account_pages(tables):
    found = {r.user_id: r for r in reports.client_account_stats(tables).collect()}
    assert tuple(found["u1"])[8:] == (3, {"PENDING": 2, "COMPLETED": 1}, 2, 7.5)
    assert tuple(found["u2"])[8:] == (0, {}, 0, 0.0)
    assert found["u1"].phone is None
    assert reports.client_account_stats(tables, "u1").collect() == [found["u1"]]
    planner, = reports.planner_account_stats(tables, "up").collect()
    assert tuple(planner)[5:] == ("Plans", 1, 2, 3, {"PENDING": 2, "COMPLETED": 1}, 2, 7.5)
    assert reports.planner_account_stats(tables, "u1").count() == 0
