"""Hand-made edge cases: each rejection reason, boundary and documented quirk.
Every row here is made up for the test."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.operators import listings, reports, topk
from bazaar.plans import accounts, maintenance, payments, reviews
from bazaar.sources import commands as C
from tables_kit import T0, log, make_tables, user

AS_OF = dt.datetime(2026, 11, 1)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_growth_is_fifty_for_three_clients_two_older(spark):
    old = AS_OF - dt.timedelta(days=40)
    t = make_tables(
        spark,
        app_users=[user("u1", created=old), user("u2", created=old), user("u3", created=AS_OF)],
        member_profiles=[{"id": f"c{i}", "user_id": f"u{i}", "kind": "CLIENT"} for i in (1, 2, 3)])
    row = one(reports.growth_overview(t, AS_OF))
    assert (row.total_clients, row.client_growth) == (3, 50.0)
    assert (row.total_vendors, row.vendor_growth) == (0, 0.0)


def test_no_payments_give_one_row_of_zeros(spark):
    row = one(reports.payment_summary(make_tables(spark)))
    assert tuple(row) == (0, 0.0, 0.0, 0.0, 0.0)


def test_payment_exactly_at_cutoff(spark):
    cutoff6 = dt.datetime(2026, 5, 1)
    cutoff12 = dt.datetime(2025, 11, 1)
    rows = [{"id": "p1", "amount": 10.0, "status": "COMPLETED", "method": "CHAPA",
             "user_id": "u", "recipient_id": "v", "created_at": cutoff6, "updated_at": cutoff6},
            {"id": "p2", "amount": 5.0, "status": "COMPLETED", "method": "CHAPA",
             "user_id": "u", "recipient_id": "v", "created_at": cutoff12, "updated_at": cutoff12}]
    t = make_tables(spark, payments=rows)
    assert reports.monthly_revenue(t, AS_OF).count() == 0
    assert reports.monthly_payments(t, AS_OF).count() == 0
    trend = {r.month: r.total for r in reports.monthly_payment_trend(t, AS_OF).collect()}
    assert trend == {"2025-11": 5.0, "2026-05": 10.0}


def test_twelve_months_before_feb_29_rolls_to_march_1(spark):
    row = one(spark.range(1).select(
        X.months_before_rolled(F.lit("2028-02-29 08:00:00").cast("timestamp"), 12).alias("t")))
    assert row.t == dt.datetime(2027, 3, 1, 8, 0)


def test_overdue_pending_and_future_cancelled_are_in_both_timelines(spark):
    def booking(bid, date, status):
        return {"id": bid, "client_id": "c1", "service_id": "s1", "event_date": date,
                "location": "Hall", "status": status, "created_at": T0, "updated_at": T0}
    t = make_tables(spark, bookings=[booking("b1", AS_OF - dt.timedelta(days=3), "PENDING"),
                                     booking("b2", AS_OF + dt.timedelta(days=3), "CANCELLED"),
                                     booking("b3", AS_OF + dt.timedelta(days=3), "CONFIRMED")])
    up = {r.booking_id for r in listings.booking_timeline(t, "upcoming", AS_OF).collect()}
    past = {r.booking_id for r in listings.booking_timeline(t, "past", AS_OF).collect()}
    assert up == {"b1", "b2", "b3"} and past == {"b1", "b2"}


def test_rating_rounding_follows_exact_binary_value(spark):
    t = make_tables(
        spark,
        vendor_profiles=[{"id": "v1", "user_id": "uv", "business_name": "B", "service_type": "x",
                          "status": "APPROVED"},
                         {"id": "v2", "user_id": "uw", "business_name": "C", "service_type": "x",
                          "status": "APPROVED"}],
        feedback=[{"id": f"f{i}", "rating": r, "booking_id": "b", "from_user_id": "u",
                   "to_user_id": "uv", "vendor_id": "v1", "created_at": T0, "updated_at": T0}
                  for i, r in enumerate([5, 5, 5, 4, 4, 4, 3, 3])]  # 33 / 8
        + [{"id": f"g{i}", "rating": r, "booking_id": "b", "from_user_id": "u",
            "to_user_id": "uw", "vendor_id": "v2", "created_at": T0, "updated_at": T0}
           for i, r in enumerate([5] * 7 + [4] * 13)])  # 87 / 20
    stored = {r.vendor_id: r.rating for r in reviews.refresh_vendor_ratings(t).outcomes.collect()}
    assert stored == {"v1": 4.13, "v2": 4.35}
    card = {r.id: r.rating for r in reports.vendor_scorecard(t).collect()}
    assert card == {"v1": "4.1", "v2": "4.3"}


def test_vendor_without_services_or_feedback(spark):
    t = make_tables(spark, vendor_profiles=[{"id": "v1", "user_id": "u", "business_name": "B",
                                             "service_type": "x", "status": "APPROVED"}])
    row = one(reports.vendor_scorecard(t))
    assert (row.price_range, row.rating, row.service_count) == ("No services", "0.0", 0)


def test_price_range_text(spark):
    t = make_tables(
        spark,
        vendor_profiles=[{"id": "v1", "user_id": "u", "business_name": "B", "service_type": "x",
                          "status": "APPROVED"}],
        offered_services=[{"id": f"s{i}", "name": "S", "description": "", "base_price": p,
                           "category": "c", "vendor_id": "v1", "created_at": T0,
                           "updated_at": T0} for i, p in enumerate([900.0, 950.5])])
    assert one(reports.vendor_scorecard(t)).price_range == "$900 - $950.5"


def test_children_do_not_multiply(spark):
    pay = [{"id": f"p{i}", "amount": 10.0, "status": "COMPLETED", "method": "CHAPA", "user_id": "u1",
            "recipient_id": "v", "client_id": "c1", "created_at": T0, "updated_at": T0}
           for i in range(3)]
    bk = [{"id": f"b{i}", "client_id": "c1", "service_id": "s", "event_date": T0, "location": "x",
           "status": "PENDING", "created_at": T0, "updated_at": T0} for i in range(2)]
    t = make_tables(spark, app_users=[user("u1")], payments=pay, bookings=bk,
                    member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"}])
    row = one(reports.client_scorecard(t))
    assert (row.total_spent, row.total_bookings, row.pending) == (30.0, 2, 2)


def test_payment_without_booking_is_na(spark):
    t = make_tables(spark, app_users=[user("u1")],
                    payments=[{"id": "p1", "amount": 1.0, "status": "PENDING", "method": "CASH",
                               "user_id": "u1", "recipient_id": "u1", "created_at": T0,
                               "updated_at": T0}])
    assert one(listings.payment_ledger(t)).event_name == "N/A"


def test_complaints_need_low_rating_or_comment(spark):
    fb = [{"id": "f1", "rating": 5, "comment": None}, {"id": "f2", "rating": 5, "comment": ""},
          {"id": "f3", "rating": 3, "comment": None}]
    t = make_tables(spark, app_users=[user("u1")],
                    feedback=[{**f, "booking_id": "b", "from_user_id": "u1", "to_user_id": "u2",
                               "created_at": T0, "updated_at": T0} for f in fb])
    assert {r.id for r in listings.complaints(t).collect()} == {"f2", "f3"}
    assert {r.id for r in listings.complaints(t, as_written=True).collect()} == {"f2"}


def _hook(seq, tx, status, secret="k"):
    body = '{"tx_ref":"%s","status":"%s"}' % (tx, status)
    sig = hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()
    return log(seq, "webhook", body, signature=sig, channel="webhook")


def test_success_then_cancelled_keeps_booking_confirmed(spark):
    t = make_tables(
        spark,
        bookings=[{"id": "b1", "client_id": "c1", "service_id": "s", "event_date": T0,
                   "location": "x", "status": "PENDING", "created_at": T0, "updated_at": T0}],
        payments=[{"id": "p1", "amount": 5.0, "status": "PENDING", "method": "CHAPA",
                   "transaction_id": "tx1", "booking_id": "b1", "user_id": "u", "recipient_id": "v",
                   "created_at": T0, "updated_at": T0}],
        request_log=[_hook(1, "tx1", "SUCCESS"), _hook(2, "tx1", "cancelled"),
                     _hook(3, "tx1", "success", secret="wrong")])
    row = one(payments.settle_payments(t, "k").outcomes)
    assert (row.status, row.ever_completed, row.booking_status) == ("FAILED", True, "CONFIRMED")
    assert one(payments.confirm_bookings(t, "k").outcomes).confirmed_by_seq == 1


def test_hmac_matches_python(spark):
    body = '{"tx_ref":"a","status":"success"}'
    want = hmac.new(b"wh-secret-demo-7f3a9c", body.encode(), hashlib.sha256).hexdigest()
    got = one(spark.range(1).select(payments.hmac_sha256_hex("wh-secret-demo-7f3a9c",
                                                             F.lit(body)).alias("h"))).h
    assert got == want


def test_tier_backfill_from_base_price(spark):
    svc = [{"id": "s1", "name": "A", "description": "", "base_price": 100.5, "category": "c",
            "vendor_id": "v", "created_at": T0, "updated_at": T0},
           {"id": "s2", "name": "B", "description": "", "base_price": 0.0, "category": "c",
            "vendor_id": "v", "created_at": T0, "updated_at": T0, "price": 10.0}]
    tiers = [{"id": "t1", "service_id": "s2", "tier": "GOLD", "price": 1.0, "created_at": T0,
              "updated_at": T0}]
    t = make_tables(spark, offered_services=svc, service_tiers=tiers)
    result = maintenance.backfill_tiers(t)
    added = {(r.service_id, r.tier): r.price for r in result.outcomes.collect()}
    assert added == {("s1", "BRONZE"): 100.5, ("s1", "SILVER"): 151.0, ("s1", "GOLD"): 201.0,
                     ("s1", "PLATINUM"): 302.0}
    assert maintenance.backfill_tiers(result.tables).outcomes.count() == 0


def test_base_price_backfill_only_replaces_zero(spark):
    svc = [{"id": "s1", "base_price": 0.0, "price": 7.0}, {"id": "s2", "base_price": 0.0},
           {"id": "s3", "base_price": -1.0, "price": 7.0}]
    t = make_tables(spark, offered_services=[{**s, "name": "n", "description": "", "category": "c",
                                             "vendor_id": "v", "created_at": T0,
                                             "updated_at": T0} for s in svc])
    got = {r.id: (r.base_price, r.changed) for r in maintenance.backfill_base_price(t).outcomes.collect()}
    assert got == {"s1": (7.0, True), "s2": (0.0, False), "s3": (-1.0, False)}


def test_account_number_validity(spark):
    values = ["1234567890123", "123456789012", "1234567890123\n", "12345 7890123", "12345678901a3",
              None]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r.v for r in df.select(accounts.valid_account_number("a").alias("v")).collect()]
    assert got == [True, False, False, False, False, False]


def test_split_name(spark):
    df = spark.createDataFrame([("Ann Mary Lee",), ("Ann",)], "n string")
    first, last = X.split_name("n")
    assert [tuple(r) for r in df.select(first, last).collect()] == [("Ann", "Mary Lee"), ("Ann", "")]


def test_body_must_be_exactly_one_object(spark):
    bodies = ['{"a":1}', '{"a":1} ', '{"a":1}xyz', '{"a":1', '', '[1]', '"s"', '{"a":1}{"b":2}',
              None, '{}']
    t = make_tables(spark, request_log=[log(i, "book", b) for i, b in enumerate(bodies)])
    got = [r.status for r in C.read_commands(t.request_log).orderBy("seq").collect()]
    assert got == ["ok", "ok", "malformed", "malformed", "malformed", "malformed", "malformed",
                   "malformed", "missing", "ok"]


def test_review_rating_leading_integer(spark):
    t = make_tables(
        spark,
        member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"}],
        bookings=[{"id": f"b{i}", "client_id": "c1", "service_id": "s", "event_date": T0,
                   "location": "x", "status": "COMPLETED", "created_at": T0, "updated_at": T0}
                  for i in range(4)],
        request_log=[log(1, "review", {"bookingId": "b0", "rating": "4.7"}, actor="u1"),
                     log(2, "review", {"bookingId": "b1", "rating": 6}, actor="u1"),
                     log(3, "review", {"bookingId": "b2", "rating": "x"}, actor="u1"),
                     log(4, "review", {"bookingId": "b3", "rating": 4.7}, actor="u1"),
                     log(5, "review", {"bookingId": "b3", "rating": 2}, actor="u1")])
    got = {r.seq: (r.outcome, r.rating) for r in reviews.admit_feedback(t).outcomes.collect()}
    assert got == {1: ("accepted", 4), 2: ("invalid_rating", None), 3: ("invalid_rating", None),
                   4: ("accepted", 4), 5: ("duplicate", None)}


def test_booking_date_today_passes_yesterday_fails(spark):
    now = dt.datetime(2026, 11, 5, 15, 0)
    base = {"serviceId": "s1", "serviceTierId": "t1", "selectedTier": "GOLD", "location": "x"}
    t = make_tables(
        spark,
        member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"}],
        vendor_profiles=[{"id": "v1", "user_id": "uv", "business_name": "B", "service_type": "x",
                          "status": "APPROVED"}],
        offered_services=[{"id": "s1", "name": "S", "description": "", "base_price": 1.0,
                           "category": "c", "vendor_id": "v1", "created_at": T0, "updated_at": T0}],
        service_tiers=[{"id": "t1", "service_id": "s1", "tier": "BRONZE", "price": 1.0,
                        "created_at": T0, "updated_at": T0}],
        request_log=[log(1, "book", {**base, "eventDate": "2026-11-05"}, actor="u1", at=now),
                     log(2, "book", {**base, "eventDate": "2026-11-04T23:59:59.999Z"}, actor="u1",
                         at=now),
                     log(3, "book", {**base, "eventDate": "soon"}, actor="u1", at=now),
                     log(4, "book", {**base, "eventDate": "2026-12-01", "attendees": 0},
                         actor="u2", at=now)])
    from bazaar.plans import bookings
    got = {r.seq: r.outcome for r in bookings.admit_bookings(t).outcomes.collect()}
    assert got == {1: "accepted", 2: "past_date", 3: "invalid_date", 4: "no_client"}


def test_email_freed_earlier_can_be_taken_later(spark):
    users = [user("a", email="x@m.test"), user("b", email="y@m.test"), user("adm", role="ADMIN")]
    t = make_tables(spark, app_users=users, request_log=[
        log(1, "patch_user", {"email": "X@m.test"}, actor="b", target="b"),
        log(2, "patch_user", {"email": "z@m.test"}, actor="a", target="a"),
        log(3, "patch_user", {"email": "x@m.test"}, actor="b", target="b"),
        log(4, "patch_user", {"email": "y@m.test"}, actor="adm", target="a"),
        log(5, "patch_user", {"email": "q@m.test"}, actor="b", target="a")])
    got = {r.seq: r.outcome for r in accounts.patch_users(t).outcomes.collect()}
    assert got == {1: "email_taken", 2: "accepted", 3: "accepted", 4: "accepted",
                   5: "forbidden"}


def test_deleting_a_vendor_with_booked_service(spark):
    t = make_tables(
        spark,
        app_users=[user("uc"), user("uv", role="VENDOR")],
        member_profiles=[{"id": "c1", "user_id": "uc", "kind": "CLIENT"}],
        vendor_profiles=[{"id": "v1", "user_id": "uv", "business_name": "B", "service_type": "x",
                          "status": "APPROVED"}],
        offered_services=[{"id": "s1", "name": "S", "description": "", "base_price": 1.0,
                           "category": "c", "vendor_id": "v1", "created_at": T0, "updated_at": T0}],
        bookings=[{"id": "b1", "client_id": "c1", "service_id": "s1", "event_date": T0,
                   "location": "x", "status": "PENDING", "created_at": T0, "updated_at": T0}],
        request_log=[log(1, "delete_vendor", target="v1"), log(2, "delete_client", target="c1"),
                     log(3, "delete_vendor", target="v1"), log(4, "delete_vendor", target="v1")])
    result = accounts.delete_accounts(t)
    got = {r.seq: r.outcome for r in result.outcomes.collect()}
    assert got == {1: "has_bookings", 2: "accepted", 3: "accepted", 4: "not_found"}
    assert result.tables.bookings.count() == 0 and result.tables.offered_services.count() == 0


def test_connect_connect_disconnect_is_offline(spark):
    from bazaar.plans import chat
    t = make_tables(spark, request_log=[log(1, "connect", actor="u"), log(2, "connect", actor="u"),
                                        log(4, "disconnect", actor="u"),
                                        log(3, "connect", actor="u")])
    row = one(chat.apply_presence_events(t).outcomes)
    assert (row.is_online, row.last_seq) == (False, 4)


def test_top_categories_group_case_and_accents(spark):
    vendors = [{"id": f"v{i}", "user_id": f"u{i}", "business_name": "B", "service_type": st,
                "status": "APPROVED"} for i, st in enumerate(["Catering", "CATERING", "Catering ",
                                                              "Photo"])]
    t = make_tables(spark, vendor_profiles=vendors)
    got = [(r.service_type, r["count"]) for r in topk.top_vendor_categories(t).collect()]
    assert got == [("CATERING", 2), ("CATERING ", 1), ("PHOTO", 1)]


def test_constraint_report_finds_each_kind_of_break(spark):
    t = make_tables(
        spark,
        app_users=[user("u1", email="A@x.test"), user("u2", email="a@x.test"),
                   user("u3", role="GUEST"), {**user("u4"), "first_name": None}],
        member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"},
                         {"id": "c1", "user_id": "u9", "kind": "CLIENT"}])
    got = {tuple(r) for r in maintenance.check_constraints(t).collect()}
    assert got == {("app_users", "unique:email", "a@x.test"),
                   ("app_users", "enum:role", "u3"),
                   ("app_users", "not_null:first_name", "u4"),
                   ("member_profiles", "pk", "c1"),
                   ("member_profiles", "fk:user_id", "c1")}
    clean = make_tables(spark, app_users=[user("u1")])
    assert maintenance.check_constraints(clean).count() == 0


def test_export_json_keeps_nulls(spark, tmp_path):
    import json as js
    from bazaar.sources.sinks import export_json
    df = spark.createDataFrame([("a", None)], "id string, note string")
    export_json(df, str(tmp_path / "out"))
    lines = [ln for f in (tmp_path / "out").glob("part-*.json") for ln in f.read_text().splitlines()]
    assert [js.loads(ln) for ln in lines] == [{"id": "a", "note": None}]


def test_snapshot_round_trip(spark, tmp_path):
    from bazaar.sources.sinks import COMPLETE_MARKER, reload_snapshot, write_snapshot
    t = make_tables(spark, app_users=[user("u1"), user("u2")],
                    member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"}])
    path = write_snapshot(t, str(tmp_path / "v2"))
    assert (tmp_path / "v2" / COMPLETE_MARKER).exists()
    back = reload_snapshot(t, path)
    assert back.app_users.count() == 2 and back.member_profiles.count() == 1
    assert back.app_users.schema == t.app_users.schema


def test_first_row_per_key_wins(spark):
    from bazaar.operators.paging import pick_per_key
    df = spark.createDataFrame([("a", 3, "late"), ("a", 1, "first"), ("b", 2, "only")],
                               "k string, seq int, v string")
    got = {r.k: r.v for r in pick_per_key(df, "k", [F.col("seq").asc()]).collect()}
    assert got == {"a": "first", "b": "only"}


def test_deleting_a_user_removes_them_from_threads(spark):
    t = make_tables(
        spark,
        app_users=[user("uc"), user("uv", role="VENDOR")],
        member_profiles=[{"id": "c1", "user_id": "uc", "kind": "CLIENT"}],
        chat_threads=[{"id": "t1", "member_user_ids": ["uc", "uv"], "created_at": T0,
                       "updated_at": T0},
                      {"id": "t2", "member_user_ids": ["uv"], "created_at": T0, "updated_at": T0}],
        chat_messages=[{"id": "m1", "content": "hi", "from_user_id": "uc", "to_user_id": "uv",
                        "conversation_id": "t1", "read": False, "created_at": T0,
                        "updated_at": T0}],
        request_log=[log(1, "delete_client", target="c1")])
    result = accounts.delete_accounts(t).tables
    threads = {r.id: list(r.member_user_ids) for r in result.chat_threads.collect()}
    assert threads == {"t1": ["uv"], "t2": ["uv"]}
    assert result.chat_messages.count() == 0 and result.app_users.count() == 1


def test_listing_page_sorts_and_pages(spark):
    from bazaar.operators.paging import listing_page
    df = spark.createDataFrame([(f"s{i}", float(10 - i), f"n{i % 3}", T0) for i in range(7)],
                               "id string, base_price double, name string, created_at timestamp")
    first = [r.id for r in listing_page(df, "browse_services", page=1, limit=3).collect()]
    assert first == ["s6", "s5", "s4"]
    by_name = [r.id for r in listing_page(df, "browse_services", sort="name", order="desc",
                                          page=1, limit=3).collect()]
    assert by_name == ["s2", "s5", "s1"]
    with pytest.raises(ValueError):
        listing_page(df, "browse_services", sort="drop table")
    part = [r.id for r in listing_page(df, "browse_services", start=2, end=4).collect()]
    assert part == ["s4", "s3"]


def test_payments_sort_by_status_in_its_own_order(spark):
    from bazaar.operators.paging import listing_page
    df = spark.createDataFrame([("a", "REFUNDED", T0), ("b", "COMPLETED", T0), ("c", "PENDING", T0),
                                ("d", "FAILED", T0 + dt.timedelta(days=1))],
                               "id string, status string, created_at timestamp")
    by_status = listing_page(df, "payment_search", sort="status").collect()
    assert [r.status for r in by_status] == ["PENDING", "COMPLETED", "FAILED", "REFUNDED"]
    unknown = [r.id for r in listing_page(df, "payment_search", sort="nothing").collect()]
    assert unknown == ["d", "a", "b", "c"]


def test_command_tables_per_kind(spark, tmp_path):
    t = make_tables(spark, request_log=[
        log(1, "pay", {"amount": 10, "vendorId": "v", "bookingId": "b"}, actor="u"),
        log(2, "pay", '{"amount":', actor="u"),
        log(3, "connect", actor="u")])
    commands = C.write_command_tables(t.request_log, str(tmp_path / "cmds"))
    assert sorted(commands.collect()) == sorted(C.read_commands(t.request_log).collect())
    assert [r.seq for r in C.command_table(spark, str(tmp_path / "cmds"), "connect").collect()] == [3]
    pay = C.command_table(spark, str(tmp_path / "cmds"), "pay").collect()
    assert [(r.seq, r.amount, r.amount_type, r.vendorId) for r in pay] == [(1, "10", "BIGINT", "v")]
    bad = spark.read.parquet(str(tmp_path / "cmds" / "quarantine")).collect()
    assert [(r.seq, r.status) for r in bad] == [(2, "malformed")]


def test_write_result_persists_snapshot_and_rejections(spark, tmp_path):
    from bazaar.plans.common import write_result
    from bazaar.sources.tables import load_tables
    t = make_tables(spark, app_users=[user("u1")], request_log=[
        log(1, "start_conversation", {"vendorId": "u1"}, actor="u1"),
        log(2, "start_conversation", {"vendorId": "nobody"}, actor="u1")])
    base = write_result(accounts.start_conversations(t), str(tmp_path / "job"))
    rejected = spark.read.parquet(f"{base}/rejected").collect()
    assert [(r.seq, r.outcome) for r in rejected] == [(2, "not_found")]
    assert load_tables(spark, f"{base}/snapshot", with_log=False).chat_threads.count() == 1


def test_booking_sees_vendor_status_as_of_its_seq(spark):
    from bazaar.plans import bookings
    now = dt.datetime(2026, 11, 5, 15, 0)
    body = {"serviceId": "s1", "serviceTierId": "t1", "selectedTier": "GOLD", "location": "x",
            "eventDate": "2026-12-01"}
    t = make_tables(
        spark,
        member_profiles=[{"id": "c1", "user_id": "u1", "kind": "CLIENT"}],
        vendor_profiles=[{"id": "v1", "user_id": "uv", "business_name": "B", "service_type": "x",
                          "status": "PENDING_APPROVAL"}],
        offered_services=[{"id": "s1", "name": "S", "description": "", "base_price": 1.0,
                           "category": "c", "vendor_id": "v1", "created_at": T0, "updated_at": T0}],
        service_tiers=[{"id": "t1", "service_id": "s1", "tier": "BRONZE", "price": 1.0,
                        "created_at": T0, "updated_at": T0}],
        request_log=[log(1, "book", body, actor="u1", at=now), log(3, "book", body, actor="u1", at=now),
                     log(5, "book", body, actor="u1", at=now)])
    changes = spark.createDataFrame([("v1", 2, "APPROVED"), ("v1", 4, "SUSPENDED")],
                                    "vendor_id string, seq long, status string")
    got = {r.seq: r.outcome for r in bookings.admit_bookings(t, changes).outcomes.collect()}
    assert got == {1: "vendor_not_approved", 3: "accepted", 5: "vendor_not_approved"}


def test_next_job_starts_from_the_version_before(spark, sf0001, tmp_path):
    from bazaar.plans.common import write_result
    from bazaar.sources.tables import load_tables
    first = write_result(accounts.set_vendor_status(load_tables(spark, sf0001)), str(tmp_path / "first"))
    t = load_tables(spark, f"{first}/snapshot")
    assert t.payments.inputFiles() == load_tables(spark, sf0001).payments.inputFiles()
    second = write_result(accounts.start_conversations(t), str(tmp_path / "second"))
    end = load_tables(spark, f"{second}/snapshot")
    assert end.vendor_profiles.inputFiles() == t.vendor_profiles.inputFiles() != load_tables(spark, sf0001).vendor_profiles.inputFiles()
    assert end.chat_threads.count() == t.chat_threads.count() + spark.read.parquet(
        f"{second}/outcomes").where("outcome = 'accepted'").count()
    assert end.request_log.count() == t.request_log.count()


def test_half_written_versions_are_never_read(spark, tmp_path):
    from bazaar.sources import versions
    from bazaar.sources.sinks import write_snapshot
    from bazaar.sources.tables import load_tables
    folder = write_snapshot(make_tables(spark, app_users=[user("u1")]), str(tmp_path / "t"))
    files = versions.version_files(spark, folder)
    versions.write_table(make_tables(spark, app_users=[user("u2")]).app_users, folder, "app_users")
    (tmp_path / "t" / versions.VERSIONS / "2").mkdir()  # as a job leaves it that dies while it publishes
    assert versions.latest_version(spark, folder) == 1
    assert [r.id for r in load_tables(spark, folder, with_log=False).app_users.collect()] == ["u1"]
    assert versions.publish(spark, str(tmp_path / "u"), files) == 1


def test_only_files_with_changed_rows_are_rewritten(spark, tmp_path):
    from bazaar.sources.versions import rewrite_rows, stored_files
    for i in range(3):
        spark.createDataFrame([(f"{i}-{k}", 0) for k in range(4)], "id string, v int").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "a table"))
    table = spark.read.schema("id string, v int").parquet(str(tmp_path / "a table"))
    ids = spark.createDataFrame([("1-2",), ("none",)], "id string")
    files = rewrite_rows(table, str(tmp_path / "out"), "t", ids, lambda df: df.selectExpr("id", "int(id = '1-2') v"))
    assert len(set(files) & set(stored_files(table))) == 2
    rows = spark.read.parquet(*files).collect()
    assert len(rows) == 12 and [r.id for r in rows if r.v] == ["1-2"]


@pytest.mark.parametrize("parts", [1, 2, 64])
def test_database_ranges_meet_every_row_once(spark, parts):
    from bazaar.sources.tables import id_ranges, number_ranges
    ids = [f"{i:08x}-0000" for i in range(0, 1 << 32, 1 << 25)] + ["", "zz", "~", None]
    rows = spark.createDataFrame([(id_, n - 5) for n, id_ in enumerate(ids)] + [("0", None)], "id string, n long")
    for ranges, most in ((id_ranges("id", parts), 8), (number_ranges("n", 0, 100, parts), 60)):
        hits = [F.when(F.expr(r), 1).otherwise(0) for r in ranges]
        assert len(ranges) == parts
        assert rows.where(sum(hits, F.lit(0)) != 1).count() == 0
        if parts == 64:
            assert rows.select(*[F.sum(h).alias(f"h{i}") for i, h in enumerate(hits)]).select(F.greatest(*[f"h{i}" for i in range(64)])).first()[0] < most


def test_gateway_words_must_be_text(spark):
    def hook(seq, body):
        return log(seq, "webhook", body, signature=hmac.new(b"k", body.encode(), hashlib.sha256).hexdigest())

    payment = {"id": "p1", "amount": 5.0, "status": "PENDING", "method": "CHAPA", "transaction_id": "7", "user_id": "u",
               "recipient_id": "v", "created_at": T0, "updated_at": T0}
    t = make_tables(spark, payments=[payment], request_log=[
        hook(1, '{"tx_ref":"7","status":true}'), hook(2, '{"tx_ref":7,"status":"success"}'), hook(3, '{"tx_ref":"7","status":"Success"}'),
        log(4, "verify_poll", {"paymentId": "p1", "tx_ref": "x", "status": 1}, actor="u")])
    got = {r.seq: r.outcome for r in payments.gateway_events(t, "k").collect()}
    assert got == {1: "missing_status", 2: "missing_fields", 3: "accepted", 4: "missing_status"}


def test_vendors_with_an_outdated_payout_account(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [("v1", "a1", T0), ("v1", "a2", later), ("v2", "a3", T0), ("v3", "a4", T0), (None, "a5", later)]
    vendors = [("v1", "a1"), ("v2", "a3"), ("v3", None), ("v4", "a9")]
    t = make_tables(
        spark, vendor_profiles=[{"id": v, "user_id": v, "business_name": "B", "service_type": "x", "status": "APPROVED", "subaccount_id": a}
                                for v, a in vendors],
        payout_subaccounts=[{"id": a, "account_id": a, "type": "VENDOR" if v else "ADMIN", "vendor_id": v, "created_at": at} for v, a, at in rows])
    assert {tuple(r) for r in maintenance.payout_account_drift(t).collect()} == {("v1", "a1", "a2"), ("v3", None, "a4")}


def test_actors_without_an_account(spark):
    t = make_tables(spark, app_users=[user("u1")], request_log=[
        log(1, "connect", actor="u1"), log(2, "connect", actor="gone"), log(2, "connect", actor="gone"), log(5, "disconnect", actor="gone"),
        log(6, "webhook", "{}")])
    assert [tuple(r) for r in maintenance.unknown_actors(t).collect()] == [("gone", 2, 5)]
