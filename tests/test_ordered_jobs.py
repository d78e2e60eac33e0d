"""Jobs over several kinds of commands against loops that apply one command at a time.

All tables, commands, keys and signatures are made up from seeded generators.
"""

import datetime as dt
import hashlib
import hmac
import json
import random
from collections import Counter
from pathlib import Path

import pytest

from bazaar import catalog
from bazaar.plans import chat, payments, timeline
from bazaar.plans.common import write_result
from bazaar.session import checkpoint_root
from bazaar.sources.tables import load_tables
from tables_kit import T0, log, make_tables, user

NOW = dt.datetime(2026, 11, 5, 15, 0)
TIMES = {"created_at": T0, "updated_at": T0}


def booking(i, client, service, **extra):
    return {"id": f"b{i}", "client_id": client, "service_id": service, "event_date": NOW, "location": "x",
            "status": "PENDING", **TIMES, **extra}


def market(rng, commands):
    """A small marketplace and a log of status, booking and deletion commands."""
    vendors = [{"id": f"v{i}", "user_id": f"uv{i}", "business_name": "B", "service_type": "x",
                "status": rng.choice(["APPROVED", "SUSPENDED", "PENDING_APPROVAL"]),
                "account_number": "1" * rng.choice([13, 13, 12])} for i in range(6)]
    services = [{"id": f"s{i}", "name": "S", "description": "", "base_price": 1.0, "category": "c",
                 "vendor_id": f"v{i % 6}", **TIMES} for i in range(9)]
    tiers = [{"id": f"t{i}", "service_id": f"s{i}", "tier": "GOLD", "price": 1.0, **TIMES} for i in range(9)]
    stored = [booking(i, f"c{rng.randrange(4)}", f"s{rng.randrange(6)}") for i in range(3)]
    rows = []
    for seq in range(1, commands):
        kind = rng.choices(["book", "vendor_approve", "vendor_suspend", "vendor_set_status", "delete_client", "delete_vendor"],
                           [20, 6, 4, 3, 1, 6])[0]
        body, target, s = None, f"v{rng.randrange(7)}", rng.randrange(10)
        if kind == "book":
            body = {"serviceId": f"s{s}", "serviceTierId": f"t{s if rng.random() < .9 else 0}", "location": "x",
                    "selectedTier": rng.choice(["GOLD"] * 5 + ["TIN"]), "eventDate": rng.choice(["2026-12-01"] * 6 + ["2020-01-01", ""])}
        elif kind == "vendor_set_status":
            body = {"status": rng.choice(["APPROVED", "SUSPENDED", "GONE"])}
        elif kind == "delete_client":
            target = f"c{rng.randrange(6)}"
        rows += [log(seq, kind, body, actor=f"uc{rng.randrange(7)}", target=target, at=NOW)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return {"vendor_profiles": vendors, "offered_services": services, "service_tiers": tiers, "bookings": stored,
            "member_profiles": [{"id": f"c{i}", "user_id": f"uc{i}", "kind": "CLIENT"} for i in range(5)],
            "app_users": [user(f"u{k}{i}") for k in "cv" for i in range(6)], "request_log": rows}


def one_by_one(t):
    vendors = {v["id"]: dict(v) for v in t["vendor_profiles"]}
    clients = {p["user_id"]: p["id"] for p in t["member_profiles"]}
    services = {s["id"]: s["vendor_id"] for s in t["offered_services"]}
    bookings = [(b["client_id"], b["service_id"]) for b in t["bookings"]]
    outcomes, requests = {}, Counter()
    for c in sorted({r["seq"]: r for r in t["request_log"]}.values(), key=lambda r: r["seq"]):
        kind, target, body = c["kind"], c["target_id"], json.loads(c["body"] or "{}")
        vendor = vendors.get(target)
        if kind == "book":
            service = body["serviceId"]
            vendor = vendors.get(services.get(service))
            outcome = ("missing_fields" if not body["eventDate"] else "service_not_found" if vendor is None
                       else "vendor_not_approved" if vendor["status"] != "APPROVED"
                       else "tier_not_found" if body["serviceTierId"][1:] != service[1:]
                       else "past_date" if body["eventDate"] < "2026-11-05" else "no_client" if c["actor_user_id"] not in clients
                       else "invalid_tier" if body["selectedTier"] == "TIN" else "accepted")
            if vendor:
                requests[vendor["id"], outcome] += 1
            if outcome == "accepted":
                bookings.append((clients[c["actor_user_id"]], service))
        elif kind == "delete_client":
            outcome = "accepted" if target in clients.values() else "not_found"
            clients = {u: i for u, i in clients.items() if i != target}
            bookings = [b for b in bookings if b[0] != target]
        elif kind == "delete_vendor":
            outcome = "not_found" if vendor is None else "has_bookings" if any(services[s] == target for _, s in bookings) else "accepted"
            if outcome == "accepted":
                del vendors[target]
                services = {s: v for s, v in services.items() if v != target}
        elif kind == "vendor_set_status":
            outcome = "invalid_status" if body["status"] == "GONE" else "accepted" if vendor else "not_found"
            if outcome == "accepted":
                vendor["status"] = body["status"]
        else:
            new = "APPROVED" if kind == "vendor_approve" else "SUSPENDED"
            outcome = ("not_found" if vendor is None else f"already_{new.lower()}" if vendor["status"] == new
                       else "invalid_account" if new == "APPROVED" and len(vendor["account_number"]) != 13 else "accepted")
            if outcome == "accepted":
                vendor["status"] = new
        outcomes[c["seq"]] = outcome
    left = Counter(services[s] for _, s in bookings)
    report = {v["id"]: (vendors.get(v["id"], {}).get("status"), requests[v["id"], "accepted"],
                        requests[v["id"], "vendor_not_approved"], left[v["id"]]) for v in t["vendor_profiles"]}
    return outcomes, report


@pytest.mark.parametrize("seed", [1, 2])
def test_bookings_statuses_and_deletions_in_one_order(spark, tmp_path, seed):
    rows = market(random.Random(seed), 160)
    t = make_tables(spark, **rows)
    folder = write_result(timeline.replay_bookings(t), str(tmp_path / "job"))
    outcomes, report = one_by_one(rows)
    got = spark.read.parquet(f"{folder}/outcomes")
    assert {r.seq: r.outcome for r in got.collect()} == outcomes and {"accepted", "has_bookings"} <= set(outcomes.values())
    after = load_tables(spark, f"{folder}/snapshot")
    assert {r[0]: tuple(r)[1:] for r in timeline.vendor_outlook(t, got, after).collect()} == report
    assert spark.read.parquet(f"{folder}/rejected").count() == sum(o != "accepted" for o in outcomes.values())


def gateway_log(rng):
    rows = []
    for seq in range(1, 120):
        i, status = rng.randrange(12), rng.choice(["success", "failed", "pending"])
        kind = rng.choice(["webhook", "verify_poll", "checkout_result"])
        if kind == "webhook":
            body = json.dumps({"tx_ref": f"tx{i}", "status": status}, separators=(",", ":"))
            key = b"k" if rng.random() < 0.8 else b"wrong"
            rows.append(log(seq, kind, body, signature=hmac.new(key, body.encode(), hashlib.sha256).hexdigest()))
        elif kind == "verify_poll":
            rows.append(log(seq, kind, {"paymentId": f"p{i}", "tx_ref": "t", "status": status}, actor=rng.choice(["u", "u", "x"])))
        else:
            rows.append(log(seq, kind, {"paymentId": f"p{i}", "ok": rng.choice([True, False, "yes"])}))
    return rows


def test_vendor_income_after_all_answers(spark, tmp_path):
    rng = random.Random(4)
    stored = [{"id": f"p{i}", "amount": float(rng.randint(-5, 90)), "status": rng.choice(["COMPLETED", "PENDING"]), "method": "CHAPA",
               "transaction_id": f"tx{i}" if i < 8 else None, "booking_id": f"b{i}", "user_id": "u", "recipient_id": f"uv{i % 4}", **TIMES}
              for i in range(10)]
    commands = gateway_log(rng)
    status, refused, confirmed = {p["id"]: p["status"] for p in stored}, 0, set()
    for c in commands:
        body = json.loads(c["body"])
        payment = body.get("paymentId") or next((p["id"] for p in stored if p["transaction_id"] == body["tx_ref"]), None)
        good = payment in status and not (c["kind"] == "verify_poll" and c["actor_user_id"] != "u") and body.get("ok") != "yes"
        if c["kind"] == "webhook":
            good = good and c["signature"] == hmac.new(b"k", c["body"].encode(), hashlib.sha256).hexdigest()
        refused += not good
        if good and c["kind"] == "checkout_result":
            status[payment] = status[payment] if body["ok"] else "FAILED"
        elif good:
            status[payment] = {"success": "COMPLETED", "pending": "PENDING"}.get(body["status"], "FAILED")
            confirmed |= {payment} if status[payment] == "COMPLETED" else set()
    want = {}
    for v in range(3):  # the fourth recipient is no vendor
        own = [p for p in stored if p["recipient_id"] == f"uv{v}"]
        was, now = ([p["status"] == "COMPLETED" for p in own], [status[p["id"]] == "COMPLETED" for p in own])
        if any(was) or any(now):
            want[f"v{v}"] = tuple(sum(p["amount"] for p, a, b in zip(own, was, now) if chosen(a, b)) for chosen in (
                lambda a, b: a, lambda a, b: b and not a, lambda a, b: a and not b, lambda a, b: b))
    t = make_tables(spark, payments=stored, request_log=commands, bookings=[booking(i, "c", "s") for i in range(10)],
                    vendor_profiles=[{"id": f"v{i}", "user_id": f"uv{i}", "business_name": "B", "service_type": "x", "status": "APPROVED"}
                                     for i in range(3)])
    folder = write_result(payments.apply_gateway_answers(t, "k"), str(tmp_path / "job"))
    income = payments.restated_income(t, spark.read.parquet(f"{folder}/outcomes"))
    assert {r.vendor_id: tuple(r)[1:] for r in income.select("vendor_id", "before", "gained", "lost", "after").collect()} == want
    after = load_tables(spark, f"{folder}/snapshot")
    assert {r.id: r.status for r in after.payments.collect()} == status
    assert {f"p{r.id[1:]}" for r in after.bookings.where("status = 'CONFIRMED'").collect()} == confirmed
    assert spark.read.parquet(f"{folder}/rejected").count() == refused


def test_chat_log_in_the_next_version(spark, tmp_path):
    message = {"content": "hi", "from_user_id": "a", "to_user_id": "b", "read": False, **TIMES}
    t = make_tables(
        spark, app_users=[user(u) for u in "abc"], chat_messages=[{"id": "m1", **message}, {"id": "m2", **message}],
        chat_threads=[{"id": "t1", "member_user_ids": ["a", "a", "b"], **TIMES}],
        request_log=[log(1, "send_message", {"content": "x", "toUserId": "b", "conversationId": "t1"}, actor="a", at=NOW),
                     log(2, "send_message", {"content": "x", "toUserId": "z"}, actor="a"), log(3, "read_receipt", {"messageId": "m1"}),
                     log(4, "read_receipt", {"messageId": "none"}), log(5, "start_conversation", {"vendorId": "a"}, actor="b")] * 2)
    folder = write_result(chat.apply_chat_log(t), str(tmp_path / "job"))
    got = {r[0]: tuple(r)[1:] for r in chat.chat_activity(load_tables(spark, f"{folder}/snapshot")).collect()}
    assert got == {"a": (2, 0, NOW), "b": (2, 2, NOW), "c": (0, 0, None)}
    refused = spark.read.parquet(f"{folder}/rejected").collect()
    assert {(r.seq, r.kind, r.outcome) for r in refused} == {(2, "send_message", "unknown_user"), (4, "read_receipt", "not_found")}


def written(spark, job, folder):
    """What a job of the catalogue leaves in its own new folder."""
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.glob("*"))
    rows = getattr(catalog, job)(spark, folder).collect()
    return rows, [str(p) for p in set(root.glob("*")) - before]


def test_approvals_send_payout_requests(spark, sf001):
    rows, folders = written(spark, "set_vendor_status", sf001)
    (out,) = [p for p in folders if "/set_vendor_status-" in p]
    approved = {r.seq for r in spark.read.parquet(f"{out}/outcomes").where("outcome = 'accepted' and kind = 'vendor_approve'").collect()}
    sent = spark.read.json(f"{out}/requests").collect()
    assert {r.seq for r in sent} == approved and approved and {r.split_value for r in sent} == {"0.9"}
    assert len(rows) == spark.read.parquet(f"{out}/outcomes").count()


def test_settlement_keeps_rejected_events(spark, sf001):
    _, folders = written(spark, "settle_payments", sf001)
    (out,) = [p for p in folders if "/settle_payments-" in p]
    t = load_tables(spark, sf001)
    events = payments.gateway_events(t, catalog.WEBHOOK_SECRET).where("outcome <> 'accepted'").count()
    forged = payments.verify_webhooks(t, catalog.WEBHOOK_SECRET).where("not authentic").count()
    assert spark.read.parquet(f"{out}/rejected").count() == events + forged and forged


def test_payout_report_stores_returned_accounts(spark, sf001):
    _, folders = written(spark, "payout_accounts", sf001)
    (out,) = [p for p in folders if "/subaccount_results-" in p]
    stored = load_tables(spark, f"{out}/snapshot").payout_subaccounts.count()
    accepted = spark.read.parquet(f"{out}/outcomes").where("outcome = 'accepted'").count()
    assert stored == load_tables(spark, sf001).payout_subaccounts.count() + accepted
