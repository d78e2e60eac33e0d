"""The replay of a log of many kinds against a loop that applies one command at a time.

All accounts, addresses and commands are made up from a seeded generator.
"""

import datetime as dt
import json
import random

from bazaar.plans.replay import replay_request_log
from bazaar.sources.sinks import write_snapshot
from bazaar.sources.tables import load_tables
from tables_kit import T0, log, make_tables, user

NOW = dt.datetime(2026, 11, 5, 15, 0)
TIMES = {"created_at": T0, "updated_at": T0}


def mixed_market(rng, commands):
    """Clients c0-c4, planner p0 and vendors v0-v4 with users uc0.., up0, uv0.., and a mixed log."""
    people = [f"uc{i}" for i in range(5)] + ["up0"] + [f"uv{i}" for i in range(5)]
    emails = [f"{u}@m.test" for u in people] + [f"new{i}@m.test" for i in range(40)]
    rows = []
    for seq in range(1, commands):
        kind = rng.choice(["book"] * 6 + ["vendor_approve", "vendor_suspend", "delete_vendor", "delete_vendor"] * 2 + [
            "delete_client", "delete_planner", "register", "import_client", "patch_user", "patch_vendor_admin", "send_message",
            "start_conversation", "subaccount_result", "pay", "pay", "client_block", "patch_client", "read_receipt", "checkout_result"])
        actor, i, body = rng.choice(people), rng.randrange(6), None
        target = {"delete_client": f"c{i}", "delete_planner": "p0", "client_block": f"c{i}", "patch_client": f"c{i}", "patch_user": actor}.get(kind, f"v{i}")
        if kind == "book":
            body = {"serviceId": f"s{i}", "serviceTierId": f"t{i}", "location": "x", "selectedTier": "GOLD", "eventDate": "2026-12-01"}
        elif kind in ("register", "import_client"):
            body = {"email": rng.choice(emails).upper(), "firstName": "A", "lastName": "B"}
        elif kind == "patch_user":
            body = {"email": rng.choice(emails)}
        elif kind == "patch_vendor_admin":
            body = {"email": rng.choice(emails), "isActive": rng.random() < 0.6}
        elif kind == "send_message":
            body = {"content": "x", "toUserId": rng.choice(people)}
        elif kind == "start_conversation":
            body = {"vendorId": rng.choice(people)}
        elif kind == "subaccount_result":
            body = {"vendorId": rng.choice([None, f"v{i}"]), "subaccountId": f"a{rng.randrange(12)}"}
        elif kind == "pay":
            b = rng.randrange(5)
            actor, body = f"uc{b}", {"amount": 5, "vendorId": f"v{b}", "bookingId": f"b{b}"}
        elif kind == "client_block":
            body = {"blocked": rng.random() < 0.5}
        elif kind == "patch_client":
            body = {"isActive": rng.random() < 0.5}
        elif kind == "read_receipt":
            body = {"messageId": f"m{i}"}
        elif kind == "checkout_result":
            body = {"paymentId": f"q{i}", "ok": True}
        rows.append(log(seq, kind, body, actor=actor, target=target, at=NOW))
    return {
        "app_users": [user(u, email=f"{u}@m.test") for u in people],
        "member_profiles": [{"id": f"c{i}", "user_id": f"uc{i}", "kind": "CLIENT"} for i in range(5)]
        + [{"id": "p0", "user_id": "up0", "kind": "EVENT_PLANNER"}],
        "vendor_profiles": [{"id": f"v{i}", "user_id": f"uv{i}", "business_name": "B", "service_type": "x", "account_number": "1" * 13,
                             "status": rng.choice(["APPROVED", "SUSPENDED"])} for i in range(5)],
        "offered_services": [{"id": f"s{i}", "name": "S", "description": "", "base_price": 1.0, "category": "c", "vendor_id": f"v{i}", **TIMES}
                             for i in range(5)],
        "service_tiers": [{"id": f"t{i}", "service_id": f"s{i}", "tier": "GOLD", "price": 1.0, **TIMES} for i in range(5)],
        "bookings": [{"id": f"b{i}", "client_id": f"c{i}", "service_id": f"s{i}", "event_date": NOW, "location": "x", "status": "PENDING", **TIMES}
                     for i in range(2)],
        "payments": [{"id": f"q{i}", "amount": 1.0, "status": "PENDING", "method": "CHAPA", "user_id": f"uc{i}", "recipient_id": f"uv{i}", **TIMES}
                     for i in range(5)],
        "chat_messages": [{"id": f"m{i}", "content": "x", "from_user_id": f"uc{i}", "to_user_id": f"uv{i}", "read": False, **TIMES} for i in range(5)],
        "request_log": rows}


def one_by_one(t):
    users = {u["id"]: {"email": u["email"], "blocked": False} for u in t["app_users"]}
    clients = {p["id"]: p["user_id"] for p in t["member_profiles"] if p["kind"] == "CLIENT"}
    planners, vendors = {"p0": "up0"}, {v["id"]: {**v, "account": None} for v in t["vendor_profiles"]}
    bookings = [(b["id"], b["client_id"], b["service_id"]) for b in t["bookings"]]
    paid = {p["id"]: (p["user_id"], p["recipient_id"]) for p in t["payments"]}
    messages = {m["id"]: (m["from_user_id"], m["to_user_id"]) for m in t["chat_messages"]}
    accounts, platform, outcomes = set(), False, {}

    def free(email, by=None):
        return all(u["email"].lower() != email.lower() for i, u in users.items() if i != by)

    for c in sorted(t["request_log"], key=lambda r: r["seq"]):
        kind, target, actor, body, done = c["kind"], c["target_id"], c["actor_user_id"], json.loads(c["body"] or "{}"), "accepted"
        client = next((i for i, u in clients.items() if u == actor), None)
        vendor = vendors.get(target)
        if kind == "book":
            owner = vendors.get("v" + body["serviceId"][1:])
            done = ("service_not_found" if not owner else "vendor_not_approved" if owner["status"] != "APPROVED"
                    else "no_client" if client is None else done)
            if done == "accepted":
                bookings.append((None, client, body["serviceId"]))
        elif kind in ("vendor_approve", "vendor_suspend"):
            new = "APPROVED" if kind == "vendor_approve" else "SUSPENDED"
            done = "not_found" if not vendor else f"already_{new.lower()}" if vendor["status"] == new else done
            if vendor:
                vendor["status"] = new
        elif kind.startswith("delete"):
            if kind == "delete_vendor":
                done = "not_found" if not vendor else "has_bookings" if any(s[1:] == target[1:] for *_, s in bookings) else done
                gone = vendors.pop(target)["user_id"] if done == "accepted" else None
            else:
                gone = (clients if kind == "delete_client" else planners).pop(target, None)
                done = "accepted" if gone else "not_found"
            if gone:
                del users[gone]
                bookings = [b for b in bookings if b[1] in clients]
                paid, messages = ({i: pair for i, pair in rows.items() if gone not in pair} for rows in (paid, messages))
        elif kind in ("register", "import_client"):
            done = done if free(body["email"]) else "email_taken"
            if done == "accepted":
                users[c["seq"]] = {"email": body["email"], "blocked": False}
        elif kind == "patch_user":
            done = "not_found" if target not in users else done if free(body["email"], target) else "email_taken"
            if done == "accepted":
                users[target]["email"] = body["email"]
        elif kind == "patch_vendor_admin":
            done = "not_found" if not vendor else done if free(body["email"], vendor["user_id"]) else "email_taken"
            if done == "accepted":
                users[vendor["user_id"]]["email"] = body["email"]
                vendor["status"] = "APPROVED" if body["isActive"] else "SUSPENDED"
        elif kind == "send_message":
            done = done if {actor, body["toUserId"]} <= set(users) else "unknown_user"
        elif kind == "start_conversation":
            done = done if {actor, body["vendorId"]} <= set(users) else "not_found"
        elif kind == "subaccount_result":
            v, account = body["vendorId"], body["subaccountId"]
            done = ("vendor_not_found" if v and v not in vendors else "admin_exists" if not v and platform
                    else "duplicate_account" if account in accounts else done)
            if done == "accepted":
                accounts.add(account)
                if v:
                    vendors[v]["account"] = account
                platform = platform or not v
        elif kind == "pay":
            booked = next((b for b in bookings if b[0] == body["bookingId"]), None)
            done = ("no_client" if client is None else "booking_not_found" if booked is None
                    else "accounts_missing" if not (platform and vendors[body["vendorId"]]["account"]) else done)
        elif kind in ("client_block", "patch_client"):
            done = done if target in clients else "not_found"
            if done == "accepted":
                users[clients[target]]["blocked"] = body["blocked"] if kind == "client_block" else not body["isActive"]
        elif kind == "read_receipt":
            done = done if body["messageId"] in messages else "not_found"
        elif kind == "checkout_result":
            done = done if body["paymentId"] in paid else "not_found"
        outcomes[c["seq"]] = done
    return outcomes, users, vendors, bookings


def test_mixed_log_in_one_order(spark, tmp_path):
    rows = mixed_market(random.Random(11), 220)
    outcomes, users, vendors, bookings = one_by_one(rows)
    assert any(c["kind"] == "delete_vendor" and outcomes[c["seq"]] == "accepted" for c in rows["request_log"])
    before = write_snapshot(make_tables(spark, **rows), str(tmp_path / "before"), include_log=True)
    result = replay_request_log(load_tables(spark, before), "k", str(tmp_path / "next"))
    got = {r.seq: r.outcome for r in result.outcomes.collect()}
    kinds = {c["seq"]: c["kind"] for c in rows["request_log"]}
    assert [(s, kinds[s], got.get(s), o) for s, o in outcomes.items() if got.get(s) != o] == []
    after = load_tables(spark, str(tmp_path / "next"), with_log=False)
    assert sorted((r.email, r.is_blocked) for r in after.app_users.collect()) == sorted((u["email"], u["blocked"]) for u in users.values())
    assert {r.id: r.status for r in after.vendor_profiles.collect()} == {i: v["status"] for i, v in vendors.items()}
    assert after.bookings.count() == len(bookings)
