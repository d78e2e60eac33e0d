"""Plain-Python versions of the change jobs: each command applied one at a
time, in seq order, to in-memory dictionaries. The Spark jobs must agree with
them on the same tables."""

from __future__ import annotations

import hashlib
import hmac
import json
import math
import re
from pathlib import Path

import pandas as pd

MISSING = object()


def load(path: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(path) / f"{name}.parquet")


def records(path: str, name: str) -> list[dict]:
    df = load(path, name).astype(object)
    df = df.where(pd.notna(df), None)
    return df.to_dict("records")


def commands(path: str, kinds) -> list[dict]:
    log = load(path, "request_log")
    log = log[log["kind"].isin(kinds)].drop_duplicates("seq").sort_values("seq")
    log = log.astype(object).where(pd.notna(log), None)
    out = []
    for row in log.to_dict("records"):
        body = row["body"]
        obj = None
        if body is not None:
            try:
                value = json.loads(body)
                obj = value if isinstance(value, dict) else None
            except ValueError:
                obj = None
        row["obj"] = obj
        out.append(row)
    return out


def get(obj, key):
    if obj is None or key not in obj:
        return MISSING
    return obj[key]


def falsy(v, zero=True, false=True) -> bool:
    if v is MISSING or v is None or v == "" and isinstance(v, str):
        return True
    if zero and isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0:
        return True
    if false and v is False:
        return True
    return False


def text(v):
    """A JSON value as text (JSON spelling for numbers and booleans)."""
    if v is MISSING or v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v) if not isinstance(v, float) else repr(v)


def leading_int(v):
    m = re.match(r"[+-]?[0-9]+", text(v) or "")
    return int(m.group(0)) if m else None


def to_fixed(x: float, d: int) -> float:
    """Half away from zero on the exact binary value."""
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(x).quantize(Decimal(1).scaleb(-d), rounding=ROUND_HALF_UP))


def valid_account(s) -> bool:
    return isinstance(s, str) and re.fullmatch(r"[0-9]{13}", s) is not None and len(s) == 13


# ------------------------------------------------------------ jobs

def register_users(path):
    users = records(path, "app_users")
    taken = {u["email"].lower() for u in users if u["email"] is not None}
    out = {}
    for c in commands(path, ("register",)):
        o = c["obj"]
        if o is None:
            out[c["seq"]] = ("malformed", None, None, None)
            continue
        email = text(get(o, "email"))
        role_v = get(o, "role")
        role = "CLIENT" if falsy(role_v) else text(role_v)
        if falsy(get(o, "email")) or falsy(get(o, "firstName")) or falsy(get(o, "lastName")):
            outcome = "missing_fields"
        elif role not in ("ADMIN", "EVENT_PLANNER", "VENDOR", "CLIENT"):
            outcome = "invalid_role"
        elif role == "VENDOR" and any(falsy(get(o, k)) for k in
                                      ("businessName", "serviceType", "accountNumber", "tinNumber")):
            outcome = "missing_vendor_fields"
        elif email.lower() in taken:
            outcome = "email_taken"
        else:
            outcome = "accepted"
            taken.add(email.lower())
        kind = role if outcome == "accepted" and role != "ADMIN" else None
        out[c["seq"]] = (outcome, email, role, kind)
    return out


def patch_users(path):
    users = {u["id"]: dict(u) for u in records(path, "app_users")}
    profiles = {(p["kind"], p["id"]): p["user_id"] for p in records(path, "member_profiles")}
    out = {}
    for c in commands(path, ("patch_user", "patch_planner", "patch_client")):
        o, kind = c["obj"], c["kind"]
        if kind == "patch_user":
            uid = c["target_id"] if c["target_id"] in users else None
        else:
            pk = "EVENT_PLANNER" if kind == "patch_planner" else "CLIENT"
            puid = profiles.get((pk, c["target_id"]))
            uid = puid if puid in users else None
        if o is None:
            out[c["seq"]] = ("malformed", uid)
            continue
        if kind == "patch_user":
            actor = users.get(c["actor_user_id"])
            if not (c["actor_user_id"] == c["target_id"] or (actor and actor["role"] == "ADMIN")):
                out[c["seq"]] = ("forbidden", uid)
                continue
            if all(falsy(get(o, k)) for k in ("email", "firstName", "lastName", "phone")):
                out[c["seq"]] = ("empty_patch", uid)
                continue
            if c["target_id"] not in users:
                out[c["seq"]] = ("not_found", None)
                continue
        elif (("EVENT_PLANNER" if kind == "patch_planner" else "CLIENT"), c["target_id"]) \
                not in profiles:
            out[c["seq"]] = ("not_found", None)
            continue
        email = None
        if kind in ("patch_user", "patch_planner") and not falsy(get(o, "email")):
            email = text(get(o, "email"))
            if any(v["email"] is not None and v["email"].lower() == email.lower() and k != uid
                   for k, v in users.items()):
                out[c["seq"]] = ("email_taken", uid)
                continue
        out[c["seq"]] = ("accepted", uid)
        if email is not None and uid in users:
            users[uid]["email"] = email
    return out


def set_vendor_status(path):
    vendors = {v["id"]: dict(v) for v in records(path, "vendor_profiles")}
    out = {}
    for c in commands(path, ("vendor_approve", "vendor_suspend", "vendor_set_status")):
        v = vendors.get(c["target_id"])
        kind = c["kind"]
        if kind == "vendor_approve":
            if v is None:
                outcome = "not_found"
            elif v["status"] == "APPROVED":
                outcome = "already_approved"
            elif not valid_account(v["account_number"]):
                outcome = "invalid_account"
            else:
                outcome = "accepted"
                v["status"] = "APPROVED"
        elif kind == "vendor_suspend":
            if v is None:
                outcome = "not_found"
            elif v["status"] == "SUSPENDED":
                outcome = "already_suspended"
            else:
                outcome = "accepted"
                v["status"] = "SUSPENDED"
        else:
            o = c["obj"]
            status = text(get(o, "status")) if o is not None else None
            if o is None:
                outcome = "malformed"
            elif status not in ("PENDING_APPROVAL", "APPROVED", "SUSPENDED"):
                outcome = "invalid_status"
            elif v is None:
                outcome = "not_found"
            else:
                outcome = "accepted"
                v["status"] = status
        out[c["seq"]] = (outcome, v["status"] if v is not None else None)
    return out


def moderate_users(path):
    users = {u["id"]: dict(u) for u in records(path, "app_users")}
    targets = {("client", p["id"]): p["user_id"] for p in records(path, "member_profiles")
               if p["kind"] == "CLIENT"}
    targets.update({("vendor", v["id"]): v["user_id"] for v in records(path, "vendor_profiles")})
    out = {}
    for c in commands(path, ("client_block", "vendor_block", "client_report", "vendor_report")):
        o = c["obj"]
        prefix, action = c["kind"].split("_")
        uid = targets.get((prefix, c["target_id"]))
        if o is None:
            outcome = "malformed"
        elif action == "block" and not isinstance(get(o, "blocked"), bool):
            outcome = "invalid_input"
        elif action == "report" and falsy(get(o, "reason"), zero=False, false=False):
            outcome = "invalid_input"
        elif uid is None:
            outcome = "not_found"
        else:
            outcome = "accepted"
            u = users.setdefault(uid, {"is_blocked": None, "is_reported": None})
            if action == "block":
                u["is_blocked"] = get(o, "blocked")
            else:
                u["is_reported"] = True
        u = users.get(uid) if uid is not None else None
        out[c["seq"]] = (outcome, uid, u["is_blocked"] if u else None,
                         (bool(u["is_reported"]) if u else None))
    return out


def delete_accounts(path):
    clients = {p["id"]: p["user_id"] for p in records(path, "member_profiles") if p["kind"] == "CLIENT"}
    planners = {p["id"]: p["user_id"] for p in records(path, "member_profiles")
                if p["kind"] == "EVENT_PLANNER"}
    vendors = {v["id"]: v["user_id"] for v in records(path, "vendor_profiles")}
    services = {s["id"]: s["vendor_id"] for s in records(path, "offered_services")}
    bookings = [(b["client_id"], services.get(b["service_id"])) for b in records(path, "bookings")]
    out = {}
    for c in commands(path, ("delete_client", "delete_vendor", "delete_planner")):
        table = {"delete_client": clients, "delete_planner": planners,
                 "delete_vendor": vendors}[c["kind"]]
        tid = c["target_id"]
        if tid not in table:
            out[c["seq"]] = ("not_found", None)
            continue
        if c["kind"] == "delete_vendor" and any(v == tid for _, v in bookings):
            out[c["seq"]] = ("has_bookings", table[tid])
            continue
        out[c["seq"]] = ("accepted", table[tid])
        uid = table.pop(tid)
        if c["kind"] == "delete_client":
            bookings = [b for b in bookings if b[0] != tid]
        for other in (clients, planners, vendors):
            for k in [k for k, u in other.items() if u == uid]:
                other.pop(k)
    return out


def admit_feedback(path):
    clients = {p["user_id"]: p["id"] for p in records(path, "member_profiles") if p["kind"] == "CLIENT"}
    bookings = {b["id"]: b for b in records(path, "bookings")}
    services = {s["id"]: s["vendor_id"] for s in records(path, "offered_services")}
    users = {v["id"]: v["user_id"] for v in records(path, "vendor_profiles")}
    seen = {(f["from_user_id"], f["booking_id"]) for f in records(path, "feedback")}
    out = {}
    for c in commands(path, ("review",)):
        o = c["obj"]
        if o is None:
            out[c["seq"]] = ("malformed",) + (None,) * 6
            continue
        rating = leading_int(get(o, "rating"))
        b = bookings.get(text(get(o, "bookingId")))
        cid = clients.get(c["actor_user_id"])
        if falsy(get(o, "bookingId")) or falsy(get(o, "rating")):
            outcome = "missing_fields"
        elif rating is None or not 1 <= rating <= 5:
            outcome = "invalid_rating"
        elif cid is None:
            outcome = "no_client"
        elif b is None:
            outcome = "not_found"
        elif b["client_id"] != cid:
            outcome = "forbidden"
        elif b["status"] != "COMPLETED":
            outcome = "not_completed"
        elif (c["actor_user_id"], b["id"]) in seen:
            outcome = "duplicate"
        else:
            outcome = "accepted"
            seen.add((c["actor_user_id"], b["id"]))
        vendor = services.get(b["service_id"]) if b else None
        out[c["seq"]] = (outcome, rating, b["id"], c["actor_user_id"], users.get(vendor), vendor, cid) if outcome == "accepted" \
            else (outcome,) + (None,) * 6
    return out


def gateway_status(s: str) -> str:
    s = s.lower()
    return {"success": "COMPLETED", "failed": "FAILED", "fail": "FAILED",
            "pending": "PENDING"}.get(s, "FAILED")


def settle_payments(path, secret):
    payments = {p["id"]: dict(p) for p in records(path, "payments")}
    by_tx = {}
    for p in sorted(payments.values(), key=lambda p: p["id"]):
        if p["transaction_id"] is not None:
            by_tx.setdefault(p["transaction_id"], p["id"])
    bookings = {b["id"]: dict(b) for b in records(path, "bookings")}
    state = {}
    for c in commands(path, ("webhook", "verify_poll")):
        o = c["obj"]
        if c["kind"] == "webhook":
            sig = hmac.new(secret.encode(), (c["body"] or "").encode(), hashlib.sha256).hexdigest()
            if c["body"] is None or c["signature"] != sig:
                continue
            if falsy(get(o, "tx_ref")):
                continue
            pid = by_tx.get(text(get(o, "tx_ref")))
            if pid is None or get(o, "status") in (MISSING, None):
                continue
        else:
            if falsy(get(o, "paymentId")) or falsy(get(o, "tx_ref")):
                continue
            pid = text(get(o, "paymentId"))
            p = payments.get(pid)
            if p is None or p["user_id"] != c["actor_user_id"]:
                continue
            if get(o, "status") in (MISSING, None):
                continue
        new = gateway_status(text(get(o, "status")))
        s = state.setdefault(pid, {"status": None, "ever": False})
        s["status"] = new
        s["ever"] = s["ever"] or new == "COMPLETED"
    out = {}
    for pid, s in state.items():
        bid = payments[pid]["booking_id"]
        b = bookings.get(bid) if bid is not None else None
        if bid is None:
            bstatus = None
        elif b is None:
            bstatus = None
        elif b["status"] == "PENDING" and s["ever"]:
            bstatus = "CONFIRMED"
        else:
            bstatus = b["status"]
        out[pid] = (s["status"], s["ever"], bid, bstatus)
    return out


def presence(path):
    state = {}
    for c in commands(path, ("connect", "disconnect")):
        if c["actor_user_id"] is None:
            continue
        state[c["actor_user_id"]] = (c["kind"] == "connect", c["seq"])
    return state


def receipts(path):
    messages = {m["id"] for m in records(path, "chat_messages")}
    state = {}
    for c in commands(path, ("read_receipt",)):
        o = c["obj"]
        if o is None or falsy(get(o, "messageId")):
            continue
        mid = text(get(o, "messageId"))
        if mid not in messages:
            continue
        prev = state.get(mid, (None, 0))
        state[mid] = (c["received_at"], prev[1] + 1)
    return state


def isnan(x) -> bool:
    return isinstance(x, float) and math.isnan(x)


def read_commands(path):
    bodyless = {"connect", "disconnect", "vendor_approve", "vendor_suspend", "delete_client",
                "delete_vendor", "delete_planner"}
    out = {}
    for c in commands(path, set(load(path, "request_log")["kind"])):
        if c["kind"] in bodyless:
            out[c["seq"]] = ("ok", None)
        elif c["body"] is None:
            out[c["seq"]] = ("missing", None)
        elif c["obj"] is None:
            out[c["seq"]] = ("malformed", None)
        else:
            out[c["seq"]] = ("ok", sorted(c["obj"]))
    return out


def create_accounts(path):
    taken = {u["email"].lower() for u in records(path, "app_users")}
    out = {}
    for c in commands(path, ("import_client", "import_planner")):
        o = c["obj"]
        if o is None:
            out[c["seq"]] = ("malformed", None, None, None)
            continue
        email = text(get(o, "email"))
        if c["kind"] == "import_client":
            missing = any(get(o, k) in (MISSING, None) for k in ("email", "firstName", "lastName"))
        else:
            missing = any(falsy(get(o, k), zero=False, false=False) for k in ("email", "name"))
        if missing:
            out[c["seq"]] = ("missing_fields", email, None, None)
        elif email.lower() in taken:
            out[c["seq"]] = ("email_taken", email, None, None)
        else:
            taken.add(email.lower())
            if c["kind"] == "import_client":
                out[c["seq"]] = ("accepted", email, text(get(o, "firstName")),
                                 text(get(o, "lastName")))
            else:
                out[c["seq"]] = ("accepted", email, text(get(o, "name")), "")
    return out


def start_conversations(path):
    users = {u["id"] for u in records(path, "app_users")}
    out = {}
    for c in commands(path, ("start_conversation",)):
        o = c["obj"]
        if o is None:
            out[c["seq"]] = ("malformed", None)
        elif falsy(get(o, "vendorId"), zero=False, false=False):
            out[c["seq"]] = ("missing_fields", None)
        elif c["actor_user_id"] not in users or text(get(o, "vendorId")) not in users:
            out[c["seq"]] = ("not_found", None)
        else:
            out[c["seq"]] = ("accepted", sorted([c["actor_user_id"], text(get(o, "vendorId"))]))
    return out


def patch_vendors(path):
    vendors = {v["id"]: dict(v) for v in records(path, "vendor_profiles")}
    users = {u["id"]: dict(u) for u in records(path, "app_users")}
    out = {}
    for c in commands(path, ("patch_vendor_planner", "patch_vendor_admin")):
        o = c["obj"]
        v = vendors.get(c["target_id"])
        if o is None:
            out[c["seq"]] = ("malformed", None, None, None)
            continue
        if v is None:
            out[c["seq"]] = ("not_found", None, None, None)
            continue
        planner = c["kind"] == "patch_vendor_planner"
        if planner and all(falsy(get(o, k)) for k in ("businessName", "description", "serviceType")):
            out[c["seq"]] = ("empty_patch", None, None, None)
            continue
        if not planner and not falsy(get(o, "email")):
            email = text(get(o, "email")).lower()
            if any(u["email"] is not None and u["email"].lower() == email and k != v["user_id"]
                   for k, u in users.items()):
                out[c["seq"]] = ("email_taken", None, None, None)
                continue
            if v["user_id"] in users:
                users[v["user_id"]]["email"] = text(get(o, "email"))
        for key, col in (("businessName", "business_name"), ("serviceType", "service_type")):
            if not falsy(get(o, key)):
                v[col] = text(get(o, key))
        if not planner and isinstance(get(o, "isActive"), bool):
            v["status"] = "APPROVED" if get(o, "isActive") else "SUSPENDED"
        out[c["seq"]] = ("accepted", v["business_name"], v["service_type"], v["status"])
    return out


def _event_date(v):
    import datetime as dt
    s = text(v) or ""
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
        try:
            return dt.datetime.fromisoformat(s)
        except ValueError:
            return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}:\d{2})?", s)
    if not m:
        return None
    try:
        frac = re.sub(r"\.(\d{1,6})\d*", lambda x: "." + x.group(1).ljust(6, "0"), m.group(2))
        when = dt.datetime.fromisoformat(f"{m.group(1)}T{frac}{(m.group(3) or '').replace('Z', '+00:00')}")
    except ValueError:
        return None
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return when


def admit_bookings(path):
    services = {s["id"]: s for s in records(path, "offered_services")}
    vendors = {v["id"]: v for v in records(path, "vendor_profiles")}
    tiers = {t["id"]: t for t in records(path, "service_tiers")}
    clients = {p["user_id"]: p["id"] for p in records(path, "member_profiles") if p["kind"] == "CLIENT"}
    out = {}
    for c in commands(path, ("book",)):
        o = c["obj"]
        if o is None:
            out[c["seq"]] = ("malformed",) + (None,) * 6
            continue
        s = services.get(text(get(o, "serviceId")))
        tier = tiers.get(text(get(o, "serviceTierId")))
        when = _event_date(get(o, "eventDate"))
        today = pd.Timestamp(c["received_at"]).tz_convert("UTC").tz_localize(None).normalize()
        if any(falsy(get(o, k)) for k in ("serviceId", "eventDate", "location", "selectedTier",
                                          "serviceTierId")):
            outcome = "missing_fields"
        elif s is None:
            outcome = "service_not_found"
        elif vendors.get(s["vendor_id"], {}).get("status") != "APPROVED":
            outcome = "vendor_not_approved"
        elif tier is None or tier["service_id"] != s["id"]:
            outcome = "tier_not_found"
        elif when is None:
            outcome = "invalid_date"
        elif pd.Timestamp(when) < today:
            outcome = "past_date"
        elif c["actor_user_id"] not in clients:
            outcome = "no_client"
        elif get(o, "selectedTier") not in ("BRONZE", "SILVER", "GOLD", "PLATINUM"):
            outcome = "invalid_tier"
        else:
            outcome = "accepted"
        attendees = None if falsy(get(o, "attendees")) else leading_int(get(o, "attendees"))
        out[c["seq"]] = (outcome, clients[c["actor_user_id"]], s["id"], tier["id"], o["selectedTier"], when, attendees) \
            if outcome == "accepted" else (outcome,) + (None,) * 6
    return out


def admit_payments(path):
    import numpy as np
    clients = {p["user_id"]: p["id"] for p in records(path, "member_profiles") if p["kind"] == "CLIENT"}
    bookings = {b["id"]: b for b in records(path, "bookings")}
    services = {s["id"]: s for s in records(path, "offered_services")}
    vendors = {v["id"]: v for v in records(path, "vendor_profiles")}
    has_admin = any(s["type"] == "ADMIN" for s in records(path, "payout_subaccounts"))
    out = {}
    for c in commands(path, ("pay",)):
        o = c["obj"]
        if o is None:
            out[c["seq"]] = ("malformed",) + (None,) * 8
            continue
        cid = clients.get(c["actor_user_id"])
        b = bookings.get(text(get(o, "bookingId")))
        svc = services.get(b["service_id"]) if b else None
        amount = get(o, "amount")
        if any(falsy(get(o, k), false=False) for k in ("amount", "vendorId", "bookingId")):
            outcome = "missing_fields"
        elif cid is None:
            outcome = "no_client"
        elif b is None:
            outcome = "booking_not_found"
        elif b["client_id"] != cid:
            outcome = "forbidden"
        elif svc is None or svc["vendor_id"] != text(get(o, "vendorId")):
            outcome = "wrong_vendor"
        elif vendors.get(svc["vendor_id"], {}).get("subaccount_id") is None or not has_admin:
            outcome = "accounts_missing"
        elif isinstance(amount, bool) or not isinstance(amount, (int, float)):
            outcome = "invalid_amount"
        else:
            outcome = "accepted"
        text_amount = (np.format_float_positional(float(amount), trim="-")
                       if outcome == "accepted" else None)
        out[c["seq"]] = (outcome, text_amount, amount, svc["vendor_id"], cid, c["actor_user_id"], vendors[svc["vendor_id"]]["user_id"],
                         amount * 0.1, amount * 0.9) if outcome == "accepted" else (outcome,) + (None,) * 8
    return out


def reconcile(path, secret):
    payments = {p["id"]: p for p in records(path, "payments")}
    by_tx = {}
    for p in sorted(payments.values(), key=lambda p: p["id"]):
        if p["transaction_id"] is not None:
            by_tx.setdefault(p["transaction_id"], p["id"])
    out = {}
    for c in commands(path, ("webhook", "verify_poll")):
        o = c["obj"]
        status = get(o, "status") if o is not None else MISSING
        if c["kind"] == "webhook":
            sig = hmac.new(secret.encode(), (c["body"] or "").encode(), hashlib.sha256).hexdigest()
            if c["body"] is None or c["signature"] != sig:
                continue
            pid = by_tx.get(text(get(o, "tx_ref"))) if o is not None else None
            if o is None or falsy(get(o, "tx_ref")):
                res = ("missing_fields", None)
            elif pid is None:
                res = ("not_found", None)
            elif status in (MISSING, None):
                res = ("missing_status", pid)
            else:
                res = ("accepted", pid)
        else:
            pid = text(get(o, "paymentId")) if o is not None else None
            p = payments.get(pid)
            if o is None or falsy(get(o, "paymentId")) or falsy(get(o, "tx_ref")):
                res = ("missing_fields", None)
            elif p is None:
                res = ("not_found", None)
            elif p["user_id"] != c["actor_user_id"]:
                res = ("forbidden", pid)
            elif status in (MISSING, None):
                res = ("missing_status", pid)
            else:
                res = ("accepted", pid)
        new = gateway_status(text(status)) if res[0] == "accepted" else None
        out[c["seq"]] = (*res, new)
    return out
