"""Small hand-built snapshots for edge-case tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from bazaar.sources.tables import SCHEMAS, SNAPSHOT_TABLES, Tables

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)


def frame(spark, name, rows):
    schema = SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def make_tables(spark, **rows) -> Tables:
    frames = {n: frame(spark, n, rows.get(n, [])) for n in SNAPSHOT_TABLES}
    return Tables(**frames, request_log=frame(spark, "request_log", rows.get("request_log", [])))


def user(uid, role="CLIENT", email=None, created=T0, **extra):
    return {"id": uid, "email": email or f"{uid}@example.test", "first_name": uid.upper(),
            "last_name": "Doe", "role": role, "is_blocked": False, "is_reported": False,
            "is_online": False, "created_at": created, "updated_at": created, **extra}


def log(seq, kind, body=None, actor=None, target=None, at=T0, signature=None, channel="http"):
    if isinstance(body, (dict, list)):
        body = json.dumps(body, separators=(",", ":"))
    return {"seq": seq, "received_at": at, "channel": channel, "kind": kind,
            "actor_user_id": actor, "target_id": target, "signature": signature, "body": body}
