"""Streams against their batch twins: several micro-batches, duplicates that
arrive in later files, and a restart from the checkpoint halfway through."""

import datetime as dt
import hashlib
import hmac
import tempfile
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F
import pytest

from bazaar import catalog
from bazaar.plans import chat, payments
from bazaar.sources import commands as C
from bazaar.sources import versions
from bazaar.sources.tables import load_tables
from bazaar.streaming import common, streams
from bazaar.streaming.common import StreamFolders
from tables_kit import T0, log, make_tables, user

SECRET = catalog.WEBHOOK_SECRET
PARTS = 4


@pytest.fixture(scope="module")
def log_parts(sf001):
    """The request log cut into arrival-ordered files; each file also repeats a
    few rows of the previous one, as a late duplicate delivery."""
    log = pd.read_parquet(Path(sf001) / "request_log.parquet").sort_values("seq")
    chunks = [log.iloc[i::PARTS] for i in range(PARTS)]
    folder = Path(tempfile.mkdtemp(prefix="bazaar-log-parts-"))
    files = []
    for i, chunk in enumerate(chunks):
        if i:
            chunk = pd.concat([chunk, chunks[i - 1].head(20)])
        f = folder / f"part-{i}.parquet"
        chunk.to_parquet(f, index=False)
        files.append(f)
    return files


def run_in_two_starts(spark, files, start):
    """Run a stream over the first half of the files, stop, add the rest and
    restart from the same checkpoint."""
    landing = Path(tempfile.mkdtemp(prefix="bazaar-landing-"))
    folders = StreamFolders(tempfile.mkdtemp(prefix="bazaar-stream-"))
    for f in files[: PARTS // 2]:
        (landing / f.name).write_bytes(f.read_bytes())
    start(str(landing), folders)
    for f in files[PARTS // 2:]:
        (landing / f.name).write_bytes(f.read_bytes())
    start(str(landing), folders)
    return folders


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: str(r[0]))


def test_command_intake_equals_read_commands(spark, sf001, log_parts):
    folders = run_in_two_starts(spark, log_parts, lambda loc, fo: streams.command_intake(
        spark, loc, fo, files_per_batch=1))
    got = streams.intake_table(spark, folders)
    want = C.read_commands(load_tables(spark, sf001).request_log)
    assert got.count() == want.count()
    assert got.select("seq").distinct().count() == got.count()
    assert rows(got.select(*C.COMMAND_COLUMNS), "seq") == rows(want, "seq")


def test_payment_status_equals_batch(spark, sf001, log_parts):
    t = load_tables(spark, sf001)
    folders = run_in_two_starts(spark, log_parts, lambda loc, fo: streams.payment_status_stream(
        spark, loc, SECRET, fo, files_per_batch=1))
    got = {r.payment_id: (r.status, r.ever_completed, r.last_seq)
           for r in streams.payment_status_table(spark, t, folders).collect()}
    only_hooks = t.with_tables(request_log=t.request_log.where("kind = 'webhook'"))
    events = payments.gateway_events(only_hooks, SECRET)
    want = {r.payment_id: (r.status, r.ever_completed, r.last_seq)
            for r in payments.payment_states(events).collect()}
    assert got == want


def test_messages_equal_store_messages(spark, sf001, log_parts):
    t = load_tables(spark, sf001)
    folders = run_in_two_starts(spark, log_parts, lambda loc, fo: streams.message_stream(
        spark, t, loc, fo, files_per_batch=1))
    got = streams.message_table(spark, folders).select(*chat.MESSAGE_COLUMNS)
    want = chat.store_messages(t).outcomes.select(*chat.MESSAGE_COLUMNS)
    assert rows(got, "seq") == rows(want, "seq")


def test_read_receipts_equal_batch(spark, sf001, log_parts):
    t = load_tables(spark, sf001)
    folders = run_in_two_starts(spark, log_parts, lambda loc, fo: streams.receipt_stream(
        spark, t, loc, fo, files_per_batch=1))
    cols = ("message_id", "read", "last_seen", "receipts")
    got = streams.receipt_table(spark, folders).select(*cols)
    want = chat.apply_read_receipts(t).outcomes.select(*cols)
    assert rows(got, "message_id") == rows(want, "message_id")


def test_presence_equals_batch(spark, sf001, log_parts):
    t = load_tables(spark, sf001)
    folders = run_in_two_starts(spark, log_parts, lambda loc, fo: streams.presence_stream(
        spark, loc, fo, files_per_batch=1))
    cols = ("user_id", "is_online", "last_seq")
    got = streams.presence_table(spark, folders).select(*cols)
    want = chat.apply_presence_events(t).outcomes.select(*cols)
    assert rows(got, "user_id") == rows(want, "user_id")


def test_replayed_batch_is_written_once(spark, tmp_path):
    from bazaar.streaming.common import batch_writer, read_batches
    folder = str(tmp_path / "out")
    write = batch_writer((folder, None))
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "seq long, v string")
    write(batch, 0)
    write(batch, 0)
    write(batch.where("seq = 2"), 1)
    got = sorted((r.batch_id, r.seq) for r in read_batches(spark, folder, "seq long, v string")
                 .collect())
    assert got == [(0, 1), (0, 2), (1, 2)]


def test_merged_tables_apply_stream_state(spark, sf001, log_parts):
    t = load_tables(spark, sf001)
    folders = StreamFolders(tempfile.mkdtemp(prefix="bazaar-merge-"))
    landing = Path(tempfile.mkdtemp(prefix="bazaar-landing-"))
    for f in log_parts:
        (landing / f.name).write_bytes(f.read_bytes())
    streams.payment_status_stream(spark, str(landing), SECRET, folders)
    streams.presence_stream(spark, str(landing), folders)
    state = {r.payment_id: r.status for r in streams.payment_status_table(spark, t, folders).collect()}
    merged = {r.id: r.status for r in streams.merged_payments(spark, t, folders)
              .where(F.col("id").isin(list(state))).collect()}
    assert merged == state
    assert streams.merged_payments(spark, t, folders).count() == t.payments.count()
    confirmed = streams.merged_bookings(spark, t, folders).where("status = 'CONFIRMED'").count()
    assert confirmed >= t.bookings.where("status = 'CONFIRMED'").count()
    online = {r.user_id: r.is_online for r in streams.presence_table(spark, folders).collect()}
    users = {r.id: r.is_online for r in streams.merged_users(spark, t, folders).collect()}
    assert all(users[u] == v for u, v in online.items() if u in users)


def test_webhook_before_its_payment_counts_once_the_payment_is_stored(spark, tmp_path):
    """Signed webhooks, payments and the booking are made up for the test."""
    def hook(seq, tx, status, secret="k"):
        body = '{"tx_ref":"%s","status":"%s"}' % (tx, status)
        signature = hmac.new(secret.encode(), body.encode(), hashlib.sha256).hexdigest()
        return log(seq, "webhook", body, signature=signature, at=T0 + dt.timedelta(minutes=seq))

    def payment(pid, tx):
        return {"id": pid, "amount": 5.0, "status": "PENDING", "method": "CHAPA", "transaction_id": tx,
                "booking_id": "b1", "user_id": "u", "recipient_id": "v", "created_at": T0, "updated_at": T0}

    booking = {"id": "b1", "client_id": "c", "service_id": "s", "event_date": T0, "location": "x",
               "status": "PENDING", "created_at": T0, "updated_at": T0}
    hooks = [hook(1, "tx1", "success"), hook(2, "tx1", "cancelled"), hook(2, "tx1", "cancelled"),
             hook(3, "tx1", "success", secret="wrong"), hook(4, "tx2", "success")]
    make_tables(spark, request_log=hooks).request_log.write.parquet(str(tmp_path / "log"))
    folders = StreamFolders(str(tmp_path / "stream"))
    streams.payment_status_stream(spark, str(tmp_path / "log"), "k", folders)

    before = make_tables(spark, bookings=[booking])
    assert streams.payment_status_table(spark, before, folders).count() == 0
    after = make_tables(spark, bookings=[booking], payments=[payment("p1", "tx1")])
    assert [tuple(r) for r in streams.payment_status_table(spark, after, folders).collect()] == [
        ("p1", "FAILED", True, 2)]
    assert [(r.status, r.updated_at) for r in streams.merged_payments(spark, after, folders).collect()] == [
        ("FAILED", T0 + dt.timedelta(minutes=2))]
    assert [(r.status, r.updated_at) for r in streams.merged_bookings(spark, after, folders).collect()] == [
        ("CONFIRMED", T0 + dt.timedelta(minutes=1))]
    rejected = {r.seq: r.reason for r in streams.rejected_webhooks(spark, after, folders).collect()}
    assert rejected == {3: "unauthentic", 4: "not_found"}


def test_tables_are_current_after_every_batch(spark, sf001, log_parts):
    """The stream's own versions equal the snapshot with its final state applied, and the revenue equals theirs."""
    t = load_tables(spark, sf001)
    folders = run_in_two_starts(spark, log_parts, lambda loc, fo: streams.revenue_stream(
        spark, t, loc, SECRET, fo, files_per_batch=1))
    assert versions.latest_version(spark, folders.tables) > PARTS
    now = load_tables(spark, folders.tables, with_log=False)
    assert now.payments.exceptAll(streams.merged_payments(spark, t, folders)).count() == 0
    assert now.payments.count() == t.payments.count()
    assert now.bookings.select("id", "status").exceptAll(streams.merged_bookings(spark, t, folders).select("id", "status")).count() == 0
    want = now.payments.where("status = 'COMPLETED'").groupBy(F.year("created_at"), F.month("created_at")).agg(
        F.round(F.sum("amount"), 4), F.count("*"))
    assert [(*r[:2], pytest.approx(r[2], abs=1e-3), r[3]) for r in sorted(want.collect())] == sorted(
        map(tuple, streams.revenue_table(spark, folders).collect()))


def test_repeated_batch_leaves_tables_alone(spark, tmp_path):
    folders = StreamFolders(str(tmp_path))
    common.start_tables(make_tables(spark, app_users=[user("u1"), user("u2")]), folders)
    write = common.table_merger(folders, lambda t, batch, _: {"app_users": versions.write_table(
        streams.with_presence(t.app_users, batch), folders.tables, "app_users")})
    batch = spark.createDataFrame([("u1", True, 4, T0)], streams.PRESENCE_SCHEMA.replace("last_seq bigint", "last_seq int"))
    for _ in range(2):
        write(batch, 0)
        assert versions.latest_version(spark, folders.tables) == 2
    assert {r.id: r.is_online for r in load_tables(spark, folders.tables, with_log=False).app_users.collect()} == {"u1": True, "u2": False}
