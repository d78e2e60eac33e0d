"""Structured Streaming jobs over the request log.

Each stream shares its per-row checks with a batch twin in `bazaar.plans`,
and its final table equals the twin's result over the same log:

- command intake: typed command table plus quarantine (twin: read_commands)
- payment status: gateway webhooks -> per-payment state (twin: settle_payments)
- messages: chat sends -> stored messages and rejections (twin: store_messages)
- read receipts: per-message read state (twin: apply_read_receipts)
- presence: per-user online flag (twin: apply_presence_events)

Order is by `seq`, not arrival: keyed state keeps the highest-seq value, so a
late event is applied but never overwrites a newer one. Duplicate deliveries
share a seq and are dropped by streaming deduplication on seq (kept in the
state store for the life of the stream, since a copy can arrive at any time),
or are harmless where the state is idempotent (max_by, bool_or, max).

Streams that change stored rows take the tables they start from and publish a new version of
them after each batch (`StreamFolders.tables`), in which only files with changed rows are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.plans import chat
from bazaar.plans.common import referenced
from bazaar.plans.payments import hmac_sha256_hex
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables
from bazaar.sources.versions import rewrite_rows
from bazaar.streaming.common import (StreamFolders, batch_writer, in_turn, latest_per_key, log_stream,
                                     read_batches, run, start_tables, table_merger)


# ------------------------------------------------------------ command intake

INTAKE_SCHEMA = ("seq bigint, received_at timestamp, channel string, kind string, "
                 "actor_user_id string, target_id string, status string, fields array<string>")


def command_intake(spark: SparkSession, location: str, folders: StreamFolders,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Deduplicated, typed command table and a quarantine, restartable."""
    stream = log_stream(spark, location, files_per_batch).dropDuplicates(["seq"])
    typed = C.parse_commands(stream, dedupe=False).select(*C.COMMAND_COLUMNS)
    writer = typed.writeStream.foreachBatch(batch_writer(
        (folders.output("commands"), None),
        (folders.output("quarantine"), lambda b: b.where(F.col("status") != "ok")
         .select("seq", "kind", "received_at", "status"))))
    return run(writer, folders.checkpoint("intake"), "append", available_now)


def intake_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_batches(spark, folders.output("commands"), INTAKE_SCHEMA).drop("batch_id")


# ------------------------------------------------------------ payment status
# The stream keeps its state by tx_ref and never looks at payments. They are
# matched when a table is read, so a webhook that came before its payment was
# stored counts as soon as the payment is there, also after a restart.

STATUS_SCHEMA = ("tx_ref string, latest struct<seq:bigint,received_at:timestamp,status:string>, "
                 "completed struct<seq:bigint,received_at:timestamp>")
WEBHOOK_SCHEMA = "seq bigint, received_at timestamp, outcome string, tx_ref string, status string, new_status string"


def tx_lookup(payments: DataFrame) -> DataFrame:
    """tx_ref -> payment id (the lowest when several payments share a tx_ref)."""
    return (payments.where(F.col("transaction_id").isNotNull())
            .groupBy(F.col("transaction_id").alias("tx_ref"))
            .agg(F.min("id").alias("payment_id")))


def checked_webhooks(hooks: DataFrame, secret: str) -> DataFrame:
    """Per webhook: tx_ref, mapped status and the first check that it fails by itself."""
    authentic = F.coalesce(F.col("signature") == hmac_sha256_hex(secret, F.col("body")),
                           F.lit(False))
    outcome = C.first_failure(
        (~F.col("authentic"), "unauthentic"),
        (F.coalesce(C.fstring("tx_ref"), F.lit("")) == "", "missing_fields"),
        (C.fstring("status").isNull(), "missing_status"))
    return (_parse_stream(hooks, ("tx_ref", "status")).withColumn("authentic", authentic)
            .select("seq", "received_at", outcome.alias("outcome"), C.fstring("tx_ref").alias("tx_ref"),
                    C.fstring("status").alias("status"),
                    X.gateway_status(C.fstring("status")).alias("new_status")))


def _parse_stream(stream: DataFrame, fields) -> DataFrame:
    """Typed commands from a stream that deduplicates on its own."""
    return C.parse_commands(stream, fields=fields, dedupe=False)


def payment_status_stream(spark: SparkSession, location: str, secret: str, folders: StreamFolders,
                          files_per_batch: int | None = None, available_now: bool = True,
                          t: Tables | None = None):
    """Gateway state per tx_ref from the webhook stream, in update mode.

    The state is the latest status by seq and the first completion, which repeated
    deliveries don't change. `webhook_stream` runs beside it and keeps the rejected ones.
    With `t`, payments and bookings are brought up to date after each batch.
    """
    hooks = log_stream(spark, location, files_per_batch).where(F.col("kind") == "webhook")
    state = (checked_webhooks(hooks, secret).where(F.col("outcome") == "accepted")
             .groupBy("tx_ref")
             .agg(F.max(F.struct("seq", "received_at", F.col("new_status").alias("status"))).alias("latest"),
                  F.min(F.when(F.col("new_status") == "COMPLETED", F.struct("seq", "received_at")))
                  .alias("completed")))
    start_tables(t, folders)
    writer = batch_writer((folders.output("payment_state"), None))
    if t is not None:
        writer = in_turn(writer, table_merger(folders, _payment_merger(folders)))
    run(state.writeStream.foreachBatch(writer), folders.checkpoint("payment_state"), "update", available_now)
    webhook_stream(spark, location, secret, folders, files_per_batch, available_now)


def _payment_merger(folders: StreamFolders):
    def merge(t: Tables, states: DataFrame, batch_id: int) -> dict:
        known = referenced(t.payments, "transaction_id", states, F.col("tx_ref"))
        matched = states.join(tx_lookup(known), "tx_ref").persist()
        try:
            # What each payment was before this batch, kept once, and before the new version appears.
            before = t.payments.select(F.col("id").alias("payment_id"), "created_at", "amount", F.col("status").alias("old_status"))
            batch_writer((folders.output("status_changes"), None))(
                matched.select("payment_id", F.col("latest.status").alias("new_status")).join(before, "payment_id"), batch_id)
            paid = t.payments.join(matched.where("completed is not null").select(F.col("payment_id").alias("id")), "id", "left_semi")
            return {
                "payments": rewrite_rows(t.payments, folders.tables, "payments", matched.select(F.col("payment_id").alias("id")),
                                         lambda payments: with_statuses(payments, matched)),
                "bookings": rewrite_rows(t.bookings, folders.tables, "bookings", paid.select(F.col("booking_id").alias("id")),
                                         lambda bookings: with_confirmed(bookings, t.payments, matched))}
        finally:
            matched.unpersist()
    return merge


def webhook_stream(spark: SparkSession, location: str, secret: str, folders: StreamFolders,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Every distinct webhook with the first check that it fails by itself; see `rejected_webhooks`."""
    hooks = log_stream(spark, location, files_per_batch).where(F.col("kind") == "webhook")
    events = checked_webhooks(hooks.dropDuplicates(["seq"]), secret)
    run(events.writeStream.foreachBatch(batch_writer((folders.output("webhooks"), None))),
        folders.checkpoint("webhooks"), "append", available_now)


def _matched_states(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    updates = read_batches(spark, folders.output("payment_state"), STATUS_SCHEMA)
    return latest_per_key(updates, "tx_ref").join(tx_lookup(t.payments), "tx_ref")


def payment_status_table(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    return _matched_states(spark, t, folders).select(
        "payment_id", "latest.status", F.col("completed").isNotNull().alias("ever_completed"),
        F.col("latest.seq").alias("last_seq"))


def rejected_webhooks(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    """Webhooks that changed nothing, with the first check that each fails."""
    checked = read_batches(spark, folders.output("webhooks"), WEBHOOK_SCHEMA)
    unmatched = (F.col("outcome").isin("accepted", "missing_status") & F.col("payment_id").isNull())
    return (checked.join(tx_lookup(t.payments), "tx_ref", "left")
            .withColumn("outcome", F.when(unmatched, F.lit("not_found")).otherwise(F.col("outcome")))
            .where(F.col("outcome") != "accepted").select("seq", F.col("outcome").alias("reason"), "tx_ref", "status"))


# ------------------------------------------------------------ revenue
# Monthly totals are kept as those of the tables at the start plus what each batch adds and takes back.

REVENUE_SCHEMA = "year int, month int, total double, payments bigint"
CHANGE_SCHEMA = "payment_id string, new_status string, created_at timestamp, amount double, old_status string"


def _monthly_totals(payments: DataFrame, sign) -> DataFrame:
    """Sums by month of creation, each payment counted `sign` times."""
    return payments.groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month")).agg(
        F.sum(F.col("amount") * sign).alias("total"), F.sum(sign).cast("long").alias("payments"))


def revenue_stream(spark: SparkSession, t: Tables, location: str, secret: str, folders: StreamFolders,
                   files_per_batch: int | None = None, available_now: bool = True):
    """`payment_status_stream` with its tables, and the completed revenue of `t` by month beside it."""
    start = t.payments.where("status = 'COMPLETED'")
    batch_writer((folders.output("revenue_start"), None))(_monthly_totals(start, F.lit(1)), 0)
    payment_status_stream(spark, location, secret, folders, files_per_batch, available_now, t)


def revenue_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    """Completed revenue per month (UTC) of the payments' creation, as of the last batch."""
    changes = read_batches(spark, folders.output("status_changes"), CHANGE_SCHEMA)
    step = (F.col("new_status") == "COMPLETED").cast("int") - (F.col("old_status") == "COMPLETED").cast("int")
    start = read_batches(spark, folders.output("revenue_start"), REVENUE_SCHEMA).drop("batch_id")
    return (start.unionByName(_monthly_totals(changes, step)).groupBy("year", "month")
            .agg(F.round(F.sum("total"), 4).alias("total"), F.sum("payments").alias("payments")).where("payments > 0"))


# ------------------------------------------------------------ messages

MESSAGE_SCHEMA = ("seq bigint, outcome string, conversation_id string, from_user_id string, "
                  "to_user_id string, content string, created_at timestamp")


def message_stream(spark: SparkSession, t: Tables, location: str, folders: StreamFolders,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Chat sends -> outcome rows, stored (unread) messages and rejections."""
    sends = (log_stream(spark, location, files_per_batch)
             .where(F.col("kind") == "send_message").dropDuplicates(["seq"]))
    parsed = _parse_stream(sends, ("conversationId", "content", "toUserId"))
    checked = chat.check_messages(parsed, t.app_users, t.chat_threads)
    writer = checked.writeStream.foreachBatch(batch_writer(
        (folders.output("message_outcomes"), None),
        (folders.output("messages"), lambda b: chat.message_rows(
            b.where(F.col("outcome") == "accepted"))),
        (folders.output("rejected_messages"), lambda b: b.where(F.col("outcome") != "accepted"))))
    return run(writer, folders.checkpoint("messages"), "append", available_now)


def message_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return read_batches(spark, folders.output("message_outcomes"), MESSAGE_SCHEMA).drop("batch_id")


# ------------------------------------------------------------ read receipts

RECEIPT_SCHEMA = "message_id string, read boolean, last_seen timestamp, receipts bigint, last_seq bigint"


def receipt_stream(spark: SparkSession, t: Tables, location: str, folders: StreamFolders,
                   files_per_batch: int | None = None, available_now: bool = True, merge: bool = False):
    """Per-message read state from receipts, in update mode, plus rejections.

    With `merge`, chat messages are brought up to date after each batch."""
    receipts = (log_stream(spark, location, files_per_batch)
                .where(F.col("kind") == "read_receipt").dropDuplicates(["seq"]))
    checked = chat.check_receipts(_parse_stream(receipts, ("messageId",)), t.chat_messages)
    state = (checked.where(F.col("outcome") == "accepted").groupBy("message_id")
             .agg(F.lit(True).alias("read"), F.max_by("received_at", "seq").alias("last_seen"),
                  F.count(F.lit(1)).alias("receipts"), F.max("seq").alias("last_seq")))
    start_tables(t if merge else None, folders)
    writer = batch_writer((folders.output("receipt_state"), None))
    if merge:
        writer = in_turn(writer, table_merger(folders, lambda now, batch, _: {"chat_messages": rewrite_rows(
            now.chat_messages, folders.tables, "chat_messages", batch.select(F.col("message_id").alias("id")),
            lambda messages: with_receipts(messages, batch))}))
    run(state.writeStream.foreachBatch(writer), folders.checkpoint("receipt_state"), "update", available_now)
    rejected = checked.where(F.col("outcome") != "accepted")
    run(rejected.writeStream.foreachBatch(batch_writer((folders.output("rejected_receipts"), None))),
        folders.checkpoint("rejected_receipts"), "append", available_now)


def receipt_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    updates = read_batches(spark, folders.output("receipt_state"), RECEIPT_SCHEMA)
    return latest_per_key(updates, "message_id").select(
        "message_id", "read", "last_seen", "receipts")


# ------------------------------------------------------------ presence

PRESENCE_SCHEMA = "user_id string, is_online boolean, last_seq bigint, last_at timestamp"


def presence_stream(spark: SparkSession, location: str, folders: StreamFolders,
                    files_per_batch: int | None = None, available_now: bool = True, t: Tables | None = None):
    """Per-user online flag: the highest-seq connect or disconnect wins.

    With `t`, its users are brought up to date after each batch."""
    state = chat.presence_state(chat.presence_events(log_stream(spark, location, files_per_batch)))
    start_tables(t, folders)
    writer = batch_writer((folders.output("presence"), None))
    if t is not None:
        writer = in_turn(writer, table_merger(folders, lambda now, batch, _: {"app_users": rewrite_rows(
            now.app_users, folders.tables, "app_users", batch.select(F.col("user_id").alias("id")),
            lambda users: with_presence(users, batch))}))
    return run(state.writeStream.foreachBatch(writer), folders.checkpoint("presence"), "update", available_now)


def presence_table(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    updates = read_batches(spark, folders.output("presence"), PRESENCE_SCHEMA)
    return latest_per_key(updates, "user_id").select("user_id", "is_online", "last_seq")


# ------------------------------------------------------------ merged tables
# A snapshot with the state of the whole stream applied, newest state per key winning.
# This also covers rows that were stored after the stream had seen their events.

def with_statuses(payments: DataFrame, states: DataFrame) -> DataFrame:
    """Payments with the latest status of `states` (payment_id, latest)."""
    state = states.select(F.col("payment_id").alias("id"), "latest")
    return (payments.join(state, "id", "left")
            .withColumn("status", F.coalesce("latest.status", "status"))
            .withColumn("updated_at", F.coalesce("latest.received_at", "updated_at"))
            .select(*payments.columns))


def with_confirmed(bookings: DataFrame, payments: DataFrame, states: DataFrame) -> DataFrame:
    """Bookings, PENDING ones confirmed by the first completion of any of their payments."""
    links = payments.where(F.col("booking_id").isNotNull()).select(F.col("id").alias("payment_id"), "booking_id")
    confirmed = (states.where(F.col("completed").isNotNull()).join(links, "payment_id")
                 .groupBy(F.col("booking_id").alias("id")).agg(F.min("completed").alias("completed")))
    confirms = F.col("completed").isNotNull() & (F.col("status") == "PENDING")
    return (bookings.join(confirmed, "id", "left")
            .withColumn("updated_at", F.when(confirms, F.col("completed.received_at"))
                        .otherwise(F.col("updated_at")))
            .withColumn("status", F.when(confirms, F.lit("CONFIRMED")).otherwise(F.col("status")))
            .select(*bookings.columns))


def merged_payments(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    return with_statuses(t.payments, _matched_states(spark, t, folders))


def merged_bookings(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    return with_confirmed(t.bookings, t.payments, _matched_states(spark, t, folders))


def with_receipts(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Messages marked as read where `receipts` (message_id, last_seen) has them."""
    seen = receipts.select(F.col("message_id").alias("id"), F.col("last_seen").alias("_seen"))
    return (messages.join(seen, "id", "left")
            .withColumn("read", F.when(F.col("_seen").isNotNull(), F.lit(True)).otherwise(F.col("read")))
            .withColumn("last_seen", F.coalesce("_seen", "last_seen"))
            .withColumn("updated_at", F.coalesce("_seen", "updated_at"))
            .select(*messages.columns))


def merged_messages(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    """Stored messages plus streamed sends, with streamed read receipts applied."""
    sent = read_batches(spark, folders.output("messages"), ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in t.chat_messages.schema.fields))
    return with_receipts(t.chat_messages.unionByName(sent.select(*t.chat_messages.columns)), receipt_table(spark, folders))


def with_presence(users: DataFrame, states: DataFrame) -> DataFrame:
    """Users with the online flags of `states` (user_id, is_online, last_at)."""
    online = states.select(F.col("user_id").alias("id"), F.col("is_online").alias("_online"), "last_at")
    return (users.join(online, "id", "left")
            .withColumn("is_online", F.coalesce("_online", "is_online"))
            .withColumn("updated_at", F.coalesce("last_at", "updated_at"))
            .select(*users.columns))


def merged_users(spark: SparkSession, t: Tables, folders: StreamFolders) -> DataFrame:
    return with_presence(t.app_users, latest_per_key(read_batches(spark, folders.output("presence"), PRESENCE_SCHEMA), "user_id"))
