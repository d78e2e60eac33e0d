"""Chat and presence from the request log, as batch jobs.

Each is the batch twin of a stream in `bazaar.streaming`: the per-row
checks are shared, and the stream's final table must equal the batch result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans.accounts import start_conversations
from bazaar.plans.common import JobResult, new_id, referenced
from bazaar.session import checkpointed
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables

MESSAGE_COLUMNS = ("seq", "outcome", "conversation_id", "from_user_id", "to_user_id", "content",
                   "created_at")


def check_messages(cmds: DataFrame, users: DataFrame, threads: DataFrame) -> DataFrame:
    """Outcome of each parsed send_message command (row-local plus lookups)."""
    known_users = users.select(F.col("id").alias("_uid"))
    c = (cmds.withColumn("conversation_id", C.ftext("conversationId"))
         .withColumn("to_user_id", C.ftext("toUserId"))
         .withColumn("content", C.ftext("content"))
         .join(known_users.select(F.col("_uid").alias("actor_user_id"),
                                  F.lit(True).alias("_from_ok")), "actor_user_id", "left")
         .join(known_users.select(F.col("_uid").alias("to_user_id"),
                                  F.lit(True).alias("_to_ok")), "to_user_id", "left")
         .join(threads.select(F.col("id").alias("conversation_id"),
                              F.lit(True).alias("_thread_ok")), "conversation_id", "left"))
    outcome = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_absent_or_null("content"), "missing_content"),
        (F.col("_from_ok").isNull() | F.col("_to_ok").isNull(), "unknown_user"),
        (F.col("conversation_id").isNotNull() & F.col("_thread_ok").isNull(),
         "unknown_conversation"))
    return c.withColumn("outcome", outcome).select(
        "seq", "outcome", "conversation_id", F.col("actor_user_id").alias("from_user_id"),
        "to_user_id", "content", F.col("received_at").alias("created_at"))


def message_rows(accepted: DataFrame) -> DataFrame:
    """New chat_messages rows (unread) for accepted sends."""
    return accepted.select(
        new_id("message", "seq").alias("id"), "content", "from_user_id", "to_user_id",
        "conversation_id", F.lit(None).cast("string").alias("event_planner_id"),
        F.lit(False).alias("read"), F.lit(None).cast("timestamp").alias("last_seen"),
        "created_at", F.col("created_at").alias("updated_at"))


def store_messages(t: Tables) -> JobResult:
    cmds = C.parse_commands(t.request_log, kinds=("send_message",),
                            fields=("conversationId", "content", "toUserId"))
    out = check_messages(cmds, t.app_users, t.chat_threads)
    new = message_rows(out.where(F.col("outcome") == "accepted"))
    return JobResult(out, t.with_tables(chat_messages=t.chat_messages.unionByName(new)))


def check_receipts(cmds: DataFrame, messages: DataFrame) -> DataFrame:
    """Outcome of each parsed read_receipt command."""
    named = messages if cmds.isStreaming else referenced(messages, "id", cmds,
                                                         C.ftext("messageId"))
    c = (cmds.withColumn("message_id", C.ftext("messageId"))
         .join(named.select(F.col("id").alias("message_id"), F.lit(True).alias("_found")),
               "message_id", "left"))
    outcome = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_missing("messageId"), "missing_fields"),
        (F.col("_found").isNull(), "not_found"))
    return c.withColumn("outcome", outcome).select("seq", "received_at", "message_id", "outcome")


def receipt_state(accepted: DataFrame) -> DataFrame:
    """Per message: read, last_seen (time of the highest-seq receipt), receipts."""
    return (accepted.groupBy("message_id")
            .agg(F.lit(True).alias("read"), F.max_by("received_at", "seq").alias("last_seen"),
                 F.count_distinct("seq").alias("receipts")))


def apply_read_receipts(t: Tables) -> JobResult:
    cmds = C.parse_commands(t.request_log, kinds=("read_receipt",),
                            fields=("messageId",))
    checked = check_receipts(cmds, t.chat_messages)
    state = receipt_state(checked.where(F.col("outcome") == "accepted"))
    messages = (t.chat_messages.join(state.select(F.col("message_id").alias("id"),
                                                  F.col("last_seen").alias("_seen")), "id", "left")
                .withColumn("read", F.when(F.col("_seen").isNotNull(), F.lit(True))
                            .otherwise(F.col("read")))
                .withColumn("last_seen", F.coalesce("_seen", "last_seen"))
                .withColumn("updated_at", F.coalesce("_seen", "updated_at"))
                .select(*t.chat_messages.columns))
    return JobResult(state.withColumn("outcome", F.lit("accepted")), t.with_tables(chat_messages=messages),
                     refused=checked.where("outcome <> 'accepted'"), changes=checked)


def apply_chat_log(t: Tables) -> JobResult:
    """New threads, messages and read receipts together: seq, kind and outcome of each thread and message.

    All checks look at the stored threads and messages, so the three kinds don't affect each other.
    """
    opened, sent, seen = start_conversations(t), store_messages(t), apply_read_receipts(t)
    sends = checkpointed(sent.outcomes)
    messages = seen.tables.chat_messages.unionByName(message_rows(sends.where("outcome = 'accepted'")))
    outcomes = opened.outcomes.select("seq", F.lit("start_conversation").alias("kind"), "outcome").union(
        sends.select("seq", F.lit("send_message"), "outcome"))
    refused = outcomes.where("outcome <> 'accepted'").union(seen.rejected.select("seq", F.lit("read_receipt"), "outcome"))
    return JobResult(outcomes, t.with_tables(chat_threads=opened.tables.chat_threads, chat_messages=messages), refused=refused)


def chat_activity(t: Tables) -> DataFrame:
    """Threads, unread messages and the time of the last message of every user."""
    zero = F.lit(0).cast("long")
    threads = (t.chat_threads.select(F.explode(F.array_distinct("member_user_ids")).alias("user_id"))
               .groupBy("user_id").agg(F.count("*").alias("threads")))
    received = t.chat_messages.groupBy(F.col("to_user_id").alias("user_id")).agg(
        F.count_if(~F.col("read")).alias("unread"), F.max("created_at").alias("last_at"))
    sent = t.chat_messages.groupBy(F.col("from_user_id").alias("user_id")).agg(F.max("created_at").alias("sent_at"))
    return (t.app_users.select(F.col("id").alias("user_id")).join(threads, "user_id", "left")
            .join(received, "user_id", "left").join(sent, "user_id", "left")
            .select("user_id", F.coalesce("threads", zero).alias("threads"), F.coalesce("unread", zero).alias("unread"),
                    F.greatest("last_at", "sent_at").alias("last_message_at")))


def presence_state(events: DataFrame) -> DataFrame:
    """Per user: online when the highest-seq event is a connect."""
    return (events.groupBy(F.col("actor_user_id").alias("user_id"))
            .agg((F.max_by("kind", "seq") == "connect").alias("is_online"),
                 F.max("seq").alias("last_seq"), F.max_by("received_at", "seq").alias("last_at")))


def presence_events(log: DataFrame) -> DataFrame:
    return (log.where(F.col("kind").isin("connect", "disconnect")
                      & F.col("actor_user_id").isNotNull())
            .select("seq", "kind", "actor_user_id", "received_at"))


def apply_presence_events(t: Tables) -> JobResult:
    # Duplicate deliveries share a seq and kind, so max_by and max are unchanged by them.
    state = presence_state(presence_events(t.request_log))
    last = state.select(F.col("user_id").alias("id"), F.col("is_online").alias("_online"), "last_at")
    users = (t.app_users.join(last, "id", "left")
             .withColumn("is_online", F.coalesce("_online", "is_online"))
             .withColumn("updated_at", F.coalesce("last_at", "updated_at"))
             .select(*t.app_users.columns))
    return JobResult(state.withColumn("outcome", F.lit("accepted")), t.with_tables(app_users=users))


# ------------------------------------------------------------ reference SQL (DuckDB)

APPLY_PRESENCE_EVENTS_SQL = """
SELECT actor_user_id AS user_id, arg_max(kind, seq) = 'connect' AS is_online, max(seq) AS last_seq
FROM request_log
WHERE kind IN ('connect', 'disconnect') AND actor_user_id IS NOT NULL
GROUP BY actor_user_id
"""
