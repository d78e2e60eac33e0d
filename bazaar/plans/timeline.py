"""Vendor status changes, booking requests and account deletions in one order.

These commands depend on each other: a suspended vendor takes no bookings, a booked vendor can't be
deleted, and deleting its clients frees it again. Yet no loop over the log is needed, as the
questions can be answered one after the other for all commands at once:

1. When does each client disappear? At the first command that deletes it.
2. Which status does a vendor have at a booking request? The last one set before it.
3. Which requests would pass while the vendor exists? They, and the stored bookings, each
   protect the vendor from their own seq until their client disappears.
4. When does each vendor disappear? At the first command that deletes it while no booking protects it.
5. Commands for a vendor or by a client that has disappeared fail.

A user is taken to have one profile only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.sequence import running
from bazaar.plans.accounts import cascade_delete, set_vendor_status
from bazaar.plans.bookings import admit_bookings
from bazaar.plans.common import JobResult, referenced
from bazaar.session import checkpointed
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables

#: Checks of a command's own body, which come before any look at the tables.
BODY_CHECKS = ("malformed", "missing_fields", "invalid_status")


def vendors_gone(t: Tables, deletions: DataFrame, bookings: DataFrame, clients_gone: DataFrame) -> DataFrame:
    """(vendor_id, vendor_gone): the first deletion of each vendor that no booking prevents.

    deletions: vendor_id, seq. bookings: vendor_id, client_id, seq from which they exist.
    Every booking counts +1 from its seq and -1 from its client's end; the running sum per
    vendor says at each deletion how many are left.
    """
    held = (bookings.join(deletions.select("vendor_id").distinct(), "vendor_id", "left_semi")
            .join(clients_gone, "client_id", "left"))
    steps = held.select("vendor_id", F.explode(F.array_compact(F.array(
        F.struct("seq", F.lit(1).alias("delta")),
        F.when(F.col("client_gone").isNotNull(), F.struct(F.col("client_gone").alias("seq"), F.lit(-1).alias("delta"))))))
        .alias("step")).select("vendor_id", "step.*").groupBy("vendor_id", "seq").agg(F.sum("delta").alias("delta"))
    asked = deletions.select("vendor_id", "seq", F.lit(0).cast("long").alias("delta"), F.lit(True).alias("deletes"))
    swept = running(steps.withColumn("deletes", F.lit(False)).unionByName(asked), "vendor_id", "seq", {"left": "delta"}, how="sum")
    return swept.where("deletes and left = 0").groupBy("vendor_id").agg(F.min("seq").alias("vendor_gone"))


def replay_bookings(t: Tables) -> JobResult:
    """Apply all three kinds of commands in seq order: seq, kind, outcome and vendor_id of each.

    Kinds: vendor_approve, vendor_suspend, vendor_set_status, book, delete_client, delete_vendor.
    """
    asked = checkpointed(C.parse_commands(t.request_log, ("delete_client", "delete_vendor")).select("seq", "kind", "target_id"))
    clients = t.clients.select(F.col("id").alias("target_id"), "user_id")
    leaving = asked.where("kind = 'delete_client'").join(clients, "target_id", "left")
    clients_gone = checkpointed(leaving.where("user_id is not null").groupBy(F.col("target_id").alias("client_id"))
                                .agg(F.min("seq").alias("client_gone")))

    statuses = set_vendor_status(t).outcomes.withColumnRenamed("target_id", "vendor_id").transform(checkpointed)
    changes = statuses.where("outcome = 'accepted'").select("vendor_id", "seq", F.col("status_after").alias("status"))
    booked = admit_bookings(t, changes)
    # A client that is gone has no profile any more, which is checked before the tier's name.
    late = F.col("seq") > F.col("client_gone")
    requests = checkpointed(booked.outcomes.withColumn("client_id", F.col("actor_client_id")).join(clients_gone, "client_id", "left")
                            .withColumn("outcome", F.when(late & F.col("outcome").isin("accepted", "invalid_tier"), F.lit("no_client"))
                                        .otherwise(F.col("outcome"))).select("seq", "outcome", "vendor_id", "client_id"))

    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), "user_id")
    closing = asked.where("kind = 'delete_vendor'").withColumnRenamed("target_id", "vendor_id").join(vendors, "vendor_id", "left")
    known = closing.where("user_id is not null").select("vendor_id", "seq")
    services = t.offered_services.select(F.col("id").alias("service_id"), "vendor_id").join(known, "vendor_id", "left_semi")
    stored = t.bookings.select("client_id", "service_id").join(services, "service_id").select(
        "vendor_id", "client_id", F.lit(-1).cast("long").alias("seq"))
    new = requests.where("outcome = 'accepted'").select("vendor_id", "client_id", "seq")
    gone = checkpointed(vendors_gone(t, known, stored.union(new), clients_gone))

    def deleted(commands: DataFrame, key: str, end: DataFrame, at: str, before: str) -> DataFrame:
        outcome = (F.when(F.col("user_id").isNull() | (F.col("seq") > F.col(at)), F.lit("not_found"))
                   .when(F.col("seq") == F.col(at), F.lit("accepted")).otherwise(F.lit(before)))
        return commands.join(end, key, "left").withColumn("outcome", outcome)

    def without_gone_vendors(commands: DataFrame, missing: str) -> DataFrame:
        fails = (F.col("seq") > F.col("vendor_gone")) & ~F.col("outcome").isin(*BODY_CHECKS)
        return commands.join(gone, "vendor_id", "left").withColumn(
            "outcome", F.when(fails, F.lit(missing)).otherwise(F.col("outcome")))

    columns = ["seq", "kind", "outcome", "vendor_id"]
    no_vendor: Column = F.lit(None).cast("string").alias("vendor_id")
    client_ends = deleted(leaving.withColumnRenamed("target_id", "client_id"), "client_id", clients_gone, "client_gone", "accepted")
    vendor_ends = deleted(closing, "vendor_id", gone, "vendor_gone", "has_bookings")
    outcomes = checkpointed(
        without_gone_vendors(statuses, "not_found").select(columns)
        .union(without_gone_vendors(requests.withColumn("kind", F.lit("book")), "service_not_found").select(columns))
        .union(client_ends.select("seq", "kind", "outcome", no_vendor)).union(vendor_ends.select(columns)))

    accepted = outcomes.where("outcome = 'accepted'")
    last = (changes.join(accepted.select("seq"), "seq", "left_semi").groupBy(F.col("vendor_id").alias("id"))
            .agg(F.max_by("status", "seq").alias("_last")))
    profiles = (t.vendor_profiles.join(last, "id", "left").withColumn("status", F.coalesce("_last", "status"))
                .select(*t.vendor_profiles.columns))
    made = booked.changes.join(accepted.select("seq"), "seq", "left_semi").select(*t.bookings.columns)
    after = t.with_tables(vendor_profiles=profiles, bookings=t.bookings.unionByName(made))
    removed = (client_ends.select("seq", "kind", F.col("client_id").alias("target_id"), "user_id")
               .union(vendor_ends.select("seq", "kind", F.col("vendor_id").alias("target_id"), "user_id")))
    return JobResult(outcomes, cascade_delete(after, removed.join(accepted, "seq", "left_semi")))


def vendor_outlook(before: Tables, outcomes: DataFrame, after: Tables) -> DataFrame:
    """Last status, booking requests and remaining bookings of each vendor of `before`.

    status is null for a deleted vendor. outcomes: of `replay_bookings`; after: its tables.
    """
    requests = outcomes.where("kind = 'book'").groupBy("vendor_id").agg(
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "vendor_not_approved").alias("not_approved"))
    services = after.offered_services.select(F.col("id").alias("service_id"), "vendor_id")
    bookings = after.bookings.groupBy("service_id").agg(F.count("*").alias("n")).join(services, "service_id").groupBy(
        "vendor_id").agg(F.sum("n").alias("bookings"))
    status = after.vendor_profiles.select(F.col("id").alias("vendor_id"), "status")
    zero = F.lit(0).cast("long")
    return (before.vendor_profiles.select(F.col("id").alias("vendor_id")).join(status, "vendor_id", "left")
            .join(requests, "vendor_id", "left").join(bookings, "vendor_id", "left")
            .select("vendor_id", "status", *[F.coalesce(c, zero).alias(c) for c in ("accepted", "not_approved", "bookings")]))
