"""Replay the whole request log, every kind of command in one order of seq.

Each job applies its own kinds in order. What ties the kinds together is settled before the jobs run:

- Deletions. When a row disappears, later commands mustn't find it. `without_removed` spoils
  its id in those commands, so each job rejects them by its usual checks.
- Emails. Registrations, imports, edits and deletions claim and free addresses in one sequence.
- Vendor statuses. Bookings and status commands see the status as of their seq, whoever set it.
- Payout accounts. A payment request sees those that the gateway had returned before it.

A vendor can only be deleted while nothing is booked, and what is booked depends on statuses, these on
accepted edits, and those on emails that deletions free. So this part repeats until the vendors'
deletions stay the same. Every round settles at least the next of them, since effects only
reach later commands; without deletions of vendors there is one round.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans import accounts, bookings, chat, payments, payouts, reviews
from bazaar.plans.common import JobResult
from bazaar.plans.timeline import vendors_gone
from bazaar.session import checkpoint_root, checkpointed
from bazaar.sources import commands as C
from bazaar.sources.sinks import write_snapshot
from bazaar.sources.tables import Tables

#: Body fields that name stored rows.
ID_FIELDS = ("serviceId", "serviceTierId", "vendorId", "bookingId", "paymentId", "toUserId", "messageId")


def _end_of(table: DataFrame, **owners: DataFrame) -> DataFrame:
    """(id, gone) of the rows that disappear with the first of their owners. owners: column -> (id, gone)."""
    lost = [table.select("id", column).join(ends.withColumnRenamed("id", column), column).select("id", "gone")
            for column, ends in owners.items()]
    return reduce(DataFrame.union, lost).groupBy("id").agg(F.min("gone").alias("gone"))


def removed_rows(t: Tables, removed: DataFrame) -> dict[str, DataFrame]:
    """(id, gone) of all rows that disappear with the users of `removed` (user_id, seq), by table."""
    users = removed.groupBy(F.col("user_id").alias("id")).agg(F.min("seq").alias("gone"))
    members, vendors = _end_of(t.member_profiles, user_id=users), _end_of(t.vendor_profiles, user_id=users)
    services = _end_of(t.offered_services, vendor_id=vendors)
    booked = checkpointed(_end_of(t.bookings, client_id=members, service_id=services))
    return {"app_users": users, "member_profiles": members, "vendor_profiles": vendors, "offered_services": services,
            "service_tiers": _end_of(t.service_tiers, service_id=services), "bookings": booked,
            "payments": _end_of(t.payments, user_id=users, recipient_id=users, client_id=members, vendor_id=vendors, booking_id=booked),
            "feedback": _end_of(t.feedback, from_user_id=users, to_user_id=users, vendor_id=vendors, client_id=members, booking_id=booked),
            "chat_messages": _end_of(t.chat_messages, from_user_id=users, to_user_id=users, event_planner_id=members)}


def without_removed(log: DataFrame, gone: dict[str, DataFrame]) -> DataFrame:
    """The log with ids spoilt in the commands that came after the rows they name had disappeared."""
    ends = reduce(DataFrame.union, gone.values())
    named = C.parse_commands(log, fields=ID_FIELDS, dedupe=False).select("seq", F.explode(F.array_distinct(F.array_compact(
        F.array("actor_user_id", "target_id", *[C.ftext(f) for f in ID_FIELDS])))).alias("id"))
    # A command names a few rows at most.
    late = named.join(ends, "id").where(F.col("seq") > F.col("gone")).groupBy("seq").agg(F.collect_set("id").alias("_lost"))

    def spoilt(column: str):
        return F.when(F.col("_lost").isNull(), F.col(column)).otherwise(F.aggregate(
            "_lost", F.col(column), lambda text, lost: F.replace(text, lost, F.concat(lost, F.lit(" removed")))))

    columns = {c: spoilt(c) if c in ("actor_user_id", "target_id", "body") else F.col(c) for c in log.columns}
    return log.join(late, "seq", "left").select(*[value.alias(c) for c, value in columns.items()])


def _deletions(t: Tables) -> DataFrame:
    """seq, kind, target_id and, for known targets, user_id of the commands that delete accounts."""
    kinds = {"delete_client": t.clients, "delete_planner": t.planners, "delete_vendor": t.vendor_profiles}
    targets = reduce(DataFrame.union, [table.select(F.lit(kind).alias("kind"), F.col("id").alias("target_id"), "user_id")
                                       for kind, table in kinds.items()])
    asked = t.request_log.where(F.col("kind").isin(*kinds)).select("seq", "kind", "target_id")
    return checkpointed(asked.join(targets, ["kind", "target_id"], "left"))


def replay_request_log(t: Tables, secret: str, out_path: str | None = None) -> JobResult:
    """Apply every command; returns (seq, job, outcome) rows, rejections included, and the new
    snapshot, published in `out_path` when given. A user is taken to have one profile only."""
    checkpoint_root(t.app_users.sparkSession)
    log = checkpointed(C.distinct_arrivals(t.request_log))
    t = t.with_tables(request_log=log)
    asked = _deletions(t)
    known = asked.where("user_id is not null")
    first = known.where("kind <> 'delete_vendor'").groupBy("kind", "target_id", "user_id").agg(F.min("seq").alias("seq"))
    closing = known.where("kind = 'delete_vendor'").select(F.col("target_id").alias("vendor_id"), "user_id", "seq")
    clients_gone = first.where("kind = 'delete_client'").select(F.col("target_id").alias("client_id"), F.col("seq").alias("client_gone"))
    stored = t.bookings.select("client_id", "service_id").join(t.offered_services.select(
        F.col("id").alias("service_id"), "vendor_id"), "service_id").select("vendor_id", "client_id", F.lit(-1).cast("long").alias("seq"))

    removed, open_ends = checkpointed(first), closing.limit(1).count() > 0
    while True:
        gone = removed_rows(t, removed)
        now = t.with_tables(request_log=checkpointed(without_removed(log, gone)))
        claims = accounts.email_claims(now).union(removed.select("seq", "user_id", F.concat(F.lit("removed "), "user_id")))
        holders = t.app_users.select(F.col("id").alias("user_id"), accounts.email_key("email").alias("key"))
        taken = checkpointed(accounts.sequential_email_claims(claims, holders).where("taken").select("seq"))
        patched = accounts.patch_vendors(now, taken)
        patches = checkpointed(patched.outcomes)
        by_patch = patches.where("outcome = 'accepted' and status_set is not null").select(
            F.col("target_id").alias("vendor_id"), "seq", F.col("status_set").alias("status"))
        statuses = checkpointed(accounts.set_vendor_status(now, by_patch).outcomes)
        changes = by_patch.union(statuses.where("outcome = 'accepted'").select("target_id", "seq", "status_after"))
        booked = bookings.admit_bookings(now, changes)
        if not open_ends:
            break
        new = booked.outcomes.where("outcome = 'accepted'").select("vendor_id", "client_id", "seq")
        closed = vendors_gone(t, closing.select("vendor_id", "seq"), stored.union(new), clients_gone)
        again = checkpointed(first.union(closing.join(closed, "vendor_id").where("seq = vendor_gone").select(
            F.lit("delete_vendor"), "vendor_id", "user_id", "seq")))
        if not again.exceptAll(removed).union(removed.exceptAll(again)).limit(1).count():
            break
        removed = again

    last = changes.groupBy(F.col("vendor_id").alias("id")).agg(F.max_by("status", "seq").alias("_last"))
    profiles = patched.tables.vendor_profiles.join(last, "id", "left").withColumn(
        "status", F.coalesce("_last", "status")).select(*t.vendor_profiles.columns)
    tables = now.with_tables(vendor_profiles=profiles, bookings=booked.tables.bookings)
    outcomes = {"patch_vendors": patches, "set_vendor_status": statuses, "admit_bookings": booked.outcomes}

    def then(name: str, result: JobResult, report: DataFrame | None = None) -> JobResult:
        nonlocal tables
        tables = result.tables
        outcomes[name] = checkpointed((result.outcomes if report is None else report).select("seq", "outcome"))
        return result

    then("register_users", accounts.register_users(tables, taken))
    then("create_accounts", accounts.create_accounts(tables, taken))
    edited, moderated = accounts.patch_users(now, taken), accounts.moderate_users(now)
    outcomes |= {"patch_users": edited.outcomes, "moderate_users": moderated.outcomes}
    edits = edited.changes.unionByName(patched.changes, True).unionByName(moderated.changes, True)
    tables = tables.with_tables(app_users=accounts.with_user_edits(tables.app_users, edits))
    then("start_conversations", accounts.start_conversations(tables))
    accounts_before = tables.payout_subaccounts.where("type = 'ADMIN'").limit(1).count()
    results = then("subaccount_results", payouts.subaccount_results(tables))
    with_account = t.vendor_profiles.where("subaccount_id is not null").select(F.col("id").alias("vendor_id"))
    opened = results.outcomes.where("outcome = 'accepted'").select("vendor_id", "seq").join(with_account, "vendor_id", "left_anti")
    then("admit_payments", payments.admit_payments(tables, opened.where("vendor_id is not null") if accounts_before else opened))
    answers = payments.apply_gateway_answers(tables, secret, gone["payments"])
    then("gateway_answers", answers, answers.changes.select("seq", "outcome").union(answers.rejected.select("seq", "outcome")))
    then("admit_feedback", reviews.admit_feedback(tables))
    then("store_messages", chat.store_messages(tables))
    receipts = chat.apply_read_receipts(tables)
    then("apply_read_receipts", receipts, receipts.changes)
    tables = chat.apply_presence_events(tables).tables

    ends = removed.select("seq", F.lit(True).alias("_ends"))
    end = removed.select("kind", "target_id", F.col("seq").alias("_end"))
    outcomes["delete_accounts"] = asked.join(ends, "seq", "left").join(end, ["kind", "target_id"], "left").select("seq", (
        F.when(F.col("_ends"), F.lit("accepted"))
        .when(F.col("user_id").isNull() | (F.col("seq") > F.col("_end")), F.lit("not_found"))
        .otherwise(F.lit("has_bookings"))).alias("outcome"))
    report = checkpointed(reduce(DataFrame.union, [
        df.select("seq", F.lit(name).alias("job"), "outcome") for name, df in outcomes.items()]))
    tables = accounts.cascade_delete(tables, removed).with_tables(request_log=log)
    if out_path:
        write_snapshot(tables, out_path)
    return JobResult(report, tables)
