"""Payment jobs: admit payment requests, build gateway checkouts, verify
webhooks, reconcile gateway results and confirm the bookings they paid.

The flow is admit_payments -> checkout_requests -> (the gateway) ->
verify_webhooks -> reconcile_payments -> confirm_bookings; settle_payments
runs the last three as one batch.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.operators.statements import PLATFORM_SHARE, VENDOR_SHARE
from bazaar.plans.common import JobResult, actor_clients, new_id, referenced
from bazaar.session import checkpointed
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables


# ------------------------------------------------------------ webhook signatures

def hmac_sha256_hex(secret: str, message: Column) -> Column:
    """Lower-case hex HMAC-SHA256 of a text column's UTF-8 bytes under `secret`.

    Built from two SHA-256 calls over the key padded and XOR-ed with the
    standard inner and outer pads (RFC 2104), so it runs as JVM expressions.
    The padded keys appear in query plans; keep plans private for real keys.
    """
    block = 64
    key = secret.encode("utf-8")
    if len(key) > block:
        key = hashlib.sha256(key).digest()
    key = key.ljust(block, b"\x00")
    inner_pad = bytearray(b ^ 0x36 for b in key)
    outer_pad = bytearray(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), F.encode(message, "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(outer_pad), inner), 256)


def verify_webhooks(t: Tables, secret: str) -> DataFrame:
    """One row per distinct webhook seq: authentic, and its tx_ref and status text."""
    hooks = C.parse_commands(t.request_log, kinds=("webhook",),
                             fields=("tx_ref", "status"))
    authentic = F.coalesce(F.col("signature") == hmac_sha256_hex(secret, F.col("body")),
                           F.lit(False))
    return hooks.select("seq", "received_at", authentic.alias("authentic"),
                        C.fstring("tx_ref").alias("tx_ref"), C.fstring("status").alias("status"))


# ------------------------------------------------------------ reconciliation

def gateway_events(t: Tables, secret: str, gone: DataFrame | None = None) -> DataFrame:
    """Outcome of every authentic webhook and every client poll, in one table:
    seq, received_at, source, outcome, payment_id, new_status.

    gone: id and seq (gone) of payments that disappear; later events don't find them."""
    hooks = C.parse_commands(t.request_log, kinds=("webhook",),
                             fields=("tx_ref", "status")).where(
        F.col("signature") == hmac_sha256_hex(secret, F.col("body")))
    by_tx = (referenced(t.payments, "transaction_id", hooks, C.ftext("tx_ref"))
             .groupBy(F.col("transaction_id").alias("tx_ref"))
             .agg(F.min("id").alias("hook_payment_id")))
    hook_rows = (hooks.withColumn("tx_ref", C.ftext("tx_ref"))
                 .join(by_tx, "tx_ref", "left")
                 .select("seq", "received_at", F.lit("webhook").alias("source"),
                         C.first_failure(
                             (F.coalesce(C.fstring("tx_ref"), F.lit("")) == "", "missing_fields"),
                             (F.col("hook_payment_id").isNull(), "not_found"),
                             (C.fstring("status").isNull(), "missing_status")).alias("outcome"),
                         F.col("hook_payment_id").alias("payment_id"),
                         C.ftext("status").alias("gateway_status")))

    polls = C.parse_commands(t.request_log, kinds=("verify_poll",),
                             fields=("paymentId", "tx_ref", "status"))
    owners = referenced(t.payments, "id", polls, C.ftext("paymentId")).select(
        F.col("id").alias("poll_payment_id"), F.col("user_id").alias("owner_user_id"))
    poll_rows = (polls.withColumn("poll_payment_id", C.ftext("paymentId"))
                 .join(owners, "poll_payment_id", "left")
                 .select("seq", "received_at", F.lit("poll").alias("source"),
                         C.first_failure(
                             (C.is_missing("paymentId") | C.is_missing("tx_ref"), "missing_fields"),
                             (F.col("owner_user_id").isNull(), "not_found"),
                             (~F.coalesce(F.col("owner_user_id") == F.col("actor_user_id"),
                                          F.lit(False)), "forbidden"),
                             (C.fstring("status").isNull(), "missing_status")).alias("outcome"),
                         F.when(F.col("owner_user_id").isNotNull(), F.col("poll_payment_id"))
                         .alias("payment_id"),
                         C.ftext("status").alias("gateway_status")))
    events = hook_rows.unionByName(poll_rows)
    if gone is not None:
        late = (F.col("seq") > F.col("gone")) & F.col("outcome").isin("accepted", "missing_status")
        events = (events.join(gone.withColumnRenamed("id", "payment_id"), "payment_id", "left")
                  .withColumn("outcome", F.when(late, F.lit("not_found")).otherwise(F.col("outcome"))).drop("gone"))
    # A payment is only matched once the field checks before the lookup pass.
    matched = ~F.col("outcome").isin("missing_fields", "not_found")
    return checkpointed(events.select("seq", "received_at", "source", "outcome",
                         F.when(matched, F.col("payment_id")).alias("payment_id"),
                         F.when(F.col("outcome") == "accepted",
                                X.gateway_status("gateway_status")).alias("new_status")))


def payment_states(events: DataFrame) -> DataFrame:
    """Per payment with an accepted event: final status (highest seq), whether
    any event completed it, the winning seq and its time. Partial aggregates,
    so a payment with very many events is combined before the shuffle."""
    return (events.where(F.col("outcome") == "accepted")
            .groupBy("payment_id")
            .agg(F.max_by("new_status", "seq").alias("status"),
                 F.bool_or(F.col("new_status") == "COMPLETED").alias("ever_completed"),
                 F.max("seq").alias("last_seq"),
                 F.max_by("received_at", "seq").alias("status_at"),
                 F.min(F.when(F.col("new_status") == "COMPLETED", F.col("seq")))
                 .alias("first_completed_seq"),
                 F.min_by(F.when(F.col("new_status") == "COMPLETED", F.col("received_at")),
                          F.when(F.col("new_status") == "COMPLETED", F.col("seq")))
                 .alias("first_completed_at")))


def apply_payment_states(t: Tables, states: DataFrame) -> Tables:
    """New payments and bookings: statuses overwritten, PENDING bookings of
    ever-completed payments CONFIRMED."""
    s = states.select(F.col("payment_id").alias("id"), F.col("status").alias("_status"),
                      F.col("status_at").alias("_at"))
    payments = (t.payments.join(s, "id", "left")
                .withColumn("status", F.coalesce("_status", "status"))
                .withColumn("updated_at", F.coalesce("_at", "updated_at"))
                .drop("_status", "_at").select(*t.payments.columns))
    return with_confirmations(t, confirmed_bookings(t, states)).with_tables(payments=payments)


def with_confirmations(t: Tables, confirmations: DataFrame) -> Tables:
    """The tables with the bookings of `confirmed_bookings` CONFIRMED."""
    c = confirmations.select(F.col("booking_id").alias("id"), F.col("confirmed_at").alias("_at"))
    bookings = (t.bookings.join(c, "id", "left")
                .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("CONFIRMED"))
                            .otherwise(F.col("status")))
                .withColumn("updated_at", F.coalesce("_at", "updated_at"))
                .drop("_at").select(*t.bookings.columns))
    return t.with_tables(bookings=bookings)


def confirmed_bookings(t: Tables, states: DataFrame) -> DataFrame:
    """PENDING bookings whose payment was completed by an accepted event:
    booking_id, confirmed_by_seq (the first such event) and its time."""
    paid = (states.where("ever_completed")
            .join(t.payments.select(F.col("id").alias("payment_id"), "booking_id"),
                  "payment_id", "inner")
            .where(F.col("booking_id").isNotNull())
            .groupBy("booking_id")
            .agg(F.min("first_completed_seq").alias("confirmed_by_seq"),
                 F.min_by("first_completed_at", "first_completed_seq").alias("confirmed_at")))
    pending = t.bookings.where(F.col("status") == "PENDING").select(F.col("id").alias("booking_id"))
    return paid.join(pending, "booking_id", "left_semi")


def reconcile_payments(t: Tables, secret: str) -> JobResult:
    events = gateway_events(t, secret)
    states = payment_states(events)
    return JobResult(events, apply_payment_states(t, states))


def refused_events(t: Tables, events: DataFrame, secret: str) -> DataFrame:
    """Webhooks and polls that changed nothing, with the reason: seq, received_at, source, outcome, payment_id."""
    forged = verify_webhooks(t, secret).where("not authentic").select(
        "seq", "received_at", F.lit("webhook").alias("source"), F.lit("unauthentic").alias("outcome"),
        F.lit(None).cast("string").alias("payment_id"))
    return events.where("outcome <> 'accepted'").select(forged.columns).union(forged)


def confirm_bookings(t: Tables, secret: str) -> JobResult:
    """One row per booking that a completed payment confirms, with the first seq that did."""
    confirmations = confirmed_bookings(t, payment_states(gateway_events(t, secret)))
    return JobResult(confirmations.withColumn("outcome", F.lit("accepted")), with_confirmations(t, confirmations))


def settle_payments(t: Tables, secret: str) -> JobResult:
    """Verification, reconciliation and confirmation as one batch; one row per
    touched payment with its final state and its booking's status afterwards."""
    events = gateway_events(t, secret)
    states = checkpointed(payment_states(events))
    bookings = t.bookings.select(F.col("id").alias("booking_id"), F.col("status").alias("b_status"))
    report = (states.join(t.payments.select(F.col("id").alias("payment_id"), "booking_id"),
                          "payment_id", "left")
              .join(bookings, "booking_id", "left")
              .select("payment_id", "status", "ever_completed", "booking_id",
                      F.when(F.col("booking_id").isNull(), F.lit(None).cast("string"))
                      .when((F.col("b_status") == "PENDING") & F.col("ever_completed"),
                            F.lit("CONFIRMED"))
                      .otherwise(F.col("b_status")).alias("booking_status")))
    return JobResult(report.withColumn("outcome", F.lit("accepted")), apply_payment_states(t, states),
                     refused=refused_events(t, events, secret))


# ------------------------------------------------------------ admission

def admin_account(t: Tables) -> DataFrame:
    """The platform's payout account: one row at most (newest ADMIN row)."""
    return (t.payout_subaccounts.where(F.col("type") == "ADMIN")
            .agg(F.max_by("account_id", F.struct("created_at", "id")).alias("admin_account")))


def admit_payments(t: Tables, opened: DataFrame | None = None) -> JobResult:
    """Payment requests -> PENDING gateway payments with the 10/90 split.

    opened: vendor_id (null for the platform) and seq from which an account exists that `t` holds
    but that wasn't there from the start.
    """
    cmds = C.parsed_once(t.request_log, kinds=("pay",), fields=("amount", "vendorId", "bookingId"))
    bookings = referenced(t.bookings, "id", cmds, C.ftext("bookingId")).select(
        F.col("id").alias("booking_id"), F.col("client_id").alias("b_client_id"), "service_id")
    services = t.offered_services.select(F.col("id").alias("service_id"),
                                         F.col("vendor_id").alias("s_vendor_id"))
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"),
                                       F.col("user_id").alias("vendor_user_id"),
                                       F.col("subaccount_id").alias("vendor_account"))
    # Global aggregate: exactly one row, safe to broadcast.
    admin = F.broadcast(admin_account(t))
    c = (cmds.withColumn("booking_id", C.ftext("bookingId"))
         .withColumn("vendor_id", C.ftext("vendorId"))
         .join(actor_clients(t), "actor_user_id", "left")
         .join(bookings, "booking_id", "left")
         .join(services, "service_id", "left")
         .join(vendors, "vendor_id", "left")
         .crossJoin(admin))
    if opened is not None:
        own = opened.where("vendor_id is not null").groupBy("vendor_id").agg(F.min("seq").alias("_own_from"))
        platform = F.broadcast(opened.where("vendor_id is null").agg(F.min("seq").alias("_from")))  # one row
        c = (c.join(own, "vendor_id", "left").crossJoin(platform)
             .withColumn("vendor_account", F.when(F.coalesce(F.col("seq") > F.col("_own_from"), F.lit(True)), F.col("vendor_account")))
             .withColumn("admin_account", F.when(F.coalesce(F.col("seq") > F.col("_from"), F.lit(True)), F.col("admin_account"))))
    outcome = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_missing("amount", false=False) | C.is_missing("vendorId", false=False)
         | C.is_missing("bookingId", false=False), "missing_fields"),
        (F.col("actor_client_id").isNull(), "no_client"),
        (F.col("b_client_id").isNull(), "booking_not_found"),
        (F.col("b_client_id") != F.col("actor_client_id"), "forbidden"),
        (~F.coalesce(F.col("s_vendor_id") == F.col("vendor_id"), F.lit(False)), "wrong_vendor"),
        (F.col("vendor_account").isNull() | F.col("admin_account").isNull(), "accounts_missing"),
        (~C.is_number("amount"), "invalid_amount"))
    ok = F.col("outcome") == "accepted"
    amount = C.fnumber("amount")
    out = checkpointed(c.withColumn("outcome", outcome)
           .select("seq", "outcome", "received_at", "service_id", "admin_account",
                   "vendor_account",
                   F.when(ok, amount).alias("amount"),
                   F.when(ok, F.col("vendor_id")).alias("vendor_id"),
                   F.when(ok, F.col("actor_client_id")).alias("client_id"),
                   F.when(ok, F.col("actor_user_id")).alias("user_id"),
                   F.when(ok, F.col("vendor_user_id")).alias("recipient_id"),
                   F.when(ok, amount * F.lit(PLATFORM_SHARE)).alias("admin_split"),
                   F.when(ok, amount * F.lit(VENDOR_SHARE)).alias("vendor_split"),
                   F.when(ok, F.col("booking_id")).alias("booking_id"))
           .withColumn("payment_id", F.when(ok, new_id("payment", "seq"))))
    new_payments = out.where(ok).select(
        F.col("payment_id").alias("id"), "amount", F.lit("PENDING").alias("status"),
        F.lit("CHAPA").alias("method"), F.lit(None).cast("string").alias("transaction_id"),
        "booking_id", "user_id", "recipient_id", "client_id", "vendor_id", "admin_split",
        "vendor_split", F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))
    tables = t.with_tables(payments=t.payments.unionByName(new_payments))
    return JobResult(out, tables)


ADMIT_PAYMENTS_COLUMNS = ("seq", "outcome", "amount", "vendor_id", "client_id", "user_id",
                          "recipient_id", "admin_split", "vendor_split")


def checkout_requests(t: Tables) -> JobResult:
    """One gateway checkout request per admitted payment; checkout results applied."""
    admitted = admit_payments(t)
    ok = admitted.outcomes.where(F.col("outcome") == "accepted")
    users = t.app_users.select(F.col("id").alias("user_id"), "email", "first_name", "last_name")
    services = t.offered_services.select(F.col("id").alias("service_id"),
                                         F.col("name").alias("service_name"))
    requests = (ok.join(users, "user_id", "left").join(services, "service_id", "left")
                .select("seq", X.number_text("amount").alias("amount_text"),
                        F.lit("ETB").alias("currency"),
                        F.coalesce("email", F.lit("")).alias("email"),
                        F.coalesce("first_name", F.lit("")).alias("first_name"),
                        F.coalesce("last_name", F.lit("")).alias("last_name"),
                        F.concat(F.lit("Payment for "), F.col("service_name")).alias("title"),
                        "admin_account", F.lit(10).alias("admin_share"), "vendor_account",
                        F.lit(90).alias("vendor_share"),
                        checkout_reference("payment_id").alias("tx_ref"), "payment_id"))
    return JobResult(requests.withColumn("outcome", F.lit("accepted")),
                     checkout_results(admitted.tables).tables)


CHECKOUT_COLUMNS = ("seq", "amount_text", "currency", "email", "first_name", "last_name", "title",
                    "admin_account", "admin_share", "vendor_account", "vendor_share", "tx_ref")


def checkout_reference(payment_id: str) -> Column:
    """The gateway reference of a payment; the same payment always gets the same one."""
    return F.concat(F.lit("payment-"), F.col(payment_id), F.lit("-"), new_id("checkout", payment_id))


def checkout_results(t: Tables) -> JobResult:
    """Apply the gateway's answers to checkout requests; one outcome row per answer.

    An ok answer gives a payment without a gateway reference its own. An answer that
    isn't ok marks the payment FAILED, whatever else arrives.
    """
    cmds = C.parsed_once(t.request_log, kinds=("checkout_result",), fields=("paymentId", "ok", "checkoutUrl"))
    known = referenced(t.payments, "id", cmds, C.ftext("paymentId")).select(
        F.col("id").alias("payment_id"), F.lit(True).alias("_known"))
    answers = cmds.withColumn("payment_id", C.ftext("paymentId")).join(known, "payment_id", "left")
    out = answers.select("seq", "received_at", C.first_failure(
        (F.col("status") != "ok", "malformed"), (F.col("_known").isNull(), "not_found"),
        (C.fbool("ok").isNull(), "invalid_result")).alias("outcome"),
        "payment_id", C.fbool("ok").alias("ok"), C.ftext("checkoutUrl").alias("checkout_url"))
    states = checkout_states(out)
    payments = (t.payments.join(states.withColumnRenamed("payment_id", "id"), "id", "left")
                .withColumn("status", F.when(F.col("_failed"), F.lit("FAILED")).otherwise(F.col("status")))
                .withColumn("transaction_id", F.coalesce(
                    "transaction_id", F.when(F.col("_opened"), checkout_reference("id"))))
                .withColumn("updated_at", F.coalesce("_last_at", "updated_at"))
                .select(*t.payments.columns))
    return JobResult(out, t.with_tables(payments=payments))


def checkout_states(answers: DataFrame) -> DataFrame:
    """What the accepted answers of `checkout_results` say about each payment."""
    return answers.where("outcome = 'accepted'").groupBy("payment_id").agg(
        F.bool_or(~F.col("ok")).alias("_failed"), F.bool_or("ok").alias("_opened"),
        F.max_by("checkout_url", F.when(F.col("ok"), F.col("seq"))).alias("checkout_url"),
        F.max("seq").alias("last_seq"), F.max_by("received_at", "seq").alias("_last_at"))


def checkout_report(answers: DataFrame, payments: DataFrame) -> DataFrame:
    """The state of every payment that an answer changed. payments: after `checkout_results`."""
    stored = payments.select(F.col("id").alias("payment_id"), "status", "transaction_id")
    return checkout_states(answers).join(stored, "payment_id").select(
        "payment_id", "status", "transaction_id", "checkout_url", "last_seq")


# ------------------------------------------------------------ all gateway answers in one order

def apply_gateway_answers(t: Tables, secret: str, gone: DataFrame | None = None) -> JobResult:
    """Checkout results, webhooks and polls applied in one seq order.

    Returns a row for each payment that an accepted answer names: payment_id and its status
    afterwards, null where no answer sets one. Bookings are confirmed as in `confirm_bookings`.
    gone: see `gateway_events`.
    """
    events = gateway_events(t, secret, gone)
    answers = checkpointed(checkout_results(t).outcomes)
    opened = answers.select("seq", "received_at", F.lit("checkout").alias("source"), "outcome", "payment_id",
                            F.when(~F.col("ok"), F.lit("FAILED")).alias("new_status"), "ok")
    every = events.withColumn("ok", F.lit(None).cast("boolean")).union(opened)
    states = checkpointed(every.where("outcome = 'accepted'").groupBy("payment_id").agg(
        F.max_by("new_status", F.when(F.col("new_status").isNotNull(), F.col("seq"))).alias("status"),
        F.max_by("received_at", "seq").alias("last_at"), F.coalesce(F.bool_or("ok"), F.lit(False)).alias("opened")))
    state = states.select(F.col("payment_id").alias("id"), F.col("status").alias("_status"), "last_at", "opened")
    payments = (t.payments.join(state, "id", "left").withColumn("status", F.coalesce("_status", "status"))
                .withColumn("transaction_id", F.coalesce("transaction_id", F.when(F.col("opened"), checkout_reference("id"))))
                .withColumn("updated_at", F.coalesce("last_at", "updated_at")).select(*t.payments.columns))
    refused = refused_events(t, events, secret)
    confirmed = with_confirmations(t, confirmed_bookings(t, payment_states(events)))
    return JobResult(states.select("payment_id", "status").withColumn("outcome", F.lit("accepted")),
                     confirmed.with_tables(payments=payments),
                     refused=refused.union(opened.where("outcome <> 'accepted'").select(refused.columns)),
                     changes=every.where("outcome = 'accepted'").select("seq", "source", "outcome", "payment_id", "new_status"))


def restated_income(t: Tables, states: DataFrame) -> DataFrame:
    """What each vendor had earned in `t` and has earned once `states` (payment_id, status) applies.

    A payment belongs to the vendor whose user received it and counts while it is COMPLETED.
    """
    changed = states.where("status is not null").select(F.col("payment_id").alias("id"), F.col("status").alias("new_status"))
    was = F.col("status") == "COMPLETED"
    now = F.coalesce("new_status", "status") == "COMPLETED"

    def total(counts: Column) -> Column:
        return F.round(F.coalesce(F.sum(F.when(counts, F.col("amount"))), F.lit(0.0)), 4)

    sums = (t.payments.select("id", "status", "amount", F.col("recipient_id").alias("user_id")).join(changed, "id", "left")
            .where(was | now).groupBy("user_id")
            .agg(total(was).alias("before"), total(now & ~was).alias("gained"), total(was & ~now).alias("lost"), total(now).alias("after")))
    return t.vendor_profiles.select(F.col("id").alias("vendor_id"), "user_id").join(sums, "user_id").drop("user_id")
