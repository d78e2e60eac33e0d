"""Runnable jobs: each takes (spark, path to a snapshot folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each loads the
snapshot lazily, applies the operator with its standard parameters and, for
listings, the standard display order. Parameters can be changed by calling
the operators in `bazaar.operators`, `bazaar.plans` and `bazaar.streaming`
directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators import documents, listings, payment_totals, planning, reports, statements, topk
from bazaar.operators.paging import Sort, paginate
from bazaar.plans import (accounts, bookings, chat, dashboards, maintenance, payments, payouts, replay,
                          reviews, timeline)
from bazaar.plans.common import write_result
from bazaar.session import scratch_path
from bazaar.sources import commands
from bazaar.sources.sinks import export_json
from bazaar.streaming import streams
from bazaar.streaming.common import StreamFolders, log_location
from bazaar.sources.tables import load_tables

# Logical "now" of the snapshot the jobs report on.
AS_OF = dt.datetime(2026, 11, 1)

# Key the payment gateway signs webhooks with in the demo tables.
WEBHOOK_SECRET = "wh-secret-demo-7f3a9c"


def _t(spark: SparkSession, path: str):
    return load_tables(spark, path)


def _ordered(df: DataFrame, column: str, key: str, descending: bool = False) -> DataFrame:
    return paginate(df, Sort(column, descending), key, page=None)


# ------------------------------------------------------------ reports

def monthly_revenue(spark, path):
    return reports.monthly_revenue(_t(spark, path), AS_OF)


def monthly_payments(spark, path):
    return reports.monthly_payments(_t(spark, path), AS_OF)


def monthly_payment_trend(spark, path):
    return reports.monthly_payment_trend(_t(spark, path), AS_OF)


def platform_totals(spark, path):
    return reports.platform_totals(_t(spark, path))


def booking_status_counts(spark, path):
    return reports.booking_status_counts(_t(spark, path))


def client_booking_status_counts(spark, path):
    return reports.client_booking_status_counts(_t(spark, path))


def payment_summary(spark, path):
    return reports.payment_summary(_t(spark, path))


def payments_by_status(spark, path):
    return reports.payments_by_status(_t(spark, path))


def payments_by_method(spark, path):
    return reports.payments_by_method(_t(spark, path))


def rating_histogram(spark, path):
    return reports.rating_histogram(_t(spark, path))


def rating_summary(spark, path):
    return reports.rating_summary(_t(spark, path))


def client_rating_stats(spark, path):
    return reports.client_rating_stats(_t(spark, path))


def growth_overview(spark, path):
    return reports.growth_overview(_t(spark, path), AS_OF)


def client_account_stats(spark, path):
    return reports.client_account_stats(_t(spark, path))


def planner_account_stats(spark, path):
    return reports.planner_account_stats(_t(spark, path))


def client_scorecard(spark, path):
    df = reports.client_scorecard(_t(spark, path), first_name="an")
    return _ordered(df, "created_at", "client_id", descending=True)


def vendor_scorecard(spark, path):
    df = reports.vendor_scorecard(_t(spark, path), service_type="cater")
    return _ordered(df, "user_created_at", "id", descending=True).drop("user_created_at")


# ------------------------------------------------------------ top-k

def recent_payments(spark, path):
    return topk.recent_payments(_t(spark, path), AS_OF, 10)


def recent_vendors(spark, path):
    return topk.recent_vendors(_t(spark, path), 5)


def recent_clients(spark, path):
    return topk.recent_clients(_t(spark, path), 5)


def recent_bookings(spark, path):
    return topk.recent_bookings(_t(spark, path), 5)


def recent_feedback(spark, path):
    return topk.recent_feedback(_t(spark, path), 5)


def top_vendor_categories(spark, path):
    return topk.top_vendor_categories(_t(spark, path), 5)


def top_rated_vendors(spark, path):
    return topk.top_rated_vendors(_t(spark, path), 10)


# ------------------------------------------------------------ listings

def user_profiles(spark, path):
    return listings.user_profiles(_t(spark, path))


def resolve_profiles(spark, path):
    return listings.resolve_profiles(_t(spark, path))


def client_directory(spark, path):
    return listings.client_directory(_t(spark, path))


def planner_directory(spark, path):
    return _ordered(listings.planner_directory(_t(spark, path)), "created_at", "id", True)


def vendor_directory(spark, path):
    return listings.vendor_directory(_t(spark, path))


def vendor_listing(spark, path):
    df = listings.vendor_listing(_t(spark, path), service_type="PHOTO", status="APPROVED")
    return _ordered(df, "business_name", "id")


def payment_ledger(spark, path):
    return _ordered(listings.payment_ledger(_t(spark, path)), "created_at", "id", True)


def payment_report(spark, path):
    df = listings.payment_report(_t(spark, path), start=dt.datetime(2026, 5, 1),
                                 end=dt.datetime(2026, 6, 30), method="chapa")
    return _ordered(df, "created_at", "id", True)


def payment_search(spark, path):
    df = listings.payment_search(_t(spark, path), status="COMPLETED", amount_gte=1000,
                                 amount_lte=20000)
    return _ordered(df, "created_at", "id", True)


def client_payment_history(spark, path):
    df = listings.client_payment_history(_t(spark, path), status="completed")
    return df.orderBy("user_id", F.col("created_at").desc(), "id")


def client_payment_feed(spark, path):
    df = listings.client_payment_feed(_t(spark, path))
    return df.orderBy("user_id", F.col("created_at").desc(), "id")


def client_open_bookings(spark, path):
    return listings.client_open_bookings(_t(spark, path))


def booking_balances(spark, path):
    return statements.booking_balances(_t(spark, path))


def vendor_statements(spark, path):
    return statements.vendor_statements(_t(spark, path))


def audit_payments(spark, path):
    return _reported(statements.audit_payments(_t(spark, path)), "audit_payments")


def feedback_feed(spark, path):
    return _ordered(listings.feedback_feed(_t(spark, path)), "created_at", "id", True)


def feedback_search(spark, path):
    df = listings.feedback_search(_t(spark, path), rating=4, comment="Coffee")
    return _ordered(df, "created_at", "id", True)


def client_feedback(spark, path):
    return _ordered(listings.client_feedback(_t(spark, path)), "created_at", "id", True)


def complaints(spark, path):
    return _ordered(listings.complaints(_t(spark, path)), "created_at", "id", True)


def upcoming_bookings(spark, path):
    df = listings.booking_timeline(_t(spark, path), "upcoming", AS_OF)
    return _ordered(df, "event_date", "booking_id")


def past_bookings(spark, path):
    df = listings.booking_timeline(_t(spark, path), "past", AS_OF)
    return _ordered(df, "event_date", "booking_id", True)


def client_booking_pages(spark, path):
    return listings.client_booking_pages(_t(spark, path), AS_OF, page=1, limit=10)


def client_payment_pages(spark, path):
    return listings.client_payment_pages(_t(spark, path), page=1, limit=10)


def browse_services(spark, path):
    df = listings.browse_services(_t(spark, path), category="catering", search="BUFFET")
    return _ordered(df, "base_price", "id")


def booking_clashes(spark, path):
    return planning.booking_clashes(_t(spark, path), AS_OF)


def similar_vendors(spark, path):
    return planning.similar_vendors(_t(spark, path), k=10)


def vendor_response_times(spark, path):
    return planning.vendor_response_times(_t(spark, path))


def vendor_page(spark, path):
    return planning.vendor_page(_t(spark, path), page=2, limit=5, status="APPROVED")


def catalogue_pages(spark, path):
    return planning.catalogue_pages(_t(spark, path), limit=10)


# ------------------------------------------------------------ documents

def client_detail(spark, path):
    return documents.client_detail(_t(spark, path))


def vendor_detail(spark, path):
    return documents.vendor_detail(_t(spark, path))


def conversation_inbox(spark, path):
    return documents.conversation_inbox(_t(spark, path))


# ------------------------------------------------------------ change jobs

def _written(spark, path, job, **options) -> tuple[DataFrame, str]:
    """Run a change job, write its outcomes, rejections and next snapshot version to a new
    folder under the shared checkpoint root. Returns the written outcomes and that folder."""
    result = job(_t(spark, path), **options)
    out = write_result(result, scratch_path(spark, job.__name__))
    return spark.read.schema(result.outcomes.schema).parquet(f"{out}/outcomes"), out


def _applied(spark, path, job, columns=None, **options) -> DataFrame:
    outcomes, _ = _written(spark, path, job, **options)
    return outcomes.select(*columns) if columns else outcomes


def _changed(spark, out: str, name: str) -> DataFrame:
    """A table's new version from the folder that `_written` returns."""
    return getattr(_t(spark, f"{out}/snapshot"), name)


def _reported(df: DataFrame, name: str, apart: str | None = None) -> DataFrame:
    """Write a report to a new folder under the shared checkpoint root and return it as
    written. Rows that differ in the column `apart` go to folders of their own."""
    out = scratch_path(df.sparkSession, name)
    df.write.partitionBy(*([apart] if apart else [])).parquet(out)
    return df.sparkSession.read.schema(df.schema).parquet(out).select(*df.columns)


def read_commands(spark, path):
    log = _t(spark, path).request_log
    return commands.write_command_tables(log, scratch_path(spark, "commands"))


def verify_webhooks(spark, path):
    return _reported(payments.verify_webhooks(_t(spark, path), WEBHOOK_SECRET), "verify_webhooks",
                     apart="authentic")


def reconcile_payments(spark, path):
    return _applied(spark, path, payments.reconcile_payments,
                    ("seq", "source", "outcome", "payment_id", "new_status"),
                    secret=WEBHOOK_SECRET)


def confirm_bookings(spark, path):
    return _applied(spark, path, payments.confirm_bookings, ("booking_id", "confirmed_by_seq"),
                    secret=WEBHOOK_SECRET)


def settle_payments(spark, path):
    return _applied(spark, path, payments.settle_payments,
                    ("payment_id", "status", "ever_completed", "booking_id", "booking_status"),
                    secret=WEBHOOK_SECRET)


def restate_vendor_income(spark, path):
    states, _ = _written(spark, path, payments.apply_gateway_answers, secret=WEBHOOK_SECRET)
    return payments.restated_income(_t(spark, path), states)


def payment_totals_after_answers(spark, path):
    """Payments by month and status once all gateway answers apply, from stored totals and the changed payments."""
    stored, before = scratch_path(spark, "payment-totals"), _t(spark, path).payments
    payment_totals.payment_totals(before).write.parquet(stored)
    states, _ = _written(spark, path, payments.apply_gateway_answers, secret=WEBHOOK_SECRET)
    totals = payment_totals.updated_totals(spark.read.parquet(stored), *payment_totals.status_changes(before, states))
    return payment_totals.totals_report(totals, "month", "status")


def admit_payments(spark, path):
    return _applied(spark, path, payments.admit_payments, payments.ADMIT_PAYMENTS_COLUMNS)


def checkout_requests(spark, path):
    outcomes, out = _written(spark, path, payments.checkout_requests)
    requests = outcomes.select(*payments.CHECKOUT_COLUMNS)
    export_json(requests, f"{out}/requests")
    return requests


def checkout_results(spark, path):
    answers, out = _written(spark, path, payments.checkout_results)
    return payments.checkout_report(answers, _changed(spark, out, "payments"))


def admit_bookings(spark, path):
    return _applied(spark, path, bookings.admit_bookings, bookings.BOOKING_COLUMNS)


def replay_bookings(spark, path):
    outcomes, out = _written(spark, path, timeline.replay_bookings)
    return timeline.vendor_outlook(_t(spark, path), outcomes, _t(spark, f"{out}/snapshot"))


def admit_feedback(spark, path):
    return _applied(spark, path, reviews.admit_feedback, reviews.FEEDBACK_COLUMNS)


def rerate_after_reviews(spark, path):
    outcomes, out = _written(spark, path, reviews.admit_feedback)
    return reviews.reviewed_vendors(outcomes, _changed(spark, out, "feedback"))


def refresh_vendor_ratings(spark, path):
    return _applied(spark, path, reviews.refresh_vendor_ratings, ("vendor_id", "rating"))


def register_users(spark, path):
    return _applied(spark, path, accounts.register_users)


def create_accounts(spark, path):
    return _applied(spark, path, accounts.create_accounts)


def patch_users(spark, path):
    return _applied(spark, path, accounts.patch_users)


def patch_vendors(spark, path):
    return _applied(spark, path, accounts.patch_vendors,
                    ("seq", "outcome", "business_name", "service_type", "status"))


def set_vendor_status(spark, path):
    outcomes, out = _written(spark, path, accounts.set_vendor_status)
    approvals = outcomes.withColumnRenamed("target_id", "vendor_id")
    export_json(payouts.subaccount_requests(approvals, _changed(spark, out, "vendor_profiles")), f"{out}/requests")
    return outcomes.select("seq", "outcome", "status_after")


def moderate_users(spark, path):
    return _applied(spark, path, accounts.moderate_users)


def delete_accounts(spark, path):
    return _applied(spark, path, accounts.delete_accounts)


def start_conversations(spark, path):
    return _applied(spark, path, accounts.start_conversations)


def backfill_base_price(spark, path):
    return _applied(spark, path, maintenance.backfill_base_price, ("id", "base_price", "changed"))


def backfill_tiers(spark, path):
    return _applied(spark, path, maintenance.backfill_tiers,
                    ("service_id", "tier", "price", "description"))


def payout_accounts(spark, path):
    _written(spark, path, payouts.subaccount_results)  # store the ids that earlier requests brought
    return _reported(maintenance.payout_accounts(_t(spark, path)), "payout_accounts", apart="valid")


def subaccount_results(spark, path):
    return _applied(spark, path, payouts.subaccount_results, payouts.SUBACCOUNT_COLUMNS)


def onboard_vendors(spark, path):
    outcomes, out = _written(spark, path, payouts.onboard_vendors)
    vendors = _changed(spark, out, "vendor_profiles")
    export_json(payouts.subaccount_requests(outcomes, vendors), f"{out}/requests")
    return payouts.onboarding_report(outcomes, vendors)


def payout_account_drift(spark, path):
    return maintenance.payout_account_drift(_t(spark, path))


def unknown_actors(spark, path):
    return maintenance.unknown_actors(_t(spark, path))


def check_constraints(spark, path):
    return _reported(maintenance.check_constraints(_t(spark, path)), "check_constraints")


def store_messages(spark, path):
    return _applied(spark, path, chat.store_messages, chat.MESSAGE_COLUMNS)


def apply_chat_log(spark, path):
    _, out = _written(spark, path, chat.apply_chat_log)
    return chat.chat_activity(_t(spark, f"{out}/snapshot"))


def apply_read_receipts(spark, path):
    return _applied(spark, path, chat.apply_read_receipts,
                    ("message_id", "read", "last_seen", "receipts"))


def apply_presence_events(spark, path):
    return _applied(spark, path, chat.apply_presence_events, ("user_id", "is_online", "last_seq"))


# ------------------------------------------------------------ streams
# Each runs its stream over the request-log files present now (availableNow),
# with a fresh checkpoint under the shared checkpoint folder, publishes the tables
# that the stream changed after each batch and returns the stream's final table.

def stream_command_intake(spark, path):
    folders = StreamFolders.fresh(spark, "command-intake")
    streams.command_intake(spark, log_location(path), folders)
    return streams.intake_table(spark, folders)


def stream_payment_status(spark, path):
    folders = StreamFolders.fresh(spark, "payment-status")
    t = _t(spark, path)
    streams.payment_status_stream(spark, log_location(path), WEBHOOK_SECRET, folders, t=t)
    streams.rejected_webhooks(spark, t, folders).write.parquet(folders.output("rejected_webhooks"))
    return streams.payment_status_table(spark, t, folders)


def stream_revenue(spark, path):
    folders = StreamFolders.fresh(spark, "revenue")
    streams.revenue_stream(spark, _t(spark, path), log_location(path), WEBHOOK_SECRET, folders)
    return streams.revenue_table(spark, folders)


def payment_status_rejections(spark, path):
    folders = StreamFolders.fresh(spark, "webhooks")
    streams.webhook_stream(spark, log_location(path), WEBHOOK_SECRET, folders)
    return streams.rejected_webhooks(spark, _t(spark, path), folders)


def stream_messages(spark, path):
    folders = StreamFolders.fresh(spark, "messages")
    streams.message_stream(spark, _t(spark, path), log_location(path), folders)
    return streams.message_table(spark, folders)


def stream_read_receipts(spark, path):
    folders = StreamFolders.fresh(spark, "read-receipts")
    streams.receipt_stream(spark, _t(spark, path), log_location(path), folders, merge=True)
    return streams.receipt_table(spark, folders)


def stream_presence(spark, path):
    folders = StreamFolders.fresh(spark, "presence")
    streams.presence_stream(spark, log_location(path), folders, t=_t(spark, path))
    return streams.presence_table(spark, folders)


# ------------------------------------------------------------ composites

def dashboard_bundles(spark, path):
    return dashboards.all_bundles(_t(spark, path), AS_OF)


def replay_request_log(spark, path):
    out = scratch_path(spark, "snapshot-next")
    return replay.replay_request_log(_t(spark, path), WEBHOOK_SECRET, out).outcomes
