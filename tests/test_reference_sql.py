"""Each query against an independent SQL statement of its result (DuckDB)."""

import pytest
from pyspark.sql import functions as F

from bazaar import catalog
from bazaar.operators import listings, planning, reports, statements, topk
from bazaar.plans import chat, maintenance, reviews
from helpers import assert_same_rows, duck

CASES = {
    "monthly_revenue": (catalog.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "monthly_payments": (catalog.monthly_payments, reports.MONTHLY_PAYMENTS_SQL),
    "monthly_payment_trend": (catalog.monthly_payment_trend, reports.MONTHLY_PAYMENT_TREND_SQL),
    "platform_totals": (catalog.platform_totals, reports.PLATFORM_TOTALS_SQL),
    "booking_status_counts": (catalog.booking_status_counts, reports.BOOKING_STATUS_COUNTS_SQL),
    "client_booking_status_counts": (catalog.client_booking_status_counts,
                                     reports.CLIENT_BOOKING_STATUS_COUNTS_SQL),
    "payment_summary": (catalog.payment_summary, reports.PAYMENT_SUMMARY_SQL),
    "payments_by_status": (catalog.payments_by_status, reports.PAYMENTS_BY_STATUS_SQL),
    "payments_by_method": (catalog.payments_by_method, reports.PAYMENTS_BY_METHOD_SQL),
    "rating_histogram": (catalog.rating_histogram, reports.RATING_HISTOGRAM_SQL),
    "rating_summary": (catalog.rating_summary, reports.RATING_SUMMARY_SQL),
    "client_rating_stats": (catalog.client_rating_stats, reports.CLIENT_RATING_STATS_SQL),
    "client_scorecard": (catalog.client_scorecard, reports.CLIENT_SCORECARD_SQL),
    "booking_balances": (catalog.booking_balances, statements.BOOKING_BALANCES_SQL),
    "vendor_statements": (catalog.vendor_statements, statements.VENDOR_STATEMENTS_SQL),
    "audit_payments": (catalog.audit_payments, statements.AUDIT_PAYMENTS_SQL),
    "recent_payments": (catalog.recent_payments, topk.RECENT_PAYMENTS_SQL),
    "recent_vendors": (catalog.recent_vendors, topk.RECENT_VENDORS_SQL),
    "recent_clients": (catalog.recent_clients, topk.RECENT_CLIENTS_SQL),
    "recent_feedback": (catalog.recent_feedback, topk.RECENT_FEEDBACK_SQL),
    "top_rated_vendors": (catalog.top_rated_vendors, topk.TOP_RATED_VENDORS_SQL),
    "user_profiles": (catalog.user_profiles, listings.USER_PROFILES_SQL),
    "client_directory": (catalog.client_directory, listings.CLIENT_DIRECTORY_SQL),
    "payment_ledger": (catalog.payment_ledger, listings.PAYMENT_LEDGER_SQL),
    "feedback_feed": (catalog.feedback_feed, listings.FEEDBACK_FEED_SQL),
    "client_booking_pages": (catalog.client_booking_pages, listings.CLIENT_BOOKING_PAGES_SQL),
    "client_payment_pages": (catalog.client_payment_pages, listings.CLIENT_PAYMENT_PAGES_SQL),
    "resolve_profiles": (catalog.resolve_profiles, listings.RESOLVE_PROFILES_SQL),
    "planner_directory": (catalog.planner_directory, listings.PLANNER_DIRECTORY_SQL),
    "vendor_directory": (catalog.vendor_directory, listings.VENDOR_DIRECTORY_SQL),
    "vendor_listing": (catalog.vendor_listing, listings.VENDOR_LISTING_SQL),
    "payment_report": (catalog.payment_report, listings.PAYMENT_REPORT_SQL),
    "upcoming_bookings": (catalog.upcoming_bookings, listings.UPCOMING_BOOKINGS_SQL),
    "past_bookings": (catalog.past_bookings, listings.PAST_BOOKINGS_SQL),
    "client_payment_feed": (catalog.client_payment_feed, listings.CLIENT_PAYMENT_FEED_SQL),
    "client_feedback": (catalog.client_feedback, listings.CLIENT_FEEDBACK_SQL),
    "complaints": (catalog.complaints, listings.COMPLAINTS_SQL),
    "growth_overview": (catalog.growth_overview, reports.GROWTH_OVERVIEW_SQL),
    "top_vendor_categories": (catalog.top_vendor_categories, topk.TOP_VENDOR_CATEGORIES_SQL),
    "recent_bookings": (catalog.recent_bookings, topk.RECENT_BOOKINGS_SQL),
    "payout_accounts": (catalog.payout_accounts, maintenance.PAYOUT_ACCOUNTS_SQL),
    "backfill_base_price": (catalog.backfill_base_price, maintenance.BACKFILL_BASE_PRICE_SQL),
    "backfill_tiers": (catalog.backfill_tiers, maintenance.BACKFILL_TIERS_SQL),
    "refresh_vendor_ratings": (catalog.refresh_vendor_ratings, reviews.REFRESH_VENDOR_RATINGS_SQL),
    "similar_vendors": (catalog.similar_vendors, planning.SIMILAR_VENDORS_SQL),
    "vendor_response_times": (catalog.vendor_response_times, planning.VENDOR_RESPONSE_TIMES_SQL),
    "vendor_page": (lambda spark, path: catalog.vendor_page(spark, path).select("id", "business_name", "total", "pages"),
                    planning.VENDOR_PAGE_SQL),
    "payout_account_drift": (catalog.payout_account_drift, maintenance.PAYOUT_ACCOUNT_DRIFT_SQL),
    "unknown_actors": (catalog.unknown_actors, maintenance.UNKNOWN_ACTORS_SQL),
    "catalogue_pages": (catalog.catalogue_pages, planning.CATALOGUE_PAGES_SQL),
    "booking_clashes": (lambda spark, path: catalog.booking_clashes(spark, path).withColumn(
        "booking_ids", F.concat(F.lit("["), F.array_join("booking_ids", ", "), F.lit("]"))), planning.BOOKING_CLASHES_SQL),
    "apply_presence_events": (catalog.apply_presence_events, chat.APPLY_PRESENCE_EVENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    expected = duck(sf001).execute(sql).df()
    assert_same_rows(job(spark, sf001), expected)
