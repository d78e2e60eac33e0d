"""Dashboard bundles: the reports each dashboard page shows, over one snapshot."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.operators import listings, reports, topk
from bazaar.sources.tables import Tables


def client_spend(t: Tables) -> DataFrame:
    return reports.client_account_stats(t).select("user_id", "completed_payments", "completed_amount")


#: The reports of each bundle by the name under which its page shows them.
BUNDLES: dict[str, dict[str, Callable[..., DataFrame]]] = {
    "payment_insights": {
        "summary": reports.payment_summary, "by_status": reports.payments_by_status,
        "by_method": reports.payments_by_method, "monthly_trend": reports.monthly_payment_trend,
        "recent_payments": topk.recent_payments},
    "ratings": {
        "summary": reports.rating_summary, "client_stats": reports.client_rating_stats,
        "feedback": listings.client_feedback},
    "planner": {
        "totals": reports.platform_totals, "booking_status": reports.booking_status_counts,
        "payment_status": reports.payments_by_status, "monthly_revenue": reports.monthly_revenue,
        "recent_vendors": topk.recent_vendors, "recent_clients": topk.recent_clients,
        "recent_bookings": topk.recent_bookings, "top_categories": topk.top_vendor_categories},
    "payment_stats": {
        "by_status": reports.payments_by_status, "by_method": reports.payments_by_method,
        "monthly": reports.monthly_payments},
    "feedback_stats": {
        "histogram": reports.rating_histogram, "recent_feedback": topk.recent_feedback,
        "top_rated": topk.top_rated_vendors},
    "client": {
        "spend": client_spend, "payment_feed": listings.client_payment_feed,
        "open_bookings": listings.client_open_bookings},
}
#: Reports that look back from a date.
DATED = {reports.monthly_payment_trend, reports.monthly_revenue, reports.monthly_payments, topk.recent_payments}


def _report(t: Tables, report: Callable[..., DataFrame], as_of: dt.datetime | None) -> DataFrame:
    return report(t, as_of) if report in DATED else report(t)


def dashboard(t: Tables, kind: str, as_of: dt.datetime | None = None) -> dict[str, DataFrame]:
    """The named reports of one dashboard bundle."""
    if kind not in BUNDLES:
        raise ValueError(f"unknown dashboard bundle {kind!r}; expected one of {tuple(BUNDLES)}")
    return {part: _report(t, report, as_of) for part, report in BUNDLES[kind].items()}


def all_bundles(t: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Every bundle's rows in one long table: bundle, part, row (JSON text).

    A report that several pages show is computed once.
    """
    places: dict[Callable[..., DataFrame], list] = {}
    for bundle, parts in BUNDLES.items():
        for part, report in parts.items():
            places.setdefault(report, []).append(F.struct(F.lit(bundle).alias("bundle"), F.lit(part).alias("part")))
    rows = []
    for report, shown in places.items():
        df = _report(t, report, as_of)
        text = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        rows.append(df.select(text.alias("row")).select(F.inline(F.array(*shown)), "row"))
    return reduce(DataFrame.unionByName, rows)
