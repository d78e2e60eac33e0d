"""Aggregate reports: counts, totals, averages and monthly series.

Every report is one declarative plan. Aggregations run as partial (map-side)
then final hash aggregates, so a hot key such as the platform's largest vendor
is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.sources.tables import Tables


def money_sum(c) -> Column:
    """Sum of a money column."""
    return F.sum(X.col(c))


def _as_of(as_of) -> Column:
    return X.ts_lit(as_of or X.DEFAULT_AS_OF)


# ------------------------------------------------------------ monthly series

def monthly_revenue(t: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Completed-payment revenue per (year, month) after today minus 6 months."""
    cutoff = X.months_before_clamped(X.start_of_day(_as_of(as_of)), 6)
    return (t.payments
            .where((F.col("status") == "COMPLETED") & (F.col("created_at") > cutoff))
            .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            .agg(money_sum("amount").alias("total")))


def monthly_payments(t: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Payment count and total per (year, month), all statuses, same cutoff."""
    cutoff = X.months_before_clamped(X.start_of_day(_as_of(as_of)), 6)
    return (t.payments
            .where(F.col("created_at") > cutoff)
            .groupBy(F.year("created_at").alias("year"), F.month("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("count"), money_sum("amount").alias("total")))


def monthly_payment_trend(t: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Total and count per 'yyyy-MM' from as_of minus 12 months (time kept) on."""
    cutoff = X.months_before_rolled(_as_of(as_of), 12)
    return (t.payments
            .where(F.col("created_at") >= cutoff)
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(money_sum("amount").alias("total"), F.count(F.lit(1)).alias("count")))


# ------------------------------------------------------------ platform counts

def platform_totals(t: Tables) -> DataFrame:
    """One row: vendors, clients, bookings and payments on the platform."""
    vendors = t.vendor_profiles.agg(F.count(F.lit(1)).alias("vendors"))
    clients = t.member_profiles.agg(F.count_if(F.col("kind") == "CLIENT").alias("clients"))
    bookings = t.bookings.agg(F.count(F.lit(1)).alias("bookings"))
    payments = t.payments.agg(F.count(F.lit(1)).alias("payments"))
    return vendors.crossJoin(clients).crossJoin(bookings).crossJoin(payments)


def booking_status_counts(t: Tables) -> DataFrame:
    return t.bookings.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def client_booking_status_counts(t: Tables) -> DataFrame:
    return t.bookings.groupBy("client_id", "status").agg(F.count(F.lit(1)).alias("count"))


def _status_map(bookings: DataFrame, key: str | None) -> DataFrame:
    """Status -> count map per key (or platform-wide); at most four entries each."""
    keys = [key] if key else []
    per_status = bookings.groupBy(*keys, "status").agg(F.count(F.lit(1)).alias("n"))
    return per_status.groupBy(*keys).agg(
        F.sum("n").alias("total_bookings"),
        F.map_from_entries(F.collect_list(F.struct("status", "n"))).alias("bookings_by_status"))


# ------------------------------------------------------------ payments

def filter_payments(payments: DataFrame, start=None, end=None, status=None,
                    method=None) -> DataFrame:
    """Inclusive created_at window, exact status and method ignoring case and
    accents; an absent parameter adds no filter."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created_at") >= X.ts_lit(start))
    if end is not None:
        cond = cond & (F.col("created_at") <= X.ts_lit(end))
    if status:
        cond = cond & (F.col("status") == F.lit(status))
    if method:
        cond = cond & X.equals_ci("method", method)
    return payments.where(cond)


def payment_summary(t: Tables, start=None, end=None, status=None, method=None) -> DataFrame:
    """Count, total, average and split totals; null aggregates become 0."""
    p = filter_payments(t.payments, start, end, status, method)
    return p.agg(
        F.count(F.lit(1)).alias("total_payments"),
        F.coalesce(money_sum("amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.avg("amount"), F.lit(0.0)).alias("average_amount"),
        F.coalesce(money_sum("admin_split"), F.lit(0.0)).alias("total_admin_split"),
        F.coalesce(money_sum("vendor_split"), F.lit(0.0)).alias("total_vendor_split"))


def payments_by_status(t: Tables) -> DataFrame:
    return t.payments.groupBy("status").agg(
        F.count(F.lit(1)).alias("count"), money_sum("amount").alias("total"))


def payments_by_method(t: Tables) -> DataFrame:
    """Per method, spellings equal ignoring case and accents forming one group.

    The exact spellings are aggregated first (a cheap binary-string hash
    aggregate with map-side combining); only the few distinct spellings then
    need the case- and accent-blind collation key.
    """
    exact = (t.payments.groupBy("method")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum("amount").alias("s")))
    return (exact.groupBy(X.ci_key("method").alias("k"))
            .agg(F.upper(F.min(F.col("method"))).alias("method"),
                 F.sum("n").alias("count"), F.sum("s").cast("double").alias("total"))
            .drop("k"))


# ------------------------------------------------------------ ratings

def client_related_feedback(t: Tables, *author: str) -> DataFrame:
    """Feedback whose author is a CLIENT user, or whose client_id is set.

    Adds the named columns of the author as f_<name>.
    """
    authors = t.app_users.select(F.col("id").alias("from_user_id"), F.col("role").alias("_role"),
                                 *[F.col(c).alias(f"f_{c}") for c in author])
    return (t.feedback.join(authors, "from_user_id", "left")
            .where((F.col("_role") == "CLIENT") | F.col("client_id").isNotNull())
            .drop("_role"))


def rating_summary(t: Tables) -> DataFrame:
    f = client_related_feedback(t)
    return f.agg(F.count(F.lit(1)).alias("total_feedback"),
                 F.coalesce(X.to_fixed(F.avg("rating"), 2), F.lit(0.0)).alias("average_rating"))


def client_rating_stats(t: Tables) -> DataFrame:
    """Per non-null client_id: average (2 decimals), count, email and name."""
    per_client = (t.feedback.where(F.col("client_id").isNotNull())
                  .groupBy("client_id")
                  .agg(F.avg("rating").alias("avg"), F.count(F.lit(1)).alias("total_feedback")))
    people = (t.clients.select(F.col("id").alias("client_id"), "user_id")
              .join(t.app_users.select(F.col("id").alias("user_id"), "email", "first_name",
                                       "last_name"), "user_id", "inner"))
    return (per_client.join(people, "client_id", "left")
            .select("client_id", "email",
                    F.coalesce(X.full_name("first_name", "last_name"), F.lit("Unknown")).alias("name"),
                    X.to_fixed("avg", 2).alias("average_rating"), "total_feedback"))


def rating_histogram(t: Tables) -> DataFrame:
    return t.feedback.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


# ------------------------------------------------------------ overview

def _growth(cur: str, prev: str) -> Column:
    rate = F.try_divide(F.col(cur) - F.col(prev), F.col(prev)) * F.lit(100.0)
    return F.when(F.col(prev) == 0, F.lit(0.0)).otherwise(X.to_fixed(rate, 1))


def growth_overview(t: Tables, as_of: dt.datetime | None = None) -> DataFrame:
    """Client, vendor, planner and active-booking counts with 30-day growth.

    Each table is read once: current and previous counts come from one
    aggregate with `count_if`, and the one-row results are combined.
    """
    cutoff = _as_of(as_of) - F.expr("INTERVAL 30 DAYS")
    users = t.app_users.select(F.col("id").alias("user_id"), F.col("created_at").alias("uc"))
    older = F.col("uc") < cutoff
    members = (t.member_profiles.join(users, "user_id", "left")
               .agg(F.count_if(F.col("kind") == "CLIENT").alias("total_clients"),
                    F.count_if((F.col("kind") == "CLIENT") & older).alias("prev_clients"),
                    F.count_if(F.col("kind") == "EVENT_PLANNER").alias("total_planners"),
                    F.count_if((F.col("kind") == "EVENT_PLANNER") & older).alias("prev_planners")))
    vendors = (t.vendor_profiles.join(users, "user_id", "left")
               .agg(F.count(F.lit(1)).alias("total_vendors"),
                    F.count_if(older).alias("prev_vendors")))
    active = F.col("status").isin("PENDING", "CONFIRMED")
    bookings = (t.bookings.where(active)
                .agg(F.count(F.lit(1)).alias("active_bookings"),
                     F.count_if(F.col("created_at") < cutoff).alias("prev_bookings")))
    row = members.crossJoin(vendors).crossJoin(bookings)
    return row.select(
        "total_clients", _growth("total_clients", "prev_clients").alias("client_growth"),
        "total_vendors", _growth("total_vendors", "prev_vendors").alias("vendor_growth"),
        "total_planners", _growth("total_planners", "prev_planners").alias("planner_growth"),
        "active_bookings", _growth("active_bookings", "prev_bookings").alias("booking_growth"))


# ------------------------------------------------------------ account pages

def _completed_payments(payments: DataFrame, key: str) -> DataFrame:
    return (payments.where(F.col("status") == "COMPLETED")
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("completed_payments"),
                 money_sum("amount").alias("completed_amount")))


def client_account_stats(t: Tables, user_id: str | None = None) -> DataFrame:
    """Per user with a CLIENT profile: profile, bookings per status (by profile
    id) and completed payments made (by payer user id).

    With `user_id`, only that user's bookings and payments are aggregated.
    """
    users = t.app_users.select(
        F.col("id").alias("user_id"), "email", "first_name", "last_name",
        F.nullif(F.col("phone"), F.lit("")).alias("phone"),
        F.nullif(F.col("avatar"), F.lit("")).alias("avatar"), "role", "created_at")
    clients = t.clients.select(F.col("id").alias("client_id"), "user_id")
    bookings, payments = t.bookings, t.payments
    if user_id is not None:
        clients = clients.where(F.col("user_id") == user_id)
        bookings = bookings.join(clients.select("client_id"), "client_id", "left_semi")
        payments = payments.where(F.col("user_id") == user_id)
    by_status = _status_map(bookings, "client_id")
    paid = _completed_payments(payments, "user_id")
    return (clients.join(users, "user_id", "inner")
            .join(by_status, "client_id", "left")
            .join(paid, "user_id", "left")
            .select("user_id", "email", "first_name", "last_name", "phone", "avatar", "role",
                    "created_at",
                    F.coalesce("total_bookings", F.lit(0)).cast("long").alias("total_bookings"),
                    F.coalesce("bookings_by_status",
                               F.create_map().cast("map<string,bigint>")).alias("bookings_by_status"),
                    F.coalesce("completed_payments", F.lit(0)).cast("long").alias("completed_payments"),
                    F.coalesce("completed_amount", F.lit(0.0)).alias("completed_amount")))


def planner_account_stats(t: Tables, user_id: str | None = None) -> DataFrame:
    """Per planner (or for one): profile and bio beside platform-wide figures (one shared row)."""
    vendors = t.vendor_profiles.agg(F.count(F.lit(1)).alias("total_vendors"))
    clients = t.member_profiles.agg(F.count_if(F.col("kind") == "CLIENT").alias("total_clients"))
    by_status = _status_map(t.bookings, None).select(
        F.coalesce("total_bookings", F.lit(0)).cast("long").alias("total_bookings"),
        "bookings_by_status")
    paid = (t.payments.where(F.col("status") == "COMPLETED")
            .agg(F.count(F.lit(1)).alias("completed_payments"),
                 F.coalesce(money_sum("amount"), F.lit(0.0)).alias("completed_amount")))
    # Global aggregates: exactly one row each, so the combined row is broadcast.
    figures = vendors.crossJoin(clients).crossJoin(by_status).crossJoin(paid)
    users = t.app_users.select(F.col("id").alias("user_id"), "email", "first_name",
                               "last_name", "phone")
    planners = t.planners.join(users, "user_id", "inner")
    if user_id is not None:
        planners = planners.where(F.col("user_id") == user_id)
    return (planners.crossJoin(F.broadcast(figures))
            .select("user_id", "email", "first_name", "last_name", "phone", "bio",
                    "total_vendors", "total_clients", "total_bookings", "bookings_by_status",
                    "completed_payments", "completed_amount"))


# ------------------------------------------------------------ scorecards

def _user_filters(df: DataFrame, **substrings) -> DataFrame:
    for column, text in substrings.items():
        if text:
            df = df.where(X.contains_ci(column, text))
    return df


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def client_scorecard(t: Tables, first_name: str | None = None, last_name: str | None = None,
                     email: str | None = None) -> DataFrame:
    """Per matching client: user fields, completed spend (by client_id) and
    booking counts per status. Each child table is aggregated on its own
    before the join, so bookings and payments never multiply each other."""
    users = t.app_users.select(F.col("id").alias("user_id"), "first_name", "last_name", "email",
                               "phone", "avatar", "created_at", "is_blocked", "is_reported")
    users = _user_filters(users, first_name=first_name, last_name=last_name, email=email)
    clients = t.clients.select(F.col("id").alias("client_id"), "user_id") \
        .join(users, "user_id", "inner")
    # Children are aggregated only for the clients that passed the filters.
    ids = clients.select("client_id")
    spent = (t.payments.where(F.col("status") == "COMPLETED").join(ids, "client_id", "left_semi")
             .groupBy("client_id").agg(money_sum("amount").alias("total_spent")))
    counts = t.bookings.join(ids, "client_id", "left_semi").groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in X.BOOKING_STATUSES])
    return (clients
            .join(spent, "client_id", "left")
            .join(counts, "client_id", "left")
            .select("client_id", "user_id", "first_name", "last_name", "email", "phone", "avatar",
                    "created_at", "is_blocked", "is_reported",
                    F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
                    _zero("total_bookings"), _zero("pending"), _zero("confirmed"),
                    _zero("completed"), _zero("cancelled")))


def vendor_filters(vendors: DataFrame, business_name=None, service_type=None,
                   status=None) -> DataFrame:
    """Substring filters ignoring case and accents, and an exact status."""
    if business_name:
        vendors = vendors.where(X.contains_ci("business_name", business_name))
    if service_type:
        vendors = vendors.where(X.contains_ci("service_type", service_type))
    if status:
        vendors = vendors.where(F.col("status") == F.lit(status))
    return vendors


def live_ratings(feedback: DataFrame) -> DataFrame:
    """Mean feedback rating per vendor_id (vendors without feedback absent)."""
    return (feedback.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
            .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("reviews")))


def vendor_scorecard(t: Tables, business_name=None, service_type=None, status=None) -> DataFrame:
    """Per matching vendor: live rating as 1-decimal text, service count and price range."""
    vendors = vendor_filters(t.vendor_profiles, business_name, service_type, status)
    # Children are aggregated only for the vendors that passed the filters.
    ids = vendors.select(F.col("id").alias("vendor_id"))
    services = (t.offered_services.join(ids, "vendor_id", "left_semi").groupBy("vendor_id")
                .agg(F.count(F.lit(1)).alias("service_count"),
                     F.min("base_price").alias("lo"), F.max("base_price").alias("hi")))
    users = t.app_users.select(F.col("id").alias("user_id"), "first_name", "last_name", "email",
                               "phone", "avatar", F.col("created_at").alias("user_created_at"))
    ratings = live_ratings(t.feedback.join(ids, "vendor_id", "left_semi"))
    return (vendors.join(ratings.withColumnRenamed("vendor_id", "id"), "id", "left")
            .join(services.withColumnRenamed("vendor_id", "id"), "id", "left")
            .join(users, "user_id", "left")
            .select("id", "business_name", "description", "service_type", "status",
                    F.coalesce(X.to_fixed_text("avg_rating", 1), F.lit("0.0")).alias("rating"),
                    F.coalesce("service_count", F.lit(0)).cast("long").alias("service_count"),
                    X.price_range("lo", "hi").alias("price_range"),
                    "first_name", "last_name", "email", "phone", "avatar", "user_created_at"))


# ------------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what several reports return, over the same tables
# registered as views. Timestamps are read in UTC. Used by the tests.

_UTC = "(created_at AT TIME ZONE 'UTC')"

MONTHLY_REVENUE_SQL = f"""
SELECT CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
       sum(amount) AS total
FROM payments
WHERE status = 'COMPLETED' AND {_UTC} > TIMESTAMP '2026-05-01 00:00:00'
GROUP BY 1, 2
"""

MONTHLY_PAYMENTS_SQL = f"""
SELECT CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
       count(*) AS count, sum(amount) AS total
FROM payments
WHERE {_UTC} > TIMESTAMP '2026-05-01 00:00:00'
GROUP BY 1, 2
"""

MONTHLY_PAYMENT_TREND_SQL = f"""
SELECT strftime({_UTC}, '%Y-%m') AS month, sum(amount) AS total, count(*) AS count
FROM payments
WHERE {_UTC} >= TIMESTAMP '2025-11-01 00:00:00'
GROUP BY 1
"""

PLATFORM_TOTALS_SQL = """
SELECT (SELECT count(*) FROM vendor_profiles) AS vendors,
       (SELECT count(*) FROM member_profiles WHERE kind = 'CLIENT') AS clients,
       (SELECT count(*) FROM bookings) AS bookings,
       (SELECT count(*) FROM payments) AS payments
"""

BOOKING_STATUS_COUNTS_SQL = "SELECT status, count(*) AS count FROM bookings GROUP BY status"

CLIENT_BOOKING_STATUS_COUNTS_SQL = """
SELECT client_id, status, count(*) AS count FROM bookings GROUP BY client_id, status
"""

PAYMENT_SUMMARY_SQL = """
SELECT count(*) AS total_payments, coalesce(sum(amount), 0) AS total_amount,
       coalesce(avg(amount), 0) AS average_amount,
       coalesce(sum(admin_split), 0) AS total_admin_split,
       coalesce(sum(vendor_split), 0) AS total_vendor_split
FROM payments
"""

PAYMENTS_BY_STATUS_SQL = """
SELECT status, count(*) AS count, sum(amount) AS total FROM payments GROUP BY status
"""

PAYMENTS_BY_METHOD_SQL = """
SELECT upper(method) AS method, count(*) AS count, sum(amount) AS total
FROM payments GROUP BY upper(method)
"""

RATING_HISTOGRAM_SQL = "SELECT rating, count(*) AS count FROM feedback GROUP BY rating"


def _fixed_sql(x: str, d: int) -> str:
    """JS toFixed in DuckDB: exact ties by round(), the rest by printf."""
    return (f"CASE WHEN ({x}) * {2 ** (d + 1)} = floor(({x}) * {2 ** (d + 1)}) "
            f"THEN round({x}, {d}) ELSE CAST(printf('%.{d}f', {x}) AS DOUBLE) END")


RATING_SUMMARY_SQL = f"""
SELECT count(*) AS total_feedback,
       coalesce({_fixed_sql('avg(f.rating)', 2)}, 0) AS average_rating
FROM feedback f LEFT JOIN app_users u ON u.id = f.from_user_id
WHERE u.role = 'CLIENT' OR f.client_id IS NOT NULL
"""

CLIENT_RATING_STATS_SQL = f"""
SELECT f.client_id, u.email,
       coalesce(u.first_name || ' ' || u.last_name, 'Unknown') AS name,
       {_fixed_sql('avg(f.rating)', 2)} AS average_rating, count(*) AS total_feedback
FROM feedback f
LEFT JOIN member_profiles m ON m.id = f.client_id AND m.kind = 'CLIENT'
LEFT JOIN app_users u ON u.id = m.user_id
WHERE f.client_id IS NOT NULL
GROUP BY f.client_id, u.email, u.first_name, u.last_name
"""

CLIENT_SCORECARD_SQL = """
WITH spent AS (SELECT client_id, sum(amount) AS s FROM payments WHERE status = 'COMPLETED'
               GROUP BY client_id),
     counts AS (SELECT client_id, count(*) AS n,
                       count(*) FILTER (WHERE status = 'PENDING') AS pending,
                       count(*) FILTER (WHERE status = 'CONFIRMED') AS confirmed,
                       count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
                       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled
                FROM bookings GROUP BY client_id)
SELECT m.id AS client_id, m.user_id, u.first_name, u.last_name, u.email, u.phone, u.avatar,
       u.created_at, u.is_blocked, u.is_reported, coalesce(s.s, 0) AS total_spent,
       coalesce(c.n, 0) AS total_bookings, coalesce(c.pending, 0) AS pending,
       coalesce(c.confirmed, 0) AS confirmed, coalesce(c.completed, 0) AS completed,
       coalesce(c.cancelled, 0) AS cancelled
FROM member_profiles m JOIN app_users u ON u.id = m.user_id
LEFT JOIN spent s ON s.client_id = m.id LEFT JOIN counts c ON c.client_id = m.id
WHERE m.kind = 'CLIENT' AND strip_accents(lower(u.first_name)) LIKE '%an%'
"""

GROWTH_OVERVIEW_SQL = f"""
WITH m AS (
  SELECT m.kind, u.created_at < TIMESTAMPTZ '2026-10-02 00:00:00+00' AS older
  FROM member_profiles m LEFT JOIN app_users u ON u.id = m.user_id),
v AS (
  SELECT u.created_at < TIMESTAMPTZ '2026-10-02 00:00:00+00' AS older
  FROM vendor_profiles v LEFT JOIN app_users u ON u.id = v.user_id),
c AS (
  SELECT count(*) FILTER (WHERE kind = 'CLIENT') AS cc,
         count(*) FILTER (WHERE kind = 'CLIENT' AND older) AS pc,
         count(*) FILTER (WHERE kind = 'EVENT_PLANNER') AS cp,
         count(*) FILTER (WHERE kind = 'EVENT_PLANNER' AND older) AS pp FROM m),
d AS (SELECT count(*) AS cv, count(*) FILTER (WHERE older) AS pv FROM v),
b AS (SELECT count(*) AS cb,
             count(*) FILTER (WHERE created_at < TIMESTAMPTZ '2026-10-02 00:00:00+00') AS pb
      FROM bookings WHERE status IN ('PENDING', 'CONFIRMED'))
SELECT cc AS total_clients,
       CASE WHEN pc = 0 THEN 0.0 ELSE {_fixed_sql('(cc - pc) / pc * 100', 1)} END AS client_growth,
       cv AS total_vendors,
       CASE WHEN pv = 0 THEN 0.0 ELSE {_fixed_sql('(cv - pv) / pv * 100', 1)} END AS vendor_growth,
       cp AS total_planners,
       CASE WHEN pp = 0 THEN 0.0 ELSE {_fixed_sql('(cp - pp) / pp * 100', 1)} END AS planner_growth,
       cb AS active_bookings,
       CASE WHEN pb = 0 THEN 0.0 ELSE {_fixed_sql('(cb - pb) / pb * 100', 1)} END AS booking_growth
FROM c, d, b
"""
