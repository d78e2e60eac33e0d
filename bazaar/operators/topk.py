"""Top-k dashboard lists.

Each list takes the k rows first (`orderBy().limit()`, planned as a
per-partition top-k and a final merge of k rows per task) and joins the
names afterwards, so the joins touch k rows instead of whole tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.session import checkpointed
from bazaar.sources.tables import Tables


def _users(t: Tables, prefix: str, *cols: str) -> DataFrame:
    return t.app_users.select(*[F.col(c).alias(f"{prefix}{c}") for c in ("id", *cols)])


def _rows_for(table: DataFrame, top: DataFrame, *keys: str, column: str = "id") -> DataFrame:
    """Rows of a large table whose `column` is one of the top rows' keys.

    The keys come from a `limit(k)` frame, so at most k * len(keys) ids are
    broadcast; the table is filtered where it lies, never shuffled whole.
    """
    ids = None
    for key in keys:
        part = top.select(F.col(key).alias(column))
        ids = part if ids is None else ids.unionByName(part)
    return table.join(F.broadcast(ids.distinct()), column, "left_semi")


def _named_users(t: Tables, top: DataFrame, keys, prefix: str, *cols: str) -> DataFrame:
    users = _rows_for(t.app_users, top, *keys)
    return users.select(*[F.col(c).alias(f"{prefix}{c}") for c in ("id", *cols)])


def recent_payments(t: Tables, as_of: dt.datetime | None = None, k: int = 10) -> DataFrame:
    """The k newest payments of the last seven days with both parties."""
    cutoff = X.ts_lit(as_of or X.DEFAULT_AS_OF) - F.expr("INTERVAL 7 DAYS")
    # k rows, used three times below: materialised once.
    top = (t.payments.where(F.col("created_at") >= cutoff)
           .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
           .transform(checkpointed))
    cols = ("first_name", "last_name", "email")
    keys = ("user_id", "recipient_id")
    return (top.join(_named_users(t, top, keys, "p_", *cols), F.col("user_id") == F.col("p_id"),
                     "left")
            .join(_named_users(t, top, keys, "r_", *cols), F.col("recipient_id") == F.col("r_id"),
                  "left")
            .select("id", "amount", "status", "method", "created_at",
                    X.full_name("p_first_name", "p_last_name").alias("user_name"),
                    F.col("p_email").alias("user_email"),
                    X.full_name("r_first_name", "r_last_name").alias("recipient_name"),
                    F.col("r_email").alias("recipient_email")))


def recent_vendors(t: Tables, k: int = 5) -> DataFrame:
    """The k vendors whose accounts are newest."""
    users = _users(t, "", "first_name", "last_name", "email", "avatar", "created_at") \
        .withColumnRenamed("id", "user_id")
    return (t.vendor_profiles.select("id", "user_id", "business_name", "status")
            .join(users, "user_id", "inner")
            .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "business_name", "status", "first_name", "last_name", "email",
                    "avatar", "created_at"))


def recent_clients(t: Tables, k: int = 5) -> DataFrame:
    """The k CLIENT profiles whose accounts are newest."""
    users = _users(t, "", "first_name", "last_name", "email", "avatar", "created_at") \
        .withColumnRenamed("id", "user_id")
    return (t.clients.join(users, "user_id", "inner")
            .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
            .select("id", "user_id", "first_name", "last_name", "email", "avatar", "created_at"))


def recent_bookings(t: Tables, k: int = 5) -> DataFrame:
    """The k newest bookings with client name, service and vendor."""
    top = (t.bookings.select("id", "created_at", "event_date", "status", "client_id", "service_id")
           .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
           .transform(checkpointed))
    clients = _rows_for(t.clients, top, "client_id").select(
        F.col("id").alias("client_id"), F.col("user_id").alias("c_user"))
    users = t.app_users.join(F.broadcast(clients.select(F.col("c_user").alias("id"))), "id",
                             "left_semi").select(*[F.col(c).alias(f"c_{c}") for c in
                                                   ("id", "first_name", "last_name")])
    services = _rows_for(t.offered_services, top, "service_id").select(
        F.col("id").alias("service_id"), F.col("name").alias("service_name"), "vendor_id")
    vendors = t.vendor_profiles.join(F.broadcast(services.select(F.col("vendor_id").alias("id"))),
                                     "id", "left_semi").select(F.col("id").alias("vendor_id"),
                                                               "business_name")
    return (top.join(clients, "client_id", "left")
            .join(users, F.col("c_user") == F.col("c_id"), "left")
            .join(services, "service_id", "left")
            .join(vendors, "vendor_id", "left")
            .select("id", "created_at", "event_date", "status",
                    F.col("c_first_name").alias("client_first_name"),
                    F.col("c_last_name").alias("client_last_name"), "service_name", "vendor_id",
                    "business_name"))


def recent_feedback(t: Tables, k: int = 5) -> DataFrame:
    """The k newest feedback rows with both users' names and avatars."""
    top = (t.feedback.select("id", "rating", "comment", "created_at", "from_user_id", "to_user_id")
           .orderBy(F.col("created_at").desc(), F.col("id").asc()).limit(k)
           .transform(checkpointed))
    cols = ("first_name", "last_name", "avatar")
    keys = ("from_user_id", "to_user_id")
    return (top.join(_named_users(t, top, keys, "f_", *cols), F.col("from_user_id") == F.col("f_id"),
                     "left")
            .join(_named_users(t, top, keys, "t_", *cols), F.col("to_user_id") == F.col("t_id"),
                  "left")
            .select("id", "rating", "comment", "created_at",
                    F.col("f_first_name").alias("from_first_name"),
                    F.col("f_last_name").alias("from_last_name"),
                    F.col("f_avatar").alias("from_avatar"),
                    F.col("t_first_name").alias("to_first_name"),
                    F.col("t_last_name").alias("to_last_name"),
                    F.col("t_avatar").alias("to_avatar")))


def top_vendor_categories(t: Tables, k: int = 5) -> DataFrame:
    """Service types (equal ignoring case and accents) with the most vendors."""
    exact = t.vendor_profiles.groupBy("service_type").agg(F.count(F.lit(1)).alias("n"))
    grouped = (exact.groupBy(X.ci_key("service_type").alias("key"))
               .agg(F.upper(F.min(F.col("service_type"))).alias("service_type"),
                    F.sum("n").alias("count")))
    return (grouped.orderBy(F.col("count").desc(), F.col("service_type").asc()).limit(k)
            .select("service_type", "count"))


def top_rated_vendors(t: Tables, k: int = 10) -> DataFrame:
    """The k vendors with the best average rating (4 decimals), with review counts."""
    stats = (t.feedback.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
             .agg(F.avg("rating").alias("avg"), F.count(F.lit(1)).alias("review_count")))
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), "business_name")
    return (stats.join(vendors, "vendor_id", "inner")
            .select("vendor_id", "business_name", F.round("avg", 4).alias("average_rating"),
                    "review_count")
            .orderBy(F.col("average_rating").desc(), F.col("vendor_id").asc()).limit(k))


# ------------------------------------------------------------ reference SQL (DuckDB)

RECENT_PAYMENTS_SQL = """
SELECT p.id, p.amount, p.status, p.method, p.created_at,
       a.first_name || ' ' || a.last_name AS user_name, a.email AS user_email,
       b.first_name || ' ' || b.last_name AS recipient_name, b.email AS recipient_email
FROM (SELECT * FROM payments
      WHERE created_at >= TIMESTAMPTZ '2026-10-25 00:00:00+00'
      ORDER BY created_at DESC, id LIMIT 10) p
LEFT JOIN app_users a ON a.id = p.user_id LEFT JOIN app_users b ON b.id = p.recipient_id
"""

RECENT_VENDORS_SQL = """
SELECT v.id, v.business_name, v.status, u.first_name, u.last_name, u.email, u.avatar,
       u.created_at
FROM vendor_profiles v JOIN app_users u ON u.id = v.user_id
ORDER BY u.created_at DESC, v.id LIMIT 5
"""

RECENT_CLIENTS_SQL = """
SELECT m.id, m.user_id, u.first_name, u.last_name, u.email, u.avatar, u.created_at
FROM member_profiles m JOIN app_users u ON u.id = m.user_id
WHERE m.kind = 'CLIENT'
ORDER BY u.created_at DESC, m.id LIMIT 5
"""

RECENT_FEEDBACK_SQL = """
SELECT f.id, f.rating, f.comment, f.created_at, a.first_name AS from_first_name,
       a.last_name AS from_last_name, a.avatar AS from_avatar, b.first_name AS to_first_name,
       b.last_name AS to_last_name, b.avatar AS to_avatar
FROM (SELECT * FROM feedback ORDER BY created_at DESC, id LIMIT 5) f
LEFT JOIN app_users a ON a.id = f.from_user_id LEFT JOIN app_users b ON b.id = f.to_user_id
"""

TOP_RATED_VENDORS_SQL = """
SELECT f.vendor_id, v.business_name, round(avg(f.rating), 4) AS average_rating,
       count(*) AS review_count
FROM feedback f JOIN vendor_profiles v ON v.id = f.vendor_id
GROUP BY f.vendor_id, v.business_name
ORDER BY average_rating DESC, f.vendor_id LIMIT 10
"""

TOP_VENDOR_CATEGORIES_SQL = """
SELECT upper(service_type) AS service_type, count(*) AS count
FROM vendor_profiles GROUP BY upper(service_type)
ORDER BY count DESC, service_type LIMIT 5
"""

RECENT_BOOKINGS_SQL = """
SELECT b.id, b.created_at, b.event_date, b.status, u.first_name AS client_first_name,
       u.last_name AS client_last_name, s.name AS service_name, s.vendor_id, v.business_name
FROM (SELECT * FROM bookings ORDER BY created_at DESC, id LIMIT 5) b
LEFT JOIN member_profiles m ON m.id = b.client_id AND m.kind = 'CLIENT'
LEFT JOIN app_users u ON u.id = m.user_id
LEFT JOIN offered_services s ON s.id = b.service_id
LEFT JOIN vendor_profiles v ON v.id = s.vendor_id
"""
