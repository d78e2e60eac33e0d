"""Listings: projections, filters and joins over whole tables.

An endpoint that served one signed-in user becomes one plan over all users;
an optional key filter narrows it. Required relations are inner joins,
optional ones left joins, and to-many children are aggregated on their own
before a left join, so no listing multiplies rows. Sorting and paging are
left to `paging.paginate`, so a caller that needs one page gets a top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.operators.filters import filter_rows
from bazaar.operators.paging import paginate_per_key
from bazaar.operators.reports import client_related_feedback, filter_payments, vendor_filters
from bazaar.sources.tables import Tables


def _users(t: Tables, prefix: str, *cols: str) -> DataFrame:
    """app_users under a prefix, keyed `<prefix>id`."""
    return t.app_users.select(*[F.col(c).alias(f"{prefix}{c}") for c in ("id", *cols)])


def _key_filter(df: DataFrame, column: str, value) -> DataFrame:
    if value is None:
        return df
    values = list(value) if isinstance(value, (list, tuple, set)) else [value]
    return df.where(F.col(column).isin(*values))


# ------------------------------------------------------------ people

def user_profiles(t: Tables, user_id=None) -> DataFrame:
    """Every user's public fields, as stored."""
    df = t.app_users.select("id", "email", "first_name", "last_name", "phone", "avatar", "role",
                            "created_at")
    return _key_filter(df, "id", user_id)


def resolve_profiles(t: Tables) -> DataFrame:
    """Each user's id, email, role and the profile id its role selects."""
    profiles = (t.member_profiles.select(F.col("user_id"), F.col("kind").alias("role"),
                                         F.col("id").alias("profile_id"))
                .unionByName(t.vendor_profiles.select("user_id", F.lit("VENDOR").alias("role"),
                                                      F.col("id").alias("profile_id"))))
    users = t.app_users.select(F.col("id").alias("user_id"), "email", "role")
    return users.join(profiles, ["user_id", "role"], "left") \
        .select("user_id", "email", "role", "profile_id")


def client_directory(t: Tables, client_id=None) -> DataFrame:
    users = _users(t, "", "first_name", "last_name", "email", "phone", "created_at",
                   "is_blocked").withColumnRenamed("id", "user_id")
    df = (t.clients.join(users, "user_id", "inner")
          .select("id", "user_id", X.full_name("first_name", "last_name").alias("name"), "email",
                  "phone", "created_at", (~F.col("is_blocked")).alias("is_active")))
    return _key_filter(df, "id", client_id)


def planner_directory(t: Tables, planner_id=None) -> DataFrame:
    users = _users(t, "", "email", "first_name", "last_name", "phone", "avatar", "is_blocked",
                   "created_at").withColumnRenamed("id", "user_id")
    df = t.planners.join(users, "user_id", "inner").select(
        "id", "user_id", "bio", "email", "first_name", "last_name", "phone", "avatar",
        "is_blocked", "created_at")
    return _key_filter(df, "id", planner_id)


def vendor_directory(t: Tables, vendor_id=None) -> DataFrame:
    users = _users(t, "", "email", "first_name", "last_name", "phone", "avatar", "is_blocked",
                   "created_at").withColumnRenamed("id", "user_id")
    df = t.vendor_profiles.join(users, "user_id", "inner").select(
        "id", "business_name", "service_type", "status", "email", "first_name", "last_name",
        "phone", "avatar", "is_blocked", "created_at")
    return _key_filter(df, "id", vendor_id)


def vendor_listing(t: Tables, business_name=None, service_type=None, status=None) -> DataFrame:
    """Vendors with contact fields, stored rating and service count."""
    vendors = vendor_filters(t.vendor_profiles, business_name, service_type, status)
    ids = vendors.select(F.col("id").alias("vendor_id"))
    counts = (t.offered_services.join(ids, "vendor_id", "left_semi")
              .groupBy(F.col("vendor_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("service_count")))
    users = _users(t, "u_", "email", "first_name", "last_name", "phone", "is_blocked",
                   "created_at")
    return (vendors.join(counts, "id", "left")
            .join(users, F.col("user_id") == F.col("u_id"), "left")
            .select("id", "user_id", "business_name", F.col("u_email").alias("email"),
                    X.full_name("u_first_name", "u_last_name").alias("name"),
                    F.col("u_phone").alias("phone"), "service_type", "status",
                    (F.col("status") == "APPROVED").alias("is_active"), "rating",
                    F.coalesce("service_count", F.lit(0)).cast("long").alias("service_count"),
                    F.col("u_is_blocked").alias("is_blocked"),
                    F.col("u_created_at").alias("created_at")))


# ------------------------------------------------------------ payments

def _service_context(t: Tables) -> DataFrame:
    """service id -> name, price and its vendor."""
    services = t.offered_services.select(F.col("id").alias("b_service_id"),
                                         F.col("name").alias("service_name"),
                                         F.col("base_price").alias("service_price"),
                                         F.col("vendor_id").alias("s_vendor_id"))
    vendors = t.vendor_profiles.select(F.col("id").alias("s_vendor_id"),
                                       F.col("business_name").alias("vendor_business_name"),
                                       F.col("user_id").alias("vendor_user_id"))
    return services.join(vendors, "s_vendor_id", "left")


def _booking_context(t: Tables, for_rows: DataFrame | None = None) -> DataFrame:
    """booking id -> event date, location, status, service and its vendor.

    With `for_rows` (a filtered listing with a booking_id column) only the
    bookings those rows name are looked up.
    """
    bookings = t.bookings
    if for_rows is not None:
        bookings = bookings.join(for_rows.select(F.col("booking_id").alias("id"))
                                 .where(F.col("id").isNotNull()).distinct(), "id", "left_semi")
    return (bookings.select(F.col("id").alias("b_id"), F.col("event_date").alias("b_event_date"),
                              F.col("location").alias("b_location"),
                              F.col("status").alias("b_status"),
                              F.col("service_id").alias("b_service_id"))
            .join(_service_context(t), "b_service_id", "left"))


def payment_ledger(t: Tables) -> DataFrame:
    """Payments whose payer exists, with payer name and event (service) name."""
    payer = _users(t, "p_", "first_name", "last_name")
    ctx = _booking_context(t).select("b_id", "service_name")
    return (t.payments.join(payer, F.col("user_id") == F.col("p_id"), "inner")
            .join(ctx, F.col("booking_id") == F.col("b_id"), "left")
            .select("id", X.full_name("p_first_name", "p_last_name").alias("payer_name"), "amount",
                    "created_at", "status", "method",
                    X.or_default("service_name", "N/A").alias("event_name")))


def payment_report(t: Tables, start=None, end=None, status=None, method=None) -> DataFrame:
    """Payments in an inclusive created_at window with parties and booking details."""
    p = filter_payments(t.payments, start, end, status, method)
    payer = _users(t, "p_", "first_name", "last_name", "email")
    recipient = _users(t, "r_", "first_name", "last_name", "email")
    ctx = _booking_context(t, p).select("b_id", "b_event_date", "service_name",
                                        "vendor_business_name")
    return (p.join(payer, F.col("user_id") == F.col("p_id"), "left")
            .join(recipient, F.col("recipient_id") == F.col("r_id"), "left")
            .join(ctx, F.col("booking_id") == F.col("b_id"), "left")
            .select("id", "amount", "status", "method", "transaction_id", "admin_split",
                    "vendor_split", "created_at",
                    X.full_name("p_first_name", "p_last_name").alias("user_name"),
                    F.col("p_email").alias("user_email"),
                    X.full_name("r_first_name", "r_last_name").alias("recipient_name"),
                    F.col("r_email").alias("recipient_email"),
                    F.when(F.col("booking_id").isNotNull(), F.col("b_id")).alias("booking_id"),
                    F.col("b_event_date").alias("event_date"), "service_name",
                    F.col("vendor_business_name").alias("vendor_name")))


def _person(prefix: str, *cols: str):
    return F.when(F.col(f"{prefix}id").isNotNull(),
                  F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in ("id", *cols)]))


def payment_search(t: Tables, status=None, amount_gte=None, amount_lte=None) -> DataFrame:
    """Payments by status and amount range with payer, recipient and booking."""
    p = filter_rows(t.payments, eq={"status": status}, ranges={"amount": (amount_gte, amount_lte)})
    cols = ("first_name", "last_name", "email", "avatar")
    ctx = _booking_context(t, p).select("b_id", "b_event_date", "service_name")
    booking = F.when(F.col("booking_id").isNotNull(), F.struct(
        F.col("booking_id").alias("id"), F.col("b_event_date").alias("event_date"),
        X.or_default("service_name", "Unknown Service").alias("service_name")))
    return (p.join(_users(t, "p_", *cols), F.col("user_id") == F.col("p_id"), "left")
            .join(_users(t, "r_", *cols), F.col("recipient_id") == F.col("r_id"), "left")
            .join(ctx, F.col("booking_id") == F.col("b_id"), "left")
            .select("id", "amount", "status", "method", "transaction_id", "created_at",
                    "updated_at", "admin_split", "vendor_split",
                    _person("p_", *cols).alias("payer"), _person("r_", *cols).alias("recipient"),
                    booking.alias("booking")))


def _client_payments(t: Tables) -> DataFrame:
    """Payments whose payer is the user of a CLIENT profile."""
    client_users = t.clients.select("user_id").distinct()
    return t.payments.join(client_users, "user_id", "left_semi")


def client_payment_history(t: Tables, status=None, user_id=None) -> DataFrame:
    """Each client's payments with the booking, service and vendor behind them.

    Only an exact payment status filters; any other value is ignored.
    """
    p = _key_filter(_client_payments(t), "user_id", user_id)
    if status in X.PAYMENT_STATUSES:
        p = p.where(F.col("status") == F.lit(status))
    ctx = _booking_context(t)
    booking = F.when(F.col("booking_id").isNotNull(), F.struct(
        F.col("booking_id").alias("id"), F.col("b_event_date").alias("event_date"),
        F.col("b_location").alias("location"), F.col("b_status").alias("status"),
        F.col("service_name"), F.col("service_price"),
        F.col("s_vendor_id").alias("vendor_id"),
        F.col("vendor_business_name").alias("business_name")))
    return (p.join(ctx, F.col("booking_id") == F.col("b_id"), "left")
            .select("id", "user_id", "amount", "status", "method", "transaction_id",
                    "created_at", "updated_at", booking.alias("booking")))


def client_payment_feed(t: Tables, user_id=None) -> DataFrame:
    p = _key_filter(_client_payments(t), "user_id", user_id)
    ctx = _booking_context(t).select("b_id", "service_name", "vendor_business_name")
    return (p.join(ctx, F.col("booking_id") == F.col("b_id"), "left")
            .select("id", "user_id", "amount", "status", "method", "created_at",
                    X.or_default("service_name", "N/A").alias("service"),
                    X.or_default("vendor_business_name", "N/A").alias("vendor")))


def client_open_bookings(t: Tables, client_id=None) -> DataFrame:
    """Per client: PENDING and CONFIRMED bookings, counted and listed by event date."""
    bookings = _key_filter(t.bookings.where(F.col("status").isin("PENDING", "CONFIRMED")),
                           "client_id", client_id)
    open_ = (bookings.join(_service_context(t), F.col("service_id") == F.col("b_service_id"), "left")
             .select("client_id", "status", F.struct(
                 F.col("event_date"), F.col("id"), F.col("location"),
                 F.col("service_name"), F.col("service_price").alias("price"),
                 F.col("vendor_business_name").alias("vendor_name")).alias("item")))
    lists = open_.groupBy("client_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("status") == "PENDING", F.col("item")))).alias("p"),
        F.array_sort(F.collect_list(F.when(F.col("status") == "CONFIRMED", F.col("item")))).alias("c"))
    shape = ("id", "event_date", "location", "service_name", "price", "vendor_name")

    empty = F.array().cast("array<struct<event_date:timestamp,id:string,location:string,"
                           "service_name:string,price:double,vendor_name:string>>")

    def reorder(c):
        return F.transform(F.coalesce(F.col(c), empty),
                           lambda x: F.struct(*[x[f].alias(f) for f in shape]))

    clients = _key_filter(t.clients.select(F.col("id").alias("client_id")), "client_id", client_id)
    return (clients.join(lists, "client_id", "left")
            .select("client_id", F.size(reorder("p")).cast("long").alias("pending_count"),
                    reorder("p").alias("pending"),
                    F.size(reorder("c")).cast("long").alias("confirmed_count"),
                    reorder("c").alias("confirmed")))


# ------------------------------------------------------------ feedback

def feedback_feed(t: Tables, feedback_id=None) -> DataFrame:
    authors = _users(t, "a_", "first_name", "last_name")
    df = (t.feedback.join(authors, F.col("from_user_id") == F.col("a_id"), "inner")
          .select("id", X.full_name("a_first_name", "a_last_name").alias("author_name"), "rating",
                  "comment", "created_at"))
    return _key_filter(df, "id", feedback_id)


def feedback_search(t: Tables, rating=None, comment=None) -> DataFrame:
    """Feedback by exact rating and comment substring with both users and the service."""
    f = filter_rows(t.feedback, eq={"rating": rating}, contains={"comment": comment})
    cols = ("first_name", "last_name", "avatar", "role")
    ctx = _booking_context(t, f).select("b_id", "b_event_date", "service_name")
    booking = F.when(F.col("b_id").isNotNull(), F.struct(
        F.col("b_id").alias("id"), F.col("b_event_date").alias("event_date"), "service_name"))
    return (f.join(_users(t, "f_", *cols), F.col("from_user_id") == F.col("f_id"), "left")
            .join(_users(t, "t_", *cols), F.col("to_user_id") == F.col("t_id"), "left")
            .join(ctx, F.col("booking_id") == F.col("b_id"), "left")
            .select("id", "rating", "comment", "created_at",
                    _person("f_", *cols).alias("from_user"),
                    _person("t_", *cols).alias("to_user"),
                    booking.alias("booking")))


CLIENT_FEEDBACK_COLUMNS = (
    "id", "rating", "comment", "created_at", "from_user_id", "from_email", "from_name",
    "from_role", "to_user_id", "to_email", "to_name", "to_role", "vendor_id", "business_name",
    "booking_id", "event_date", "booking_status")


def client_feedback(t: Tables, with_service: bool = False) -> DataFrame:
    """Client-related feedback with both users, the vendor and the booking."""
    cols = ("email", "first_name", "last_name", "role")
    ctx = _booking_context(t).select("b_id", "b_event_date", "b_status", "service_name")
    vendors = t.vendor_profiles.select(F.col("id").alias("v_id"),
                                       F.col("business_name").alias("business_name"))
    df = (client_related_feedback(t, *cols)
          .join(_users(t, "t_", *cols), F.col("to_user_id") == F.col("t_id"), "left")
          .join(vendors, F.col("vendor_id") == F.col("v_id"), "left")
          .join(ctx, F.col("booking_id") == F.col("b_id"), "left")
          .select("id", "rating", "comment", "created_at", "from_user_id",
                  F.col("f_email").alias("from_email"),
                  X.full_name("f_first_name", "f_last_name").alias("from_name"),
                  F.col("f_role").alias("from_role"), "to_user_id",
                  F.col("t_email").alias("to_email"),
                  X.full_name("t_first_name", "t_last_name").alias("to_name"),
                  F.col("t_role").alias("to_role"), "vendor_id", "business_name", "booking_id",
                  F.col("b_event_date").alias("event_date"),
                  F.col("b_status").alias("booking_status"), "service_name"))
    return df if with_service else df.drop("service_name")


def complaints(t: Tables, as_written: bool = False) -> DataFrame:
    """Client-related feedback with rating <= 3 or any comment, plus the service name.

    `as_written=True` keeps only the comment test, as the original filter
    object lost its first condition.
    """
    df = client_feedback(t, with_service=True)
    has_comment = F.col("comment").isNotNull()
    return df.where(has_comment if as_written else ((F.col("rating") <= 3) | has_comment))


# ------------------------------------------------------------ bookings

TIMELINE_COLUMNS = ("booking_id", "client_id", "event_date", "location", "attendees", "status",
                    "special_requests", "created_at", "service_name", "base_price", "category",
                    "business_name", "vendor_rating", "tier", "tier_price", "tier_description")


def is_upcoming(today):
    return (F.col("event_date") >= today) | F.col("status").isin("PENDING", "CONFIRMED")


def is_past(today):
    return (F.col("event_date") < today) | F.col("status").isin("COMPLETED", "CANCELLED")


def booking_timeline(t: Tables, kind: str, as_of: dt.datetime | None = None,
                     client_id=None) -> DataFrame:
    """Upcoming or past bookings with service, vendor and optional tier.

    The two sets overlap on purpose: an overdue PENDING booking is both.
    """
    today = X.start_of_day(X.ts_lit(as_of or X.DEFAULT_AS_OF))
    cond = is_upcoming(today) if kind == "upcoming" else is_past(today)
    services = t.offered_services.select(F.col("id").alias("service_id"),
                                         F.col("name").alias("service_name"), "base_price",
                                         "category", F.col("vendor_id").alias("s_vendor_id"))
    vendors = t.vendor_profiles.select(F.col("id").alias("s_vendor_id"), "business_name",
                                       F.col("rating").alias("vendor_rating"))
    tiers = t.service_tiers.select(F.col("id").alias("service_tier_id"), "tier",
                                   F.col("price").alias("tier_price"),
                                   F.col("description").alias("tier_description"))
    b = _key_filter(t.bookings.where(cond), "client_id", client_id)
    has_tier = F.col("service_tier_id").isNotNull()
    return (b.join(services, "service_id", "left")
            .join(vendors, "s_vendor_id", "left")
            .join(tiers, "service_tier_id", "left")
            .select(F.col("id").alias("booking_id"), "client_id", "event_date",
                    F.coalesce("location", F.lit("")).alias("location"),
                    F.coalesce("attendees", F.lit(0)).alias("attendees"), "status",
                    F.coalesce("special_requests", F.lit("")).alias("special_requests"),
                    "created_at", "service_name", "base_price", "category", "business_name",
                    "vendor_rating", F.when(has_tier, F.col("tier")).alias("tier"),
                    F.when(has_tier, F.col("tier_price")).alias("tier_price"),
                    F.when(has_tier, F.coalesce("tier_description", F.lit("")))
                    .alias("tier_description")))


def client_booking_pages(t: Tables, as_of: dt.datetime | None = None, page: int = 1,
                         limit: int = 10) -> DataFrame:
    """For every client at once: one page of upcoming bookings, total and page count."""
    today = X.start_of_day(X.ts_lit(as_of or X.DEFAULT_AS_OF))
    upcoming = t.bookings.where(is_upcoming(today)).select(
        "client_id", F.col("id").alias("booking_id"), "event_date")
    paged = paginate_per_key(upcoming, "client_id",
                             [F.col("event_date").asc(), F.col("booking_id").asc()], page, limit)
    return paged.select("client_id", "booking_id", F.col("position").cast("int"),
                        F.col("total").cast("long"), F.col("pages").cast("long"))


def client_payment_pages(t: Tables, status=None, page: int = 1, limit: int = 10) -> DataFrame:
    """For every client user at once: one page of their payment history (newest
    first, then id), with the user's total and page count. As in the history,
    only an exact payment status filters."""
    p = _client_payments(t)
    if status in X.PAYMENT_STATUSES:
        p = p.where(F.col("status") == F.lit(status))
    rows = p.select("user_id", F.col("id").alias("payment_id"), "created_at")
    paged = paginate_per_key(rows, "user_id",
                             [F.col("created_at").desc(), F.col("payment_id").asc()], page, limit)
    return paged.select("user_id", "payment_id", F.col("position").cast("int"),
                        F.col("total").cast("long"), F.col("pages").cast("long"))


# ------------------------------------------------------------ catalogue

def browse_services(t: Tables, category: str | None = None, search: str | None = None) -> DataFrame:
    """Services of APPROVED vendors by category (equal ignoring case and accents)
    and name substring, with the tier list, vendor rating and owner name."""
    vendors = t.vendor_profiles.where(F.col("status") == "APPROVED").select(
        F.col("id").alias("vendor_id"), "business_name", F.col("rating").alias("v_rating"),
        F.col("user_id").alias("owner_id"))
    s = t.offered_services
    if category:
        s = s.where(X.equals_ci("category", category))
    if search:
        s = s.where(X.contains_ci("name", search))
    s = s.join(vendors, "vendor_id", "inner")
    tiers = (t.service_tiers.join(s.select(F.col("id").alias("service_id")), "service_id",
                                  "left_semi")
             .groupBy("service_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 X.enum_rank("tier", X.TIERS).alias("rank"), "tier", "price", "description")))
                 .alias("tiers")))
    owners = _users(t, "o_", "first_name", "last_name")
    return (s.join(tiers, s["id"] == tiers["service_id"], "left")
            .join(owners, F.col("owner_id") == F.col("o_id"), "left")
            .select("id", "name", "description", "base_price", "category", "created_at",
                    F.transform(F.coalesce("tiers", F.array().cast(
                        "array<struct<rank:int,tier:string,price:double,description:string>>")),
                        lambda x: F.struct(
                        x["tier"].alias("tier"), x["price"].alias("price"),
                        x["description"].alias("description"))).alias("tiers"),
                    "vendor_id", "business_name",
                    F.coalesce("v_rating", F.lit(0.0)).alias("vendor_rating"),
                    F.trim(X.full_name("o_first_name", "o_last_name")).alias("owner_name")))


# ------------------------------------------------------------ reference SQL (DuckDB)

USER_PROFILES_SQL = """
SELECT id, email, first_name, last_name, phone, avatar, role, created_at FROM app_users
"""

CLIENT_DIRECTORY_SQL = """
SELECT m.id, m.user_id, u.first_name || ' ' || u.last_name AS name, u.email, u.phone,
       u.created_at, NOT u.is_blocked AS is_active
FROM member_profiles m JOIN app_users u ON u.id = m.user_id WHERE m.kind = 'CLIENT'
"""

PAYMENT_LEDGER_SQL = """
SELECT p.id, u.first_name || ' ' || u.last_name AS payer_name, p.amount, p.created_at,
       p.status, p.method, coalesce(nullif(s.name, ''), 'N/A') AS event_name
FROM payments p JOIN app_users u ON u.id = p.user_id
LEFT JOIN bookings b ON b.id = p.booking_id LEFT JOIN offered_services s ON s.id = b.service_id
"""

FEEDBACK_FEED_SQL = """
SELECT f.id, u.first_name || ' ' || u.last_name AS author_name, f.rating, f.comment,
       f.created_at
FROM feedback f JOIN app_users u ON u.id = f.from_user_id
"""

CLIENT_BOOKING_PAGES_SQL = """
WITH up AS (
  SELECT client_id, id AS booking_id,
         row_number() OVER (PARTITION BY client_id ORDER BY event_date, id) AS position,
         count(*) OVER (PARTITION BY client_id) AS total
  FROM bookings
  WHERE event_date >= TIMESTAMPTZ '2026-11-01 00:00:00+00'
     OR status IN ('PENDING', 'CONFIRMED'))
SELECT client_id, booking_id, CAST(position AS INTEGER) AS position, total,
       CAST(ceil(total / 10.0) AS BIGINT) AS pages
FROM up WHERE position <= 10
"""

RESOLVE_PROFILES_SQL = """
SELECT u.id AS user_id, u.email, u.role,
       CASE u.role WHEN 'CLIENT' THEN c.id WHEN 'EVENT_PLANNER' THEN p.id
                   WHEN 'VENDOR' THEN v.id END AS profile_id
FROM app_users u
LEFT JOIN member_profiles c ON c.user_id = u.id AND c.kind = 'CLIENT'
LEFT JOIN member_profiles p ON p.user_id = u.id AND p.kind = 'EVENT_PLANNER'
LEFT JOIN vendor_profiles v ON v.user_id = u.id
"""

PLANNER_DIRECTORY_SQL = """
SELECT m.id, m.user_id, m.bio, u.email, u.first_name, u.last_name, u.phone, u.avatar,
       u.is_blocked, u.created_at
FROM member_profiles m JOIN app_users u ON u.id = m.user_id WHERE m.kind = 'EVENT_PLANNER'
"""

VENDOR_DIRECTORY_SQL = """
SELECT v.id, v.business_name, v.service_type, v.status, u.email, u.first_name, u.last_name,
       u.phone, u.avatar, u.is_blocked, u.created_at
FROM vendor_profiles v JOIN app_users u ON u.id = v.user_id
"""

VENDOR_LISTING_SQL = """
SELECT v.id, v.user_id, v.business_name, u.email, u.first_name || ' ' || u.last_name AS name,
       u.phone, v.service_type, v.status, v.status = 'APPROVED' AS is_active, v.rating,
       (SELECT count(*) FROM offered_services s WHERE s.vendor_id = v.id) AS service_count,
       u.is_blocked, u.created_at
FROM vendor_profiles v LEFT JOIN app_users u ON u.id = v.user_id
WHERE strip_accents(lower(v.service_type)) LIKE '%photo%' AND v.status = 'APPROVED'
"""

PAYMENT_REPORT_SQL = """
SELECT p.id, p.amount, p.status, p.method, p.transaction_id, p.admin_split, p.vendor_split,
       p.created_at, a.first_name || ' ' || a.last_name AS user_name, a.email AS user_email,
       r.first_name || ' ' || r.last_name AS recipient_name, r.email AS recipient_email,
       b.id AS booking_id, b.event_date, s.name AS service_name, v.business_name AS vendor_name
FROM payments p
LEFT JOIN app_users a ON a.id = p.user_id LEFT JOIN app_users r ON r.id = p.recipient_id
LEFT JOIN bookings b ON b.id = p.booking_id LEFT JOIN offered_services s ON s.id = b.service_id
LEFT JOIN vendor_profiles v ON v.id = s.vendor_id
WHERE p.created_at >= TIMESTAMPTZ '2026-05-01 00:00:00+00'
  AND p.created_at <= TIMESTAMPTZ '2026-06-30 00:00:00+00'
  AND strip_accents(lower(p.method)) = 'chapa'
"""

_TIMELINE_SELECT = """
SELECT b.id AS booking_id, b.client_id, b.event_date, coalesce(b.location, '') AS location,
       coalesce(b.attendees, 0) AS attendees, b.status,
       coalesce(b.special_requests, '') AS special_requests, b.created_at,
       s.name AS service_name, s.base_price, s.category, v.business_name,
       v.rating AS vendor_rating, t.tier, t.price AS tier_price,
       CASE WHEN t.id IS NOT NULL THEN coalesce(t.description, '') END AS tier_description
FROM bookings b LEFT JOIN offered_services s ON s.id = b.service_id
LEFT JOIN vendor_profiles v ON v.id = s.vendor_id
LEFT JOIN service_tiers t ON t.id = b.service_tier_id
"""

UPCOMING_BOOKINGS_SQL = _TIMELINE_SELECT + """
WHERE b.event_date >= TIMESTAMPTZ '2026-11-01 00:00:00+00' OR b.status IN ('PENDING', 'CONFIRMED')
"""

PAST_BOOKINGS_SQL = _TIMELINE_SELECT + """
WHERE b.event_date < TIMESTAMPTZ '2026-11-01 00:00:00+00' OR b.status IN ('COMPLETED', 'CANCELLED')
"""

CLIENT_PAYMENT_FEED_SQL = """
SELECT p.id, p.user_id, p.amount, p.status, p.method, p.created_at,
       coalesce(nullif(s.name, ''), 'N/A') AS service,
       coalesce(nullif(v.business_name, ''), 'N/A') AS vendor
FROM payments p
LEFT JOIN bookings b ON b.id = p.booking_id LEFT JOIN offered_services s ON s.id = b.service_id
LEFT JOIN vendor_profiles v ON v.id = s.vendor_id
WHERE p.user_id IN (SELECT user_id FROM member_profiles WHERE kind = 'CLIENT')
"""

_CLIENT_FEEDBACK_SELECT = """
SELECT f.id, f.rating, f.comment, f.created_at, f.from_user_id, a.email AS from_email,
       a.first_name || ' ' || a.last_name AS from_name, a.role AS from_role, f.to_user_id,
       r.email AS to_email, r.first_name || ' ' || r.last_name AS to_name, r.role AS to_role,
       f.vendor_id, v.business_name, f.booking_id, b.event_date, b.status AS booking_status
       {extra}
FROM feedback f
LEFT JOIN app_users a ON a.id = f.from_user_id LEFT JOIN app_users r ON r.id = f.to_user_id
LEFT JOIN vendor_profiles v ON v.id = f.vendor_id LEFT JOIN bookings b ON b.id = f.booking_id
LEFT JOIN offered_services s ON s.id = b.service_id
WHERE (a.role = 'CLIENT' OR f.client_id IS NOT NULL)
"""

CLIENT_FEEDBACK_SQL = _CLIENT_FEEDBACK_SELECT.format(extra="")

COMPLAINTS_SQL = _CLIENT_FEEDBACK_SELECT.format(extra=", s.name AS service_name") + """
  AND (f.rating <= 3 OR f.comment IS NOT NULL)
"""

CLIENT_PAYMENT_PAGES_SQL = """
WITH p AS (
  SELECT user_id, id AS payment_id,
         row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS position,
         count(*) OVER (PARTITION BY user_id) AS total
  FROM payments
  WHERE user_id IN (SELECT user_id FROM member_profiles WHERE kind = 'CLIENT'))
SELECT user_id, payment_id, CAST(position AS INTEGER) AS position, total,
       CAST(ceil(total / 10.0) AS BIGINT) AS pages
FROM p WHERE position <= 10
"""
