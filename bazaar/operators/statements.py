"""What was paid, to whom, and whether the stored payments add up: booking balances,
monthly vendor statements and an audit of payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.sources.tables import Tables

#: Parts of a gateway payment that the platform and the vendor get.
PLATFORM_SHARE, VENDOR_SHARE = 0.1, 0.9
#: Largest difference between a stored split and its share of the amount.
SPLIT_TOLERANCE = 0.01


def booking_balances(t: Tables) -> DataFrame:
    """Price, paid and owed amount of every booking that isn't cancelled.

    The price is that of the booked tier, else the service's base price. Only
    COMPLETED payments count as paid. owed is negative after an overpayment and null
    without a price.
    """
    paid = (t.payments.where((F.col("status") == "COMPLETED") & F.col("booking_id").isNotNull())
            .groupBy("booking_id").agg(F.sum("amount").alias("_paid")))
    tiers = t.service_tiers.select(F.col("id").alias("service_tier_id"), F.col("price").alias("_tier_price"))
    services = t.offered_services.select(F.col("id").alias("service_id"), "base_price")
    total = F.coalesce("_paid", F.lit(0.0))
    return (t.bookings.where("status <> 'CANCELLED'")
            .select(F.col("id").alias("booking_id"), "client_id", "status", "service_id", "service_tier_id")
            .join(tiers, "service_tier_id", "left").join(services, "service_id", "left")
            .join(paid, "booking_id", "left")
            .withColumn("price", F.coalesce("_tier_price", "base_price"))
            .select("booking_id", "client_id", "status", "price", F.round(total, 4).alias("paid"),
                    F.round(F.col("price") - total, 4).alias("owed")))


def vendor_statements(t: Tables) -> DataFrame:
    """Each vendor's COMPLETED payments by month: count, gross amount, both stored shares
    and the amount that has no stored vendor share.

    A payment belongs to the vendor whose user received it. Payments are summed by
    recipient before they meet the vendors.
    """
    def total(value: Column) -> Column:
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 4)

    sums = (t.payments.where("status = 'COMPLETED'")
            .groupBy(F.col("recipient_id").alias("user_id"), F.year("created_at").alias("year"),
                     F.month("created_at").alias("month"))
            .agg(F.count("*").alias("payments"), total(F.col("amount")).alias("gross"),
                 total(F.col("admin_split")).alias("platform_share"),
                 total(F.col("vendor_split")).alias("vendor_share"),
                 total(F.when(F.col("vendor_split").isNull(), F.col("amount"))).alias("unsplit")))
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), "user_id")
    return sums.join(vendors, "user_id").select(
        "vendor_id", "year", "month", "payments", "gross", "platform_share", "vendor_share", "unsplit")


def _findings(**checks: Column) -> Column:
    """The names of the checks that hold, one row for each."""
    names = F.array(*[F.when(broken, F.lit(name)) for name, broken in checks.items()])
    return F.explode(F.array_compact(names)).alias("finding")


def audit_payments(t: Tables) -> DataFrame:
    """(payment_id, finding) for each rule that a stored payment breaks.

    wrong_payer, wrong_recipient: not the user of the booking's client, or of the booked
    service's vendor. unconfirmed_booking: paid, but the booking is still PENDING.
    wrong_split: a gateway payment whose stored shares aren't 10 and 90 %. shared_reference:
    another payment has the same gateway reference. A finding that needs a
    missing booking, profile, service or vendor isn't raised.
    """
    payment = F.col("id").alias("payment_id")

    def off(split: str, share: float) -> Column:
        return F.col(split).isNull() | (F.abs(F.col(split) - F.col("amount") * share) > SPLIT_TOLERANCE)

    splits = t.payments.where(X.equals_ci("method", "CHAPA")).select(
        payment, _findings(wrong_split=off("admin_split", PLATFORM_SHARE) | off("vendor_split", VENDOR_SHARE)))
    references = t.payments.where(F.col("transaction_id").isNotNull())
    shared = references.groupBy("transaction_id").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b")
    sharing = references.join(shared, "transaction_id", "left_semi").select(
        payment, F.lit("shared_reference").alias("finding"))

    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), F.col("user_id").alias("_vendor_user"))
    services = (t.offered_services.select(F.col("id").alias("service_id"), "vendor_id")
                .join(vendors, "vendor_id").drop("vendor_id"))
    clients = t.clients.select(F.col("id").alias("client_id"), F.col("user_id").alias("_client_user"))
    bookings = (t.bookings.select(F.col("id").alias("booking_id"), "client_id", "service_id",
                                  F.col("status").alias("_booking_status"))
                .join(clients, "client_id", "left").join(services, "service_id", "left")
                .drop("client_id", "service_id"))
    booked = t.payments.select("id", "booking_id", "user_id", "recipient_id", "status").join(
        bookings, "booking_id").select(payment, _findings(
            wrong_payer=F.col("_client_user").isNotNull() & ~F.col("_client_user").eqNullSafe(F.col("user_id")),
            wrong_recipient=F.col("_vendor_user").isNotNull() & ~F.col("_vendor_user").eqNullSafe(F.col("recipient_id")),
            unconfirmed_booking=(F.col("status") == "COMPLETED") & (F.col("_booking_status") == "PENDING")))
    return booked.union(splits).union(sharing)


# ------------------------------------------------------------ reference SQL (DuckDB)

BOOKING_BALANCES_SQL = """
SELECT b.id AS booking_id, b.client_id, b.status, coalesce(s.price, o.base_price) AS price,
       round(coalesce(p.paid, 0), 4) AS paid, round(coalesce(s.price, o.base_price) - coalesce(p.paid, 0), 4) AS owed
FROM bookings b
LEFT JOIN service_tiers s ON s.id = b.service_tier_id
LEFT JOIN offered_services o ON o.id = b.service_id
LEFT JOIN (SELECT booking_id, sum(amount) AS paid FROM payments WHERE status = 'COMPLETED' GROUP BY 1) p
       ON p.booking_id = b.id
WHERE b.status <> 'CANCELLED'
"""

VENDOR_STATEMENTS_SQL = """
SELECT v.id AS vendor_id, year(p.created_at) AS year, month(p.created_at) AS month, count(*) AS payments,
       round(sum(p.amount), 4) AS gross, round(coalesce(sum(p.admin_split), 0), 4) AS platform_share,
       round(coalesce(sum(p.vendor_split), 0), 4) AS vendor_share,
       round(coalesce(sum(p.amount) FILTER (p.vendor_split IS NULL), 0), 4) AS unsplit
FROM payments p JOIN vendor_profiles v ON v.user_id = p.recipient_id
WHERE p.status = 'COMPLETED'
GROUP BY 1, 2, 3
"""

AUDIT_PAYMENTS_SQL = """
WITH booked AS (
    SELECT p.*, b.status AS booking_status, c.user_id AS client_user, v.user_id AS vendor_user
    FROM payments p JOIN bookings b ON b.id = p.booking_id
    LEFT JOIN member_profiles c ON c.id = b.client_id AND c.kind = 'CLIENT'
    LEFT JOIN offered_services s ON s.id = b.service_id
    LEFT JOIN vendor_profiles v ON v.id = s.vendor_id)
SELECT id AS payment_id, 'wrong_payer' AS finding FROM booked WHERE user_id <> client_user
UNION ALL SELECT id, 'wrong_recipient' FROM booked WHERE recipient_id <> vendor_user
UNION ALL SELECT id, 'unconfirmed_booking' FROM booked WHERE status = 'COMPLETED' AND booking_status = 'PENDING'
UNION ALL SELECT id, 'wrong_split' FROM payments
WHERE lower(strip_accents(method)) = 'chapa'
  AND (admin_split IS NULL OR vendor_split IS NULL
       OR abs(admin_split - amount * 0.1) > 0.01 OR abs(vendor_split - amount * 0.9) > 0.01)
UNION ALL SELECT id, 'shared_reference' FROM payments
WHERE transaction_id IN (SELECT transaction_id FROM payments GROUP BY 1 HAVING count(DISTINCT id) > 1)
"""
