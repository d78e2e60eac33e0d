"""What planners and clients look up before they book: clashing bookings, vendors alike,
how fast vendors answer, and the catalogue page by page."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.functions.sequence import running
from bazaar.operators import listings
from bazaar.operators.paging import listing_page, page_summary, with_positions
from bazaar.sources.tables import Tables


def booking_clashes(t: Tables, as_of: dt.datetime = X.DEFAULT_AS_OF) -> DataFrame:
    """Coming days on which a vendor has PENDING or CONFIRMED bookings of several clients.

    Bookings count from midnight of `as_of` on. Several bookings by one client are no clash.
    """
    services = t.offered_services.select(F.col("id").alias("service_id"), "vendor_id")
    active = t.bookings.where(F.col("status").isin("PENDING", "CONFIRMED")
                              & (F.col("event_date") >= X.start_of_day(X.ts_lit(as_of))))
    return (active.select("id", "client_id", "service_id", "status", F.to_date("event_date").alias("event_day"))
            .join(services, "service_id").groupBy("vendor_id", "event_day")
            .agg(F.count_distinct("client_id").alias("clients"), F.count_if(F.col("status") == "CONFIRMED").alias("confirmed"),
                 F.array_sort(F.collect_list("id")).alias("booking_ids"))
            .where("clients > 1"))


def similar_vendors(t: Tables, k: int = 10) -> DataFrame:
    """For each vendor, the `k` approved vendors with the greatest share of common clients.

    similarity is the number of common clients over that of both vendors' clients together.
    Vendors meet only through a client of both, so the work grows with the vendors that each
    client has booked, not with all pairs of vendors.
    """
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), "status")
    services = t.offered_services.select(F.col("id").alias("service_id"), "vendor_id")
    booked = (t.bookings.select("client_id", "service_id").join(services, "service_id").join(vendors, "vendor_id")
              .select("client_id", "vendor_id", "status").distinct())
    sizes = booked.groupBy("vendor_id").agg(F.count("*").alias("clients"))
    other = booked.where("status = 'APPROVED'").select("client_id", F.col("vendor_id").alias("similar_vendor_id"))
    shared = (booked.join(other, "client_id").where("vendor_id <> similar_vendor_id")
              .groupBy("vendor_id", "similar_vendor_id").agg(F.count("*").alias("shared")))
    near = (shared.join(sizes, "vendor_id")
            .join(sizes.select(F.col("vendor_id").alias("similar_vendor_id"), F.col("clients").alias("others")), "similar_vendor_id")
            .withColumn("similarity", F.col("shared") / (F.col("clients") + F.col("others") - F.col("shared"))))
    best = Window.partitionBy("vendor_id").orderBy(F.desc("similarity"), "similar_vendor_id")
    return (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("vendor_id", "rank", "similar_vendor_id", "shared", "similarity"))


def vendor_response_times(t: Tables) -> DataFrame:
    """Questions that each vendor got in chat threads, how many were answered, and the median time to the answer.

    A message from someone else opens a question unless one is open; the vendor's next message in the
    thread answers it. The vendor's own messages cut a thread into stretches, and each stretch
    with a message to the vendor is one question.
    """
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), F.col("user_id").alias("vendor_user"))
    sent = t.chat_messages.where("conversation_id is not null").select("id", "conversation_id", "created_at", "from_user_id", "to_user_id")
    asks = (sent.where("from_user_id <> to_user_id").join(vendors, F.col("to_user_id") == F.col("vendor_user"))
            .withColumn("answers", F.lit(0)))
    answers = sent.join(vendors, F.col("from_user_id") == F.col("vendor_user")).withColumn("answers", F.lit(1))
    both = asks.union(answers).select("id", "conversation_id", "vendor_id", "created_at", "answers")
    # An order of whole numbers lets even a very long thread be counted in many tasks.
    ordered = with_positions(both, ["created_at", "id", "vendor_id"], "place")
    stretches = (running(ordered, ["conversation_id", "vendor_id"], "place", {"before": "answers"}, how="sum", include_current=False)
                 .groupBy("conversation_id", "vendor_id", "before")
                 .agg(F.min(F.when(F.col("answers") == 0, F.col("created_at"))).alias("asked"),
                      F.min(F.when(F.col("answers") == 1, F.col("created_at"))).alias("answered")))
    seconds = (F.unix_micros("answered") - F.unix_micros("asked")) / 1e6
    return (stretches.where("asked is not null").groupBy("vendor_id")
            .agg(F.count("*").alias("questions"), F.count("answered").alias("answered"),
                 F.percentile(seconds, 0.5).alias("median_seconds")))


def vendor_page(t: Tables, page: int = 1, limit: int = 10, sort: str | None = None, order: str | None = None,
                **filters) -> DataFrame:
    """One page of the filtered vendor listing, each row with the filtered total and page count.

    filters: see `listings.vendor_listing`.
    """
    vendors = listings.vendor_listing(t, **filters)
    # The summary is one row.
    return listing_page(vendors, "vendor_listing", sort, order, page, limit).crossJoin(F.broadcast(page_summary(vendors, limit)))


def catalogue_pages(t: Tables, limit: int = 10) -> DataFrame:
    """Place and page of every approved vendor's service, by price, overall and within its category.

    Categories that differ only in case or accents are one. Stored in the order of position, the
    result lets a reader fetch any page by `page = n` without sorting or skipping the ones before.
    """
    approved = t.vendor_profiles.where("status = 'APPROVED'").select(F.col("id").alias("vendor_id"))
    services = t.offered_services.select("id", "base_price", "category", "vendor_id").join(approved, "vendor_id", "left_semi")
    spelled = (services.select("category").distinct().groupBy(X.ci_key("category").alias("key"))
               .agg(F.min("category").alias("shelf"), F.collect_list("category").alias("category"))
               .select("shelf", F.explode("category").alias("category")))
    placed = with_positions(services.join(spelled, "category").select("id", "base_price", "shelf"), ["base_price", "id"])
    shelved = with_positions(placed, ["shelf", "base_price", "id"], "_at")
    shelves = shelved.groupBy("shelf").agg((F.min("_at") - 1).alias("_first"), F.count("*").alias("category_total"))
    total = F.broadcast(placed.agg(F.count("*").alias("total")))  # one row
    return (shelved.join(shelves, "shelf").crossJoin(total).withColumn("category_position", F.col("_at") - F.col("_first"))
            .select(F.col("id").alias("service_id"), "position", X.page_count("position", limit).alias("page"), "total",
                    X.page_count("total", limit).alias("pages"), "category_position",
                    X.page_count("category_position", limit).alias("category_page"), "category_total",
                    X.page_count("category_total", limit).alias("category_pages")))


# ------------------------------------------------------------ reference SQL (DuckDB)

BOOKING_CLASHES_SQL = """
SELECT s.vendor_id, b.event_date::DATE AS event_day, count(DISTINCT client_id) AS clients,
       count(*) FILTER (b.status = 'CONFIRMED') AS confirmed, list(b.id ORDER BY b.id)::VARCHAR AS booking_ids
FROM bookings b JOIN offered_services s ON s.id = b.service_id
WHERE b.status IN ('PENDING', 'CONFIRMED') AND b.event_date >= TIMESTAMP '2026-11-01'
GROUP BY ALL HAVING count(DISTINCT client_id) > 1
"""

SIMILAR_VENDORS_SQL = """
WITH booked AS (
  SELECT DISTINCT b.client_id, v.id, v.status FROM bookings b
  JOIN offered_services s ON s.id = b.service_id JOIN vendor_profiles v ON v.id = s.vendor_id),
sizes AS (SELECT id, count(*) AS n FROM booked GROUP BY id),
pairs AS (
  SELECT a.id AS vendor_id, b.id AS other, count(*) AS shared FROM booked a JOIN booked b USING (client_id)
  WHERE a.id <> b.id AND b.status = 'APPROVED' GROUP BY ALL),
near AS (
  SELECT vendor_id, other, shared, shared / (x.n + y.n - shared) AS similarity
  FROM pairs JOIN sizes x ON x.id = vendor_id JOIN sizes y ON y.id = other)
SELECT vendor_id, row_number() OVER (PARTITION BY vendor_id ORDER BY similarity DESC, other) AS rank, other, shared, similarity
FROM near QUALIFY rank <= 10
"""

CATALOGUE_PAGES_SQL = """
WITH s AS (
  SELECT id, base_price, lower(strip_accents(category)) AS shelf FROM offered_services
  WHERE vendor_id IN (SELECT id FROM vendor_profiles WHERE status = 'APPROVED')),
n AS (
  SELECT id, row_number() OVER (ORDER BY base_price, id) AS p, count(*) OVER () AS t,
         row_number() OVER (PARTITION BY shelf ORDER BY base_price, id) AS cp, count(*) OVER (PARTITION BY shelf) AS ct FROM s)
SELECT id, p, ceil(p / 10)::BIGINT, t, ceil(t / 10)::BIGINT, cp, ceil(cp / 10)::BIGINT, ct, ceil(ct / 10)::BIGINT FROM n
"""

VENDOR_PAGE_SQL = """
WITH v AS (SELECT id, business_name FROM vendor_profiles WHERE status = 'APPROVED')
SELECT id, business_name, (SELECT count(*) FROM v), (SELECT ceil(count(*) / 5)::BIGINT FROM v)
FROM v ORDER BY business_name, id LIMIT 5 OFFSET 5
"""

VENDOR_RESPONSE_TIMES_SQL = """
WITH m AS (
  SELECT m.*, v.id AS vendor_id, m.from_user_id = v.user_id AS answers FROM chat_messages m
  JOIN vendor_profiles v ON v.user_id IN (m.from_user_id, m.to_user_id) WHERE conversation_id IS NOT NULL),
told AS (
  SELECT *, lag(answers) OVER w AS after_answer,
         min(CASE WHEN answers THEN created_at END) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS answered
  FROM m WINDOW w AS (PARTITION BY conversation_id, vendor_id ORDER BY created_at, id))
SELECT vendor_id, count(*) AS questions, count(answered) AS answered,
       median(epoch_us(answered) - epoch_us(created_at)) / 1e6 AS median_seconds
FROM told WHERE NOT answers AND coalesce(after_answer, true) GROUP BY vendor_id
"""
