"""Reviews and vendor ratings.

admit_feedback admits clients' reviews of completed bookings; the stored
vendor rating is then recomputed from all feedback naming the vendor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.plans.common import JobResult, actor_clients, first_claims, new_id, referenced
from bazaar.session import checkpointed
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables

FEEDBACK_COLUMNS = ("seq", "outcome", "rating", "booking_id", "from_user_id", "to_user_id",
                    "vendor_id", "client_id")


def vendor_ratings(feedback: DataFrame) -> DataFrame:
    """Mean rating per vendor_id (2 decimals, half away from zero) and review count."""
    return (feedback.where(F.col("vendor_id").isNotNull()).groupBy("vendor_id")
            .agg(X.to_fixed(F.avg("rating"), 2).alias("rating"),
                 F.count(F.lit(1)).alias("reviews")))


def refresh_vendor_ratings(t: Tables, vendor_ids: DataFrame | None = None) -> JobResult:
    """Stored rating = mean of all the vendor's feedback to 2 decimals, 0 if none.

    With `vendor_ids` (a one-column DataFrame of vendor ids) only those vendors
    are refreshed; the others keep their stored value.
    """
    fresh = vendor_ratings(t.feedback).select(F.col("vendor_id").alias("id"),
                                              F.col("rating").alias("_fresh"))
    vendors = t.vendor_profiles.join(fresh, "id", "left")
    new_rating = F.coalesce("_fresh", F.lit(0.0))
    if vendor_ids is not None:
        chosen = vendor_ids.select(F.col(vendor_ids.columns[0]).alias("id"),
                                   F.lit(True).alias("_chosen"))
        vendors = vendors.join(chosen, "id", "left")
        new_rating = F.when(F.col("_chosen"), new_rating).otherwise(F.col("rating"))
    vendors = vendors.withColumn("rating", new_rating).select(*t.vendor_profiles.columns)
    return JobResult(vendors.select(F.col("id").alias("vendor_id"), "rating")
                     .withColumn("outcome", F.lit("accepted")),
                     t.with_tables(vendor_profiles=vendors))


def admit_feedback(t: Tables) -> JobResult:
    """Clients' reviews of their COMPLETED bookings; one review per user and booking."""
    cmds = C.parsed_once(t.request_log, kinds=("review",), fields=("bookingId", "rating", "comment"))
    bookings = referenced(t.bookings, "id", cmds, C.ftext("bookingId")).select(
        F.col("id").alias("booking_id"), F.col("client_id").alias("_b_client"),
        F.col("status").alias("_b_status"), "service_id")
    services = t.offered_services.select(F.col("id").alias("service_id"),
                                         F.col("vendor_id").alias("_vendor_id"))
    vendors = t.vendor_profiles.select(F.col("id").alias("_vendor_id"),
                                       F.col("user_id").alias("_vendor_user"))
    rating = X.leading_int(C.ftext("rating"))
    c = (cmds.withColumn("booking_id", C.ftext("bookingId"))
         .withColumn("_rating", rating)
         .join(actor_clients(t), "actor_user_id", "left")
         .join(bookings, "booking_id", "left")
         .join(services, "service_id", "left")
         .join(vendors, "_vendor_id", "left"))
    pre = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_missing("bookingId", false=False) | C.is_missing("rating", false=False), "missing_fields"),
        (F.col("_rating").isNull() | (F.col("_rating") < 1) | (F.col("_rating") > 5),
         "invalid_rating"),
        (F.col("actor_client_id").isNull(), "no_client"),
        (F.col("_b_status").isNull(), "not_found"),
        (F.col("_b_client") != F.col("actor_client_id"), "forbidden"),
        (F.col("_b_status") != "COMPLETED", "not_completed"))
    c = c.withColumn("pre", pre).withColumn(
        "key", F.when(F.col("pre") == "accepted",
                      F.concat_ws("|", F.col("actor_user_id"), F.col("booking_id"))))
    existing = t.feedback.select(F.concat_ws("|", "from_user_id", "booking_id").alias("key"))
    out = first_claims(c, "key", taken=existing).withColumn(
        "outcome", F.when(F.col("pre") != "accepted", F.col("pre"))
        .when(F.col("wins"), F.lit("accepted")).otherwise(F.lit("duplicate")))
    ok = F.col("outcome") == "accepted"
    out = checkpointed(out.select("seq", "outcome", "received_at", "_v_comment",
                     F.when(ok, F.col("_rating")).alias("rating"),
                     F.when(ok, F.col("booking_id")).alias("booking_id"),
                     F.when(ok, F.col("actor_user_id")).alias("from_user_id"),
                     F.when(ok, F.col("_vendor_user")).alias("to_user_id"),
                     F.when(ok, F.col("_vendor_id")).alias("vendor_id"),
                     F.when(ok, F.col("actor_client_id")).alias("client_id")))
    new = out.where(ok).select(
        new_id("feedback", "seq").alias("id"), "rating", C.ftext("comment").alias("comment"),
        "booking_id", "from_user_id", "to_user_id", "vendor_id", "client_id",
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    with_feedback = t.with_tables(feedback=t.feedback.unionByName(new))
    reviewed = out.where(ok).select("vendor_id").distinct()
    rerated = refresh_vendor_ratings(with_feedback, reviewed).tables
    return JobResult(out, rerated)


def reviewed_vendors(outcomes: DataFrame, feedback: DataFrame) -> DataFrame:
    """Rating and review count of every vendor that received an accepted review.

    outcomes: of `admit_feedback`. feedback: the feedback after it.
    """
    reviewed = outcomes.where("outcome = 'accepted'").select("vendor_id").distinct()
    return vendor_ratings(feedback.join(reviewed, "vendor_id", "left_semi"))


# ------------------------------------------------------------ reference SQL (DuckDB)

REFRESH_VENDOR_RATINGS_SQL = """
SELECT v.id AS vendor_id,
       coalesce(CASE WHEN avg(f.rating) * 8 = floor(avg(f.rating) * 8) THEN round(avg(f.rating), 2)
                     ELSE CAST(printf('%.2f', avg(f.rating)) AS DOUBLE) END, 0) AS rating
FROM vendor_profiles v LEFT JOIN feedback f ON f.vendor_id = v.id
GROUP BY v.id
"""
