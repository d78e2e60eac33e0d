"""Booking admission: clients' booking requests become PENDING bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.functions.sequence import running
from bazaar.plans.common import JobResult, actor_clients, new_id, referenced
from bazaar.session import checkpointed
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables

# ISO 8601 shapes accepted for an event date: a date, or a date-time with
# optional seconds, fraction and zone (Z or +hh:mm).
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"


def parse_event_date(text: Column) -> Column:
    """An ISO date (midnight UTC) or date-time as a timestamp; null when invalid."""
    shaped = text.rlike(ISO_DATE) | text.rlike(ISO_DATE_TIME)
    return F.when(shaped, text.try_cast("timestamp"))


BOOKING_COLUMNS = ("seq", "outcome", "client_id", "service_id", "service_tier_id",
                   "selected_tier", "event_date", "attendees")


def vendor_status_as_of(commands: DataFrame, changes: DataFrame) -> DataFrame:
    """(seq, _asof_status): each command's vendor status just before its seq,
    from `changes` (vendor_id, seq, status); null when no change came earlier."""
    points = commands.select(F.col("_vendor_id").alias("vendor_id"), "seq",
                             F.lit(None).cast("string").alias("status"),
                             F.lit(True).alias("_is_command"))
    events = changes.select("vendor_id", "seq", "status", F.lit(False).alias("_is_command"))
    swept = running(points.unionByName(events), "vendor_id", "seq", {"_asof_status": "status"},
                    include_current=False)
    return swept.where("_is_command").select("seq", "_asof_status")


def admit_bookings(t: Tables, vendor_status_changes: DataFrame | None = None) -> JobResult:
    """Check each request in the handler's order and add accepted ones as PENDING.

    With `vendor_status_changes` (vendor_id, seq, status), a request sees its
    vendor's status as of its own seq; `t` then holds the statuses before them.
    """
    cmds = C.parsed_once(t.request_log, kinds=("book",), fields=(
        "serviceId", "serviceTierId", "selectedTier", "eventDate", "location", "attendees",
        "specialRequests"))
    services = referenced(t.offered_services, "id", cmds, C.ftext("serviceId")).select(
        F.col("id").alias("service_id"), F.col("vendor_id").alias("_vendor_id"),
        F.lit(True).alias("_service_found"))
    vendors = t.vendor_profiles.select(F.col("id").alias("_vendor_id"),
                                       F.col("status").alias("_vendor_status"))
    tiers = referenced(t.service_tiers, "id", cmds, C.ftext("serviceTierId")).select(
        F.col("id").alias("service_tier_id"), F.col("service_id").alias("_tier_service"))
    c = (cmds.withColumn("service_id", C.ftext("serviceId"))
         .withColumn("service_tier_id", C.ftext("serviceTierId"))
         .join(services, "service_id", "left")
         .join(vendors, "_vendor_id", "left")
         .join(tiers, "service_tier_id", "left")
         .join(actor_clients(t), "actor_user_id", "left")
         .withColumn("_date", parse_event_date(C.ftext("eventDate"))))
    if vendor_status_changes is not None:
        c = (c.join(vendor_status_as_of(c, vendor_status_changes), "seq", "left")
             .withColumn("_vendor_status", F.coalesce("_asof_status", "_vendor_status")))
    today = X.start_of_day(F.col("received_at"))
    outcome = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_missing("serviceId") | C.is_missing("eventDate") | C.is_missing("location")
         | C.is_missing("selectedTier") | C.is_missing("serviceTierId"), "missing_fields"),
        (F.col("_service_found").isNull(), "service_not_found"),
        (~F.coalesce(F.col("_vendor_status") == "APPROVED", F.lit(False)), "vendor_not_approved"),
        (~F.coalesce(F.col("_tier_service") == F.col("service_id"), F.lit(False)), "tier_not_found"),
        (F.col("_date").isNull(), "invalid_date"),
        (F.col("_date") < today, "past_date"),
        (F.col("actor_client_id").isNull(), "no_client"),
        (~F.coalesce(C.fstring("selectedTier").isin(*X.TIERS), F.lit(False)), "invalid_tier"))
    ok = F.col("outcome") == "accepted"
    out = checkpointed(c.withColumn("outcome", outcome)
           .select("seq", "outcome", "received_at", "_v_location", "_v_specialRequests",
                   F.col("_vendor_id").alias("vendor_id"), "actor_client_id",
                   F.when(ok, F.col("actor_client_id")).alias("client_id"),
                   F.when(ok, F.col("service_id")).alias("service_id"),
                   F.when(ok, F.col("service_tier_id")).alias("service_tier_id"),
                   F.when(ok, C.ftext("selectedTier")).alias("selected_tier"),
                   F.when(ok, F.col("_date")).alias("event_date"),
                   F.when(ok & C.given("attendees"), X.leading_int(C.ftext("attendees")))
                   .alias("attendees")))
    new = out.where(ok).select(
        "seq", new_id("booking", "seq").alias("id"), "client_id", "service_id", "service_tier_id",
        "selected_tier", "event_date", C.ftext("location").alias("location"), "attendees",
        C.ftext("specialRequests").alias("special_requests"), F.lit("PENDING").alias("status"),
        F.col("received_at").alias("created_at"), F.col("received_at").alias("updated_at"))
    return JobResult(out, t.with_tables(bookings=t.bookings.unionByName(new.drop("seq"))), changes=new)

