"""Payout accounts of vendors and the platform: the gateway's answers, and vendor onboarding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.plans.accounts import set_vendor_status
from bazaar.plans.common import JobResult, first_claims, new_id
from bazaar.plans.maintenance import VENDOR_SPLIT_VALUE
from bazaar.session import checkpointed
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables

#: The gateway's code of the bank that holds the vendors' accounts.
BANK_CODE = "946"

SUBACCOUNT_COLUMNS = ("seq", "outcome", "vendor_id", "account_id", "current")


def subaccount_results(t: Tables) -> JobResult:
    """Store the account ids that the gateway returns, as if one by one in seq order.

    The platform gets one account at most. An account id goes to the first result
    that may have it. So the platform's result is the first whose id no
    vendor named before, and an id's winner is then the lowest seq among the vendors'
    results and that one.
    """
    cmds = C.parse_commands(t.request_log, kinds=("subaccount_result",), fields=("vendorId", "subaccountId"))
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), F.lit(True).alias("_known"))
    stored = t.payout_subaccounts.select("account_id").distinct()
    # Global aggregate: one row.
    admin = t.payout_subaccounts.where("type = 'ADMIN'").agg((F.count("*") > 0).alias("_has_admin"))
    c = (cmds.select("seq", "received_at", "status", C.ftext("vendorId").alias("vendor_id"),
                     C.fstring("subaccountId").alias("account_id"))
         .join(vendors, "vendor_id", "left").crossJoin(F.broadcast(admin)))
    platform = F.col("vendor_id").isNull()
    c = checkpointed(c.withColumn("pre", C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (F.coalesce("account_id", F.lit("")) == "", "missing_fields"),
        (~platform & F.col("_known").isNull(), "vendor_not_found"),
        (platform & F.col("_has_admin"), "admin_exists"))))
    valid = c.where("pre = 'accepted'")
    by_vendor = valid.where(~platform).groupBy("account_id").agg(F.min("seq").alias("_vendor_seq"))
    # Global aggregate: one row, null when no result gives the platform an account.
    chosen = (valid.where(platform).join(stored, "account_id", "left_anti").join(by_vendor, "account_id", "left")
              .where("_vendor_seq is null or seq < _vendor_seq").agg(F.min("seq").alias("_platform_seq")))
    c = c.crossJoin(F.broadcast(chosen)).withColumn("pre", F.when(
        (F.col("pre") == "accepted") & platform & (F.col("seq") > F.col("_platform_seq")), F.lit("admin_exists"))
        .otherwise(F.col("pre")))
    c = c.withColumn("_claim", F.when(
        (F.col("pre") == "accepted") & (~platform | (F.col("seq") == F.col("_platform_seq"))), F.col("account_id")))
    claimed = first_claims(c, "_claim", taken=stored.withColumnRenamed("account_id", "_claim")).withColumn(
        "outcome", F.when((F.col("pre") == "accepted") & ~F.col("wins"), F.lit("duplicate_account"))
        .otherwise(F.col("pre")))
    ok = F.col("outcome") == "accepted"
    last = (claimed.where(ok).groupBy("vendor_id").agg(F.max("seq").alias("seq"))
            .select("seq", F.lit(True).alias("_last")))
    out = checkpointed(claimed.join(last, "seq", "left").select(
        "seq", "outcome", F.when(ok, F.col("vendor_id")).alias("vendor_id"),
        F.when(ok, F.col("account_id")).alias("account_id"), F.coalesce("_last", F.lit(False)).alias("current"),
        "received_at"))

    accepted = out.where(ok)
    rows = accepted.select(
        new_id("subaccount", "seq").alias("id"), "account_id",
        F.when(platform, F.lit("ADMIN")).otherwise(F.lit("VENDOR")).alias("type"), "vendor_id",
        F.col("received_at").alias("created_at"))
    held = accepted.where("current and vendor_id is not null").select(
        F.col("vendor_id").alias("id"), F.col("account_id").alias("_account"))
    profiles = (t.vendor_profiles.join(held, "id", "left")
                .withColumn("subaccount_id", F.coalesce("_account", "subaccount_id"))
                .select(*t.vendor_profiles.columns))
    return JobResult(out, t.with_tables(
        vendor_profiles=profiles,
        payout_subaccounts=t.payout_subaccounts.unionByName(rows.select(*t.payout_subaccounts.columns))))


def onboard_vendors(t: Tables) -> JobResult:
    """Vendor status commands and subaccount results together: seq, kind, outcome, vendor_id."""
    results = subaccount_results(t)
    statuses = set_vendor_status(results.tables)
    outcomes = statuses.outcomes.select("seq", "kind", "outcome", F.col("target_id").alias("vendor_id")).union(
        results.outcomes.select("seq", F.lit("subaccount_result"), "outcome", "vendor_id"))
    return JobResult(outcomes, statuses.tables)


def subaccount_requests(outcomes: DataFrame, vendors: DataFrame) -> DataFrame:
    """The gateway request that each accepted approval sends."""
    approvals = outcomes.where("outcome = 'accepted' and kind = 'vendor_approve'").select("seq", "vendor_id")
    names = vendors.select(F.col("id").alias("vendor_id"), "business_name", "account_number")
    return approvals.join(names, "vendor_id").select(
        "seq", "vendor_id", "business_name", F.col("business_name").alias("account_name"),
        F.lit(BANK_CODE).alias("bank_code"), "account_number", F.lit("percentage").alias("split_type"),
        F.lit(VENDOR_SPLIT_VALUE).alias("split_value"))


def onboarding_report(outcomes: DataFrame, vendors: DataFrame) -> DataFrame:
    """Status, sent requests and payout account of each vendor that an accepted command or
    result names, and whether the vendor can be booked and paid.

    outcomes: of `onboard_vendors`. vendors: the vendor profiles after it.
    """
    touched = outcomes.where("outcome = 'accepted' and vendor_id is not null").groupBy("vendor_id").agg(
        F.count_if(F.col("kind") == "vendor_approve").alias("requests"))
    ready = (F.col("status") == "APPROVED") & (F.coalesce("subaccount_id", F.lit("")) != "")
    return touched.join(vendors.withColumnRenamed("id", "vendor_id"), "vendor_id").select(
        "vendor_id", "status", "requests", "subaccount_id", ready.alias("ready"))
