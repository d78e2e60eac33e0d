"""Catalogue maintenance and data checks: price backfills, standard tiers,
payout-account requests and the schema constraint report."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.operators.filters import lookup
from bazaar.operators.paging import pick_per_key
from bazaar.plans.accounts import valid_account_number
from bazaar.plans.common import JobResult, new_id
from bazaar.sources.commands import distinct_arrivals
from bazaar.sources.tables import REQUIRED, Tables

# Standard tiers added to a service without any: multiplier of the base price
# and the fixed description of each.
STANDARD_TIERS = (
    ("BRONZE", 1.0, "Basic package"),
    ("SILVER", 1.5, "Standard package with additional features"),
    ("GOLD", 2.0, "Premium package with priority service"),
    ("PLATINUM", 3.0, "Ultimate package with all premium features"),
)

# Payout split requested for vendors and for the platform.
VENDOR_SPLIT_VALUE = "0.9"
PLATFORM_SPLIT_VALUE = "0.1"


def backfill_base_price(t: Tables) -> JobResult:
    """Where base_price is 0 and a legacy price exists, copy the price."""
    s = t.offered_services
    has_legacy = "price" in s.columns
    change = (F.col("base_price") == 0) & F.col("price").isNotNull() if has_legacy else F.lit(False)
    change = F.coalesce(change, F.lit(False))
    out = s.withColumn("changed", change).withColumn(
        "base_price", F.when(F.col("changed"), F.col("price")).otherwise(F.col("base_price")))
    services = out.select(*s.columns)
    return JobResult(out.select("id", "base_price", "changed").withColumn(
        "outcome", F.lit("accepted")), t.with_tables(offered_services=services))


def backfill_tiers(t: Tables, as_of=None) -> JobResult:
    """Four standard tiers for every service that has no tier rows; a rerun adds nothing.

    New rows are stamped with `as_of` (the job's logical time)."""
    s = t.offered_services.join(t.service_tiers.select(F.col("service_id").alias("id")),
                                "id", "left_anti")
    legacy = F.col("price") if "price" in s.columns else F.lit(None).cast("double")
    base = F.when(F.col("base_price") != 0, F.col("base_price")).otherwise(
        F.coalesce(legacy, F.lit(0.0)))
    specs = F.array(*[F.struct(F.lit(name).alias("tier"), F.lit(mult).alias("mult"),
                               F.lit(desc).alias("description")) for name, mult, desc in STANDARD_TIERS])
    added = (s.select(F.col("id").alias("service_id"), base.alias("base"), "created_at")
             .select("service_id", "base", F.inline(specs))
             .select("service_id", "tier",
                     F.when(F.col("tier") == "BRONZE", F.col("base"))
                     .otherwise(X.round_half_up(F.col("base") * F.col("mult"))).alias("price"),
                     "description"))
    now = X.ts_lit(as_of or X.DEFAULT_AS_OF)
    rows = added.select(new_id("tier", F.concat_ws("|", "service_id", "tier")).alias("id"),
                        "service_id", "tier", "price", "description",
                        now.alias("created_at"), now.alias("updated_at"))
    return JobResult(added.withColumn("outcome", F.lit("accepted")),
                     t.with_tables(service_tiers=t.service_tiers.unionByName(rows)))


def payout_accounts(t: Tables) -> DataFrame:
    """Flag invalid payout accounts and emit subaccount requests.

    One row per vendor (valid, split 0.9 for valid ones), plus one platform
    row (split 0.1) when no ADMIN payout account exists.
    """
    valid = valid_account_number("account_number")
    vendors = t.vendor_profiles.select(
        F.col("id").alias("vendor_id"), valid.alias("valid"), "business_name", "account_number",
        F.when(valid, F.lit(VENDOR_SPLIT_VALUE)).alias("split_value"))
    has_admin = t.payout_subaccounts.where(F.col("type") == "ADMIN").agg(
        F.count(F.lit(1)).alias("n"))
    platform = has_admin.where("n = 0").select(
        F.lit(None).cast("string").alias("vendor_id"), F.lit(True).alias("valid"),
        F.lit(None).cast("string").alias("business_name"),
        F.lit(None).cast("string").alias("account_number"),
        F.lit(PLATFORM_SPLIT_VALUE).alias("split_value"))
    return vendors.unionByName(platform)


def payout_account_drift(t: Tables) -> DataFrame:
    """Vendors whose stored payout account isn't that of their newest payout row: vendor_id, stored and newest."""
    rows = t.payout_subaccounts.where("type = 'VENDOR' and vendor_id is not null")
    newest = pick_per_key(rows, "vendor_id", [F.col("created_at").desc(), F.col("id")])
    return (t.vendor_profiles.select(F.col("id").alias("vendor_id"), F.col("subaccount_id").alias("stored"))
            .join(newest.select("vendor_id", F.col("account_id").alias("newest")), "vendor_id")
            .where(~F.col("stored").eqNullSafe(F.col("newest"))))


def unknown_actors(t: Tables) -> DataFrame:
    """Users that the request log names as signed in but who have no account, with their commands."""
    sent = (distinct_arrivals(t.request_log.select("seq", "actor_user_id")).where("actor_user_id is not null")
            .groupBy(F.col("actor_user_id").alias("id")).agg(F.count("*").alias("commands"), F.max("seq").alias("last_seq")))
    _, missing = lookup(t.app_users, sent.select("id"))
    return sent.join(missing, "id").select(F.col("id").alias("user_id"), "commands", "last_seq")


# ------------------------------------------------------------ constraint report

# Stored role, status, tier and kind columns and their domains.
ENUMS = {
    ("app_users", "role"): X.ROLES,
    ("member_profiles", "kind"): X.PROFILE_KINDS,
    ("vendor_profiles", "status"): X.VENDOR_STATUSES,
    ("service_tiers", "tier"): X.TIERS,
    ("bookings", "selected_tier"): X.TIERS,
    ("bookings", "status"): X.BOOKING_STATUSES,
    ("payments", "status"): X.PAYMENT_STATUSES,
}

UNIQUE = {
    "app_users": ("email",),
    "member_profiles": ("user_id",),
    "vendor_profiles": ("user_id",),
    "payout_subaccounts": ("account_id",),
    "service_tiers": ("service_id", "tier"),
}

# (table, column) -> (target table, optional filter on the target).
REFERENCES = {
    ("member_profiles", "user_id"): ("app_users", None),
    ("vendor_profiles", "user_id"): ("app_users", None),
    ("offered_services", "vendor_id"): ("vendor_profiles", None),
    ("service_tiers", "service_id"): ("offered_services", None),
    ("bookings", "client_id"): ("member_profiles", "kind = 'CLIENT'"),
    ("bookings", "service_id"): ("offered_services", None),
    ("bookings", "service_tier_id"): ("service_tiers", None),
    ("payments", "booking_id"): ("bookings", None),
    ("payments", "user_id"): ("app_users", None),
    ("payments", "recipient_id"): ("app_users", None),
    ("payments", "client_id"): ("member_profiles", "kind = 'CLIENT'"),
    ("payments", "vendor_id"): ("vendor_profiles", None),
    ("feedback", "booking_id"): ("bookings", None),
    ("feedback", "from_user_id"): ("app_users", None),
    ("feedback", "to_user_id"): ("app_users", None),
    ("feedback", "vendor_id"): ("vendor_profiles", None),
    ("feedback", "client_id"): ("member_profiles", "kind = 'CLIENT'"),
    ("chat_messages", "from_user_id"): ("app_users", None),
    ("chat_messages", "to_user_id"): ("app_users", None),
    ("chat_messages", "conversation_id"): ("chat_threads", None),
    ("chat_messages", "event_planner_id"): ("member_profiles", "kind = 'EVENT_PLANNER'"),
}


def _single_values(name: str, df: DataFrame) -> DataFrame:
    """The values of a table that may occur only once, with the rule that says so."""
    def single(rule, value):
        return F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("row_key"))

    values = [single("pk", F.col("id"))]
    if name in UNIQUE:
        cols = UNIQUE[name]
        value = F.lower(F.col(cols[0])) if name == "app_users" else F.concat_ws("|", *cols)
        given = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        values.append(F.when(given, single(f"unique:{','.join(cols)}", value)))
    return df.select(F.lit(name).alias("table_name"), F.inline(F.array_compact(F.array(*values))))


def _row_checks(name: str, df: DataFrame) -> DataFrame:
    """Per row, the required and enum rules it breaks and the references it makes.

    A broken rule has no target and no reference, so no key can ever match it.
    """
    def check(rule, target=None, reference=None):
        return F.struct(F.lit(rule).alias("rule"), F.lit(target).cast("string").alias("target"),
                        (F.lit(None) if reference is None else reference).cast("string").alias("reference"))

    checks = [F.when(F.col(c).isNull(), check(f"not_null:{c}")) for c in REQUIRED[name] if c != "id"]
    checks += [F.when(~F.col(c).isin(*domain), check(f"enum:{c}"))
               for (table, c), domain in ENUMS.items() if table == name]
    checks += [F.when(F.col(c).isNotNull(), check(f"fk:{c}", str(target), F.col(c)))
               for (table, c), target in REFERENCES.items() if table == name]
    found = F.array_compact(F.array(*checks))
    if name == "chat_threads":
        members = F.coalesce("member_user_ids", F.array().cast("array<string>"))
        found = F.concat(found, F.transform(F.array_compact(members), lambda member: check(
            "fk:member_user_ids", str(("app_users", None)), member)))
    return df.select(F.lit(name).alias("table_name"), F.col("id").cast("string").alias("row_key"),
                     F.inline(found))


def check_constraints(t: Tables) -> DataFrame:
    """Rows of (table_name, rule, row_key) breaking a key, unique, required,
    enum or reference rule. A clean snapshot gives no rows.

    Each table is read once for all values that must not repeat, which are
    counted in one aggregate, and once for all rules of single rows. Their
    references meet the keys of every referenced table in one anti-join.
    """
    tables = dict(t.items())
    repeated = (reduce(DataFrame.unionByName, [_single_values(name, tables[name]) for name in REQUIRED])
                .groupBy("table_name", "rule", "row_key").agg(F.count(F.lit(1)).alias("n"))
                .where((F.col("n") > 1) | F.col("row_key").isNull()).drop("n"))
    keys = reduce(DataFrame.unionByName, [
        tables[target].where(kind or "true").select(F.lit(str((target, kind))).alias("target"),
                                                    F.col("id").alias("reference"))
        for target, kind in dict.fromkeys(REFERENCES.values())])
    broken = (reduce(DataFrame.unionByName, [_row_checks(name, tables[name]) for name in REQUIRED])
              .join(keys, ["target", "reference"], "left_anti").drop("target", "reference"))
    return repeated.unionByName(broken).distinct()


# ------------------------------------------------------------ reference SQL (DuckDB)

PAYOUT_ACCOUNTS_SQL = """
SELECT id AS vendor_id, coalesce(regexp_full_match(account_number, '[0-9]{13}'), false) AS valid,
       business_name, account_number,
       CASE WHEN regexp_full_match(account_number, '[0-9]{13}') THEN '0.9' END AS split_value
FROM vendor_profiles
UNION ALL
SELECT NULL, true, NULL, NULL, '0.1'
WHERE NOT EXISTS (SELECT 1 FROM payout_subaccounts WHERE type = 'ADMIN')
"""

BACKFILL_BASE_PRICE_SQL = """
SELECT id, CASE WHEN base_price = 0 AND price IS NOT NULL THEN price ELSE base_price END AS base_price,
       coalesce(base_price = 0 AND price IS NOT NULL, false) AS changed
FROM offered_services
"""

BACKFILL_TIERS_SQL = """
WITH s AS (
  SELECT id, CASE WHEN base_price <> 0 THEN base_price ELSE coalesce(price, 0) END AS base
  FROM offered_services WHERE id NOT IN (SELECT service_id FROM service_tiers))
SELECT s.id AS service_id, t.tier,
       CASE WHEN t.tier = 'BRONZE' THEN s.base ELSE floor(s.base * t.m + 0.5) END AS price,
       t.d AS description
FROM s, (VALUES ('BRONZE', 1.0::DOUBLE, 'Basic package'),
                ('SILVER', 1.5::DOUBLE, 'Standard package with additional features'),
                ('GOLD', 2.0::DOUBLE, 'Premium package with priority service'),
                ('PLATINUM', 3.0::DOUBLE, 'Ultimate package with all premium features')) t(tier, m, d)
"""

PAYOUT_ACCOUNT_DRIFT_SQL = """
SELECT v.id AS vendor_id, v.subaccount_id AS stored, p.account_id AS newest
FROM vendor_profiles v JOIN payout_subaccounts p ON p.vendor_id = v.id AND p.type = 'VENDOR'
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY p.created_at DESC, p.id) = 1 AND stored IS DISTINCT FROM newest
"""

UNKNOWN_ACTORS_SQL = """
SELECT actor_user_id AS user_id, count(DISTINCT seq) AS commands, max(seq) AS last_seq FROM request_log
WHERE actor_user_id IS NOT NULL AND actor_user_id NOT IN (SELECT id FROM app_users) GROUP BY ALL
"""
