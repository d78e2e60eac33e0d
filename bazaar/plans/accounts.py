"""Account jobs: registrations, imports, profile edits, vendor status changes,
moderation, deletions and new chat threads, from the request log.

Every job returns one outcome row per distinct command seq and the next
snapshot. The rules are the request handlers' rules; "missing" means absent,
null, "", 0 or false unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.functions.sequence import running
from bazaar.session import checkpointed
from bazaar.plans.common import JobResult, email_key, first_claims, new_id
from bazaar.sources import commands as C
from bazaar.sources.tables import Tables

ACCOUNT_NUMBER = r"^[0-9]{13}$"


def valid_account_number(c) -> Column:
    """Exactly 13 ASCII digits (no space, newline or letters)."""
    c = X.col(c)
    return F.coalesce((F.length(c) == 13) & c.rlike(ACCOUNT_NUMBER), F.lit(False))


def _user_keys(t: Tables) -> DataFrame:
    return t.app_users.select(F.col("id").alias("user_id"), email_key("email").alias("key"))


def _new_user(seq_rows: DataFrame, role: Column, first: Column, last: Column,
              phone: Column) -> DataFrame:
    return seq_rows.select(
        new_id("user", "seq").alias("id"), F.col("email"), first.alias("first_name"),
        last.alias("last_name"), phone.alias("phone"), F.lit(None).cast("string").alias("avatar"),
        role.alias("role"), F.lit(False).alias("is_blocked"), F.lit(False).alias("is_reported"),
        F.lit(False).alias("is_online"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"))


# ------------------------------------------------------------ registration

def _won(c: DataFrame, t: Tables, taken: DataFrame | None) -> DataFrame:
    """Mark the new accounts that get their email: the first to claim it if nobody has it, or, with
    `taken` (the seqs of all claims that fail), the others."""
    if taken is None:
        return first_claims(c, "key", taken=_user_keys(t))
    return c.join(taken.select("seq", F.lit(True).alias("_taken")), "seq", "left").withColumn(
        "wins", F.col("key").isNotNull() & F.col("_taken").isNull())


def _registrations(t: Tables) -> DataFrame:
    """Registration commands with the first check that each fails by itself (pre) and the email it claims (key)."""
    cmds = C.parsed_once(t.request_log, kinds=("register",),
                         fields=("email", "firstName", "lastName", "role", "phone",
                                 "businessName", "serviceType", "accountNumber", "tinNumber",
                                 "bio"))
    role = F.when(C.is_missing("role"), F.lit("CLIENT")).otherwise(C.ftext("role"))
    c = cmds.withColumn("email", F.when(F.col("status") == "ok", C.ftext("email"))) \
        .withColumn("role", F.when(F.col("status") == "ok", role))
    vendor_missing = (C.is_missing("businessName") | C.is_missing("serviceType")
                      | C.is_missing("accountNumber") | C.is_missing("tinNumber"))
    pre = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_missing("email") | C.is_missing("firstName") | C.is_missing("lastName"),
         "missing_fields"),
        (~F.col("role").isin(*X.ROLES), "invalid_role"),
        ((F.col("role") == "VENDOR") & vendor_missing, "missing_vendor_fields"))
    return c.withColumn("pre", pre).withColumn("key", F.when(F.col("pre") == "accepted", email_key("email")))


def register_users(t: Tables, taken: DataFrame | None = None) -> JobResult:
    """Self-registrations -> users with the profile their role needs. taken: see `_won`."""
    out = _won(_registrations(t), t, taken).withColumn("outcome", F.when(F.col("pre") != "accepted", F.col("pre"))
                             .when(F.col("wins"), F.lit("accepted"))
                             .otherwise(F.lit("email_taken")))
    ok = F.col("outcome") == "accepted"
    out = out.withColumn("profile_kind", F.when(ok & (F.col("role") != "ADMIN"), F.col("role")))
    accepted = out.where(ok)
    users = _new_user(accepted, F.col("role"), C.ftext("firstName"), C.ftext("lastName"),
                      C.ftext("phone"))
    uid = new_id("user", "seq")
    members = accepted.where(F.col("role").isin("CLIENT", "EVENT_PLANNER")).select(
        new_id("profile", "seq").alias("id"), uid.alias("user_id"), F.col("role").alias("kind"),
        F.when(F.col("role") == "EVENT_PLANNER", C.ftext("bio")).alias("bio"))
    vendors = accepted.where(F.col("role") == "VENDOR").select(
        new_id("vendor", "seq").alias("id"), uid.alias("user_id"),
        C.ftext("businessName").alias("business_name"),
        F.lit(None).cast("string").alias("description"),
        C.ftext("serviceType").alias("service_type"),
        C.ftext("accountNumber").alias("account_number"),
        C.ftext("tinNumber").alias("tin_number"), F.lit("PENDING_APPROVAL").alias("status"),
        F.lit(0.0).alias("rating"), F.lit(None).cast("string").alias("subaccount_id"))
    tables = t.with_tables(app_users=t.app_users.unionByName(users),
                           member_profiles=t.member_profiles.unionByName(members),
                           vendor_profiles=t.vendor_profiles.unionByName(vendors))
    return JobResult(out.select("seq", "outcome", "email", "role", "profile_kind"), tables)


def _imports(t: Tables) -> DataFrame:
    """Import commands, as `_registrations`."""
    cmds = C.parsed_once(t.request_log, kinds=("import_client", "import_planner"),
                         fields=("email", "firstName", "lastName", "name", "phone"))
    is_client = F.col("kind") == "import_client"
    client_missing = (C.is_absent_or_null("email") | C.is_absent_or_null("firstName")
                      | C.is_absent_or_null("lastName"))
    planner_missing = C.is_missing("email", zero=False, false=False) | \
        C.is_missing("name", zero=False, false=False)
    pre = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (F.when(is_client, client_missing).otherwise(planner_missing), "missing_fields"))
    return (cmds.withColumn("email", C.ftext("email")).withColumn("pre", pre)
            .withColumn("key", F.when(F.col("pre") == "accepted", email_key("email"))))


def create_accounts(t: Tables, taken: DataFrame | None = None) -> JobResult:
    """Administrators' imports of client and planner accounts. taken: see `_won`."""
    is_client = F.col("kind") == "import_client"
    out = _won(_imports(t), t, taken).withColumn(
        "outcome", F.when(F.col("pre") != "accepted", F.col("pre"))
        .when(F.col("wins"), F.lit("accepted")).otherwise(F.lit("email_taken")))
    ok = F.col("outcome") == "accepted"
    out = (out.withColumn("first_name", F.when(ok, F.when(is_client, C.ftext("firstName"))
                                               .otherwise(C.ftext("name"))))
           .withColumn("last_name", F.when(ok, F.when(is_client, C.ftext("lastName"))
                                           .otherwise(F.lit(""))))
           .withColumn("role", F.when(is_client, F.lit("CLIENT")).otherwise(F.lit("EVENT_PLANNER"))))
    accepted = out.where(ok)
    users = _new_user(accepted, F.col("role"), F.col("first_name"), F.col("last_name"),
                      C.ftext("phone"))
    members = accepted.select(new_id("profile", "seq").alias("id"),
                              new_id("user", "seq").alias("user_id"), F.col("role").alias("kind"),
                              F.lit(None).cast("string").alias("bio"))
    tables = t.with_tables(app_users=t.app_users.unionByName(users),
                           member_profiles=t.member_profiles.unionByName(members))
    return JobResult(out.select("seq", "outcome", "email", "first_name", "last_name"), tables)


def start_conversations(t: Tables) -> JobResult:
    """Open a new thread between the actor and the user named by vendorId."""
    cmds = C.parse_commands(t.request_log, kinds=("start_conversation",),
                            fields=("vendorId",))
    users = t.app_users.select("id")
    c = (cmds.withColumn("other", C.ftext("vendorId"))
         .join(users.select(F.col("id").alias("actor_user_id"), F.lit(True).alias("_actor_ok")),
               "actor_user_id", "left")
         .join(users.select(F.col("id").alias("other"), F.lit(True).alias("_other_ok")),
               "other", "left"))
    outcome = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (C.is_missing("vendorId", zero=False, false=False), "missing_fields"),
        (F.col("_actor_ok").isNull() | F.col("_other_ok").isNull(), "not_found"))
    out = c.withColumn("outcome", outcome).withColumn(
        "member_user_ids", F.when(F.col("outcome") == "accepted",
                                  F.array_sort(F.array("actor_user_id", "other"))))
    threads = out.where(F.col("outcome") == "accepted").select(
        new_id("thread", "seq").alias("id"), F.col("received_at").alias("created_at"),
        F.col("received_at").alias("updated_at"), "member_user_ids")
    tables = t.with_tables(chat_threads=t.chat_threads.unionByName(threads))
    return JobResult(out.select("seq", "outcome", "member_user_ids"), tables)


# ------------------------------------------------------------ moderation

def _target_users(t: Tables) -> DataFrame:
    """(target kind prefix, profile id) -> user id, for clients and vendors."""
    return (t.clients.select(F.lit("client").alias("target_kind"), F.col("id").alias("target_id"),
                             F.col("user_id").alias("user_id"))
            .unionByName(t.vendor_profiles.select(F.lit("vendor").alias("target_kind"),
                                                  F.col("id").alias("target_id"), "user_id")))


def moderate_users(t: Tables) -> JobResult:
    """Block, unblock and report clients and vendors, in seq order per user."""
    cmds = C.parse_commands(t.request_log, kinds=("client_block", "vendor_block",
                                                   "client_report", "vendor_report"),
        fields=("blocked", "reason"))
    is_block = F.col("kind").endswith("_block")
    c = (cmds.withColumn("target_kind", F.split("kind", "_").getItem(0))
         .join(_target_users(t), ["target_kind", "target_id"], "left")
         .join(t.app_users.select(F.col("id").alias("user_id"),
                                  F.col("is_blocked").alias("_blocked0"),
                                  F.col("is_reported").alias("_reported0")), "user_id", "left"))
    outcome = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (is_block & C.fbool("blocked").isNull(), "invalid_input"),
        (~is_block & C.is_missing("reason", zero=False, false=False), "invalid_input"),
        (F.col("user_id").isNull(), "not_found"))
    c = c.withColumn("outcome", outcome)
    ok = F.col("outcome") == "accepted"
    c = (c.withColumn("_set_block", F.when(ok & is_block, C.fbool("blocked")))
         .withColumn("_report", ok & ~is_block))
    c = running(c.drop("payload", "body"), "user_id", "seq", {"_last_block": "_set_block"})
    c = running(c, "user_id", "seq", {"_any_report": "_report"}, how="max")
    out = (c.withColumn("is_blocked", F.when(
        F.col("user_id").isNotNull(), F.coalesce(F.col("_last_block"), F.col("_blocked0"))))
        .withColumn("is_reported", F.when(
            F.col("user_id").isNotNull(),
            F.coalesce(F.col("_reported0"), F.lit(False)) | F.col("_any_report"))))
    final = (out.where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.max_by("is_blocked", "seq").alias("_b"), F.max_by("is_reported", "seq").alias("_r"),
                  F.max_by("received_at", F.when(F.col("outcome") == "accepted", F.col("seq"))).alias("_at")))
    users = (t.app_users.join(final.withColumnRenamed("user_id", "id"), "id", "left")
             .withColumn("is_blocked", F.coalesce("_b", "is_blocked"))
             .withColumn("is_reported", F.coalesce("_r", "is_reported"))
             .withColumn("updated_at", F.coalesce("_at", "updated_at"))
             .select(*t.app_users.columns))
    edits = out.where(ok).select("seq", "user_id", "received_at", F.col("_set_block").alias("is_blocked"),
                                 F.when(F.col("_report"), F.lit(True)).alias("is_reported"))
    return JobResult(out.select("seq", "outcome", "user_id", "is_blocked", "is_reported"),
                     t.with_tables(app_users=users), changes=edits)


# ------------------------------------------------------------ vendor status

def set_vendor_status(t: Tables, other_changes: DataFrame | None = None) -> JobResult:
    """Approvals, suspensions and direct status changes, in seq order per vendor.

    Each accepted command sets the status to a constant, so the status before
    a command is the last value set by an earlier accepted one (a running
    `last` over the vendor's commands), else the snapshot's. `other_changes` (vendor_id, seq,
    status) are statuses that other kinds of commands set in between.
    """
    cmds = C.parse_commands(t.request_log, kinds=("vendor_approve", "vendor_suspend",
                                                   "vendor_set_status"),
        fields=("status",))
    vendors = t.vendor_profiles.select(F.col("id").alias("target_id"),
                                       F.col("status").alias("_status0"),
                                       valid_account_number("account_number").alias("_valid"))
    c = cmds.join(vendors, "target_id", "left")
    kind = F.col("kind")
    requested = C.ftext("status")
    known = F.col("_status0").isNotNull()
    # Value each command would set if accepted; rejections here never change anything.
    setter = (F.when(~known, None)
              .when((kind == "vendor_approve") & F.col("_valid"), F.lit("APPROVED"))
              .when(kind == "vendor_suspend", F.lit("SUSPENDED"))
              .when((kind == "vendor_set_status") & (F.col("status") == "ok")
                    & requested.isin(*X.VENDOR_STATUSES), requested))
    c = c.withColumn("_set", setter).drop("payload", "body")
    if other_changes is not None:
        c = c.unionByName(other_changes.select(F.col("vendor_id").alias("target_id"), "seq", F.col("status").alias("_set")),
                          allowMissingColumns=True)
    c = running(c, "target_id", "seq", {"_last_set": "_set"}, include_current=False).where("kind is not null")
    c = (c.withColumn("_before", F.coalesce(F.col("_last_set"), F.col("_status0")))
         .withColumn("status_after", F.when(known, F.coalesce("_set", "_before"))))
    outcome = (F.when(kind == "vendor_approve", C.first_failure(
        (~known, "not_found"), (F.col("_before") == "APPROVED", "already_approved"),
        (~F.col("_valid"), "invalid_account")))
        .when(kind == "vendor_suspend", C.first_failure(
            (~known, "not_found"), (F.col("_before") == "SUSPENDED", "already_suspended")))
        .otherwise(C.first_failure(
            (F.col("status") != "ok", "malformed"),
            (~F.coalesce(requested.isin(*X.VENDOR_STATUSES), F.lit(False)), "invalid_status"),
            (~known, "not_found"))))
    out = c.withColumn("outcome", outcome)
    final = (out.where(F.col("_set").isNotNull()).groupBy("target_id")
             .agg(F.max_by("_set", "seq").alias("_new")))
    vendors_next = (t.vendor_profiles.join(final.withColumnRenamed("target_id", "id"), "id", "left")
                    .withColumn("status", F.coalesce("_new", "status"))
                    .select(*t.vendor_profiles.columns))
    return JobResult(out.select("seq", "outcome", "status_after", "target_id", "kind"),
                     t.with_tables(vendor_profiles=vendors_next))


# ------------------------------------------------------------ email claims in order

_NO_END = 2 ** 60


def _holding_intervals(changes: DataFrame) -> DataFrame:
    """(user_id, key, start) email changes -> intervals (start, end]: the user
    holds `key` for commands after `start` up to and including its next change."""
    ordered = changes.withColumn("_neg_start", -F.col("start"))
    nxt = running(ordered, "user_id", "_neg_start", {"_next": "start"}, include_current=False)
    return nxt.select("user_id", "key", "start",
                      F.coalesce("_next", F.lit(_NO_END).cast("long")).alias("end"))


def _claims_taken(claims: DataFrame, intervals: DataFrame) -> DataFrame:
    """seq of each claim whose key another user holds just before it.

    Per key, a sweep in seq order adds 1 at every interval start and removes 1
    at its end; the running sum at a claim counts the holders at that moment
    (claims sort before events at the same position). The claimant's own
    interval, if any, is subtracted. No claim is paired with every holder.
    """
    events = (intervals.select("key", F.col("start").alias("pos"), F.lit(1).alias("delta"))
              .unionByName(intervals.select("key", F.col("end").alias("pos"),
                                            F.lit(-1).alias("delta")))
              .withColumn("seq", F.lit(None).cast("long"))
              .withColumn("_ord", F.col("pos") * 2 + 1))
    points = claims.select("key", F.col("seq").alias("pos"), F.lit(0).alias("delta"), "seq") \
        .withColumn("_ord", F.col("pos") * 2)
    swept = running(events.unionByName(points), "key", "_ord", {"_holders": "delta"}, how="sum")
    cover = swept.where(F.col("seq").isNotNull()).select("seq", "_holders")
    own = (claims.alias("c").join(intervals.alias("i"), ["user_id", "key"], "inner")
           .where((F.col("i.start") < F.col("c.seq")) & (F.col("c.seq") <= F.col("i.end")))
           .select(F.col("c.seq").alias("seq")).distinct().withColumn("_own", F.lit(1)))
    return (cover.join(own, "seq", "left")
            .where(F.col("_holders") - F.coalesce("_own", F.lit(0)) > 0).select("seq"))


def sequential_email_claims(candidates: DataFrame, holders: DataFrame) -> DataFrame:
    """Decide which email changes succeed when applied one by one in seq order.

    candidates: (seq, user_id, key) -- commands that pass every other check
    and set `user_id`'s email to `key`. holders: (user_id, key) in the
    snapshot. A change fails when another user holds `key` just before it.

    Most claims are settled at once: an address whose holder never changes it stays taken, and
    one that a single user claims and nobody else holds is free. Only the rest goes
    through rounds. Each re-decides every open claim from the accepted set of the round before;
    the earliest undecided claim is final after each round, so the loop reaches the one-by-one
    result. Rounds stop when nothing changes; each round's accepted set is checkpointed.
    Returns (seq, taken); a claim without a row isn't taken.
    """
    # The candidates are checkpointed so that the command-parsing plan behind
    # them becomes a plain scan, and so is the part of all addresses that they name.
    cand = checkpointed(candidates.select("seq", "user_id", "key").where(F.col("key").isNotNull()))
    held = checkpointed(holders.select("user_id", "key").join(cand.select("key").distinct(), "key", "left_semi"))
    keepers = held.join(cand.select("user_id").distinct(), "user_id", "left_anti")
    lost = cand.join(keepers.select("key").distinct(), "key", "left_semi")
    open_claims = cand.join(lost.select("seq"), "seq", "left_anti")
    users_of = open_claims.select("user_id", "key").union(held.select("user_id", "key")).distinct()
    contested_keys = (users_of.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"))
    contested = checkpointed(open_claims.join(contested_keys, "key", "left_semi"))
    settled_as_lost = lost.select("seq", F.lit(True).alias("taken"))
    if contested.isEmpty():
        return settled_as_lost
    contested_keys = contested.select("key").distinct()
    snapshot = (held.join(contested_keys, "key", "left_semi").distinct()
                .select("user_id", "key", F.lit(-1).cast("long").alias("start")))
    # Users who may hold a contested address; their other changes free it again.
    movers = contested.select("user_id").union(snapshot.select("user_id")).distinct()
    settled = (open_claims.join(contested_keys, "key", "left_anti").join(movers, "user_id", "left_semi")
               .select("user_id", "key", F.col("seq").alias("start")))

    accepted = contested
    while True:
        changes = (accepted.select("user_id", "key", F.col("seq").alias("start"))
                   .unionByName(settled).unionByName(snapshot))
        intervals = (_holding_intervals(changes).join(contested_keys, "key", "left_semi")
                     .transform(checkpointed))
        taken = _claims_taken(contested, intervals)
        new_accepted = contested.join(taken, "seq", "left_anti").transform(checkpointed)
        changed = (accepted.select("seq", F.lit(1).alias("_old"))
                   .join(new_accepted.select("seq", F.lit(1).alias("_new")), "seq", "full_outer")
                   .where(F.col("_old").isNull() | F.col("_new").isNull()).count())
        accepted = new_accepted
        if changed == 0:
            break
    refused = contested.join(accepted, "seq", "left_anti").select("seq", F.lit(True).alias("taken"))
    return settled_as_lost.union(refused)


# ------------------------------------------------------------ profile edits

def _user_patches(t: Tables) -> DataFrame:
    """Edits of users with the first check that each fails by itself (pre), the user and the email claimed (key)."""
    cmds = C.parsed_once(t.request_log, kinds=("patch_user", "patch_planner", "patch_client"),
                            fields=("email", "firstName", "lastName", "phone", "name", "isActive",
                                    "isBlocked"))
    kind = F.col("kind")
    users = t.app_users.select(F.col("id").alias("_uid"), F.col("role").alias("_role"))
    actors = t.app_users.select(F.col("id").alias("actor_user_id"),
                                F.col("role").alias("_actor_role"))
    profiles = (t.planners.select(F.lit("patch_planner").alias("kind"),
                                  F.col("id").alias("target_id"), F.col("user_id").alias("_puid"))
                .unionByName(t.clients.select(F.lit("patch_client").alias("kind"),
                                              F.col("id").alias("target_id"),
                                              F.col("user_id").alias("_puid"))))
    c = (cmds.join(profiles, ["kind", "target_id"], "left")
         .join(actors, "actor_user_id", "left")
         .withColumn("_target_user", F.when(kind == "patch_user", F.col("target_id"))
                     .otherwise(F.col("_puid")))
         .join(users, F.col("_target_user") == F.col("_uid"), "left"))
    email_given = F.when(kind.isin("patch_user", "patch_planner"), C.given("email")) \
        .otherwise(F.lit(False))
    empty = ~(C.given("email") | C.given("firstName") | C.given("lastName") | C.given("phone"))
    pre = (F.when(kind == "patch_user", C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (~F.coalesce((F.col("actor_user_id") == F.col("target_id"))
                     | (F.col("_actor_role") == "ADMIN"), F.lit(False)), "forbidden"),
        (empty, "empty_patch"),
        (F.col("_uid").isNull(), "not_found")))
        .otherwise(C.first_failure(
            (F.col("status") != "ok", "malformed"),
            (F.col("_puid").isNull(), "not_found"))))
    return (c.withColumn("pre", pre)
            .withColumn("user_id", F.when(F.col("_uid").isNotNull(), F.col("_uid")))
            .withColumn("key", F.when((F.col("pre") == "accepted") & email_given,
                                      email_key(C.ftext("email"))))
            .drop("payload", "body").transform(checkpointed))


def _decided(c: DataFrame, t: Tables, taken: DataFrame | None) -> DataFrame:
    """(seq, taken) of the email changes in `c`; `taken` has the seqs of those that fail, if known."""
    if taken is not None:
        return taken.select("seq", F.lit(True).alias("taken"))
    return sequential_email_claims(c.where(F.col("key").isNotNull()), _user_keys(t))


def patch_users(t: Tables, taken: DataFrame | None = None) -> JobResult:
    """Partial user updates from the account, planner and client edit forms. taken: see `_decided`."""
    c = _user_patches(t)
    out = (c.join(_decided(c, t, taken), "seq", "left")
           .withColumn("outcome", F.when(F.col("pre") != "accepted", F.col("pre"))
                       .when(F.coalesce("taken", F.lit(False)), F.lit("email_taken"))
                       .otherwise(F.lit("accepted"))))
    edits = _user_edits(out)
    return JobResult(out.select("seq", "outcome", "user_id"),
                     t.with_tables(app_users=with_user_edits(t.app_users, edits)), changes=edits)


def _user_edits(out: DataFrame) -> DataFrame:
    """What each accepted edit sets: user_id, seq, received_at and new values, null where unchanged."""
    ok = out.where(F.col("outcome") == "accepted")
    kind = F.col("kind")
    first_planner, last_planner = X.split_name(C.ftext("name"))
    is_client = kind == "patch_client"
    is_planner = kind == "patch_planner"

    def setter(field, *, client_field=None, planner_value=None):
        plain = F.when(C.given(field), C.ftext(field))
        client = F.when(~C.is_absent_or_null(client_field or field), C.ftext(client_field or field))
        value = F.when(is_client, client).otherwise(plain)
        if planner_value is not None:
            value = F.when(is_planner, planner_value).otherwise(value)
        return value

    name_given = C.given("name")
    return ok.select(
        "seq", "user_id", "received_at",
        F.when(~is_client, setter("email")).alias("email"),
        setter("firstName", planner_value=F.when(name_given, first_planner)).alias("first_name"),
        setter("lastName", planner_value=F.when(name_given, last_planner)).alias("last_name"),
        setter("phone").alias("phone"),
        F.when(is_client, F.when(C.fbool("isActive").isNotNull(), ~C.fbool("isActive")))
        .when(is_planner, C.fbool("isBlocked")).alias("is_blocked"))


def with_user_edits(users: DataFrame, edits: DataFrame) -> DataFrame:
    """Users with the last value by seq that `edits` sets in each column. edits: see `_user_edits`."""
    values = [c for c in edits.columns if c not in ("seq", "user_id", "received_at")]
    last = edits.groupBy("user_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_{c}") for c in values],
        F.max_by("received_at", "seq").alias("_at"))
    edited = users.join(last.withColumnRenamed("user_id", "id"), "id", "left")
    for c in values:
        edited = edited.withColumn(c, F.coalesce(f"_{c}", c))
    return edited.withColumn("updated_at", F.coalesce("_at", "updated_at")).select(*users.columns)


def _vendor_patches(t: Tables) -> DataFrame:
    """Edits of vendors, as `_user_patches`."""
    cmds = C.parse_commands(t.request_log, kinds=("patch_vendor_planner", "patch_vendor_admin"),
                            fields=("businessName", "description", "serviceType", "email", "phone",
                                    "name", "isActive", "isBlocked"))
    vendors = t.vendor_profiles.select(F.col("id").alias("target_id"),
                                       F.col("user_id").alias("user_id"),
                                       F.col("business_name").alias("_bn0"),
                                       F.col("service_type").alias("_st0"),
                                       F.col("status").alias("_status0"))
    c = cmds.join(vendors, "target_id", "left")
    is_planner = F.col("kind") == "patch_vendor_planner"
    pre = C.first_failure(
        (F.col("status") != "ok", "malformed"),
        (F.col("_status0").isNull(), "not_found"),
        (is_planner & ~(C.given("businessName") | C.given("description")
                        | C.given("serviceType")), "empty_patch"))
    return c.withColumn("pre", pre).withColumn(
        "key", F.when((F.col("pre") == "accepted") & ~is_planner & C.given("email"),
                      email_key(C.ftext("email")))).drop("payload", "body").transform(checkpointed)


def patch_vendors(t: Tables, taken: DataFrame | None = None) -> JobResult:
    """Planners' and administrators' edits to vendor profiles and their users. taken: see `_decided`."""
    c = _vendor_patches(t)
    is_planner = F.col("kind") == "patch_vendor_planner"
    c = (c.join(_decided(c, t, taken), "seq", "left")
         .withColumn("outcome", F.when(F.col("pre") != "accepted", F.col("pre"))
                     .when(F.coalesce("taken", F.lit(False)), F.lit("email_taken"))
                     .otherwise(F.lit("accepted"))))
    ok = F.col("outcome") == "accepted"
    active = C.fbool("isActive")
    c = (c.withColumn("_bn", F.when(ok & C.given("businessName"), C.ftext("businessName")))
         .withColumn("_st", F.when(ok & C.given("serviceType"), C.ftext("serviceType")))
         .withColumn("_desc", F.when(ok & is_planner & C.given("description"),
                                     C.ftext("description")))
         .withColumn("_status", F.when(ok & ~is_planner & active.isNotNull(),
                                       F.when(active, F.lit("APPROVED"))
                                       .otherwise(F.lit("SUSPENDED")))))
    c = running(c, "target_id", "seq",
                {"_last_bn": "_bn", "_last_st": "_st", "_last_status": "_status"})
    out = (c.withColumn("business_name", F.when(ok, F.coalesce("_last_bn", "_bn0")))
           .withColumn("service_type", F.when(ok, F.coalesce("_last_st", "_st0")))
           .withColumn("status", F.when(ok, F.coalesce("_last_status", "_status0"))))
    edits = out.where(ok)
    last = edits.groupBy("target_id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
          for c in ("_bn", "_st", "_desc", "_status")])
    vendors_next = (t.vendor_profiles.join(last.withColumnRenamed("target_id", "id"), "id", "left")
                    .withColumn("business_name", F.coalesce("_bn", "business_name"))
                    .withColumn("service_type", F.coalesce("_st", "service_type"))
                    .withColumn("description", F.coalesce("_desc", "description"))
                    .withColumn("status", F.coalesce("_status", "status"))
                    .select(*t.vendor_profiles.columns))
    first, last_name = X.split_name(C.ftext("name"))
    user_edits = edits.where(~is_planner).select(
        "seq", "user_id", "received_at",
        F.when(C.given("email"), C.ftext("email")).alias("email"),
        F.when(C.given("phone"), C.ftext("phone")).alias("phone"),
        C.fbool("isBlocked").alias("is_blocked"),
        F.when(C.given("name"), first).alias("first_name"),
        F.when(C.given("name"), last_name).alias("last_name"))
    users = with_user_edits(t.app_users, user_edits)
    return JobResult(out.select("seq", "outcome", "business_name", "service_type", "status",
                                "target_id", F.col("_status").alias("status_set")),
                     t.with_tables(vendor_profiles=vendors_next, app_users=users), changes=user_edits)


def email_claims(t: Tables) -> DataFrame:
    """(seq, user_id, key) of every command that claims an email, whatever its kind."""
    new = _registrations(t).select("seq", "key").union(_imports(t).select("seq", "key"))
    return (new.select("seq", new_id("user", "seq").alias("user_id"), "key")
            .union(_user_patches(t).select("seq", "user_id", "key"))
            .union(_vendor_patches(t).select("seq", "user_id", "key")).where("key is not null"))


# ------------------------------------------------------------ deletions

_NEVER = 2 ** 62


def delete_accounts(t: Tables) -> JobResult:
    """Delete client, vendor and planner accounts with everything that cascades.

    A vendor is refused while a service of it has a booking. Bookings only
    disappear when their client is deleted, so a vendor's deletion succeeds
    at its first command after the last of its booking clients was deleted
    (never, if any of them stays). That is one aggregate per vendor, not a
    replay of the log.
    """
    cmds = C.parse_commands(t.request_log, kinds=("delete_client", "delete_vendor",
                                                   "delete_planner"))
    targets = (t.clients.select(F.lit("delete_client").alias("kind"),
                                F.col("id").alias("target_id"), "user_id")
               .unionByName(t.planners.select(F.lit("delete_planner").alias("kind"),
                                              F.col("id").alias("target_id"), "user_id"))
               .unionByName(t.vendor_profiles.select(F.lit("delete_vendor").alias("kind"),
                                                     F.col("id").alias("target_id"), "user_id")))
    c = cmds.join(targets.withColumn("_known", F.lit(True)), ["kind", "target_id"], "left")
    # First delete of each client: the moment its bookings disappear.
    client_gone = (c.where((F.col("kind") == "delete_client") & F.col("_known"))
                   .groupBy(F.col("target_id").alias("client_id"))
                   .agg(F.min("seq").alias("gone_at")))
    # Only the services of vendors someone asks to delete can block; that set
    # is small, so the bookings are filtered against it without a shuffle.
    targeted = (c.where((F.col("kind") == "delete_vendor") & F.col("_known"))
                .select(F.col("target_id").alias("vendor_id")).distinct())
    targeted_services = (t.offered_services.join(targeted, "vendor_id", "left_semi")
                         .select(F.col("id").alias("service_id"),
                                 F.col("vendor_id").alias("target_id")))
    blockers = (t.bookings.select("client_id", "service_id")
                .join(targeted_services, "service_id", "inner")
                .join(client_gone, "client_id", "left")
                .groupBy("target_id")
                .agg(F.max(F.coalesce("gone_at", F.lit(_NEVER).cast("long"))).alias("_free_after")))
    c = c.join(blockers, "target_id", "left").withColumn(
        "_free_after", F.when(F.col("kind") == "delete_vendor",
                              F.coalesce("_free_after", F.lit(-1).cast("long")))
        .otherwise(F.lit(-1).cast("long")))
    first_ok = (c.where(F.col("_known") & (F.col("seq") > F.col("_free_after")))
                .groupBy("kind", "target_id").agg(F.min("seq").alias("_accept_seq")))
    c = c.join(first_ok, ["kind", "target_id"], "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("not_found"))
               .when(F.col("seq") == F.col("_accept_seq"), F.lit("accepted"))
               .when(F.col("_accept_seq").isNotNull() & (F.col("seq") > F.col("_accept_seq")),
                     F.lit("not_found"))
               .otherwise(F.lit("has_bookings")))
    out = c.withColumn("outcome", outcome).withColumn(
        "user_id", F.when(F.col("outcome") != "not_found", F.col("user_id")))
    tables = cascade_delete(t, out.where(F.col("outcome") == "accepted"))
    return JobResult(out.select("seq", "outcome", "user_id"), tables)


def cascade_delete(t: Tables, accepted: DataFrame) -> Tables:
    """Remove deleted users, their profiles and every row that refers to a removed row.

    The removed keys of each level are checkpointed once (they are as small
    as the deletions), so the anti-joins below scan them instead of each
    re-planning and re-running the deletion logic.
    """
    accepted = accepted.select("kind", "target_id", "user_id").transform(checkpointed)
    gone_users = (accepted.select(F.col("user_id").alias("id")).where("id IS NOT NULL")
                  .distinct().transform(checkpointed))
    gone_members = accepted.where(F.col("kind") != "delete_vendor").select(
        F.col("target_id").alias("id"))
    gone_members = gone_members.unionByName(
        t.member_profiles.join(gone_users.withColumnRenamed("id", "user_id"), "user_id",
                               "left_semi").select("id")).distinct()
    gone_vendors = (accepted.where(F.col("kind") == "delete_vendor")
                    .select(F.col("target_id").alias("id"))
                    .unionByName(t.vendor_profiles.join(
                        gone_users.withColumnRenamed("id", "user_id"), "user_id",
                        "left_semi").select("id")).distinct().transform(checkpointed))
    gone_members = gone_members.transform(checkpointed)
    services = t.offered_services.join(gone_vendors.withColumnRenamed("id", "vendor_id"),
                                       "vendor_id", "left_anti")
    gone_services = (t.offered_services.join(gone_vendors.withColumnRenamed("id", "vendor_id"),
                                             "vendor_id", "left_semi").select("id").transform(checkpointed))
    tiers = t.service_tiers.join(gone_services.withColumnRenamed("id", "service_id"),
                                 "service_id", "left_anti")
    bookings = (t.bookings
                .join(gone_members.withColumnRenamed("id", "client_id"), "client_id", "left_anti")
                .join(gone_services.withColumnRenamed("id", "service_id"), "service_id", "left_anti"))
    gone_bookings = (t.bookings.join(gone_members.withColumnRenamed("id", "client_id"), "client_id",
                                     "left_semi").select("id")
                     .unionByName(t.bookings.join(gone_services.withColumnRenamed(
                         "id", "service_id"), "service_id", "left_semi").select("id"))
                     .distinct().transform(checkpointed))

    def drop_refs(df, refs):
        for column, gone in refs:
            df = df.join(gone.withColumnRenamed("id", column), column, "left_anti")
        return df

    payments = drop_refs(t.payments, [("user_id", gone_users), ("recipient_id", gone_users),
                                      ("client_id", gone_members), ("vendor_id", gone_vendors),
                                      ("booking_id", gone_bookings)])
    feedback = drop_refs(t.feedback, [("from_user_id", gone_users), ("to_user_id", gone_users),
                                      ("vendor_id", gone_vendors), ("client_id", gone_members),
                                      ("booking_id", gone_bookings)])
    messages = drop_refs(t.chat_messages, [("from_user_id", gone_users),
                                           ("to_user_id", gone_users),
                                           ("event_planner_id", gone_members)])
    # Thread memberships: drop removed users from member lists; threads stay.
    # Only threads with a removed member are rebuilt; the rest pass through.
    memberships = t.chat_threads.select("id", F.explode("member_user_ids").alias("user_id"))
    touched = (memberships.join(gone_users.withColumnRenamed("id", "user_id"), "user_id",
                                "left_semi").select("id").distinct())
    kept = (memberships.join(touched, "id", "left_semi")
            .join(gone_users.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
            .groupBy("id").agg(F.collect_list("user_id").alias("_members")))
    rebuilt = (t.chat_threads.join(touched, "id", "left_semi").join(kept, "id", "left")
               .withColumn("member_user_ids", F.coalesce("_members", F.array().cast("array<string>")))
               .select(*t.chat_threads.columns))
    threads = t.chat_threads.join(touched, "id", "left_anti").unionByName(rebuilt)
    return t.with_tables(
        app_users=t.app_users.join(gone_users, "id", "left_anti"),
        member_profiles=t.member_profiles.join(gone_members, "id", "left_anti"),
        vendor_profiles=t.vendor_profiles.join(gone_vendors, "id", "left_anti"),
        offered_services=services, service_tiers=tiers, bookings=bookings, payments=payments,
        feedback=feedback, chat_messages=messages, chat_threads=threads)
