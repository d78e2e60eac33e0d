"""Typed commands from the raw request log.

The log carries one row per arrival: who, when, which route or socket event,
and a compact JSON body. `parse_commands` turns it into command rows with a
parsed body (a VARIANT, so each field keeps its JSON type) and an intake
status. Change jobs read fields through the helpers below, which follow the
request handlers' rules: a field is *missing* when it is absent, null, "",
0 or false, and numbers may arrive as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import checkpointed

# Kinds whose handlers read no body: their body is ignored.
BODYLESS_KINDS = ("connect", "disconnect", "vendor_approve", "vendor_suspend",
                  "delete_client", "delete_vendor", "delete_planner")

# Appended after the body before parsing: a body is one JSON object exactly
# when "[" + body + "," + END + "]" parses as a two-element array whose second
# element is END. Truncation, trailing text and a second value all break that.
_END = '"\\u0000end-of-body"'
_END_TEXT = "\u0000end-of-body"

COMMAND_COLUMNS = ("seq", "received_at", "channel", "kind", "actor_user_id", "target_id",
                   "status", "fields")


def distinct_arrivals(log: DataFrame) -> DataFrame:
    """One row per seq: rows that share a seq are copies of one delivery."""
    return log.dropDuplicates(["seq"])


def parse_body(body: Column) -> tuple[Column, Column]:
    """(object, is_object): the body as a VARIANT object, and whether it is one."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit("," + _END + "]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    is_object = (
        wrapped.isNotNull()
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_TEXT))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & F.schema_of_variant(first).startswith("OBJECT")
    )
    return F.when(is_object, first), F.coalesce(is_object, F.lit(False))


def parse_commands(log: DataFrame, kinds=None, fields=(), dedupe: bool = True) -> DataFrame:
    """Deduplicated, typed commands: the log's columns plus `payload` (VARIANT
    object or null), `status` ('ok', 'malformed' or 'missing'), `fields`
    (sorted top-level keys of a used body) and, for each name in `fields`,
    the field's JSON type and text, extracted once so later checks reuse them.
    A stream that deduplicates on its own passes `dedupe=False`."""
    if kinds is not None:
        log = log.where(F.col("kind").isin(*kinds))
    if dedupe:
        log = distinct_arrivals(log)
    payload, is_object = parse_body(F.col("body"))
    bodyless = F.col("kind").isin(*BODYLESS_KINDS)
    status = (F.when(bodyless, F.lit("ok"))
              .when(F.col("body").isNull(), F.lit("missing"))
              .when(is_object, F.lit("ok"))
              .otherwise(F.lit("malformed")))
    parsed = (log
              .withColumn("payload", F.when(~bodyless, payload))
              .withColumn("status", status)
              .withColumn("fields", F.when(~bodyless & is_object,
                                           F.array_sort(F.json_object_keys("body")))))
    extracted = []
    for name in fields:
        value = F.try_variant_get(F.col("payload"), f"$['{name}']", "variant")
        extracted += [F.schema_of_variant(value).alias(f"_t_{name}"),
                      F.try_variant_get(F.col("payload"), f"$['{name}']", "string")
                      .alias(f"_v_{name}")]
    return parsed.select("*", *extracted)


def parsed_once(log: DataFrame, kinds, fields) -> DataFrame:
    """`parse_commands` without the bodies, kept in the shared checkpoint folder, for jobs
    that read their commands more than once."""
    return checkpointed(parse_commands(log, kinds, fields).drop("payload", "body"))


def read_commands(log: DataFrame) -> DataFrame:
    """The typed command table without the body: one row per distinct seq."""
    return parse_commands(log).select(*COMMAND_COLUMNS)


# Body fields each command kind carries, as received (camelCase).
KIND_FIELDS: dict[str, tuple[str, ...]] = {
    "book": ("serviceId", "serviceTierId", "selectedTier", "eventDate", "location", "attendees",
             "specialRequests"),
    "pay": ("amount", "vendorId", "bookingId"),
    "review": ("bookingId", "rating", "comment"),
    "webhook": ("tx_ref", "status"),
    "verify_poll": ("paymentId", "tx_ref", "status"),
    "checkout_result": ("paymentId", "ok", "checkoutUrl"),
    "subaccount_result": ("vendorId", "subaccountId"),
    "send_message": ("conversationId", "content", "toUserId"),
    "read_receipt": ("messageId",),
    "start_conversation": ("vendorId",),
    "register": ("email", "firstName", "lastName", "role", "phone", "businessName",
                 "serviceType", "accountNumber", "tinNumber", "bio"),
    "import_client": ("email", "firstName", "lastName"),
    "import_planner": ("name", "email"),
    "patch_user": ("email", "firstName", "lastName", "phone"),
    "patch_planner": ("name", "email", "phone", "isBlocked"),
    "patch_client": ("firstName", "lastName", "phone", "isActive"),
    "patch_vendor_planner": ("businessName", "description", "serviceType"),
    "patch_vendor_admin": ("businessName", "description", "serviceType", "isActive", "email",
                           "phone", "name", "isBlocked"),
    "vendor_set_status": ("status",),
    "client_block": ("blocked",),
    "vendor_block": ("blocked",),
    "client_report": ("reason",),
    "vendor_report": ("reason",),
}


#: Every field that some kind carries.
ALL_FIELDS = sorted({f for fields in KIND_FIELDS.values() for f in fields})


def write_command_tables(log: DataFrame, path: str) -> DataFrame:
    """Write the typed commands under `path` (a new folder), one part for each kind, and the
    quarantine of unusable bodies. Returns what `read_commands` does, as written.

    The log is parsed and written once, with the fields of every kind; `command_table` gives
    each kind its own columns.
    """
    path = path.rstrip("/")
    named = parse_commands(log, fields=ALL_FIELDS).select(
        *COMMAND_COLUMNS, *[f"{part}_{f}" for f in ALL_FIELDS for part in ("_v", "_t")])
    named.write.partitionBy("kind").parquet(f"{path}/commands")
    written = log.sparkSession.read.schema(named.schema).parquet(f"{path}/commands")
    quarantine(written).write.parquet(f"{path}/quarantine")
    return written.select(*COMMAND_COLUMNS)


def command_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One kind's usable commands from `write_command_tables`, each body field as text and its JSON type."""
    fields = KIND_FIELDS.get(kind, ())
    return (spark.read.parquet(f"{path.rstrip('/')}/commands").where((F.col("kind") == kind) & (F.col("status") == "ok"))
            .select("seq", "received_at", "channel", "actor_user_id", "target_id",
                    *[c for f in fields for c in (F.col(f"_v_{f}").alias(f), F.col(f"_t_{f}").alias(f"{f}_type"))]))


def quarantine(commands: DataFrame) -> DataFrame:
    """Commands whose body cannot be used, with seq and kind for follow-up."""
    return commands.where(F.col("status") != "ok").select("seq", "kind", "received_at", "status")


# ---------------------------------------------------------------- field access
# These read the columns `parse_commands(..., fields=[...])` extracted.

def ftype(name: str) -> Column:
    """JSON type of a body field: 'STRING', 'BOOLEAN', 'BIGINT', 'DECIMAL(..)',
    'DOUBLE', 'VOID' (JSON null), 'OBJECT..', 'ARRAY..'; null when absent."""
    return F.col(f"_t_{name}")


def ftext(name: str) -> Column:
    """A field as text (numbers and booleans in their JSON spelling); null when
    absent or JSON null."""
    return F.col(f"_v_{name}")


def fstring(name: str) -> Column:
    """A field's value only when it is JSON text."""
    return F.when(ftype(name) == "STRING", ftext(name))


def is_number(name: str) -> Column:
    t = ftype(name)
    return F.coalesce(t.isin("BIGINT", "DOUBLE", "FLOAT", "INT") | t.startswith("DECIMAL"),
                      F.lit(False))


def fnumber(name: str) -> Column:
    """A field's value as a double only when it is a JSON number."""
    return F.when(is_number(name), ftext(name).try_cast("double"))


def fbool(name: str) -> Column:
    """A field's value only when it is a JSON boolean."""
    return F.when(ftype(name) == "BOOLEAN", ftext(name) == "true")


def is_absent_or_null(name: str) -> Column:
    t = ftype(name)
    return t.isNull() | (t == "VOID")


def is_missing(name: str, zero: bool = True, false: bool = True) -> Column:
    """Falsy in the handlers' sense: absent, null, "", 0 (if `zero`) or false
    (if `false`)."""
    t = ftype(name)
    missing = t.isNull() | (t == "VOID") | ((t == "STRING") & (ftext(name) == ""))
    if zero:
        missing = missing | (is_number(name) & (ftext(name).try_cast("double") == 0.0))
    if false:
        missing = missing | ((t == "BOOLEAN") & (ftext(name) == "false"))
    return F.coalesce(missing, F.lit(True))


def given(name: str) -> Column:
    return ~is_missing(name)


def first_failure(*checks: tuple[Column, str], accepted: str = "accepted") -> Column:
    """Outcome of an ordered list of (failing condition, reason) checks."""
    out = None
    for cond, reason in checks:
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(accepted)) if out is not None else F.lit(accepted)
