"""Typed scan of the marketplace snapshot.

Every table is read with a declared schema (never inferred), so a column
that is missing or mistyped fails at the scan instead of deep inside a job.
Columns are pruned and filters pushed into the Parquet reader by Catalyst,
so a report that needs two columns of `payments` reads only those two.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from bazaar.sources.versions import version_files

S, D, B, I, L, TS = (T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType(),
                     T.LongType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


# Declared schemas of the snapshot tables and the request log.
SCHEMAS: dict[str, T.StructType] = {
    "app_users": _schema(
        ("id", S), ("email", S), ("first_name", S), ("last_name", S), ("phone", S),
        ("avatar", S), ("role", S), ("is_blocked", B), ("is_reported", B), ("is_online", B),
        ("created_at", TS), ("updated_at", TS)),
    "member_profiles": _schema(("id", S), ("user_id", S), ("kind", S), ("bio", S)),
    "vendor_profiles": _schema(
        ("id", S), ("user_id", S), ("business_name", S), ("description", S),
        ("service_type", S), ("account_number", S), ("tin_number", S), ("status", S),
        ("rating", D), ("subaccount_id", S)),
    "payout_subaccounts": _schema(
        ("id", S), ("account_id", S), ("type", S), ("vendor_id", S), ("created_at", TS)),
    "offered_services": _schema(
        ("id", S), ("name", S), ("description", S), ("base_price", D), ("category", S),
        ("vendor_id", S), ("created_at", TS), ("updated_at", TS), ("price", D)),
    "service_tiers": _schema(
        ("id", S), ("service_id", S), ("tier", S), ("price", D), ("description", S),
        ("created_at", TS), ("updated_at", TS)),
    "bookings": _schema(
        ("id", S), ("client_id", S), ("service_id", S), ("service_tier_id", S),
        ("selected_tier", S), ("event_date", TS), ("location", S), ("attendees", I),
        ("special_requests", S), ("status", S), ("created_at", TS), ("updated_at", TS)),
    "payments": _schema(
        ("id", S), ("amount", D), ("status", S), ("method", S), ("transaction_id", S),
        ("booking_id", S), ("user_id", S), ("recipient_id", S), ("client_id", S),
        ("vendor_id", S), ("admin_split", D), ("vendor_split", D), ("created_at", TS),
        ("updated_at", TS)),
    "feedback": _schema(
        ("id", S), ("rating", I), ("comment", S), ("booking_id", S), ("from_user_id", S),
        ("to_user_id", S), ("vendor_id", S), ("client_id", S), ("created_at", TS),
        ("updated_at", TS)),
    "chat_threads": _schema(
        ("id", S), ("created_at", TS), ("updated_at", TS),
        ("member_user_ids", T.ArrayType(S))),
    "chat_messages": _schema(
        ("id", S), ("content", S), ("from_user_id", S), ("to_user_id", S),
        ("conversation_id", S), ("event_planner_id", S), ("read", B), ("last_seen", TS),
        ("created_at", TS), ("updated_at", TS)),
    "request_log": _schema(
        ("seq", L), ("received_at", TS), ("channel", S), ("kind", S), ("actor_user_id", S),
        ("target_id", S), ("signature", S), ("body", S)),
}

# Columns each table must fill; used by the constraint report.
REQUIRED: dict[str, tuple[str, ...]] = {
    "app_users": ("id", "email", "first_name", "last_name", "role", "is_blocked",
                  "is_reported", "is_online", "created_at", "updated_at"),
    "member_profiles": ("id", "user_id", "kind"),
    "vendor_profiles": ("id", "user_id", "business_name", "service_type", "status"),
    "payout_subaccounts": ("id", "account_id", "type", "created_at"),
    "offered_services": ("id", "name", "description", "base_price", "category", "vendor_id",
                         "created_at", "updated_at"),
    "service_tiers": ("id", "service_id", "tier", "price", "created_at", "updated_at"),
    "bookings": ("id", "client_id", "service_id", "event_date", "location", "status",
                 "created_at", "updated_at"),
    "payments": ("id", "amount", "status", "method", "user_id", "recipient_id",
                 "created_at", "updated_at"),
    "feedback": ("id", "rating", "booking_id", "from_user_id", "to_user_id", "created_at",
                 "updated_at"),
    "chat_threads": ("id", "member_user_ids", "created_at", "updated_at"),
    "chat_messages": ("id", "content", "from_user_id", "to_user_id", "read", "created_at",
                      "updated_at"),
}

SNAPSHOT_TABLES = tuple(REQUIRED)


@dataclass(frozen=True)
class Tables:
    """One immutable snapshot: a DataFrame per table.

    Change jobs never mutate a snapshot; they return a new `Tables` made with
    `with_tables`, which a caller can persist as the next version.
    """

    app_users: DataFrame
    member_profiles: DataFrame
    vendor_profiles: DataFrame
    payout_subaccounts: DataFrame
    offered_services: DataFrame
    service_tiers: DataFrame
    bookings: DataFrame
    payments: DataFrame
    feedback: DataFrame
    chat_threads: DataFrame
    chat_messages: DataFrame
    request_log: DataFrame | None = None
    #: Names of the tables that are read from files just as they are.
    stored: frozenset[str] = frozenset()

    def with_tables(self, **changed: DataFrame) -> "Tables":
        return replace(self, **changed, stored=self.stored - set(changed))

    def items(self):
        for name in (*SNAPSHOT_TABLES, "request_log"):
            df = getattr(self, name)
            if df is not None:
                yield name, df

    # Profile views used by many operators.
    @property
    def clients(self) -> DataFrame:
        return self.member_profiles.where("kind = 'CLIENT'").select("id", "user_id")

    @property
    def planners(self) -> DataFrame:
        return self.member_profiles.where("kind = 'EVENT_PLANNER'").select("id", "user_id", "bio")


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; `fmt` is any Spark file format."""
    reader = spark.read.schema(SCHEMAS[name])
    location = f"{path.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{path.rstrip('/')}/{name}"
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.format(fmt).load(location)


def load_tables(spark: SparkSession, path: str, fmt: str = "parquet",
                with_log: bool = True) -> Tables:
    """Typed, lazy scan of every snapshot table under `path` (and the request log).

    `path` holds one file or folder per table, or versions written by `write_snapshot`,
    of which the newest complete one is read.

    Nothing is read until a job runs; each job reads only the columns it uses.
    Password hashes are never part of the schema, so they never load.
    Every date rule of the marketplace is stated in UTC (months, "today",
    cutoffs), so the session's time zone is set to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    files = version_files(spark, path) if fmt == "parquet" else {}
    if files:
        frames = {name: spark.read.schema(SCHEMAS[name]).parquet(*paths) for name, paths in files.items()
                  if with_log or name != "request_log"}
        return Tables(**frames, stored=frozenset(frames))
    names = (*SNAPSHOT_TABLES, "request_log") if with_log else SNAPSHOT_TABLES
    frames = {name: read_table(spark, path, name, fmt) for name in names}
    return Tables(**frames, stored=frozenset(frames) if fmt == "parquet" else frozenset())


def ranges_between(column: str, cuts: list[str]) -> list[str]:
    """SQL conditions for the ranges between ascending `cuts`; each row, nulls too, meets exactly one."""
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {low} AND {column} < {high}" for low, high in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def id_ranges(column: str, parts: int) -> list[str]:
    """`parts` ranges of UUID-shaped ids, which start with random hexadecimal digits."""
    return ranges_between(column, [f"'{i * 4096 // parts:03x}'" for i in range(1, parts)])


def number_ranges(column: str, least: int, most: int, parts: int) -> list[str]:
    """At most `parts` equally wide ranges of whole numbers."""
    return ranges_between(column, [str(cut) for cut in sorted({least + i * (most - least) // parts for i in range(1, parts)})])


def load_tables_jdbc(spark: SparkSession, url: str, properties: dict,
                     table_names: dict[str, str] | None = None, parts: int = 64) -> Tables:
    """Typed scan of a live database over JDBC (the driver jar must be on the classpath).

    `table_names` maps this library's table names to the database's. Each
    table is read with only the declared columns, cast to the declared types,
    so the rest of the library sees the same schema as from Parquet. Every table is
    read in `parts` tasks, each with its own range of ids (of seqs, for the log).
    """
    names = table_names or {}

    def read(name: str) -> DataFrame:
        stored = names.get(name, name)
        if name == "request_log":
            ends = f"(SELECT MIN(seq) AS low, MAX(seq) AS high FROM {stored}) ends"
            low, high = spark.read.jdbc(url, ends, properties=properties).first()
            ranges = number_ranges("seq", int(low or 0), int(high or 0), parts)
        else:
            ranges = id_ranges("id", parts)
        df = spark.read.jdbc(url, stored, predicates=ranges, properties=properties)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])

    return Tables(**{name: read(name) for name in (*SNAPSHOT_TABLES, "request_log")})
