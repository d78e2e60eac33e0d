"""Nested documents: one row per client, vendor or inbox thread.

Each child table is grouped on its own key into an array (`collect_list`
of structs, then sorted), and only then joined to the parent, so children
never multiply one another and every join is one row to one row. Missing
children give an empty array, never null. The arrays are as large as the
entity's history; callers that need the children flat should use the
listings instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.operators.reports import money_sum
from bazaar.sources.tables import Tables


def _project(items: Column, fields: tuple[str, ...]) -> Column:
    return F.transform(items, lambda x: F.struct(*[x[f].alias(f) for f in fields]))


def _list_per(df: DataFrame, key: str, fields: tuple[str, ...], name: str, *measures: Column) -> DataFrame:
    """Per `key`, the list of `fields`, newest first and then by id, and any `measures` of the same rows."""
    item = F.struct((-F.unix_micros("created_at")).alias("_age"), F.col("id").alias("_id"), *fields)
    grouped = df.groupBy(key).agg(F.collect_list(item).alias(name), *measures)
    return grouped.withColumn(name, _project(F.array_sort(name), fields))


def _empty_if_null(c: str, element_type: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(f"array<{element_type}>")).alias(c)


USER_FIELDS = ("first_name", "last_name", "email", "phone", "avatar", "created_at",
               "is_blocked", "is_reported")


def _user_struct(t: Tables) -> DataFrame:
    return t.app_users.select(F.col("id").alias("user_id"),
                              F.struct(*USER_FIELDS).alias("user"))


CLIENT_BOOKING = ("id", "event_date", "status", "service_name", "vendor_id", "business_name",
                  "owner_name")
CLIENT_PAYMENT = ("id", "amount", "status", "method", "created_at")
CLIENT_FEEDBACK = ("id", "rating", "comment", "created_at", "to_name")


def client_detail(t: Tables, client_id: str | None = None) -> DataFrame:
    """One document per client: account, bookings, payments, feedback and measures.

    With `client_id`, only that client's rows are read and grouped.
    """
    def of_client(df, column="client_id"):
        return df.where(F.col(column).isNotNull() if client_id is None else F.col(column) == client_id)

    services = t.offered_services.select(F.col("id").alias("service_id"),
                                         F.col("name").alias("service_name"), "vendor_id")
    vendors = t.vendor_profiles.select(F.col("id").alias("vendor_id"), "business_name",
                                       F.col("user_id").alias("owner_user_id"))
    owners = t.app_users.select(F.col("id").alias("owner_user_id"),
                                X.full_name("first_name", "last_name").alias("owner_name"))
    own_bookings = of_client(t.bookings)
    bookings = (own_bookings.select("id", "client_id", "event_date", "status", "service_id",
                                    "created_at")
                .join(services, "service_id", "left").join(vendors, "vendor_id", "left")
                .join(owners, "owner_user_id", "left"))
    booking_lists = _list_per(bookings, "client_id", CLIENT_BOOKING, "bookings")
    counts = own_bookings.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("total_bookings"),
        *[F.count_if(F.col("status") == s).alias(s.lower()) for s in X.BOOKING_STATUSES])

    spent = money_sum(F.when(F.col("status") == "COMPLETED", F.col("amount"))).alias("total_spent")
    payment_lists = _list_per(of_client(t.payments), "client_id", CLIENT_PAYMENT, "payments", spent)

    recipients = t.app_users.select(F.col("id").alias("to_user_id"),
                                    X.full_name("first_name", "last_name").alias("to_name"))
    feedback = of_client(t.feedback).join(recipients, "to_user_id", "left")
    feedback_lists = _list_per(feedback, "client_id", CLIENT_FEEDBACK, "feedback")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return (of_client(t.clients, "id").select(F.col("id").alias("client_id"), "user_id")
            .join(_user_struct(t), "user_id", "left")
            .join(booking_lists, "client_id", "left")
            .join(payment_lists, "client_id", "left")
            .join(feedback_lists, "client_id", "left")
            .join(counts, "client_id", "left")
            .select("client_id", "user",
                    _empty_if_null("bookings", "struct<id:string,event_date:timestamp,status:string,"
                                   "service_name:string,vendor_id:string,business_name:string,"
                                   "owner_name:string>"),
                    _empty_if_null("payments", "struct<id:string,amount:double,status:string,"
                                   "method:string,created_at:timestamp>"),
                    _empty_if_null("feedback", "struct<id:string,rating:int,comment:string,"
                                   "created_at:timestamp,to_name:string>"),
                    F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
                    zero("total_bookings"), zero("pending"), zero("confirmed"),
                    zero("completed"), zero("cancelled")))


VENDOR_SERVICE = ("id", "name", "base_price", "category")
VENDOR_FEEDBACK = ("id", "rating", "comment", "created_at", "author_name")


def vendor_detail(t: Tables, vendor_id: str | None = None) -> DataFrame:
    """One document per vendor: account, services, received feedback and the live rating.

    With `vendor_id`, only that vendor's rows are read and grouped.
    """
    def of_vendor(df, column="vendor_id"):
        return df.where(F.col(column).isNotNull() if vendor_id is None else F.col(column) == vendor_id)

    services = (of_vendor(t.offered_services).groupBy("vendor_id")
                .agg(F.array_sort(F.collect_list(F.struct(*VENDOR_SERVICE))).alias("services")))
    authors = t.app_users.select(F.col("id").alias("from_user_id"),
                                 X.full_name("first_name", "last_name").alias("author_name"))
    feedback = of_vendor(t.feedback).join(authors, "from_user_id", "left")
    feedback_lists = _list_per(feedback, "vendor_id", VENDOR_FEEDBACK, "feedback",
                               F.avg("rating").alias("avg_rating"))
    return (of_vendor(t.vendor_profiles, "id").select(F.col("id").alias("vendor_id"), "business_name", "status",
                                     F.col("rating").alias("stored_rating"), "user_id")
            .join(_user_struct(t), "user_id", "left")
            .join(services, "vendor_id", "left")
            .join(feedback_lists, "vendor_id", "left")
            .select("vendor_id", "business_name", "status", "stored_rating", "user",
                    _empty_if_null("services", "struct<id:string,name:string,base_price:double,"
                                   "category:string>"),
                    _empty_if_null("feedback", "struct<id:string,rating:int,comment:string,"
                                   "created_at:timestamp,author_name:string>"),
                    F.coalesce(X.to_fixed_text("avg_rating", 1), F.lit("0.0"))
                    .alias("average_rating")))


INBOX_MESSAGE = ("id", "from_user_id", "to_user_id", "content", "read", "created_at")


def conversation_inbox(t: Tables, user_id=None) -> DataFrame:
    """Per (member, thread): the thread's distinct members and all its messages,
    oldest first. Messages are grouped per thread once, then joined to each member."""
    threads = t.chat_threads.select(
        F.col("id").alias("conversation_id"),
        F.array_sort(F.array_distinct("member_user_ids")).alias("members"))
    memberships = (threads.select("conversation_id", F.explode("members").alias("user_id"))
                   .where(F.col("user_id").isNotNull()))
    if user_id is not None:
        memberships = memberships.where(F.col("user_id") == F.lit(user_id))
    messages = t.chat_messages.where(F.col("conversation_id").isNotNull())
    if user_id is not None:
        messages = messages.join(memberships, "conversation_id", "left_semi")
    messages = (messages.groupBy("conversation_id")
                .agg(F.array_sort(F.collect_list(F.struct(F.col("created_at").alias("_ts"),
                                                          *INBOX_MESSAGE))).alias("raw"))
                .select("conversation_id", _project(F.col("raw"), INBOX_MESSAGE).alias("messages")))
    return (memberships.join(threads, "conversation_id", "inner")
            .join(messages, "conversation_id", "left")
            .select("user_id", "conversation_id", "members",
                    _empty_if_null("messages", "struct<id:string,from_user_id:string,"
                                   "to_user_id:string,content:string,read:boolean,"
                                   "created_at:timestamp>")))
