"""Sorting, pages and per-key ordering.

Listings sort on one column and always add the row key last, so ties have a
fixed order. A page is `orderBy().offset().limit()`, which Spark plans as a
top-k (TakeOrderedAndProject) rather than a full sort when a limit is set.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions import exprs as X
from bazaar.session import checkpointed


@dataclass(frozen=True)
class Sort:
    """One sort column with its direction; the key is appended ascending.

    A column with `ranks` sorts in the order of those values, not as text.
    """

    column: str
    descending: bool = False
    ranks: tuple[str, ...] = ()

    def columns(self, key: str) -> list[Column]:
        value = X.enum_rank(self.column, self.ranks) if self.ranks else F.col(self.column)
        first = value.desc_nulls_last() if self.descending else value.asc_nulls_first()
        return [first] if self.column == key else [first, F.col(key).asc()]


def resolve_sort(sort: str | Sort | None, allowed: dict[str, str | Sort], default: Sort,
                 order: str | None = None) -> Sort:
    """Map a requested sort name to a column; unknown names fall back to the default."""
    if isinstance(sort, Sort):
        return sort
    if sort and sort in allowed:
        chosen = allowed[sort] if isinstance(allowed[sort], Sort) else Sort(allowed[sort])
        return replace(chosen, descending=(order or "asc").lower() == "desc")
    return default


def paginate(df: DataFrame, sort: Sort, key: str, page: int | None = None,
             limit: int = 10) -> DataFrame:
    """Sorted rows; with `page` (1-based) only that page of `limit` rows.

    `page=None` keeps every row, in order.
    """
    ordered = df.orderBy(*sort.columns(key))
    if page is None:
        return ordered
    page = max(int(page), 1)
    limit = max(int(limit), 1)
    return ordered.offset((page - 1) * limit).limit(limit)


def page_summary(df: DataFrame, limit: int = 10) -> DataFrame:
    """Filtered total and page count of a listing, as one row."""
    return df.agg(F.count(F.lit(1)).alias("total")).withColumn("pages", X.page_count("total", limit))


def paginate_per_key(df: DataFrame, key: str, order: list[Column], page: int = 1,
                     limit: int = 10) -> DataFrame:
    """The requested page for every key at once, with each key's total and pages.

    Adds `position` (1-based within the key), `total` and `pages`. The rank
    filter lets Spark keep only the first rows per key inside each map task
    before the shuffle (window group limit), and totals come from a partial
    aggregate, so a key with a huge share of the rows never moves whole.
    """
    start = (max(int(page), 1) - 1) * limit
    w = Window.partitionBy(key).orderBy(*order)
    ranked = (df.withColumn("position", F.row_number().over(w))
              .where(F.col("position") <= start + limit)
              .where(F.col("position") > start))
    totals = df.groupBy(key).agg(F.count(F.lit(1)).alias("total"))
    return (ranked.join(totals, key, "inner")
            .withColumn("pages", X.page_count("total", limit)))


def with_positions(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """`df` with each row's place (from 1) in the order of `order`, whatever its size.

    Rows are sorted by range and stored once; a place is then the row's number in its
    part plus the rows of the parts before. No task sees more than one part.
    """
    part = F.shiftright("_place", 33)
    placed = checkpointed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                          .withColumn("_place", F.monotonically_increasing_id()))
    # One row for each part.
    before = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).withColumn(
        "_before", F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    own = F.col("_place").bitwiseAND((1 << 33) - 1)
    return (placed.withColumn("_part", part).join(before, "_part")
            .withColumn(name, own + F.col("_before") + 1).drop("_place", "_part", "_rows", "_before"))


def pick_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """The first row per key in `order` (request order: first insert wins)."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


# Allowed sort names per listing (name -> column) and the default order.
LISTING_SORTS: dict[str, tuple[dict[str, str | Sort], Sort, str]] = {
    "browse_services": ({"base_price": "base_price", "name": "name", "created_at": "created_at"},
                        Sort("base_price"), "id"),
    "vendor_listing": ({"business_name": "business_name", "name": "name", "email": "email",
                        "created_at": "created_at"}, Sort("business_name"), "id"),
    "payment_search": ({"created_at": "created_at", "amount": "amount",
                         "status": Sort("status", ranks=tuple(X.PAYMENT_STATUSES))},
                       Sort("created_at", True), "id"),
    "feedback_search": ({"created_at": "created_at", "rating": "rating"},
                        Sort("created_at", True), "id"),
    "client_scorecard": ({"created_at": "created_at", "first_name": "first_name",
                          "last_name": "last_name", "email": "email"},
                         Sort("created_at", True), "client_id"),
    "vendor_scorecard": ({"created_at": "user_created_at", "business_name": "business_name",
                          "first_name": "first_name", "email": "email"},
                         Sort("user_created_at", True), "id"),
}

# Listings that refuse a sort name they don't know; the others use their default order.
STRICT_LISTINGS = ("browse_services",)


def listing_page(df: DataFrame, listing: str, sort: str | None = None, order: str | None = None,
                 page: int | None = None, limit: int = 10, start: int | None = None,
                 end: int | None = None) -> DataFrame:
    """Rows of a listing in a requested order: one page, or those from `start` up to `end` (exclusive)."""
    allowed, default, key = LISTING_SORTS[listing]
    if sort and listing in STRICT_LISTINGS and sort not in allowed:
        raise ValueError(f"{listing} sorts by {', '.join(allowed)}, not by {sort!r}")
    chosen = resolve_sort(sort, allowed, default, order)
    if start is None and end is None:
        return paginate(df, chosen, key, page, limit)
    first = max(start or 0, 0)
    rows = df.orderBy(*chosen.columns(key)).offset(first)
    return rows if end is None else rows.limit(max(end - first, 0))
