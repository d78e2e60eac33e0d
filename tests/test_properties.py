"""Properties over the odd tables (nulls, repeated deliveries): one outcome per
distinct command, pages that partition a listing, and a clean snapshot after
changes."""

import pytest
from pyspark.sql import functions as F

from bazaar import catalog
from bazaar.operators import listings
from bazaar.operators.paging import Sort, paginate
from bazaar.plans import accounts, bookings, chat, maintenance, payments, reviews
from bazaar.sources.tables import load_tables

JOBS = {
    "register": (accounts.register_users, ("register",)),
    "import": (accounts.create_accounts, ("import_client", "import_planner")),
    "patch_user": (accounts.patch_users, ("patch_user", "patch_planner", "patch_client")),
    "patch_vendor": (accounts.patch_vendors, ("patch_vendor_planner", "patch_vendor_admin")),
    "status": (accounts.set_vendor_status, ("vendor_approve", "vendor_suspend",
                                            "vendor_set_status")),
    "moderate": (accounts.moderate_users, ("client_block", "vendor_block", "client_report",
                                           "vendor_report")),
    "delete": (accounts.delete_accounts, ("delete_client", "delete_vendor", "delete_planner")),
    "thread": (accounts.start_conversations, ("start_conversation",)),
    "book": (bookings.admit_bookings, ("book",)),
    "pay": (payments.admit_payments, ("pay",)),
    "review": (reviews.admit_feedback, ("review",)),
    "message": (chat.store_messages, ("send_message",)),
}


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_one_outcome_per_distinct_command(odd_tables, name):
    job, kinds = JOBS[name]
    out = job(odd_tables).outcomes
    expected = odd_tables.request_log.where(F.col("kind").isin(*kinds)).select("seq").distinct()
    assert out.count() == expected.count()
    assert out.select("seq").distinct().count() == out.count()
    assert out.where(F.col("outcome").isNull()).count() == 0


def test_read_commands_drops_copies(spark, odd):
    df = catalog.read_commands(spark, odd)
    assert df.count() == df.select("seq").distinct().count()


def test_pages_partition_the_listing(odd_tables):
    df = listings.payment_ledger(odd_tables)
    total = df.count()
    sort = Sort("created_at", descending=True)
    seen = []
    for page in range(1, total // 500 + 2):
        seen += [r.id for r in paginate(df, sort, "id", page=page, limit=500).collect()]
    assert len(seen) == total and len(set(seen)) == total


def test_snapshot_after_changes_is_clean(odd_tables):
    before = maintenance.check_constraints(odd_tables).count()
    after_booking = bookings.admit_bookings(odd_tables).tables
    # Admitted bookings keep the requested tier name as given (for example
    # 'gold'), so only that column's domain rule may gain rows.
    report = maintenance.check_constraints(after_booking)
    assert report.where(F.col("rule") != "enum:selected_tier").count() == before
    after_delete = accounts.delete_accounts(odd_tables).tables
    assert maintenance.check_constraints(after_delete).count() == before
