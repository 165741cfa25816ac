import datetime as dt

from listinglens.plans import ticket_misses, tickets
from listinglens.sources import schemas
from listinglens.sources.tables import Tables


def _made_up(spark):
    # Made-up support tickets for the test, with patterns in place of shop numbers.
    base = dict(opened_at=dt.datetime(2025, 6, 30), report_kind="not_shown", env="RELEASE",
                range_start="2025-06-09 00:00:00", range_end="2025-06-22 23:59:59", logtype="",
                shop_owner_no="", shop_no="100000", region_small_cd="", region_small_nm="",
                category_id="", category_nm="", show_all="N", memo=None)
    old = dict(base, report_kind="legacy", range_start="2025-06-02 00:00:00", range_end="2025-06-04 23:59:59")
    rows = [
        dict(base, ticket_id=1),
        dict(base, ticket_id=2, shop_no="^100000[0-3]$", show_all="Y", range_end="9025-06-22 23:59:59"),
        dict(base, ticket_id=3, shop_no="(100000"),
        dict(base, ticket_id=4, report_kind="detail", shop_no="00000"),
        dict(base, ticket_id=5, report_kind="franchise_not_shown", shop_no="1000000", show_all="Y"),
        dict(base, ticket_id=6, report_kind="franchise_not_shown"),
        dict(old, ticket_id=7),
        dict(old, ticket_id=8, shop_no="1000000|1000001", category_id="[0-9]"),
        dict(old, ticket_id=9, region_small_nm="["),
        dict(base, ticket_id=10, report_kind="shown"),
        dict(base, ticket_id=11, env="PROD"),
    ]
    return spark.createDataFrame(rows, schemas.SUPPORT_TICKETS)


def test_oldest_lists_are_judged_without_gathering_the_lone_ones(spark, odd):
    t = Tables.at(spark, odd)
    rows = ticket_misses.legacy_rows(t.tickets, t.log, t.shops, t.codes)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and "Aggregate" not in plan.partition("Union")[2].partition("Join")[0]
