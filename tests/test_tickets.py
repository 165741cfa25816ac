import datetime as dt

import pytest
from pyspark.sql import functions as F

from listinglens.plans import tickets
from listinglens.sources import schemas


def _made_up_tickets(spark):
    # Made-up support tickets for the test, typed the way staff type them.
    base = dict(opened_at=dt.datetime(2025, 6, 30), report_kind="shown", env="RELEASE",
                range_start="2025-06-10 00:00:00", range_end="2025-06-12 23:59:59",
                logtype="BaeminListingLog", shop_owner_no="", shop_no="1000000", region_small_cd="",
                region_small_nm="", category_id="", category_nm="", show_all="N", memo=None)
    rows = [
        dict(base, ticket_id=1),
        dict(base, ticket_id=2, range_start=" 2025/06/10 00:00:00"),
        dict(base, ticket_id=3, range_end=""),
        dict(base, ticket_id=4, range_start="2025-06-12 00:00:00", range_end="2025-06-10 00:00:00"),
        dict(base, ticket_id=5, shop_no="  ", shop_owner_no=None),
        dict(base, ticket_id=6, env="RELEASE "),
        dict(base, ticket_id=7, env="PROD"),
        dict(base, ticket_id=8, report_kind="  ", shop_no=" 1000000 "),
    ]
    return spark.createDataFrame(rows, schemas.SUPPORT_TICKETS)


def test_validation_reasons(spark):
    got = {r.ticket_id: (r.valid, r.reason) for r in tickets.ticket_validation(_made_up_tickets(spark)).collect()}
    assert got == {
        1: (True, None), 2: (False, "bad_start"), 3: (False, "bad_end"), 4: (False, "reversed"),
        5: (False, "no_target"), 6: (True, None), 7: (False, "bad_env"), 8: (True, None),
    }
    row8 = tickets.ticket_validation(_made_up_tickets(spark)).where("ticket_id = 8").first()
    assert row8.report_kind is None and row8.shop_no == "1000000"


def test_validation_job_writes_clean_and_quarantine(spark, odd, out_dir):
    out = tickets.run_ticket_validation(spark, odd, out_dir=out_dir)
    n = spark.read.parquet(f"{odd}/support_tickets.parquet").count()
    assert out.count() == n
    clean = spark.read.parquet(f"{out_dir}/clean").count()
    bad = spark.read.parquet(f"{out_dir}/quarantine").count()
    assert clean + bad == n


def test_summary_has_a_line_for_every_shown_ticket(spark, sf001):
    s = tickets.run_ticket_exposure_summary(spark, sf001)
    clean = tickets.cleaned_tickets(spark.read.schema(schemas.SUPPORT_TICKETS).parquet(f"{sf001}/support_tickets.parquet"))
    want = {r.ticket_id for r in clean.where("valid AND report_kind = 'shown'").collect()}
    assert {r.ticket_id for r in s.collect()} == want


def test_rerun_replaces_a_ticket_that_now_has_no_rows(spark, sf001, out_dir):
    from listinglens.sources.sinks import read_replaced, write_replacing
    ids = spark.createDataFrame([(1,), (2,)], "ticket_id bigint")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "ticket_id bigint, v string")
    write_replacing(first, out_dir, ["ticket_id"], ids)
    second = spark.createDataFrame([(1, "c")], "ticket_id bigint, v string")
    write_replacing(second, out_dir, ["ticket_id"], ids)
    got = sorted(tuple(r) for r in read_replaced(spark, out_dir, second.select("v", "ticket_id").schema).collect())
    assert got == [("c", 1)]


def test_franchise_requests_are_judged_without_gathering_the_lone_ones(spark):
    """Made-up log and tickets: of three requests two agree and give one row a ticket."""
    at = dt.datetime(2025, 6, 10, 1)
    shops = spark.createDataFrame([("7", "A", "1", "1", "2", "3", "1", "Y", "N")], schemas.SHOPS)
    codes = spark.createDataFrame([
        (main, det, "x", "Y", "1", "2", "Y", None) for main, det in (("B0006", "1"), ("B0007", "2"), ("B0008", "3"))
    ], schemas.CODES)
    body, other = '{"subRegionId4User":3,"franchiseNumber":5}', '{"subRegionId4User":3,"franchiseNumber":6}'
    log = spark.createDataFrame([
        ("2025-06-10", 10, at, "RELEASE", "BAEMIN", "F", b, [f'{{"shopNumber":{n}}}' for n in ids])
        for b, ids in ((body, (8, 7)), (body, (9,)), (other, (9,)))
    ], schemas.REQUEST_LOG)
    asked = spark.createDataFrame([dict(
        ticket_id=i, opened_at=at, report_kind="franchise", env="RELEASE", range_start="2025-06-10 00:00:00",
        range_end="2025-06-10 23:59:59", logtype="F", shop_owner_no="", shop_no="7", region_small_cd="",
        region_small_nm="", category_id="", category_nm="", show_all=s, memo=None) for i, s in ((1, "N"), (2, "Y"))
    ], schemas.SUPPORT_TICKETS)
    found = tickets.franchise_audit_batch(asked, log, shops, codes)
    rows = sorted((r.ticket_id, r.franchise_no, r.shown, r.position) for r in found.collect())
    assert rows == [(1, "5", "O", 2), (1, "6", "X", -99), (2, "5", "O", 2), (2, "5", "X", -99), (2, "6", "X", -99)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan.partition("Union")[2].partition("Join")[0]
