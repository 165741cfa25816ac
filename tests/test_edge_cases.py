"""Edge cases on tiny made-up tables: every row here is invented for the test."""

import datetime as dt

import pytest

from listinglens.functions.timefmt import local_day
from listinglens.plans import impressions, demand, traffic
from listinglens.sources import schemas

BODY = '{"subRegionId4User":1001,"categoryId":1,"page":{"from":%d}}'


def el(shop):
    return None if shop is None else '{"shopNumber":%s,"shopAd":{"adKind":"PLAIN"}}' % shop


def log_row(minute, shops, page=0, env="RELEASE", service="BAEMIN", logtype="BaeminListingLog"):
    ts = dt.datetime(2025, 6, 12, 3, minute, 0)  # 12:xx local
    return ("2025-06-12", 12, ts, env, service, logtype, BODY % page, None if shops is None else [el(s) for s in shops])


@pytest.fixture(scope="module")
def tables(spark):
    codes = spark.createDataFrame([
        ("B0006", "11", "Large", "Y", None, None, "Y", None),
        ("B0007", "111", "Same", "Y", "11", None, None, None),
        ("B0008", "1001", "Same", "Y", "11", "111", None, None),
        ("B0013", "1", "Chicken", "Y", None, None, None, "N"),
    ], schemas.CODES)
    shops = spark.createDataFrame([
        ("23", "Shop A", "o1", "11", "111", "1001", "1", "Y", "N"),
        ("1234", "Shop B", "o2", "11", "111", "1001", "1", "Y", "N"),
        ("55", "Shop C", "o3", "11", "111", "1001", "1", "Y", "N"),
    ], schemas.SHOPS)
    log = spark.createDataFrame([
        log_row(1, ["1234", "23", "55"]),   # B, A, C
        log_row(2, ["23"]),                 # A alone
        log_row(3, ["1234", "55"]),         # B, C
        log_row(4, [None]),                 # a null element
        log_row(5, ["23", "1234", "23"]),   # A twice
        log_row(6, []),                     # empty list
        log_row(7, ["55"], page=100),
        log_row(7, ["55"], page=25),
    ], schemas.REQUEST_LOG)
    return log, shops, codes


RANGE = dict(start="2025-06-12 00:00:00", end="2025-06-12 23:59:59")


def by_minute(rows):
    return {r.request_time.minute: r for r in rows}


def test_unknown_service_titles_and_null_family(spark):
    log = spark.createDataFrame([
        log_row(1, [], service="MART", logtype="MartListingLog"),
        log_row(2, [], service=None, logtype=None),
        log_row(3, [], service="BAEMIN", logtype="BaeminListingLog"),
    ], schemas.REQUEST_LOG)
    titles = {r.title: r.max_request_cnt for r in traffic.peak_rps(log, "2025-06-12").collect()}
    assert titles == {"Total": 1, "": 1, " Listing": 1, None: 1, "Baemin": 1, "Baemin Listing": 1}


def test_a_day_without_requests_reports_a_null_total(spark):
    log = spark.createDataFrame([log_row(1, [])], schemas.REQUEST_LOG)
    assert [tuple(r) for r in traffic.peak_rpm(log, "2025-06-30").collect()] == [("Total", None)]


def test_local_day_turns_at_fifteen_utc(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 6, 1, 14, 59, 59),), (dt.datetime(2025, 6, 1, 15, 0, 0),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(local_day(df.ts)).collect()] == ["2025-06-01", "2025-06-02"]


def test_lookback_includes_both_ends(spark):
    def row(day):
        return (day, 12, dt.datetime(2025, 6, 1, 3), "RELEASE", "BAEMIN", "BaeminListingLog", None, None)
    log = spark.createDataFrame([row("2025-06-08"), row("2025-06-07"), row("2025-06-22")], schemas.REQUEST_LOG)
    days = {r.log_dt for r in demand.type_trend_main(log, "2025-06-22", 14).collect()}
    assert days == {"2025-06-08", "2025-06-22"}


def test_pairs_of_unusual_ids_are_ordered(spark):
    # Made-up ids: a negative number and a text beside a plain number.
    log = spark.createDataFrame(
        [("RELEASE", [f'{{"shopNumber":"{i}"}}' for i in ("9", "-5", "10", "1x")])],
        "env string, resultshops array<string>",
    )
    got = {(r.shop_a, r.shop_b) for r in impressions.co_exposure_pairs(log, 1).collect()}
    assert got == {("-5", "9"), ("-5", "10"), ("-5", "1x"), ("9", "10"), ("1x", "9"), ("10", "1x")}
