"""Demand beside supply, and reasons of absence, against SQL."""

import datetime as dt

import pytest

from listinglens.plans import reference_sql, supply
from listinglens.sources import schemas
from tests.compare import assert_same


@pytest.mark.parametrize("name", ["demand_supply_gap", "shop_absence_reasons"])
def test_equals_its_sql(spark, odd, sf001, name):
    for source in (odd, sf001):
        assert_same(getattr(supply, f"run_{name}")(spark, source), source, reference_sql(name))


def test_every_reason_and_both_sides_occur(spark):
    """Made-up codes, shops and requests: one district with two small regions, one without shops."""
    code = lambda main, det, up=None, mid=None: (main, det, det, "Y", up, mid, "Y", "N")
    codes = spark.createDataFrame(
        [code("B0006", "1"), code("B0007", "10", "1"), code("B0007", "20", "1"), code("B0008", "100", "1", "10"),
         code("B0008", "200", "1", "20"), code("B0013", "5"), code("B0013", "6")], schemas.CODES)
    shop = lambda no, use="Y", block="N", middle="10", category="5": (no, "n", "o", "1", middle, "100", category, use, block)
    shops = spark.createDataFrame(
        [shop("shown"), shop("1"), shop("2", use=None), shop("3", block="Y"), shop("4", category="99"), shop("5", middle=None),
         shop("6", category="6"), shop("7", middle="20")], schemas.SHOPS)
    row = lambda small, shown: ("2025-06-10", 1, dt.datetime(2025, 6, 10), "RELEASE", "BAEMIN", "BaeminListingLog",
                                f'{{"subRegionId4User":{small},"categoryId":5,"page":{{"from":0}}}}', shown)
    log = spark.createDataFrame([row(100, ['{"shopNumber":"shown"}']), row(200, []), row(200, None)], schemas.REQUEST_LOG)
    found = {r.shop_no: r.reason for r in supply.shop_absence_reasons(log, shops, codes).collect()}
    assert found == {"1": "left_out", "2": "inactive", "3": "blocked", "4": "category", "5": "region", "6": "no_requests", "7": "no_results"}
    gap = {tuple(r) for r in supply.demand_supply_gap(log, shops, codes).collect()}
    assert gap == {("10", "5", 1, 0, 2, 0.5), ("10", "6", 0, 0, 1, 0.0), ("20", "5", 2, 2, 1, 2.0)}
    assert {tuple(r) for r in supply.demand_supply_gap(log, shops.where("rgn2_cd = '10'"), codes).collect()} >= {("20", "5", 2, 2, 0, None)}
