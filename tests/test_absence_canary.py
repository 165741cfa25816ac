"""Absence spells and the test server's lists against plain loops over the rows."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from listinglens.operators import dimensions
from listinglens.operators.elements import shop_ids
from listinglens.plans.absence import shop_absence_spells
from listinglens.plans.canary import compare_test_server
from listinglens.plans.status import district_listings
from listinglens.sources import schemas
from listinglens.sources.tables import Tables

LOCAL = dt.timedelta(hours=9)


def _spells(listings, shops):
    """Every shop walks through all instants of its district and category."""
    cells = defaultdict(lambda: defaultdict(list))
    for r in listings:
        cells[r.middle_cd, r.category_id][r["at"]].append(set(r.ids or ()))
    out = set()
    for shop, middle, category in shops:
        run, missed, last = [], 0, None
        for at, lists in sorted(cells[middle, category].items()):
            if any(shop in ids for ids in lists):
                if run:
                    out.add((shop, run[0], run[-1], missed, last, at))
                run, missed, last = [], 0, at
            else:
                run.append(at)
                missed += len(lists)
        if run:
            out.add((shop, run[0], run[-1], missed, last, None))
    return out


def test_spells_equal_a_walk_through_all_requests(spark, odd, sf001):
    for source in (odd, sf001):
        t = Tables.at(spark, source)
        shops = {(r.shop_no, r.rgn2_cd, r.category_id) for r in dimensions.active_shops(t.shops, t.codes).collect()}
        want = _spells(district_listings(t.log, t.codes).collect(), shops)
        got = [tuple(r) for r in shop_absence_spells(t.log, t.shops, t.codes).collect()]
        assert want and len(got) == len(want) and set(got) == want


def test_no_spells_in_an_empty_log(spark, odd):
    t = Tables.at(spark, odd)
    assert shop_absence_spells(t.log.limit(0), t.shops, t.codes).count() == 0


def _compared(rows):
    usable = [r for r in rows if r.log_date and r.request is not None and r.resultshops is not None]
    answers = defaultdict(lambda: defaultdict(list))
    for r in usable:
        if r.env == "RELEASE":
            answers[r.servicetype, r.logtype, r.request][r.log_date].append(r.ids)

    def places(lists):
        found = {}
        for ids in lists:
            for i, shop in enumerate(ids):
                if shop is not None:
                    found[shop] = min(i, found.get(shop, i))
        return found

    out = []
    for r in {str(r): r for r in usable if r.env == "TEST"}.values():
        asked = answers[r.servicetype, r.logtype, r.request]
        at = max((a for a in asked if a <= r.log_date), default=None)
        counts = (None,) * 4
        if at:
            a, b = places([r.ids]), places(asked[at])
            both = a.keys() & b.keys()
            counts = (len(both), len(a) - len(both), len(b) - len(both), sum(a[s] != b[s] for s in both))
        out.append((r.log_date + LOCAL, r.servicetype, r.logtype, r.request, at and at + LOCAL, *counts))
    return sorted(out, key=str)


def _same(log):
    want = _compared(log.withColumn("ids", shop_ids(F.col("resultshops"))).collect())
    assert sorted((tuple(r) for r in compare_test_server(log).collect()), key=str) == want
    return want


def test_test_server_equals_a_plain_lookup(spark, odd, sf001):
    _same(Tables.at(spark, odd).log)
    assert _same(Tables.at(spark, sf001).log)


def test_lists_of_one_instant_count_together(spark):
    """Made-up requests: an older answer, two answers at one instant, a later one, empty lists."""
    day = dt.datetime(2025, 6, 10)
    row = lambda env, minute, shops, body="{}": ("2025-06-10", 9, day + dt.timedelta(minutes=minute), env, None, "T", body, shops)
    log = spark.createDataFrame([
        row("RELEASE", 0, ["9"]), row("RELEASE", 5, ["1", "2"]), row("RELEASE", 5, ["3", "1"]), row("RELEASE", 9, ["7"]),
        row("TEST", 5, ["2", None, "1", "4"]), row("TEST", 5, ["2", None, "1", "4"]), row("TEST", 9, []),
        row("RELEASE", 1, [], "x"), row("TEST", 2, ["1"], "x"), row("TEST", 2, ["1"], "never asked"),
    ], schemas.REQUEST_LOG)
    rows = {(r.request, r.request_time.minute): r[5:] for r in compare_test_server(log).collect()}
    assert rows == {
        ("{}", 5): (2, 1, 1, 2), ("{}", 9): (0, 0, 1, 0), ("x", 2): (0, 1, 0, 0), ("never asked", 2): (None,) * 4,
    }
    _same(log)
