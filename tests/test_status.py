"""Status histories and exposure by status against plain versions."""

import datetime as dt
import json
from collections import defaultdict
from itertools import groupby
from types import SimpleNamespace

from pyspark.sql import functions as F

from listinglens import config
from listinglens.operators import dimensions
from listinglens.operators.asof import counts_from
from listinglens.plans.impressions import run_exposure_rate_all_shops
from listinglens.plans.status import exposure_at_status, shop_status_history, status_of
from listinglens.sources import schemas
from listinglens.sources.tables import Tables

FIELDS = ("blocked", "shopOpened", "useBaropay", "shopAdsInService", "temporaryCloseDate", "closeDate")


def _text(value):
    return value if value is None or isinstance(value, str) else json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _object(text):
    try:
        value = json.loads(text or "")
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def _histories(rows):
    """shop -> [(from, to, status, appearances)] in local time."""
    seen = defaultdict(lambda: defaultdict(list))
    for r in rows:
        for e in (r.resultshops or []) if r.env == "RELEASE" and r.log_date else []:
            shop = _text(_object(e).get("shopNumber"))
            if shop is not None:
                seen[shop][r.log_date + dt.timedelta(hours=9)].append(e)
    out = {}
    for shop, times in seen.items():
        points = [(t, tuple(_text(_object(max(es)).get(f)) for f in FIELDS), len(es)) for t, es in sorted(times.items())]
        spells = [(s, list(g)) for s, g in groupby(points, key=lambda p: p[1])]
        starts = [g[0][0] for _, g in spells] + [None]
        out[shop] = [(a, b, s, sum(p[2] for p in g)) for a, b, (s, g) in zip(starts, starts[1:], spells)]
    return out


def test_history_equals_a_plain_one(spark, odd, sf001):
    for source in (odd, sf001):
        log = Tables.at(spark, source).log
        found = defaultdict(list)
        for r in shop_status_history(log).orderBy("valid_from").collect():
            found[r.shop_id].append((r.valid_from, r.valid_to, tuple(r)[3:9], r.appearances))
        assert found == _histories(log.collect())


def test_a_status_that_lasts_over_many_hours(spark):
    """Made-up log: one shop, open for days, blocked within an hour, then open again."""
    element = lambda blocked: json.dumps({"shopNumber": 7, "blocked": blocked}, separators=(",", ":"))
    start = dt.datetime(2025, 6, 2)
    changes = [(0, False), (1, False), (500, False), (3000, False), (3010, True), (3020, True), (3030, False), (9000, False)]
    rows = [("2025-06-02", 0, start + dt.timedelta(minutes=m), "RELEASE", "S", "T", "{}", [element(b)] * 2) for m, b in changes]
    found = shop_status_history(spark.createDataFrame(rows, schemas.REQUEST_LOG)).orderBy("valid_from").collect()
    assert [(r.blocked, r.appearances) for r in found] == [("false", 8), ("true", 4), ("false", 4)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_a_status_is_read_in_one_parse(spark):
    rows = spark.createDataFrame([('{"blocked":true,"shopOpened":"x","closeDate":null}',)], "element string")
    found = rows.select(status_of(F.col("element")).alias("s"))
    assert found.select("s.*").first()[:3] == ("true", "x", None)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_the_history_parses_each_element_once(spark, odd, monkeypatch):
    log, stored = Tables.at(spark, odd).log, []
    monkeypatch.setattr(type(log), "checkpoint", lambda self: stored.append(self) or self)
    shop_status_history(log)
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in stored]
    assert [p.count("from_json") for p in plans] == [1]


def _plain_exposure(t):
    districts = {r.small_cd: r.middle_cd for r in dimensions.region_hierarchy(t.codes).collect()}
    rows, histories = t.log.collect(), _histories(t.log.collect())
    shops = defaultdict(list)
    for s in t.shops.collect():
        shops[s.rgn2_cd, s.ct_cd].append(s.shop_no)
    out = defaultdict(lambda: [0, 0])
    for r in rows:
        if r.env != "RELEASE" or r.logtype != "BaeminListingLog" or not r.log_date:
            continue
        body, at = _object(r.request), r.log_date + dt.timedelta(hours=9)
        cell = districts.get(_text(body.get("subRegionId4User"))), _text(body.get("categoryId"))
        listed = {e if e and e.isascii() and e.isdigit() else _text(_object(e).get("shopNumber")) for e in r.resultshops or []}
        for shop in shops[cell] if None not in cell else []:
            state = next((s for a, b, s, _ in histories.get(shop, []) if a <= at and (b is None or at < b)), None)
            name = "unknown" if state is None else "blocked" if state[0] == "true" else "closed" if state[1] == "false" else "open"
            count = out[shop, str(at.date()), name]
            count[0] += 1
            count[1] += shop in listed
    return {(*k, *v) for k, v in out.items()}


def test_exposure_by_status_equals_a_plain_count(spark, odd, sf001):
    for source in (odd, sf001):
        t = Tables.at(spark, source)
        found = exposure_at_status(t.log, t.shops, t.codes).collect()
        assert {tuple(r)[:5] for r in found} == _plain_exposure(t)
        assert all(r.rate == r.shown / r.candidates for r in found)


def test_candidates_add_up_to_those_of_the_exposure_rates(spark, sf001):
    t = Tables.at(spark, sf001)
    total = exposure_at_status(t.log, t.shops, t.codes).groupBy("shop_no", "local_day").agg(F.sum("candidates").alias("n"))
    sums = {(r.shop_no, r.local_day): r.n for r in total.collect()}
    rates = [r for r in run_exposure_rate_all_shops(spark, sf001).collect() if r.local_day]
    assert rates and all(sums.get((r.shop_no, r.local_day)) == r.candidates for r in rates)


def test_changes_at_midnight_and_on_days_without_requests(spark):
    """Made-up log and shops: shop 7 changes at local midnight, between requests and on a day when
    nobody asks for its district; shop 8 is never listed."""
    element = lambda **status: json.dumps({"shopNumber": 7, **status}, separators=(",", ":"))
    start = dt.datetime(2025, 6, 1, 15)  # midnight in local time
    opened, closed, blocked = element(shopOpened=True), element(shopOpened=False), element(shopOpened=False, blocked=True)
    listing, search = "BaeminListingLog", "BaeminSearchLog"
    body = '{"subRegionId4User":1,"categoryId":2}'
    events = [(1, listing, []), (24, listing, [closed]), (24, listing, ["7"]), (25, search, [opened]), (25, listing, [opened]),
              (26, listing, []), (50, search, [blocked]), (51, search, [closed]), (73, listing, ["7"]), (73, listing, [blocked, blocked])]
    rows = [("2025-06-02", 0, start + dt.timedelta(hours=h), "RELEASE", "S", kind, body, ids) for h, kind, ids in events]
    place = {"rgn2_cd": "D", "ct_cd": "2"}
    regions = [{"main_cd": config.SMALL_REGION, "det_cd": "1", "ref_1": "L", "ref_2": "D"},
               {"main_cd": config.MIDDLE_REGION, "det_cd": "D", "ref_1": "L"}, {"main_cd": config.LARGE_REGION, "det_cd": "L", "ref_9": "Y"}]
    t = SimpleNamespace(
        log=spark.createDataFrame(rows, schemas.REQUEST_LOG),
        shops=spark.createDataFrame([{"shop_no": s, **place} for s in "78"], schemas.SHOPS),
        codes=spark.createDataFrame([{**r, "use_yn": "Y"} for r in regions], schemas.CODES),
    )
    found = {tuple(r)[:5] for r in exposure_at_status(t.log, t.shops, t.codes).collect()}
    assert found == _plain_exposure(t)
    assert {r[1:] for r in found if r[0] == "7"} == {
        ("2025-06-02", "unknown", 1, 0), ("2025-06-03", "closed", 2, 2), ("2025-06-03", "open", 2, 1), ("2025-06-05", "blocked", 2, 2)
    }


def test_counts_from_an_instant_on(spark):
    at = lambda hour: dt.datetime(2025, 6, 2, hour)
    counts = spark.createDataFrame([("a", at(1), 2), ("a", at(3), 5), ("b", at(3), 1)], "k string, at timestamp_ntz, n bigint")
    marks = spark.createDataFrame([("a", at(0), "x"), ("a", at(3), "y"), ("a", at(3), "z"), ("a", at(4), "u"), ("c", at(1), "v")],
                                  "k string, at timestamp_ntz, name string")
    found = {r.name: r.n for r in counts_from(counts, marks, ["k"], "at", "n").collect()}
    assert found == {"x": 7, "y": 5, "z": 5, "u": 0, "v": 0}
