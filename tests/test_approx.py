import pytest
from pyspark.sql import functions as F

from listinglens.plans import approx, impressions, traffic
from tests.compare import duck_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_shops_within_five_percent(spark, which, request):
    source = request.getfixturevalue(which)
    exact = {r.local_day: r.n for r in impressions.run_shop_daily_impressions(spark, source)
             .groupBy("local_day").agg(F.count("*").alias("n")).collect()}
    got = {r.local_day: r.shops for r in approx.run_approx_distinct_shops_daily(spark, source).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_bodies_within_two_percent(spark, which, request):
    source = request.getfixturevalue(which)
    exact = duck_rows(source, """SELECT log_dt, logtype, count(DISTINCT request) FROM request_log
                                 WHERE env = 'RELEASE' AND request IS NOT NULL GROUP BY ALL""")
    got = {(r.log_dt, r.logtype): r.bodies for r in approx.run_approx_distinct_requests(spark, source).collect()}
    assert len(got) == len(exact)
    for d, t, n in exact:
        assert abs(got[(d, t)] - n) <= 0.02 * n


def test_load_quantiles_are_observed_counts_near_their_rank(spark, odd):
    counts = duck_rows(odd, """SELECT log_dt, count(*) FROM request_log WHERE env = 'RELEASE' AND log_date IS NOT NULL
                               GROUP BY log_dt, date_trunc('second', log_date)""")
    by_day = {}
    for d, c in counts:
        by_day.setdefault(d, []).append(c)
    peaks = {}
    for r in approx.run_approx_second_load_quantiles(spark, odd).collect():
        xs = sorted(by_day[r.log_dt])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
        assert r.p50 <= r.p90 <= r.p99
        peaks[r.log_dt] = r.p99
    day = "2025-06-22"
    total = {x.title: x.max_request_cnt for x in traffic.run_peak_rps(spark, odd, day=day).collect()}["Total"]
    assert peaks[day] <= total


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_shops_meet_error_bounds(spark, which, request):
    source = request.getfixturevalue(which)
    exact = {}
    for r in impressions.run_shop_daily_impressions(spark, source).collect():
        exact.setdefault(r.local_day, {})[r.shop_id] = r.impressions
    got = {}
    for r in approx.run_approx_top_shops(spark, source).collect():
        got.setdefault(r.local_day, {})[r.shop_id] = (r.rank, r.est)
    for day, shops in exact.items():
        total = sum(shops.values())
        rep = got.get(day, {})
        assert len(rep) <= 20
        for shop, (_, est) in rep.items():
            assert shops[shop] <= est <= shops[shop] + 0.01 * total
        twentieth = sorted(shops.values(), reverse=True)[:20][-1]
        for shop, c in shops.items():
            if c >= twentieth + 0.01 * total:
                assert shop in rep
