import unicodedata
from collections import Counter, defaultdict

import pytest

from listinglens.functions.keywords import normalise_keyword
from listinglens.plans import impressions
from tests.compare import duck_rows

ORACLE_JOBS = {
    "shop_daily_impressions": impressions.run_shop_daily_impressions,
    "shop_position_histogram": impressions.run_shop_position_histogram,
    "ad_kind_mix": impressions.run_ad_kind_mix,
    "shop_share_of_voice": impressions.run_shop_share_of_voice,
    "top_shops_by_district": impressions.run_top_shops_by_district,
    "exposure_rate_all_shops": impressions.run_exposure_rate_all_shops,
    "co_exposure_pairs": impressions.run_co_exposure_pairs,
    "shop_hourly_exposure_rate": impressions.run_shop_hourly_exposure_rate,
}


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return groups


def _id_key(x):
    return (0, int(x), x) if x.isdigit() else (1, 0, x)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_competitor_groups_equal_union_find(spark, which, request):
    source = request.getfixturevalue(which)
    edges = [(r.shop_a, r.shop_b) for r in impressions.run_co_exposure_pairs(spark, source, 50).collect()]
    want = {}
    for members in _components(edges).values():
        gid = min(members, key=_id_key)
        for m in members:
            want[m] = (gid, len(members))
    got = {r.shop_id: (r.group_id, r.group_size) for r in impressions.run_competitor_groups(spark, source, 50).collect()}
    assert got == want


def test_keyword_normalisation_merges_variants():
    # Made-up keywords for the test: full-width, upper case and padded forms.
    assert normalise_keyword("ＣＨＩＣＫＥＮ") == "chicken"
    assert normalise_keyword("  Chicken \t  Wings ") == "chicken wings"
    assert normalise_keyword("   ") is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_search_keywords_top_equals_brute_force(spark, which, request):
    source = request.getfixturevalue(which)
    rows = duck_rows(source, """
        WITH v AS (SELECT log_dt, CASE WHEN json_valid(request) THEN request END AS rv FROM request_log
                   WHERE env = 'RELEASE' AND regexp_matches(logtype, '.SearchLog$')),
        b AS (SELECT log_dt, CASE WHEN json_type(rv) = 'OBJECT' THEN rv END AS body FROM v)
        SELECT log_dt, body->>'$.keyword' FROM b WHERE json_type(body, '$.keyword') = 'VARCHAR'""")
    counts = Counter()
    for day, kw in rows:
        k = normalise_keyword(kw)
        if k:
            counts[(day, k)] += 1
    per_day = defaultdict(list)
    for (day, k), c in counts.items():
        per_day[day].append((-c, k))
    want = set()
    for day, items in per_day.items():
        for rank, (negc, k) in enumerate(sorted(items)[:20], start=1):
            want.add((day, rank, k, -negc))
    got = {tuple(r) for r in impressions.run_search_keywords_top(spark, source).collect()}
    assert got == want
