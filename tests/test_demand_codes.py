import pytest

from listinglens.plans import codes, demand

ORACLE_JOBS = {
    "type_trend_main": demand.run_type_trend_main,
    "type_trend_courier": demand.run_type_trend_courier,
    "province_trend": demand.run_province_trend,
    "province_day": demand.run_province_day,
    "district_trend": demand.run_district_trend,
    "district_day": demand.run_district_day,
    "category_trend": demand.run_category_trend,
    "province_category_trend": demand.run_province_category_trend,
    "province_category_matrix": demand.run_province_category_matrix,
    "category_share_trend": demand.run_category_share_trend,
    "region_to_province": codes.run_region_to_province,
    "region_to_district": codes.run_region_to_district,
    "region_hierarchy": codes.run_region_hierarchy,
    "active_categories": codes.run_active_categories,
    "active_shops": codes.run_active_shops,
    "code_integrity": codes.run_code_integrity,
    "shop_region_integrity": codes.run_shop_region_integrity,
}


def test_one_day_reports_equal_their_trend_slice(spark, sf001):
    trend = demand.run_province_trend(spark, sf001).where("log_dt = '2025-06-22'").select("province", "cnt")
    day = demand.run_province_day(spark, sf001)
    assert sorted(trend.collect()) == sorted(day.collect())
    trend = demand.run_district_trend(spark, sf001).where("log_dt = '2025-06-22'").select("district", "cnt")
    day = demand.run_district_day(spark, sf001)
    assert sorted(trend.collect()) == sorted(day.collect())


def test_strict_hierarchy_is_subset_of_loose(spark, odd):
    strict = set(codes.run_region_hierarchy(spark, odd, strict=True).collect())
    loose = set(codes.run_region_hierarchy(spark, odd, strict=False).collect())
    assert strict <= loose


def test_json_extraction_is_a_superset_on_tolerant_bodies(spark, odd):
    from listinglens.sources.tables import Tables
    t = Tables.at(spark, odd)
    rx = demand.category_trend(t.log, t.codes, "2025-06-22").groupBy().sum("cnt").first()[0]
    js = demand.category_trend(t.log, t.codes, "2025-06-22", extract="json").groupBy().sum("cnt").first()[0]
    assert js >= rx
