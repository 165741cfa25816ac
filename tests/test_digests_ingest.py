import os

from pyspark.sql import functions as F

from listinglens.functions.extract import is_json_object
from listinglens.plans import digests, traffic
from tests.compare import duck_rows


def test_daily_digest_sections_equal_single_day_reports(spark, odd, out_dir):
    got = digests.run_daily_traffic_digest(spark, odd, out_dir=out_dir)
    for day in ["2025-06-22", "2025-06-02"]:
        d = got.where(F.col("day") == day)
        usage = {(r.title, r.value) for r in d.where(F.col("section") == "[App Request]").collect()}
        assert usage == {(r.label, r.cnt) for r in traffic.run_daily_usage(spark, odd, day=day).collect()}
        rps = {(r.title, r.value) for r in d.where(F.col("section") == "[Max(RPS)]").collect()}
        assert rps == {tuple(r) for r in traffic.run_peak_rps(spark, odd, day=day).collect()}
        rpm = {(r.title, r.value) for r in d.where(F.col("section") == "[Max(RPM)]").collect()}
        assert rpm == {tuple(r) for r in traffic.run_peak_rpm(spark, odd, day=day).collect()}
    lines = {r.line for r in got.collect()}
    assert all(line.startswith(" - ") for line in lines)
    days = {r[0] for r in duck_rows(odd, "SELECT DISTINCT log_dt FROM request_log")}
    assert {r.day for r in got.where("section = '[Max(RPS)]' AND title = 'Total'").collect()} == days


def test_daily_digest_rerun_replaces_only_its_days(spark, odd, out_dir):
    digests.run_daily_traffic_digest(spark, odd, out_dir=out_dir)
    before = {d for d in os.listdir(out_dir) if d.startswith("day=")}
    again = digests.run_daily_traffic_digest(spark, odd, days=["2025-06-22"], out_dir=out_dir)
    after = {d for d in os.listdir(out_dir) if d.startswith("day=")}
    assert before == after
    assert {r.day for r in again.collect()} == {"2025-06-22"}


def test_peak_digest_lists_align_with_utc_reports(spark, odd, out_dir):
    got = {r.day: r for r in digests.run_peak_traffic_digest(spark, odd, out_dir=out_dir).collect()}
    for day in ["2025-06-21", "2025-06-10"]:
        r = got[day]
        rps = traffic.run_peak_rps_utc_day(spark, odd, day=day).collect()
        assert r.rps_titles.split("\n") == [x.title for x in rps]
        assert r.rps_values.split("\n") == [f"{x.max_request_cnt:,}" if x.max_request_cnt is not None else "n/a" for x in rps]
        rpm = traffic.run_peak_rpm_utc_day(spark, odd, day=day).collect()
        assert r.rpm_titles.split("\n") == [x.title for x in rpm]


def test_nightly_reports_counts(spark, odd, out_dir):
    got = {r.report: r.row_count for r in digests.run_nightly_reports(spark, odd, out_dir=out_dir).collect()}
    from listinglens.plans import demand
    assert got["type_trend_main"] == demand.run_type_trend_main(spark, odd).count()
    assert got["province_trend"] == demand.run_province_trend(spark, odd).count()
    assert set(got) == {"daily_traffic_digest", "peak_traffic_digest", "type_trend_main", "type_trend_courier",
                        "category_trend", "district_trend", "province_trend"}


def test_only_one_json_object_is_a_good_body(spark):
    # Made up for the test.
    bodies = {'{"a":1}': True, ' {"a":{"b":[1]}} ': True, "{}": True, '{"a":1} junk': False, '{"a":1}}': False,
              '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False, "[1]": False, "3": False, '{"a"': False, "": False}
    table = spark.createDataFrame(list(bodies.items()), "body string, good boolean")
    wrong = table.where(is_json_object(F.col("body")) != F.col("good")).collect()
    assert wrong == []
