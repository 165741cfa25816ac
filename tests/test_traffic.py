import pytest

from listinglens.plans import reference_sql, traffic
from tests.compare import assert_same

ORACLE_JOBS = {
    "daily_usage": traffic.run_daily_usage,
    "daily_usage_basic": traffic.run_daily_usage_basic,
    "peak_rps": traffic.run_peak_rps,
    "peak_rpm": traffic.run_peak_rpm,
    "peak_rps_utc_day": traffic.run_peak_rps_utc_day,
    "peak_rpm_utc_day": traffic.run_peak_rpm_utc_day,
    "minute_traffic_series": traffic.run_minute_traffic_series,
    "peak_seconds_top": traffic.run_peak_seconds_top,
    "hourly_traffic_matrix": traffic.run_hourly_traffic_matrix,
    "week_over_week_types": traffic.run_week_over_week_types,
}


def test_second_counts_stored_by_day(spark, sf001, out_dir):
    df = traffic.run_second_counts(spark, sf001, out_dir=out_dir)
    assert_same(df, sf001, reference_sql("second_counts"))
    import os
    assert any(d.startswith("log_dt=") for d in os.listdir(out_dir))


def test_spread_only_widens_narrow_scans(spark, sf001):
    from listinglens.sources.tables import spread
    narrow = spark.read.parquet(f"{sf001}/request_log.parquet")
    assert spread(narrow).rdd.getNumPartitions() >= min(8, spark.sparkContext.defaultParallelism)
    wide = narrow.repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread(wide) is wide


def test_peaks_follow_from_stored_second_counts(spark, sf001, out_dir):
    stored = traffic.run_second_counts(spark, sf001, out_dir=out_dir)
    for day in ("2025-06-22", "2025-06-05"):
        for unit, job in (("second", traffic.run_peak_rps), ("minute", traffic.run_peak_rpm)):
            want = {tuple(r) for r in job(spark, sf001, day=day).collect()}
            got = {tuple(r) for r in traffic.peaks_from_second_counts(stored, day, unit).collect()}
            assert got == want
