"""Relative days, and the running day beside earlier ones."""

import datetime as dt

from pyspark.sql import functions as F

from listinglens.functions.timefmt import as_day
from listinglens.plans import demand, traffic
from listinglens.plans.digests import daily_traffic_digest, run_today_so_far
from listinglens.sources.tables import Tables
from tests.compare import assert_same, rows_equal
from listinglens.plans import reference_sql


def test_relative_days_are_local():
    local = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=9)
    assert as_day("today") in {str(local.date()), str((local + dt.timedelta(minutes=1)).date())}
    assert dt.date.fromisoformat(as_day("today")) - dt.date.fromisoformat(as_day("yesterday")) == dt.timedelta(days=1)
    assert as_day("2025-06-22") == "2025-06-22"


def test_daily_reports_take_relative_days(spark, odd):
    """The log moved so that its report day is yesterday."""
    t = Tables.at(spark, odd)
    moved = t.log.withColumn("log_dt", F.when(F.col("log_dt") == "2025-06-22", as_day("yesterday")).otherwise(F.col("log_dt")))
    for report in (traffic.daily_usage, traffic.peak_rpm):
        assert rows_equal(report(moved, "yesterday"), report(t.log, "2025-06-22"))
    assert rows_equal(demand.province_day(moved, t.codes, "yesterday"), demand.province_day(t.log, t.codes, "2025-06-22"))
    assert demand.type_trend_main(moved, "today", 3).count() > 0


def test_the_running_day(spark, odd, sf001):
    for source in (odd, sf001):
        log = Tables.at(spark, source).log
        found = {(r.section, r.title): r for r in run_today_so_far(spark, source).collect()}
        for back, column in ((0, "today"), (1, "yesterday"), (7, "last_week")):
            end = dt.datetime(2025, 6, 22, 13, 30) - dt.timedelta(days=back)
            rows = log.where((F.col("log_dt") == str(end.date())) & (F.col("log_date") < F.lit(end - dt.timedelta(hours=9)).cast("timestamp_ntz")))
            expected = {(r.section, r.title): r.value for r in daily_traffic_digest(rows).collect()}
            assert {k: r[column] for k, r in found.items() if r[column] is not None} == {k: v for k, v in expected.items() if v is not None}
        later = {(r.section, r.title): r.today for r in run_today_so_far(spark, source, "2025-06-22 20:00:00").collect()}
        assert all(r.today is None or later[k] >= r.today for k, r in found.items())


def test_a_province_without_a_name_counts_nothing(spark, odd):
    t = Tables.at(spark, odd)
    name = F.when(F.col("main_cd") != "B0006", F.col("cd_nm"))
    found = demand.province_day(t.log, t.codes.withColumn("cd_nm", name), "2025-06-22").collect()
    assert [(r.province, r.cnt) for r in found] == [(None, 0)]


def test_busiest_minute_of_the_series_is_the_peak_on_every_day(spark, odd):
    log = Tables.at(spark, odd).log
    for day in ("2025-06-20", "2025-06-21", "2025-06-22"):
        series = traffic.minute_traffic_series(log, day).where(F.col("title").isNotNull())
        most = {r[0]: r[1] for r in series.groupBy("title").agg(F.max("cnt")).collect()}
        peaks = {r.title: r.max_request_cnt for r in traffic.peak_rpm(log, day).collect() if r.title is not None}
        assert most == {k: v for k, v in peaks.items() if v}


def test_the_two_reports_equal_their_sql(spark, odd):
    assert_same(traffic.run_minute_traffic_series(spark, odd), odd, reference_sql("minute_traffic_series"))
    assert_same(demand.run_province_day(spark, odd), odd, reference_sql("province_day"))
