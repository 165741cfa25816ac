"""Published tables: whole, replaced by a rerun, and as good as files for the reports."""

from pyspark.sql import functions as F

from listinglens.plans import impressions, traffic
from listinglens.plans.catalog import run_publish_log_tables
from listinglens.sources.tables import Tables


def test_a_rerun_doubles_nothing(spark, odd, out_dir):
    first = run_publish_log_tables(spark, odd, "published_twice", out_dir).collect()
    second = run_publish_log_tables(spark, odd, "published_twice", out_dir)
    assert sorted(map(str, first)) == sorted(map(str, second.collect()))
    sums = {r[0]: r[1] for r in second.groupBy("table_name").agg(F.sum("row_cnt")).collect()}
    given = Tables.at(spark, odd)
    assert sums == {"request_log": given.log.count(), "codes": given.codes.count(), "shops": given.shops.count()}
