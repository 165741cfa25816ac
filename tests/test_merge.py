from pyspark.sql import functions as F

from listinglens.functions.timefmt import local_day
from listinglens.sources.tables import Tables
from listinglens.streaming import merge
from tests.compare import rows_equal


def _recount(spark, source):
    log = Tables.at(spark, source).log.where("env = 'RELEASE' AND log_date IS NOT NULL")
    return log.groupBy(local_day(F.col("log_date")).alias("local_day"), "servicetype", "logtype").agg(
        F.count(F.lit(1)).alias("cnt"))


def test_merge_equals_recount_and_is_idempotent(spark, odd, out_dir):
    got = merge.daily_counts_merge(spark, odd, out_dir=out_dir, hours_per_batch=120)
    assert rows_equal(got, _recount(spark, odd))
    again = merge.daily_counts_merge(spark, odd, out_dir=out_dir, hours_per_batch=120)
    assert rows_equal(again, _recount(spark, odd))


def test_stop_and_resume(spark, odd, out_dir):
    merge.daily_counts_merge(spark, odd, out_dir=out_dir, hours_per_batch=96, batches=3)
    got = merge.daily_counts_merge(spark, odd, out_dir=out_dir, hours_per_batch=96)
    assert rows_equal(got, _recount(spark, odd))


def test_applying_partitions_twice_changes_nothing(spark, odd, out_dir):
    log = Tables.at(spark, odd).log
    parts = merge.unmerged(log, out_dir)[:200]
    merge.merge_partitions(log, parts, out_dir)
    before = spark.read.schema(merge.COUNTS_SCHEMA).parquet(out_dir + "/counts").collect()
    merge.merge_partitions(log, parts[150:], out_dir)
    after = spark.read.schema(merge.COUNTS_SCHEMA).parquet(out_dir + "/counts").collect()
    assert sorted(map(str, before)) == sorted(map(str, after))


def test_growing_log_is_merged_without_rereading(spark, odd, out_dir):
    """The log grows by half a day between two runs, in the middle of a batch."""
    source = out_dir + "/source"
    log = Tables.at(spark, odd).log
    cut = (F.col("log_dt") < "2025-06-20") | ((F.col("log_dt") == "2025-06-20") & (F.col("log_hour") < 12))
    for rows in (log.where(cut), log.where(~cut)):
        rows.repartition(4, "log_dt").write.partitionBy("log_dt", "log_hour").mode("append").parquet(source + "/request_log.parquet")
        got = merge.daily_counts_merge(spark, source, out_dir=out_dir + "/out", hours_per_batch=100)
        assert rows_equal(got, _recount(spark, source))
    assert merge.unmerged(Tables.at(spark, source).log, out_dir + "/out") == []
    noted = spark.read.parquet(out_dir + "/out/merged")
    assert noted.count() == noted.distinct().count()
