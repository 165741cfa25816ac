"""The shop index: built at once or bit by bit, and the report that reads by it."""

from collections import Counter

from pyspark.sql import functions as F

from listinglens.operators.elements import shop_ids
from listinglens.plans import shop_index
from listinglens.sources.sinks import write_partitioned
from listinglens.sources.tables import Tables


def _counted(log):
    rows = log.select("log_dt", "log_hour", shop_ids(F.col("resultshops")).alias("ids")).collect()
    return Counter((s, r.log_dt, r.log_hour) for r in rows for s in r.ids or () if s is not None)


def test_extends_and_replaces_partitions(spark, odd, out_dir, monkeypatch):
    whole = Tables.at(spark, odd).log
    days = sorted(r[0] for r in whole.select("log_dt").distinct().collect() if r[0])[:5]
    whole = whole.where(F.col("log_dt") <= days[-1])
    path, base = f"{out_dir}/request_log.parquet", f"{out_dir}/index"
    read = []
    spread = shop_index.spread
    monkeypatch.setattr(shop_index, "spread", lambda df: read.append(df.count()) or spread(df))

    def check():
        log = Tables.at(spark, out_dir).log
        got = {tuple(r)[:3]: r.appearances for r in shop_index.shop_partition_index(log, base).collect()}
        assert got == _counted(log)
        return log.count()

    write_partitioned(whole.where(F.col("log_dt") <= days[2]), path, ["log_dt", "log_hour"])
    first = check()
    assert read == [first]
    check()
    assert read == [first], "nothing new, nothing read"
    write_partitioned(whole.where(F.col("log_dt") > days[2]), path, ["log_dt", "log_hour"])
    total = check()
    assert read == [first, total - first]
    changed = whole.where(F.col("log_dt") == days[3]).withColumn("resultshops", F.lit(None).cast("array<string>"))
    write_partitioned(changed, path, ["log_dt", "log_hour"])
    check()
    assert read[2:] == [changed.count()]
    # A day that left the log leaves the index.
    log = Tables.at(spark, out_dir).log.where(F.col("log_dt") != days[0])
    got = {tuple(r)[:3]: r.appearances for r in shop_index.shop_partition_index(log, base).collect()}
    assert got == _counted(log)


def test_an_empty_log(spark, odd, out_dir):
    log = Tables.at(spark, odd).log
    write_partitioned(log.limit(0), f"{out_dir}/request_log.parquet", ["log_dt", "log_hour"])
    assert shop_index.shop_partition_index(Tables.at(spark, out_dir).log, f"{out_dir}/index").count() == 0
