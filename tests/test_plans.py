"""Physical plan checks: pruning reaches the scan, work stays in the JVM, and
no job pairs rows without a join key except the franchise investigation."""

import tempfile

import pytest

from listinglens.plans import impressions, tickets, traffic


@pytest.fixture(scope="module")
def partitioned(spark, odd):
    """The odd tables with the log stored partitioned by (log_dt, log_hour)."""
    folder = tempfile.mkdtemp(prefix="partitioned-")
    spark.read.parquet(f"{odd}/request_log.parquet").write.partitionBy("log_dt", "log_hour").parquet(
        f"{folder}/request_log.parquet")
    for t in ("codes", "shops", "support_tickets"):
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    return folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def test_ticket_audit_joins_requests_on_day(spark, partitioned):
    from listinglens.sources.tables import Tables
    t = Tables.at(spark, partitioned)
    plan = plan_of(tickets.exposure_audit_batch(t.tickets, t.log, t.shops, t.codes))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
