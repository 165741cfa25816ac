"""Rewritten logs: nothing lost or doubled, also after a stop; rewriting twice changes nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from listinglens.operators.elements import result_elements
from listinglens.plans import rewrite
from listinglens.sources.tables import Tables
from tests.compare import rows_equal


def test_lists_keep_their_shops_and_positions(spark, odd, out_dir):
    log = Tables.at(spark, odd).log
    new = rewrite.upgrade_result_lists(log, out_dir)
    assert new.columns == log.columns
    assert rows_equal(new.drop("resultshops"), log.drop("resultshops"))
    keys = ["log_dt", "log_date", "env", "logtype", "position", "shop_id"]
    assert rows_equal(result_elements(new).select(keys), result_elements(log).select(keys))
    assert result_elements(new).where("legacy").count() == 0 < result_elements(log).where("legacy").count()
    again = new.withColumn("resultshops", F.transform("resultshops", rewrite.current_element))
    assert rows_equal(again, new)


def test_elements(spark):
    """Made up: bare numbers and texts that only look like them."""
    given = ["12", "0", "007", "12\n", "-1", "", None, '{"shopNumber":1}', "1 2"]
    rows = spark.createDataFrame([(given,)], "x array<string>").select(F.transform("x", rewrite.current_element))
    assert rows.first()[0] == ['{"shopNumber":12}', '{"shopNumber":0}', '{"shopNumber":"007"}', *given[3:]]


def test_a_stopped_run_goes_on_where_it_was(spark, odd, out_dir, monkeypatch):
    log, write, written = Tables.at(spark, odd).log, rewrite.write_partitioned, []

    def failing(rows, *more):
        written.append(rows)
        if len(written) == 4:
            raise RuntimeError("stopped")
        write(rows, *more)

    monkeypatch.setattr(rewrite, "write_partitioned", failing)
    with pytest.raises(RuntimeError):
        rewrite.upgrade_result_lists(log, out_dir)
    days = log.select("log_dt").distinct().count()
    result = rewrite.upgrade_result_lists(log, out_dir)
    assert len(written) == days + 1 and rows_equal(result.drop("resultshops"), log.drop("resultshops"))
    rewrite.upgrade_result_lists(log, out_dir)
    assert len(written) == 2 * days + 1
