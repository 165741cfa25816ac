import datetime as dt
import os
import random

from pyspark.sql import functions as F

from listinglens.plans import models
from listinglens.sources import schemas
from listinglens.sources.tables import Tables


def test_forecast_beats_naive_on_held_out_week(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    t = Tables.at(spark, source)
    hourly = models.hourly_province_counts(t.log, t.codes)
    last = hourly.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    fc = models.hourly_demand_forecast(t.log, t.codes, history_weeks=3, until=cut.isoformat())
    actual = hourly.where(F.col("day") > F.lit(cut)).select(
        F.col("large_cd").alias("province_cd"), F.date_format("day", "yyyy-MM-dd").alias("forecast_day"), "hour", "cnt")
    naive = hourly.where(F.col("day").between(F.lit(cut - dt.timedelta(days=6)), F.lit(cut))).select(
        F.col("large_cd").alias("province_cd"),
        F.date_format(F.date_add("day", 7), "yyyy-MM-dd").alias("forecast_day"), "hour", F.col("cnt").alias("naive"))
    j = actual.join(fc, ["province_cd", "forecast_day", "hour"]).join(naive, ["province_cd", "forecast_day", "hour"])
    r = j.agg(F.sum(F.abs(F.col("cnt") - F.col("forecast"))).alias("e"),
              F.sum(F.abs(F.col("cnt") - F.col("naive"))).alias("n"), F.sum("cnt").alias("total")).first()
    assert r.total > 0
    assert r.e < r.n
    assert r.e / r.total < 0.6


def _made_up_log(spark, burst_minute):
    # Made-up production log for the test: two requests a minute for three weeks
    # of one hour a day, plus a burst of 40 requests in one minute.
    rows = []
    start = dt.datetime(2025, 6, 2, 3, 0)
    for d in range(21):
        for m in range(60):
            ts = start + dt.timedelta(days=d, minutes=m)
            for _ in range(2):
                rows.append(("2025-06-01", 12, ts, "RELEASE", "BAEMIN", "BaeminListingLog", None, []))
    for _ in range(40):
        rows.append(("2025-06-01", 12, burst_minute, "RELEASE", "BAEMIN", "BaeminListingLog", None, []))
    return spark.createDataFrame(rows, schemas.REQUEST_LOG)


def test_anomalies_flag_the_burst(spark):
    burst = dt.datetime(2025, 6, 10, 3, 17, 5)
    flagged = models.traffic_anomalies(_made_up_log(spark, burst)).where("direction = 'high'").collect()
    local = burst + dt.timedelta(hours=9)
    assert [r.minute for r in flagged] == [local.replace(second=0)]


def test_position_model_recovers_made_up_effects(spark):
    # Made-up elements: SUPER_LIST sits 3 places higher, each score point 0.05 lower.
    rng = random.Random(3)
    rows = []
    for _ in range(4000):
        kind = rng.choice(["PLAIN", "PLAIN", "SUPER_LIST"])
        score = float(rng.randint(0, 100))
        pos = 8.0 - (3.0 if kind == "SUPER_LIST" else 0.0) - 0.05 * score + rng.gauss(0, 0.3)
        rows.append((pos, kind, score, float(rng.random() < 0.5), 0.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, "position double, ad_kind string, score double, baropay double, "
                                     "not_open double, blocked double, temp_closed double")
    out = {r.feature: r for r in models.position_model_from_features(df).collect()}
    assert abs(out["ad_kind=SUPER_LIST"].effect + 3.0) < 0.1
    assert abs(out["score"].effect + 0.05) < 0.005
    assert out["score"].holdout_r2 > 0.9


def test_models_of_an_empty_log(spark, odd):
    t = Tables.at(spark, odd)
    assert models.hourly_demand_forecast(t.log.where("false"), t.codes).count() == 0
    assert models.exposure_position_model(t.log.where("false")).count() == 0


def test_elements_without_a_score_take_part(spark):
    """Made-up list: a full element, one without a score and one with the number alone."""
    full = '{"shopNumber":1,"shopScore":5,"useBaropay":true,"blocked":false,"shopOpened":true}'
    shown = [full, full.replace('"shopScore":5,', ""), '{"shopNumber":2}', "77", None]
    row = ("2025-06-10", 1, dt.datetime(2025, 6, 10), "RELEASE", "BAEMIN", "BaeminListingLog", "{}", shown)
    rows = models.position_features(spark.createDataFrame([row], schemas.REQUEST_LOG)).orderBy("position").collect()
    assert [(r.score, r.baropay, r.score_missing, r.state_missing) for r in rows] == [(5, 1, 0, 0), (0, 1, 1, 0), (0, 0, 1, 1)]
