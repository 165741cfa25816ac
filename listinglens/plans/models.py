"""Learned views of the log: hourly demand forecasts, minute anomalies and a
model of list positions.

Each model is fitted with DataFrame aggregates (and Spark ML for the
regression), so the work is distributed by Spark; only the fitted parameters,
a handful of numbers per group, are ever small enough to look at directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.extract import parse_element, regex_id
from listinglens.functions.timefmt import local_time
from listinglens.operators import dimensions, elements
from listinglens.sources.tables import Tables


# ---------------------------------------------------------------- hourly demand forecast

def hourly_province_counts(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Production listing requests per (province, local day, local hour), zeros included."""
    local = local_time(F.col("log_date"))
    rows = log.where(
        (F.col("env") == config.RELEASE) & F.col("logtype").rlike(config.LISTING_PATTERN)
        & F.col("log_date").isNotNull()
    ).select(
        regex_id(F.col("request"), config.SMALL_REGION_KEY).alias("small"),
        F.to_date(local).alias("day"), F.hour(local).alias("hour"),
    )
    prov = dimensions.broadcast_dim(dimensions.region_to_province(codes).select("small_cd", "large_cd", "large_nm"), codes)
    counts = rows.join(prov, rows["small"] == prov["small_cd"]).groupBy("large_cd", "large_nm", "day", "hour").agg(
        F.count(F.lit(1)).alias("cnt")
    ).checkpoint()  # small, and read several times: the log is scanned once
    # Every hour of every day in the province's span, so quiet hours count as 0.
    spans = counts.groupBy("large_cd", "large_nm").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    grid = spans.select(
        "large_cd", "large_nm", F.explode(F.sequence("d0", "d1")).alias("day")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(counts, ["large_cd", "large_nm", "day", "hour"], "left").select(
        "large_cd", "large_nm", "day", "hour", F.coalesce(F.col("cnt"), F.lit(0)).alias("cnt")
    )


def hourly_demand_forecast(log: DataFrame, codes: DataFrame, history_weeks: int = 3,
                           until: str | None = None) -> DataFrame:
    """Next week's hourly requests per province: the weekday-and-hour mean of the
    last ``history_weeks`` weeks, scaled by the last week's level against that
    mean, with a normal 95% band from the weekly spread.

    ``until`` (a local day, default the last day in the data) ends the history;
    the forecast covers the seven days after it. Without requests there is none.
    """
    hourly = hourly_province_counts(log, codes)
    if until is None:
        end = hourly.agg(F.max("day")).first()[0] or dt.date(1970, 1, 1)
    else:
        end = dt.date.fromisoformat(until)
    start = end - dt.timedelta(days=7 * history_weeks - 1)
    hist = hourly.where(F.col("day").between(F.lit(start), F.lit(end))).withColumn(
        "dow", F.dayofweek("day")
    )
    profile = hist.groupBy("large_cd", "large_nm", "dow", "hour").agg(
        F.avg("cnt").alias("mean"), F.stddev_samp("cnt").alias("sd"), F.count(F.lit(1)).alias("weeks"),
    )
    last_week = F.col("day") > F.lit(end - dt.timedelta(days=7))
    level = hist.groupBy("large_cd").agg(
        F.sum(F.when(last_week, F.col("cnt"))).alias("recent"),
        (F.sum("cnt") / F.lit(history_weeks)).alias("typical"),
    ).select("large_cd", F.when(F.col("typical") > 0, F.col("recent") / F.col("typical")).otherwise(1.0).alias("trend"))
    days = [end + dt.timedelta(days=i) for i in range(1, 8)]
    future = log.sparkSession.createDataFrame([(d,) for d in days], "forecast_day date").withColumn(
        "dow", F.dayofweek("forecast_day")
    )
    out = profile.join(level, "large_cd").join(F.broadcast(future), "dow")
    fc = F.col("mean") * F.col("trend")
    band = F.lit(1.96) * F.coalesce(F.col("sd"), F.lit(0.0)) * F.col("trend")
    return out.select(
        F.col("large_cd").alias("province_cd"), F.col("large_nm").alias("province"),
        F.date_format("forecast_day", "yyyy-MM-dd").alias("forecast_day"), F.col("hour").cast("int").alias("hour"),
        fc.alias("forecast"), F.greatest(fc - band, F.lit(0.0)).alias("lower"), (fc + band).alias("upper"),
        F.col("weeks").cast("long").alias("history_weeks"),
    )


def run_hourly_demand_forecast(spark: SparkSession, source: str, history_weeks: int = 3) -> DataFrame:
    t = Tables.at(spark, source)
    return hourly_demand_forecast(t.spread_log, t.codes, history_weeks)


# ---------------------------------------------------------------- minute anomalies

def minute_series(log: DataFrame) -> DataFrame:
    """Production requests per local minute over whole local days, zeros included."""
    local = F.date_trunc("minute", local_time(F.col("log_date"))).cast("timestamp_ntz")
    counts = log.where((F.col("env") == config.RELEASE) & F.col("log_date").isNotNull()).groupBy(
        local.alias("minute")
    ).agg(F.count(F.lit(1)).alias("cnt"))
    days = counts.select(F.to_date("minute").alias("day")).distinct()
    grid = days.select(
        F.explode(
            F.sequence(
                F.col("day").cast("timestamp_ntz"),
                (F.col("day").cast("timestamp_ntz") + F.expr("INTERVAL 1439 MINUTES")),
                F.expr("INTERVAL 1 MINUTE"),
            )
        ).alias("minute")
    )
    return grid.join(counts, "minute", "left").select("minute", F.coalesce(F.col("cnt"), F.lit(0)).alias("cnt"))


def traffic_anomalies(log: DataFrame, threshold: float = 4.0, min_count: int = 3) -> DataFrame:
    """Minutes whose count departs from the usual level of their weekday and hour.

    The usual level is the mean and spread of the per-minute counts of the same
    weekday and local hour over all weeks; a minute is flagged when it lies more
    than ``threshold`` spreads from the mean and holds at least ``min_count``
    requests. The spread has a floor of one request, so quiet hours do not flag
    every single request.
    """
    series = minute_series(log).withColumn("dow", F.dayofweek("minute")).withColumn("hour", F.hour("minute"))
    w = Window.partitionBy("dow", "hour")
    scored = series.select(
        "*", F.avg("cnt").over(w).alias("expected"), F.stddev_pop("cnt").over(w).alias("_sd")
    ).withColumn("spread", F.greatest(F.col("_sd"), F.lit(1.0)))
    z = (F.col("cnt") - F.col("expected")) / F.col("spread")
    return scored.select(
        "minute", F.date_format("minute", "yyyy-MM-dd").alias("local_day"),
        F.col("dow").cast("int").alias("weekday"), F.col("hour").cast("int").alias("hour"),
        F.col("cnt").cast("long").alias("cnt"), "expected", z.alias("score"),
        F.when(z > 0, F.lit("high")).otherwise(F.lit("low")).alias("direction"),
    ).where((F.abs(F.col("score")) > threshold) & ((F.col("cnt") >= min_count) | (F.col("score") < 0)))


def run_traffic_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return traffic_anomalies(Tables.at(spark, source).spread_log)


# ---------------------------------------------------------------- list position model

def position_features(log: DataFrame) -> DataFrame:
    """One row per JSON element of production listings: position and element attributes.

    A missing score or state counts as 0 there and as 1 in its own column."""
    items = elements.exploded(
        log.where((F.col("env") == config.RELEASE) & F.col("logtype").rlike(config.LISTING_PATTERN))
    ).where(F.col("element").isNotNull() & ~F.col("element").rlike(r"^[0-9]+$"))
    p = parse_element(F.col("element"))
    score = p.getField("shopScore").try_cast("double")
    states = [p.getField(name) for name in ("useBaropay", "shopOpened", "blocked")]
    is_state = lambda x, value: F.coalesce(x == value, F.lit(False)).cast("double")
    return items.select(
        F.col("position").cast("double").alias("position"),
        F.coalesce(p.getField("shopAd").getField("adKind"), F.lit("NONE")).alias("ad_kind"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
        is_state(states[0], "true").alias("baropay"),
        is_state(states[1], "false").alias("not_open"),
        is_state(states[2], "true").alias("blocked"),
        p.getField("temporaryCloseDate").isNotNull().cast("double").alias("temp_closed"),
        score.isNull().cast("double").alias("score_missing"),
        (states[0].isNull() | states[1].isNull() | states[2].isNull()).cast("double").alias("state_missing"),
    )


def exposure_position_model(log: DataFrame, seed: int = 7) -> DataFrame:
    """Least-squares effect of each attribute on list position (negative = nearer
    the top), fitted on 80% of the elements and scored on the held-out 20%.

    Ad kinds are indicator columns against the most common kind. The normal
    equations are accumulated in one distributed pass (solver 'normal'); only
    the small coefficient vector comes back.
    """
    # The parsed elements feed several passes (kinds, fit, evaluation); parse once.
    features = position_features(log).persist()
    try:
        return _collected(position_model_from_features(features, seed))
    finally:
        features.unpersist()


def _collected(df: DataFrame) -> DataFrame:
    """A small result rebuilt from its rows, so it no longer depends on cached inputs."""
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def position_model_from_features(data: DataFrame, seed: int = 7) -> DataFrame:
    kinds = [r[0] for r in data.groupBy("ad_kind").count().orderBy(F.desc("count"), "ad_kind").collect()]
    if not kinds:
        return data.sparkSession.createDataFrame([], "feature string, effect double, holdout_rmse double, holdout_r2 double")
    baseline_kind, others = kinds[0], kinds[1:]
    numeric = [c for c in data.columns if c not in ("position", "ad_kind")]
    cols = [f"ad_kind={k}" for k in others] + numeric
    wide = data.select(
        "position", *[(F.col("ad_kind") == k).cast("double").alias(f"ad_kind={k}") for k in others],
        *numeric,
    )
    train, test = wide.randomSplit([0.8, 0.2], seed=seed)
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="position", solver="normal", regParam=0.0)
    model = lr.fit(assembler.transform(train))
    pred = model.transform(assembler.transform(test))
    rmse = RegressionEvaluator(labelCol="position", metricName="rmse").evaluate(pred)
    r2 = RegressionEvaluator(labelCol="position", metricName="r2").evaluate(pred)
    rows = [(f"intercept (ad_kind={baseline_kind})", float(model.intercept))]
    rows += list(zip(cols, map(float, model.coefficients)))
    out = data.sparkSession.createDataFrame(rows, "feature string, effect double")
    return out.select("feature", "effect", F.lit(rmse).alias("holdout_rmse"), F.lit(r2).alias("holdout_r2"))


def run_exposure_position_model(spark: SparkSession, source: str) -> DataFrame:
    return exposure_position_model(Tables.at(spark, source).spread_log)
