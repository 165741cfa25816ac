"""Dimension tables from the shared code table, and checks that they can be trusted.

The code table is fixed and small, so its slices are broadcast; the shop table
grows with the business and is only ever the streamed side here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listinglens import config
from listinglens.operators import dimensions
from listinglens.sources.tables import Tables


def run_region_to_province(spark: SparkSession, source: str) -> DataFrame:
    return dimensions.region_to_province(Tables.at(spark, source).codes)


def run_region_to_district(spark: SparkSession, source: str) -> DataFrame:
    return dimensions.region_to_district(Tables.at(spark, source).codes)


def run_region_hierarchy(spark: SparkSession, source: str, strict: bool = True) -> DataFrame:
    return dimensions.region_hierarchy(Tables.at(spark, source).codes, strict)


def run_active_categories(spark: SparkSession, source: str, lenient: bool = False) -> DataFrame:
    return dimensions.active_categories(Tables.at(spark, source).codes, lenient)


def run_active_shops(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return dimensions.active_shops(t.shops, t.codes)


def _problems(df: DataFrame, keys, checks) -> DataFrame:
    """One row per (keys, problem) for each named check that holds."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        df.select(*keys, F.explode(arr).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def code_integrity(codes: DataFrame) -> DataFrame:
    """Region codes (any use_yn) whose parent pointers are missing or disagree."""
    large = dimensions.broadcast_dim(
        dimensions.code_group(codes, config.LARGE_REGION, active=False)
        .select(F.col("det_cd").alias("l_cd")).distinct()
    , codes)
    middle = dimensions.broadcast_dim(
        dimensions.code_group(codes, config.MIDDLE_REGION, active=False)
        .select(F.col("det_cd").alias("m_cd"), F.col("ref_1").alias("m_ref_1")).dropDuplicates(["m_cd"])
    , codes)
    rows = (
        codes.where(F.col("main_cd").isin(config.MIDDLE_REGION, config.SMALL_REGION))
        .join(large, F.col("ref_1") == F.col("l_cd"), "left")
        .join(middle, (F.col("main_cd") == config.SMALL_REGION) & (F.col("ref_2") == F.col("m_cd")), "left")
    )
    is_small = F.col("main_cd") == config.SMALL_REGION
    checks = [
        ("missing_large", F.col("l_cd").isNull()),
        ("missing_middle", is_small & F.col("m_cd").isNull()),
        ("parent_mismatch", is_small & F.col("m_cd").isNotNull() & ~F.col("m_ref_1").eqNullSafe(F.col("ref_1"))),
    ]
    return _problems(rows, ["main_cd", "det_cd"], checks).distinct()


def shop_region_integrity(shops: DataFrame, codes: DataFrame) -> DataFrame:
    """Shops whose region or category codes do not fit the code table."""
    small = dimensions.broadcast_dim(
        dimensions.code_group(codes, config.SMALL_REGION, active=False).select(
            F.col("det_cd").alias("s_cd"), F.col("ref_1").alias("s_ref_1"), F.col("ref_2").alias("s_ref_2")
        ).dropDuplicates(["s_cd"])
    , codes)
    cats = dimensions.broadcast_dim(
        dimensions.code_group(codes, config.CATEGORY, active=False)
        .select(F.col("det_cd").alias("c_cd")).distinct()
    , codes)
    rows = (
        shops.join(small, F.col("rgn3_cd") == F.col("s_cd"), "left")
        .join(cats, F.col("ct_cd") == F.col("c_cd"), "left")
    )
    known_small = F.col("s_cd").isNotNull()
    checks = [
        ("null_region", F.col("rgn1_cd").isNull() | F.col("rgn2_cd").isNull() | F.col("rgn3_cd").isNull()),
        ("unknown_small", F.col("rgn3_cd").isNotNull() & ~known_small),
        ("middle_mismatch", known_small & ~F.col("s_ref_2").eqNullSafe(F.col("rgn2_cd"))),
        ("large_mismatch", known_small & ~F.col("s_ref_1").eqNullSafe(F.col("rgn1_cd"))),
        ("unknown_category", F.col("c_cd").isNull()),
    ]
    return _problems(rows, ["shop_no"], checks).distinct()


def run_code_integrity(spark: SparkSession, source: str) -> DataFrame:
    return code_integrity(Tables.at(spark, source).codes)


def run_shop_region_integrity(spark: SparkSession, source: str) -> DataFrame:
    t = Tables.at(spark, source)
    return shop_region_integrity(t.shops, t.codes)
