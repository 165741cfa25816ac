"""Dimensions sliced out of the shared code table, and listable shops.

The code table is small (a few thousand rows that do not grow with traffic),
so the dimensions built from it are broadcast; :func:`broadcast_dim` checks the
code table's size once before doing so. The shop table grows with the business
and is never broadcast without a size check.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listinglens import config


# A dimension of the code table is broadcast only while the table has at most
# this many rows; beyond it the planner chooses the join.
CODE_TABLE_BROADCAST_MAX_ROWS = 1_000_000

# Row counts of code tables in use. They are forgotten with their DataFrame, so a table
# that grew is counted again by the next job.
_code_table_rows: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def broadcast_dim(dim: DataFrame, codes: DataFrame) -> DataFrame:
    """``dim`` (derived from ``codes``) marked for broadcast when the code table
    is within the bound; the table is counted once per DataFrame."""
    if codes not in _code_table_rows:
        _code_table_rows[codes] = codes.count()
    return F.broadcast(dim) if _code_table_rows[codes] <= CODE_TABLE_BROADCAST_MAX_ROWS else dim


def code_group(codes: DataFrame, main_cd: str, active: bool = True) -> DataFrame:
    df = codes.where(F.col("main_cd") == main_cd)
    return df.where(F.col("use_yn") == "Y") if active else df


def region_to_province(codes: DataFrame) -> DataFrame:
    """Active small region -> its active, visible large region (via ref_1)."""
    small = code_group(codes, config.SMALL_REGION).select(
        F.col("det_cd").alias("small_cd"), F.col("cd_nm").alias("small_nm"), F.col("ref_1").alias("_l")
    )
    large = code_group(codes, config.LARGE_REGION).where(F.col("ref_9") == "Y").select(
        F.col("det_cd").alias("large_cd"), F.col("cd_nm").alias("large_nm")
    )
    return small.join(large, small["_l"] == large["large_cd"]).select(
        "small_cd", "small_nm", "large_cd", "large_nm"
    )


def region_to_district(codes: DataFrame) -> DataFrame:
    """Active small region -> its active middle region (via ref_2), without 99999."""
    small = code_group(codes, config.SMALL_REGION).select(
        F.col("det_cd").alias("small_cd"), F.col("ref_2").alias("_m")
    )
    middle = (
        code_group(codes, config.MIDDLE_REGION)
        .where(F.col("det_cd") != config.SPECIAL_MIDDLE_CODE)
        .select(F.col("det_cd").alias("middle_cd"), F.col("cd_nm").alias("middle_nm"))
    )
    return small.join(middle, small["_m"] == middle["middle_cd"]).select(
        "small_cd", "middle_cd", "middle_nm"
    )


def region_hierarchy(codes: DataFrame, strict: bool = True) -> DataFrame:
    """Active small regions with their active middle (ref_2) and large (ref_1) parents.

    Strict also needs a visible large region that is the middle region's own
    parent; loose needs neither.
    """
    small = code_group(codes, config.SMALL_REGION).select(
        F.col("det_cd").alias("small_cd"), F.col("cd_nm").alias("small_nm"),
        F.col("ref_1").alias("_l"), F.col("ref_2").alias("_m"),
    )
    middle = code_group(codes, config.MIDDLE_REGION).select(
        F.col("det_cd").alias("middle_cd"), F.col("cd_nm").alias("middle_nm"),
        F.col("ref_1").alias("_ml"),
    )
    large = code_group(codes, config.LARGE_REGION)
    if strict:
        large = large.where(F.col("ref_9") == "Y")
    large = large.select(F.col("det_cd").alias("large_cd"), F.col("cd_nm").alias("large_nm"))
    joined = small.join(middle, small["_m"] == middle["middle_cd"]).join(
        large, F.col("_l") == large["large_cd"]
    )
    if strict:
        joined = joined.where(F.col("_ml") == F.col("large_cd"))
    return joined.select("small_cd", "small_nm", "middle_cd", "middle_nm", "large_cd", "large_nm")


def active_categories(codes: DataFrame, lenient: bool = False) -> DataFrame:
    """Food categories: use_yn 'Y'; leniently also ref_13 'Y'."""
    cond = F.col("use_yn") == "Y"
    if lenient:
        cond = cond | (F.col("ref_13") == "Y")
    return codes.where((F.col("main_cd") == config.CATEGORY) & cond).select(
        F.col("det_cd").alias("category_id"), F.col("cd_nm").alias("category_nm")
    )


def listable_shops(shops: DataFrame) -> DataFrame:
    """Shops that may be listed: active and not blocked (a null flag fails)."""
    return shops.where((F.col("use_yn") == "Y") & (F.col("block_yn") == "N"))


def active_shops(shops: DataFrame, codes: DataFrame) -> DataFrame:
    """Listable shops in an active category, with the category name."""
    cats = active_categories(codes)
    return (
        listable_shops(shops)
        .join(broadcast_dim(cats, codes), F.col("ct_cd") == F.col("category_id"))
        .select(
            "shop_no", "shop_nm", "shop_owner_no", "rgn1_cd", "rgn2_cd", "rgn3_cd",
            "category_id", "category_nm",
        )
    )
