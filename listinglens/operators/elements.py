"""Result lists: one row per displayed position, and the shop id of each element.

Lists hold up to a few dozen elements, so exploding multiplies rows by a small
bounded factor and stays inside one task (a generator, no shuffle). Reports that
only need a verdict per request evaluate the list in place with higher-order
array functions instead of exploding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens.functions.extract import (
    element_shop_id,
    is_legacy_element,
    json_shop_number,
    parse_element_id_and_ad,
)


def exploded(log: DataFrame, *keep: str) -> DataFrame:
    """(keep..., position from 1, element) for every position of every non-empty list."""
    return log.select(*keep, F.posexplode("resultshops").alias("_pos", "element")).select(
        *keep, (F.col("_pos") + 1).cast("int").alias("position"), "element"
    )


def result_elements(log: DataFrame) -> DataFrame:
    """Every displayed position with the shop id and ad kind parsed."""
    rows = exploded(log, "log_dt", "log_date", "env", "logtype")
    parsed = parse_element_id_and_ad(F.col("element"))
    return rows.select(
        "log_dt", "log_date", "env", "logtype", "position", "element",
        element_shop_id(F.col("element")).alias("shop_id"),
        is_legacy_element(F.col("element")).alias("legacy"),
        parsed.getField("shopAd").getField("adKind").alias("ad_kind"),
    )


def shop_ids(resultshops: Column) -> Column:
    """The list's shop ids (JSON shopNumber or bare id), position by position."""
    return F.transform(resultshops, lambda e: element_shop_id(e))


def json_shop_ids(resultshops: Column) -> Column:
    """The list's JSON shopNumber values only (bare ids and nulls give null)."""
    return F.transform(resultshops, lambda e: json_shop_number(e))


def shop_hits(log: DataFrame, *keep: str, ids: Column | None = None) -> DataFrame:
    """One row per displayed position with a non-null shop id: (keep..., shop_id,
    hits=1, best=position, pos_sum=position, first) where ``first`` marks the
    shop's first position in its list.

    Summing ``hits`` and ``pos_sum``, taking the min of ``best`` and counting
    ``first`` per key gives impressions, position statistics and the number of
    requests holding the shop, without a row id or a per-row shuffle.
    """
    ids = shop_ids(F.col("resultshops")) if ids is None else ids
    staged = log.select(*keep, ids.alias("_ids"))
    # Positions are judged inside the row, so the list isn't copied onto each of its elements.
    places = F.transform("_ids", lambda x, i: F.struct(
        x.alias("shop_id"), (i + 1).alias("best"), (F.array_position(F.col("_ids"), x) == i + 1).alias("first")
    ))
    items = staged.select(*keep, F.inline(places)).where(F.col("shop_id").isNotNull())
    return items.select(
        *keep, "shop_id", F.lit(1).cast("long").alias("hits"), "best",
        F.col("best").cast("long").alias("pos_sum"), "first",
    )
