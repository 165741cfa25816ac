"""Ordering of shop ids: numerically when they are numbers, else as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def numeric_id(shop_id: Column) -> Column:
    """The id as a decimal number when it is a whole number, else null.

    Decimal(38,0) keeps long digit strings exact, unlike a double.
    """
    return F.when(shop_id.rlike(r"^-?[0-9]{1,38}$"), shop_id.try_cast("decimal(38,0)"))


def id_sort_keys(shop_id: Column) -> list[Column]:
    """Sort keys: numeric ids first in numeric order, then the rest as text."""
    num = numeric_id(shop_id)
    return [num.isNull().asc(), num.asc(), shop_id.asc()]


def id_less(a: Column, b: Column) -> Column:
    """a < b comparing as integers when both are numeric, else as text."""
    na, nb = numeric_id(a), numeric_id(b)
    return F.when(na.isNotNull() & nb.isNotNull() & (na != nb), na < nb).otherwise(a < b)
