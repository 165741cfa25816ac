"""Labels, service names, families and report titles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens import config


def relabel(col: Column, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Many-to-one simple CASE on exact values; anything else takes ``default``
    (the input itself when ``default`` is None)."""
    expr = None
    for value, label in mapping.items():
        cond = col == F.lit(value)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = col if default is None else (F.lit(default) if isinstance(default, str) else default)
    return fallback if expr is None else expr.otherwise(fallback)


def service_name(servicetype: Column) -> Column:
    """'Baemin' or 'Riders'; any other service, null included, is ''."""
    return relabel(servicetype, config.SERVICE_NAMES, default="")


def family(logtype: Column, rules: Sequence[tuple[str, str]] = config.FAMILY_RULES) -> Column:
    """First matching suffix rule names the family; else the raw type (null stays null)."""
    expr = None
    for pattern, name in rules:
        cond = logtype.rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(logtype)


def title(*parts: Column) -> Column:
    """Parts joined by a blank; null when any part is null (SQL concat semantics)."""
    out = []
    for i, p in enumerate(parts):
        if i:
            out.append(F.lit(" "))
        out.append(p)
    return F.concat(*out)
