"""Row filters on the request log and on the dimension tables.

Day filters compare the text partition key with literals computed on the
driver, so they reach the scan as partition filters; instant filters compare
``log_date`` with folded literals, so they reach it as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listinglens import config
from listinglens.functions.timefmt import as_day, parse_local, shift_day, ts_literal


def release(log: DataFrame, env: str = config.RELEASE) -> DataFrame:
    return log.where(F.col("env") == env)


def traffic(
    log: DataFrame,
    env: str | None = config.RELEASE,
    service: str | None = None,
    include: Iterable[str] | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Equality on env and service, IN on types; ``exclude`` is SQL ``!=`` and so
    also drops null types."""
    cond = F.lit(True)
    if env is not None:
        cond = cond & (F.col("env") == env)
    if service is not None:
        cond = cond & (F.col("servicetype") == service)
    if include is not None:
        cond = cond & F.col("logtype").isin(list(include))
    if exclude is not None:
        cond = cond & (F.col("logtype") != exclude)
    return log.where(cond)


def partition_day(log: DataFrame, day: str, hours: bool = True) -> DataFrame:
    """One local partition day; ``hours`` also bounds log_hour to 0-23."""
    cond = F.col("log_dt") == as_day(day)
    if hours:
        cond = cond & F.col("log_hour").between(0, 23)
    return log.where(cond)


def lookback(log: DataFrame, as_of: str, days: int) -> DataFrame:
    """Partition days from ``as_of - days`` to ``as_of``, both included."""
    return log.where(F.col("log_dt").between(shift_day(as_of, -days), as_day(as_of)))


def utc_day(log: DataFrame, day: str) -> DataFrame:
    """One UTC day: its two local partitions, narrowed by a half-open instant range."""
    day = as_day(day)
    start = dt.datetime.fromisoformat(day)
    return log.where(
        F.col("log_dt").isin(day, shift_day(day, 1))
        & (F.col("log_date") >= ts_literal(start))
        & (F.col("log_date") < ts_literal(start + dt.timedelta(days=1)))
    )


def local_range(log: DataFrame, start: str, end: str, hours: str = "band") -> DataFrame:
    """Requests between two typed local bounds, both included.

    Partition days bound the scan, and the instant (log_date + 9 h) is tested
    against the bounds shifted to UTC. ``hours='band'`` also keeps log_hour
    between the bounds' hours on every day, as support staff ran it, so a range
    crossing midnight returns nothing; ``hours='continuous'`` bounds the
    (day, hour) pair instead; ``hours='none'`` adds no hour test.
    """
    s, e = parse_local(start), parse_local(end)
    offset = dt.timedelta(hours=config.LOCAL_OFFSET_HOURS)
    cond = (
        F.col("log_dt").between(s.date().isoformat(), e.date().isoformat())
        & (F.col("log_date") >= ts_literal(s - offset))
        & (F.col("log_date") <= ts_literal(e - offset))
    )
    if hours == "band":
        cond = cond & F.col("log_hour").between(s.hour, e.hour)
    elif hours == "continuous":
        d, h = F.col("log_dt"), F.col("log_hour")
        sd, ed = s.date().isoformat(), e.date().isoformat()
        cond = cond & ((d > sd) | (h >= s.hour)) & ((d < ed) | (h <= e.hour))
    elif hours != "none":
        raise ValueError(f"hours must be 'band', 'continuous' or 'none', not {hours!r}")
    return log.where(cond)


def optional_eq(col: Column, value: str | None) -> Column:
    """Equality with the trimmed value; an empty (or null) parameter switches it off.

    Emptiness is tested before trimming, so a blank parameter is an equality
    test with '' that matches nothing but ''.
    """
    if value is None or value == "":
        return F.lit(True)
    return col == value.strip()


def regex_search(col: Column, pattern: str | None) -> Column:
    """Unanchored regex search with the trimmed pattern; '' matches any non-null value."""
    return col.rlike((pattern or "").strip())


def name_or_code(name_col: Column, code_col: Column, name: str, code: str) -> Column:
    """Name or code equality; empty parameters do not switch the test off."""
    return (name_col == name) | (code_col == code)
