"""Local time, user-typed bounds, day arithmetic and number formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from listinglens import config


def local_time(ts: Column, hours: int = config.LOCAL_OFFSET_HOURS) -> Column:
    """UTC instant shifted to local wall time."""
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")


def local_day(ts: Column) -> Column:
    """Local calendar day of a UTC instant as 'yyyy-MM-dd'."""
    return F.date_format(local_time(ts), "yyyy-MM-dd")


def bucket(ts: Column, unit: str) -> Column:
    """Calendar second or minute of an instant, kept zone-free."""
    return F.date_trunc(unit, ts).cast("timestamp_ntz")


def as_day(day: str) -> str:
    """``day`` as 'yyyy-MM-dd'; 'today' and 'yesterday' are local days."""
    back = {"today": 0, "yesterday": 1}.get(day)
    if back is None:
        return day
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=config.LOCAL_OFFSET_HOURS)
    return (now.date() - dt.timedelta(days=back)).isoformat()


def shift_day(day: str, days: int) -> str:
    """'yyyy-MM-dd' (or 'today', 'yesterday') plus ``days``; computed once on the driver so
    partitions prune."""
    return (dt.date.fromisoformat(as_day(day)) + dt.timedelta(days=days)).isoformat()


def parse_local(text: str) -> dt.datetime:
    """A typed local bound 'yyyy-MM-dd HH:mm:ss' (outer blanks ignored)."""
    return dt.datetime.strptime(text.strip(), "%Y-%m-%d %H:%M:%S")


def ts_literal(value: dt.datetime) -> Column:
    """A zone-free timestamp literal (folded by Catalyst, so it reaches the scan)."""
    return F.expr(f"TIMESTAMP_NTZ '{value.strftime('%Y-%m-%d %H:%M:%S.%f')}'")


def thousands(n: Column) -> Column:
    """A count as '1,234,567'."""
    return F.format_number(n, 0)
