"""Time helpers for epoch-microsecond span times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyy.MM.dd"


def floor_millis(micros: Column) -> Column:
    """Epoch microseconds to whole epoch milliseconds, rounding down, in
    exact integer arithmetic."""
    return floor_div(micros, 1000)


def floor_div(x: Column, d: int) -> Column:
    """Integer division rounding toward minus infinity, without doubles."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def day_of_micros(micros: Column, tz: str = "UTC") -> Column:
    """The ``yyyy.MM.dd`` date, in zone ``tz``, of an epoch-microsecond time
    once its last three digits are dropped. Needs the session zone UTC."""
    instant = F.timestamp_millis(floor_div(micros, 1000))
    local = instant if tz.upper() == "UTC" else F.from_utc_timestamp(instant, tz)
    return F.date_format(local, DAY_FORMAT)


def epoch_millis(ts: Column) -> Column:
    """A timestamp as epoch milliseconds."""
    return F.unix_millis(ts)
