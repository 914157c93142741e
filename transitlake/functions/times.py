"""Service times.

Feeds write times as ``H:MM:SS`` where hours run past 23 for service after
midnight.  The network tables keep a clock time ``HH:MM``: hours modulo 24,
seconds dropped, and ``00:00`` for a missing, empty or malformed time, so
``25:15:00`` becomes ``01:15`` and ``5:07:00`` becomes ``05:07``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hours of one or more digits, minutes and seconds 00-59.
SERVICE_TIME = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\z"
MIDNIGHT = "00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_service_time(col: Column | str) -> Column:
    """True for well-formed ``H:MM:SS`` text, false otherwise (null for null)."""
    return _col(col).rlike(SERVICE_TIME)


def service_seconds(col: Column | str) -> Column:
    """Seconds after the service day's midnight, null unless well-formed."""
    c = _col(col)
    hours = F.regexp_extract(c, SERVICE_TIME, 1).try_cast("decimal(38,0)")
    minutes = F.regexp_extract(c, SERVICE_TIME, 2).cast("int")
    seconds = F.regexp_extract(c, SERVICE_TIME, 3).cast("int")
    total = (hours * 3600 + minutes * 60 + seconds).try_cast("bigint")
    return F.when(is_service_time(c), total)


def service_clock(seconds: Column | str) -> Column:
    """Seconds after the service day's midnight as ``H:MM:SS`` (hours not wrapped)."""
    s = _col(seconds)
    return F.when(s.isNotNull(), F.format_string(
        "%d:%02d:%02d", F.floor(s / 3600).cast("bigint"),
        F.floor(F.pmod(s, F.lit(3600)) / 60).cast("int"), F.pmod(s, F.lit(60)).cast("int")))


def padded_service_clock(seconds: Column | str) -> Column:
    """Like :func:`service_clock`, with at least two digits for the hours (``HH:MM:SS``)."""
    clock = service_clock(seconds)
    return F.when(F.length(clock) < 8, F.concat(F.lit("0"), clock)).otherwise(clock)


def clock_time(col: Column | str) -> Column:
    """``HH:MM`` with hours modulo 24; ``00:00`` for null or malformed text."""
    c = _col(col)
    hours = F.regexp_extract(c, SERVICE_TIME, 1).try_cast("decimal(38,0)")
    minutes = F.regexp_extract(c, SERVICE_TIME, 2)
    clock = F.concat(F.lpad((hours % 24).cast("int").cast("string"), 2, "0"),
                     F.lit(":"), minutes)
    return F.when(is_service_time(c) & hours.isNotNull(), clock).otherwise(F.lit(MIDNIGHT))
