"""Zone-explicit date and time expressions.

Spark renders and truncates ``timestamp`` values in the session time zone. These helpers take
the zone as an argument instead, so a job's output does not depend on how the session is set:
an instant is first turned into a zone-free wall-clock value (``timestamp_ntz``) in the given
zone, and everything else works on that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import _col

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock(ts, zone: str = "UTC") -> Column:
    """The wall-clock time (``timestamp_ntz``) of instant ``ts`` in ``zone``."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(ts, zone: str = "UTC") -> Column:
    """The calendar date of instant ``ts`` in ``zone``."""
    return wall_clock(ts, zone).cast("date")


def format_instant(ts, fmt: str = "yyyy-MM-dd HH:mm:ss", zone: str = "UTC") -> Column:
    """Render instant ``ts`` with a datetime pattern in ``zone``."""
    return F.date_format(wall_clock(ts, zone), fmt)


def date_key(d) -> Column:
    """A date as a ``yyyyMMdd`` number (``bigint``), the key of the date dimension."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


_DAY_OR_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z"


def parse_day_or_time(text, zone: str = "UTC") -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) as an instant in ``zone``.

    Null when the text has neither form or names a day or time that does not exist, such as
    ``2017-02-31``; nothing is rolled over into the next month.
    """
    text = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(text, _DAY_OR_TIME, i)

    def clock(i: int) -> Column:
        return F.when(part(i) == "", F.lit(0)).otherwise(part(i).cast("int"))

    made = F.try_make_timestamp(part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
                                clock(4), clock(5), clock(6).cast("decimal(8,6)"), F.lit(zone))
    return F.when(text.rlike(_DAY_OR_TIME), made)
