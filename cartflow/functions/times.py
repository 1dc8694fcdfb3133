"""Parsing the ISO-8601 time texts carried by order events.

Texts with ``Z`` or a ``+hh:mm``/``-hh:mm`` offset name that instant; texts
without a zone are UTC (the session time zone is UTC); up to six fraction
digits are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time texts are written with microseconds and no zone suffix.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A cast alone also takes a time without a date (as today) and zone names.
ISO_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def try_parse_time(c) -> Column:
    """Timestamp of an ISO-8601 text, or null when it does not parse."""
    return F.when(_col(c).rlike(ISO_TIME), _col(c).try_cast("timestamp"))


def parse_time(c, name: str = "time") -> Column:
    """Timestamp of an ISO-8601 text; the job fails on a text that does not parse.

    Null stays null.  Failing rather than nulling keeps a bad row from
    silently leaving the revenue tables, as a strict warehouse cast would.
    """
    c = _col(c)
    parsed = try_parse_time(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot parse {name} as a timestamp: "), c)),
    ).otherwise(parsed).cast("timestamp")


def format_event_time(c) -> Column:
    """UTC text with six fraction digits and no zone, as events carry it."""
    return F.date_format(_col(c), EVENT_TIME_FORMAT)


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp (the session time zone is UTC)."""
    return F.to_date(_col(c))
