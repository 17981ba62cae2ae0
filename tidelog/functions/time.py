"""Offset text: RFC 3339 formatting and tolerant parsing.

Offsets are stored as text, one commit per save. Text written by other tools may
carry a numeric zone, no fraction or a short one; empty text or junk must not stop a
capture (it restarts from the beginning and is flagged instead).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 3339 date-time with an upper-case T, optional fraction and Z or +hh:mm zone.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_offset(text: Column | str) -> Column:
    """The instant of RFC 3339 text, or NULL when it is NULL, empty or unparsable.

    Fractions longer than microseconds are truncated to microseconds.
    """
    t = _col(text)
    clipped = F.regexp_replace(t, r"(\.\d{6})\d+", "$1")
    parsed = F.try_to_timestamp(clipped, F.lit(_PARSE_FORMAT))
    return F.when(t.rlike(RFC3339_PATTERN), parsed)


def offset_status(text: Column | str) -> Column:
    """``valid``, ``empty`` or ``invalid`` for stored offset text (NULL counts as empty)."""
    t = _col(text)
    return (
        F.when(t.isNull() | (t == ""), F.lit("empty"))
        .when(parse_offset(t).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def instant(micros: int) -> Column:
    """The instant of epoch microseconds. Values that pass through the driver travel this
    way: a Python datetime has no zone and would shift where the driver's clock does."""
    return F.timestamp_micros(F.lit(micros))


def format_offset(ts: Column | str) -> Column:
    """RFC 3339 UTC text of an instant: six fraction digits with trailing zeros
    removed (and no dot when all are zero), then ``Z``."""
    c = _col(ts)
    utc_wall = F.to_utc_timestamp(c, F.current_timezone())
    text = F.date_format(utc_wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(c.isNotNull(), F.concat(F.regexp_replace(text, r"\.?0+$", ""), F.lit("Z")))
