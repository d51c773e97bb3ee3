"""Date and date-time parsing, all in UTC.

Two rule sets exist.  History files accept ISO dates with an optional time,
fraction and zone.  Insert requests accept exactly three forms, as the insert
service always has: ``Y-M-D``, ``Y-M-DTh:m:s`` and ``Y-M-DTh:m:sZ``.
Both check the text's shape with a regular expression and read it with one
``try_to_timestamp`` call, so an impossible calendar date gives null instead
of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally 'T' or one space and HH:mm:ss with an optional
# fraction, then optionally 'Z' or a +HH:mm / -HH:mm offset.
HISTORY_DATE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# Y-M-D with an optional 'T' time and an optional 'Z' after the time; month,
# day, hour, minute and second have one or two digits.
REQUEST_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:T(\d{1,2}):(\d{1,2}):(\d{1,2})Z?)?\z"


# Patterns for Spark's datetime parser once the shape has been checked.  A
# fraction of up to nine digits is read, and the zone is always present
# because a missing one is filled in as UTC before parsing.
_HISTORY_FORMAT = "yyyy-MM-dd[['T'][ ]HH:mm:ss[.SSSSSSSSS]]XXX"
_REQUEST_FORMAT = "yyyy-M-d['T'H:m:s]XXX"


def history_timestamp(text: Column) -> Column:
    """Parse a history file's hire date; null when it is not an accepted form.

    The regular expression checks the exact shape; one ``try_to_timestamp``
    with a constant pattern then reads the value, so an impossible calendar
    date or an offset beyond +-18:00 gives null.  Without a zone the
    wall-clock time is UTC; an offset converts to UTC.  Year 0000 does not
    exist and gives null.
    """
    shaped = text.rlike(HISTORY_DATE) & ~text.startswith("0000")
    trimmed = F.regexp_replace(text, r"(\.\d{9})\d+", "$1")
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})\z"), trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(shaped, F.try_to_timestamp(zoned, F.lit(_HISTORY_FORMAT)))


def request_timestamp(text: Column) -> Column:
    """Parse a submitted hire date with the three insert formats, else null.

    The wall-clock time is read as UTC; a trailing 'Z' shifts nothing and a
    bare date is midnight.
    """
    shaped = text.rlike(REQUEST_DATE) & ~text.startswith("0000")
    zoned = F.concat(F.regexp_replace(text, r"Z\z", ""), F.lit("Z"))
    return F.when(shaped, F.try_to_timestamp(zoned, F.lit(_REQUEST_FORMAT)))


def year_start(year: int) -> Column:
    return F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def in_year(ts: Column, year: int) -> Column:
    """A half-open range test, so the bounds reach the Parquet scan.

    ``year(ts) = Y`` would push only an ``IsNotNull`` filter; two constant
    bounds let row groups outside the year be skipped.
    """
    return (ts >= year_start(year)) & (ts < year_start(year + 1))


def iso_text(ts: Column) -> Column:
    """ISO-8601 text without a zone, as the insert service stores it."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
