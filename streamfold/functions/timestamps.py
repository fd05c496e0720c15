"""Time helpers that do not depend on the session time zone.

Review times arrive as free text in several layouts. ``review_time`` reads the accepted
layouts as UTC instants and gives NULL for anything else. The bucketing helpers work on
microseconds since the epoch, so a day or an hour is always a UTC day or hour.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

# Accepted review-time layouts, as regular expressions over the trimmed text.
_PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_FRACTION = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,6}$"
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_EPOCH_MILLIS = r"^\d{12,13}$"


def review_time(text: Column | str) -> Column:
    """Parse a review time as a UTC TIMESTAMP.

    Accepted, after trimming surrounding white space: ``yyyy-MM-dd HH:mm:ss``, the same with
    a fraction of one to six digits, ``yyyy-MM-ddTHH:mm:ssZ``, and 12 or 13 digits of epoch
    milliseconds. Anything else, including impossible dates, gives NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    s = F.regexp_replace(col, r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$", "")
    # A trailing 'Z' pins the wall-clock text to UTC whatever the session zone is.
    return (F.when(s.rlike(_PLAIN), F.try_to_timestamp(F.concat(s, F.lit("Z")),
                                                       F.lit("yyyy-MM-dd HH:mm:ssX")))
            .when(s.rlike(_FRACTION), F.try_to_timestamp(F.concat(s, F.lit("Z")),
                                                         F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSX")))
            .when(s.rlike(_ISO_UTC), F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
            .when(s.rlike(_EPOCH_MILLIS), F.timestamp_millis(s.cast("bigint"))))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to the start of its UTC hour."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
