"""Time column expressions: reading event times, UTC text and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: an ISO-8601 date, or a date-time with 'T' or a space,
# optional seconds and fraction and an optional 'Z' or +-HH:MM offset. `\z` is the very
# end: `$` would also match before a final line break.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"
ISO_DATE_TIME_ZONED = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})\z"
# A date-time that ends with its minutes, but for a zone.
NO_SECONDS = r"^(.{16})(Z|[+-].*)?$"
# All digits: epoch milliseconds, however many leading zeros there are.
EPOCH_MILLIS = r"^[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_timestamp(text) -> Column:
    """Event-time text as a UTC instant truncated to milliseconds; null if unreadable.

    No zone means UTC. The zone is made explicit before the cast, so the result
    does not depend on the session's time zone.
    """
    t = _col(text)
    iso = (
        F.when(t.rlike(ISO_DATE), F.concat(t, F.lit("T00:00:00Z")))
        .when(t.rlike(ISO_DATE_TIME), F.concat(F.regexp_replace(t, NO_SECONDS, "$1:00"), F.lit("Z")))
        .when(t.rlike(ISO_DATE_TIME_ZONED), F.regexp_replace(t, NO_SECONDS, "$1:00$2"))
    )
    from_iso = iso.try_cast("timestamp")
    from_epoch = F.when(t.rlike(EPOCH_MILLIS), F.timestamp_micros(F.try_multiply(t.try_cast("long"), F.lit(1000).cast("long"))))
    return F.date_trunc("millisecond", F.coalesce(from_iso, from_epoch))


_DAY_US = 86_400_000_000


def iso_text(ts) -> Column:
    """'yyyy-MM-ddTHH:mm:ss.SSSSSS' text of a timestamp in UTC, no zone.

    Built from epoch microseconds (the UTC day and the time of day), so the
    session's time zone plays no part.
    """
    us = F.unix_micros(_col(ts))
    days = F.floor(us / F.lit(_DAY_US))
    rem = us - days * F.lit(_DAY_US)
    return F.when(us.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        (rem / F.lit(3_600_000_000)).cast("long"),
        (rem / F.lit(60_000_000)).cast("long") % 60,
        (rem / F.lit(1_000_000)).cast("long") % 60,
        rem % 1_000_000,
    ))


def utc_date(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))
