"""Time parsing and bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 edit time: milliseconds, then 'Z' or an offset of hours with optional minutes, no colon.
ISO_MILLIS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}([0-9]{2})?)$"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

# Invoice date text such as 12/1/2010 8:26: month/day with one or two digits, 24-hour clock.
TEXT_DATETIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
TEXT_DATETIME_FORMAT = "M/d/yyyy H:mm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant_seconds(c: str | Column) -> Column:
    """ISO-8601 text with milliseconds and a zone to an instant truncated to whole seconds.

    Text in any other shape (a ``+02:00`` offset, no milliseconds, empty) gives NULL
    instead of failing the stream.
    """
    t = _col(c)
    ts = F.try_to_timestamp(t, F.lit(ISO_MILLIS_FORMAT))
    return F.when(t.rlike(ISO_MILLIS_PATTERN), F.date_trunc("second", ts))


def millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds exactly."""
    return F.timestamp_millis(_col(c))


def parse_text_datetime(c: str | Column) -> Column:
    """``M/d/yyyy H:mm`` text to a timestamp in the session time zone; bad or impossible dates give NULL."""
    t = _col(c)
    return F.when(
        t.rlike(TEXT_DATETIME_PATTERN),
        F.try_to_timestamp(t, F.lit(TEXT_DATETIME_FORMAT)),
    )


def text_datetime_utc(c: str | Column) -> Column:
    """``M/d/yyyy H:mm`` text, written in UTC, to an instant; bad or impossible dates give NULL."""
    t = _col(c)
    zoned = F.concat(t, F.lit(" Z"))
    return F.when(t.rlike(TEXT_DATETIME_PATTERN), F.try_to_timestamp(zoned, F.lit(f"{TEXT_DATETIME_FORMAT} X")))


def month_of_text_datetime(c: str | Column) -> Column:
    """``yyyy-MM`` of an ``M/d/yyyy H:mm`` date text, NULL when the text is not a real date and time.

    Parsing and formatting both use the session time zone, so the month is the one written.
    """
    return F.date_format(parse_text_datetime(c), "yyyy-MM")


def hour_of_day_utc(ts: str | Column) -> Column:
    """Hour of day (0-23) of an instant in UTC, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_instant(ts: str | Column) -> Column:
    """The instant of a time without a zone that is written in UTC."""
    return F.concat(_col(ts).cast("string"), F.lit("Z")).cast("timestamp")


def utc_period(ts: str | Column, unit: str) -> Column:
    """First instant of the ``hour``, ``day`` or ``month`` of an instant in the UTC calendar."""
    seconds = F.unix_seconds(_col(ts))
    if unit == "hour":
        return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    return F.timestamp_seconds(F.unix_date(F.trunc(day, "month") if unit == "month" else day).cast("long") * 86400)
