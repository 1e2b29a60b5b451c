"""Column expressions built only from Spark's own functions, so they stay in generated code."""

from tributary.functions.text import (
    empty_to_null,
    strict_double,
    strict_int,
)
from tributary.functions.times import (
    hour_of_day_utc,
    iso_instant_seconds,
    millis_to_timestamp,
    month_of_text_datetime,
    parse_text_datetime,
)

__all__ = [
    "empty_to_null",
    "strict_double",
    "strict_int",
    "hour_of_day_utc",
    "iso_instant_seconds",
    "millis_to_timestamp",
    "month_of_text_datetime",
    "parse_text_datetime",
]
