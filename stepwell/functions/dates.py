"""Date arithmetic on dates and UTC `timestamp_ntz` values.

`date_trunc`, `date_format` and `timestampdiff` convert through the session time zone, so daylight saving transitions
shift their results. This module uses date and interval operations instead.
"""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepwell.functions.columns import ColumnOrName, column
from stepwell.functions.text import empty_to_null

EPOCH = dt.date(1970, 1, 1)

MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

# Date formats accepted in uploads: 2026-01-31, 2026-01-31T23:59:59.5+01:00, 01/31/2026 and Jan 31 2026.
_YEAR = r"(?!0000)\d{4}"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
ISO_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"
ISO_TIME = rf"\A{_YEAR}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(?:\.\d+)?(?:Z|([+-]{_HOUR_MINUTE}))?\z"
MONTH_FIRST_DATE = rf"\A(\d\d)/(\d\d)/({_YEAR})\z"
NAMED_MONTH_DATE = rf"\A(?:{'|'.join(MONTHS)}) (\d\d?) ({_YEAR})\z"


def week_start_date(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(column(timestamp).cast("date"), "week")


def timestamp_ntz_literal(value: dt.date | dt.datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`. A plain cast would give session-local time."""
    return timestamp_ntz_literal(EPOCH) + F.unix_micros(timestamp) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def from_utc_ntz(timestamp: ColumnOrName) -> Column:
    """Invert `to_utc_ntz`. Watermarks require a time-zone-aware timestamp."""
    return F.timestamp_micros(
        microseconds_between(timestamp_ntz_literal(EPOCH), timestamp)
    )


def microseconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return ((column(end) - column(start)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return microseconds_between(start, end) / 1e6


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return microseconds_between(start, end) / 3.6e9


def time_bucket(timestamp: ColumnOrName, width: dt.timedelta) -> Column:
    """Return the index of the timestamp's fixed-width time bucket. Indexes never decrease over time."""
    return F.floor(
        (column(timestamp) - timestamp_ntz_literal(EPOCH)).cast("bigint")
        / width.total_seconds()
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid yyyy-MM-dd date, or return null. A plain cast would also accept 2026 and 2026-1-5T."""
    return F.when(column(text).rlike(ISO_DATE), column(text).try_cast("date"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse the entire string as a UTC date. Return null unless it is a valid date in an accepted format."""
    text = column(text)
    utc_offset = empty_to_null(F.regexp_extract(text, ISO_TIME, 1)).cast(
        "interval hour to minute"
    )
    utc_time = F.substring(text, 1, 19).try_cast("timestamp_ntz") - F.coalesce(
        utc_offset, F.lit(dt.timedelta())
    )
    named_month_date = F.concat_ws(
        "-",
        F.regexp_extract(text, NAMED_MONTH_DATE, 2),
        F.array_position(F.lit(MONTHS), F.substring(text, 1, 3)).cast("string"),
        F.regexp_extract(text, NAMED_MONTH_DATE, 1),
    )
    iso_text = (
        F.when(text.rlike(ISO_DATE), text)
        .when(
            text.rlike(MONTH_FIRST_DATE),
            F.regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2"),
        )
        .when(text.rlike(ISO_TIME), utc_time.cast("date").cast("string"))
        .when(text.rlike(NAMED_MONTH_DATE), named_month_date)
    )
    return iso_text.try_cast("date")


def week_key(text: ColumnOrName) -> Column:
    """Normalize a date to its week's Monday as yyyy-MM-dd. Other strings, such as W7, are kept as week labels."""
    return F.coalesce(week_start_date(parse_date(text)).cast("string"), text)
