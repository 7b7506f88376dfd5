"""Date and wall-clock timestamp helpers, all independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    hour,
    lit,
    month,
    regexp_substr,
    rpad,
    substring,
    timestamp_add,
    timestamp_diff,
    translate,
    unix_date,
    when,
    year,
)

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

DATE_PATTERN = rf"\A{_DATE}\z"
TIMESTAMP_PATTERN = rf"\A{_DATE}(?:\z|{_TIME_OF_DAY}(?={_ZONE}?\z))"

EPOCH = datetime(1970, 1, 1)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(moment: datetime) -> Column:
    return lit(moment.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def parse_time(text: Column) -> Column:
    """Parse an ISO date or timestamp as `timestamp_ntz`, ignoring any zone offset. Return null if invalid."""
    return regexp_substr(text, lit(TIMESTAMP_PATTERN)).try_cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse the date part of an ISO date or timestamp, ignoring any zone offset. Return null if invalid."""
    return parse_time(text).cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format. Return null if invalid."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def iso_time(moment: Column) -> Column:
    """Format a timestamp as ISO 8601 (`2025-09-24T00:05:00`), adding six fractional digits only if non-zero."""
    text = translate(moment.cast("string"), " ", "T")
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def iso_month(moment: Column) -> Column:
    """Format a date or timestamp as `yyyy-MM`."""
    return substring(moment.cast("date").cast("string"), 1, len("yyyy-MM"))


def to_epoch_micros(moment: Column) -> Column:
    return timestamp_diff("MICROSECOND", timestamp_literal(EPOCH), moment)


def hour_number(moment: Column) -> Column:
    return day_number(moment) * 24 + hour(moment)


def hour_of_number(number: Column) -> Column:
    return timestamp_add("HOUR", number, timestamp_literal(EPOCH))


def day_number(moment: Column) -> Column:
    return unix_date(moment.cast("date"))


def from_epoch_days(number: Column) -> Column:
    return date_from_unix_date(number)


def week_number(moment: Column) -> Column:
    """Return the week index since the epoch. Weeks start on Monday, and epoch day 0 was a Thursday."""
    return floor((day_number(moment) + 3) / 7).cast("int")


def week_of_number(number: Column) -> Column:
    return from_epoch_days(number * 7 - 3)


def month_number(moment: Column) -> Column:
    return (year(moment) - EPOCH.year) * 12 + month(moment) - 1


def month_of_number(number: Column) -> Column:
    return add_months(date_literal(EPOCH.date()), number)
