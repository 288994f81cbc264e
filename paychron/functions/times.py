"""UTC calendar arithmetic on epoch offsets, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_MAX_EPOCH_MILLIS = (2**63 - 1) // 1000


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_epoch_micros(epoch_micros: int | None) -> datetime | None:
    return (
        None
        if epoch_micros is None
        else datetime.fromtimestamp(0, UTC) + epoch_micros * MICROSECOND
    )


def from_millis(column_name: str) -> Column:
    """Convert epoch milliseconds to a timestamp, or return null if out of range."""
    millis = F.col(column_name)
    return F.timestamp_millis(
        F.when(millis.between(-_MAX_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), millis)
    )


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to `timestamp`. Interval arithmetic would follow daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and `timestamp`."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(period)))
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Format the UTC month as yyyy-MM."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss.SSS in UTC, truncated to milliseconds."""
    # The JSON writer is the only formatter that accepts an explicit time zone.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS"}
    return F.get(F.split(F.to_json(F.array(timestamp), options), '"'), 1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / to_micros(SECOND)


def start_of_day(timestamp: datetime) -> datetime:
    return timestamp.astimezone(UTC).replace(hour=0, minute=0, second=0, microsecond=0)


def months_before(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months, keeping the time and clamping the day to the end of the month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - months, 12)
    last_day = timestamp.replace(year=year, month=month + 1, day=1) - DAY
    return last_day.replace(day=min(timestamp.day, last_day.day))
