"""Date and time expressions. Timestamps are timezone-naive UTC, so the session time zone has no effect."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp resolution.
ONE_MICROSECOND = timedelta(microseconds=1)

_EPOCH = datetime(1970, 1, 1)
# Buckets start at a midnight earlier than any event, so bucket indices are never negative.
_BUCKET_ORIGIN = datetime(1, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Parquet data skipping does not work on it; that needs a date or number."""
    return F.lit(dt.isoformat()).cast("timestamp_ntz")


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def midnight(day: date) -> datetime:
    """Return the start of the given day."""
    return datetime.combine(day, time.min)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def epoch_seconds(ts: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return (ts - timestamp(_EPOCH)).cast("long")


def time_bucket(ts: Column, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. ``width`` must be a whole number of seconds."""
    seconds = (ts - timestamp(_BUCKET_ORIGIN)).cast("long")
    return F.floor(seconds / int(width.total_seconds()))


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyymmdd string of exactly eight digits, or return null if it is not a valid date."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))
