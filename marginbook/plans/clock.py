"""Run timestamp helpers. Plans take a ``clock`` argument instead of Spark's current time, so runs are reproducible."""

from datetime import UTC, datetime, timedelta

# Run timestamps are naive UTC datetimes. This is the as-of time for jobs that take no clock.
REPORTING_CLOCK = datetime(2024, 8, 1)

LOCAL_OFFSET = timedelta(hours=3)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def to_load_timestamp(clock: datetime) -> datetime:
    """Convert a UTC run timestamp to the local time used by all ``loaddate`` columns."""
    return clock + LOCAL_OFFSET
