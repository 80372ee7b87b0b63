"""Arithmetic on local wall-clock timestamps.

Source timestamps have no time zone. Spark's ``date_trunc`` and ``timestampdiff`` would convert them through the session
time zone and shift those in a daylight-saving gap. These expressions give the same result in any session time zone.
"""

from datetime import date, datetime

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def local_time(moment: datetime | date | None) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal, or a typed null for ``None``."""
    return (
        f"TIMESTAMP_NTZ '{moment.isoformat()}'"
        if moment
        else "CAST(NULL AS timestamp_ntz)"
    )


def truncate_to_month(time_expr: str) -> str:
    """Return SQL that truncates a timestamp or date to the first day of its month."""
    return f"trunc(date({time_expr}), 'month')"


def truncate_to_hour(time_expr: str) -> str:
    """Return SQL that truncates a timestamp to the hour."""
    return f"(CAST(date({time_expr}) AS timestamp_ntz) + make_dt_interval(0, hour({time_expr})))"


def seconds_between(start: str, end: str) -> str:
    """Return SQL for the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return f"CAST({end} - {start} AS decimal(20,6))"


def time_bucket(time_expr: str, bucket_seconds: int) -> str:
    """Return SQL for a timestamp's bucket index, using fixed-width buckets of ``bucket_seconds``."""
    return f"(CAST({time_expr} - {_ORIGIN} AS bigint) DIV {bucket_seconds})"
