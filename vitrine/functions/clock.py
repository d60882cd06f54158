"""TIMESTAMP_NTZ arithmetic. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp column to TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"{_EPOCH} + unix_micros({timestamp_col}) * INTERVAL '0.000001' SECOND"
    )


def week_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the Monday of its calendar week."""
    return F.expr(f"trunc(date({timestamp_col}), 'week')")
