"""Event-time helpers for watermarks, time-range joins and deduplication."""

import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_interval

# A watermark delay long enough that no row is dropped as late, for replaying out-of-order history.
UNBOUNDED_LATENESS = datetime.timedelta(days=36_500)


def format_interval(duration: datetime.timedelta) -> str:
    """Format a duration as an interval string for watermarks and windows."""
    return f"{duration // datetime.timedelta(milliseconds=1)} milliseconds"


def fixed_duration(duration: datetime.timedelta) -> Column:
    """Return a fixed-length interval to add to timestamps. Unlike calendar days, it is unaffected by DST changes."""
    return make_interval(secs=lit(duration.total_seconds()).cast("decimal(18,6)"))


def follows_within(
    later: Column, earlier: Column, max_delay: datetime.timedelta
) -> Column:
    """Check that ``later`` is at most ``max_delay`` after ``earlier``, in a form that lets a join bound its state."""
    seconds_type = "decimal(20,6)"
    upper_bound = earlier.cast(seconds_type) + Decimal(
        max_delay // datetime.timedelta(microseconds=1)
    ).scaleb(-6)
    return (later >= earlier) & (later.cast(seconds_type) <= upper_bound)


def deduplicate_events(
    df: DataFrame, id_col: str, event_time_col: str, lateness: datetime.timedelta
) -> DataFrame:
    """Deduplicate by ID and event time, keeping each event in state only until the watermark passes it."""
    return df.withWatermark(event_time_col, format_interval(lateness)).dropDuplicates(
        [id_col, event_time_col]
    )
