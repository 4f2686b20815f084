"""Column expressions used by the operators.  All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from tidewater.functions.events import (
    event_time, event_day, week_start, month_start, month_text, day_text,
    kept_condition, is_kept, is_loadable, file_hour, file_day, row_hash,
)
from tidewater.functions.periods import period_is_valid, period_kind

__all__ = [
    "event_time", "event_day", "week_start", "month_start", "month_text", "day_text",
    "kept_condition", "is_kept", "is_loadable", "file_hour", "file_day", "row_hash",
    "period_is_valid", "period_kind",
]
