"""Column-level helpers: pure ``Column -> Column`` expressions, all JVM-side."""

from ledgerflow.functions.columns import (
    day_start, extract_field, first_match, floor_to_schedule, iso_utc_text, next_scheduled_run,
    null_safe_differs, parse_iso_timestamp, parse_bookmark_time, safe_divide, shift_days,
    stamp_time,
)
from ledgerflow.functions.wire import encode_events
