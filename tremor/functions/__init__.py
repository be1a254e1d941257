"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from tremor.functions.columns import (
    BUCKET_EDGES,
    BUCKET_LABELS,
    day_start,
    epoch_ms_to_ts,
    mag_bucket,
    round_half_up,
    utc_day,
    utc_day_range,
)

__all__ = [
    "BUCKET_EDGES",
    "BUCKET_LABELS",
    "day_start",
    "epoch_ms_to_ts",
    "mag_bucket",
    "round_half_up",
    "utc_day",
    "utc_day_range",
]
