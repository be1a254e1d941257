"""Scalar column expressions: time conversion, UTC days, magnitude buckets and rounding.

Timestamps are UTC instants. Spark's ``to_date`` follows the session time zone, so the UTC
calendar day is computed from the epoch microseconds instead; the result is the same in any
session zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000
EPOCH = dt.date(1970, 1, 1)

# Magnitude bucket edges and labels of the daily model: below 3.5, from 3.5 to below 4.5,
# and 4.5 or more. Buckets are half-open, so 4.45 falls in "3.5-4.4".
BUCKET_EDGES: tuple[float, ...] = (3.5, 4.5)
BUCKET_LABELS: tuple[str, ...] = ("<3.5", "3.5-4.4", ">=4.5")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant; NULL stays NULL."""
    return F.timestamp_millis(_col(ms))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_of_ms(ms: Column | str) -> Column:
    """UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / F.lit(MILLIS_PER_DAY)).cast("int"))


def day_start(d: dt.date | str) -> Column:
    """Timestamp literal for 00:00 UTC of a day (constant-folded, so it reaches Parquet)."""
    days = (as_date(d) - EPOCH).days
    return F.timestamp_micros(F.lit(days * MICROS_PER_DAY))


def day_start_ms(d: dt.date | str) -> int:
    """Epoch milliseconds of 00:00 UTC of a day."""
    return (as_date(d) - EPOCH).days * MILLIS_PER_DAY


def utc_day_range(ts: Column | str, start: dt.date | str, end: dt.date | str) -> Column:
    """``start 00:00 UTC <= ts < (end + 1 day) 00:00 UTC``: the inclusive day window as a
    half-open instant range. Stated on the raw timestamp so Parquet row groups are skipped."""
    upper = as_date(end) + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= day_start(start)) & (c < day_start(upper))


def mag_bucket(
    mag: Column | str,
    edges: Sequence[float] = BUCKET_EDGES,
    labels: Sequence[str] = BUCKET_LABELS,
) -> Column:
    """Label a magnitude by half-open buckets: ``labels[i]`` when ``mag < edges[i]``, the last
    label otherwise. NULL magnitudes must be filtered before, or they get the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need exactly one more label than edges")
    m = _col(mag)
    expr = F.when(m < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(m < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round with halves away from zero, through a decimal so that floating-point noise from
    summation order does not flip a rounding decision."""
    return F.round(_col(x).cast("decimal(38,12)"), places).cast("double")
