"""Analyst questions answered from the daily model.

All of them start from model rows (``event_date, mag_bucket, event_count, avg_depth_km``) that
are already filtered to a window. The model holds at most one row per day and bucket, so the
single-partition windows below (the global share and the seven-row frame) run over a few
thousand rows at most, whatever the size of the raw layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremor.functions.columns import as_date, round_half_up

ROLLING_ROWS = 7


def model_window(model: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Model rows with ``start <= event_date <= end`` (a partition filter on a stored model)."""
    return model.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def daily_totals(model: DataFrame) -> DataFrame:
    """Per day: total events and the count-weighted mean of the stored (rounded) bucket means.
    A NULL mean drops out of the numerator only."""
    n = F.col("event_count")
    weighted = F.sum(F.when(F.col("avg_depth_km").isNotNull(), F.col("avg_depth_km") * n))
    return (
        model.groupBy("event_date")
        .agg(F.sum(n).alias("total_events"), weighted.alias("_w"))
        .select(
            "event_date",
            F.col("total_events").cast("long").alias("total_events"),
            round_half_up(F.try_divide(F.col("_w"), F.col("total_events")), 2).alias("depth_weighted_avg_km"),
        )
        .orderBy("event_date")
    )


def bucket_mix(model: DataFrame) -> DataFrame:
    """Per bucket: events, distinct days, and the share of all events (1 decimal).

    The share's denominator is a window over the whole aggregate, which holds one row per
    bucket label, so the single window partition is bounded by the number of labels."""
    per_bucket = model.groupBy("mag_bucket").agg(
        F.sum("event_count").cast("long").alias("events"),
        F.count_distinct("event_date").cast("long").alias("days_present"),
    )
    return share_of_total(per_bucket)


def share_of_total(per_bucket: DataFrame) -> DataFrame:
    """Add ``pct_of_all_events`` to per-bucket counts and order by volume, ties by label."""
    everything = F.sum("events").over(Window.partitionBy())
    return per_bucket.select(
        "mag_bucket",
        "events",
        "days_present",
        round_half_up(F.try_divide(F.lit(100.0) * F.col("events"), everything), 1).alias(
            "pct_of_all_events"
        ),
    ).orderBy(F.desc("events"), F.asc("mag_bucket"))


def daily_series(model: DataFrame) -> DataFrame:
    """One event total per day that has model rows."""
    return (
        model.groupBy("event_date")
        .agg(F.sum("event_count").cast("long").alias("events"))
        .orderBy("event_date")
    )


def rolling_events(series: DataFrame, rows: int = ROLLING_ROWS) -> DataFrame:
    """Sum over each day row and the ``rows - 1`` dated rows before it (a row frame, not a
    calendar range: gaps make it span more days). The input is one row per day."""
    return series.select(
        "event_date",
        "events",
        rolling_sum("events", rows).alias("rolling_7d_events"),
    ).orderBy("event_date")


def rolling_sum(col: str, rows: int = ROLLING_ROWS) -> Column:
    """Sum of ``col`` over the current day row and the ``rows - 1`` rows before it."""
    w = Window.orderBy("event_date").rowsBetween(-(rows - 1), Window.currentRow)
    return F.sum(col).over(w).cast("long")
