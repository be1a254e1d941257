"""Analyst queries over the stored daily model, each for an inclusive date window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tremor.operators import analytics
from tremor.plans import DEFAULT_END, DEFAULT_START
from tremor.sources import tables

_WINDOW = "event_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'"


def _model(spark: SparkSession, root: str, start_date, end_date) -> DataFrame:
    return analytics.model_window(tables.mag_rollup(spark, root), start_date, end_date)


def daily_totals_weighted_depth(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Per day: total events and the count-weighted depth of the stored bucket means."""
    return analytics.daily_totals(_model(spark, root, start_date, end_date))


DAILY_TOTALS_WEIGHTED_DEPTH_SQL = f"""
SELECT event_date, SUM(event_count)::BIGINT AS total_events,
       round(CAST(SUM(avg_depth_km * event_count) / SUM(event_count) AS DECIMAL(38,12)), 2)::DOUBLE
         AS depth_weighted_avg_km
FROM mag_rollup WHERE {_WINDOW}
GROUP BY event_date ORDER BY event_date
"""


def bucket_mix(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Per bucket: events, days present and share of all events in the window."""
    return analytics.bucket_mix(_model(spark, root, start_date, end_date))


BUCKET_MIX_SQL = f"""
SELECT mag_bucket, SUM(event_count)::BIGINT AS events,
       COUNT(DISTINCT event_date)::BIGINT AS days_present,
       round(CAST(100.0 * SUM(event_count) / SUM(SUM(event_count)) OVER () AS DECIMAL(38,12)), 1)::DOUBLE
         AS pct_of_all_events
FROM mag_rollup WHERE {_WINDOW}
GROUP BY mag_bucket ORDER BY events DESC, mag_bucket
"""


def daily_event_series(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """One event total per day of the window that has model rows."""
    return analytics.daily_series(_model(spark, root, start_date, end_date))


DAILY_EVENT_SERIES_SQL = f"""
SELECT event_date, SUM(event_count)::BIGINT AS events
FROM mag_rollup WHERE {_WINDOW}
GROUP BY event_date ORDER BY event_date
"""


def rolling_7row_events(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Daily totals with the sum over each day row and the six dated rows before it."""
    series = analytics.daily_series(_model(spark, root, start_date, end_date))
    return analytics.rolling_events(series)


ROLLING_7ROW_EVENTS_SQL = f"""
WITH daily AS (
  SELECT event_date, SUM(event_count) AS events FROM mag_rollup
  WHERE {_WINDOW} GROUP BY event_date)
SELECT event_date, events::BIGINT AS events,
       (SUM(events) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::BIGINT
         AS rolling_7d_events
FROM daily ORDER BY event_date
"""
