"""Reports over the daily magnitude-bucket model and its rebuild from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import as_date
from tremor.operators import analytics, rollup
from tremor.plans import DEFAULT_END, DEFAULT_START
from tremor.schemas import MODEL_COLUMNS
from tremor.sources import tables
from tremor.sources.layers import Layers, append_rows, ensure, kept

# Shared DuckDB fragments: the UTC day of a stored instant and the magnitude bucket.
_DAY = "CAST(timezone('UTC', event_time) AS DATE)"
_BUCKET = "CASE WHEN mag < 3.5 THEN '<3.5' WHEN mag < 4.5 THEN '3.5-4.4' ELSE '>=4.5' END"


def daily_mag_buckets(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Daily counts and mean depth per magnitude bucket for measured events of a window."""
    return rollup.daily_buckets(tables.event_store(spark, root), start_date, end_date)


DAILY_MAG_BUCKETS_SQL = f"""
SELECT {_DAY} AS event_date, {_BUCKET} AS mag_bucket,
       COUNT(*)::BIGINT AS event_count,
       round(CAST(avg(depth_km) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_depth_km
FROM event_store
WHERE mag IS NOT NULL AND {_DAY} BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
GROUP BY 1, 2
"""


def rollup_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The daily model over every day of the raw layer in one job, written as a
    day-partitioned model table (in fresh layers under ``spark.checkpoint.dir``) and read
    back. A hot day is pre-reduced on every map task like any other day."""
    layers = Layers.scratch(spark)
    ensure(spark, layers)
    with kept(spark, layers, rollup.daily_buckets(tables.event_store(spark, root))) as rows:
        append_rows(spark, layers.model, rows)
    return spark.table(layers.model).select(*MODEL_COLUMNS)


ROLLUP_ALL_DAYS_SQL = f"""
SELECT {_DAY} AS event_date, {_BUCKET} AS mag_bucket,
       COUNT(*)::BIGINT AS event_count,
       round(CAST(avg(depth_km) AS DECIMAL(38,12)), 2)::DOUBLE AS avg_depth_km
FROM event_store WHERE mag IS NOT NULL
GROUP BY 1, 2
"""


def mag_bucket_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every measured stored event with its UTC day and magnitude bucket."""
    return rollup.label_buckets(tables.event_store(spark, root))


MAG_BUCKET_LABELS_SQL = f"""
SELECT id, {_DAY} AS event_date, mag, {_BUCKET} AS mag_bucket
FROM event_store WHERE mag IS NOT NULL
"""


def model_window_delete(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """The stored model without any row of the window (what the delete step leaves)."""
    model = tables.mag_rollup(spark, root)
    inside = F.col("event_date").between(F.lit(as_date(start_date)), F.lit(as_date(end_date)))
    return model.where(~inside)


MODEL_WINDOW_DELETE_SQL = """
SELECT * FROM mag_rollup
WHERE NOT (event_date BETWEEN DATE '2022-03-01' AND DATE '2022-03-31')
"""


def model_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Compare the stored model with a fresh rollup of the raw layer, group by group.

    Status: ``stale`` (stored only), ``missing`` (fresh only), ``match`` (equal counts and
    averages within 0.005 or both NULL) or ``changed``."""
    fresh = rollup.daily_buckets(tables.event_store(spark, root)).select(
        "event_date",
        "mag_bucket",
        F.col("event_count").alias("fresh_count"),
        F.col("avg_depth_km").alias("fresh_avg"),
    )
    stored = (
        tables.mag_rollup(spark, root)
        .groupBy("event_date", "mag_bucket")
        .agg(
            F.sum("event_count").cast("long").alias("stored_count"),
            F.count(F.lit(1)).alias("_n"),
            F.first("avg_depth_km").alias("_avg"),
        )
        .select(
            "event_date",
            "mag_bucket",
            "stored_count",
            F.when(F.col("_n") == 1, F.col("_avg")).alias("stored_avg"),
            F.lit(True).alias("_in_stored"),
        )
    )
    j = stored.join(fresh, ["event_date", "mag_bucket"], "full_outer")
    same_avg = (F.col("stored_avg").isNull() & F.col("fresh_avg").isNull()) | (
        F.abs(F.col("stored_avg") - F.col("fresh_avg")) < F.lit(0.005)
    )
    status = (
        F.when(F.col("fresh_count").isNull(), F.lit("stale"))
        .when(F.col("_in_stored").isNull(), F.lit("missing"))
        .when((F.col("stored_count") == F.col("fresh_count")) & F.coalesce(same_avg, F.lit(False)), F.lit("match"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        "event_date",
        "mag_bucket",
        "stored_count",
        "fresh_count",
        "stored_avg",
        "fresh_avg",
        status.alias("status"),
    )


MODEL_DRIFT_REPORT_SQL = f"""
WITH fresh AS (
  SELECT {_DAY} AS event_date, {_BUCKET} AS mag_bucket, COUNT(*)::BIGINT AS fresh_count,
         round(CAST(avg(depth_km) AS DECIMAL(38,12)), 2)::DOUBLE AS fresh_avg
  FROM event_store WHERE mag IS NOT NULL GROUP BY 1, 2),
stored AS (
  SELECT event_date, mag_bucket, SUM(event_count)::BIGINT AS stored_count,
         CASE WHEN COUNT(*) = 1 THEN MAX(avg_depth_km) END AS stored_avg
  FROM mag_rollup GROUP BY 1, 2)
SELECT COALESCE(s.event_date, f.event_date) AS event_date,
       COALESCE(s.mag_bucket, f.mag_bucket) AS mag_bucket,
       s.stored_count, f.fresh_count, s.stored_avg, f.fresh_avg,
       CASE WHEN f.fresh_count IS NULL THEN 'stale'
            WHEN s.stored_count IS NULL THEN 'missing'
            WHEN s.stored_count = f.fresh_count
                 AND ((s.stored_avg IS NULL AND f.fresh_avg IS NULL)
                      OR abs(s.stored_avg - f.fresh_avg) < 0.005) THEN 'match'
            ELSE 'changed' END AS status
FROM stored s FULL OUTER JOIN fresh f
  ON s.event_date = f.event_date AND s.mag_bucket = f.mag_bucket
"""


def daily_report_from_raw(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Rebuild a window's rollup from raw, then report daily totals, weighted depth and the
    seven-row rolling count, all from the rebuilt rollup."""
    model = rollup.daily_buckets(tables.event_store(spark, root), start_date, end_date)
    totals = analytics.daily_totals(model)
    return totals.select(
        "event_date",
        "total_events",
        "depth_weighted_avg_km",
        analytics.rolling_sum("total_events").alias("rolling_7d_events"),
    ).orderBy("event_date")


DAILY_REPORT_FROM_RAW_SQL = f"""
WITH m AS (
  SELECT {_DAY} AS event_date, {_BUCKET} AS mag_bucket, COUNT(*) AS n,
         round(CAST(avg(depth_km) AS DECIMAL(38,12)), 2)::DOUBLE AS a
  FROM event_store
  WHERE mag IS NOT NULL AND {_DAY} BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
  GROUP BY 1, 2),
d AS (
  SELECT event_date, SUM(n)::BIGINT AS total_events,
         round(CAST(SUM(a * n) / SUM(n) AS DECIMAL(38,12)), 2)::DOUBLE AS depth_weighted_avg_km
  FROM m GROUP BY 1)
SELECT event_date, total_events, depth_weighted_avg_km,
       (SUM(total_events) OVER (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))::BIGINT
         AS rolling_7d_events
FROM d ORDER BY event_date
"""


def bucket_mix_from_raw(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Per bucket of a window, straight from raw: events, days present and share of all."""
    model = rollup.daily_buckets(tables.event_store(spark, root), start_date, end_date)
    return analytics.bucket_mix(model)


BUCKET_MIX_FROM_RAW_SQL = f"""
WITH r AS (
  SELECT {_DAY} AS event_date, {_BUCKET} AS mag_bucket FROM event_store
  WHERE mag IS NOT NULL AND {_DAY} BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'),
b AS (
  SELECT mag_bucket, COUNT(*)::BIGINT AS events, COUNT(DISTINCT event_date)::BIGINT AS days_present
  FROM r GROUP BY 1)
SELECT mag_bucket, events, days_present,
       round(CAST(100.0 * events / SUM(events) OVER () AS DECIMAL(38,12)), 1)::DOUBLE AS pct_of_all_events
FROM b ORDER BY events DESC, mag_bucket
"""

__all__ = [
    "daily_mag_buckets",
    "rollup_all_days",
    "mag_bucket_labels",
    "model_window_delete",
    "model_drift_report",
    "daily_report_from_raw",
    "bucket_mix_from_raw",
]
