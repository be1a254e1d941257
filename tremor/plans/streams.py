"""Streaming jobs run against a folder of archived tables, to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tremor.plans.merge import ARRIVALS_CTE, LATEST_ORDER_SQL
from tremor.schemas import STORED_RAW_COLUMNS
from tremor.sources import layers as lay
from tremor.sources import tables
from tremor.streaming import alerts, arrivals, counts, upserts


def stream_feature_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer after streaming every received feature into it, starting from the
    stored raw layer; invalid features go to a quarantine folder beside the layers."""
    layers = lay.Layers.scratch(spark, raw_from=tables.table_path(root, "event_store"))
    lay.ensure(spark, layers)
    checkpoint = os.path.join(layers.location, "_stream", "checkpoint")
    upserts.run(spark, tables.stream_table(spark, root, "quake_features"), layers, checkpoint)
    return lay.rows(spark, layers, layers.raw).select(*STORED_RAW_COLUMNS)


def stream_upsert_restart(spark: SparkSession, root: str, periods: int = 2) -> DataFrame:
    """The raw layer after a streaming merge in arrival order that stopped after some ``periods`` of
    the archive and was started again from its recorded progress. It equals that of a merge without
    a stop, and each refused feature lies in the quarantine once."""
    layers = lay.Layers.scratch(spark, raw_from=tables.table_path(root, "event_store"))
    lay.ensure(spark, layers)
    folder = os.path.join(layers.location, "_stream")
    received = tables.features(spark, root)
    upserts.replay(spark, received, layers, folder, periods=periods)
    upserts.replay(spark, received, layers, folder)
    return lay.rows(spark, layers, layers.raw).select(*STORED_RAW_COLUMNS)


def stream_strong_event_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert per event that ever reached magnitude 4.5, from the first row that did, after
    streaming every received feature in arrival order."""
    folder = lay.work_folder(spark)
    output, checkpoint = os.path.join(folder, "alerts"), os.path.join(folder, "checkpoint")
    arrivals.replay(
        spark,
        tables.features(spark, root),
        os.path.join(folder, "landing"),
        lambda stream: alerts.run(stream, output, checkpoint),
    )
    return spark.read.parquet(output).select(*alerts.ALERT_COLUMNS)


STREAM_STRONG_EVENT_ALERTS_SQL = f"""
WITH {ARRIVALS_CTE}
SELECT id, received_at AS alerted_at, event_time, mag, place FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, {LATEST_ORDER_SQL}) AS rn
  FROM rv WHERE mag >= 4.5)
WHERE rn = 1
"""


def stream_daily_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily magnitude-bucket counts after streaming the whole raw layer."""
    folder = lay.work_folder(spark)
    output = os.path.join(folder, "daily_bucket_counts")
    counts.run(spark, tables.stream_table(spark, root, "event_store"), output, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(output)


STREAM_DAILY_BUCKET_COUNTS_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CASE WHEN mag < 3.5 THEN '<3.5' WHEN mag < 4.5 THEN '3.5-4.4' ELSE '>=4.5' END AS mag_bucket,
       COUNT(*)::BIGINT AS event_count, SUM(depth_km) AS depth_sum, COUNT(depth_km)::BIGINT AS depth_n
FROM event_store WHERE mag IS NOT NULL GROUP BY 1, 2
"""
