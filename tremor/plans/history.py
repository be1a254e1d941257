"""Every accepted revision of each event, with the time span in which it was the current one.

The raw layer keeps only the latest state. The history answers what it held at any past instant, for
example to repeat a report as it was published.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.plans.merge import ARRIVALS_CTE, LATEST_ORDER_SQL
from tremor.schemas import RAW_COLUMNS
from tremor.sources import layers as lay
from tremor.sources import tables

HISTORY_COLUMNS: tuple[str, ...] = (*RAW_COLUMNS, "valid_from", "valid_to")


def accepted_revisions(rows: DataFrame) -> DataFrame:
    """The revisions that the strictly-newer rule accepts when ``rows`` (raw columns and
    ``received_at``) arrive in turn, each valid from its arrival until the next accepted one.

    Deliveries that repeat a version can't be accepted, so only the first arrival of each version is
    kept, which happens before the shuffle. What is put in order per event is its distinct versions."""
    versions = (
        rows.groupBy("id", "updated")
        .agg(revisions.first_arrived().alias("r"))
        .select("id", "updated", *[f"r.{c}" for c in (*RAW_COLUMNS[1:], "received_at") if c != "updated"])
    )
    arrivals = Window.partitionBy("id").orderBy("received_at", F.col("updated").desc_nulls_last())
    earlier = arrivals.rowsBetween(Window.unboundedPreceding, -1)
    # An event that starts without a version can never be revised.
    newer = F.first("updated").over(arrivals).isNotNull() & (F.col("updated") > F.max("updated").over(earlier))
    accepted = versions.withColumn("_accepted", (F.row_number().over(arrivals) == 1) | newer).where("_accepted")
    return accepted.select(
        *RAW_COLUMNS,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(arrivals).alias("valid_to"),
    )


def write_history(history: DataFrame, path: str) -> None:
    """Store a history with its current rows apart, so that reading the present skips the past."""
    history.withColumn("current", F.col("valid_to").isNull()).write.partitionBy("current").parquet(path)


def as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The raw layer as it was at ``instant``, one row per event known by then."""
    t = F.lit(instant)
    return history.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))).select(
        *RAW_COLUMNS
    )


def event_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history of all received features."""
    path = os.path.join(lay.work_folder(spark), "event_history")
    rows = feat.flatten(tables.features(spark, root), keep=("received_at",))
    write_history(accepted_revisions(rows), path)
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


EVENT_REVISION_HISTORY_SQL = f"""
WITH {ARRIVALS_CTE},
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, {LATEST_ORDER_SQL}) AS i FROM rv),
a AS (
  SELECT * FROM (
    SELECT *, first_value(updated) OVER (PARTITION BY id ORDER BY i) AS opening,
           MAX(updated) OVER (PARTITION BY id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM n)
  WHERE i = 1 OR (opening IS NOT NULL AND updated > newest))
SELECT id, event_time, updated, mag, depth_km, latitude, longitude, place, "type", status,
       received_at AS valid_from, lead(received_at) OVER (PARTITION BY id ORDER BY i) AS valid_to
FROM a
"""
