"""Reports on received features: flattening, validation, scoping and per-run summaries."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import as_date, day_start_ms
from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.operators.scope import Scope, run_scope_predicate, validate_runs
from tremor.plans import DEFAULT_END, DEFAULT_START
from tremor.schemas import RAW_COLUMNS
from tremor.sources import tables
from tremor.sources.layers import work_folder

log = logging.getLogger(__name__)

# DuckDB statement of a valid feature flattened to the ten raw columns.
_FLAT = """
SELECT id,
       timezone('UTC', epoch_ms(properties."time")) AS event_time,
       timezone('UTC', epoch_ms(properties.updated)) AS updated,
       properties.mag AS mag,
       CASE WHEN len(geometry.coordinates) >= 3 THEN geometry.coordinates[3] END AS depth_km,
       geometry.coordinates[2] AS latitude,
       geometry.coordinates[1] AS longitude,
       properties.place AS place, properties."type" AS "type", properties.status AS status
FROM quake_features
WHERE id IS NOT NULL AND properties."time" IS NOT NULL AND geometry IS NOT NULL
  AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) >= 2
"""
_MARCH = (
    "event_time >= TIMESTAMPTZ '2022-03-01 00:00:00+00' AND event_time < TIMESTAMPTZ '2022-04-01 00:00:00+00'"
)


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return feat.flatten(tables.features(spark, root))


def feature_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Every loadable received feature in the ten-column raw shape, repeats kept."""
    return _flat(spark, root)


FEATURE_FLATTEN_SQL = _FLAT


def feature_validation_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every received feature with its first defect (NULL when loadable).

    The split is written to ``out`` (default: a fresh folder under ``spark.checkpoint.dir``):
    ``loadable`` holds the flattened loadable rows, ``quarantine`` the rejected features with
    their reason, and ``reason_counts`` the count per reason, which is also logged. The
    returned frame is the classification itself."""
    received = tables.features(spark, root)
    classified = feat.classify(received)
    if out is None:
        out = work_folder(spark, "quarantine")
    loadable, bad = feat.split_quarantine(received)
    loadable.write.mode("overwrite").parquet(f"{out}/loadable")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = feat.reason_counts(classified)
    counts.write.mode("overwrite").parquet(f"{out}/reason_counts")
    for r in spark.read.parquet(f"{out}/reason_counts").collect():
        log.info("features %s: %d", r["reason"], r["rows"])
    return classified


FEATURE_VALIDATION_QUARANTINE_SQL = """
SELECT id, batch_id, received_at,
       timezone('UTC', epoch_ms(properties."time")) AS event_time,
       CASE WHEN id IS NULL THEN 'missing_id'
            WHEN properties IS NULL OR properties."time" IS NULL THEN 'missing_time'
            WHEN geometry IS NULL OR geometry.coordinates IS NULL THEN 'missing_geometry'
            WHEN len(geometry.coordinates) < 2 THEN 'short_coordinates' END AS reason
FROM quake_features
"""


def received_between(start, end) -> Column:
    """Received features of an inclusive range of UTC days, stated on the stored milliseconds so
    that the bounds reach the Parquet scan."""
    time = F.col("properties.time")
    return (time >= day_start_ms(start)) & (time < day_start_ms(as_date(end) + dt.timedelta(days=1)))


def scope_date_filter(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Flattened features whose origin time lies in an inclusive range of UTC days."""
    return feat.flatten(tables.features(spark, root).where(received_between(start_date, end_date)))


SCOPE_DATE_FILTER_SQL = f"SELECT * FROM ({_FLAT}) WHERE {_MARCH}"


def scope_magnitude_filter(spark: SparkSession, root: str, min_magnitude: float = 3.0) -> DataFrame:
    """Flattened features at or above a minimum magnitude (NULL magnitudes dropped)."""
    return _flat(spark, root).where(F.col("mag") >= F.lit(float(min_magnitude)))


SCOPE_MAGNITUDE_FILTER_SQL = f"SELECT * FROM ({_FLAT}) WHERE mag >= 3.0"


def scope_bbox_filter(
    spark: SparkSession,
    root: str,
    min_latitude: float = 32.0,
    max_latitude: float = 42.0,
    min_longitude: float = -125.0,
    max_longitude: float = -114.0,
) -> DataFrame:
    """Flattened features inside a latitude/longitude rectangle, edges included."""
    s = Scope(DEFAULT_START, DEFAULT_END, 0.0, min_latitude, max_latitude, min_longitude, max_longitude)
    return _flat(spark, root).where(s.box())


SCOPE_BBOX_FILTER_SQL = (
    f"SELECT * FROM ({_FLAT}) WHERE latitude BETWEEN 32.0 AND 42.0 AND longitude BETWEEN -125.0 AND -114.0"
)


def scope_default_filter(
    spark: SparkSession, root: str, start_date=DEFAULT_START, end_date=DEFAULT_END
) -> DataFrame:
    """Flattened features inside the full default scope: dates, magnitude 3.0+ and the box."""
    received = tables.features(spark, root).where(received_between(start_date, end_date))
    return feat.flatten(received).where(Scope(start_date, end_date).predicate())


SCOPE_DEFAULT_FILTER_SQL = (
    f"SELECT * FROM ({_FLAT}) WHERE {_MARCH} AND mag >= 3.0 "
    "AND latitude BETWEEN 32.0 AND 42.0 AND longitude BETWEEN -125.0 AND -114.0"
)


def run_scope_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every requested run with its first problem (NULL and valid when runnable)."""
    return validate_runs(tables.run_scopes(spark, root))


RUN_SCOPE_VALIDATION_SQL = """
WITH p AS (
  SELECT run_id, mode,
         CASE WHEN page_limit NOT BETWEEN 1 AND 20000 THEN 'page_limit'
              WHEN start_date > end_date THEN 'date_order'
              WHEN min_latitude > max_latitude THEN 'latitude_order'
              WHEN min_longitude > max_longitude THEN 'longitude_order'
              WHEN min_magnitude IS NULL THEN 'magnitude_missing' END AS problem
  FROM run_scopes)
SELECT run_id, mode, problem IS NULL AS valid, problem FROM p
"""


def _runs_for_join(spark: SparkSession, root: str) -> DataFrame:
    return tables.run_scopes(spark, root).select(
        "run_id",
        "start_date",
        "end_date",
        "min_magnitude",
        "min_latitude",
        "max_latitude",
        "min_longitude",
        "max_longitude",
    )


def run_scope_membership(spark: SparkSession, root: str) -> DataFrame:
    """Received features of each run that satisfy that run's own scope.

    The run table is tiny next to the features (one row per run), but it grows with the
    number of runs, so the join is left to the planner: adaptive execution broadcasts it
    when its measured size allows."""
    flat = feat.flatten(tables.features(spark, root), keep=("batch_id",))
    runs = _runs_for_join(spark, root)
    j = flat.join(runs, flat["batch_id"] == runs["run_id"])
    return j.where(run_scope_predicate()).select("run_id", "id", "event_time", "updated", "mag")


RUN_SCOPE_MEMBERSHIP_SQL = """
SELECT r.run_id, f.id,
       timezone('UTC', epoch_ms(f.properties."time")) AS event_time,
       timezone('UTC', epoch_ms(f.properties.updated)) AS updated,
       f.properties.mag AS mag
FROM quake_features f JOIN run_scopes r ON f.batch_id = r.run_id
WHERE f.id IS NOT NULL AND f.properties."time" IS NOT NULL AND f.geometry IS NOT NULL
  AND f.geometry.coordinates IS NOT NULL AND len(f.geometry.coordinates) >= 2
  AND f.properties."time" >= epoch_ms(CAST(r.start_date AS TIMESTAMP))
  AND f.properties."time" < epoch_ms(CAST(r.end_date + 1 AS TIMESTAMP))
  AND f.properties.mag >= r.min_magnitude
  AND f.geometry.coordinates[2] BETWEEN r.min_latitude AND r.max_latitude
  AND f.geometry.coordinates[1] BETWEEN r.min_longitude AND r.max_longitude
"""


def run_fetch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per requested run: features received, valid, inside its own scope, and distinct ids
    among those. Features are reduced per run before meeting the run table."""
    received = tables.features(spark, root)
    runs = _runs_for_join(spark, root)
    counts = received.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(feat.is_valid(), 1)).alias("valid"),
    )
    flat = feat.flatten(received, keep=("batch_id",))
    scoped = (
        flat.join(runs, flat["batch_id"] == runs["run_id"])
        .where(run_scope_predicate())
        # The join leaves a run in one task; deal it anew, so that a large one is spread.
        .repartition("run_id", "id")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("in_scope"), F.count_distinct("id").alias("distinct_ids"))
    )
    all_runs = tables.run_scopes(spark, root).select("run_id")
    out = all_runs.join(counts, all_runs["run_id"] == counts["batch_id"], "left").join(
        scoped, "run_id", "left"
    )
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("received", "valid", "in_scope", "distinct_ids")],
    )


RUN_FETCH_SUMMARY_SQL = """
WITH v AS (
  SELECT batch_id, id, properties."time" AS t, properties.mag AS mag,
         geometry.coordinates[2] AS lat, geometry.coordinates[1] AS lon,
         (id IS NOT NULL AND properties."time" IS NOT NULL AND geometry IS NOT NULL
          AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) >= 2) AS ok
  FROM quake_features),
c AS (
  SELECT batch_id, COUNT(*) AS received, COUNT(*) FILTER (WHERE ok) AS valid FROM v GROUP BY 1),
s AS (
  SELECT r.run_id, COUNT(*) AS in_scope, COUNT(DISTINCT v.id) AS distinct_ids
  FROM v JOIN run_scopes r ON v.batch_id = r.run_id
  WHERE v.ok AND v.t >= epoch_ms(CAST(r.start_date AS TIMESTAMP))
    AND v.t < epoch_ms(CAST(r.end_date + 1 AS TIMESTAMP))
    AND v.mag >= r.min_magnitude
    AND v.lat BETWEEN r.min_latitude AND r.max_latitude
    AND v.lon BETWEEN r.min_longitude AND r.max_longitude
  GROUP BY 1)
SELECT r.run_id, COALESCE(c.received, 0)::BIGINT AS received, COALESCE(c.valid, 0)::BIGINT AS valid,
       COALESCE(s.in_scope, 0)::BIGINT AS in_scope, COALESCE(s.distinct_ids, 0)::BIGINT AS distinct_ids
FROM run_scopes r LEFT JOIN c ON c.batch_id = r.run_id LEFT JOIN s ON s.run_id = r.run_id
"""


def batch_latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """The received batch reduced to the newest revision per event id."""
    return revisions.latest_per_key(_flat(spark, root).select(*RAW_COLUMNS))

