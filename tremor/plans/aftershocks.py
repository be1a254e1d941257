"""Tell mainshocks from aftershocks by a window in space and time that grows with the magnitude.

An event belongs to the strongest other event whose window holds it. Windows are looked up by
magnitude classes, strongest first. In each class, mainshocks are entered in all cells of a grid that
their windows overlap and meet the events of a cell in an equi-join. An event that finds its mainshock
leaves the search, so a swarm is settled by the strongest shocks over it and its many weak events are
never compared with one another.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.sources import layers as lay
from tremor.sources import tables

EARTH_RADIUS_KM = 6371.0
SECONDS_PER_DAY = 86_400.0
CLASSES_PER_MAGNITUDE = 2
EVENT = ("id", "event_time", "mag", "latitude", "longitude")
AXES = ("x", "y", "z")


def reach_km(mag: Column) -> Column:
    """How far from a mainshock its aftershocks lie."""
    return F.pow(F.lit(10.0), F.lit(0.1238) * mag + F.lit(0.983))


def reach_days(mag: Column) -> Column:
    """How long after a mainshock its aftershocks come."""
    strong = F.pow(F.lit(10.0), F.lit(0.032) * mag + F.lit(2.7389))
    return F.when(mag >= 6.5, strong).otherwise(F.pow(F.lit(10.0), F.lit(0.5409) * mag - F.lit(0.547)))


def _placed(events: DataFrame) -> DataFrame:
    """Measured events, repeats counted, with their time in seconds and their point in space. Between
    points a straight line takes the place of the arc, so poles and the date line need no care."""
    lat, lon, r = F.radians("latitude"), F.radians("longitude"), F.lit(EARTH_RADIUS_KM)
    return (
        events.where(F.col("mag").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy(*EVENT)
        .agg(F.count(F.lit(1)).cast("int").alias("copies"))
        .select(
            *EVENT,
            "copies",
            (F.unix_micros("event_time") / F.lit(1e6)).alias("t"),
            (r * F.cos(lat) * F.cos(lon)).alias("x"),
            (r * F.cos(lat) * F.sin(lon)).alias("y"),
            (r * F.sin(lat)).alias("z"),
        )
    )


def _mainshocks(events: DataFrame, km: float, seconds: float) -> DataFrame:
    """``events`` in every cell (``km`` wide and ``seconds`` long) that their windows overlap."""
    arc = F.least(reach_km(F.col("mag")), F.lit(math.pi * EARTH_RADIUS_KM))
    mains = events.select(
        F.col("id").alias("main_id"),
        F.col("mag").alias("main_mag"),
        F.col("t").alias("main_t"),
        (F.col("t") + reach_days(F.col("mag")) * F.lit(SECONDS_PER_DAY)).alias("main_end"),
        (F.lit(2 * EARTH_RADIUS_KM) * F.sin(arc / F.lit(2 * EARTH_RADIUS_KM))).alias("line"),
        *[F.col(a).alias(f"main_{a}") for a in AXES],
    )
    for a in AXES:
        low, high = F.col(f"main_{a}") - F.col("line"), F.col(f"main_{a}") + F.col("line")
        mains = mains.withColumn(f"cell_{a}", F.explode(F.sequence(F.floor(low / km), F.floor(high / km))))
    spans = F.sequence(F.floor(F.col("main_t") / seconds), F.floor(F.col("main_end") / seconds))
    return mains.withColumn("cell_t", F.explode(spans))


def _strongest_in_class(waiting: DataFrame, mains: DataFrame, km: float, seconds: float) -> DataFrame:
    """``waiting`` events with ``main``, the strongest of ``mains`` over them, or NULL."""
    cells = [f"cell_{a}" for a in (*AXES, "t")]
    placed = waiting.select(
        "*",
        *[F.floor(F.col(a) / km).alias(f"cell_{a}") for a in AXES],
        F.floor(F.col("t") / seconds).alias("cell_t"),
    )
    apart = sum((F.pow(F.col(a) - F.col(f"main_{a}"), 2) for a in AXES), F.lit(0.0))
    pairs = placed.alias("e").join(_mainshocks(mains, km, seconds).alias("m"), cells).where(
        (F.col("main_mag") > F.col("mag"))
        & (F.col("main_id") != F.col("id"))
        & F.col("t").between(F.col("main_t"), F.col("main_end"))
        & (apart <= F.pow("line", 2))
    )
    best = F.min(F.struct((-F.col("main_mag")).alias("weakness"), "main_t", "main_id", "main_mag"))
    found = pairs.groupBy(*EVENT).agg(best.alias("main"))
    return waiting.join(found, list(EVENT), "left")


def aftershocks(spark: SparkSession, events: DataFrame, folder: str) -> DataFrame:
    """Every measured event of ``events`` (stored raw rows), repeats kept, with the id and magnitude of
    the mainshock that it follows, NULL for a mainshock. Each class is written below ``folder``, so the
    next one starts from a stored table."""
    path = os.path.join(folder, "placed")
    strength = F.floor(F.col("mag") * CLASSES_PER_MAGNITUDE)
    _placed(events).withColumn("strength", strength).write.parquet(path)
    placed = spark.read.parquet(path)
    classes = sorted((r[0] for r in placed.select("strength").distinct().collect()), reverse=True)
    columns = ["id", "event_time", "mag", "copies", "main.main_id", "main.main_mag"]
    done, waiting = [], placed
    for c in classes:
        top = F.lit((c + 1) / CLASSES_PER_MAGNITUDE)
        km, days = spark.range(1).select(4 * reach_km(top), 2 * reach_days(top)).first()
        mains = placed.where(F.col("strength") == c)
        path = os.path.join(folder, f"class{c}")
        # Stronger events than this class have no mainshock left to find, nor has any settled one.
        searched = _strongest_in_class(waiting, mains, km, days * SECONDS_PER_DAY)
        searched.withColumn("settled", F.col("main").isNotNull() | (F.col("strength") >= c + 1)).write.partitionBy(
            "settled"
        ).parquet(path)
        result = spark.read.schema(searched.schema.add("settled", "boolean")).parquet(path)
        done.append(result.where("settled").select(*columns))
        waiting = result.where("not settled").drop("main", "settled")
    out = waiting.select("id", "event_time", "mag", "copies", F.lit(None).cast("string").alias("main_id"), F.lit(None).cast("double").alias("main_mag"))
    for part in done:
        out = out.unionByName(part)
    return out.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies", "copy")


def aftershock_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw layer as mainshocks and aftershocks."""
    return aftershocks(spark, tables.event_store(spark, root), lay.work_folder(spark))


# Compares all pairs, so it suits small tables only.
AFTERSHOCK_CATALOG_SQL = """
WITH e AS (
  SELECT row_number() OVER () AS n, id, event_time, mag, radians(latitude) AS lat, radians(longitude) AS lon
  FROM event_store WHERE mag IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
m AS (
  SELECT *, pow(10, 0.1238 * mag + 0.983) AS km,
         CASE WHEN mag >= 6.5 THEN pow(10, 0.032 * mag + 2.7389) ELSE pow(10, 0.5409 * mag - 0.547) END AS days
  FROM e),
pairs AS (
  SELECT a.n, m.id AS main_id, m.mag AS main_mag,
         row_number() OVER (PARTITION BY a.n ORDER BY m.mag DESC, m.event_time, m.id) AS i
  FROM e a JOIN m ON m.mag > a.mag AND m.id <> a.id AND a.event_time >= m.event_time
    AND epoch_us(a.event_time) - epoch_us(m.event_time) <= m.days * 86400000000
    AND 2 * 6371 * asin(sqrt(least(1, pow(sin((a.lat - m.lat) / 2), 2)
          + cos(a.lat) * cos(m.lat) * pow(sin((a.lon - m.lon) / 2), 2)))) <= m.km)
SELECT e.id, e.event_time, e.mag, p.main_id, p.main_mag FROM e LEFT JOIN pairs p ON p.n = e.n AND p.i = 1
"""
