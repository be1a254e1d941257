"""Validation and flattening of received features into the ten-column raw event shape.

A feature is loadable when it has an id, an origin time, a geometry and at least two
coordinates. Coordinates are ordered longitude, latitude, depth; the depth is optional.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.functions.columns import epoch_ms_to_ts, utc_day

# Defect names in the order they are checked; the first that applies is reported.
DEFECTS: tuple[str, ...] = ("missing_id", "missing_time", "missing_geometry", "short_coordinates")


def defect(
    id_col: Column | None = None,
    time_col: Column | None = None,
    geometry_col: Column | None = None,
    coords_col: Column | None = None,
) -> Column:
    """First defect of a feature, or NULL when it is loadable."""
    id_col = F.col("id") if id_col is None else id_col
    time_col = F.col("properties.time") if time_col is None else time_col
    geometry_col = F.col("geometry") if geometry_col is None else geometry_col
    coords_col = F.col("geometry.coordinates") if coords_col is None else coords_col
    return (
        F.when(id_col.isNull(), F.lit(DEFECTS[0]))
        .when(time_col.isNull(), F.lit(DEFECTS[1]))
        .when(geometry_col.isNull() | coords_col.isNull(), F.lit(DEFECTS[2]))
        .when(F.size(coords_col) < 2, F.lit(DEFECTS[3]))
    )


def is_valid() -> Column:
    """Loadable-feature predicate over the archived feature schema."""
    coords = F.col("geometry.coordinates")
    return (
        F.col("id").isNotNull()
        & F.col("properties.time").isNotNull()
        & F.col("geometry").isNotNull()
        & coords.isNotNull()
        & (F.size(coords) >= 2)
    )


def flat_columns(
    id_col: Column,
    time_ms: Column,
    updated_ms: Column,
    mag: Column,
    coords: Column,
    place: Column,
    type_: Column,
    status: Column,
) -> list[Column]:
    """The ten raw columns from feature parts. ``F.get`` returns NULL past the array end,
    so a two-element coordinate list gives a NULL depth instead of an error."""
    return [
        id_col.alias("id"),
        epoch_ms_to_ts(time_ms).alias("event_time"),
        epoch_ms_to_ts(updated_ms).alias("updated"),
        mag.cast("double").alias("mag"),
        F.get(coords, 2).alias("depth_km"),
        F.get(coords, 1).alias("latitude"),
        F.get(coords, 0).alias("longitude"),
        place.alias("place"),
        type_.alias("type"),
        status.alias("status"),
    ]


def flatten(features: DataFrame, keep: tuple[str, ...] = (), extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid features as raw rows. ``keep`` carries top-level columns (``batch_id``,
    ``received_at``); ``extra`` carries further properties such as ``felt``."""
    cols = flat_columns(
        F.col("id"),
        F.col("properties.time"),
        F.col("properties.updated"),
        F.col("properties.mag"),
        F.col("geometry.coordinates"),
        F.col("properties.place"),
        F.col("properties.type"),
        F.col("properties.status"),
    )
    cols += [F.col(k) for k in keep]
    cols += [F.col(f"properties.{e}").alias(e) for e in extra]
    return features.where(is_valid()).select(*cols)


def with_event_date(raw: DataFrame) -> DataFrame:
    """Add the partition column: the UTC day of ``event_time``."""
    return raw.withColumn("event_date", utc_day("event_time"))


def classify(features: DataFrame) -> DataFrame:
    """Every received feature with its first defect (NULL when loadable)."""
    return features.select(
        "id",
        "batch_id",
        "received_at",
        epoch_ms_to_ts(F.col("properties.time")).alias("event_time"),
        defect().alias("reason"),
    )


def split_quarantine(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable raw rows, quarantined features with their reason)."""
    bad = features.where(~F.coalesce(is_valid(), F.lit(False))).withColumn("reason", defect())
    return flatten(features), bad


def reason_counts(classified: DataFrame) -> DataFrame:
    """Rows per defect, ``loadable`` for rows without one."""
    return classified.groupBy(F.coalesce("reason", F.lit("loadable")).alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )
