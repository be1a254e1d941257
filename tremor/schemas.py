"""Fixed schemas of the feed input, the raw layer and the daily model.

Schemas are explicit, never inferred: a scan with a declared schema skips footer sampling on
thousands of files and keeps column pruning exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feature properties read from the feed, and the point geometry (longitude, latitude, depth).
PROPERTIES = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("felt", T.LongType()),
        T.StructField("net", T.StringType()),
        T.StructField("magType", T.StringType()),
        T.StructField("sig", T.LongType()),
        T.StructField("tsunami", T.LongType()),
    ]
)
GEOMETRY = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
    ]
)

# One received feature per row, as archived from the feed.
FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("properties", PROPERTIES),
        T.StructField("geometry", GEOMETRY),
    ]
)

# The features array of a page body, limited to the keys the loader reads.
PAGE_FEATURES_DDL = (
    "array<struct<id: string, "
    "properties: struct<time: bigint, updated: bigint, mag: double, place: string, "
    "type: string, status: string, felt: bigint>, "
    "geometry: struct<coordinates: array<double>>>>"
)

# Raw layer: the latest known revision of each event.
RAW_COLUMNS: tuple[str, ...] = (
    "id",
    "event_time",
    "updated",
    "mag",
    "depth_km",
    "latitude",
    "longitude",
    "place",
    "type",
    "status",
)
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("updated", T.TimestampType()),
        T.StructField("mag", T.DoubleType()),
        T.StructField("depth_km", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("place", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
# The stored raw layer adds the partition column: the UTC day of event_time.
STORED_RAW_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
STORED_RAW_COLUMNS: tuple[str, ...] = RAW_COLUMNS + ("event_date",)

# Daily model: one row per non-empty (day, magnitude bucket).
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("mag_bucket", T.StringType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("avg_depth_km", T.DoubleType()),
    ]
)
MODEL_COLUMNS: tuple[str, ...] = tuple(f.name for f in MODEL_SCHEMA.fields)

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("mode", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("min_magnitude", T.DoubleType()),
        T.StructField("min_latitude", T.DoubleType()),
        T.StructField("max_latitude", T.DoubleType()),
        T.StructField("min_longitude", T.DoubleType()),
        T.StructField("max_longitude", T.DoubleType()),
        T.StructField("page_limit", T.LongType()),
        T.StructField("reset", T.BooleanType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("slice_start", T.TimestampType()),
        T.StructField("slice_end", T.TimestampType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.LongType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "quake_features": FEATURE_SCHEMA,
    "event_store": STORED_RAW_SCHEMA,
    "mag_rollup": MODEL_SCHEMA,
    "run_scopes": RUN_SCHEMA,
    "feed_pages": PAGE_SCHEMA,
    "later_pages": PAGE_SCHEMA,
}

# The feed serves at most this many features per page.
MAX_PAGE_LIMIT = 20_000
