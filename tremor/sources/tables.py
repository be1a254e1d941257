"""Readers for the archived feed, the raw layer and the model stored as Parquet.

Each table lives at ``<root>/<name>.parquet`` (a file or a directory of files, possibly
partitioned). Reads always pass the declared schema, so scans never infer.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tremor.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table under ``root`` with its declared schema."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature received from the feed, one row per delivery."""
    return read_table(spark, root, "quake_features")


def event_store(spark: SparkSession, root: str) -> DataFrame:
    """The stored raw layer, one row per stored revision, with its ``event_date``."""
    return read_table(spark, root, "event_store")


def mag_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The stored daily magnitude-bucket model."""
    return read_table(spark, root, "mag_rollup")


def run_scopes(spark: SparkSession, root: str) -> DataFrame:
    """One row per requested load run with its scope."""
    return read_table(spark, root, "run_scopes")


def feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per recorded page response of the feed."""
    return read_table(spark, root, "feed_pages")


def later_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page responses recorded since the feed began to change its format."""
    return read_table(spark, root, "later_pages")


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one named table as a stream of its files. A table kept as a single local file is
    streamed from its folder, restricted to that file name."""
    path = table_path(root, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(root)
    return reader.parquet(path)
