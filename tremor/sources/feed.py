"""A Spark data source that reads the seismic event feed over HTTP, in parallel.

``spark.read.format("quake_feed")`` with the run scope as options returns flat raw rows. The
scope's date window is cut into one input partition per UTC day, and every partition pages
through its day on an executor: offset 1, then forward by the page size, stopping after a short
or empty page. An event exactly on a midnight boundary is kept only by the day it starts, so it
appears once. A page that is not JSON, lacks a ``features`` array, or holds a feature without
id, time or geometry, or with fewer than two coordinates, fails the read before any row of the
load is written.

The magnitude and box are sent to the feed and re-applied by callers with ``Scope``; this
source only trims to each slice's half-open time range.

Options: ``url`` (feed endpoint), ``start_date``, ``end_date`` (inclusive, ``YYYY-MM-DD``),
``min_magnitude``, ``min_latitude``, ``max_latitude``, ``min_longitude``, ``max_longitude``,
``page_limit`` (1..20000, default 20000) and ``timeout`` seconds (default 120).

This module only imports the standard library and PySpark, and is shipped to Python workers
by value, so executors need no installed package.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA_DDL = (
    "id string, event_time timestamp, updated timestamp, mag double, depth_km double, "
    "latitude double, longitude double, place string, type string, status string"
)
MAX_PAGE_LIMIT = 20_000
UTC = dt.timezone.utc


class FeedError(RuntimeError):
    """A page or feature the loader cannot accept."""


class DaySlice(InputPartition):
    """One UTC day of the scope: ``[start_ms, end_ms)``."""

    def __init__(self, start_ms: int, end_ms: int):
        super().__init__((start_ms, end_ms))
        self.start_ms = start_ms
        self.end_ms = end_ms


def _ms_to_ts(ms):
    if ms is None:
        return None
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def _iso(ms: int) -> str:
    return _ms_to_ts(ms).strftime("%Y-%m-%dT%H:%M:%S")


def flatten_feature(f: dict) -> tuple:
    """One feature to the ten raw columns; raises ``FeedError`` on a defect."""
    props = f.get("properties") or {}
    geometry = f.get("geometry")
    coords = geometry.get("coordinates") if isinstance(geometry, dict) else None
    if f.get("id") is None:
        raise FeedError("feature without id")
    if props.get("time") is None:
        raise FeedError(f"feature {f.get('id')} without time")
    if not isinstance(coords, list) or len(coords) < 2:
        raise FeedError(f"feature {f.get('id')} without a point")
    mag = props.get("mag")
    return (
        str(f["id"]),
        _ms_to_ts(int(props["time"])),
        _ms_to_ts(None if props.get("updated") is None else int(props["updated"])),
        None if mag is None else float(mag),
        float(coords[2]) if len(coords) > 2 and coords[2] is not None else None,
        None if coords[1] is None else float(coords[1]),
        None if coords[0] is None else float(coords[0]),
        props.get("place"),
        props.get("type"),
        props.get("status"),
    )


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.start = dt.date.fromisoformat(self.options["start_date"])
        self.end = dt.date.fromisoformat(self.options["end_date"])
        self.limit = int(self.options.get("page_limit", MAX_PAGE_LIMIT))
        if not 1 <= self.limit <= MAX_PAGE_LIMIT:
            raise FeedError(f"page_limit must be between 1 and {MAX_PAGE_LIMIT}")
        if self.start > self.end:
            raise FeedError("start_date is after end_date")

    def partitions(self) -> list[DaySlice]:
        days = (self.end - self.start).days + 1
        out = []
        for i in range(days):
            d = self.start + dt.timedelta(days=i)
            start = int(dt.datetime(d.year, d.month, d.day, tzinfo=UTC).timestamp() * 1000)
            out.append(DaySlice(start, start + 86_400_000))
        return out

    def params(self, part: DaySlice, offset: int) -> dict:
        p = {
            "format": "geojson",
            "orderby": "time-asc",
            "starttime": _iso(part.start_ms),
            "endtime": _iso(part.end_ms),
            "limit": str(self.limit),
            "offset": str(offset),
        }
        for key, name in (
            ("min_magnitude", "minmagnitude"),
            ("min_latitude", "minlatitude"),
            ("max_latitude", "maxlatitude"),
            ("min_longitude", "minlongitude"),
            ("max_longitude", "maxlongitude"),
        ):
            if self.options.get(key) is not None:
                p[name] = self.options[key]
        return p

    def fetch(self, params: dict) -> str:
        """One page of the feed as text."""
        url = self.options["url"] + "?" + urllib.parse.urlencode(params)
        with urllib.request.urlopen(url, timeout=float(self.options.get("timeout", 120))) as r:
            return r.read().decode("utf-8")

    def read(self, partition: DaySlice) -> Iterator[tuple]:
        offset = 1
        while True:
            text = self.fetch(self.params(partition, offset))
            try:
                page = json.loads(text)
            except ValueError as e:
                raise FeedError(f"page at offset {offset} is not JSON") from e
            features = page.get("features") if isinstance(page, dict) else None
            if not isinstance(features, list):
                raise FeedError(f"page at offset {offset} has no features array")
            for f in features:
                row = flatten_feature(f)
                t = int(f["properties"]["time"])
                if partition.start_ms <= t < partition.end_ms:
                    yield row
            if len(features) < self.limit:
                return
            offset += self.limit


class FeedDataSource(DataSource):
    """``format("quake_feed")``: the scoped event feed, one partition per UTC day."""

    @classmethod
    def name(cls) -> str:
        return "quake_feed"

    def schema(self) -> str:
        return SCHEMA_DDL

    def reader(self, schema) -> FeedReader:
        return FeedReader(self.options)


def register(spark) -> None:
    """Make ``spark.read.format("quake_feed")`` available in this session."""
    spark.dataSource.register(FeedDataSource)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
