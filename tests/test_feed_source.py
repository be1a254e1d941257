"""The feed data source pages every day slice, keeps boundary events once, gives the same rows
for any page size, and fails on a bad page. The feed is a fake served from memory; the events
below are made up for the test."""

import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle

from tremor.sources import feed

UTC = dt.timezone.utc
DAY0 = int(dt.datetime(2022, 3, 1, tzinfo=UTC).timestamp() * 1000)


def _event(i, t_ms, coords=(-118.0, 35.0, 5.0)):
    return {"type": "Feature", "id": f"ev{i}",
            "properties": {"time": t_ms, "updated": t_ms + 1000, "mag": 3.0 + i / 10, "place": "p",
                           "type": "earthquake", "status": "reviewed"},
            "geometry": {"type": "Point", "coordinates": list(coords)}}


EVENTS = [
    _event(1, DAY0 + 5),
    _event(2, DAY0 + 3_600_000),
    _event(3, DAY0 + 86_400_000),  # exactly midnight: served by both days, kept once
    _event(4, DAY0 + 86_400_000 + 7),
    _event(5, DAY0 + 2 * 86_400_000 - 1),
    _event(6, DAY0 + 2 * 86_400_000 + 1, coords=(-120.0, 36.0)),
]


class FakeReader(feed.FeedReader):
    """Serves pages from EVENTS, both slice ends inclusive as the live feed does."""

    def fetch(self, params):
        if self.options.get("broken") == params["offset"]:
            return '{"features": ['
        start = dt.datetime.fromisoformat(params["starttime"]).replace(tzinfo=UTC).timestamp() * 1000
        end = dt.datetime.fromisoformat(params["endtime"]).replace(tzinfo=UTC).timestamp() * 1000
        inside = [e for e in EVENTS if start <= e["properties"]["time"] <= end]
        o, n = int(params["offset"]), int(params["limit"])
        return json.dumps({"type": "FeatureCollection", "features": inside[o - 1 : o - 1 + n]})


class FakeFeed(feed.FeedDataSource):
    @classmethod
    def name(cls):
        return "fake_quake_feed"

    def reader(self, schema):
        return FakeReader(self.options)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _read(spark, **opts):
    spark.dataSource.register(FakeFeed)
    r = spark.read.format("fake_quake_feed").option("url", "memory:").option("start_date", "2022-03-01")
    r = r.option("end_date", "2022-03-03")
    for k, v in opts.items():
        r = r.option(k, v)
    return r.load()


@pytest.mark.parametrize("limit", ["1", "2", "3", "20000"])
def test_every_event_once_for_any_page_size(spark, limit):
    df = _read(spark, page_limit=limit)
    assert df.rdd.getNumPartitions() == 3
    got = sorted(r["id"] for r in df.collect())
    assert got == [f"ev{i}" for i in range(1, 7)]
    row = {r["id"]: r for r in df.collect()}["ev6"]
    assert row["depth_km"] is None and row["latitude"] == 36.0 and row["longitude"] == -120.0


def test_bad_page_fails_the_read(spark):
    with pytest.raises(Exception):
        _read(spark, page_limit="1", broken="2").collect()


def test_page_limit_is_checked(spark):
    with pytest.raises(Exception):
        _read(spark, page_limit="0").collect()
