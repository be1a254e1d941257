"""Streams in arrival order: files in any order, stops at any point, and alerts raised once."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.plans import loads
from tremor.schemas import FEATURE_SCHEMA, STORED_RAW_COLUMNS
from tremor.sources import layers as lay
from tremor.streaming import alerts, arrivals, upserts

DAY0 = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)


def feature(id, day, updated, mag=3.0, place="here", time=0):
    """A made-up feature that arrived ``day`` days after the first."""
    properties = {"time": time, "updated": updated, "mag": mag, "place": place}
    return (id, 1, DAY0 + dt.timedelta(days=day), properties, {"coordinates": [1.0, 2.0, 3.0]})


# The first revision of "late" has no version, so it stays for ever, but only if it is read first.
RECEIVED = [
    feature("late", 0, None, place="first"),
    feature("late", 40, 5, place="second"),
    feature("moved", 1, 1),
    feature("moved", 45, 9, time=86_400_000 * 3),
    feature("moved", 90, 4, mag=6.0),
    feature("grown", 2, 1, mag=4.4),
    feature("grown", 50, 2, mag=4.5, place="alerted"),
    feature("grown", 95, 3, mag=5.5),
    feature(None, 3, 1),
    feature(None, 91, 1),
]


@pytest.fixture
def archive(spark):
    """The features in files whose modification times run against their arrival."""
    folder = os.path.join(lay.work_folder(spark), "archive")
    for row in sorted(RECEIVED, key=lambda r: r[2], reverse=True):
        spark.createDataFrame([row], FEATURE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(FEATURE_SCHEMA).parquet(folder)


def stored(spark, layers):
    return sorted(map(tuple, lay.rows(spark, layers, layers.raw).select(*STORED_RAW_COLUMNS).collect()))


def expected(spark):
    rows = feat.with_event_date(feat.flatten(spark.createDataFrame(RECEIVED, FEATURE_SCHEMA), keep=("received_at",)))
    return sorted(map(tuple, revisions.replay(rows, revisions.arrival_order()).collect()))


@pytest.mark.parametrize("stop", ["between periods", "before the write", "before the days are replaced", "after the write"])
def test_a_stopped_merge_continues_without_loss(spark, archive, monkeypatch, stop):
    layers = lay.Layers.scratch(spark)
    lay.ensure(spark, layers)
    folder = os.path.join(layers.location, "_stream")
    if stop == "between periods":
        assert upserts.replay(spark, archive, layers, folder, every_days=30, periods=2) == 1
    else:
        merge, calls = loads.merge_into_raw, []

        def interrupted(*args, **options):
            calls.append(1)
            if len(calls) < 2:
                return merge(*args, **options)
            if stop == "after the write":
                merge(*args, **options)
            elif stop == "before the days are replaced":
                merge(*args, **options, apply=False)
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(loads, "merge_into_raw", interrupted)
            with pytest.raises(Exception, match="stopped"):
                upserts.replay(spark, archive, layers, folder, every_days=30)
    assert upserts.replay(spark, archive, layers, folder, every_days=30) == 0
    assert stored(spark, layers) == expected(spark)
    quarantine = spark.read.parquet(os.path.join(folder, "checkpoint-quarantine"))
    assert quarantine.count() == 2


@pytest.mark.parametrize("every_days", [30, 1000])
def test_alerts_do_not_depend_on_batches_or_restarts(spark, archive, every_days):
    folder = lay.work_folder(spark)
    out, checkpoint, landing = (os.path.join(folder, n) for n in ("alerts", "checkpoint", "landing"))
    consume = lambda stream: alerts.run(stream, out, checkpoint)
    arrivals.replay(spark, archive, landing, consume, every_days, periods=1)
    arrivals.replay(spark, archive, landing, consume, every_days)
    arrivals.replay(spark, archive, landing, consume, every_days)
    found = spark.read.parquet(out).select("id", "mag", "place", F.unix_seconds("alerted_at")).collect()
    day = lambda n: int((DAY0 + dt.timedelta(days=n)).timestamp())
    assert sorted(map(tuple, found)) == [("grown", 4.5, "alerted", day(50)), ("moved", 6.0, "here", day(90))]


def test_a_long_archive_takes_few_micro_batches(spark):
    rows = [feature(f"event-{n}", 30 * n, 1) for n in range(12)]
    archive = spark.createDataFrame(rows, FEATURE_SCHEMA)
    folder, seen = lay.work_folder(spark), []

    def consume(stream):
        landed = spark.read.schema(FEATURE_SCHEMA).parquet(os.path.join(folder, "period-*"))
        seen.append(sorted(int(r["id"].split("-")[1]) for r in landed.select("id").collect()))

    assert arrivals.replay(spark, archive, folder, consume, every_days=30, periods=3) == 9
    assert arrivals.replay(spark, archive, folder, consume, every_days=30) == 0
    assert [len(ids) for ids in seen] == [1, 2, 3, 3, 6, 12]
    assert all(ids == list(range(len(ids))) for ids in seen)
