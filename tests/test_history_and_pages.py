"""Past states from the revision history, and pages at any depth."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck, rows_of_duck, rows_of_spark, same_rows
from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.plans import aftershocks, history, profile
from tremor.schemas import RAW_COLUMNS, STORED_RAW_SCHEMA
from tremor.sources import layers as lay
from tremor.sources import tables


@pytest.mark.parametrize("instant", [dt.datetime(2022, 4, 1, tzinfo=dt.timezone.utc), dt.datetime(2030, 1, 1)])
def test_a_past_state_equals_a_replay_up_to_then(spark, instant):
    rows = feat.flatten(tables.features(spark, data_dir("odd")), keep=("received_at",))
    then = history.as_of(history.accepted_revisions(rows), instant)
    early = rows.where(F.col("received_at") <= F.lit(instant))
    replayed = revisions.replay(early, revisions.arrival_order(), RAW_COLUMNS)
    assert then.count() > 0
    key = ("id", "updated")
    assert same_rows(rows_of_spark(then.select(*key)), rows_of_spark(replayed.select(*key))) == (True, "")


@pytest.mark.parametrize("offset,limit", [(1, 5), (1, 0), (300, 7), (4000, 3), (4570, 50), (10**7, 5)])
def test_deep_pages_hold_the_right_positions(spark, offset, limit):
    root = data_dir("odd")
    page = rows_of_spark(profile.time_ordered_page(spark, root, offset, limit).select("position", "event_time", "id"))
    sql = profile.TIME_ORDERED_PAGE_SQL.replace("BETWEEN 1 AND 20000", f"BETWEEN {offset} AND {offset + limit - 1}")
    assert same_rows(page, rows_of_duck(duck(root), f"SELECT position, event_time, id FROM ({sql})")) == (True, "")


def test_pages_with_undated_and_simultaneous_events(spark, tmp_path):
    noon = dt.datetime(2022, 1, 1, 12, tzinfo=dt.timezone.utc)
    times = [None] * 3 + [noon] * 5 + [noon + dt.timedelta(days=1)] * 2
    rows = [(f"e{i}", t, *[None] * 9) for i, t in enumerate(times)]
    spark.createDataFrame(rows, STORED_RAW_SCHEMA).write.parquet(str(tmp_path / "event_store.parquet"))
    for offset in range(1, 12):
        page = profile.time_ordered_page(spark, str(tmp_path), offset, 2).orderBy("position").collect()
        assert [(r["position"], r["id"]) for r in page] == [(i + 1, f"e{i}") for i in range(offset - 1, min(offset + 1, 10))]


def test_aftershocks_across_the_date_line_and_in_turn(spark):
    start = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)

    def event(id, hours, mag, lat, lon):
        return (id, start + dt.timedelta(hours=hours), None, mag, None, lat, lon, None, None, None, start.date())

    rows = [
        event("main", 0, 7.0, 0.0, 179.9),
        event("across", 5, 5.0, 0.0, -179.9),
        event("across", 5, 5.0, 0.0, -179.9),
        event("second", 6, 4.0, 0.0, -179.5),  # within reach of both: belongs to the stronger one
        event("before", -1, 3.0, 0.0, 179.9),
        event("far", 1, 3.0, 10.0, 179.9),
        event("equal", 0, 7.0, 0.0, 179.9),
        event("unmeasured", 1, None, 0.0, 179.9),
    ]
    found = aftershocks.aftershocks(spark, spark.createDataFrame(rows, STORED_RAW_SCHEMA), lay.work_folder(spark))
    assert sorted((r["id"], r["main_id"] or "") for r in found.collect()) == [
        ("across", "equal"),
        ("across", "equal"),
        ("before", ""),
        ("equal", ""),
        ("far", ""),
        ("main", ""),
        ("second", "equal"),
    ]
    assert aftershocks.aftershocks(
        spark, spark.createDataFrame([], STORED_RAW_SCHEMA), os.path.join(lay.work_folder(spark), "none")
    ).count() == 0
