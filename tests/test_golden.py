"""Small hand-built cases with known answers: rollup, analyst queries, merge rules, flatten,
scope edges and paging. All rows below are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tremor.functions.columns import utc_day
from tremor.operators import analytics, features, revisions
from tremor.schemas import FEATURE_SCHEMA, PAGE_SCHEMA, STORED_RAW_COLUMNS, STORED_RAW_SCHEMA
from tremor.sources import pages as pg

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


RAW = [
    ("r01", "2018-04-30 23:59:59.999", 4.0, 1.0),
    ("r02", "2018-05-01 00:00:00", 3.0, 10.0),
    ("r03", "2018-05-01 12:00:00", 3.49, None),
    ("r04", "2018-05-01 13:00:00", 3.5, 4.0),
    ("r05", "2018-05-01 23:59:59.999", 4.45, 7.0),
    ("r06", "2018-05-02 06:00:00", 4.5, None),
    ("r07", "2018-05-02 07:00:00", 3.2, 8.0),
    ("r08", "2018-05-03 08:00:00", None, 5.0),
    ("r09", "2018-05-04 09:00:00", 5.1, None),
    ("r10", "2018-05-10 10:00:00", 3.1, -1.5),
    ("r11", "2018-05-11 11:00:00", 3.3, 2.346),
    ("r12", "2018-05-12 12:00:00", 3.9, 3.0),
    ("r13", "2018-05-20 13:00:00", 3.0, 6.0),
    ("r14", "2018-05-31 23:59:59.999", 3.4, 9.0),
    ("r15", "2018-06-01 00:00:00", 4.0, 1.0),
]

MODEL = [
    (dt.date(2018, 5, 1), "<3.5", 2, 10.0),
    (dt.date(2018, 5, 1), "3.5-4.4", 2, 5.5),
    (dt.date(2018, 5, 2), "<3.5", 1, 8.0),
    (dt.date(2018, 5, 2), ">=4.5", 1, None),
    (dt.date(2018, 5, 4), ">=4.5", 1, None),
    (dt.date(2018, 5, 10), "<3.5", 1, -1.5),
    (dt.date(2018, 5, 11), "<3.5", 1, 2.35),
    (dt.date(2018, 5, 12), "3.5-4.4", 1, 3.0),
    (dt.date(2018, 5, 20), "<3.5", 1, 6.0),
    (dt.date(2018, 5, 31), "<3.5", 1, 9.0),
]


def raw_df(spark, rows=RAW):
    data = [
        (i, ts(t), None, m, d, 35.0, -118.0, None, None, None, utc_day_py(ts(t))) for i, t, m, d in rows
    ]
    return spark.createDataFrame(data, STORED_RAW_SCHEMA)


def utc_day_py(t):
    return t.astimezone(UTC).date()


def model_df(spark):
    return spark.createDataFrame(MODEL, "event_date date, mag_bucket string, event_count bigint, avg_depth_km double")


def test_bucket_edges(spark):
    df = spark.createDataFrame([(3.4999,), (3.5,), (4.45,), (4.4999,), (4.5,), (-1.0,)], "mag double")
    from tremor.functions.columns import mag_bucket

    got = [r[0] for r in df.select(mag_bucket("mag")).collect()]
    assert got == ["<3.5", "3.5-4.4", "3.5-4.4", "3.5-4.4", ">=4.5", "<3.5"]


def test_analyst_queries(spark):
    m = model_df(spark)
    totals = [tuple(r) for r in analytics.daily_totals(m).collect()]
    assert totals[:3] == [
        (dt.date(2018, 5, 1), 4, 7.75),
        (dt.date(2018, 5, 2), 2, 4.0),
        (dt.date(2018, 5, 4), 1, None),
    ]
    rolling = [r["rolling_7d_events"] for r in analytics.rolling_events(analytics.daily_series(m)).collect()]
    assert rolling == [4, 6, 7, 8, 9, 10, 11, 8]
    mix = [tuple(r) for r in analytics.bucket_mix(m).collect()]
    assert mix == [("<3.5", 7, 6, 58.3), ("3.5-4.4", 3, 2, 25.0), (">=4.5", 2, 2, 16.7)]


def _store_row(i, updated_h, mag, day=dt.date(2018, 5, 3)):
    base = dt.datetime(2018, 6, 1, tzinfo=UTC)
    u = None if updated_h is None else base + dt.timedelta(hours=updated_h)
    t = dt.datetime.combine(day, dt.time(12), tzinfo=UTC)
    return (i, t, u, mag, 1.0, 35.0, -118.0, "p", "earthquake", "reviewed", day)


def test_upsert_rules(spark):
    stored = [
        _store_row("newer", 1, 3.0),
        _store_row("equal", 1, 3.0),
        _store_row("older", 2, 3.0),
        _store_row("stored_null", None, 3.0),
        _store_row("batch_null", 1, 3.0),
        _store_row("blanked", 1, 3.0),
        _store_row("absent", 1, 3.0),
    ]
    batch = [
        _store_row("newer", 2, 4.0),
        _store_row("equal", 1, 4.0),
        _store_row("older", 1, 4.0),
        _store_row("stored_null", 2, 4.0),
        _store_row("batch_null", None, 4.0),
        _store_row("blanked", 2, None),
        _store_row("fresh", 1, 4.0),
        _store_row("fresh_null", None, 4.0),
    ]
    s = spark.createDataFrame(stored, STORED_RAW_SCHEMA)
    b = spark.createDataFrame(batch, STORED_RAW_SCHEMA)
    folded = revisions.merge_batch(s, b)
    result = {r["id"]: (r["mag"], r["_action"]) for r in folded.collect()}
    assert result == {
        "newer": (4.0, "update"),
        "equal": (3.0, None),
        "older": (3.0, None),
        "stored_null": (3.0, None),
        "batch_null": (3.0, None),
        "blanked": (None, "update"),
        "fresh": (4.0, "insert"),
        "fresh_null": (4.0, "insert"),
        "absent": (3.0, None),
    }
    counts = {r["action"]: r["rows"] for r in revisions.change_counts(folded).collect()}
    assert counts == {"insert": 2, "update": 2, "affected": 4}
    reasons = {r["id"]: r["reason"] for r in revisions.rejected(folded).collect()}
    assert reasons == {
        "equal": "equal",
        "older": "older",
        "stored_null": "stored_updated_null",
        "batch_null": "batch_updated_null",
    }
    # A second application of the same batch changes nothing.
    again = revisions.merge_batch(revisions.merged_table(folded), b)
    assert again.where(F.col("_action").isNotNull()).count() == 0


def test_moved_event_touches_both_days(spark):
    s = spark.createDataFrame([_store_row("m", 1, 3.0, dt.date(2018, 5, 3))], STORED_RAW_SCHEMA)
    b = spark.createDataFrame([_store_row("m", 2, 3.0, dt.date(2018, 5, 4))], STORED_RAW_SCHEMA)
    days = {tuple(r) for r in revisions.touched_days(revisions.merge_batch(s, b)).collect()}
    assert days == {(dt.date(2018, 5, 4), 0, 1, 0), (dt.date(2018, 5, 3), 0, 0, 1)}


def test_repeated_key_keeps_greatest_version(spark):
    b = spark.createDataFrame(
        [_store_row("k", 1, 1.0), _store_row("k", 2, 2.0), _store_row("k", None, 9.0)], STORED_RAW_SCHEMA
    )
    got = revisions.latest_per_key(b).collect()
    assert len(got) == 1 and got[0]["mag"] == 2.0


def _feature(i, time_ms, updated_ms, mag, coords, geometry=True):
    props = {"time": time_ms, "updated": updated_ms, "mag": mag, "place": "north ridge",
             "type": "earthquake", "status": "reviewed", "felt": None, "net": None,
             "magType": None, "sig": None, "tsunami": None}
    geom = {"type": "Point", "coordinates": coords} if geometry else None
    return (i, 1, ts("2018-06-01 00:00:00"), props, geom)


def test_flatten(spark):
    rows = [
        _feature("g1", 1525132800123, 1525219200000, 3.5, [-118.5, 34.25, 7.5]),
        _feature("g2", 1525219199999, None, 3.0, [-120.0, 36.0]),
        _feature(None, 1525219199999, None, 3.0, [-120.0, 36.0]),
        _feature("g4", None, None, 3.0, [-120.0, 36.0]),
        _feature("g5", 1525219199999, None, 3.0, None, geometry=False),
        _feature("g6", 1525219199999, None, 3.0, [-120.0]),
    ]
    df = spark.createDataFrame(rows, FEATURE_SCHEMA)
    flat = {r["id"]: r for r in features.flatten(df).collect()}
    assert set(flat) == {"g1", "g2"}
    g1 = flat["g1"]
    assert g1["event_time"].astimezone(UTC) == ts("2018-05-01 00:00:00.123")
    assert (g1["depth_km"], g1["latitude"], g1["longitude"]) == (7.5, 34.25, -118.5)
    assert flat["g2"]["depth_km"] is None and flat["g2"]["updated"] is None
    reasons = {r["id"]: r["reason"] for r in features.classify(df).collect()}
    assert reasons == {"g1": None, "g2": None, None: "missing_id", "g4": "missing_time",
                       "g5": "missing_geometry", "g6": "short_coordinates"}


def _page(page_id, offset, limit, n, status=200, body=None, slice_day="2021-03-10", fetched=0):
    start = ts(f"{slice_day} 00:00:00")
    if body is None:
        feats = [
            {"type": "Feature", "id": f"e{offset + k}",
             "properties": {"time": int(start.timestamp() * 1000) + offset + k, "mag": 3.1},
             "geometry": {"type": "Point", "coordinates": [-118.0, 35.0, 5.0]}}
            for k in range(n)
        ]
        body = json.dumps({"type": "FeatureCollection", "features": feats})
    return (page_id, 7, start, start + dt.timedelta(days=1), offset, limit, status,
            start + dt.timedelta(days=2, seconds=fetched), body)


@pytest.mark.parametrize(
    "pages,expected",
    [
        ([_page(1, 1, 2, 0)], (1, 0, False, 1)),
        ([_page(1, 1, 2, 2), _page(2, 3, 2, 1)], (2, 3, False, 3)),
        ([_page(1, 1, 2, 2), _page(2, 3, 2, 2), _page(3, 5, 2, 0)], (3, 4, False, 5)),
        # A failed attempt superseded by a later retry of the same offset.
        ([_page(1, 1, 2, 0, 503, "<html>busy</html>", fetched=1), _page(2, 1, 2, 1, fetched=2)], (1, 1, False, 1)),
        # Truncated JSON stops the reader and fails the slice.
        ([_page(1, 1, 2, 2), _page(2, 3, 2, 0, body='{"features": [')], (2, 2, True, 3)),
        # A page past a short page is never read.
        ([_page(1, 1, 2, 1), _page(2, 3, 2, 2)], (1, 1, False, 1)),
        # A missing offset stops the reader; later pages are not reached.
        ([_page(1, 1, 2, 2), _page(2, 5, 2, 2)], (1, 2, False, 1)),
        # A slice whose first page was never answered has a row of its own; an offset below 1
        # isn't a page.
        ([_page(1, 3, 2, 2), _page(2, 5, 2, 1)], (0, 0, False, None)),
        ([_page(1, 0, 1, 1), _page(2, 1, 1, 1), _page(3, 2, 1, 0)], (2, 1, False, 2)),
        # A page size below 1 reads offset 1 and stops.
        ([_page(1, 1, 0, 2), _page(2, 2, 0, 2)], (1, 2, False, 1)),
        # Mixed page sizes: each step uses the size of the page just read; offset 4 is off
        # the path and ignored.
        ([_page(1, 1, 2, 2), _page(2, 3, 3, 3), _page(3, 4, 3, 3), _page(4, 6, 3, 1)], (3, 6, False, 6)),
    ],
)
def test_paging(spark, pages, expected):
    df = spark.createDataFrame(pages, PAGE_SCHEMA)
    got = pg.slice_summary(pg.parse(df)).collect()
    assert [(r["pages_read"], r["features_read"], r["failed"], r["last_offset"]) for r in got] == [expected]


def test_page_verdicts(spark):
    pages = [
        _page(1, 1, 2, 1),
        _page(2, 1, 2, 0, 503, "<html>busy</html>"),
        _page(3, 1, 2, 0, body='{"features": ['),
        _page(4, 1, 2, 0, body='{"type": "FeatureCollection"}'),
        _page(5, 1, 2, 0, body='{"features": [{"id": "a", "properties": {"time": 1},'
                                ' "geometry": {"coordinates": [1.0]}}]}'),
        _page(6, 1, 2, 0)[:-1] + (None,),
    ]
    df = spark.createDataFrame(pages, PAGE_SCHEMA)
    got = {r["page_id"]: (r["verdict"], r["n_features"], r["n_bad"]) for r in pg.parse(df).collect()}
    assert got == {
        1: ("ok", 1, 0),
        2: ("http_error", None, None),
        3: ("invalid_json", None, None),
        4: ("no_features", None, None),
        5: ("bad_feature", 1, 1),
        6: ("invalid_json", None, None),
    }


def test_stored_columns_order():
    assert STORED_RAW_COLUMNS[-1] == "event_date"
