"""Writes that fail or are interrupted never cost stored rows. All rows are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tremor.operators import features as feat
from tremor.plans import loads, merge
from tremor.schemas import RAW_COLUMNS, TABLE_SCHEMAS
from tremor.sources import layers as lay
from tremor.sources import pages
from tremor.streaming import upserts

DAY = dt.datetime(2022, 3, 5, 12, tzinfo=dt.timezone.utc)
RAW = (
    "id string, event_time timestamp, updated timestamp, mag double, depth_km double, "
    "latitude double, longitude double, place string, type string, status string"
)


def events(spark, *ids, mag=4.0):
    return spark.createDataFrame([(i, DAY, DAY, mag, 5.0, 35.0, -120.0, "here", "earthquake", "ok") for i in ids], RAW)


def stored(spark, layers):
    return sorted(r.id for r in spark.table(layers.raw).collect())


@pytest.fixture
def layers(spark):
    found = lay.Layers.scratch(spark)
    lay.ensure(spark, found)
    return found


def test_reset_discards_an_unfinished_write(spark, layers):
    loads.merge_into_raw(spark, layers, feat.with_event_date(events(spark, "old")), apply=False)
    lay.reset(spark, layers)
    loads.merge_into_raw(spark, layers, feat.with_event_date(events(spark, "new")))
    assert lay.resume(spark, layers) == []
    assert stored(spark, layers) == ["new"]


def test_a_new_write_finishes_an_older_one_first(spark, layers):
    loads.merge_into_raw(spark, layers, feat.with_event_date(events(spark, "first")), apply=False)
    loads.merge_into_raw(spark, layers, feat.with_event_date(events(spark, "second")))
    assert stored(spark, layers) == ["first", "second"]
    assert spark.sql(f"SHOW TABLES IN {layers.journal_db}").count() == 0


def test_an_unreadable_journal_is_an_error(spark, layers):
    spark.sql(f"DROP DATABASE {layers.journal_db} CASCADE")
    with pytest.raises(Exception, match="(?i)schema|database"):
        lay.resume(spark, layers)


def test_a_refused_batch_leaves_staging_as_it_was(spark, layers):
    loads.stage_batch(spark, layers, events(spark, "good"))
    with pytest.raises(Exception, match="without id"):
        loads.stage_batch(spark, layers, events(spark, "next", None))
    assert [r.id for r in spark.table(layers.stage).collect()] == ["good"]


def test_two_streams_feed_the_same_layers(spark, layers, tmp_path):
    schema = TABLE_SCHEMAS["quake_features"]
    empty = {f.name: None for f in schema["properties"].dataType.fields}
    for name in ("one", "two"):
        good = {"time": int(DAY.timestamp() * 1000), "updated": 1, "mag": 4.0}
        rows = [
            (name, 1, DAY, {**empty, **good}, {"type": "Point", "coordinates": [-120.0, 35.0, 5.0]}),
            (None, 1, DAY, {**empty, **good, "place": f"bad {name}"}, None),
        ]
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / name))
        upserts.run(spark, stream, layers, str(tmp_path / f"checkpoint-{name}"))
        refused = spark.read.parquet(str(tmp_path / f"checkpoint-{name}-quarantine")).collect()
        assert [r.properties.place for r in refused] == [f"bad {name}"]
    assert stored(spark, layers) == ["one", "two"]


def test_columns_have_comments(spark, layers):
    for table in (layers.raw, layers.model):
        assert all(c.description for c in spark.catalog.listColumns(table))


PAGE = json.dumps({"features": []})


@pytest.mark.parametrize(
    "body, verdict",
    [
        (PAGE, "ok"),
        (f" {PAGE}\n", "ok"),
        ('{"features": 1, "features": []}', "ok"),
        (PAGE + " <html>", "invalid_json"),
        (PAGE + PAGE, "invalid_json"),
        (PAGE + "," + PAGE, "invalid_json"),
        ("1],[2", "invalid_json"),
        ("", "invalid_json"),
        (None, "invalid_json"),
        ("3", "no_features"),
    ],
)
def test_only_one_complete_json_value_is_a_page(spark, body, verdict):
    page = spark.createDataFrame([(1, 200, body)], "page_id long, http_status int, body string")
    assert pages.parse(page).first()["verdict"] == verdict
    assert set(RAW_COLUMNS) >= {"id", "event_time"}


@pytest.fixture
def taken_over(spark, tmp_path):
    """Layers over a stored table with one event on each of three days, which they don't copy."""
    days = feat.with_event_date(
        events(spark, "a", "b", "c").withColumn(
            "event_time", F.col("event_time") + F.make_dt_interval(F.ascii("id") - F.ascii(F.lit("a")))
        )
    )
    days.write.parquet(str(tmp_path / "given"))
    found = lay.Layers.scratch(spark, raw_from=str(tmp_path / "given"))
    lay.ensure(spark, found)
    return found


def all_rows(spark, layers):
    return sorted((r.id, r.mag) for r in lay.rows(spark, layers, layers.raw).collect())


def test_a_merge_writes_only_the_days_of_its_batch(spark, taken_over):
    newer = events(spark, "a", mag=5.0).withColumn("updated", F.col("updated") + F.expr("INTERVAL 1 HOUR"))
    report = loads.merge_into_raw(spark, taken_over, feat.with_event_date(newer))
    assert report.touched_days == [DAY.date()]
    assert spark.sql(f"SHOW PARTITIONS {taken_over.raw}").count() == 1
    assert all_rows(spark, taken_over) == [("a", 5.0), ("b", 4.0), ("c", 4.0)]


def test_a_reset_lets_go_of_a_table_taken_over(spark, taken_over):
    lay.reset(spark, taken_over)
    assert all_rows(spark, taken_over) == []


@pytest.mark.parametrize("stop", range(5))
def test_a_stopped_widening_loses_no_row(spark, layers, monkeypatch, stop):
    loads.merge_into_raw(spark, layers, feat.with_event_date(events(spark, "a", "b")))
    lay.add_columns(spark, layers.raw, [("felt", "bigint")])
    real, calls = type(spark).sql, []

    def sql(session, text, *args, **kwargs):
        if text.startswith(("CREATE TABLE", "ALTER TABLE", "DROP TABLE")):
            calls.append(text)
            if len(calls) > stop:
                raise InterruptedError(text)
        return real(session, text, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", sql)
    if stop < 4:
        with pytest.raises(InterruptedError):
            lay.widen_column(spark, layers, layers.raw, "felt", "double")
    else:
        lay.widen_column(spark, layers, layers.raw, "felt", "double")
    monkeypatch.undo()
    lay.ensure(spark, layers)
    assert stored(spark, layers) == ["a", "b"]
    lay.widen_column(spark, layers, layers.raw, "felt", "double")
    assert stored(spark, layers) == ["a", "b"] and dict(spark.table(layers.raw).dtypes)["felt"] == "double"


def test_narrowing_is_refused(spark, layers):
    with pytest.raises(ValueError, match="doesn't widen"):
        lay.widen_column(spark, layers, layers.raw, "mag", "bigint")


def test_repair_rewrites_only_days_that_lose_a_row(spark, layers):
    later = F.col("event_time") + F.expr("INTERVAL 1 DAY")
    single, double = events(spark, "one"), events(spark, "two")
    moved = double.withColumn("event_time", later).withColumn("updated", later)
    rows = feat.with_event_date(single.withColumn("event_time", later).union(double).union(double).union(moved))
    loads.bootstrap(spark, layers, raw=rows)
    files = set(spark.table(layers.raw).where("event_date = '2022-03-06'").inputFiles())
    assert loads.repair_duplicates(spark, layers) == [DAY.date()]
    assert stored(spark, layers) == ["one", "two"]
    assert set(spark.table(layers.raw).where("event_date = '2022-03-06'").inputFiles()) == files
    assert loads.repair_duplicates(spark, layers) == []
