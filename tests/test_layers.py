"""Storage behaviour of the layers: idempotent window replace, emptied days removed, untouched
days not rewritten, no write for an empty change set, and resume after an interruption."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from compare import data_dir
from tremor.functions.columns import utc_day
from tremor.operators import features as feat
from tremor.plans import loads
from tremor.schemas import STORED_RAW_COLUMNS
from tremor.sources import layers as lay
from tremor.sources import tables

UTC = dt.timezone.utc


def _files(layers, table_dir, day):
    return sorted(glob.glob(os.path.join(layers.location, table_dir, f"event_date={day}", "*.parquet")))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, str(v)) for v in t))


def test_window_replace_idempotent_and_removes_empty_days(spark):
    root = data_dir("sf0.001")
    layers = lay.Layers.scratch(spark)
    raw = tables.event_store(spark, root)
    loads.bootstrap(spark, layers, raw=raw, model=tables.mag_rollup(spark, root))
    # Blank every magnitude of one day so that its model rows must disappear.
    day = raw.agg(F.min("event_date")).collect()[0][0]
    blanked = raw.withColumn("mag", F.when(F.col("event_date") == day, None).otherwise(F.col("mag")))
    lay.reset(spark, layers)
    loads.bootstrap(spark, layers, raw=blanked, model=tables.mag_rollup(spark, root))
    start, end = day, day + dt.timedelta(days=40)
    outside = _files(layers, f"{layers.model_db}/daily_mag_buckets", end + dt.timedelta(days=200))
    loads.rebuild_model_window(spark, layers, start, end)
    first = _rows(spark.table(layers.model))
    loads.rebuild_model_window(spark, layers, start, end)
    assert _rows(spark.table(layers.model)) == first
    assert spark.table(layers.model).where(F.col("event_date") == day).count() == 0
    assert not os.path.exists(os.path.join(layers.location, layers.model_db, "daily_mag_buckets", f"event_date={day}"))
    # A day outside the window keeps its files untouched.
    assert _files(layers, f"{layers.model_db}/daily_mag_buckets", end + dt.timedelta(days=200)) == outside


def test_merge_rewrites_only_touched_days_and_rerun_writes_nothing(spark):
    root = data_dir("sf0.001")
    layers = lay.Layers.scratch(spark)
    loads.bootstrap(spark, layers, raw=tables.event_store(spark, root))
    batch = feat.with_event_date(feat.flatten(tables.features(spark, root)))
    before = {
        p: os.path.getmtime(p)
        for p in glob.glob(os.path.join(layers.location, layers.raw_db, "events", "*", "*.parquet"))
    }
    report = loads.merge_into_raw(spark, layers, batch)
    assert report.written and report.inserted + report.updated > 0
    touched = {f"event_date={d}" for d in report.touched_days}
    for p, m in before.items():
        if os.path.basename(os.path.dirname(p)) not in touched:
            assert os.path.exists(p) and os.path.getmtime(p) == m
    again = loads.merge_into_raw(spark, layers, batch)
    assert not again.written and again.inserted == 0 and again.updated == 0
    ids = spark.table(layers.raw).groupBy("id").count().where("count > 1").count()
    stored_dupes = tables.event_store(spark, root).groupBy("id").count().where("count > 1").count()
    assert ids == stored_dupes
    # Every stored row sits in the partition of its UTC day.
    assert spark.table(layers.raw).where(F.col("event_date") != utc_day("event_time")).count() == 0


def test_resume_finishes_an_interrupted_merge(spark):
    root = data_dir("sf0.001")
    batch = feat.with_event_date(feat.flatten(tables.features(spark, root)))

    whole = lay.Layers.scratch(spark)
    loads.bootstrap(spark, whole, raw=tables.event_store(spark, root))
    loads.merge_into_raw(spark, whole, batch)

    cut = lay.Layers.scratch(spark)
    loads.bootstrap(spark, cut, raw=tables.event_store(spark, root))
    report = loads.merge_into_raw(spark, cut, batch, apply=False)
    assert lay.pending(spark, cut) == [report.txn]
    half = report.touched_days[: len(report.touched_days) // 2]
    lay.replace_days(
        spark, cut.raw, lay.journalled_rows(spark, cut, report.txn).where(F.col("event_date").isin(half)), half
    )
    assert lay.resume(spark, cut) == [report.txn]
    assert lay.pending(spark, cut) == []
    cols = list(STORED_RAW_COLUMNS)
    assert _rows(spark.table(cut.raw).select(*cols)) == _rows(spark.table(whole.raw).select(*cols))


def test_staging_requires_id_and_time(spark):
    layers = lay.Layers.scratch(spark)
    lay.ensure(spark, layers)
    bad = spark.createDataFrame(
        [(None, dt.datetime(2022, 1, 1, tzinfo=UTC), None, 3.0, None, 1.0, 1.0, None, None, None)],
        "id string, event_time timestamp, updated timestamp, mag double, depth_km double, "
        "latitude double, longitude double, place string, type string, status string",
    )
    try:
        loads.stage_batch(spark, layers, bad)
        raised = False
    except Exception:
        raised = True
    assert raised


def test_repeating_a_run_changes_nothing(spark):
    root = data_dir("sf0.01")
    layers = lay.Layers.scratch(spark)
    loads.bootstrap(spark, layers, raw=tables.event_store(spark, root), model=tables.mag_rollup(spark, root))
    from tremor.plans import feed

    run_id = feed.default_run(spark, root)
    first = loads.ingest_run(spark, root, layers, run_id)
    raw, model = _rows(spark.table(layers.raw)), _rows(spark.table(layers.model))
    second = loads.ingest_run(spark, root, layers, run_id)
    assert first.fetched == second.fetched
    assert second.inserted == 0 and second.updated == 0
    assert _rows(spark.table(layers.raw)) == raw and _rows(spark.table(layers.model)) == model


def test_empty_command_line_run_writes_nothing(spark):
    root = data_dir("sf0.01")
    layers = lay.Layers.scratch(spark)
    loads.bootstrap(spark, layers, raw=tables.event_store(spark, root), model=tables.mag_rollup(spark, root))
    run = (
        tables.run_scopes(spark, root)
        .where((F.col("mode") == "cli") & F.col("reset"))
        .join(tables.feed_pages(spark, root).select(F.col("batch_id").alias("run_id")), "run_id", "left_anti")
        .orderBy("run_id")
        .first()
    )
    assert run is not None
    raw, model = _rows(spark.table(layers.raw)), _rows(spark.table(layers.model))
    report = loads.ingest_run(spark, root, layers, run["run_id"])
    assert report.fetched == 0 and not report.written
    # Neither the reset the run asks for nor the model rebuild happened.
    assert _rows(spark.table(layers.raw)) == raw and _rows(spark.table(layers.model)) == model


def test_added_column_reads_null_and_widening_rewrites(spark):
    root = data_dir("sf0.001")
    layers = lay.Layers.scratch(spark)
    loads.bootstrap(spark, layers, raw=tables.event_store(spark, root))
    lay.add_columns(spark, layers.raw, [("felt", "bigint")])
    assert spark.table(layers.raw).where(F.col("felt").isNotNull()).count() == 0
    before = _rows(spark.table(layers.raw).select(*STORED_RAW_COLUMNS))
    lay.widen_column(spark, layers, layers.raw, "felt", "double")
    assert dict(spark.table(layers.raw).dtypes)["felt"] == "double"
    assert _rows(spark.table(layers.raw).select(*STORED_RAW_COLUMNS)) == before


def test_id_bucketed_raw_layer_merges_the_same(spark):
    import contextlib
    import io

    root = data_dir("sf0.001")
    batch = feat.with_event_date(feat.flatten(tables.features(spark, root)))
    plain = lay.Layers.scratch(spark)
    loads.bootstrap(spark, plain, raw=tables.event_store(spark, root))
    loads.merge_into_raw(spark, plain, batch)

    folder = lay.work_folder(spark)
    tag = os.path.basename(folder).replace("-", "_")
    bucketed = lay.Layers(folder, f"raw_{tag}", f"model_{tag}", id_buckets=4)
    loads.bootstrap(spark, bucketed, raw=tables.event_store(spark, root))
    loads.merge_into_raw(spark, bucketed, batch)
    cols = list(STORED_RAW_COLUMNS)
    assert _rows(spark.table(bucketed.raw).select(*cols)) == _rows(spark.table(plain.raw).select(*cols))
    out = io.StringIO()
    # When the batch is too large to broadcast, the stored side is read by bucket, unshuffled.
    keys = spark.table(bucketed.raw).select("id", "updated")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(out):
            keys.join(batch.groupBy("id").count(), "id").explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "Bucketed: true" in out.getvalue()
