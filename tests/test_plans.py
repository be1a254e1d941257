"""Physical plans: window filters reach the Parquet scan, only needed columns are read, and
day-window reads of the stored layers prune partitions."""

import contextlib
import datetime as dt
import io
import re

from pyspark.sql import functions as F

from compare import data_dir
from tremor.plans import intake, loads, model
from tremor.sources import layers as lay
from tremor.sources import tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_window_rollup_pushes_filters_and_prunes_columns(spark):
    plan = _plan(model.daily_mag_buckets(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<event_time:timestamp,mag:double,depth_km:double>" in plan
    assert "HashAggregate" in plan


def test_scope_filter_reads_only_needed_feature_fields(spark):
    plan = _plan(intake.scope_default_filter(spark, data_dir("sf0.01")))
    assert "felt" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_layer_window_read_prunes_partitions(spark):
    root = data_dir("sf0.001")
    layers = lay.Layers.scratch(spark)
    loads.bootstrap(spark, layers, raw=tables.event_store(spark, root))
    window = spark.table(layers.raw).where(
        F.col("event_date").between(F.lit(dt.date(2022, 3, 1)), F.lit(dt.date(2022, 3, 31)))
    )
    plan = _plan(window)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "PushedFilters: []" in plan or "event_date" not in plan.split("PushedFilters:")[1].split("]")[0]


def test_scope_bounds_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    for query in (intake.scope_date_filter, intake.scope_default_filter):
        pushed = _plan(query(spark, data_dir("sf0.01"))).split("PushedFilters:")[1].split("ReadSchema")[0]
        assert "GreaterThanOrEqual(properties.time" in pushed and "LessThan(properties.time" in pushed
    assert "GreaterThanOrEqual(properties.mag,3.0)" in pushed


def test_a_large_run_is_dealt_by_event_after_the_join(spark):
    root, key = data_dir("sf0.001"), "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plans = [
            _plan(intake.run_fetch_summary(spark, root)),
            _plan(loads.run_revisions(tables.features(spark, root), tables.run_scopes(spark, root))),
        ]
    finally:
        spark.conf.set(key, old)
    for plan in plans:
        assert re.search(r"hashpartitioning\(run_id#\d+L?, id#\d+", plan)
