"""The streaming merge does not depend on micro-batch boundaries, and the backfill equals
applying the runs one at a time."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import data_dir
from tremor.operators import features as feat
from tremor.plans import loads
from tremor.plans.merge import revision_replay_latest
from tremor.schemas import FEATURE_SCHEMA, STORED_RAW_COLUMNS
from tremor.sources import layers as lay
from tremor.sources import tables
from tremor.streaming import upserts


def _rows(df):
    return sorted(
        (tuple(r) for r in df.select(*STORED_RAW_COLUMNS).collect()),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def test_stream_over_many_files_equals_one_replay(spark):
    root = data_dir("sf0.001")
    received = tables.features(spark, root)
    # Land the archive as several files in arrival order, one micro-batch per file.
    landing = os.path.join(lay.work_folder(spark), "landing")
    ordered = received.withColumn("_slot", F.ntile(5).over(Window.orderBy("received_at")))
    for k in range(1, 6):
        ordered.where(F.col("_slot") == k).drop("_slot").coalesce(1).write.parquet(os.path.join(landing, f"part{k}"))
    files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(landing) for f in fs if f.endswith(".parquet")
    )
    # One folder of files named in arrival order; the source takes them oldest first.
    flat_dir = os.path.join(landing, "flat")
    os.makedirs(flat_dir)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat_dir, f"{i:03d}.parquet"))

    layers = lay.Layers.scratch(spark)
    lay.ensure(spark, layers)
    stream = spark.readStream.schema(FEATURE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(flat_dir)
    upserts.run(spark, stream, layers, os.path.join(layers.location, "_ckpt"))
    assert _rows(spark.table(layers.raw)) == _rows(revision_replay_latest(spark, root))
    quarantined = spark.read.parquet(os.path.join(layers.location, "_ckpt-quarantine"))
    assert quarantined.count() == received.where(~F.coalesce(feat.is_valid(), F.lit(False))).count()


def test_streams_restart_without_loss_or_double_counting(spark):
    from tremor.streaming import counts

    root = data_dir("sf0.001")
    folder = lay.work_folder(spark)
    out, ckpt = os.path.join(folder, "counts"), os.path.join(folder, "ckpt")
    counts.run(spark, tables.stream_table(spark, root, "event_store"), out, ckpt)
    first = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    counts.run(spark, tables.stream_table(spark, root, "event_store"), out, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == first
    assert sum(r[2] for r in first) == tables.event_store(spark, root).where(F.col("mag").isNotNull()).count()

    layers = lay.Layers.scratch(spark)
    loads.bootstrap(spark, layers, raw=tables.event_store(spark, root))
    ckpt = os.path.join(layers.location, "_ckpt")
    upserts.run(spark, tables.stream_table(spark, root, "quake_features"), layers, ckpt)
    merged = _rows(spark.table(layers.raw))
    upserts.run(spark, tables.stream_table(spark, root, "quake_features"), layers, ckpt)
    assert _rows(spark.table(layers.raw)) == merged
