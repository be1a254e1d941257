"""What each run of a backfill fetched, inserted and updated, without replaying the runs one by one.

Runs only change an event by the greatest version they bring, so a running maximum of the versions per
event tells which runs changed it. A run that empties the store starts a new era, whose events are
judged without those before. Only one row per run is put in a single order, for the running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.operators.scope import valid_runs
from tremor.plans import loads
from tremor.sources import tables


def run_log(store: DataFrame, rows: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per run of ``runs`` (run_id, reset), applied in ascending order to ``store`` (id,
    updated): ``fetched``, ``inserted``, ``updated`` and the store's size afterwards, ``raw_total``.
    ``rows`` (run_id, id, updated) are what the runs fetched, repeats included."""
    batches = rows.groupBy("run_id", "id").agg(F.max("updated").alias("updated"), F.count("*").alias("n"))
    in_order = Window.orderBy("run_id")
    emptied = F.col("reset") & (F.col("fetched") > 0)
    eras = (
        runs.join(batches.groupBy("run_id").agg(F.sum("n").alias("fetched")), "run_id", "left")
        .select("run_id", "reset", F.coalesce("fetched", F.lit(0).cast("long")).alias("fetched"))
        .withColumn("era", F.sum(F.coalesce(emptied, F.lit(False)).cast("int")).over(in_order))
    )

    known = store.groupBy("id").agg(F.count("*").alias("stored"))
    history = batches.join(eras.select("run_id", "era"), "run_id").join(known, "id", "left")
    earlier = Window.partitionBy("id", "era").orderBy("run_id")
    before = F.max("updated").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    history = history.select(
        "run_id",
        "id",
        "updated",
        ((F.col("era") == 0) & F.col("stored").isNotNull()).alias("in_store"),
        (F.row_number().over(earlier) == 1).alias("first"),
        F.first("updated").over(earlier).isNull().alias("stuck"),  # inserted without a version
        (F.col("updated").isNotNull() & (before.isNull() | (F.col("updated") > before))).alias("newest"),
    )
    new = history.where(~F.col("in_store")).select(
        "run_id",
        F.col("first").cast("long").alias("inserted"),
        (F.col("newest") & ~F.col("first") & ~F.col("stuck")).cast("long").alias("updated"),
    )
    versions = store.where("updated is not null").groupBy("id", F.col("updated").alias("stored_updated")).agg(F.count("*").alias("n"))
    old = (
        history.where("in_store and newest")
        .join(versions, "id")
        .where(F.col("stored_updated") < F.col("updated"))
        .select("run_id", F.lit(0).cast("long").alias("inserted"), F.col("n").alias("updated"))
    )
    changed = new.unionByName(old).groupBy("run_id").agg(F.sum("inserted").alias("inserted"), F.sum("updated").alias("updated"))

    start = F.when(F.col("era") == 0, F.col("at_first")).otherwise(0)
    counted = eras.join(changed, "run_id", "left").na.fill(0, ["inserted", "updated"])
    return counted.crossJoin(F.broadcast(store.agg(F.count("*").alias("at_first")))).select(
        "run_id",
        "fetched",
        "inserted",
        "updated",
        (start + F.sum("inserted").over(Window.partitionBy("era").orderBy("run_id"))).alias("raw_total"),
    )


def backfill_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of a backfill of the stored raw layer with all received features: one row per runnable
    run, each judged against the store as the runs before it left it."""
    runs = tables.run_scopes(spark, root)
    rows = loads.run_rows(tables.features(spark, root), runs).select("run_id", "id", "updated")
    store = tables.event_store(spark, root).select("id", "updated")
    return run_log(store, rows, valid_runs(runs).select("run_id", "reset"))


BACKFILL_RUN_LOG_SQL = """
WITH runs AS (
  SELECT * FROM run_scopes
  WHERE page_limit BETWEEN 1 AND 20000 AND start_date <= end_date AND min_latitude <= max_latitude
    AND min_longitude <= max_longitude AND min_magnitude IS NOT NULL),
batches AS (
  SELECT r.run_id, f.id, MAX(f.properties.updated) AS v, COUNT(*) AS n
  FROM quake_features f JOIN runs r ON f.batch_id = r.run_id
  WHERE f.id IS NOT NULL AND len(f.geometry.coordinates) >= 2
    AND CAST(epoch_ms(f.properties."time") AS DATE) BETWEEN r.start_date AND r.end_date
    AND f.properties.mag >= r.min_magnitude
    AND f.geometry.coordinates[2] BETWEEN r.min_latitude AND r.max_latitude
    AND f.geometry.coordinates[1] BETWEEN r.min_longitude AND r.max_longitude
  GROUP BY ALL),
fetched AS (
  SELECT r.run_id, COALESCE(SUM(b.n), 0) AS fetched, r.reset AND COALESCE(SUM(b.n), 0) > 0 AS emptied
  FROM runs r LEFT JOIN batches b USING (run_id) GROUP BY r.run_id, r.reset),
eras AS (SELECT *, SUM(emptied::INTEGER) OVER (ORDER BY run_id) AS era FROM fetched),
h AS (SELECT b.*, e.era FROM batches b JOIN eras e USING (run_id)),
-- For each batch row: the versions that earlier runs of its era brought, and the first of them.
past AS (
  SELECT h.run_id, h.id, h.era, h.v, COUNT(p.run_id) AS earlier, MAX(p.v) AS best, arg_min(p.v IS NULL, p.run_id) AS stuck
  FROM h LEFT JOIN h p ON p.id = h.id AND p.era = h.era AND p.run_id < h.run_id GROUP BY ALL),
stored AS (SELECT id, epoch_ms(updated) AS u FROM event_store),
changes AS (
  SELECT p.run_id,
    CASE WHEN p.era = 0 AND EXISTS (SELECT 1 FROM stored s WHERE s.id = p.id) THEN 0
         WHEN p.earlier = 0 THEN 1 ELSE 0 END AS inserted,
    CASE WHEN p.v IS NULL OR p.v <= p.best THEN 0
         WHEN p.era = 0 AND EXISTS (SELECT 1 FROM stored s WHERE s.id = p.id)
         THEN (SELECT COUNT(*) FROM stored s WHERE s.id = p.id AND s.u < p.v)
         WHEN p.earlier > 0 AND NOT p.stuck THEN 1 ELSE 0 END AS updated
  FROM past p),
sums AS (SELECT run_id, SUM(inserted) AS inserted, SUM(updated) AS updated FROM changes GROUP BY ALL)
SELECT e.run_id, e.fetched::BIGINT AS fetched, COALESCE(s.inserted, 0)::BIGINT AS inserted,
       COALESCE(s.updated, 0)::BIGINT AS updated,
       (CASE WHEN e.era = 0 THEN (SELECT COUNT(*) FROM event_store) ELSE 0 END
        + SUM(COALESCE(s.inserted, 0)) OVER (PARTITION BY e.era ORDER BY e.run_id))::BIGINT AS raw_total
FROM eras e LEFT JOIN sums s USING (run_id)
"""
