"""What the feed said last about stored events, and which requested days it never gave in full.

A slice (one run's request for a span of time) was read in full if its run failed nowhere and the
last page consumed was short. Slices are cut into UTC days, so that events meet the runs that should
list them by an equality on the day instead of a comparison of every event with every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.functions.columns import utc_day
from tremor.operators.scope import valid_runs
from tremor.plans.feed import PAGE_WALK_CTE, RUN_SCAN_CTE, _parsed, _scan
from tremor.sources import pages as pg
from tremor.sources import tables

SCOPE = ("min_magnitude", "min_latitude", "max_latitude", "min_longitude", "max_longitude")


def full_slices(parsed: DataFrame, failures: DataFrame) -> DataFrame:
    """Slices that were read in full: ``run_id``, ``slice_start``, ``slice_end``."""
    last = pg.slice_walks(parsed).select(
        F.col("batch_id").alias("run_id"), F.get(F.reverse("pages"), F.lit(0)).alias("last")
    )
    last = last.select("run_id", "last.page_id", "last.n_features").join(failures.select("run_id"), "run_id", "left_anti")
    pages = parsed.select("page_id", "slice_start", "slice_end", "page_limit")
    short = last.join(pages, "page_id").where(F.col("n_features") < F.col("page_limit"))
    return short.select("run_id", "slice_start", "slice_end")


def _last_runs(slices: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per day with ``runs``: for each slice and scope, the runs that may be the last to have
    listed an event. A run gives way to one with a greater id that was requested no earlier."""
    last_day = utc_day(F.col("slice_end") - F.expr("INTERVAL 1 MICROSECOND"))
    days = (
        slices.where(F.col("slice_start") < F.col("slice_end"))
        .join(runs.select("run_id", "requested_at", *SCOPE), "run_id")
        .withColumn("day", F.explode(F.sequence(utc_day("slice_start"), last_day)))
    )
    later = Window.partitionBy("day", "slice_start", "slice_end", *SCOPE).orderBy(F.desc("run_id"))
    since = F.max("requested_at").over(later.rowsBetween(Window.unboundedPreceding, -1))
    kept = days.withColumn("since", since).where(F.col("since").isNull() | (F.col("requested_at") > F.col("since")))
    run = F.struct("run_id", "requested_at", "slice_start", "slice_end", *SCOPE)
    return kept.groupBy("day").agg(F.collect_list(run).alias("runs"))


def _lists(run: Column) -> Column:
    """Whether a run's complete fetch should list the event of the row."""
    return (
        (F.col("event_time") >= run["slice_start"])
        & (F.col("event_time") < run["slice_end"])
        & (F.col("mag") >= run["min_magnitude"])
        & F.col("latitude").between(run["min_latitude"], run["max_latitude"])
        & F.col("longitude").between(run["min_longitude"], run["max_longitude"])
        & (F.col("updated").isNull() | (run["requested_at"] > F.col("updated")))
    )


def store_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every stored event that a later complete fetch should list, with what that fetch said:
    ``gone``, ``behind`` (the feed has a newer revision) or ``current``."""
    parsed = _parsed(spark, root)
    fetched, failures = _scan(parsed)
    by_day = _last_runs(full_slices(parsed, failures), tables.run_scopes(spark, root))
    events = tables.event_store(spark, root).withColumn("day", utc_day("event_time"))
    run = F.array_max(F.transform(F.filter("runs", _lists), lambda r: r["run_id"]))
    checked = events.join(by_day, "day").select("id", F.col("updated").alias("stored_updated"), run.alias("run_id"))
    listed = fetched.groupBy("run_id", "id").agg(F.max("updated").alias("feed_updated"), F.lit(True).alias("listed"))
    behind = (F.col("feed_updated") > F.col("stored_updated")) | (
        F.col("stored_updated").isNull() & F.col("feed_updated").isNotNull()
    )
    status = F.when(F.col("listed").isNull(), "gone").when(behind, "behind").otherwise("current")
    return (
        checked.where("run_id is not null")
        .join(listed, ["run_id", "id"], "left")
        .select("id", "run_id", "stored_updated", "feed_updated", status.alias("status"))
    )


_FULL_SLICES_CTE = """
full_slices AS (
  SELECT batch_id AS run_id, slice_start, arg_max(slice_end, seq) AS slice_end
  FROM walk WHERE batch_id NOT IN (SELECT batch_id FROM failed)
  GROUP BY ALL HAVING arg_max(nf, seq) < arg_max(page_limit, seq))
"""

STORE_FEED_RECONCILIATION_SQL = f"""
{PAGE_WALK_CTE}, {RUN_SCAN_CTE}, {_FULL_SLICES_CTE},
numbered AS (SELECT *, row_number() OVER () AS k FROM event_store),
checked AS (
  SELECT e.k, e.id, e.updated, MAX(r.run_id) AS run_id
  FROM numbered e
  JOIN full_slices s ON s.slice_start <= e.event_time AND e.event_time < s.slice_end
  JOIN run_scopes r ON r.run_id = s.run_id AND r.min_magnitude <= e.mag
   AND e.latitude BETWEEN r.min_latitude AND r.max_latitude
   AND e.longitude BETWEEN r.min_longitude AND r.max_longitude
   AND (e.updated IS NULL OR r.requested_at > e.updated)
  GROUP BY ALL),
listed AS (SELECT run_id, id, MAX(updated) AS feed_updated FROM kept GROUP BY ALL)
SELECT c.id, c.run_id, c.updated AS stored_updated, l.feed_updated,
       CASE WHEN l.id IS NULL THEN 'gone'
            WHEN l.feed_updated > c.updated OR (c.updated IS NULL AND l.feed_updated IS NOT NULL) THEN 'behind'
            ELSE 'current' END AS status
FROM checked c LEFT JOIN listed l ON l.run_id = c.run_id AND l.id = c.id
"""


def refetch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Windows to load again: the longest stretches of days that runs asked for in a scope, but that
    no run of the same or a wider scope read in full."""
    parsed = _parsed(spark, root)
    _, failures = _scan(parsed)
    runs = valid_runs(tables.run_scopes(spark, root))
    asked = runs.select(*SCOPE, F.explode(F.sequence("start_date", "end_date")).alias("day")).distinct()

    # Whole days inside slices read in full, within the window of their run.
    before = F.date_sub(utc_day("slice_end"), 1)
    after = utc_day(F.col("slice_start") + F.expr("INTERVAL 1 DAY") - F.expr("INTERVAL 1 MICROSECOND"))
    done = full_slices(parsed, failures).join(runs, "run_id").select(
        *[F.col(c).alias(f"done_{c}") for c in SCOPE],
        F.greatest("start_date", after).alias("first"),
        F.least("end_date", before).alias("last"),
    )
    done = done.where("first <= last").withColumn("day", F.explode(F.sequence("first", "last"))).drop("first", "last").distinct()
    covers = (
        (asked["day"] == done["day"])
        & (F.col("done_min_magnitude") <= F.col("min_magnitude"))
        & (F.col("done_min_latitude") <= F.col("min_latitude"))
        & (F.col("done_max_latitude") >= F.col("max_latitude"))
        & (F.col("done_min_longitude") <= F.col("min_longitude"))
        & (F.col("done_max_longitude") >= F.col("max_longitude"))
    )
    missing = asked.join(done, covers, "left_anti")
    # Consecutive days keep the same distance from their place in the scope's order.
    place = F.row_number().over(Window.partitionBy(*SCOPE).orderBy("day"))
    stretch = missing.withColumn("stretch", F.date_sub("day", place))
    return stretch.groupBy(*SCOPE, "stretch").agg(F.min("day").alias("start_date"), F.max("day").alias("end_date")).select(
        "start_date", "end_date", *SCOPE
    )


_SCOPE_LIST = ", ".join(SCOPE)

REFETCH_WINDOWS_SQL = f"""
{PAGE_WALK_CTE}, {RUN_SCAN_CTE}, {_FULL_SLICES_CTE},
runs AS (
  SELECT * FROM run_scopes
  WHERE page_limit BETWEEN 1 AND 20000 AND start_date <= end_date AND min_latitude <= max_latitude
    AND min_longitude <= max_longitude AND min_magnitude IS NOT NULL),
asked AS (
  SELECT DISTINCT {_SCOPE_LIST}, CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS day
  FROM runs),
missing AS (
  SELECT a.* FROM asked a WHERE NOT EXISTS (
    SELECT 1 FROM runs r JOIN full_slices s ON s.run_id = r.run_id
    WHERE a.day BETWEEN r.start_date AND r.end_date
      AND timezone('UTC', s.slice_start) <= a.day AND timezone('UTC', s.slice_end) >= a.day + INTERVAL 1 DAY
      AND r.min_magnitude <= a.min_magnitude
      AND r.min_latitude <= a.min_latitude AND r.max_latitude >= a.max_latitude
      AND r.min_longitude <= a.min_longitude AND r.max_longitude >= a.max_longitude)),
placed AS (
  SELECT *, day - (row_number() OVER (PARTITION BY {_SCOPE_LIST} ORDER BY day))::INTEGER AS stretch FROM missing)
SELECT MIN(day) AS start_date, MAX(day) AS end_date, {_SCOPE_LIST}
FROM placed GROUP BY {_SCOPE_LIST}, stretch
"""
