"""Reports and reads over recorded feed pages: decode, validate, page, and scan runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators.scope import valid_runs
from tremor.sources import pages as pg
from tremor.sources import tables


class FetchFailed(RuntimeError):
    """A consumed page of the run is unusable or holds an invalid feature."""


def _parsed(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    p = tables.feed_pages(spark, root)
    if run_id is not None:
        p = p.where(F.col("batch_id") == F.lit(int(run_id)))
    return pg.parse(p)


def feed_page_decode(spark: SparkSession, root: str) -> DataFrame:
    """One row per feature listed on a usable page, with the page's provenance."""
    rows = pg.explode_features(_parsed(spark, root))
    return rows.select(
        "page_id",
        "batch_id",
        "feature_index",
        "id",
        "time",
        "updated",
        "mag",
        "place",
        "type",
        "status",
        "coordinates",
    )


FEED_PAGE_DECODE_SQL = """
WITH p AS (
  SELECT page_id, batch_id, CAST(body AS JSON) AS j FROM feed_pages
  WHERE http_status = 200 AND json_valid(body) AND json_type(CAST(body AS JSON), '$.features') = 'ARRAY'),
e AS (SELECT page_id, batch_id, json_extract(j, '$.features[*]') AS fs FROM p),
u AS (SELECT page_id, batch_id, unnest(fs) AS f, (generate_subscripts(fs, 1) - 1)::INTEGER AS feature_index
      FROM e)
SELECT page_id, batch_id, feature_index,
       json_extract_string(f, '$.id') AS id,
       CAST(json_extract(f, '$.properties.time') AS BIGINT) AS "time",
       CAST(json_extract(f, '$.properties.updated') AS BIGINT) AS updated,
       CAST(json_extract(f, '$.properties.mag') AS DOUBLE) AS mag,
       json_extract_string(f, '$.properties.place') AS place,
       json_extract_string(f, '$.properties.type') AS "type",
       json_extract_string(f, '$.properties.status') AS status,
       CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[]) AS coordinates
FROM u
"""


def page_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every recorded page with its verdict, feature count and bad-feature count."""
    return _parsed(spark, root).select("page_id", "batch_id", "verdict", "n_features", "n_bad")


# DuckDB statement of each page's verdict: the same checks, in the same order.
PAGE_VERDICTS_SQL = """
WITH p AS (
  SELECT page_id, batch_id, slice_start, slice_end, page_offset, page_limit, http_status, fetched_at,
         body, TRY_CAST(body AS JSON) AS j FROM feed_pages),
q AS (
  SELECT *, j IS NOT NULL AS valid_json,
         COALESCE(json_type(j) = 'OBJECT' AND json_type(j, '$.features') = 'ARRAY', false) AS has_features
  FROM p),
r AS (
  SELECT *,
    CASE WHEN has_features THEN json_array_length(j, '$.features') END AS nf,
    CASE WHEN has_features THEN len(list_filter(json_extract(j, '$.features[*]'),
      lambda f: json_extract_string(f, '$.id') IS NULL
           OR TRY_CAST(json_extract(f, '$.properties.time') AS BIGINT) IS NULL
           OR json_type(f, '$.geometry.coordinates') IS DISTINCT FROM 'ARRAY'
           OR json_array_length(f, '$.geometry.coordinates') < 2)) END AS nb
  FROM q)
SELECT *, CASE WHEN http_status <> 200 THEN 'http_error'
               WHEN NOT valid_json THEN 'invalid_json'
               WHEN NOT has_features THEN 'no_features'
               WHEN nb > 0 THEN 'bad_feature' ELSE 'ok' END AS verdict
FROM r
"""

PAGE_VALIDATION_REPORT_SQL = f"""
SELECT page_id, batch_id, verdict,
       CASE WHEN verdict IN ('ok', 'bad_feature') THEN nf END::BIGINT AS n_features,
       CASE WHEN verdict = 'bad_feature' THEN nb WHEN verdict = 'ok' THEN 0 END::BIGINT AS n_bad
FROM ({PAGE_VERDICTS_SQL})
"""

# DuckDB statement of the paging walk as a recursive query over the chosen responses.
PAGE_WALK_CTE = f"""
WITH RECURSIVE pages AS ({PAGE_VERDICTS_SQL}),
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, slice_start, page_offset
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn FROM pages)
  WHERE rn = 1),
walk AS (
  SELECT c.*, 1 AS seq FROM chosen c WHERE c.page_offset = 1
  UNION ALL
  SELECT c.*, w.seq + 1 FROM walk w JOIN chosen c
    ON c.batch_id = w.batch_id AND c.slice_start = w.slice_start
   AND c.page_offset = w.page_offset + w.page_limit
  WHERE w.http_status = 200 AND w.has_features AND w.page_limit >= 1 AND w.nf >= w.page_limit)
"""

PAGED_EXTRACTION_SQL = f"""
{PAGE_WALK_CTE}
SELECT batch_id, slice_start, COUNT(page_id)::BIGINT AS pages_read,
       COALESCE(SUM(CASE WHEN http_status = 200 AND has_features THEN nf ELSE 0 END), 0)::BIGINT AS features_read,
       COALESCE(bool_or(NOT (http_status = 200 AND has_features)), false) AS failed,
       arg_max(page_offset, seq)::BIGINT AS last_offset
FROM (SELECT DISTINCT batch_id, slice_start FROM feed_pages) LEFT JOIN walk USING (batch_id, slice_start)
GROUP BY batch_id, slice_start
"""

# Flat rows of every run's consumed pages, runs with a failing consumed page left out.
RUN_SCAN_CTE = """
failed AS (SELECT DISTINCT batch_id FROM walk WHERE verdict <> 'ok'),
f AS (SELECT w.batch_id, w.slice_start, w.slice_end, unnest(json_extract(w.j, '$.features[*]')) AS f
      FROM walk w WHERE w.verdict = 'ok' AND w.batch_id NOT IN (SELECT batch_id FROM failed)),
scan AS (
  SELECT batch_id AS run_id, json_extract_string(f, '$.id') AS id,
         timezone('UTC', epoch_ms(CAST(json_extract(f, '$.properties.time') AS BIGINT))) AS event_time,
         timezone('UTC', epoch_ms(CAST(json_extract(f, '$.properties.updated') AS BIGINT))) AS updated,
         CAST(json_extract(f, '$.properties.mag') AS DOUBLE) AS mag,
         CAST(json_extract(f, '$.geometry.coordinates[2]') AS DOUBLE) AS depth_km,
         CAST(json_extract(f, '$.geometry.coordinates[1]') AS DOUBLE) AS latitude,
         CAST(json_extract(f, '$.geometry.coordinates[0]') AS DOUBLE) AS longitude,
         json_extract_string(f, '$.properties.place') AS place,
         json_extract_string(f, '$.properties.type') AS "type",
         json_extract_string(f, '$.properties.status') AS status,
         slice_start, slice_end
  FROM f),
kept AS (SELECT * FROM scan WHERE event_time >= slice_start AND event_time < slice_end)
"""

FEED_SCAN_ALL_RUNS_SQL = f"""
{PAGE_WALK_CTE}, {RUN_SCAN_CTE}
SELECT run_id, id, event_time, updated, mag, depth_km, latitude, longitude, place, "type", status
FROM kept
"""

FEED_SCAN_FAILURES_SQL = f"""
{PAGE_WALK_CTE}
SELECT batch_id AS run_id, page_id, slice_start, page_offset, verdict FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY slice_start, seq) AS k
  FROM walk WHERE verdict <> 'ok')
WHERE k = 1
"""

# The run a run-level query reads when none is named: the latest runnable run that has pages,
# none of its consumed pages failing.
DEFAULT_RUN_CTE = """
default_run AS (
  SELECT MAX(r.run_id) AS run_id FROM run_scopes r
  WHERE r.page_limit BETWEEN 1 AND 20000 AND r.start_date <= r.end_date
    AND r.min_latitude <= r.max_latitude AND r.min_longitude <= r.max_longitude
    AND r.min_magnitude IS NOT NULL
    AND r.run_id IN (SELECT batch_id FROM feed_pages)
    AND r.run_id NOT IN (SELECT batch_id FROM walk WHERE verdict <> 'ok'))
"""

SLICED_FEED_SCAN_SQL = f"""
{PAGE_WALK_CTE}, {RUN_SCAN_CTE}, {DEFAULT_RUN_CTE}
SELECT id, event_time, updated, mag, depth_km, latitude, longitude, place, "type", status
FROM kept WHERE run_id = (SELECT run_id FROM default_run)
"""

# The staged batch: the default run's rows inside its own scope.
STAGING_OVERWRITE_SQL = f"""
{PAGE_WALK_CTE}, {RUN_SCAN_CTE}, {DEFAULT_RUN_CTE}
SELECT k.id, k.event_time, k.updated, k.mag, k.depth_km, k.latitude, k.longitude, k.place, k."type", k.status
FROM kept k JOIN run_scopes r ON r.run_id = k.run_id
WHERE k.run_id = (SELECT run_id FROM default_run)
  AND CAST(timezone('UTC', k.event_time) AS DATE) BETWEEN r.start_date AND r.end_date
  AND k.mag >= r.min_magnitude
  AND k.latitude BETWEEN r.min_latitude AND r.max_latitude
  AND k.longitude BETWEEN r.min_longitude AND r.max_longitude
"""


def paged_extraction(spark: SparkSession, root: str) -> DataFrame:
    """Per run and slice: what a paging reader consumes before it stops."""
    return pg.slice_summary(_parsed(spark, root))


def _scan(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    consumed = pg.consumed_pages(parsed)
    failures = pg.run_failures(pg.consumed_verdicts(parsed, consumed))
    rows = pg.consumed_features(parsed, consumed).where(pg.in_slice())
    flat = pg.flat_from_page_features(rows, keep=("batch_id",)).withColumnRenamed("batch_id", "run_id")
    return flat, failures


def feed_scan_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Flat rows of every run in one job; runs whose consumed pages would fail are dropped
    (``feed_scan_failures`` names them with their first failing page)."""
    flat, failures = _scan(_parsed(spark, root))
    return flat.join(failures.select("run_id"), "run_id", "left_anti")


def feed_scan_failures(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose consumed pages fail, each with its first failing page and verdict."""
    _, failures = _scan(_parsed(spark, root))
    return failures


def fetch_run(spark: SparkSession, root: str, run_id: int) -> DataFrame:
    """Flat rows one run fetched through its paged slices, each boundary event once.

    Raises ``FetchFailed`` when a consumed page is unusable or holds an invalid feature; the
    check runs over that run's page metadata before any row is returned or written."""
    parsed = _parsed(spark, root, run_id)
    flat, failures = _scan(parsed)
    # One row per failing run, so at most one here.
    failed = failures.collect()
    if failed:
        f = failed[0]
        raise FetchFailed(
            f"run {run_id}: page {f['page_id']} at offset {f['page_offset']} of slice "
            f"{f['slice_start']} is {f['verdict']}"
        )
    return flat.drop("run_id")


def default_run(spark: SparkSession, root: str) -> int:
    """The latest runnable run that has recorded pages, all reading cleanly (used when no
    run is named)."""
    runs = valid_runs(tables.run_scopes(spark, root)).select("run_id")
    fetched = tables.feed_pages(spark, root).select(F.col("batch_id").alias("run_id")).distinct()
    _, failures = _scan(_parsed(spark, root))
    clean = runs.join(fetched, "run_id", "left_semi").join(failures.select("run_id"), "run_id", "left_anti")
    row = clean.agg(F.max("run_id").alias("r")).collect()[0]
    if row["r"] is None:
        raise FetchFailed("no runnable run with clean pages")
    return int(row["r"])


def sliced_feed_scan(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """All events one run fetched from its paged slices as flat raw rows."""
    if run_id is None:
        run_id = default_run(spark, root)
    return fetch_run(spark, root, run_id)
