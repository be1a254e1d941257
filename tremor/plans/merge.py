"""Reports on merging the received batch into the stored raw layer.

The batch is every loadable received feature, flattened and reduced to the newest revision
per event id. Each report is one view of the same merge, so a data team can audit it before
writing: what it inserts, what it replaces, which day partitions it rewrites, which events move
day, and which revisions are turned away. Reports about changes only use the change set
(``operators.revisions.fold_changes``: an inner join the planner can broadcast); the whole
resulting table and the turned-away revisions use the full fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.schemas import STORED_RAW_COLUMNS
from tremor.sources import tables


def received_batch(spark: SparkSession, root: str) -> DataFrame:
    """Loadable received features as raw rows with their UTC day."""
    return feat.with_event_date(feat.flatten(tables.features(spark, root)))


def fold_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole received batch merged into the stored raw layer, with merge annotations."""
    return revisions.merge_batch(tables.event_store(spark, root), received_batch(spark, root))


def batch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Only the rows the merge inserts or updates, decided without joining the whole store's
    rows to the batch (see ``revisions.fold_changes``)."""
    batch = received_batch(spark, root).select(*STORED_RAW_COLUMNS)
    return revisions.fold_changes(tables.event_store(spark, root), revisions.latest_per_key(batch))


def version_gated_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer after merging the batch: strictly newer revisions replace, new ids insert."""
    return revisions.merged_table(fold_batch(spark, root))


def upsert_updates(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows the merge replaces, with their old and new version and day."""
    ch = batch_changes(spark, root).where(F.col("_action") == revisions.UPDATE)
    return ch.select(
        "id",
        F.col("_old_updated").alias("old_updated"),
        F.col("_old_event_date").alias("old_event_date"),
        F.col("updated").alias("new_updated"),
        F.col("event_time").alias("new_event_time"),
        F.col("mag").alias("new_mag"),
        F.col("event_date").alias("new_event_date"),
    )


def upsert_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Batch rows the merge inserts because their id is not stored yet."""
    ch = batch_changes(spark, root).where(F.col("_action") == revisions.INSERT)
    return ch.select(*STORED_RAW_COLUMNS)


def upsert_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and affected by the merge, as a load logs them."""
    return revisions.change_counts(batch_changes(spark, root))


def upsert_touched_days(spark: SparkSession, root: str) -> DataFrame:
    """Day partitions the merge must rewrite, including days that updated events leave."""
    return revisions.touched_days(batch_changes(spark, root))


def moved_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored events whose accepted newer revision moves them to another UTC day."""
    ch = batch_changes(spark, root).where(
        (F.col("_action") == revisions.UPDATE) & (F.col("_old_event_date") != F.col("event_date"))
    )
    return ch.select(
        "id",
        F.col("_old_event_time").alias("old_event_time"),
        F.col("_old_event_date").alias("old_event_date"),
        F.col("event_time").alias("new_event_time"),
        F.col("event_date").alias("new_event_date"),
    )


def upsert_rejected_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows that met a batch revision and were kept, with the reason."""
    return revisions.rejected(fold_batch(spark, root))


def revision_replay_latest(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer rebuilt from nothing by replaying every received feature in arrival
    order under the strictly-newer rule (a first revision with NULL ``updated`` sticks)."""
    rows = feat.with_event_date(feat.flatten(tables.features(spark, root), keep=("received_at",)))
    return revisions.replay(rows, revisions.arrival_order())


# DuckDB statement of the batch: loadable features flattened, then the newest revision per
# id, ties broken by the remaining columns in order (as ``latest_per_key`` does).
_FLAT_DATED = """
SELECT id,
       timezone('UTC', epoch_ms(properties."time")) AS event_time,
       timezone('UTC', epoch_ms(properties.updated)) AS updated,
       properties.mag AS mag,
       CASE WHEN len(geometry.coordinates) >= 3 THEN geometry.coordinates[3] END AS depth_km,
       geometry.coordinates[2] AS latitude,
       geometry.coordinates[1] AS longitude,
       properties.place AS place, properties."type" AS "type", properties.status AS status,
       properties.felt AS felt,
       CAST(timezone('UTC', timezone('UTC', epoch_ms(properties."time"))) AS DATE) AS event_date
FROM quake_features
WHERE id IS NOT NULL AND properties."time" IS NOT NULL AND geometry IS NOT NULL
  AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) >= 2
"""
LATEST_ORDER_SQL = (
    "updated DESC NULLS LAST, event_time DESC NULLS LAST, mag DESC NULLS LAST, "
    "depth_km DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, "
    'place DESC NULLS LAST, "type" DESC NULLS LAST, status DESC NULLS LAST'
)
_BATCH = f"""
f AS ({_FLAT_DATED}),
b AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {LATEST_ORDER_SQL}) AS rn FROM f)
      WHERE rn = 1),
j AS (SELECT s.*, b.id AS b_id, b.event_time AS b_event_time, b.updated AS b_updated, b.mag AS b_mag,
             b.depth_km AS b_depth_km, b.latitude AS b_latitude, b.longitude AS b_longitude,
             b.place AS b_place, b."type" AS b_type, b.status AS b_status, b.felt AS b_felt,
             b.event_date AS b_event_date,
             (b.id IS NOT NULL AND s.updated IS NOT NULL AND b.updated IS NOT NULL
              AND b.updated > s.updated) AS replaced
      FROM event_store s LEFT JOIN b ON s.id = b.id),
ins AS (SELECT * FROM b WHERE NOT EXISTS (SELECT 1 FROM event_store s WHERE s.id = b.id))
"""
_RAW_COLS = 'id, event_time, updated, mag, depth_km, latitude, longitude, place, "type", status'

BATCH_LATEST_PER_KEY_SQL = f"WITH {_BATCH} SELECT {_RAW_COLS} FROM b"

VERSION_GATED_UPSERT_SQL = f"""
WITH {_BATCH}
SELECT {_RAW_COLS}, event_date FROM j WHERE NOT replaced
UNION ALL
SELECT b_id, b_event_time, b_updated, b_mag, b_depth_km, b_latitude, b_longitude, b_place, b_type,
       b_status, b_event_date FROM j WHERE replaced
UNION ALL
SELECT {_RAW_COLS}, event_date FROM ins
"""

SCHEMA_EVOLUTION_UPSERT_SQL = f"""
WITH {_BATCH}
SELECT {_RAW_COLS}, NULL::BIGINT AS felt, event_date FROM j WHERE NOT replaced
UNION ALL
SELECT b_id, b_event_time, b_updated, b_mag, b_depth_km, b_latitude, b_longitude, b_place, b_type,
       b_status, b_felt, b_event_date FROM j WHERE replaced
UNION ALL
SELECT {_RAW_COLS}, felt, event_date FROM ins
"""

UPSERT_UPDATES_SQL = f"""
WITH {_BATCH}
SELECT id, updated AS old_updated, event_date AS old_event_date, b_updated AS new_updated,
       b_event_time AS new_event_time, b_mag AS new_mag, b_event_date AS new_event_date
FROM j WHERE replaced
"""

UPSERT_INSERTS_SQL = f"WITH {_BATCH} SELECT {_RAW_COLS}, event_date FROM ins"

UPSERT_CHANGE_COUNTS_SQL = f"""
WITH {_BATCH},
c AS (SELECT (SELECT COUNT(*) FROM ins) AS i, (SELECT COUNT(*) FROM j WHERE replaced) AS u)
SELECT 'insert' AS action, i::BIGINT AS "rows" FROM c
UNION ALL SELECT 'update', u::BIGINT FROM c
UNION ALL SELECT 'affected', (i + u)::BIGINT FROM c
"""

UPSERT_TOUCHED_DAYS_SQL = f"""
WITH {_BATCH},
e AS (
  SELECT event_date, 1 AS inserted, 0 AS updated_in, 0 AS moved_out FROM ins
  UNION ALL SELECT b_event_date, 0, 1, 0 FROM j WHERE replaced
  UNION ALL SELECT event_date, 0, 0, CASE WHEN event_date <> b_event_date THEN 1 ELSE 0 END
            FROM j WHERE replaced)
SELECT event_date, SUM(inserted)::BIGINT AS inserted, SUM(updated_in)::BIGINT AS updated_in,
       SUM(moved_out)::BIGINT AS moved_out
FROM e GROUP BY event_date
"""

MOVED_EVENT_REPORT_SQL = f"""
WITH {_BATCH}
SELECT id, event_time AS old_event_time, event_date AS old_event_date,
       b_event_time AS new_event_time, b_event_date AS new_event_date
FROM j WHERE replaced AND event_date <> b_event_date
"""

UPSERT_REJECTED_REVISIONS_SQL = f"""
WITH {_BATCH}
SELECT id, updated AS stored_updated, b_updated AS batch_updated,
       CASE WHEN updated IS NULL THEN 'stored_updated_null'
            WHEN b_updated IS NULL THEN 'batch_updated_null'
            WHEN b_updated = updated THEN 'equal' ELSE 'older' END AS reason
FROM j WHERE b_id IS NOT NULL AND NOT replaced
"""


# Ordered replays in DuckDB. Applying revisions one at a time under the strictly-newer rule
# leaves, per id: the first revision when its version is NULL, else the earliest revision
# holding the greatest version; a stored row is replaced by that revision when its own
# version is non-NULL and smaller. Rows equal on the order are taken by their columns.
PAYLOAD_ASC_SQL = (
    "event_time ASC NULLS FIRST, updated ASC NULLS FIRST, mag ASC NULLS FIRST, "
    "depth_km ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, "
    'place ASC NULLS FIRST, "type" ASC NULLS FIRST, status ASC NULLS FIRST, event_date ASC NULLS FIRST'
)
_STORED_COLS = f"{_RAW_COLS}, event_date"


def _replay_sql(revisions_cte: str, order: str, stored: str | None) -> str:
    """``revisions_cte`` defines ``rv`` (stored columns plus the order columns)."""
    new_id = "NOT EXISTS (SELECT 1 FROM stored s WHERE s.id = fi.id)" if stored is not None else "true"
    stored_cte = f"stored AS ({stored})," if stored is not None else ""
    stored_part = (
        f"""
SELECT CASE WHEN rep THEN b_id ELSE id END, CASE WHEN rep THEN b_event_time ELSE event_time END,
       CASE WHEN rep THEN b_updated ELSE updated END, CASE WHEN rep THEN b_mag ELSE mag END,
       CASE WHEN rep THEN b_depth_km ELSE depth_km END, CASE WHEN rep THEN b_latitude ELSE latitude END,
       CASE WHEN rep THEN b_longitude ELSE longitude END, CASE WHEN rep THEN b_place ELSE place END,
       CASE WHEN rep THEN b_type ELSE "type" END, CASE WHEN rep THEN b_status ELSE status END,
       CASE WHEN rep THEN b_event_date ELSE event_date END
FROM (SELECT s.*, b.id AS b_id, b.event_time AS b_event_time, b.updated AS b_updated, b.mag AS b_mag,
             b.depth_km AS b_depth_km, b.latitude AS b_latitude, b.longitude AS b_longitude,
             b.place AS b_place, b."type" AS b_type, b.status AS b_status, b.event_date AS b_event_date,
             (s.updated IS NOT NULL AND b.updated IS NOT NULL AND b.updated > s.updated) AS rep
      FROM stored s LEFT JOIN best b ON s.id = b.id)
UNION ALL"""
        if stored is not None
        else ""
    )
    return f"""
WITH {revisions_cte},
{stored_cte}
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}, {PAYLOAD_ASC_SQL}) AS fr,
            row_number() OVER (PARTITION BY id ORDER BY updated DESC NULLS LAST, {order}, {PAYLOAD_ASC_SQL}) AS br
  FROM rv),
first AS (SELECT {_STORED_COLS} FROM ranked WHERE fr = 1),
best AS (SELECT {_STORED_COLS} FROM ranked WHERE br = 1)
{stored_part}
SELECT fi.* FROM first fi WHERE {new_id} AND fi.updated IS NULL
UNION ALL
SELECT b.* FROM best b JOIN first fi ON fi.id = b.id WHERE {new_id} AND fi.updated IS NOT NULL
"""


_ARRIVAL_ORDER = "received_at ASC, (updated IS NULL) ASC, updated DESC"

# Every loadable received feature, flattened, with its arrival time.
ARRIVALS_CTE = """
rv AS (
  SELECT id,
         timezone('UTC', epoch_ms(properties."time")) AS event_time,
         timezone('UTC', epoch_ms(properties.updated)) AS updated,
         properties.mag AS mag,
         CASE WHEN len(geometry.coordinates) >= 3 THEN geometry.coordinates[3] END AS depth_km,
         geometry.coordinates[2] AS latitude,
         geometry.coordinates[1] AS longitude,
         properties.place AS place, properties."type" AS "type", properties.status AS status,
         CAST(timezone('UTC', timezone('UTC', epoch_ms(properties."time"))) AS DATE) AS event_date,
         received_at
  FROM quake_features
  WHERE id IS NOT NULL AND properties."time" IS NOT NULL AND geometry IS NOT NULL
    AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) >= 2)
"""

REVISION_REPLAY_LATEST_SQL = _replay_sql(ARRIVALS_CTE, _ARRIVAL_ORDER, None)

STREAM_FEATURE_UPSERT_SQL = _replay_sql(ARRIVALS_CTE, _ARRIVAL_ORDER, f"SELECT {_STORED_COLS} FROM event_store")

# Backfill: per runnable run, its newest in-scope revision per id, applied in run order; a
# reset run with a non-empty batch empties the store, so only it and later runs count then.
_RUN_REVISIONS = f"""
runs AS (
  SELECT * FROM run_scopes
  WHERE page_limit BETWEEN 1 AND 20000 AND start_date <= end_date
    AND min_latitude <= max_latitude AND min_longitude <= max_longitude AND min_magnitude IS NOT NULL),
fl AS (
  SELECT id,
         timezone('UTC', epoch_ms(properties."time")) AS event_time,
         timezone('UTC', epoch_ms(properties.updated)) AS updated,
         properties.mag AS mag,
         CASE WHEN len(geometry.coordinates) >= 3 THEN geometry.coordinates[3] END AS depth_km,
         geometry.coordinates[2] AS latitude,
         geometry.coordinates[1] AS longitude,
         properties.place AS place, properties."type" AS "type", properties.status AS status,
         CAST(timezone('UTC', timezone('UTC', epoch_ms(properties."time"))) AS DATE) AS event_date,
         batch_id
  FROM quake_features
  WHERE id IS NOT NULL AND properties."time" IS NOT NULL AND geometry IS NOT NULL
    AND geometry.coordinates IS NOT NULL AND len(geometry.coordinates) >= 2),
scoped AS (
  SELECT fl.*, r.reset FROM fl JOIN runs r ON fl.batch_id = r.run_id
  WHERE fl.event_date BETWEEN r.start_date AND r.end_date AND fl.mag >= r.min_magnitude
    AND fl.latitude BETWEEN r.min_latitude AND r.max_latitude
    AND fl.longitude BETWEEN r.min_longitude AND r.max_longitude),
per_run AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, id ORDER BY {LATEST_ORDER_SQL}) AS rn FROM scoped)
  WHERE rn = 1),
last_reset AS (SELECT MAX(batch_id) AS r FROM per_run WHERE reset),
rv AS (
  SELECT {_STORED_COLS}, batch_id AS run_id FROM per_run
  WHERE (SELECT r FROM last_reset) IS NULL OR batch_id >= (SELECT r FROM last_reset))
"""

BACKFILL_REPLAY_RUNS_SQL = _replay_sql(
    _RUN_REVISIONS,
    "run_id ASC",
    f"SELECT {_STORED_COLS} FROM event_store WHERE (SELECT r FROM last_reset) IS NULL",
)
