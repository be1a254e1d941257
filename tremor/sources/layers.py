"""The stored layers: a raw database and a model database of day-partitioned Parquet tables.

Plain Parquet has no row-level ``MERGE`` or ``DELETE``, so every change is a rewrite of whole
day partitions:

1. The new contents of the touched days are computed and written to a journal table first.
   That cuts the lineage (the target is never overwritten while being read). A second table
   with the target and the exact list of days makes the entry complete.
2. The days are replaced from the journal with a dynamic partition overwrite, and days left
   without rows are dropped with ``ALTER TABLE ... DROP PARTITION`` (dynamic overwrite alone
   would keep them with stale rows).
3. Both journal tables are dropped. An entry that is still there was interrupted: ``resume``
   repeats it, which is idempotent because it rewrites the same days from the same rows.

Every load finishes an interrupted write before it reads the layers, and no write can be
journalled while another one is unfinished, so an old write never lands on newer data. A reset
drops the journal with the layers. One process writes to a pair of layers at a time.

Tables are managed tables of databases created with a ``LOCATION``, so dropping a partition,
a table or a database (the reset) removes the data through Spark itself.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tremor.schemas import MODEL_SCHEMA, RAW_SCHEMA, STORED_RAW_SCHEMA

# Raw rows are stored ordered by these columns inside each day.
RAW_CLUSTERING: tuple[str, ...] = ("mag", "place")

# Target rows per written file when sizing a partitioned write.
ROWS_PER_FILE = 1_000_000


def work_folder(spark: SparkSession, name: str = "tremor") -> str:
    """A fresh folder for working tables, under the cluster's shared ``spark.checkpoint.dir``.

    When the setting is absent (a local session, as in tests) a temporary folder is taken and
    set as the checkpoint directory; on a cluster the setting is required."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^]]*\])?", master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix=f"{name}-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


@dataclasses.dataclass(frozen=True)
class Layers:
    """Names and location of the raw and model databases.

    ``id_buckets`` (optional) also buckets the raw table by event id. Merges join the stored
    keys to a batch on the id, so a bucketed raw table is read without a shuffle and only the
    batch side is exchanged, which matters when large batches (backfills, reloads) meet a
    large raw layer. It multiplies files per day by the bucket count, so it pays off only
    when days hold far more rows than buckets.

    ``raw_from`` and ``model_from`` (optional) name Parquet tables that the layers take over without
    copying them: a day is read from there until a load rewrites it. ``rows`` reads a layer's table
    with such days; nothing is ever written to the given tables."""

    location: str
    raw_db: str = "raw"
    model_db: str = "model"
    id_buckets: int | None = None
    raw_from: str | None = None
    model_from: str | None = None

    @property
    def raw_bucketing(self) -> str:
        return f" CLUSTERED BY (id) INTO {int(self.id_buckets)} BUCKETS" if self.id_buckets else ""

    @property
    def raw(self) -> str:
        return f"{self.raw_db}.events"

    @property
    def stage(self) -> str:
        return f"{self.raw_db}._stage_events"

    @property
    def model(self) -> str:
        return f"{self.model_db}.daily_mag_buckets"

    @property
    def journal_db(self) -> str:
        return f"{self.raw_db}_journal"

    @property
    def rewritten(self) -> str:
        """The days of each table that no longer count in the tables taken over."""
        return f"{self.raw_db}._rewritten_days"

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Layers":
        """Layers with unique database names in a fresh work folder."""
        folder = work_folder(spark)
        tag = os.path.basename(folder).replace("-", "_")
        return cls(folder, f"raw_{tag}", f"model_{tag}", **options)


COLUMN_COMMENTS = {
    "id": "event id, stable across revisions",
    "event_time": "origin time",
    "updated": "time of the stored revision; only a later one replaces the row",
    "mag": "magnitude",
    "depth_km": "depth in km",
    "latitude": "degrees north",
    "longitude": "degrees east",
    "place": "description of the location",
    "type": "kind of event",
    "status": "review status",
    "event_date": "UTC day of event_time",
    "mag_bucket": "magnitude class",
    "event_count": "events of the day and class",
    "avg_depth_km": "their mean depth in km, two decimals",
}


def _column(name: str, kind: str) -> str:
    comment = COLUMN_COMMENTS.get(name)
    return f"`{name}` {kind}" + (f" COMMENT '{comment}'" if comment else "")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(_column(f.name, f.dataType.simpleString()) for f in schema.fields)


def ensure(spark: SparkSession, layers: Layers) -> None:
    """Create both databases and their tables if missing (the layer setup). A table that an
    interrupted widening left under another name is put back first."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {layers.raw_db} COMMENT 'raw layer: latest revision per event' "
        f"LOCATION '{os.path.join(layers.location, layers.raw_db)}'"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {layers.model_db} COMMENT 'curated daily model' "
        f"LOCATION '{os.path.join(layers.location, layers.model_db)}'"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {layers.journal_db} COMMENT 'unfinished writes' "
        f"LOCATION '{os.path.join(layers.location, layers.journal_db)}'"
    )
    for table in (layers.raw, layers.model):
        _put_back(spark, table)
    if layers.raw_from or layers.model_from:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {layers.rewritten} (target string, event_date date) USING parquet")
    raw = f"{_ddl(RAW_SCHEMA)}, {_column('event_date', 'date')}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layers.raw} ({raw}) USING parquet PARTITIONED BY (event_date)"
        f"{layers.raw_bucketing} "
        "COMMENT 'flattened seismic events, one row per event id, by UTC day of event_time'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layers.stage} ({_ddl(RAW_SCHEMA)}) USING parquet "
        "COMMENT 'the latest fetched batch, replaced on every load'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layers.model} ({_ddl(MODEL_SCHEMA)}) USING parquet "
        "PARTITIONED BY (event_date) COMMENT 'daily event counts and mean depth by magnitude bucket'"
    )


def reset(spark: SparkSession, layers: Layers) -> None:
    """Drop both layers with their data and any unfinished write (missing ones are ignored),
    then recreate them empty."""
    spark.sql(f"DROP DATABASE IF EXISTS {layers.journal_db} CASCADE")
    spark.sql(f"DROP DATABASE IF EXISTS {layers.raw_db} CASCADE")
    spark.sql(f"DROP DATABASE IF EXISTS {layers.model_db} CASCADE")
    ensure(spark, layers)
    for table in (layers.raw, layers.model):
        _mark_rewritten(spark, layers, table, None)


def _taken_over(layers: Layers, table: str) -> tuple[str | None, T.StructType]:
    return {layers.raw: (layers.raw_from, STORED_RAW_SCHEMA), layers.model: (layers.model_from, MODEL_SCHEMA)}[table]


def _mark_rewritten(spark: SparkSession, layers: Layers, table: str, days: Iterable[dt.date] | None) -> None:
    """From now on, read ``days`` (or with None all days) of a table from the layers alone."""
    if _taken_over(layers, table)[0]:
        marked = [(table, None)] if days is None else [(table, d) for d in sorted(set(days))]
        spark.createDataFrame(marked, "target string, event_date date").coalesce(1).write.insertInto(layers.rewritten)


def rows(spark: SparkSession, layers: Layers, table: str) -> DataFrame:
    """All rows of the raw table or the model: those written by loads, and the days of a table taken
    over that no load has rewritten. Filters on ``event_date`` reach both."""
    own = spark.table(table)
    path, schema = _taken_over(layers, table)
    if not path:
        return own
    # One row per day at most, so this list is as small as a calendar.
    listed = spark.table(layers.rewritten).where(F.col("target") == table).select("event_date")
    marked = [r[0] for r in listed.distinct().collect()]
    if None in marked:
        return own
    given = spark.read.schema(schema).parquet(path)
    if marked:
        given = given.where(~F.col("event_date").isin(marked))
    return own.unionByName(given, allowMissingColumns=True)


def empty(spark: SparkSession, layers: Layers) -> None:
    """Remove all rows of the raw table and the model, but not those staged for the next merge."""
    for table in (layers.raw, layers.model):
        days = [r[0] for r in spark.table(table).select("event_date").distinct().collect()]
        _mark_rewritten(spark, layers, table, None)
        drop_days(spark, table, days)


def in_table_order(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """``insertInto`` matches columns by position; select them in the table's order."""
    return rows.select(*spark.table(table).columns)


def add_columns(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]]) -> None:
    """Add nullable columns to a table's schema. Existing files are not rewritten: rows in
    partitions written before read NULL for the new columns."""
    have = set(spark.table(table).columns)
    new = [(n, t) for n, t in columns if n not in have]
    if new:
        spec = ", ".join(f"`{n}` {t}" for n, t in new)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")


# Types that hold every value of a narrower one, as far as stored measurements need.
WIDER = {
    "int": {"bigint", "double"},
    "bigint": {"double"},
    "float": {"double"},
    "date": {"timestamp"},
}


def _put_back(spark: SparkSession, table: str) -> None:
    """Give a table its name back if a widening stopped while it had another one."""
    if not spark.catalog.tableExists(table):
        database, name = table.split(".")
        for left in spark.sql(f"SHOW TABLES IN {database} LIKE '{name}_before_*'").collect():
            spark.sql(f"ALTER TABLE {database}.{left['tableName']} RENAME TO {table}")
            return


def widen_column(spark: SparkSession, layers: Layers, table: str, column: str, new_type: str) -> None:
    """Widen a column's type (for example ``bigint`` to ``double``). Parquet files keep their
    physical type, so this casts and rewrites every row into a new table with the wider schema.

    The old table is only dropped when the new one has its name, so a stop at any point leaves one
    of them whole: ``ensure`` or another call of this function gives it its name back. A column that
    has the type already stays as it is. A narrower type is refused before anything is written."""
    _put_back(spark, table)
    current = rows(spark, layers, table) if table in (layers.raw, layers.model) else spark.table(table)
    old_type = current.schema[column].dataType.simpleString()
    if old_type == new_type:
        return
    if new_type not in WIDER.get(old_type, ()):
        raise ValueError(f"{column} is {old_type}, which {new_type} doesn't widen")
    fields = [
        _column(f.name, new_type if f.name == column else f.dataType.simpleString())
        for f in current.schema.fields
        if f.name != "event_date"
    ]
    spec = ", ".join([*fields, _column("event_date", "date")])
    run = uuid.uuid4().hex[:12]
    wider, before = f"{table}_widened_{run}", f"{table}_before_{run}"
    bucketing = layers.raw_bucketing if table == layers.raw else ""
    spark.sql(f"CREATE TABLE {wider} ({spec}) USING parquet PARTITIONED BY (event_date){bucketing}")
    append_rows(spark, wider, current.withColumn(column, F.col(column).cast(new_type)))
    spark.sql(f"ALTER TABLE {table} RENAME TO {before}")
    spark.sql(f"ALTER TABLE {wider} RENAME TO {table}")
    if table in (layers.raw, layers.model):
        _mark_rewritten(spark, layers, table, None)
    spark.sql(f"DROP TABLE {before}")


def overwrite_table(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Replace all rows of an unpartitioned table (the staging table)."""
    in_table_order(spark, table, rows).write.insertInto(table, overwrite=True)


def drop_days(spark: SparkSession, table: str, days: Iterable[dt.date]) -> None:
    days = sorted(set(days))
    for i in range(0, len(days), 500):
        parts = ", ".join(f"PARTITION (event_date = DATE'{d.isoformat()}')" for d in days[i : i + 500])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {parts}")


@contextmanager
def dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Overwrite only the partitions present in the written rows, for the span of a write.
    ``insertInto`` reads the mode from the session, not from writer options."""
    key = "spark.sql.sources.partitionOverwriteMode"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def writer_count(spark: SparkSession, rows: DataFrame) -> int:
    """Writers for a partitioned write: one per ``ROWS_PER_FILE`` rows, and no fewer than the
    cluster's parallelism or the number of rows allows. ``rows`` should be stored already, so
    that counting them reads no more than file footers."""
    n_rows = rows.count()
    return max(1, -(-n_rows // ROWS_PER_FILE), min(n_rows, spark.sparkContext.defaultParallelism))


def _clustered(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """Rows in table order, range-partitioned and sorted by day, then (raw tables) magnitude
    and place, or (the model) bucket.

    Range bounds over the day and the clustering columns spread many small days over the
    writers and split a hot day (an aftershock swarm) into several magnitude ranges instead
    of sending it whole to one task. Inside each file rows are ordered by the clustering
    columns, so Parquet statistics skip row groups on magnitude or place filters."""
    ordered = in_table_order(spark, table, rows)
    cluster = [c for c in RAW_CLUSTERING if c in ordered.columns] or [
        c for c in ordered.columns if c == "mag_bucket"
    ]
    keys = ["event_date", *cluster]
    return ordered.repartitionByRange(writer_count(spark, rows), *keys).sortWithinPartitions(*keys)


def append_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Append rows to a day-partitioned table (loading a new table)."""
    _clustered(spark, table, rows).write.insertInto(table)


def _replace_days(spark: SparkSession, table: str, rows: DataFrame, days: Sequence[dt.date]) -> None:
    """Make the ``days`` partitions of ``table`` hold exactly ``rows``. Raw rows are clustered
    by magnitude, then place, inside each file so that Parquet statistics skip row groups on
    those filters."""
    ordered = _clustered(spark, table, rows)
    with dynamic_overwrite(spark):
        ordered.write.insertInto(table, overwrite=True)
    present = {r[0] for r in rows.select("event_date").distinct().collect()}
    drop_days(spark, table, [d for d in days if d not in present])


def commit_days(
    spark: SparkSession,
    layers: Layers,
    table: str,
    rows: DataFrame,
    days: Sequence[dt.date],
) -> str:
    """Journal, then apply, the replacement of ``days`` of ``table`` by ``rows``.

    ``rows`` must hold every row those days should have afterwards. Returns the transaction
    id."""
    txn = journal(spark, layers, table, rows, days)
    apply(spark, layers, txn)
    return txn


@contextmanager
def kept(spark: SparkSession, layers: Layers, rows: DataFrame) -> Iterator[DataFrame]:
    """``rows`` computed once into a table that lasts for the span of the block."""
    table = f"{layers.journal_db}.kept_{uuid.uuid4().hex}"
    rows.write.format("parquet").saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def journal(
    spark: SparkSession,
    layers: Layers,
    table: str,
    rows: DataFrame,
    days: Sequence[dt.date],
) -> str:
    """Write the new contents of ``days`` and the day list to the journal, without touching
    ``table``; ``apply`` (or ``resume``) carries the transaction out. An earlier write that is
    still unfinished is an error: ``rows`` may have been computed without it."""
    if left := pending(spark, layers):
        raise RuntimeError(f"unfinished writes must be resumed first: {', '.join(left)}")
    txn = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"
    in_table_order(spark, table, rows).write.format("parquet").saveAsTable(f"{layers.journal_db}.rows_{txn}")
    manifest = [(table, d) for d in sorted(set(days))] or [(table, None)]
    listed = spark.createDataFrame(manifest, "target string, event_date date").coalesce(1)
    listed.write.format("parquet").saveAsTable(f"{layers.journal_db}.days_{txn}")
    return txn


def journalled_rows(spark: SparkSession, layers: Layers, txn: str) -> DataFrame:
    return spark.table(f"{layers.journal_db}.rows_{txn}")


def replace_days(
    spark: SparkSession, table: str, rows: DataFrame, days: Sequence[dt.date], layers: Layers | None = None
) -> None:
    """Replace ``days`` of ``table`` by ``rows`` directly, without a journal entry. Layers that took
    tables over must be given."""
    _replace_days(spark, table, rows, days)
    if layers:
        _mark_rewritten(spark, layers, table, days)


def apply(spark: SparkSession, layers: Layers, txn: str) -> None:
    """Apply one journalled transaction, then drop its entry (safe to repeat until then)."""
    meta = spark.table(f"{layers.journal_db}.days_{txn}").collect()
    days = [r["event_date"] for r in meta if r["event_date"] is not None]
    _replace_days(spark, meta[0]["target"], journalled_rows(spark, layers, txn), days)
    _mark_rewritten(spark, layers, meta[0]["target"], days)
    spark.sql(f"DROP TABLE {layers.journal_db}.days_{txn}")
    spark.sql(f"DROP TABLE {layers.journal_db}.rows_{txn}")


def pending(spark: SparkSession, layers: Layers) -> list[str]:
    """Transactions that were journalled but not finished, oldest first."""
    entries = spark.sql(f"SHOW TABLES IN {layers.journal_db} LIKE 'days_*'").collect()
    return sorted(r["tableName"].removeprefix("days_") for r in entries)


def resume(spark: SparkSession, layers: Layers) -> list[str]:
    """Finish every interrupted write, in the order they were started."""
    todo = pending(spark, layers)
    for txn in todo:
        apply(spark, layers, txn)
    return todo


def dictionary(spark: SparkSession, layers: Layers) -> DataFrame:
    """One row per layer and column, as the catalog describes them: ``layer``, ``column_name``,
    ``data_type``, ``partitioned``, ``description``, and from one scan of each layer its ``rows`` and
    those where the column is ``missing``."""
    found = []
    for layer, table in (("raw", layers.raw), ("model", layers.model)):
        columns = spark.catalog.listColumns(table)
        counts = rows(spark, layers, table).agg(F.count("*").alias("_rows"), *[F.count(c.name).alias(c.name) for c in columns])
        described = [
            F.struct(
                F.lit(layer).alias("layer"),
                F.lit(c.name).alias("column_name"),
                F.lit(c.dataType).alias("data_type"),
                F.lit(c.isPartition).alias("partitioned"),
                F.lit(c.description).alias("description"),
                F.col("_rows").alias("rows"),
                (F.col("_rows") - F.col(c.name)).alias("missing"),
            )
            for c in columns
        ]
        found.append(counts.select(F.inline(F.array(*described))))
    return found[0].unionByName(found[1])


def day_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every calendar day of an inclusive window (empty when start is after end)."""
    n = (end - start).days
    return [start + dt.timedelta(days=i) for i in range(n + 1)] if n >= 0 else []
