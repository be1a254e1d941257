"""Load jobs that write the stored layers.

* ``stage_batch``        - replace the staging table with a checked batch.
* ``merge_into_raw``     - version-gated merge that rewrites only the touched day partitions.
* ``rebuild_model_days`` - idempotent replace of model days from the raw layer.
* ``ingest_run``         - one requested run end to end (fetch, scope, stage, merge, model).
* ``ingest_interval`` / ``model_interval`` - the two halves of a scheduled run.
* ``backfill``           - replay recorded runs in order, each under its own scope.
* ``reset_reload``       - drop both layers and rebuild them from the feature archive.

The merge reads only four columns of the whole raw layer (id, version, day, time) to decide
what changes; full rows are read back only for the touched days, by partition pruning. The
driver sees counts and the list of touched days (calendar metadata), never rows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import as_date
from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.operators.rollup import daily_buckets
from tremor.operators.scope import Scope, run_scope_predicate, valid_runs
from tremor.plans import feed
from tremor.schemas import RAW_COLUMNS, STORED_RAW_COLUMNS
from tremor.sources import layers as lay
from tremor.sources import tables

log = logging.getLogger(__name__)

# Columns of the raw layer the merge needs to decide; every other column is read only for
# the day partitions it rewrites.
DECISION_COLUMNS = ("id", "updated", "event_date", "event_time")


@dataclasses.dataclass
class LoadReport:
    """Counts a load logs."""

    run_id: int | None = None
    fetched: int = 0
    staged: int = 0
    inserted: int = 0
    updated: int = 0
    touched_days: list = dataclasses.field(default_factory=list)
    written: bool = False
    txn: str | None = None
    raw_total: int | None = None
    model_total: int | None = None


def stage_batch(spark: SparkSession, layers: lay.Layers, batch: DataFrame) -> int:
    """Replace the staging table with ``batch``. ``id`` and ``event_time`` are required. The
    batch is computed and checked in full before the table is touched, so a refused batch or a
    failed fetch leaves the earlier one in place."""
    checked = batch.select(
        F.when(F.col("id").isNull(), F.raise_error(F.lit("staged row without id")))
        .otherwise(F.col("id"))
        .alias("id"),
        F.when(F.col("event_time").isNull(), F.raise_error(F.lit("staged row without event_time")))
        .otherwise(F.col("event_time"))
        .alias("event_time"),
        *[c for c in RAW_COLUMNS if c not in ("id", "event_time")],
    )
    with lay.kept(spark, layers, checked) as rows:
        lay.overwrite_table(spark, layers.stage, rows)
    return spark.table(layers.stage).count()


def merge_into_raw(
    spark: SparkSession,
    layers: lay.Layers,
    rows: DataFrame,
    order: Sequence[Column] = (),
    columns: Sequence[str] = STORED_RAW_COLUMNS,
    reduce_first: bool = True,
    apply: bool = True,
) -> LoadReport:
    """Merge revisions into the raw layer under the strictly-newer rule.

    ``rows`` carry ``columns`` (``event_date`` included). With ``reduce_first`` (a batch) they
    are first reduced to the newest revision per id; otherwise they are applied in ``order``.
    Writes nothing when nothing changes. With ``apply=False`` the rewrite is only journalled
    (``report.txn``) and carried out later by ``layers.apply`` or ``layers.resume``."""
    lay.resume(spark, layers)
    if reduce_first:
        rows = revisions.latest_per_key(rows.select(*columns))
    store = lay.rows(spark, layers, layers.raw)
    narrow = store.select(
        *[
            F.col(c) if c in DECISION_COLUMNS else F.lit(None).cast(store.schema[c].dataType).alias(c)
            for c in columns
        ]
    )
    # Counts, touched days and new rows all read the change set, which is computed once.
    with lay.kept(spark, layers, revisions.fold_changes(narrow, rows, order, columns)) as ch:
        counts = {r["_action"]: r["n"] for r in ch.groupBy("_action").agg(F.count("*").alias("n")).collect()}
        report = LoadReport(inserted=counts.get(revisions.INSERT, 0), updated=counts.get(revisions.UPDATE, 0))
        if not counts:
            return report
        updates = ch.where(F.col("_action") == revisions.UPDATE)
        days = ch.select(F.explode(F.array("event_date", "_old_event_date")).alias("d")).where("d is not null")
        touched = sorted(r[0] for r in days.distinct().collect())
        removed = updates.select(
            "id", F.col("_old_updated").alias("updated"), F.col("_old_event_date").alias("event_date")
        )
        kept = store.where(F.col("event_date").isin(touched)).join(
            removed, ["id", "updated", "event_date"], "left_anti"
        )
        new_days = kept.select(*columns).unionByName(ch.select(*columns))
        report.txn = lay.journal(spark, layers, layers.raw, new_days, touched)
    report.touched_days = touched
    if apply:
        lay.apply(spark, layers, report.txn)
        report.written = True
    return report


def rebuild_model_days(
    spark: SparkSession,
    layers: lay.Layers,
    days: Sequence[dt.date],
    raw: DataFrame | None = None,
) -> None:
    """Replace the given model days with a fresh rollup of the raw layer (or of ``raw`` rows
    given in its place); days without measured events end without rows. Raw partitions are
    pruned to those days, the rollup itself keys on the UTC day of ``event_time``."""
    days = sorted(set(days))
    if not days:
        return
    lay.resume(spark, layers)
    if raw is None:
        raw = lay.rows(spark, layers, layers.raw)
    # Prune partitions with a one-day margin so that a row filed under a neighbouring day
    # still reaches the rollup, which keys on the UTC day of event_time itself.
    margin = sorted({d + dt.timedelta(days=k) for d in days for k in (-1, 0, 1)})
    fresh = daily_buckets(raw.where(F.col("event_date").isin(margin))).where(F.col("event_date").isin(days))
    lay.commit_days(spark, layers, layers.model, fresh, days)


def rebuild_model_window(
    spark: SparkSession, layers: lay.Layers, start, end, raw: DataFrame | None = None
) -> None:
    """Idempotent replace of an inclusive date window of the model."""
    rebuild_model_days(spark, layers, lay.day_range(as_date(start), as_date(end)), raw)


def load_table(spark: SparkSession, layers: lay.Layers, table: str, rows: DataFrame) -> None:
    """Write rows of any days into a day-partitioned table, replacing those days. The rows are
    computed once."""
    lay.resume(spark, layers)
    with lay.kept(spark, layers, rows) as stored:
        days = sorted(r[0] for r in stored.select("event_date").distinct().collect())
        lay.replace_days(spark, table, stored, days, layers)


def bootstrap(
    spark: SparkSession,
    layers: lay.Layers,
    raw: DataFrame | None = None,
    model: DataFrame | None = None,
) -> None:
    """Create the layers and load existing raw and model rows into them as they are. The
    tables must be new: rows are appended without a journal entry."""
    lay.ensure(spark, layers)
    if raw is not None:
        lay.append_rows(spark, layers.raw, raw.select(*STORED_RAW_COLUMNS))
    if model is not None:
        lay.append_rows(spark, layers.model, model)


def repair_duplicates(spark: SparkSession, layers: lay.Layers) -> list[dt.date]:
    """Leave one row of each event that is stored more than once: the newest revision, with ties
    settled by the other columns. Only days that lose a row are rewritten, in the raw layer and then
    in the model; they are returned. A second repair changes nothing."""
    lay.resume(spark, layers)
    store = lay.rows(spark, layers, layers.raw)
    columns = store.columns
    repeated = store.groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    with lay.kept(spark, layers, store.join(repeated, "id").select(*columns)) as copies:
        best = revisions.latest_per_key(copies.select("id", *[c for c in columns if c != "id"]))
        spread = copies.groupBy("id", "event_date").agg(F.count("*").alias("n"))
        staying = best.select("id", F.col("event_date").alias("day"))
        losing = spread.join(staying, "id").where((F.col("n") > 1) | (F.col("event_date") != F.col("day")))
        days = sorted(r[0] for r in losing.select("event_date").distinct().collect())
        if days:
            affected = F.col("event_date").isin(days)
            single = store.where(affected).join(copies.select("id").distinct(), "id", "left_anti")
            lay.commit_days(spark, layers, layers.raw, single.select(*columns).unionByName(best.where(affected)), days)
    rebuild_model_days(spark, layers, days)
    return days


def _run_row(spark: SparkSession, root: str, run_id: int):
    rows = tables.run_scopes(spark, root).where(F.col("run_id") == F.lit(int(run_id))).collect()
    if not rows:
        raise ValueError(f"no run {run_id}")
    return rows[0]


def fetch_batch(spark: SparkSession, root: str, run) -> tuple[Scope, DataFrame]:
    """The run's fetched rows inside its scope; fails before any write on a bad page."""
    scope = Scope.from_row(run)
    problem = scope.problem()
    if problem:
        raise ValueError(f"run {run['run_id']} is not runnable: {problem}")
    fetched = feed.fetch_run(spark, root, run["run_id"])
    return scope, fetched.where(scope.predicate())


def load_scope(
    spark: SparkSession,
    layers: lay.Layers,
    rows: DataFrame,
    scope: Scope,
    interactive: bool = True,
    reset: bool = False,
) -> LoadReport:
    """Load the rows of any source that lie in ``scope``: stage, merge, rebuild its model window.

    ``rows`` have the raw columns, as the live feed source and recorded pages give them. An
    ``interactive`` load that finds nothing writes nothing; any other one still rebuilds its
    window. With ``reset``, rows that were found replace all others. Repeating a load changes nothing. The fetched rows are
    complete before anything is written, so a failed fetch leaves the layers as they were."""
    problem = scope.problem()
    if problem:
        raise ValueError(f"the scope can't be loaded: {problem}")
    lay.resume(spark, layers)
    with lay.kept(spark, layers, rows.select(*RAW_COLUMNS).where(scope.predicate())) as batch:
        report = LoadReport(fetched=batch.count())
        if not report.fetched and interactive:
            log.info("nothing fetched; nothing written")
            return report
        report.staged = stage_batch(spark, layers, batch)
    if reset and report.fetched:
        lay.empty(spark, layers)
    merged = merge_into_raw(spark, layers, feat.with_event_date(spark.table(layers.stage)))
    report.inserted, report.updated = merged.inserted, merged.updated
    report.touched_days, report.written = merged.touched_days, True
    rebuild_model_window(spark, layers, scope.start_date, scope.end_date)
    report.raw_total = lay.rows(spark, layers, layers.raw).count()
    report.model_total = lay.rows(spark, layers, layers.model).count()
    log.info(
        "fetched %d, staged %d, affected %d, raw rows %d, model rows %d",
        report.fetched,
        report.staged,
        report.inserted + report.updated,
        report.raw_total,
        report.model_total,
    )
    return report


def ingest_run(spark: SparkSession, root: str, layers: lay.Layers, run_id: int) -> LoadReport:
    """One recorded run end to end: ``load_scope`` over its pages, under its own settings."""
    run = _run_row(spark, root, run_id)
    scope, batch = fetch_batch(spark, root, run)
    report = load_scope(spark, layers, batch, scope, interactive=run["mode"] == "cli", reset=bool(run["reset"]))
    report.run_id = int(run_id)
    if run["reset"] and report.written and not report.fetched:
        lay.empty(spark, layers)  # a recorded reset holds for a scheduled run without events too
    return report


def ingest_interval(spark: SparkSession, root: str, layers: lay.Layers, run_id: int) -> LoadReport:
    """Scheduled first stage: fetch, stage and merge one interval; the model is untouched.
    The returned ``fetched`` count is handed to ``model_interval``."""
    lay.resume(spark, layers)
    run = _run_row(spark, root, run_id)
    _, batch = fetch_batch(spark, root, run)
    with lay.kept(spark, layers, batch) as rows:
        report = LoadReport(run_id=int(run_id), fetched=rows.count())
        if not report.fetched:
            return report
        report.staged = stage_batch(spark, layers, rows)
    merged = merge_into_raw(spark, layers, feat.with_event_date(spark.table(layers.stage)))
    report.inserted, report.updated = merged.inserted, merged.updated
    report.touched_days, report.written = merged.touched_days, merged.written
    return report


def model_interval(spark: SparkSession, root: str, layers: lay.Layers, run_id: int, fetched: int) -> None:
    """Scheduled second stage: rebuild the run's window, even when nothing was fetched."""
    run = _run_row(spark, root, run_id)
    log.info("model stage for run %s after %d fetched rows", run_id, fetched)
    rebuild_model_window(spark, layers, run["start_date"], run["end_date"])


def run_rows(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Every loadable row that a runnable run received inside its own scope, with its ``run_id``."""
    flat = feat.with_event_date(feat.flatten(features, keep=("batch_id",)))
    r = valid_runs(runs).select(
        "run_id", "start_date", "end_date", "min_magnitude",
        "min_latitude", "max_latitude", "min_longitude", "max_longitude",
    )
    scoped = flat.join(r, flat["batch_id"] == r["run_id"]).where(run_scope_predicate())
    return scoped.select("run_id", *STORED_RAW_COLUMNS)


def run_revisions(features: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run, id): the newest loadable revision the run received inside its own scope."""
    # Dealt anew by run and event, so that a run with very many rows is spread over tasks.
    rows = run_rows(features, runs).repartition("run_id", "id")
    packed = F.struct(F.col("updated").alias("_v"), *[F.col(c) for c in STORED_RAW_COLUMNS if c != "id"])
    latest = rows.groupBy("run_id", "id").agg(F.max(packed).alias("_r"))
    return latest.select("run_id", "id", *[F.col(f"_r.{c}").alias(c) for c in STORED_RAW_COLUMNS if c != "id"])


def backfill(spark: SparkSession, root: str, layers: lay.Layers) -> LoadReport:
    """Replay every runnable recorded run in ascending run id under its own scope.

    Sequential application reduces to one ordered fold (see ``operators.revisions``): each
    run contributes its newest revision per id, ordered by run id. A reset run with a
    non-empty batch empties the store first, so only it and later runs matter then. The model
    is rebuilt for the union of the applied runs' windows."""
    lay.resume(spark, layers)
    runs = tables.run_scopes(spark, root)
    revs = run_revisions(tables.features(spark, root), runs)
    resets = revs.join(runs.where(F.col("reset")).select("run_id"), "run_id", "left_semi")
    last_reset = resets.agg(F.max("run_id").alias("r")).collect()[0]["r"]
    applied = valid_runs(runs)
    if last_reset is not None:
        lay.reset(spark, layers)
        revs = revs.where(F.col("run_id") >= F.lit(last_reset))
        applied = applied.where(F.col("run_id") >= F.lit(last_reset))
    report = merge_into_raw(spark, layers, revs, order=[F.col("run_id")], reduce_first=False)
    window_days = (
        applied.select(F.explode(F.sequence("start_date", "end_date")).alias("d")).distinct().collect()
    )
    rebuild_model_days(spark, layers, [r["d"] for r in window_days])
    return report


def reset_reload(spark: SparkSession, root: str, layers: lay.Layers) -> None:
    """Drop both layers and rebuild them from the whole archive of received features: the
    newest revision per id, then the model over every day."""
    lay.reset(spark, layers)
    rows = feat.with_event_date(feat.flatten(tables.features(spark, root)))
    load_table(spark, layers, layers.raw, revisions.latest_per_key(rows.select(*STORED_RAW_COLUMNS)))
    load_table(spark, layers, layers.model, daily_buckets(spark.table(layers.raw)))
