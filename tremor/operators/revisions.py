"""Version-gated merge of event revisions into the raw layer.

Rule: a stored row is replaced, all columns, only by a revision whose ``updated`` is strictly
greater, and only when both values are non-NULL, so a stored row with a NULL ``updated`` can
never be revised. Unknown keys are inserted. Every stored row is judged alone, even when a
key is (wrongly) stored twice. Stored rows are never deleted.

Applying revisions one at a time in a given order reduces to two per-key aggregates:

* ``first``: the first revision in order. A key that is not stored yet starts as this row.
* ``best``: the first revision, in order, carrying the greatest non-NULL ``updated``. Every
  later revision with a strictly greater ``updated`` wins in turn, so the survivor is the
  earliest row holding the maximum.

A new key ends as ``first`` when its ``updated`` is NULL, else as ``best``. A stored row ends
as ``best`` when that maximum is strictly greater than its own ``updated``. Both aggregates are
``min`` over structs, which Spark computes partially on every map task before the shuffle, so
a key with very many revisions is reduced where the rows are and never gathered into a group.
The merge is then one join of the per-key result with the store on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremor.schemas import RAW_COLUMNS, STORED_RAW_COLUMNS

KEY = "id"
VERSION = "updated"

# Names of merge outcomes.
INSERT = "insert"
UPDATE = "update"


def latest_per_key(df: DataFrame, key: str = KEY, version: str = VERSION) -> DataFrame:
    """One row per key: the greatest ``version``; NULL only when every row of the key has NULL.
    Ties are broken by the remaining columns, so one whole row is taken, never a mix."""
    others = [c for c in df.columns if c != key]
    packed = F.struct(F.col(version).alias("_v"), *[F.col(c) for c in others])
    agg = df.groupBy(key).agg(F.max(packed).alias("_r"))
    return agg.select(key, *[F.col(f"_r.{c}").alias(c) for c in others])


def arrival_order(received_at: str = "received_at", version: str = VERSION) -> list[Column]:
    """Ascending sort key for arrival order: ``received_at``, then greatest ``updated`` first
    with NULL last (for revisions of one key that arrived at the same instant)."""
    return [
        F.col(received_at),
        F.col(version).isNull(),
        -F.unix_micros(F.col(version)),
    ]


def first_arrived(columns: Sequence[str] = RAW_COLUMNS) -> Column:
    """Aggregate: the row that arrived first, as a struct of ``received_at`` and ``columns``. Rows that
    arrived together are told apart by the greatest version, then by the greatest of the other columns
    in turn, with NULL lowest, so the result never depends on the order of the rows."""
    others = [F.col(c) for c in columns if c not in (KEY, VERSION)]
    return F.max(F.struct((-F.unix_micros("received_at")).alias("_age"), VERSION, *others, "received_at"))


def reduce_revisions(
    revisions: DataFrame,
    order: Sequence[Column] = (),
    columns: Sequence[str] = STORED_RAW_COLUMNS,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """Per key: ``first`` and ``best`` (see module doc) as structs of ``columns``, and the
    greatest non-NULL version ``vmax``."""
    payload = [F.col(c) for c in columns if c != key]
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    v = F.col(version)
    first = F.min(F.struct(*order_fields, *payload))
    best = F.min(F.when(v.isNotNull(), F.struct((-F.unix_micros(v)).alias("_nv"), *order_fields, *payload)))
    return revisions.groupBy(key).agg(
        first.alias("_first"), best.alias("_best"), F.max(v).alias("_vmax")
    )


def fold(
    store: DataFrame,
    revisions: DataFrame,
    order: Sequence[Column] = (),
    columns: Sequence[str] = STORED_RAW_COLUMNS,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """Apply ``revisions`` in ``order`` to ``store`` under the strictly-newer rule.

    Returns every resulting row with the merged ``columns`` plus:

    * ``_action``: ``insert``, ``update`` or NULL (unchanged stored row);
    * ``_old_updated``, ``_old_event_time``, ``_old_event_date``: stored values of an update;
    * ``_offered``: the revision's greatest ``updated`` for stored keys that met a revision
      (NULL when all of them had NULL), and ``_met`` whether a revision met the row.
    """
    red = reduce_revisions(revisions, order, columns, key, version)
    s = store.select(*[F.col(c) for c in columns], F.lit(True).alias("_stored"))
    j = s.join(red, on=key, how="full_outer")

    stored = F.coalesce(F.col("_stored"), F.lit(False))
    met = F.col("_first").isNotNull()
    replace = (
        stored
        & F.col(version).isNotNull()
        & F.col("_vmax").isNotNull()
        & (F.col("_vmax") > F.col(version))
    )
    new_first_wins = F.col(f"_first.{version}").isNull()

    def pick(c: str) -> Column:
        if c == key:
            return F.col(key)
        return (
            F.when(replace, F.col(f"_best.{c}"))
            .when(stored, F.col(c))
            .when(new_first_wins, F.col(f"_first.{c}"))
            .otherwise(F.col(f"_best.{c}"))
            .alias(c)
        )

    action = F.when(replace, F.lit(UPDATE)).when(~stored, F.lit(INSERT))
    extras = [
        action.alias("_action"),
        F.when(replace, F.col(version)).alias("_old_updated"),
        F.when(replace, F.col("event_time")).alias("_old_event_time"),
        (F.when(replace, F.col("event_date")) if "event_date" in columns else F.lit(None).cast("date")).alias(
            "_old_event_date"
        ),
        F.when(stored & met, F.col("_vmax")).alias("_offered"),
        (stored & met).alias("_met"),
    ]
    return j.select(*[pick(c) for c in columns], *extras)


def replay(
    revisions: DataFrame,
    order: Sequence[Column],
    columns: Sequence[str] = STORED_RAW_COLUMNS,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """The store that applying ``revisions`` in ``order`` to an empty store leaves: per key
    the first revision when its version is NULL, else the earliest with the greatest version.
    One aggregation, no join."""
    red = reduce_revisions(revisions, order, columns, key, version)
    first_wins = F.col(f"_first.{version}").isNull()
    return red.select(
        *[
            F.col(key)
            if c == key
            else F.when(first_wins, F.col(f"_first.{c}")).otherwise(F.col(f"_best.{c}")).alias(c)
            for c in columns
        ]
    )


def fold_changes(
    store: DataFrame,
    revisions: DataFrame,
    order: Sequence[Column] = (),
    columns: Sequence[str] = STORED_RAW_COLUMNS,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """Only the rows ``fold`` would insert or update, with the same annotations.

    Revisions are reduced once and meet the stored rows of their keys in one join. Those rows are
    found by the revisions' keys alone: keys that measure small (a daily batch against a large raw
    layer) are broadcast, so the stored keys are scanned but not shuffled."""
    red = reduce_revisions(revisions, order, columns, key, version)
    met = store.join(revisions.select(key).distinct(), on=key, how="left_semi").select(
        key,
        F.lit(True).alias("_stored"),
        F.col(version).alias("_old_updated"),
        F.col("event_time").alias("_old_event_time"),
        (F.col("event_date") if "event_date" in columns else F.lit(None).cast("date")).alias("_old_event_date"),
    )
    new = F.col("_stored").isNull()
    first_wins = new & F.col(f"_first.{version}").isNull()
    return (
        red.join(met, on=key, how="left")
        .where(new | (F.col("_vmax") > F.col("_old_updated")))
        .select(
            key,
            *[
                F.when(first_wins, F.col(f"_first.{c}")).otherwise(F.col(f"_best.{c}")).alias(c)
                for c in columns
                if c != key
            ],
            F.when(new, F.lit(INSERT)).otherwise(F.lit(UPDATE)).alias("_action"),
            "_old_updated",
            "_old_event_time",
            "_old_event_date",
        )
    )


def merge_batch(
    store: DataFrame,
    batch: DataFrame,
    columns: Sequence[str] = STORED_RAW_COLUMNS,
    key: str = KEY,
    version: str = VERSION,
) -> DataFrame:
    """Merge one batch: first keep the latest revision per key, then fold it (order is then
    irrelevant, each key has one revision)."""
    latest = latest_per_key(batch.select(*columns), key, version)
    return fold(store, latest, (), columns, key, version)


def merged_table(folded: DataFrame, columns: Sequence[str] = STORED_RAW_COLUMNS) -> DataFrame:
    return folded.select(*columns)


def changes(folded: DataFrame) -> DataFrame:
    """Only inserted and updated rows, with their action and the old partition of updates."""
    return folded.where(F.col("_action").isNotNull())


def change_counts(folded: DataFrame) -> DataFrame:
    """Exactly three rows: ``insert``, ``update`` and ``affected`` (their sum); zero counts kept."""
    agg = folded.agg(
        F.count(F.when(F.col("_action") == INSERT, 1)).alias("ins"),
        F.count(F.when(F.col("_action") == UPDATE, 1)).alias("upd"),
    )
    return agg.select(
        F.inline(
            F.array(
                F.struct(F.lit(INSERT).alias("action"), F.col("ins").alias("rows")),
                F.struct(F.lit(UPDATE).alias("action"), F.col("upd").alias("rows")),
                F.struct(F.lit("affected").alias("action"), (F.col("ins") + F.col("upd")).alias("rows")),
            )
        )
    )


def touched_days(folded: DataFrame) -> DataFrame:
    """Day partitions a merge rewrites: new days of inserts and updates, and old days of
    updates, with per-day counts of inserts, updates landing and updates moving out."""
    ch = changes(folded)
    landing = ch.select(
        F.col("event_date"),
        (F.col("_action") == INSERT).cast("long").alias("inserted"),
        (F.col("_action") == UPDATE).cast("long").alias("updated_in"),
        F.lit(0).cast("long").alias("moved_out"),
    )
    leaving = ch.where(F.col("_action") == UPDATE).select(
        F.col("_old_event_date").alias("event_date"),
        F.lit(0).cast("long").alias("inserted"),
        F.lit(0).cast("long").alias("updated_in"),
        (F.col("_old_event_date") != F.col("event_date")).cast("long").alias("moved_out"),
    )
    return (
        landing.unionByName(leaving)
        .groupBy("event_date")
        .agg(
            F.sum("inserted").alias("inserted"),
            F.sum("updated_in").alias("updated_in"),
            F.sum("moved_out").alias("moved_out"),
        )
    )


def rejected(folded: DataFrame) -> DataFrame:
    """Stored rows that met a revision and were kept, with the reason."""
    kept = folded.where(F.col("_met") & F.col("_action").isNull())
    reason = (
        F.when(F.col(VERSION).isNull(), F.lit("stored_updated_null"))
        .when(F.col("_offered").isNull(), F.lit("batch_updated_null"))
        .when(F.col("_offered") == F.col(VERSION), F.lit("equal"))
        .otherwise(F.lit("older"))
    )
    return kept.select(
        F.col(KEY).alias("id"),
        F.col(VERSION).alias("stored_updated"),
        F.col("_offered").alias("batch_updated"),
        reason.alias("reason"),
    )
