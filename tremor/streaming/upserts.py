"""Keep the raw layer current from a stream of received features.

Each micro-batch is split into loadable rows and a quarantine. Loadable rows are folded into
the raw layer in arrival order (``received_at``; revisions of one id that arrived together:
greatest ``updated`` first, NULL last) under the strictly-newer rule, rewriting only the day
partitions that change. Folding a micro-batch in arrival order gives the same store as
applying its rows one by one, so the result does not depend on where batch boundaries fall.

Each micro-batch decides against the stored keys (four columns of the raw layer, joined to
the micro-batch's reduced revisions, broadcast when small), so the trigger interval should
let a micro-batch amortise that scan; only the day partitions it changes are rewritten.

Progress: the query's checkpoint records which input files each micro-batch read. A restarted
query repeats at most the batch it was in, which changes nothing: its revisions are no longer
newer than what they stored. Refused rows are kept whole, in a quarantine folder beside the
checkpoint, so several streams can feed the same layers one after the other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tremor.operators import features as feat
from tremor.operators import revisions
from tremor.plans import loads
from tremor.sources import layers as lay
from tremor.streaming import arrivals


def upsert_batch(layers: lay.Layers, quarantine: str):
    """The ``foreachBatch`` function: quarantine, then fold."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, refused = feat.split_quarantine(batch)
        refused.write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={batch_id}"))
        rows = feat.with_event_date(feat.flatten(batch, keep=("received_at",)))
        loads.merge_into_raw(spark, layers, rows, order=revisions.arrival_order(), reduce_first=False)

    return apply


def run(spark: SparkSession, stream: DataFrame, layers: lay.Layers, checkpoint: str) -> None:
    """Consume ``stream`` (received features) until no input is left, merging every
    micro-batch into the raw layer of ``layers``. A partition rewrite that a crash left
    unfinished is completed before the first micro-batch."""
    lay.resume(spark, layers)
    query = (
        stream.writeStream.foreachBatch(upsert_batch(layers, f"{checkpoint.rstrip('/')}-quarantine"))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(spark: SparkSession, received: DataFrame, layers: lay.Layers, folder: str, **options) -> int:
    """Merge an archive of received features in arrival order, whatever the order of its files.
    ``folder`` holds the progress: calling again with the same one continues a replay that stopped.
    ``options`` and the result are those of ``arrivals.replay``."""
    checkpoint = os.path.join(folder, "checkpoint")
    return arrivals.replay(
        spark,
        received,
        os.path.join(folder, "landing"),
        lambda stream: run(spark, stream, layers, checkpoint),
        **options,
    )
