"""Alerts for strong events, raised once per event while features stream in.

Each micro-batch is reduced to the first strong row of every id, and ids that an earlier batch
alerted are left out. Alerts are written in a folder per micro-batch: a batch that is repeated after
a failure looks only at the alerts of earlier batches and overwrites its own, so no alert is lost or
raised twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.operators import features as feat
from tremor.operators import revisions

STRONG_MAGNITUDE = 4.5
ALERT_COLUMNS: tuple[str, ...] = ("id", "alerted_at", "event_time", "mag", "place")
ALERT_DDL = "id string, alerted_at timestamp, event_time timestamp, mag double, place string"


def first_strong(features: DataFrame, magnitude: float = STRONG_MAGNITUDE) -> DataFrame:
    """The alert of every id with a strong row among ``features``, from the first that arrived."""
    strong = feat.flatten(features, keep=("received_at",)).where(F.col("mag") >= magnitude)
    return (
        strong.groupBy("id")
        .agg(revisions.first_arrived().alias("first"))
        .select("id", F.col("first.received_at").alias("alerted_at"), *[f"first.{c}" for c in ALERT_COLUMNS[2:]])
    )


def run(stream: DataFrame, output: str, checkpoint: str, magnitude: float = STRONG_MAGNITUDE) -> None:
    """Consume ``stream`` (received features, in arrival order) until no input is left, adding the
    alerts of each micro-batch to the Parquet table at ``output``."""
    spark = stream.sparkSession
    # An empty first part, so that the table can be read before the first alert.
    spark.createDataFrame([], ALERT_DDL).write.mode("ignore").parquet(os.path.join(output, "batch=-1"))

    def alert(batch: DataFrame, batch_id: int) -> None:
        known = batch.sparkSession.read.schema(f"{ALERT_DDL}, batch bigint").parquet(output)
        fresh = first_strong(batch, magnitude).join(known.where(F.col("batch") < batch_id), "id", "left_anti")
        fresh.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    query = (
        stream.writeStream.foreachBatch(alert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
