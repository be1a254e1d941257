"""Daily magnitude-bucket counts maintained from the raw layer read as a stream.

The aggregate keeps, per (UTC day, bucket), the event count and the depth sum and count, from
which the mean is exact at any time. There is no watermark: an event of any age updates its
day, and the state holds one row per day and bucket, so it is bounded by the calendar, not by
the data. The checkpoint holds the state and the input offsets, so a restart neither loses
nor double-counts rows. Every micro-batch emits the complete result, which replaces the
output table, so replaying a micro-batch after a failure rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import mag_bucket, utc_day


def bucket_counts(raw: DataFrame) -> DataFrame:
    """Streaming-safe aggregate of measured events per day and bucket."""
    return (
        raw.where(F.col("mag").isNotNull())
        .groupBy(utc_day("event_time").alias("event_date"), mag_bucket("mag").alias("mag_bucket"))
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.sum("depth_km").alias("depth_sum"),
            F.count("depth_km").alias("depth_n"),
        )
    )


def run(spark: SparkSession, stream: DataFrame, output: str, checkpoint: str) -> None:
    """Consume ``stream`` (raw rows) until no input is left, keeping ``output`` current."""
    counts = bucket_counts(stream)

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
