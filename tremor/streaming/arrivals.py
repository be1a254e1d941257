"""Feed an archive of received features to a stream in the order in which they arrived.

A stream of files takes them by modification time, which says nothing about when their rows were
received: an archive that was compacted or copied has its files in any order. ``replay`` therefore
lands the archive by periods of ``received_at``, in folders of their own, and lets the stream read
each folder before the next one lands. A micro-batch so holds whole periods, never part of one, and
nothing that arrived later is read earlier.

A consumer may have to look at all it has kept so far for every micro-batch. Each landing therefore
takes in as many periods as all before it together: a long archive needs few micro-batches, and the
work on what is kept stays in proportion to the archive.

Progress lies in the folder: landed periods stay landed, and the stream's checkpoint knows which of
their files it has read. A replay that stopped anywhere is continued by calling it again. It expects
an archive that no longer grows in periods that have landed.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.functions.columns import MICROS_PER_DAY


def _landed(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was completed."""
    done = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def replay(
    spark: SparkSession,
    received: DataFrame,
    folder: str,
    consume: Callable[[DataFrame], None],
    every_days: int = 240,
    periods: int | None = None,
) -> int:
    """Land ``received`` below ``folder`` by periods of ``every_days`` and call ``consume`` with the
    stream of all landed files after each landing. ``consume`` runs a query with a checkpoint until no
    input is left. With ``periods`` the replay ends after landing so many new ones. Returns the number
    of periods that have not landed yet. Rows without ``received_at`` count as the earliest."""
    length = every_days * MICROS_PER_DAY
    period = F.coalesce(F.floor(F.unix_micros("received_at") / F.lit(length)), F.lit(0))
    found = sorted(r[0] for r in received.select(period.alias("p")).distinct().collect())
    # A folder is named by the last period in it, and all periods before that one have landed too.
    place = lambda p: os.path.join(folder, f"period-{p:06d}")
    landed = max((i + 1 for i, p in enumerate(found) if _landed(spark, place(p))), default=0)
    stream = spark.readStream.schema(received.schema)
    if landed:  # what an earlier replay landed may not be read yet
        consume(stream.parquet(os.path.join(folder, "period-*")))
    end = len(found) if periods is None else min(len(found), landed + periods)
    while landed < end:
        step = max(1, landed)
        if end - landed < 2 * step:  # no small rest
            step = end - landed
        now = found[landed : landed + step]
        arrived = (F.col("received_at") >= F.timestamp_micros(F.lit(now[0] * length))) & (
            F.col("received_at") < F.timestamp_micros(F.lit((now[-1] + 1) * length))
        )
        if 0 in now:
            arrived = arrived | F.col("received_at").isNull()
        received.where(arrived).write.mode("overwrite").parquet(place(now[-1]))
        consume(stream.parquet(os.path.join(folder, "period-*")))
        landed += step
    return len(found) - landed
