"""Removing lines that earlier documents already hold, with levelled sorted runs of hashes.

Documents are taken in batches of rising doc_id. ``LineRuns`` keeps the hashes of all lines
seen so far, each with the document that owns it, as sorted runs: a batch keeps those of its
lines that an anti-join against the runs leaves over, and writes them as a run of its own.
When ``fan_in`` runs stand on one level they are merged into one run of the next, so there
are never more than a few to look into, and each hash is rewritten a logarithmic number of
times. The runs serve one call; each call starts with none.

Everything is built-in functions over DataFrames. A line that very many documents share is
reduced to one row before it is shuffled, and lines are matched to documents by hash and
document together, so no single line gathers its documents in one task.
"""

from __future__ import annotations

import os
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.names import unused
from tremor.sources.layers import work_folder

# White space that doesn't count at either end of a line.
_BLANKS = " \t\n\x0b\x0c\r"

# Stands for a missing doc_id, which comes after all others.
_LAST = (1 << 63) - 1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


class LineRuns:
    """Sorted runs of (hash, check, owner): 128 bits for a line and the document that keeps it."""

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels: list[list[DataFrame]] = []
        self._written = 0

    def _run(self, rows: DataFrame) -> DataFrame:
        path = os.path.join(self.folder, f"run-{self._written}")
        self._written += 1
        rows.repartition("hash", "check").sortWithinPartitions("hash", "check").write.parquet(path)
        return self.spark.read.schema("hash bigint, check bigint, owner bigint").parquet(path)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of lines (hash, check, owner) whose owners come after all earlier ones."""
        fresh = lines.groupBy("hash", "check").agg(F.min("owner").alias("owner"))
        for run in self.runs():
            fresh = fresh.join(run, ["hash", "check"], "left_anti")
        level, run = 0, self._run(fresh)
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fan_in:
                return
            run = self._run(reduce(DataFrame.union, self.levels[level]))
            self.levels[level] = []
            level += 1

    def runs(self) -> list[DataFrame]:
        return [run for level in reversed(self.levels) for run in level]


def drop_repeated_lines(documents: DataFrame, min_chars: int = 10, batches: int = 4) -> DataFrame:
    """``documents`` without the lines that a document of smaller doc_id holds.

    Lines are compared without white space at their ends and without regard to the case of
    A-Z; those with fewer than ``min_chars`` characters always stay, and so do repetitions
    inside the document that keeps a line. All columns are kept, ``text`` with the remaining
    lines, and ``n_lines`` (before) and ``n_dropped`` are added.

    A null or empty text is one empty line. Rows without a doc_id count as one document that
    comes last, rows that share a doc_id as one document."""
    spark = documents.sparkSession
    folder = work_folder(spark)
    owner = F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))
    cuts = documents.agg(
        F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000).alias("cuts")
    ).first()["cuts"] or []

    long_lines = F.filter(F.transform(_lines(F.col("text")), _key), lambda k: F.char_length(k) >= min_chars)
    path = os.path.join(folder, "lines")
    (
        documents.select(owner.alias("owner"), F.explode(F.array_distinct(long_lines)).alias("key"))
        .select(
            F.xxhash64("key").alias("hash"),
            F.xxhash64(F.lit("check"), "key").alias("check"),
            "owner",
            _batch(F.col("owner"), cuts).alias("batch"),
        )
        .write.partitionBy("batch")
        .parquet(path)
    )
    lines = spark.read.schema("hash bigint, check bigint, owner bigint, batch int").parquet(path)
    seen = LineRuns(spark, folder)
    for i in range(len(cuts) + 1):
        seen.add(lines.where(F.col("batch") == i).drop("batch"))

    kept = reduce(DataFrame.union, seen.runs())
    number, gone = unused(documents, "_owner"), unused(documents, "_dropped")
    dropped = (
        lines.join(kept, ["hash", "check", "owner"], "left_anti")
        .groupBy(F.col("owner").alias(number))
        .agg(F.collect_set("hash").alias(gone))
    )
    return _without(documents.withColumn(number, owner).join(dropped, number, "left").drop(number), gone, min_chars)


def _batch(owner: Column, cuts: list[int]) -> Column:
    """The number of cuts below an owner."""
    return reduce(lambda n, cut: n + (owner > F.lit(cut)).cast("int"), cuts, F.lit(0))


def _without(rows: DataFrame, gone: str, min_chars: int) -> DataFrame:
    """Take the lines whose hashes are in the column ``gone`` out of ``text``."""

    def stays(line: Column) -> Column:
        key = _key(line)
        return (F.char_length(key) < min_chars) | ~F.array_contains(gone, F.xxhash64(key))

    before, after = unused(rows, "_lines"), unused(rows, "_kept")
    rows = rows.withColumn(before, _lines(F.col("text")))
    rows = rows.withColumn(after, F.when(F.col(gone).isNull(), F.col(before)).otherwise(F.filter(before, stays)))
    return (
        rows.withColumn("text", F.array_join(after, "\n"))
        .withColumn("n_lines", F.size(before).cast("long"))
        .withColumn("n_dropped", (F.size(before) - F.size(after)).cast("long"))
        .drop(before, after, gone)
    )
