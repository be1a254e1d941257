"""From raw documents to training windows: filter, deduplicate, pack.

Each stage takes (spark, docs, root) and works on what the one before it kept. ``docs`` has the
columns of the documents table, and so has the result of every stage but the last. ``run``
writes each stage's result as Parquet under ``spark.checkpoint.dir`` before the next one reads
it, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import language_id, line_dedup, packing, shingle_join, toxicity
from tremor.llm.names import unused
from tremor.llm.queries import SEPARATOR_ID, word_tokenizer
from tremor.sources.layers import work_folder
from tremor.sources.tables import read_table

# A document is rejected when no language has at least this mean probability over its bytes.
SURE_OF_LANGUAGE = 0.4


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a classifier fitted to the labelled ones takes for toxic."""
    sample = toxicity.sample_labelled(docs, read_table(spark, root, "labels"), F.lit(True))
    scored = toxicity.score(docs, toxicity.fit(sample["text"], sample["toxic"]))
    return scored.where("toxicity < 0.5").select(*docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters or in no known language; name the language where it is
    missing. If no document names one, all with letters stay as they are."""
    sample = language_id.sample_labelled(docs, F.lit(True))
    network = language_id.train(sample["text"], sample["lang"])
    found = language_id.identify(docs, network)
    sure = found.where(F.col("lang_score") >= SURE_OF_LANGUAGE)
    if network.languages == [language_id.UNKNOWN]:
        return sure.select(*docs.columns)
    sure = sure.where(F.col("lang_pred") != language_id.UNKNOWN)
    return sure.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document holds, and count the characters anew."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near copies, and one row of it.
    Different texts that share a doc_id are documents of their own; all but one of them give way
    to near copies under other ids. Documents without a doc_id can't be told apart from others
    and stay."""
    number = unused(docs, "number")
    own = _numbered(docs.where("doc_id is not null"), number)
    groups = shingle_join.near_duplicates(own.select(F.col(number).alias("doc_id"), "text"))
    # Most documents stay as they are. Only the others are listed, so that a short list goes to the
    # texts instead of all texts being shuffled.
    listed = groups.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    listed = listed.where("n_rows > 1 or doc_id <> component_id")
    path = os.path.join(work_folder(spark), "copies")
    listed.select(F.col("doc_id").alias(number), (F.col("doc_id") == F.col("component_id")).alias("first")).write.parquet(path)
    copies = spark.read.schema(f"{number} bigint, first boolean").parquet(path)
    alone = own.join(copies, number, "left_anti")
    repeated = own.join(copies.where("first").select(number), number, "left_semi").dropDuplicates([number])
    kept = alone.select(*docs.columns).union(repeated.select(*docs.columns))
    return kept.union(docs.where("doc_id is null"))


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number for each text in the column ``name``: its doc_id, or for all but one of
    the texts that share a doc_id, a hash above the usual ids."""
    text, first = F.xxhash64("text"), unused(docs, "first_text")
    texts = docs.groupBy("doc_id").agg(F.min(text).alias(first), F.max(text).alias("last_text"))
    shared = texts.where(F.col(first) != F.col("last_text")).select("doc_id", first)
    if shared.isEmpty():
        return docs.withColumn(name, F.col("doc_id"))
    high = F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2))
    number = F.when(text != F.col(first), high).otherwise(F.col("doc_id"))
    return docs.join(shared, "doc_id", "left").withColumn(name, number)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the tokens of the remaining documents into training windows."""
    return packing.pack(docs, word_tokenizer(), SEPARATOR_ID)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the packed windows' pieces."""
    folder = work_folder(spark)
    docs = read_table(spark, root, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
