"""The operators applied to the stored tables: functions of (spark, root), where ``root`` holds
``documents.parquet``, ``embeddings.parquet``, ``pages.parquet`` and ``labels.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm import (
    graph_search,
    html_text,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    personal_data,
    shingle_join,
    speculative_bpe,
    token_archive,
    toxicity,
    vector_dedup,
)
from tremor.sources.layers import work_folder
from tremor.sources.tables import read_table

END_ID = 2
SEPARATOR_ID = 1


def word_tokenizer() -> str:
    """The word-level byte-pair tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def archived_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back, and describe each."""
    path = os.path.join(work_folder(spark), "tokens")
    token_archive.write(read_table(spark, root, "documents"), path, word_tokenizer(), END_ID)
    stored = token_archive.read(spark, path)
    return stored.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Drop lines that an earlier document holds, and describe what each document keeps."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are nine tenths the same."""
    return shingle_join.near_duplicates(read_table(spark, root, "documents"), width=3, similarity=0.9)


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Pack the tokens of all documents into training windows."""
    packed = packing.pack(read_table(spark, root, "documents"), word_tokenizer(), SEPARATOR_ID)
    return packed.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step_group",
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents, with digests of both results."""
    done = speculative_bpe.round_trip(read_table(spark, root, "documents"), word_tokenizer())
    return done.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Link vectors of one label whose cosine is at least 0.98."""
    return vector_dedup.near_duplicates(read_table(spark, root, "embeddings"), cosine=0.98)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    embeddings = read_table(spark, root, "embeddings")
    return graph_search.nearest(embeddings, embeddings.where(F.col("vec_id") % 50 == 0), k=5)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The fifty documents that match each benchmark item best, with their scores."""
    documents = read_table(spark, root, "documents")
    index = os.path.join(work_folder(spark), "signatures")
    lexical_search.write_index(documents, index)
    return lexical_search.search(documents, index, read_table(spark, root, "benchmark"), k=50)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents hold personal data: plainly written ones counted by kind, and all spans."""
    documents = read_table(spark, root, "documents")
    finder = personal_data.train(personal_data.sample_texts(documents))
    found = personal_data.find(documents.select("doc_id", "text"), finder)
    plain = F.filter("personal_data", lambda s: s["plain"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(number, personal_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed("personal_data").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with a classifier that has seen four fifths of the labels."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = toxicity.sample_labelled(documents, read_table(spark, root, "labels"), ~held_out)
    scored = toxicity.score(documents.select("doc_id", "text"), toxicity.fit(sample["text"], sample["toxic"]))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents from a network that has seen two thirds of them."""
    documents = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    sample = language_id.sample_labelled(documents, ~held_out)
    network = language_id.train(sample["text"], sample["lang"])
    found = language_id.identify(documents.select("doc_id", "text"), network)
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all web pages."""
    pages = read_table(spark, root, "pages")
    found = html_text.extract(pages, html_text.train(html_text.sample_pages(pages)))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
