"""Token ids of a corpus in compressed binary shards, and the way back.

``write`` sorts documents by id, encodes their texts and stores the ids as range-coded blocks
(see ``range_coder``). A shard is a Parquet file whose rows are blocks: the coded ids, the
documents they belong to with their lengths, and the shard and block number that give the
order of the whole. Parquet's commit protocol makes a retried task harmless, and any block
can be read alone. ``read`` decodes the blocks in parallel and returns a row per document.

A null or empty text gives a document that holds only the end id. Documents with a null id
come first; repeated ids keep all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm import range_coder
from tremor.llm.encoding import library_encoder, slices, tokenizer_text

# Ids of a block at least (a block ends with a document).
BLOCK_IDS = 4_000_000

# Characters encoded at one time; more of them share more words.
SLICE_CHARS = 4_000_000

BLOCKS = "shard int, block int, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, coded binary"
DOCUMENTS = "doc_id bigint, start bigint, ids binary"


def write(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Store the token ids of ``documents`` (doc_id, text), each followed by ``end_id``."""
    tokenizer = tokenizer_text(tokenizer_path)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = library_encoder(tokenizer)
        shard, block = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        names: list[int | None] = []
        lengths: list[int] = []

        def coded() -> pd.DataFrame:
            ids = np.concatenate(held)
            row = (shard, block, list(names), list(lengths), len(ids), range_coder.encode(ids))
            return pd.DataFrame([row], columns=["shard", "block", "doc_ids", "lengths", "n_ids", "coded"])

        size = 0
        for batch in batches:
            keys = [None if pd.isna(k) else int(k) for k in batch["doc_id"]]
            texts = batch["text"].tolist()
            for a, b in slices(texts, SLICE_CHARS):
                ids, n = encoder.encode(texts[a:b])
                held.append(np.insert(ids, np.cumsum(n), end_id))
                names += keys[a:b]
                lengths += (n + 1).tolist()
                size += len(held[-1])
                if size >= BLOCK_IDS:
                    yield coded()
                    block, size = block + 1, 0
                    held.clear(), names.clear(), lengths.clear()
        if held:
            yield coded()

    # The hash of the text spreads a document id that many rows share.
    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.select("doc_id", "text").mapInPandas(blocks, BLOCKS).write.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: its doc_id, ids (little-endian unsigned 32-bit) and ``start``,
    the number of ids of all documents before it."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, doc_ids, lengths, coded in zip(*batch.columns):
                ids = range_coder.decode(coded.as_py()).astype("<u4", copy=False)
                bounds = np.append(0, np.cumsum(lengths.values.to_numpy()))
                for at in range(0, len(bounds) - 1, 1000):
                    part = bounds[at : at + 1001]
                    # The ids of these documents lie side by side, just as Arrow keeps binary values.
                    places = ((part - part[0]) * 4).astype(np.int32)
                    held = [None, pa.py_buffer(places), pa.py_buffer(ids[part[0] : part[-1]])]
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids.values.slice(at, 1000),
                            pa.array(offset.as_py() + part[:-1]),
                            pa.Array.from_buffers(pa.binary(), len(part) - 1, held),
                        ],
                        names=["doc_id", "start", "ids"],
                    )

    stored = spark.read.parquet(path)
    shards = stored.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        stored.select("shard", "block", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("block_start"))
        .join(shards, "shard")
        .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("offset"))
    )
    # The offsets join the coded blocks, which are several times smaller than their ids.
    return stored.join(offsets, ["shard", "block"]).select("offset", "doc_ids", "lengths", "coded").mapInArrow(
        documents, DOCUMENTS
    )
