"""Ranked search for words in all documents, with bit-sliced signatures.

The index keeps no texts. Documents of about the same size share a shard, a table of bits with one
row for each document. Every term of a document sets a few bits of its row (a Bloom filter), and
so does the term together with each frequency level that it reaches. The table is stored by
columns ("slices"): a slice has one bit for each document, so the documents that may hold a term
are the bitwise AND of its slices.

A bit may be set by other terms, but none is ever missing. So the sum of the weights of a query's
slices, taken level by level, is an upper bound of a document's score:

1. The documents with the highest bounds are scored exactly. The k-th best of them sets the score
   that a result must reach.
2. Every document whose bound reaches it is scored exactly too. All others can't be results.
"""

from __future__ import annotations

import dataclasses
import math
import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.encoding import slices
from tremor.llm.word_hashes import Words, mix
from tremor.sources.layers import work_folder

_U = np.uint64

# Frequencies from which a term sets bits of a further level.
LEVELS = (1, 2, 3, 4, 6, 9, 16)

# Bits of a row for each entry (a term at one level), and bits that an entry sets.
BITS, HASHES = 12, 5

# A shard is closed at this many documents, or this many entries.
SHARD_DOCUMENTS, SHARD_ENTRIES = 1024, 1_000_000

# Terms, counted once for each document, that a task gathers before it hands on their counts.
HELD = 4_000_000

# Queries that are searched for in one pass over the index.
BLOCK = 500

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_SPACED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))

# A row is either a shard or the statistics of some documents.
_SHARD = ("width", "doc_ids", "lengths", "slices")
_STATISTICS = ("documents", "words", "terms", "counts")
INDEX = (
    "width bigint, doc_ids array<bigint>, lengths array<bigint>, slices binary, "
    "documents bigint, words bigint, terms array<bigint>, counts array<bigint>"
)


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return TERM.findall((text or "").encode().lower().decode())


def _hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms of the texts, and where each text's begin."""
    words = Words([t.encode().translate(_SPACED).decode() for t in texts])
    return words.hashes(), words.bounds


def _places(entries: np.ndarray, width: int) -> np.ndarray:
    """The bits that entries set in a row of ``width`` bits: one line for each of the hashes."""
    step = (entries << _U(32)) | (entries >> _U(32)) | _U(1)
    turns = entries + step * np.arange(HASHES, dtype=_U)[:, None]
    return ((turns >> _U(32)) * _U(width) >> _U(32)).astype(np.int64)


def _at_level(terms: np.ndarray, level: int) -> np.ndarray:
    """The entries of terms at a level, before they are mixed."""
    return terms + _U(level << 56)


def _shard(rows: list[tuple[int, int, np.ndarray]]) -> pd.DataFrame:
    """One shard of the index from documents: id, number of terms and entries."""
    width = BITS * max(1, max(len(entries) for _, _, entries in rows))
    bits = np.zeros((width, -(-len(rows) // 64) * 64), bool)
    for row, (_, _, entries) in enumerate(rows):
        bits[_places(entries, width).ravel(), row] = True
    packed = np.packbits(bits, axis=1, bitorder="little")
    values = (width, [i for i, _, _ in rows], [n for _, n, _ in rows], packed.tobytes())
    return pd.DataFrame([dict(zip(_SHARD, values)) | dict.fromkeys(_STATISTICS)])


def _statistics(words: int, terms: list[np.ndarray]) -> pd.DataFrame:
    """The number of documents that hold each term, from the terms of each document."""
    distinct, counts = np.unique(np.concatenate(terms), return_counts=True)
    values = (len(terms), words, distinct.view(np.int64), counts)
    return pd.DataFrame([dict.fromkeys(_SHARD) | dict(zip(_STATISTICS, values))])


def write_index(documents: DataFrame, path: str) -> None:
    """Index the texts of ``documents`` (doc_id, text) as a Parquet table at ``path``.

    Rows without a term are left out. Those without a doc_id count towards the statistics, but as
    nothing names them they are never results. Rows that share a doc_id are documents of their own."""

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list] = {}  # documents by the binary logarithm of their number of entries
        held: dict[int, int] = {}
        seen: list[np.ndarray] = []
        words = 0
        for batch in batches:
            ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
            texts = [t or "" for t in batch["text"]]
            for a, b in slices(texts):
                hashes, bounds = _hashes(texts[a:b])
                for i, start, end in zip(ids[a:b], bounds.tolist(), bounds[1:].tolist()):
                    if start == end:
                        continue
                    terms, often = np.unique(hashes[start:end], return_counts=True)
                    seen.append(terms)
                    words += end - start
                    if i is None:
                        continue
                    levels = [lev for lev in LEVELS if lev <= often.max()]
                    entries = mix(np.concatenate([_at_level(terms[often >= lev], lev) for lev in levels]))
                    size = len(entries).bit_length()
                    waiting.setdefault(size, []).append((i, end - start, entries))
                    held[size] = held.get(size, 0) + len(entries)
                    if len(waiting[size]) >= SHARD_DOCUMENTS or held[size] >= SHARD_ENTRIES:
                        yield _shard(waiting.pop(size))
                        del held[size]
                if sum(map(len, seen)) >= HELD:
                    yield _statistics(words, seen)
                    seen, words = [], 0
        for rows in waiting.values():
            yield _shard(rows)
        if seen:
            yield _statistics(words, seen)

    documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(indexed, INDEX).write.parquet(path)


@dataclasses.dataclass(frozen=True)
class Queries:
    """Queries with the weights of their terms, and the size of the collection."""

    names: list
    terms: list[dict[str, int]]
    documents: int
    words: int

    def damping(self, length: np.ndarray | int) -> np.ndarray | int:
        """How strongly a document of this many terms damps frequencies, against 100 for a mean one."""
        return 50 + 50 * length * self.documents // self.words

    def score(self, text: str, queries: list[int]) -> list[int]:
        """The exact scores of a text for some of the queries."""
        found = terms_of(text)
        often = Counter(found)
        m = self.damping(len(found))
        gain = lambda tf: 1_000_000_000 * tf // (1000 * tf + 20 * m)
        return [sum(w * gain(often[t]) for t, w in self.terms[q].items() if t in often) for q in queries]


class _Bounds:
    """Upper bounds of the scores of a shard's documents for all queries."""

    def __init__(self, queries: Queries):
        self._queries = queries
        flat = [(q, t, w) for q, terms in enumerate(queries.terms) for t, w in terms.items()]
        distinct = {t: i for i, t in enumerate(sorted({t for _, t, _ in flat}))}
        hashes, _ = _hashes([" ".join(distinct)])
        self._entries = [mix(_at_level(hashes, level)) for level in LEVELS]
        self._query = np.array([q for q, _, _ in flat], np.int64)
        self._term = np.array([distinct[t] for _, t, _ in flat], np.int64)
        self._weight = np.array([w for _, _, w in flat], np.float32)

    def of(self, width: int, lengths: np.ndarray, packed: bytes) -> np.ndarray:
        """One line for each query, one column for each document."""
        table = np.frombuffer(packed, np.uint8).reshape(width, -1).view(_U)
        m = self._queries.damping(lengths)
        total = np.zeros((len(self._queries.terms), len(lengths)))
        before, held = 0, np.arange(len(self._entries[0]))
        for entries, following in zip(self._entries, [*LEVELS[1:], None]):
            rows = np.bitwise_and.reduce(table[_places(entries[held], width)], axis=0)
            some = rows.any(axis=1)
            held, rows = held[some], rows[some]
            if not len(held):
                break
            place = np.full(len(entries), -1)
            place[held] = np.arange(len(held))
            at = place[self._term]
            query, weight, at = self._query[at >= 0], self._weight[at >= 0], at[at >= 0]
            bits = np.unpackbits(rows.view(np.uint8), axis=1, count=len(lengths), bitorder="little")
            first = np.flatnonzero(np.diff(query, prepend=-1))
            sums = np.add.reduceat(bits[at] * weight[:, None], first, axis=0)
            # The most that a frequency of this level can gain, beyond that of the level before. Sums
            # in single precision are off by far less than one in 10,000.
            top = None if following is None else following - 1
            most = 1_000_000 if top is None else 1_000_000_000 * top // (1000 * top + 20 * m)
            total[query[first]] += sums * 1.0001 * (most - before)
            before = most
        return total


def _exact(documents: DataFrame, candidates: DataFrame, queries: Queries, few: bool = False) -> DataFrame:
    """Score the pairs of a query and a document in ``candidates`` on the whole texts. Only a number
    of them that the block of queries bounds (``few``) is sent to the texts."""
    wanted = candidates.groupBy("doc_id").agg(F.collect_list("query").alias("queries"))
    if few:
        wanted = F.broadcast(wanted)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text, asked in zip(batch["doc_id"], batch["text"], batch["queries"]):
                rows += [(q, i, s) for q, s in zip(asked, queries.score(text, asked)) if s > 0]
            yield pd.DataFrame(rows, columns=["query", "doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    return texts.mapInPandas(scored, "query int, doc_id bigint, score bigint")


def _best(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _candidates(index: DataFrame, queries: Queries, k: int, least: np.ndarray | None) -> DataFrame:
    """(query, doc_id, score) with the bound as score: the k highest of each query and task, or all
    that reach the ``least`` score of their query."""

    def bounded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bounds = _Bounds(queries)
        n = len(queries.terms)
        top, ids = np.zeros((n, 0)), np.zeros((n, 0), np.int64)
        for batch in batches:
            for width, doc_ids, lengths, packed in zip(batch["width"], batch["doc_ids"], batch["lengths"], batch["slices"]):
                found = bounds.of(int(width), lengths.astype(np.int64), packed)
                if least is not None:
                    query, at = np.nonzero((found >= least[:, None]) & (found > 0))
                    yield pd.DataFrame({"query": query, "doc_id": doc_ids[at], "score": found[query, at]})
                    continue
                top = np.concatenate([top, found], axis=1)
                ids = np.concatenate([ids, np.broadcast_to(doc_ids, found.shape)], axis=1)
                if top.shape[1] > k:
                    best = np.argpartition(-top, k - 1, axis=1)[:, :k]
                    top, ids = np.take_along_axis(top, best, 1), np.take_along_axis(ids, best, 1)
        query, at = np.nonzero(top)
        yield pd.DataFrame({"query": query, "doc_id": ids[query, at], "score": top[query, at]})

    shards = index.where("slices is not null").select("width", "doc_ids", "lengths", "slices")
    return shards.mapInPandas(bounded, "query int, doc_id bigint, score double")


def _weighted(index: DataFrame, items: list[tuple[object, list[str]]], documents: int, words: int) -> Queries:
    """Queries whose terms weigh the more the fewer documents hold them."""
    spark = index.sparkSession
    distinct = sorted({t for _, terms in items for t in terms})
    hashes = _hashes([" ".join(distinct)])[0].view(np.int64).tolist()
    asked = spark.createDataFrame(list(zip(hashes, distinct)), "hash bigint, term string")
    held = index.where("terms is not null").select(F.explode(F.arrays_zip("terms", "counts")).alias("x"))
    held = held.select(F.col("x.terms").alias("hash"), F.col("x.counts").alias("n"))
    rows = held.join(F.broadcast(asked), "hash").groupBy("term").agg(F.sum("n").alias("n")).collect()
    weight = {r["term"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["n"] + 1))) for r in rows}
    terms = [{t: weight[t] for t in terms if weight.get(t)} for _, terms in items]
    return Queries([name for name, _ in items], terms, documents, words)


def search(documents: DataFrame, index_path: str, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each of ``items`` (item_id, text):
    item_id, rank, doc_id, score. Equal scores are ranked by doc_id.

    ``documents`` are those that the index was written from. Items go through the index in blocks.
    Rows that share an item_id are one item with the terms of all their texts; an item without
    terms has no results."""
    spark = documents.sparkSession
    index = spark.read.schema(INDEX).parquet(index_path)
    n_documents, n_words = index.agg(F.sum("documents"), F.sum("words")).first()
    folder = work_folder(spark)
    results = os.path.join(folder, "results")
    name = f"item_id {items.schema['item_id'].dataType.simpleString()}"
    schema = f"{name}, rank int, doc_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(results)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    for number, block in enumerate(_blocks(items) if n_documents else ()):
        queries = _weighted(index, block, n_documents, n_words)
        likely = stored(_best(_candidates(index, queries, k, None), k), f"likely-{number}")
        least = np.zeros(len(block))
        for row in _best(_exact(documents, likely, queries, few=True), k).where(F.col("rank") == k).collect():
            least[row["query"]] = row["score"]
        found = _best(_exact(documents, _candidates(index, queries, k, least), queries), k)
        names = spark.createDataFrame(list(enumerate(queries.names)), f"query int, {name}")
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found.write.mode("append").parquet(results)
    return spark.read.schema(schema).parquet(results)


def _blocks(items: DataFrame) -> Iterator[list[tuple[object, list[str]]]]:
    """The items with their distinct terms, a bounded number at a time."""
    rows: dict[object, set[str]] = {}
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if row["item_id"] not in rows and len(rows) == BLOCK:
            yield [(name, sorted(terms)) for name, terms in rows.items()]
            rows = {}
        rows.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    if rows:
        yield [(name, sorted(terms)) for name, terms in rows.items()]
