"""Near-duplicate texts by an exact Jaccard join on word shingles with parity sketches.

A parity sketch has a number of places, and every shingle of a set is XORed into one of them.
A shingle that only one of two sets has changes one place at most, so the distance of two
sketches never exceeds the number of shingles in which the sets differ. Sets that reach the
threshold differ in at most D shingles, where D follows from the band of sizes they are in.

1. Documents with equal sets are one node, named by its smallest doc_id.
2. A sketch of D + 1 + q places that differs in D of them agrees in q + 1. So a node may leave
   out its q weakest places, those with the fewest shingles, and two linked nodes still share
   one that both keep. Nodes are joined on the band, place and value of the places they keep.
3. Nodes with a common key are compared with the smallest node that has it, which connects a
   group of near copies by one comparison for each member instead of one for each pair.
4. Where nodes with a common key are still in different components, all pairs across those
   components are tested too: first by sketches of single bits, in blocks of bounded size,
   then exactly.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremor.llm.components import components
from tremor.llm.encoding import release, slices
from tremor.llm.word_hashes import mix, shingle_sets
from tremor.sources.layers import work_folder

_U = np.uint64

# Each band of set sizes reaches to this many times its start.
BAND = 1.5

# Nodes that share a word are compared across components in blocks of at most this many.
BLOCK = 512

SETS = "doc_id bigint, n_shingles bigint, print1 bigint, print2 bigint, keys array<bigint>"


def _ratio(similarity: float) -> tuple[int, int]:
    """The threshold as a fraction, so that it is met exactly."""
    return round(similarity * 10_000), 10_000


def _bands(size: int, similarity: float) -> list[tuple[int, int]]:
    """The bands a set of ``size`` shingles is joined in, each with the number of shingles in
    which linked sets of that band may differ: its own, and the one below when a smaller
    linked set may lie there."""
    width = max(BAND, 1 / similarity)
    own = int(math.log(size) / math.log(width) + 1e-9)
    found = []
    for band in (own, own - 1):
        end = width ** (band + 1)
        if band == own or band >= 0 and size * similarity <= end:
            # The smaller set of a pair lies in the band and lacks at most this many.
            found.append((band, int((1 / similarity - 1) * (math.ceil(end - 1e-9) - 1) + 1e-6)))
    return found


def _keys(shingles: np.ndarray, similarity: float) -> np.ndarray:
    """The join keys of a set: the strongest places of its parity sketch in each band. Sets so
    small that only equal ones are linked have none."""
    keys = []
    for band, differ in _bands(len(shingles), similarity) if len(shingles) else ():
        if not differ:
            continue
        places = differ + 2 + differ // 4
        code = mix(shingles + _U(band))
        place = ((code >> _U(32)) * _U(places) >> _U(32)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        count = np.bincount(place, minlength=places)
        value = np.zeros(places, _U)
        filled = np.flatnonzero(count)
        value[filled] = np.bitwise_xor.reduceat(mix(code[order]), (np.cumsum(count) - count)[filled])
        strong = np.lexsort((np.arange(places), value, count))[-differ - 1 :]
        keys.append(mix(value[strong] + mix(strong.astype(_U) + _U(band << 40))))
    return np.concatenate(keys) if keys else np.zeros(0, _U)


def bit_sketch(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles that fall on each bit, with 8 to 16 bits for a shingle. A
    sketch twice as long as another is folded onto it by XORing its halves."""
    words = 1 << max(0, math.ceil(math.log2(max(1, len(shingles)) / 8)))
    code = mix(shingles)
    bits = np.bincount((code & _U(words * 64 - 1)).astype(np.int64), minlength=words * 64) & 1
    return np.packbits(bits.astype(np.uint8)).view(_U)


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), "text")


def _sets(documents: DataFrame, width: int, similarity: float) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], width)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "print1": [int(mix(s).sum(dtype=_U).view(np.int64)) for s in sets],
                        "print2": [int(mix(s ^ _U(0x5BD1E995)).sum(dtype=_U).view(np.int64)) for s in sets],
                        "keys": [_keys(s, similarity).view(np.int64) for s in sets],
                    }
                )
        release()

    return _texts(documents).mapInPandas(rows, SETS)


def _known(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The shingle sets of the documents named by ``ids`` (node): node, size and shingles."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                sets = shingle_sets(texts[a:b], width)
                found = {"size": [len(s) for s in sets], "shingles": [s.tobytes() for s in sets]}
                yield pd.DataFrame({"node": batch["doc_id"].iloc[a:b].to_numpy(), **found})

    some = _texts(documents).join(ids.withColumnRenamed("node", "doc_id"), "doc_id")
    return some.mapInPandas(rows, "node bigint, size bigint, shingles binary")


def _verified(pairs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets reach the similarity."""
    part, whole = _ratio(similarity)

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                both = np.concatenate([np.frombuffer(x, _U), np.frombuffer(y, _U)])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep.append(whole * same >= part * (len(both) - same))
            yield batch.loc[keep, ["a", "b"]]

    sets = known.select("node", "shingles")
    both = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
    return both.select("a", "b", "x", "y").mapInPandas(linked, "a bigint, b bigint")


def _sketches(known: DataFrame) -> DataFrame:
    """The bit sketch of each node: node, size and sketch."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sketches = [bit_sketch(np.frombuffer(x, _U)).tobytes() for x in batch.pop("shingles")]
            yield batch.assign(sketch=sketches)

    return known.mapInPandas(rows, "node bigint, size bigint, sketch binary")


def _across(shared: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different components among nodes with a common key, where their bit sketches
    allow a link. ``shared``: key, tile, side, node, component, size and sketch of each member;
    a tile holds at most two blocks of a group, whose pairs are taken between the sides."""
    factor = (1 - similarity) / (1 + similarity)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None

        def within(rows: pd.DataFrame) -> pd.DataFrame:
            out_a, out_b = [], []
            keys = rows[["key", "tile"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
            node, comp, size, side = (rows[c].to_numpy() for c in ("node", "component", "size", "side"))
            raw = rows["sketch"].tolist()
            for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
                if (comp[a:b] == comp[a]).all():
                    continue
                short = min(map(len, raw[a:b])) // 8
                bits = np.stack(
                    [np.bitwise_xor.reduce(np.frombuffer(x, _U).reshape(-1, short)) for x in raw[a:b]]
                )
                for i in range(b - a - 1):
                    rest = slice(a + i + 1, b)
                    ok = comp[rest] != comp[a + i]
                    if side[a] != side[b - 1]:
                        ok &= side[rest] != side[a + i]
                    at = np.flatnonzero(ok)
                    if len(at):
                        apart = np.bitwise_count(bits[i + 1 + at] ^ bits[i]).sum(axis=1)
                        at = at[apart <= factor * (size[a + i] + size[rest][at]) + 1e-6]
                        out_a += [int(node[a + i])] * len(at)
                        out_b += node[rest][at].tolist()
            frame = pd.DataFrame({"a": np.minimum(out_a, out_b), "b": np.maximum(out_a, out_b)}, dtype="int64")
            return frame.drop_duplicates()

        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (rows["key"] == rows["key"].iloc[-1]) & (rows["tile"] == rows["tile"].iloc[-1])
            held = rows[last].reset_index(drop=True)
            yield within(rows[~last])
        if held is not None:
            yield within(held)

    dealt = shared.repartition("key", "tile").sortWithinPartitions("key", "tile", "side")
    return dealt.mapInPandas(pairs, "a bigint, b bigint").distinct()


def near_duplicates(documents: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose sets of ``width``-word shingles are similar.

    Returns per row: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id
    that links reach. Words are runs without ASCII white space, without regard to the case of
    A-Z; a text with fewer words is one shingle. A text without words is linked with nothing,
    nor is a row without a doc_id, whose component_id is null. Rows that share a doc_id count
    as one document."""
    spark = documents.sparkSession
    folder = work_folder(spark)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    sets = stored(_sets(documents, width, similarity), "sets")
    prints = ["n_shingles", "print1", "print2"]
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    nodes = filled.groupBy(*prints).agg(F.min("doc_id").alias("node"))
    members = filled.join(nodes, prints).select("doc_id", "node", "keys")
    keys = members.where("doc_id = node").select("node", F.explode("keys").alias("key")).repartition("key")
    least = keys.groupBy("key").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least < most")
    shared = stored(keys.join(least, "key").select("key", "node", "least"), "shared")

    # The only texts that are read again: those of nodes with a common key.
    known = stored(_known(documents, shared.select("node").distinct(), width), "known")
    first = shared.where("node <> least").select(F.col("least").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_verified(first, known, similarity), "links")
    found = components(links)

    placed = stored(
        shared.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node")),
        "placed",
    )
    undecided = (
        placed.groupBy("key")
        .agg(F.count("*").alias("n"), F.min("component").alias("c1"), F.max("component").alias("c2"))
        .where("c1 < c2 and n > 2")
        .select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    dealt = (
        placed.join(undecided, "key")
        .withColumn("side", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.least("side", "other") * F.col("blocks") + F.greatest("side", "other"))
        .select("key", "tile", "side", "node", "component")
    )
    dealt = stored(dealt, "undecided")
    if not dealt.isEmpty():
        sketches = _sketches(known.join(dealt.select("node").distinct(), "node", "left_semi"))
        more = stored(_across(dealt.join(sketches, "node"), similarity), "across")
        links = links.union(_verified(more, known, similarity))
        found = components(links)

    joined = members.join(found, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    smallest = joined.groupBy("doc_id").agg(F.min("component").alias("component"))
    return (
        sets.select("doc_id", "n_shingles")
        .join(smallest, "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )
