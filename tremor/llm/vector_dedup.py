"""Near-duplicate vectors by an exact subspace pigeonhole join.

Vectors are scaled to length one, so a cosine of at least c means a squared distance of at
most 2 - 2c. A fixed random rotation spreads their variation over all coordinates, which are
then split into low-dimensional blocks. If two vectors lie within that distance, then in some
block they lie within the share of it that the block's dimensions have of all. So each block
is range-joined on its own, over a grid on its first coordinates whose cells are wider than
the range, and candidates are checked with the exact cosine of the original vectors. A pair
counts in the first block that finds it, so nothing needs to be compared across blocks.

Equal vectors are one node, so a group of copies costs no more than one vector. Crowded cells
are cut into tiles of bounded size. The grid has few coordinates, as each would double the places of a
vector; within a tile, all coordinates of the block tell which vectors to compare. A tile returns the number of links of each node and enough
pairs to connect what they connect, never all of them.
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
from tremor.sources.layers import work_folder

BLOCK_DIMENSIONS = 8
GRID_DIMENSIONS = 2
TILE = 2048  # nodes of a crowded cell that are compared with as many others in one task
CLOSE = 32  # nodes of a tile that are compared together with those around them

PLACED = "label bigint, node bigint, copies bigint, vector binary, block int, cell bigint"


def valid(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector in double precision; None if it is null, zero or not finite throughout."""
    if vector is None:
        return None
    x = np.array([np.nan if v is None else v for v in vector] if vector.dtype == object else vector, np.float64)
    return x if len(x) and np.isfinite(x).all() and x.any() else None


def _blocks(dimensions: int) -> list[slice]:
    n = max(1, dimensions // BLOCK_DIMENSIONS)
    edges = [round(i * dimensions / n) for i in range(n + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))[0]


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _reach(block: slice, dimensions: int, cosine: float) -> float:
    """How far apart linked vectors may lie in a block that finds them; a little is added for
    rounding, as candidates are checked anyway."""
    return math.sqrt((2 - 2 * cosine) * (block.stop - block.start) / dimensions) + 1e-6


def _place(nodes: DataFrame, cosine: float) -> DataFrame:
    """Each node in every cell that its range touches upwards, for each block."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["vector"].map(len)
            for size, same in batch.groupby(sizes):
                raw = np.frombuffer(b"".join(same["vector"]), np.float64).reshape(len(same), -1)
                turned = _unit(raw) @ _rotation(raw.shape[1])
                for number, block in enumerate(_blocks(raw.shape[1])):
                    reach = _reach(block, raw.shape[1], cosine)
                    first = turned[:, block][:, :GRID_DIMENSIONS]
                    low, high = (np.floor((first + d) / (2 * reach)).astype(np.int64) for d in (0, reach))
                    for corner in range(1 << first.shape[1]):
                        up = np.array([corner >> d & 1 for d in range(first.shape[1])])
                        there = ((high > low) | (up == 0)).all(axis=1)
                        cell = ((low + up) * 1_000_003 ** np.arange(first.shape[1])).sum(axis=1)
                        out = same[there].copy()
                        out["block"], out["cell"] = number, cell[there]
                        yield out

    return nodes.mapInPandas(rows, PLACED)


def _surroundings(points: np.ndarray, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All points in small groups of close ones, each with the points that lie within ``reach`` of
    the group in every coordinate. Groups come from halving the points along their widest side."""
    everything = np.arange(len(points))
    waiting = [(everything, everything)]
    while waiting:
        rows, others = waiting.pop()
        low, high = points[rows].min(axis=0), points[rows].max(axis=0)
        around = points[others]
        others = others[((around >= low - reach) & (around <= high + reach)).all(axis=1)]
        if len(rows) <= CLOSE:
            yield rows, others
            continue
        half = len(rows) // 2
        rows = rows[np.argpartition(points[rows, (high - low).argmax()], half)]
        waiting += [(rows[:half], others), (rows[half:], others)]


def _links(tile: pd.DataFrame, cosine: float) -> tuple[pd.DataFrame, np.ndarray]:
    """Links of one tile: their number for each node, and pairs that connect what they do."""
    raw = np.frombuffer(b"".join(tile["vector"]), np.float64).reshape(len(tile), -1)
    unit = _unit(raw)
    n, dimensions = raw.shape
    turned, blocks = unit @ _rotation(dimensions), _blocks(dimensions)
    number, cell = int(tile["block"].iloc[0]), int(tile["cell"].iloc[0])
    side, node, copies = (tile[c].to_numpy() for c in ("side", "node", "copies"))
    count, group, joined = np.zeros(n, np.int64), np.arange(n), []
    lengths = [(turned[:, b] ** 2).sum(axis=1) for b in blocks]
    near = _reach(blocks[number], dimensions, cosine)
    grid = turned[:, blocks[number]][:, :GRID_DIMENSIONS]

    def within(b: int, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        product = turned[rows, blocks[b]] @ turned[others, blocks[b]].T
        apart = lengths[b][rows, None] + lengths[b][others] - 2 * product
        return apart <= _reach(blocks[b], dimensions, cosine) ** 2

    # A little more than the range, so that rounding hides no pair that the range still counts.
    for rows, others in _surroundings(turned[:, blocks[number]], near + 1e-9):
        linked = within(number, rows, others) & (others > rows[:, None])
        if tile["mixed"].iloc[0]:
            linked &= side[others] != side[rows, None]
        # Whole vectors are compared only where some pair lies within range in this block.
        some_rows, some_others = linked.any(axis=1), linked.any(axis=0)
        rows, others, linked = rows[some_rows], others[some_others], linked[some_rows][:, some_others]
        if not linked.any():
            continue
        likeness = unit[rows] @ unit[others].T
        for i, j in zip(*np.nonzero(linked & (np.abs(likeness - cosine) < 1e-12))):
            likeness[i, j] = exact_cosine(raw[rows[i]], raw[others[j], None])[0]
        linked &= likeness >= cosine
        if not linked.any():
            continue
        # A pair belongs to the first block that finds it, and there to one cell.
        for b in range(number):
            linked &= ~within(b, rows, others)
        at = np.zeros(linked.shape, np.int64)
        for d in range(grid.shape[1]):
            upper = np.maximum(grid[rows, d][:, None], grid[others, d])
            at += np.floor(upper / (2 * near)).astype(np.int64) * 1_000_003**d
        linked &= at == cell
        count[rows] += linked @ copies[others]
        count[others] += copies[rows] @ linked
        for i in np.flatnonzero(linked.any(axis=1)):
            groups = np.unique(np.append(group[others[linked[i]]], group[rows[i]]))
            if len(groups) > 1:
                joined += [(node[groups[0]], node[g]) for g in groups[1:]]
                group[np.isin(group, groups)] = groups[0]
    some = count > 0
    return pd.DataFrame({"node": node[some], "n": count[some]}), np.array(joined, np.int64).reshape(-1, 2)


def exact_cosine(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision."""
    return (vectors @ query) / (np.linalg.norm(vectors, axis=1) * np.linalg.norm(query))


def _joined(placed: DataFrame, cosine: float) -> DataFrame:
    """Rows (node, n, other): links of a node found in one tile, or a pair that links connect."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys = ["label", "size", "block", "cell", "tile"]
        held: pd.DataFrame | None = None

        def found(whole: pd.DataFrame) -> Iterator[pd.DataFrame]:
            for _, tile in whole.groupby(keys, sort=False):
                if len(tile) > 1:
                    counts, joined = _links(tile, cosine)
                    if len(counts):
                        yield counts.assign(other=pd.array([None] * len(counts), "Int64"))
                        yield pd.DataFrame({"node": joined[:, 0], "n": 0, "other": joined[:, 1]})

        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (batch[keys] == batch[keys].iloc[-1]).all(axis=1)
            held = batch[last]
            yield from found(batch[~last])
        if held is not None:
            yield from found(held)

    dealt = placed.repartition("label", "size", "block", "cell", "tile")
    dealt = dealt.sortWithinPartitions("label", "size", "block", "cell", "tile", "side")
    return dealt.mapInPandas(rows, "node bigint, n bigint, other bigint")


def near_duplicates(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link vectors (vec_id, embedding) of the same ``label`` whose cosine reaches a threshold.

    Returns per row: vec_id, n_links (other rows it is linked with), component_id (the smallest
    vec_id that links reach) and kept (whether it is that one). A vector that is null, zero or
    not finite throughout is linked with nothing, nor is one with a null label or vec_id, or one
    with a different number of components. Rows with the same vec_id each count."""
    spark = embeddings.sparkSession
    folder = work_folder(spark)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [valid(v) for v in batch.pop("embedding")]
            batch["vector"] = [None if v is None else v.tobytes() for v in vectors]
            yield batch

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows = stored(rows.mapInPandas(packed, "vec_id bigint, label bigint, vector binary"), "vectors")
    sound = rows.where("vector is not null and label is not null and vec_id is not null")
    nodes = sound.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("label", "node", "copies", "vector"), "nodes")

    placed = stored(_place(nodes, cosine).withColumn("size", F.length("vector")), "placed")
    cell = ["label", "size", "block", "cell"]
    crowds = placed.groupBy(*cell).agg(F.count("*").alias("n")).where("n > 1")
    crowds = crowds.select(*cell, F.ceil(F.col("n") / TILE).cast("int").alias("tiles"))
    dealt = (
        placed.join(crowds, cell)
        .withColumn("side", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("tile", F.least("side", "other") * F.col("tiles") + F.greatest("side", "other"))
        .withColumn("mixed", F.col("side") != F.col("other"))
        .drop("other", "tiles")
    )
    links = stored(_joined(dealt, cosine), "links")
    found = components(links.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    known = (
        nodes.join(counts, "node", "left")
        .join(found, "node", "left")
        .select(
            "label",
            "vector",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    return (
        rows.join(known, ["label", "vector"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
