"""Approximate nearest neighbours by cosine, with one robustly pruned graph per shard.

Vectors are dealt to shards of bounded size by hash. In a shard each distinct vector becomes
a node of a directed graph. Nodes are inserted in growing batches: a greedy search from the
entry node proposes neighbours, and pruning keeps the nearest one, drops all others that it is
clearly nearer to than the new node is, and goes on with the rest. So edges lead to different
places, and a search needs few steps even from far away. Queries run a beam search in every
shard; the best of all shards, scored on the original vectors, are the result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tremor.llm.vector_dedup import exact_cosine, valid
from tremor.sources.layers import work_folder

# Vectors of a shard on average. Every query searches every shard, so shards are as large as a task
# can build; only tables too small to keep all cores busy so get smaller ones, down to the second size.
SHARD, SMALL_SHARD = 65_536, 4096
QUERY_BLOCK = 4096  # queries that search a shard in one task, on average
DEGREE = 32
BEAM = 64
RELAXED = 1.2  # how much nearer a kept neighbour must be to a candidate to replace it


class Graph:
    """A directed graph over unit vectors."""

    def __init__(self, unit: np.ndarray, neighbours: np.ndarray | None = None):
        # In double precision, as near copies differ by less than single precision can tell.
        self.unit = unit
        self.entry = int((self.unit @ self.unit.mean(axis=0)).argmax())
        if neighbours is not None:
            self.neighbours = neighbours
            return
        self.neighbours = np.full((len(unit), DEGREE), -1, np.int32)
        order = np.random.default_rng(len(unit)).permutation(len(unit))
        order = np.concatenate([[self.entry], order[order != self.entry]])
        done, size = 1, 1
        while done < len(order):
            self._insert(order[done : done + size])
            done += size
            size = min(done, 512)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
        """For each query, the nearest nodes found (nearest first, -1 where there are fewer),
        and all nodes it went through."""
        m, n = len(queries), len(self.unit)
        everyone = np.arange(m)
        ids = np.full((m, beam), -1, np.int64)
        near = np.full((m, beam), -np.inf)
        fresh = np.zeros((m, beam), bool)
        seen = np.zeros((m, n + 1), bool)
        ids[:, 0], near[:, 0], fresh[:, 0] = self.entry, queries @ self.unit[self.entry], True
        seen[:, self.entry] = seen[:, n] = True
        path = []
        while len(going := everyone[fresh.any(axis=1)]):
            first = fresh[going].argmax(axis=1)
            at = ids[going, first]
            fresh[going, first] = False
            step = np.full(m, -1, np.int64)
            step[going] = at
            path.append(step)
            found = self.neighbours[at].astype(np.int64)
            found[found < 0] = n
            found[seen[going[:, None], found]] = n
            seen[going[:, None], found] = True
            score = np.einsum("mrd,md->mr", self.unit[np.minimum(found, n - 1)], queries[going])
            score[found == n] = -np.inf
            all_near = np.concatenate([near[going], score], axis=1)
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            near[going] = np.take_along_axis(all_near, best, 1)
            ids[going] = np.take_along_axis(np.concatenate([ids[going], found], axis=1), best, 1)
            new = np.concatenate([fresh[going], found < n], axis=1)
            fresh[going] = np.take_along_axis(new, best, 1)
        ids[np.isneginf(near)] = -1
        return ids, np.stack(path, axis=1)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` diverse neighbours of each node among its candidates (-1: none)."""
        candidates = np.sort(candidates, axis=1)
        double = np.zeros(candidates.shape, bool)
        double[:, 1:] = candidates[:, 1:] == candidates[:, :-1]
        alive = ~double & (candidates >= 0) & (candidates != nodes[:, None])
        vectors = self.unit[np.maximum(candidates, 0)]
        away = 2 - 2 * np.einsum("mcd,md->mc", vectors, self.unit[nodes])
        chosen = np.full((len(nodes), DEGREE), -1, np.int32)
        everyone = np.arange(len(nodes))
        for slot in range(DEGREE):
            if not alive.any():
                break
            pick = np.where(alive, away, np.inf).argmin(axis=1)
            has = alive[everyone, pick]
            chosen[has, slot] = candidates[has, pick[has]]
            between = 2 - 2 * np.einsum("mcd,md->mc", vectors, vectors[everyone, pick])
            alive &= RELAXED**2 * between > away
            alive[everyone, pick] = False
        return chosen

    def _insert(self, nodes: np.ndarray) -> None:
        found, path = self.search(self.unit[nodes])
        self.neighbours[nodes] = self._prune(nodes, np.concatenate([found, path], axis=1))
        # The way back: every neighbour also considers the new node.
        target = self.neighbours[nodes].reshape(-1).astype(np.int64)
        source = np.repeat(nodes, DEGREE)[target >= 0]
        target = target[target >= 0]
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        hit, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, count)
        for low in range(0, int(count.max(initial=0)), 2 * DEGREE):
            now = (place >= low) & (place < low + 2 * DEGREE)
            some = np.flatnonzero(count > low)
            extra = np.full((len(some), int(min(2 * DEGREE, count.max() - low))), -1, np.int64)
            row = np.searchsorted(hit[some], target[now])
            extra[row, place[now] - low] = source[now]
            old = self.neighbours[hit[some]].astype(np.int64)
            self.neighbours[hit[some]] = self._prune(hit[some], np.concatenate([old, extra], axis=1))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``embeddings`` (vec_id, embedding) nearest to each row of ``queries``
    (same columns) by cosine, as far as the search finds them.

    Returns query_id, rank (from 1), vec_id and score (the cosine in double precision), ties
    going to the smaller vec_id. Rows with the query's own vec_id are no candidates. Vectors that
    are null, zero or not finite throughout take no part on either side, nor do rows without a
    vec_id; vectors only meet those of their own number of components. Rows that repeat both
    vec_id and vector count once."""
    spark = embeddings.sparkSession
    folder = work_folder(spark)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [valid(v) for v in batch["embedding"]]
            keep = np.array([v is not None for v in vectors], bool)
            kept = [v.tobytes() for v in vectors if v is not None]
            yield pd.DataFrame({"vec_id": batch["vec_id"][keep].astype("int64"), "vector": kept})

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def sound(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.where("vec_id is not null and embedding is not null")
        rows = rows.select(F.col("vec_id").cast("long"), "embedding")
        return stored(rows.mapInPandas(packed, "vec_id bigint, vector binary").distinct(), name)

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Of equal vectors, only the k + 1 smallest ids can be among a query's nearest k.
        rows = rows.sort_values("vec_id")
        nodes = rows.groupby("vector")["vec_id"].agg(lambda ids: ids.iloc[: k + 1].tolist()).reset_index()
        graph = Graph(_unit(_matrix(nodes["vector"])))
        return pd.DataFrame(
            {
                "size": key[0],
                "shard": key[1],
                "node": range(len(nodes)),
                "vec_ids": nodes["vec_id"],
                "vector": nodes["vector"],
                "neighbours": list(graph.neighbours),
            }
        )

    def search(key: tuple, nodes: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out: list[tuple[int, int, float]] = []
        if len(nodes) and len(asked):
            nodes = nodes.sort_values("node")
            vectors, wanted = _matrix(nodes["vector"]), _matrix(asked["vector"])
            graph = Graph(_unit(vectors), np.stack(nodes["neighbours"].to_list()).astype(np.int32))
            ids = nodes["vec_ids"].to_list()
            for start in range(0, len(wanted), 512):
                found, _ = graph.search(_unit(wanted[start : start + 512]))
                for query, vector, near in zip(asked["vec_id"].iloc[start:], wanted[start:], found):
                    near = near[near >= 0]
                    scores = exact_cosine(vector, vectors[near])
                    best = sorted((-s, i) for s, n in zip(scores.tolist(), near) for i in ids[n] if i != query)
                    out += [(query, i, -s) for s, i in best[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    rows = sound(embeddings, "vectors")
    asked = sound(queries, "queries")
    n, cores = rows.count(), spark.sparkContext.defaultParallelism
    shards = max(-(-n // SHARD), min(cores, -(-n // SMALL_SHARD)), 1)
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    dealt = rows.select(
        F.length("vector").alias("size"), F.pmod(F.xxhash64("vec_id", "vector"), F.lit(shards)).alias("shard"), "*"
    )
    graphs = dealt.groupBy("size", "shard").applyInPandas(
        build, "size int, shard bigint, node int, vec_ids array<bigint>, vector binary, neighbours array<int>"
    )
    graphs = stored(graphs, "graphs")

    every = lambda n, name: F.explode(F.expr(f"sequence(0L, {n - 1}L)")).alias(name)
    left = graphs.select("*", every(blocks, "block")).groupBy("size", "shard", "block")
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    right = asked.select(F.length("vector").alias("size"), every(shards, "shard"), block, "vec_id", "vector")
    found = left.cogroup(right.groupBy("size", "shard", "block")).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
