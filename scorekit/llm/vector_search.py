"""Exact top-k search by inner product, with ball trees.

Vectors are dealt into shards and queries into blocks.  Each pairing of a
shard with a block is one task's work: it builds a ball tree over the shard
and visits its leaves from the highest possible inner product down, until no
leaf can beat the k-th score found.  One shard is searched first; the k-th
scores found there are the bar that the other shards start from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.common import stored

LEAF_ROWS = 128
SHARD_ROWS = 16_384
BLOCK_QUERIES = 2048
LOWEST = np.iinfo(np.int64).min


class BallTree:
    """Rows of an integer matrix in nested balls, each split in two equal halves."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray) -> None:
        self.rows, self.ids = rows.astype(np.float64), ids
        self.exact = float(np.abs(self.rows).max(initial=0))
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(np.arange(len(rows)))

    def _grow(self, index: np.ndarray) -> tuple:
        points = self.rows[index]
        center = points.mean(axis=0)
        away = np.linalg.norm(points - center, axis=1)
        if len(index) <= LEAF_ROWS:
            self.leaves.append(index)
            return center, away.max(), len(self.leaves) - 1, None
        one = points[away.argmax()]
        other = points[np.linalg.norm(points - one, axis=1).argmax()]
        order = np.argsort(points @ (other - one), kind="stable")
        half = len(index) // 2
        return center, away.max(), self._grow(index[order[:half]]), self._grow(index[order[half:]])

    def _bounds(self, queries: np.ndarray, bar: np.ndarray) -> np.ndarray:
        """Highest inner product each leaf can hold per query; -inf below the bar."""
        norms, out = np.linalg.norm(queries, axis=1), np.full((len(queries), len(self.leaves)), -np.inf)
        todo = [(self.root, np.arange(len(queries)))]
        while todo:
            (center, radius, left, right), index = todo.pop()
            most = queries[index] @ center + norms[index] * radius
            most += 1 + 1e-9 * np.abs(most)  # rounding never hides a leaf
            open_ = most >= bar[index]
            if right is None:
                out[index[open_], left] = most[open_]
            elif open_.any():
                todo += [(left, index[open_]), (right, index[open_])]
        return out

    def _scores(self, queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        rows = self.rows[leaf]
        if self.exact * float(np.abs(queries).max(initial=0)) * rows.shape[1] < 2 ** 53:
            return (queries @ rows.T).astype(np.int64)
        return queries.astype(np.int64) @ rows.T.astype(np.int64)

    def search(self, queries: np.ndarray, own_ids: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` highest scores and their ids per query, ties to smaller ids, leaving out the query's own id.

        Unused places have score ``LOWEST``; scores below ``bar`` may be missing.
        """
        queries = queries.astype(np.float64)
        scores = np.full((len(queries), k), LOWEST)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        bounds = self._bounds(queries, bar)
        order = np.argsort(-bounds, axis=1, kind="stable")
        everyone = np.arange(len(queries))
        for turn in range(len(self.leaves)):
            leaf = order[:, turn]
            bar = np.maximum(bar, scores[:, -1])
            live = np.isfinite(bounds[everyone, leaf]) & (bounds[everyone, leaf] >= bar)
            if not live.any():
                break
            for which in np.unique(leaf[live]):
                rows, members = np.flatnonzero(live & (leaf == which)), self.leaves[which]
                found = self._scores(queries[rows], members)
                found[own_ids[rows, None] == self.ids[None, members]] = LOWEST
                all_scores = np.hstack([scores[rows], found])
                all_ids = np.hstack([ids[rows], np.broadcast_to(self.ids[members], found.shape)])
                best = np.lexsort((all_ids, -all_scores.astype(np.float64), ), axis=1)[:, :k] if self.exact < 2 ** 20 else \
                    np.lexsort((all_ids, ~all_scores), axis=1)[:, :k]
                scores[rows] = np.take_along_axis(all_scores, best, 1)
                ids[rows] = np.take_along_axis(all_ids, best, 1)
        return scores, ids


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows, shorter ones filled with zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width)[None, :] < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _search_cells(cells: DataFrame, k: int) -> DataFrame:
    """Top ``k`` of each (shard, block): rows with a ``bar`` are queries, the others candidates."""
    def search(table: pa.Table) -> pa.Table:
        width = max(pa.compute.list_value_length(table["vector"]).to_pylist(), default=0)
        bar = table["bar"]
        queries, rows = table.filter(bar.is_valid()), table.filter(bar.is_null())
        if not len(queries) or not len(rows):
            scores, ids, names = np.empty((0, k), np.int64), np.empty((0, k), np.int64), np.empty(0, np.int64)
        else:
            names = queries["vec_id"].to_numpy()
            tree = BallTree(_matrix(rows["vector"], width), rows["vec_id"].to_numpy())
            scores, ids = tree.search(_matrix(queries["vector"], width), names, queries["bar"].to_numpy(), k)
        found = scores != LOWEST
        return pa.table({"query_id": np.repeat(names, k)[found.ravel()], "vec_id": ids[found], "score": scores[found]})

    return cells.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(vec_id, vector) with components ``floor(scale * x)``; rows without finite components are left out."""
    usable = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))
    return vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def top_products(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                 scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products per query over all other rows.

    ``is_query`` is a condition on column ``vec_id``.  Components are
    ``floor(scale * x)``, so scores are whole numbers; ties go to the smaller
    id.  Vectors that are null or hold a null or non-finite component, and rows
    without an id, take no part.  Vectors of unequal length compare as if
    filled with zeros.  Rows that repeat an id count each, but never for that
    id's own query.  Fewer than ``k`` other rows give fewer results.
    """
    rows = stored(quantised(vectors, id_col, vector_col, scale), "search-vectors")
    total, asked = rows.agg(F.count("*"), F.count_if(is_query)).first()
    shards, blocks = -(-total // SHARD_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    place = F.xxhash64("vec_id")
    candidates = rows.select("vec_id", "vector", F.lit(None).cast("long").alias("bar"),
                             F.pmod(place, F.lit(shards)).cast("int").alias("shard"),
                             F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asking = rows.where(is_query).dropDuplicates(["vec_id"]).withColumn("block", F.pmod(F.shiftright(place, 20), F.lit(blocks)).cast("int"))
    lowest = F.lit(int(LOWEST)).cast("long")

    first = stored(_search_cells(candidates.where("shard = 0").unionByName(
        asking.select("vec_id", "vector", lowest.alias("bar"), F.lit(0).alias("shard"), "block")), k), "search-first")
    found = first
    if shards > 1:
        bars = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("bar"), F.count("*").alias("n"))
        barred = asking.join(bars, "vec_id", "left").select(
            "vec_id", "vector", F.when(F.col("n") == k, F.col("bar")).otherwise(lowest).alias("bar"),
            F.explode(F.sequence(F.lit(1), F.lit(shards - 1))).alias("shard"), "block")
        found = first.unionByName(_search_cells(candidates.where("shard > 0").unionByName(barred), k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
