"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in at most ``r`` bits differ in at most ``r // 2``
bits of one of their halves, so each half is indexed by a vantage-point tree:
a node splits values by their Hamming distance to a vantage point, and the
triangle inequality tells which branches can hold a neighbour.  A value lives
in one leaf and visits the leaves whose border it is close to; leaves are
compared exactly, in parallel, and their links joined into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from scorekit.llm.common import stored
from scorekit.llm.components import connected_components

SHINGLES_AT_ONCE = 1 << 16
LEAF_VALUES = 2048
SAMPLE_PER_LEAF = 32
MOST_SAMPLED = 500_000
CELL_VALUES = 8192


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of lower-cased word shingles (XXH64, seed 42); 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + size - 1]
        hashes = np.array([xxh64_intdigest(b" ".join(shingle), 42)
                           for shingle in zip(*(part[i:] for i in range(size)))], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) per row; the fingerprint is the 64 bits as a signed long."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())],
                                             [id_col, "fingerprint"])

    schema = T.StructType([docs.schema[id_col], T.StructField("fingerprint", T.LongType())])
    return docs.select(id_col, F.col(text_col).cast("binary").alias("text")).mapInArrow(add, schema)


class VantageTree:
    """Splits 32-bit values into leaves by Hamming distance to vantage points.

    The sample decides where borders lie, never which values are compared.
    """

    def __init__(self, sample: np.ndarray, leaf_values: int = SAMPLE_PER_LEAF) -> None:
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves = 0
        self.root = self._grow(np.asarray(sample, np.uint32), leaf_values)

    def _leaf(self) -> int:
        self.leaves += 1
        return -self.leaves

    def _grow(self, values: np.ndarray, leaf_values: int) -> int:
        if len(values) <= leaf_values:
            return self._leaf()
        best = None
        for vantage in values[:: max(1, len(values) // 8)]:
            distance = np.bitwise_count(values ^ vantage).astype(np.int16)
            middle = int(np.median(distance))
            for radius in (middle - 1, middle):
                odds = abs(2 * int((distance <= radius).sum()) - len(values))
                if odds < len(values) and (best is None or odds < best[0]):
                    best = odds, int(vantage), radius
        if best is None:  # all values are the same
            return self._leaf()
        _, vantage, radius = best
        inside = np.bitwise_count(values ^ np.uint32(vantage)) <= radius
        node = len(self.nodes)
        self.nodes.append((0, 0, 0, 0))
        self.nodes[node] = (vantage, radius, self._grow(values[inside], leaf_values),
                            self._grow(values[~inside], leaf_values))
        return node

    def visit(self, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that can hold a value within ``reach`` bits of the row's."""
        rows, leaves = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        todo = [(self.root, np.arange(len(values)))]
        while todo:
            node, index = todo.pop()
            if node < 0:
                rows.append(index)
                leaves.append(np.full(len(index), -node - 1))
            elif len(index):
                vantage, radius, inner, outer = self.nodes[node]
                distance = np.bitwise_count(values[index] ^ np.uint32(vantage)).astype(np.int16)
                todo.append((inner, index[distance <= radius + reach]))
                todo.append((outer, index[distance > radius - reach]))
        return np.concatenate(rows), np.concatenate(leaves)


def _halves(prints: np.ndarray) -> list[np.ndarray]:
    bits = prints.view(np.uint64)
    return [(bits & np.uint64(0xFFFFFFFF)).astype(np.uint32), (bits >> np.uint64(32)).astype(np.uint32)]


def _trees(prints: DataFrame) -> list[VantageTree]:
    """One tree for each half, shaped by at most about ``MOST_SAMPLED`` of the fingerprints."""
    total = prints.count()
    every = max(LEAF_VALUES // SAMPLE_PER_LEAF, math.ceil(total / MOST_SAMPLED))
    sample = prints.where(F.pmod(F.xxhash64("fingerprint"), F.lit(every)) == 0).toPandas()
    values = np.sort(sample["fingerprint"].to_numpy(np.int64))
    return [VantageTree(half) for half in _halves(values)]


def _routed(prints: DataFrame, trees: list[VantageTree], reach: int) -> DataFrame:
    """Each fingerprint in its home leaf of both trees and in the leaves that it visits."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for half, (tree, bits) in enumerate(zip(trees, _halves(values), strict=True)):
                for home, (rows, leaves) in ((True, tree.visit(bits, 0)), (False, tree.visit(bits, reach))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), half, np.int32)), pa.array(leaves.astype(np.int32)),
                         pa.array(np.full(len(rows), home)), pa.array(values[rows])],
                        ["half", "leaf", "home", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(route, "half int, leaf int, home boolean, fingerprint long")


def _joined(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Labels after linking the members ``left[i]`` and ``right[i]``; a label is the smallest member."""
    while True:
        one, other = labels[left], labels[right]
        apart = one != other
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (labels != labels[labels]).any():
            labels = labels[labels]


def leaf_links(homes: np.ndarray, visitors: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of all pairs (visitor, home) at ``max_bits`` or fewer differing bits.

    Distances to one vantage point leave only the rings that can hold a pair.
    """
    members = np.union1d(homes, visitors)
    labels = np.arange(len(members))
    to_home, to_visitor = (np.bitwise_count(x ^ members[0]).astype(np.int16) for x in (homes, visitors))
    order = np.argsort(to_home, kind="stable")
    homes, to_home = homes[order], to_home[order]
    home_at, visitor_at = np.searchsorted(members, homes), np.searchsorted(members, visitors)
    for ring in np.unique(to_visitor):
        low, high = np.searchsorted(to_home, [ring - max_bits, ring + max_bits + 1])
        inside = np.flatnonzero(to_visitor == ring)
        step = max(1, (1 << 21) // max(1, high - low))
        for start in range(0, len(inside) if high > low else 0, step):
            rows = inside[start:start + step]
            near = np.bitwise_count(visitors[rows, None] ^ homes[None, low:high]) <= max_bits
            left, right = np.nonzero(near)
            labels = _joined(labels, visitor_at[rows[left]], home_at[low + right])
    tied = np.flatnonzero(labels != np.arange(len(members)))
    return members[tied], members[labels[tied]]


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits of each other.

    They hold a path for every such pair, not the pair itself, so large groups
    of near copies give as many rows as members.  Crowded leaves are compared
    as a grid of cells of bounded size.
    """
    routed = stored(_routed(prints, _trees(prints), max_bits // 2), "simhash-leaves")
    cells = routed.groupBy("half", "leaf").agg(
        F.ceil(F.count_if("home") / CELL_VALUES).alias("home_cells"),
        F.ceil(F.count_if(~F.col("home")) / CELL_VALUES).alias("visitor_cells")).where("home_cells > 0")
    placed = routed.join(cells, ["half", "leaf"])
    spread = F.xxhash64("fingerprint")

    def every(cells_col: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(cells_col) - 1))

    grid = (placed.where("home").select("half", "leaf", "home", "fingerprint", every("visitor_cells").alias("column"),
                                        F.pmod(spread, F.col("home_cells")).alias("row"))
            .unionByName(placed.where("not home").select(
                "half", "leaf", "home", "fingerprint", F.pmod(spread, F.col("visitor_cells")).alias("column"),
                every("home_cells").alias("row"))))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        values, home = cell["fingerprint"].to_numpy(np.int64), cell["home"].to_numpy(bool)
        a, b = leaf_links(values[home].view(np.uint64), values[~home].view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return grid.groupBy("half", "leaf", "row", "column").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that chains of links reach, the row's
    own included.  Null and empty texts have fingerprint zero and link like any
    other.  Rows that repeat an id each get a row.  A row with a null id still
    links; ids that are null never name a component unless no other is there.
    An empty table gives an empty result; columns besides the two are ignored.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "simhash-distinct")
    linked = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(linked, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = placed.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
