"""Compresses vectors to a few bytes: each part becomes the number of its nearest codebook entry.

The codebooks are fitted by Lloyd's method, with trees over both the parts and the entries. The
bounding boxes of two nodes bound the distances between all they hold, so most combinations
are pruned whole. Where one entry is left for a node, all its parts go to that entry at once and
its cached sum is added; other leaves are compared part by part. Everything is whole numbers, so
neither the order of rows nor the number of tasks changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared_tables import written
from vitalflow.llm.vectors import complete, matrix

#: Vectors are multiplied by this and rounded down.
SCALE = 1024
#: Vectors that share one tree, and parts that a leaf of it holds at least.
BLOCK, LEAF = 4096, 16
#: Scaled components reach this at most, so that squared distances fit 64 bits.
LARGEST = 2**27


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    scaled = np.floor(vectors * vectors.dtype.type(SCALE))
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"vector components must stay below {LARGEST // SCALE} in size")
    return scaled.astype(np.int64)


@dataclass(frozen=True)
class Tree:
    """Rows in an order in which each node holds consecutive ones.

    Level k has 2**k nodes; ``edges`` are the first rows of the last level's, ``low`` and
    ``high`` the bounding boxes by level, and ``sums`` the running sums of the rows.
    """

    points: np.ndarray
    edges: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.low) - 1

    def span(self, level: int, node: int) -> tuple[int, int]:
        width = 1 << (self.depth - level)
        return int(self.edges[node * width]), int(self.edges[(node + 1) * width])


def _edges(n: int, leaf: int) -> np.ndarray:
    leaves = 1 << max((n // leaf).bit_length() - 1, 0)
    return np.arange(leaves + 1) * n // leaves


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Splits the rows in halves along the widest side, again and again."""
    order, edges = np.arange(len(points)), _edges(len(points), leaf)
    width = len(edges) - 1
    while width > 1:
        for start in range(0, len(edges) - 1, width):
            first, middle, last = edges[start], edges[start + width // 2], edges[start + width]
            inside = points[order[first:last]]
            side = inside[:, np.argmax(np.ptp(inside, axis=0))]
            order[first:last] = order[first:last][np.argpartition(side, middle - first)]
        width //= 2
    return order


def tree(points: np.ndarray, leaf: int) -> Tree:
    """The tree over rows that are in ``tree_order`` already."""
    edges = _edges(len(points), leaf)
    low, high = [np.minimum.reduceat(points, edges[:-1])], [np.maximum.reduceat(points, edges[:-1])]
    while len(low[0]) > 1:
        low.insert(0, np.minimum(low[0][::2], low[0][1::2]))
        high.insert(0, np.maximum(high[0][::2], high[0][1::2]))
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, axis=0)])
    return Tree(points, edges, low, high, sums)


def nearest_entries(parts: Tree, book: np.ndarray) -> Iterator[tuple[int, int, int | np.ndarray]]:
    """Runs of ``parts`` (start, end) with the number of their nearest entry, or one for each.

    Ties go to the lower number: a pair of nodes is pruned only if it is farther than another
    for certain, and the entries left for a leaf are compared in the order of the codebook.
    """
    order = tree_order(book, 1)
    entries = tree(book[order], 1)
    node, other = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for level in range(max(parts.depth, entries.depth) + 1):
        mine, theirs = min(level, parts.depth), min(level, entries.depth)
        low, high = parts.low[mine][node], parts.high[mine][node]
        entry_low, entry_high = entries.low[theirs][other], entries.high[theirs][other]
        nearest = (np.maximum(np.maximum(low - entry_high, entry_low - high), 0) ** 2).sum(1)
        farthest = (np.maximum(high - entry_low, entry_high - low) ** 2).sum(1)
        reach = np.full(1 << mine, np.iinfo(np.int64).max)
        np.minimum.at(reach, node, farthest)
        kept = nearest <= reach[node]
        node, other = node[kept], other[kept]
        if theirs == entries.depth:
            alone = np.bincount(node, minlength=1 << mine)[node] == 1
            alone &= np.diff(entries.edges)[other] == 1
            for n, e in zip(node[alone], other[alone]):
                yield *parts.span(mine, n), int(order[entries.edges[e]])
            node, other = node[~alone], other[~alone]
        if level < parts.depth:
            node, other = np.concatenate([2 * node, 2 * node + 1]), np.tile(other, 2)
        if level < entries.depth:
            node, other = np.tile(node, 2), np.concatenate([2 * other, 2 * other + 1])
    by_leaf = np.argsort(node, kind="stable")
    for group in np.split(by_leaf, np.flatnonzero(np.diff(node[by_leaf])) + 1) if len(node) else ():
        start, end = parts.span(parts.depth, node[group[0]])
        left = np.sort(np.concatenate([order[slice(*entries.span(entries.depth, e))] for e in other[group]]))
        distances = (book[left] ** 2).sum(1) - 2 * (parts.points[start:end] @ book[left].T)
        yield start, end, left[distances.argmin(1)]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield whole_numbers(matrix(batch.column("embedding").slice(start, BLOCK)))


def _entry_sums(trees: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """The number and the sum of the parts nearest to each entry: part, entry, n and sums."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(b), b.shape[1] + 1), np.int64) for b in books]
        for batch in batches:
            for part, packed in zip(batch.column("part").to_pylist(), batch.column("points")):
                parts = tree(np.frombuffer(packed.as_buffer(), np.int32).reshape(-1, books[part].shape[1]).astype(np.int64), LEAF)
                for start, end, entry in nearest_entries(parts, books[part]):
                    if isinstance(entry, int):
                        totals[part][entry, 0] += end - start
                        totals[part][entry, 1:] += parts.sums[end] - parts.sums[start]
                    else:
                        np.add.at(totals[part][:, 0], entry, 1)
                        np.add.at(totals[part][:, 1:], entry, parts.points[start:end])
        for part, total in enumerate(totals):
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_pydict({"part": pa.array([part] * len(used), pa.int32()), "entry": used.astype(np.int32), "n": total[used, 0], "sums": pa.array(list(total[used, 1:]), pa.list_(pa.int64()))})

    found = trees.mapInArrow(assign, "part int, entry int, n long, sums array<long>")
    width = books[0].shape[1]
    return found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(width))).alias("sums"))


def fit(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> list[np.ndarray]:
    """The codebook of each part, a row for each entry, from all complete vectors.

    The first entries are the parts of the vectors with the smallest vec_id (null ids last, equal
    ids by vector); fewer vectors give fewer entries, none an empty list. In each round every
    part goes to its nearest entry, ties to the lower number, and each entry becomes the mean of
    its parts, rounded down; entries without parts stay. All vectors must be of one length, which
    ``parts`` divides. What comes to the driver is bounded by the size of the codebooks.
    """
    vectors = vectors.select("vec_id", "embedding").where(complete(F.col("embedding")))
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").toArrow()
    if not first.num_rows:
        return []
    books = np.split(whole_numbers(matrix(first["embedding"].combine_chunks())), parts, axis=1)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            pieces = [p[tree_order(p, LEAF)].astype(np.int32).tobytes() for p in np.split(block, parts, axis=1)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(parts), pa.int32()), "points": pa.array(pieces, pa.binary())})

    trees = written(vectors.select("embedding").mapInArrow(grow, "part int, points binary"), "vector-trees")
    for _ in range(rounds):
        books = [b.copy() for b in books]
        for row in _entry_sums(trees, books).collect():
            books[row["part"]][row["entry"]] = np.array(row["sums"]) // row["n"]
    return books


def encode(vector: Column, books: list[np.ndarray]) -> Column:
    """``code`` (two hex digits for each part's nearest entry) and ``error``, the squared distance to them.

    The vectors must be complete. Codebooks may have 256 entries at most.
    """

    @F.arrow_udf("struct<code: string, error: long>")
    def encoded(vectors: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(vectors), len(books)), np.uint8), np.zeros(len(vectors), np.int64)
        for first in range(0, len(vectors), BLOCK):
            block = whole_numbers(matrix(vectors.slice(first, BLOCK)))
            for i, (book, part) in enumerate(zip(books, np.split(block, len(books), axis=1))):
                order = tree_order(part, LEAF)
                for start, end, entry in nearest_entries(tree(part[order], LEAF), book):
                    codes[first + order[start:end], i] = entry
                errors[first : first + len(block)] += ((part - book[codes[first : first + len(block), i]]) ** 2).sum(1)
        return pa.StructArray.from_arrays([pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(errors)], ["code", "error"])

    return encoded(vector)
