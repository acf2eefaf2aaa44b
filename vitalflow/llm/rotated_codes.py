"""Nearest neighbours by inner product, searched with randomly rotated one-bit codes.

After a random rotation, the signs of a vector's components estimate its inner product with
any query, once corrected by a scalar, and the error has a known bound. Only vectors whose
upper bound reaches the k-th best lower bound are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares at once.
TILE_VECTORS, TILE_QUERIES = 8192, 2048

#: Width of the error bound; the chance that an estimate leaves it falls as exp(-c * width**2).
BOUND = 3.0


def usable(vector: Column) -> Column:
    """Not null, with only finite components, and not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


def rotation(width: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, the norm, and how well the signs fit the vector (1: exactly)."""
    norms = np.linalg.norm(vectors, axis=1)
    turned = (vectors / norms[:, None]) @ turn
    fit = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])
    return np.packbits(turned > 0, axis=1), norms, fit


def search(codes: np.ndarray, norms: np.ndarray, fit: np.ndarray, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, turn: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and exact scores of its ``k`` nearest among these vectors."""
    width = turn.shape[0]
    signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
    lengths = np.linalg.norm(queries, axis=1)
    scale = norms / fit
    spread = BOUND * norms * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(width - 1, 1)) + 1e-5 * norms
    for i in range(0, len(queries), 256):
        estimates = (queries[i : i + 256] @ turn).astype(np.float32) @ signs.T / np.sqrt(width) * scale
        for j, estimate in enumerate(estimates, i):
            other = ids != query_ids[j]
            error = spread * lengths[j]
            low = np.where(other, estimate - error, -np.inf)
            bar = np.partition(low, -k)[-k] if k < len(low) else -np.inf
            near = np.flatnonzero(other & (estimate + error >= bar))
            # Row by row, so that equal vectors score equal to the last bit.
            scores = (vectors[near].astype(float) * queries[j].astype(float)).sum(1)
            best = np.lexsort((ids[near], -scores))[:k]
            yield query_ids[j], ids[near][best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, seed: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Both have vec_id and embedding, all of one length. Returns query_id, rank, vec_id and
    score, the inner product in double precision; ties go to the smaller vec_id, and a query
    is never its own neighbour. Unusable vectors and null ids take no part; rows with equal
    ids and vectors count once. Tiles of fixed size hold vectors by a hash of their id, so
    equal vectors spread out.
    """
    sound = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>")).where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
    vectors, queries = sound(vectors), sound(queries)
    total, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    asked = queries.count()
    turn = vectors.sparkSession.sparkContext.broadcast(rotation(width or 1, seed))
    rows, columns = -(-total // TILE_VECTORS) or 1, -(-asked // TILE_QUERIES) or 1

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, norms, fit = encode(_matrix(batch.column("embedding")), turn.value)
            extra = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(norms.astype(np.float32)), pa.array(fit.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "code", "norm", "fit"])

    index = vectors.mapInArrow(coded, "vec_id long, embedding array<float>, code binary, norm float, fit float")
    of = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = index.withColumn("row", of(rows)).withColumn("column", every(columns))
    queries = queries.withColumn("column", of(columns)).withColumn("row", every(rows))

    def compare(tile: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if tile.num_rows and asked.num_rows:
            codes = np.frombuffer(b"".join(tile["code"].to_pylist()), np.uint8).reshape(tile.num_rows, -1)
            numbers = (tile[c].to_numpy() for c in ("norm", "fit"))
            found = list(search(codes, *numbers, _matrix(tile["embedding"]), tile["vec_id"].to_numpy(), _matrix(asked["embedding"]), asked["vec_id"].to_numpy(), turn.value, k))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        return pa.table({
            "query_id": np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found]),
            "vec_id": join([i for _, i, _ in found], np.int64),
            "score": join([s for _, _, s in found], float),
        })

    tiles = index.groupBy("row", "column").cogroup(queries.groupBy("row", "column")).applyInArrow(compare, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)
