"""Compressed and whitened vectors, against plain numpy versions."""

from __future__ import annotations

import numpy as np
import pytest

from vitalflow.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, code string, error string"


def clustered(n: int, width: int = 16) -> np.ndarray:
    draw = np.random.default_rng(n)
    centres = draw.normal(size=(12, width))
    rows = (centres[draw.integers(12, size=n)] + draw.normal(scale=0.02, size=(n, width))).astype(np.float32)
    rows[n // 2 : n // 2 + 40] = rows[0]
    return rows


def plain_books(x: np.ndarray, entries: int, rounds: int = 4) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    books, codes, errors = [], [], 0
    for part in np.split(x, 4, axis=1):
        book = part[:entries].copy()
        for _ in range(rounds):
            nearest = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            for k in set(nearest):
                book[k] = part[nearest == k].sum(0) // (nearest == k).sum()
        distances = ((part[:, None] - book) ** 2).sum(2)
        books.append(book)
        codes.append(distances.argmin(1))
        errors = errors + distances.min(1)
    return books, np.stack(codes, 1), errors


@pytest.mark.parametrize("n, entries", [(900, 32), (20, 32), (1, 8)])
def test_codes_are_those_of_plain_lloyd(spark, n, entries):
    rows = clustered(n)
    bad = [(n, None), (n + 1, [None] * 16), (n + 2, [float("nan")] * 16), (n + 3, [float("inf")] * 16)]
    vectors = spark.createDataFrame([(i, r.tolist(), "x", "y") for i, r in enumerate(rows)] + [(*b, "x", "y") for b in bad], SCHEMA)
    books = vector_codes.fit(vectors, entries=entries)
    wanted, codes, errors = plain_books(np.floor(rows * 1024).astype(int), entries)
    assert all((a == b).all() for a, b in zip(books, wanted))
    coded = vectors.where(f"vec_id < {n}").select("vec_id", vector_codes.encode(vectors["embedding"], books).alias("c"))
    assert {r["vec_id"]: (r["c"]["code"], r["c"]["error"]) for r in coded.collect()} == {i: (bytes(c.astype(np.uint8)).hex(), e) for i, (c, e) in enumerate(zip(codes, errors))}


def test_no_vectors_give_no_codebook(spark):
    assert vector_codes.fit(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")) == []


def test_nodes_with_one_entry_left_are_assigned_whole():
    """Far clusters: every node of the tree that lies in one of them needs no comparison."""
    points = np.repeat(np.array([[0, 0], [10_000, 0], [0, 10_000], [10_000, 10_000]]), 64, axis=0) + np.arange(256)[:, None] % 7
    parts = vector_codes.tree(points[vector_codes.tree_order(points, 16)], 16)
    book = np.array([[0, 0], [10_000, 0], [0, 10_000], [10_000, 10_000]])
    found = list(vector_codes.nearest_entries(parts, book))
    assert all(isinstance(entry, int) for _, _, entry in found)
    assert len(found) == 4 and sum(end - start for start, end, _ in found) == 256


@pytest.mark.parametrize("values", [[5.0, 4.0, 3.0, 2.0, 1.0], [7.0, 7.0, 7.0, 0.5, 0.0], list(range(40, 0, -1)), [1e6, 1.0, 1e-3, 0.0]])
def test_eigenpairs_are_complete_and_right(values):
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (turn * np.array(values)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.largest_eigenpairs(matrix, 32)
    assert found == pytest.approx([v for v in values if v > 0][:32], rel=1e-6)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert whitening.count_below(matrix, 2.5) == sum(v < 2.5 for v in values)


def test_whitened_vectors_match_a_plain_decomposition(spark):
    x = np.floor(clustered(300) * 64).astype(int) + 1_000_000
    vectors = spark.createDataFrame([(r.tolist(),) for r in x], "whole array<long>")
    model = whitening.fit(vectors, 8)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.variances == pytest.approx(values[::-1][:8])
    assert model.total_variance == pytest.approx(values.sum())
    rows = vectors.select("whole", whitening.whitened(vectors["whole"], model).alias("w")).collect()
    for r in rows:
        row = np.array(r["whole"])
        wanted = (row - x.mean(0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
        assert np.abs(r["w"]["components"]) == pytest.approx(np.abs(wanted), abs=1e-6)
        assert r["w"]["deviation"] == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0)))
    assert whitening.identity_error(vectors, model) < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    assert whitening.fit(spark.createDataFrame([], "whole array<long>")) is None
    alike = spark.createDataFrame([([5, 6],)] * 3, "whole array<long>")
    model = whitening.fit(alike)
    assert len(model.variances) == 0 and whitening.identity_error(alike, model) == 0
    assert alike.select(whitening.whitened(alike["whole"], model).alias("w")).first()["w"]["components"] == []


def test_deviations_beyond_64_bits_are_null():
    model = whitening.Whitening(2**31, np.array([0]), np.ones(1), np.eye(1), 1.0)
    assert model.deviations(np.array([[1], [2], [3]])) == [2**62, None, None]
