"""Matrix jobs against NumPy on seeded random matrices, rectangular and with more rows than
partitions; the matrices are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import matrix


def _df(spark, m: np.ndarray, partitions: int = 5):
    rows = [(int(i), [int(x) for x in row]) for i, row in enumerate(m)]
    return spark.createDataFrame(rows, "i bigint, values array<bigint>").repartition(partitions)


def _np(df) -> np.ndarray:
    rows = sorted((r.i, r["values"]) for r in df.collect())
    assert [i for i, _ in rows] == list(range(len(rows)))
    return np.array([v for _, v in rows], dtype=np.int64)


@pytest.mark.parametrize("n, k, m", [(7, 3, 5), (40, 16, 9), (1, 6, 1)])
def test_products_sums_and_transposes(spark, n, k, m):
    rng = np.random.default_rng(n * 100 + k * 10 + m)
    a = rng.integers(-99, 99, size=(n, k))
    b = rng.integers(-99, 99, size=(k, m))
    c = rng.integers(-99, 99, size=(n, k))
    assert (_np(matrix.matrix_multiply(_df(spark, a), _df(spark, b))) == a @ b).all()
    assert (_np(matrix.matrix_add(_df(spark, a), _df(spark, c))) == a + c).all()
    assert (_np(matrix.matrix_transpose(_df(spark, a))) == a.T).all()
    assert (_np(matrix.scale_vectors(_df(spark, a), -7)) == a * -7).all()
    outer = {r.i: np.array(r["values"]) for r in
             matrix.outer_products(_df(spark, a), _df(spark, c)).collect()}
    for i in range(n):
        assert (outer[i] == np.outer(a[i], c[i])).all()


def test_power_matches_repeated_products(spark):
    rng = np.random.default_rng(11)
    b = rng.integers(-9, 9, size=(6, 6))
    for p in (1, 2, 3, 5):
        assert (_np(matrix.matrix_power(_df(spark, b), p)) == np.linalg.matrix_power(b, p)).all()


def test_row_indices_need_not_start_at_zero(spark):
    b = np.array([[1, 2], [3, 4]])
    shifted = spark.createDataFrame([(10, [1, 2]), (20, [3, 4])], "i bigint, values array<bigint>")
    a = _df(spark, np.array([[1, 1], [0, 2]]))
    assert (_np(matrix.matrix_multiply(a, shifted)) == np.array([[1, 1], [0, 2]]) @ b).all()


def test_products_of_several_tiles(spark, monkeypatch):
    rng = np.random.default_rng(5)
    a = rng.integers(-(2**29), 2**29, size=(23, 11))
    b = rng.integers(-(2**29), 2**29, size=(11, 9))
    monkeypatch.setattr(matrix, "TILE", 4)
    assert (_np(matrix.matrix_multiply(_df(spark, a), _df(spark, b))) == a @ b).all()
    monkeypatch.setattr(matrix, "BROADCAST_CELLS", 0)
    assert (_np(matrix.matrix_multiply(_df(spark, a), _df(spark, b))) == a @ b).all()


@pytest.mark.parametrize("tile", [1, 256])
def test_only_totals_have_to_fit_64_bits(spark, monkeypatch, tile):
    monkeypatch.setattr(matrix, "TILE", tile)
    big = 2**62
    a = _df(spark, np.array([[big, big, 1]]))
    total = matrix.matrix_multiply(a, _df(spark, np.array([[4], [-4], [7]])))
    assert [r["values"] for r in total.collect()] == [[7]]
    with pytest.raises(Exception, match="overflow"):
        matrix.matrix_multiply(a, _df(spark, np.array([[1], [1], [0]]))).collect()


def test_inner_dimensions_must_agree(spark):
    a, b = _df(spark, np.ones((2, 3), int)), _df(spark, np.ones((2, 2), int))
    with pytest.raises(Exception, match="inner dimensions differ"):
        matrix.matrix_multiply(a, b).collect()
