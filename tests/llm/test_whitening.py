import math

import numpy as np
import pytest

from conftest import data_dir
from triplake.llm import whitening
from triplake.llm.eigen import Inertia, leading

SPECTRA = {
    "random": np.random.default_rng(4).random(40) * 300,
    "two far above close ones": np.array([1e6, 1e4, *(5 + np.linspace(0, 0.1, 30))]),
    "equal": np.full(20, 3.0),
    "groups of equal ones": np.repeat([7.0, 3.0, 0.0], [15, 20, 9]),
    "three": np.array([5.0, 4.0, 3.0, *np.zeros(20)]),
    "one": np.array([2.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenvectors(name):
    values = np.sort(SPECTRA[name])[::-1]
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading(matrix, 16)
    wanted = values[values > 0][:16]
    assert np.allclose(found, wanted, rtol=1e-9, atol=1e-12 * values[0])
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * values[0] * len(values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(wanted)), atol=1e-12)


def test_inertia_counts():
    matrix = np.random.default_rng(6).standard_normal((12, 12))
    matrix += matrix.T
    values = np.linalg.eigvalsh(matrix)
    for bound in (values[:-1] + values[1:]) / 2:
        assert Inertia(matrix).above(bound) == (values > bound).sum()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_embeddings_against_a_dense_solution(spark, scale):
    rows = [r for r in spark.read.parquet(data_dir(scale) + "/embeddings.parquet").collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in r.embedding] for r in rows])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = (n * distinct - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    white = (n * x - sums) / n @ vectors / np.sqrt(values)
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]

    got = whitening.whitened_embeddings(spark, data_dir(scale)).toPandas()
    assert len(got) == 16 * len(rows)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    got = got.sort_values(["vec_id", "component", "whitened"])
    order = np.argsort([r.vec_id for r in rows], kind="stable")
    for i in range(16):
        part = got[got["component"] == i + 1]
        want = white[order, i]
        sign = np.sign(np.dot(part["whitened"], want))
        assert np.allclose(part["whitened"], sign * want, atol=1e-8)
        assert np.allclose(part["explained"], values[i] / (centred ** 2).sum() * n, rtol=1e-9)
        assert part["deviation"].tolist() == [deviations[j] for j in order]


def test_odd_vectors(spark):
    rows = [([1, 2, 3],), ([1, 2],), ([1, 2, 0],), ([4, 2],), ([],), (None,)]
    vectors = spark.createDataFrame(rows, "vector array<long>")
    model = whitening.fit(vectors)
    assert model.n == 4 and model.sums.tolist() == [6, 6, 3] and len(model.variances) == 3
    got = vectors.filter("vector IS NOT NULL").select(model.placed()).collect()
    assert got[1] == got[2]
    for equal in (vectors.limit(1), vectors.limit(0), spark.createDataFrame([([],)], "vector array<long>")):
        model = whitening.fit(equal)
        assert not len(model.variances)
        assert [len(r[0].whitened) for r in equal.select(model.placed()).collect()] == [0] * equal.count()


def test_deviations_too_large_for_a_long_are_null(spark):
    vectors = spark.createDataFrame([([0],), ([1 << 40],)], "vector array<long>")
    model = whitening.fit(vectors)
    assert [r[0].deviation for r in vectors.select(model.placed()).collect()] == [None, None]
    vectors = spark.createDataFrame([([0],), ([3_000_000_000],)], "vector array<long>")
    model = whitening.fit(vectors)
    assert [r[0].deviation for r in vectors.select(model.placed()).collect()] == [9 * 10 ** 18] * 2
