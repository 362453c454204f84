"""Whitening against numpy on small tables made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hotelpulse.llm import whitening


def table(spark, vectors, ids=None):
    rows = [(i if ids is None else ids[i], None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, row string")


@pytest.mark.parametrize("rows", [40, 700])
def test_components_equal_a_plain_calculation(spark, rows, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 300)  # many blocks, several splits
    rng = np.random.default_rng(rows)
    vectors = (rng.standard_normal((rows, 12)) * np.linspace(0.1, 3, 12) @ rng.standard_normal((12, 12)) + 5).astype(np.float32)
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf, *[0.0] * 11]]
    found = whitening.whitened(table(spark, [*odd, *vectors])).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / rows)
    assert len(found) == 8 * rows and {r["n"] for r in found} == {rows}
    exact = [sum(int(d) ** 2 for d in rows * row - x.sum(axis=0)) for row in x]
    for c in range(1, 9):
        own = {r["vec_id"] - len(odd): r for r in found if r["component"] == c}
        expected, got = centred @ axes[:, -c] / np.sqrt(values[-c]), np.array([own[i]["whitened"] for i in range(rows)])
        assert np.abs(got * np.sign(got @ expected) - expected).max() < 1e-8
        assert own[0]["explained"] == pytest.approx(values[-c] / values.sum(), rel=1e-9) and own[0]["identity_error"] < 1e-9
        assert [int(own[i]["deviation"]) for i in range(rows)] == exact


def test_directions_without_variance_give_no_rows(spark):
    rows = [[1, 2, 3], [1, 2, 3], [1, 2, 5], [1, 2, 5]]
    found = whitening.whitened(table(spark, rows, ids=[7, 7, 7, 8])).collect()
    assert sorted((r["vec_id"], r["component"], abs(round(r["whitened"], 9))) for r in found) == [(7, 1, 1), (7, 1, 1), (7, 1, 1), (8, 1, 1)]
    for few in ([], [[1, 2]], [[1, 2], [1, 2]], [None]):
        assert whitening.whitened(table(spark, few)).count() == 0


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whitening.whitened(table(spark, [[1, 2], [1, 2, 3]]))
