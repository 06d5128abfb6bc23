"""Near-duplicate embeddings on made-up vectors, against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from adsentry.llm import vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, key string, root string"


def made_up_vectors() -> list[list[float]]:
    """Unrelated vectors, families of close ones, chains of just linked ones, and exact copies."""
    draw = np.random.default_rng(3)
    out = list(draw.standard_normal((150, 64)))
    for family in range(10):
        out += list(out[family] + 0.15 * draw.standard_normal((12, 64)))
    for start in range(20, 24):
        step = out[start]
        for _ in range(5):
            step = step + 0.28 * draw.standard_normal(64)
            out.append(step)
    return [[float(np.float32(x)) for x in v] for v in [*out, *out[:6], *out[:3]]]


@pytest.fixture(scope="module")
def expected():
    vectors = np.array(made_up_vectors())
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= vector_duplicates.THRESHOLD
    root = np.arange(len(vectors))
    for _ in root:
        root = np.where(linked, root[None, :], len(root)).min(axis=1)
    return {i: (int(n) - 1, int(r), i == r) for i, (n, r) in enumerate(zip(linked.sum(axis=1), root))}


@pytest.mark.parametrize("bucket", [4096, 60])
def test_links_equal_all_pairs(spark, expected, monkeypatch, bucket):
    monkeypatch.setattr(vector_duplicates, "BUCKET", bucket)
    monkeypatch.setattr(vector_duplicates, "MISS", 1e-6)
    rows = [(i, v, "", "") for i, v in enumerate(made_up_vectors())]
    got = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == expected


def test_estimates_are_unbiased_and_keep_their_bounds():
    draw = np.random.default_rng(5)
    a = draw.standard_normal((4000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = a + 0.04 * draw.standard_normal(a.shape)
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    turn = vector_duplicates.rotation(64)
    signs = np.sign(a @ turn) / 8
    factor = (signs * (a @ turn)).sum(axis=1)
    exact = (a * b).sum(axis=1)
    error = (signs * (b @ turn)).sum(axis=1) / factor - exact
    spread = np.sqrt(1 - exact**2) * np.sqrt(1 - factor**2) / (factor * np.sqrt(63))
    assert abs(error.mean()) < 0.002 and 0.9 < (error / spread).std() < 1.1


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, -0.0], [nan, 1.0], [inf, 1.0], [None, 1.0], [1.0], [1.0, 0.0], [1e-30, -0.0], [1e30, 0.0], [1.0, 0.0, 0.0]]
    rows = [(i, v, None, None) for i, v in enumerate([*odd, *odd[:4]])] + [(None, [0.0, 1.0], None, None)]
    got = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    linked = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in got if r["n_links"]}
    assert len(got) == 16 and linked == {7: (2, 7), 8: (2, 7), 9: (2, 7)}
    assert all(r["kept"] for r in got if r["vec_id"] not in (8, 9))
    assert vector_duplicates.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
