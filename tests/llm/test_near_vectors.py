"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from pantry.llm import jobs, near_vectors
from pantry.llm.near_vectors import near_vector_groups, table_shape


def grouped_by_force(ids: list[int], vectors: np.ndarray) -> dict:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.array(ids)
    while not np.array_equal(root, after := np.minimum(root, np.where(near, root, max(ids)).min(axis=1))):
        root = after
    return {i: (i, int(n), int(r)) for i, n, r in zip(ids, near.sum(axis=1), root)}


def clustered(count: int, width: int = 32) -> np.ndarray:
    """A third near copies of one vector, a third around many others, some of them at the edge of
    similarity, and the rest unrelated."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(count // 10, width))
    centres = np.concatenate([np.repeat(centres[:1], count // 3, axis=0), centres[rng.integers(1, len(centres), count // 3)]])
    noise = rng.normal(size=centres.shape) * rng.uniform(0, 0.25, (len(centres), 1))
    return np.concatenate([centres + noise, rng.normal(size=(count - len(centres), width))]) * rng.uniform(0.01, 100, (count, 1))


@pytest.mark.parametrize("block", [2048, 40])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    vectors = clustered(900)
    ids = [k * 7 % 900 for k in range(900)]
    rows = spark.createDataFrame(list(zip(ids, vectors.tolist())), "id long, vector array<double>")
    assert {r.id: tuple(r) for r in near_vector_groups(rows).collect()} == grouped_by_force(ids, vectors)


def test_odd_vectors(spark):
    rows = [
        (1, [1.0, 0.0], "x"), (2, [2.0, 0.0], "x"), (2, [2.0, 0.0], "x"), (3, [1.0, 0.0, 0.0], "x"), (4, None, None), (5, [], "x"),
        (6, [0.0, 0.0], "x"), (7, [1.0, None], "x"), (8, [float("nan"), 1.0], "x"), (9, [float("inf"), 1.0], "x"), (None, [0.0, 3.0], "x"), (0, [0.0, 1e-30], "x"),
    ]
    table = spark.createDataFrame(rows, "id long, vector array<double>, root string")
    found = sorted((tuple(r) for r in near_vector_groups(table).collect()), key=str)
    alone = [(k, 0, k) for k in range(3, 10)]
    assert found == sorted([(1, 2, 1), (2, 2, 1), (2, 2, 1), *alone, (None, 1, 0), (0, 1, 0)], key=str)
    assert near_vector_groups(table.where("id > 99")).count() == 0


def test_buckets_stay_small_as_the_table_grows():
    for vectors in (10, 10**5, 10**9):
        directions, tables = table_shape(vectors, 0.95, 0.001)
        unrelated, near = near_vectors._same_step(2**0.5), near_vectors._same_step(0.1**0.5)
        assert vectors * unrelated**directions <= near_vectors.CROWD
        assert (1 - near**directions) ** tables <= 0.001


def test_job_keeps_one_vector_of_each_group(spark, sf_dir):
    rows = jobs.vector_groups(spark, sf_dir).collect()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows) and len(rows) == 500
