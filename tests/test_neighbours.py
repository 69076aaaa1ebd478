"""Nearest neighbours against a comparison of all vectors, made up for the tests."""

import numpy as np

from shoplake.operators.neighbours import nearest_neighbours


def test_recall_and_exact_similarity(spark):
    random = np.random.default_rng(8)
    centres = random.normal(size=(40, 16))
    x = (centres[random.integers(0, 40, 3000)] + 0.5 * random.normal(size=(3000, 16))).astype(np.float32)
    x[100:130] = x[99]  # equal items stay separate
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("inf")] * 16)]
    got = nearest_neighbours(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4), "vec_id", "embedding", k=10, cell_rows=100).collect()
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    worst = np.sort(near, axis=1)[:, -10]
    assert len(got) == len({(r.vec_id, r.neighbour_id) for r in got}) == 30_000
    assert all(r.vec_id != r.neighbour_id and abs(r.similarity - near[r.vec_id, r.neighbour_id]) < 1e-9 for r in got)
    assert sum(r.similarity >= worst[r.vec_id] - 1e-6 for r in got) >= 0.9 * len(got)
    of_one = sorted((r.rank, -r.similarity, r.neighbour_id) for r in got if r.vec_id == 99)
    assert [r[0] for r in of_one] == list(range(1, 11)) and of_one == sorted(of_one, key=lambda r: r[1:])


def test_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, None)], "id bigint, v array<double>")
    assert [(r.id, r.rank, r.neighbour_id) for r in nearest_neighbours(rows, "id", "v").orderBy("id").collect()] == [(1, 1, 2), (2, 1, 1)]
    assert nearest_neighbours(rows.limit(0), "id", "v").count() == 0
