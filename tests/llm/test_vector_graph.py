"""Near-duplicate embeddings against all pairs, on vectors made up for the tests."""

import numpy as np
import pytest

from shoplake.llm.vector_graph import near_duplicate_vectors, neighbour_lists, search_range

SCHEMA = "vec_id long, embedding array<float>, label int, node long, cell string"


def grouped_vectors(rows, copies, groups, seed):
    """Random vectors, some with near copies around them."""
    random = np.random.default_rng(seed)
    base = random.normal(size=(rows, 24))
    near = base[random.integers(0, groups, copies)]
    return np.concatenate([base, near + 0.08 * random.normal(size=near.shape)]).astype(np.float32)


def all_pairs(rows, least):
    """Links and components of (id, vector, label), comparing every pair."""
    sound = [(i, np.array(v, float), g) for i, v, g in rows
             if g is not None and v is not None and None not in v and np.isfinite(v).all() and any(v)]
    links, component = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    x = np.array([v / np.linalg.norm(v) for _, v, _ in sound])
    ids, labels = np.array([i for i, _, _ in sound]), np.array([g for _, _, g in sound])
    a, b = np.nonzero((x @ x.T >= least) & (labels[:, None] == labels) & ~np.eye(len(x), dtype=bool))
    root = ids.copy()
    for _ in range(len(x)):
        before = root.copy()
        np.minimum.at(root, a, root[b])
        if (before == root).all():
            break
    links.update(zip(ids.tolist(), np.bincount(a, minlength=len(ids)).tolist(), strict=True))
    component.update(zip(ids.tolist(), root.tolist(), strict=True))
    return links, component


@pytest.mark.parametrize("cell_rows", [4000, 150])
def test_links_match_all_pairs(spark, cell_rows):
    vectors = grouped_vectors(900, 500, 60, 5)
    rows = [(i + 10, v.tolist(), i % 7 // 5) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[3].tolist(), 0) for i in range(40)]  # copies
    rows += [(5, None, 1), (6, [0.0] * 24, 1), (7, [None] + [1.0] * 23, 1), (8, [float("nan")] * 24, 1), (9, vectors[0].tolist(), None)]
    links, component = all_pairs(rows, 0.98)
    got = near_duplicate_vectors(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(3), cell_rows=cell_rows).collect()
    assert len(got) == len(rows)
    assert all(r.n_links <= links[r.vec_id] and r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.n_links for r in got) >= 0.95 * sum(links.values())
    assert sum(r.component_id == component[r.vec_id] for r in got) >= 0.97 * len(rows)


def test_small_and_empty_tables(spark):
    rows = [(3, [1.0, 0.0], 1), (2, [2.0, 0.001], 1), (1, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (3, [1.0, 0.0], 1)]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA)
    got = sorted(tuple(r) for r in near_duplicate_vectors(docs).collect() if r.vec_id)
    assert got == [(1, 0, 1, True), (2, 2, 2, True), (3, 2, 2, False), (3, 2, 2, False), (4, 0, 4, True)]
    assert near_duplicate_vectors(docs.limit(0)).count() == 0
    assert near_duplicate_vectors(docs.where("vec_id = 4")).count() == 1


def test_search_reaches_every_vector_from_the_medoid():
    x = grouped_vectors(1500, 700, 5, 6).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    q, v = search_range(x, neighbour_lists(x), np.arange(len(x)), 0.98, 16)
    true = (x @ x.T >= 0.98).sum()
    assert (np.einsum("ij,ij->i", x[q], x[v]) >= 0.98).all()
    assert len(set(zip(q.tolist(), v.tolist(), strict=True))) == len(q) >= 0.97 * true
