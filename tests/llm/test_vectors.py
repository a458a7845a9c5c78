"""Vector search and vector duplicates against all pairs, on made-up vectors."""

import numpy as np
import pytest

from tallyframe.llm import neighbours, vector_duplicates
from tallyframe.operators.links import connected_components


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(60, 24))
    rows = [(i, (centres[i % 60] + draw.normal(size=24) * (0.35 if i % 3 else 0)).tolist(), i % 2) for i in range(600)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def usable(vectors):
    rows = [r for r in vectors.orderBy("vec_id").collect() if r["vec_id"] < 1000 or r["vec_id"] == 2000]
    return np.array([r["vec_id"] for r in rows]), np.array([r["embedding"] for r in rows], float), [r["label"] for r in rows]


def test_vector_duplicates_equal_all_pairs(vectors):
    ids, x, labels = usable(vectors)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.93
    linked &= np.array([[a == b and a is not None for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    group = np.arange(len(ids))
    for _ in ids:
        group = np.minimum(group, np.where(linked, group, len(ids)).min(1))
    found = vector_duplicates.near_duplicate_vectors(vectors, block_rows=100).orderBy("vec_id").collect()
    assert len(found) == vectors.count()
    by_id = {r["vec_id"]: r for r in found}
    assert linked.sum() > 500
    assert [by_id[i]["n_links"] for i in ids] == linked.sum(1).tolist()
    assert [by_id[i]["component_id"] for i in ids] == ids[group].tolist()
    assert all(by_id[i]["n_links"] == 0 and by_id[i]["kept"] for i in (1000, 1001, 1002, 1003, 2000))


def test_search_finds_the_nearest(vectors):
    ids, x, _ = usable(vectors)
    found = neighbours.nearest_by_product(vectors, vectors.where("vec_id % 20 = 0"), k=10, shard_rows=150).collect()
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        score = (x * x[i]).sum(1)
        best = [j for j in np.lexsort((ids, -score)) if j != i][:10]
        rows = sorted((r for r in found if r["query_id"] == ids[i]), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, 11))
        assert np.allclose([r["score"] for r in rows], [score[np.flatnonzero(ids == r["vec_id"])[0]] for r in rows])
        hits += len({r["vec_id"] for r in rows} & set(ids[best].tolist()))
    assert hits >= 0.95 * 10 * (ids % 20 == 0).sum()


def test_search_beside_a_much_longer_vector(spark):
    x = np.random.default_rng(3).normal(size=(1500, 24)).astype("f4")
    x[7] *= 100_000
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    found = neighbours.nearest_by_product(vectors, vectors.where("vec_id % 50 = 7"), k=10).collect()
    pairs = {(r["query_id"], r["vec_id"]) for r in found}
    best = {(i, j) for i in range(7, 1500, 50) for j in [j for j in np.argsort(-(x.astype("f8") @ x[i])).tolist() if j != i][:10]}
    assert len(pairs & best) >= 0.95 * len(best)
    assert neighbours.nearest_by_product(vectors.limit(0), vectors, k=10).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (None, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 140), 100) | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
