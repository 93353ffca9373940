"""Vector search and near-equal vectors against brute force, odd vectors included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwise.llm import vector_dedup, vector_search
from tickwise.llm.components import connected_components

ODD = [None, [], [0.0] * 8, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], [float("inf")] + [1.0] * 7, [1.0, 2.0]]


@pytest.fixture(scope="module")
def table(spark):
    random = np.random.default_rng(3)
    base = random.standard_normal((300, 8))
    every = np.concatenate([base, base[:40], base[5] + 0.03 * random.standard_normal((60, 8))]).astype("f4").astype("f8")
    rows = [(i, v.tolist(), i % 2, 0) for i, v in enumerate(every)] + [(1000 + i, v, 1, 0) for i, v in enumerate(ODD)]
    rows.append((2000, every[0].tolist(), None, 0))
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node int")


def usable(vector):
    return vector is not None and len(vector) == 8 and all(x is not None and np.isfinite(x) for x in vector)


def test_best_matches_equal_brute_force(table):
    rows, df = table
    good = [(i, np.floor(np.array(v) * 256)) for i, v, *_ in rows if usable(v)]
    expected = set()
    for i, v in good:
        if i % 20 == 0:
            best = sorted((-int(v @ w), j) for j, w in good if j != i)[:5]
            expected |= {(i, rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    for block in (20_000, 50):
        assert {tuple(r) for r in vector_search.nearest(df, F.col("vec_id") % 20 == 0, sample=60, centers=8, block=block).collect()} == expected


def test_links_equal_brute_force(table):
    rows, df = table
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label, _ in rows if usable(v) and any(v) and label is not None]
    links = {i: {j for j, w, m in good if i != j and m == label and v @ w >= 0.98} for i, v, label in good}
    for leaf, crowded in ((1000, 3000), (60, 25)):
        found = {r["vec_id"]: r for r in vector_dedup.link_vectors(df, leaf_size=leaf, crowded=crowded, spill=0.1).collect()}
        assert len(found) == len(rows)
        n_found, n_real = (sum(n) for n in zip(*((r["n_links"], len(links.get(i, ()))) for i, r in found.items())))
        assert 0.9 * n_real <= n_found <= n_real
        assert all(r["n_links"] <= len(links.get(i, ())) and r["kept"] == (r["component_id"] == i) for i, r in found.items())


def test_vectors_of_every_length_take_part(spark):
    rows = [(i, [1.0, 2.0, 3.0], 1) for i in range(3)] + [(i, [2.0, 1.0], 1) for i in (10, 11)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert {(r["query_id"], r["vec_id"]) for r in vector_search.nearest(df, F.col("vec_id") == 10).collect()} == {(10, 11)}
    assert {r["vec_id"]: r["n_links"] for r in vector_dedup.link_vectors(df).collect()} == {0: 2, 1: 2, 2: 2, 10: 1, 11: 1}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(i, 7) for i in range(8, 60)] + [(3, 3), (None, 4)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 60)}


@pytest.mark.parametrize("size,width", [(1, 3), (700, 2), (3000, 16)])
def test_a_cover_tree_holds_every_point_once_within_its_radii(size, width):
    draw = np.random.default_rng(3)
    points = np.floor(draw.normal(size=(20, width))[draw.integers(0, 20, size)] * 256 + draw.normal(size=(size, width)) * 20)
    nodes = [vector_search.cover_tree(points, np.arange(size), leaf_size=20)]
    assert sorted(nodes[0].rows) == list(range(size))
    for node in nodes:
        assert np.linalg.norm(points[node.rows] - node.center, axis=1).max() <= node.radius + 1e-6
        if node.children:
            assert sorted(np.concatenate([c.rows for c in node.children])) == sorted(node.rows)
            assert (node.children[0].center == node.center).all()
        nodes += node.children


def test_default_forest_finds_links_just_above_the_bound(spark):
    draw, rows = np.random.default_rng(9), []
    for i in range(1500):  # made-up pairs at a cosine of 0.981
        a, b = draw.normal(size=(2, 64))
        a /= np.linalg.norm(a)
        b -= (a @ b) * a
        rows += [(2 * i, a.tolist(), 1), (2 * i + 1, (0.981 * a + (1 - 0.981 ** 2) ** 0.5 * b / np.linalg.norm(b)).tolist(), 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vector_dedup.link_vectors(df, leaf_size=100, crowded=300).agg(F.sum("n_links")).first()[0]
    assert 0.9 * 3000 <= found <= 3000
