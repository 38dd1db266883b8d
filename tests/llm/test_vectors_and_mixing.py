"""Vector compression, clustering and source mixing against plain versions of their rules."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import centroid_clusters, source_mixing, vector_codes

DIMS = 8


def made_up_vectors():
    """Clustered, scattered and repeated vectors, and rows that take no part."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, DIMS))
    x = np.concatenate([centres[rng.integers(6, size=500)] + rng.normal(scale=0.02, size=(500, DIMS)), rng.normal(size=(200, DIMS))])
    x[100:250] = x[100]
    odd = [(None, None), ([float("nan")] * DIMS), ([None] * DIMS), ([float("inf")] * DIMS), ([1.0, 2.0])]
    rows = [(i, v.tolist(), i % 3 or None, "kept") for i, v in enumerate(x)]
    return x, rows + [(10_000 + i, None if v == (None, None) else list(v), 1, "kept") for i, v in enumerate(odd)]


@pytest.fixture(scope="module")
def vectors(spark):
    x, rows = made_up_vectors()
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string").repartition(5)


def nearest(points, entries):
    away = ((points[:, None] - entries[None]) ** 2).sum(-1)
    return away.argmin(1), away.min(1)


def lloyd(points, entries, rounds):
    """Rounds of assigning every point to its nearest entry and moving entries to their means."""
    for _ in range(rounds):
        owner = nearest(points, entries)[0]
        entries = np.array([points[owner == i].sum(0) // (owner == i).sum() if (owner == i).any() else e for i, e in enumerate(entries)])
    return entries


def test_codes_equal_those_of_full_comparison(vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_BYTES", 8 * DIMS * 150)
    x, df = vectors
    coded, books = vector_codes.compress(df, entries=20)
    rows = {r["vec_id"]: r for r in coded.collect()}
    numbers = np.floor(x * 1024).astype(np.int64)
    parts = np.split(numbers, 4, axis=1)
    want = [lloyd(p, p[:20], 4) for p in parts]
    assert (books == np.stack(want)).all()
    owner, away = zip(*[nearest(p, e) for p, e in zip(parts, want)])
    assert {i: (tuple(r["code"]), r["error"]) for i, r in rows.items()} == {
        i: (tuple(o), e) for i, (o, e) in enumerate(zip(np.stack(owner, 1).tolist(), np.sum(away, 0).tolist()))
    }
    assert rows[3]["label"] is None and coded.columns == ["vec_id", "label", "code", "error"]
    assert abs(vector_codes.decompress(rows[100]["code"], books) - x[100]).max() < 0.2


def test_a_node_goes_to_its_entry_as_a_whole():
    points = np.concatenate([np.zeros((300, 2)), np.full((300, 2), 900.0)]) + np.arange(600)[:, None] % 5
    tree = vector_codes.CoverTree(points)
    nodes, entry, rows, _ = tree.assign(np.array([[0.0, 0.0], [900.0, 900.0], [5000.0, 5000.0]]))
    assert not len(rows) and sum((tree.stop - tree.start)[nodes]) == 600 and set(entry) == {0, 1}


def test_clusters_equal_those_of_full_comparison(vectors):
    x, df = vectors
    assigned, centroids = centroid_clusters.cluster(df, F.col("vec_id"), dims=DIMS, clusters=15)
    numbers = np.floor(x * 256).astype(np.int64)
    want = lloyd(numbers, numbers[:15], 5)
    assert (centroids == want).all()
    owner, away = nearest(numbers, want)
    rows = {r["vec_id"]: (r["cluster"], r["distance"], r["code"]) for r in assigned.collect()}
    assert rows == {i: (o, d, "kept") for i, (o, d) in enumerate(zip(owner.tolist(), away.tolist()))}


def test_equally_near_centroids_go_by_number():
    lists = centroid_clusters.NeighbourLists(np.array([[9.0, 0], [0, 4], [4, 0], [0, 4], [-4, 0]]))
    cluster, distance = lists.nearest(np.array([[0.0, 0], [0, 4], [9, 0]]))
    assert cluster.tolist() == [1, 1, 0] and distance.tolist() == [16, 0, 0]


def test_vectors_of_empty_and_tiny_tables(vectors):
    df = vectors[1]
    for made in (vector_codes.compress(df.where("vec_id >= 10000 and vec_id < 10004")), centroid_clusters.cluster(df.limit(0), F.col("vec_id"))):
        assert made[0].count() == 0
    assert vector_codes.compress(df.where("vec_id < 3"))[0].agg(F.sum("error")).first()[0] == 0
    few = centroid_clusters.cluster(df.where("vec_id < 3"), F.col("vec_id"), dims=DIMS)[0].collect()
    assert {(r["cluster"], r["distance"]) for r in few} == {(0, 0), (1, 0), (2, 0)}


def filled(sizes, weights, budget, epochs):
    """Targets by sharing the excess of sources above their limit again and again."""
    targets, clamped = {}, set()
    while True:
        left = budget - sum(epochs * sizes[s] for s in clamped)
        weight = sum(weights[s] for s in sizes if s not in clamped)
        targets = {s: epochs * sizes[s] if s in clamped else left * weights[s] / weight for s in sizes}
        over = {s for s in sizes if targets[s] > epochs * sizes[s]}
        if not over - clamped:
            return targets
        clamped |= over


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(8)
    # Made-up documents: one source holds most of them, and some are very long.
    names = ["big"] * 700 + ["small"] * 60 + ["tiny"] * 3 + [None] * 90 + ["no weight"] * 20
    rows = [(i, " word\t" * int(rng.integers(0, 40)), s, i % 7, 0.5) for i, s in enumerate(names)]
    rows += [(5000, "x " * 3000, "big", 0, 0.5), (5001, None, "small", 0, 0.5), (5001, None, "small", 0, 0.5), (5002, "\u00a0 \u2003", "tiny", 0, 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, weight int, target double").repartition(6)
    weights = {"big": 1.0, "small": 5.0, "tiny": 2.0, None: 3.0, "no weight": 0.0}
    table = spark.createDataFrame([(s, w) for s, w in weights.items() if w], "source string, weight double")
    mixed = source_mixing.mix(docs, table, share=1.2)
    got = mixed.collect()
    assert len(got) == len(rows) and mixed.columns == ["doc_id", "text", "source", "weight", "size", "source_size", "target", "repetitions"]
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r["size"] == len([w for w in re.split("[ \\t-\\r]+", r["text"] or "") if w]) and 0 <= r["repetitions"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["repetitions"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    targets = filled(sizes, weights, 1.2 * sum(sizes.values()), 2)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - targets[r["source"]]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 for s in sizes)
    again = source_mixing.mix(docs.repartition(2), table, share=1.2)
    assert sorted((r["doc_id"], r["repetitions"]) for r in again.collect()) == sorted((r["doc_id"], r["repetitions"]) for r in got)
    assert source_mixing.repeated(mixed).count() == sum(r["repetitions"] for r in got)
    assert source_mixing.mix(docs.limit(0), table).count() == 0
