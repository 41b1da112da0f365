"""Clustering of vectors against a plain version in Python integers, over small vectors made up here."""

import hashlib
import math
import random

import pytest

from ledgerlake.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain_clusters(vectors, k, rounds, seed=3):
    """Every distance of every vector, with whole numbers of any size."""
    ranked = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    means = [list(v) for _, v in ranked[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        members = {}
        for _, v in vectors:
            members.setdefault(nearest(v)[1], []).append(v)
        for c, held in members.items():
            means[c] = [sum(x) // len(held) for x in zip(*held)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors), means


def made_up_rows(components, n=220):
    rng = random.Random(11)
    rows = [(i, [rng.gauss(0, 1) + (i % 5) * 0.3 for _ in range(components)], "clash") for i in range(n)]
    rows += [(n + i, list(rows[7][1]), None) for i in range(40)]  # one vector many times
    rows += [(n + 40, [0.0] * components, None), (3, list(rows[3][1]), "clash")]  # a repeated row
    odd = [None, [], [0.5] * (components + 2), [1.0] * (components - 1) + [None], [float("nan")] * components, [float("inf")] * components]
    odd += [[3e38] * components, [0.5] * (components + 1)]
    return rows, [(1000 + i, v, None) for i, v in enumerate(odd)]


@pytest.mark.parametrize("components,k", [(64, 8), (3, 8), (1, 5)])
def test_clusters_match_the_plain_version(spark, components, k):
    rows, odd = made_up_rows(components)
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(5)
    vectors = centroids.integer_vectors(table, components=components)
    stored = {r.vec_id: r.vector for r in vectors.collect()}
    as_floats = {r.vec_id: r.embedding for r in table.where("vec_id < 1000").collect()}
    assert stored == {i: [math.floor(1024 * x) for x in v] for i, v in as_floats.items()}
    found, means = centroids.cluster_vectors(vectors, clusters=k, rounds=4)
    want, want_means = plain_clusters([(r.vec_id, r.vector) for r in vectors.collect()], k, 4)
    assert sorted(map(tuple, found.collect())) == want
    assert means == want_means


def test_equally_near_centroids_give_the_smaller_number():
    import numpy as np

    lists = centroids.CentroidLists([[4, 0], [0, 0], [0, 0], [2, 2]])
    cluster, distance = lists.nearest(np.array([[2, 0], [0, 0], [9, 9], [-5, 1]]))
    assert cluster.tolist() == [0, 1, 3, 1]
    assert distance.tolist() == [4, 0, 98, 26]


def test_search_stops_before_far_centroids_are_measured(monkeypatch):
    """A vector beside its centroid needs no distance to centroids that lie far off in every dimension."""
    import numpy as np

    measured = []
    plain = centroids.CentroidLists._measure

    def counting(self, x, rows, new, best, winner):
        measured.append(int(new.sum()))
        return plain(self, x, rows, new, best, winner)

    monkeypatch.setattr(centroids.CentroidLists, "_measure", counting)
    lists = centroids.CentroidLists([[1000 * c, 1000 * c] for c in range(50)])
    cluster, _ = lists.nearest(np.array([[1000 * c + 3, 1000 * c - 2] for c in range(50)]))
    assert cluster.tolist() == list(range(50))
    assert sum(measured) < 200


def test_fewer_vectors_than_clusters_and_none(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found, means = centroids.cluster_vectors(centroids.integer_vectors(empty))
    assert found.count() == 0 and means == []
    two = spark.createDataFrame([(1, [0.0] * 64, None), (None, [1.0] * 64, None)], SCHEMA)
    found, means = centroids.cluster_vectors(centroids.integer_vectors(two))
    assert sorted(r.distance for r in found.collect()) == [0, 0] and len(means) == 2


def test_report_adds_up(spark, tmp_path):
    rows, odd = made_up_rows(64)
    spark.createDataFrame(rows + odd, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = centroids.vector_cluster_report(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    stored = centroids.integer_vectors(spark.read.parquet(f"{tmp_path}/embeddings.parquet"))
    want, means = plain_clusters([(r.vec_id, r.vector) for r in stored.collect()], 8, 10)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, means[r.cluster])).encode()).hexdigest()
