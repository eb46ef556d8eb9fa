"""Vector search and clustering against brute force on small made-up vectors."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamelens.llm import centroids, vector_search, vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, score int"


def embeddings(spark, rows):
    """Embeddings with extra columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, e, "extra", 1) for i, e in rows], SCHEMA)


@pytest.fixture(scope="module")
def random_rows():
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(12, 64))
    rows = [(i, [float(np.float32(x)) for x in groups[i % 12] / 8 + rng.normal(size=64) / 20]) for i in range(900)]
    rows[7:10] = [(i, rows[50][1]) for i in range(7, 10)]
    odd = [None, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
    return rows + [(1000 + 50 * i, e) for i, e in enumerate(odd)]


def whole(rows):
    """The usable rows as integers."""
    return {i: [math.floor(256 * x) for x in e] for i, e in rows
            if e is not None and all(x is not None and math.isfinite(x) for x in e)}


def found_matches(spark, rows, k=5):
    result = vector_search.top_matches(vectors.integer_vectors(embeddings(spark, rows)), F.col("vec_id") % 50 == 0, k)
    return sorted(tuple(row) for row in result.collect())


def all_products(kept, k=5):
    """Every query compared with every other vector."""
    result = []
    for query in (i for i in kept if i is not None and i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(kept[query], kept[i])), i) for i in kept if i != query)
        result += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(result)


def test_search_finds_what_brute_force_finds(spark, random_rows):
    assert found_matches(spark, random_rows) == all_products(whole(random_rows))


def test_search_over_many_blocks(spark, random_rows, monkeypatch):
    for name, size in (("BLOCK_ROWS", 200), ("CANDIDATES_AT_ONCE", 37), ("QUERIES_AT_ONCE", 5)):
        monkeypatch.setattr(vector_search, name, size)
    ids, columns = np.arange(900), np.array([whole(random_rows)[i] for i in range(900)], float).T
    query = ids % 50 == 0
    found = vector_search.best_matches(ids[query], columns[:, query], ids, columns, 5)
    expected = [(q, i, s) for q, _, i, s in all_products(whole(random_rows))]
    assert [tuple(map(int, row)) for row in zip(*found)] == expected
    assert found_matches(spark, random_rows) == all_products(whole(random_rows))


def test_search_on_odd_rows(spark):
    assert found_matches(spark, []) == []
    assert found_matches(spark, [(0, [1.0])]) == []
    ties = [(0, [1.0, 0.0]), (3, [1.0]), (2, [1.0, 5.0]), (None, [9.0, 9.0]), (1, []), (2, [1.0, 5.0]), (50, [-1.0, 0.0])]
    one = 256 * 256
    assert found_matches(spark, ties) == [(0, 1, 2, one), (0, 2, 3, one), (0, 3, 1, 0), (0, 4, 50, -one),
                                          (50, 1, 1, 0), (50, 2, 0, -one), (50, 3, 2, -one), (50, 4, 3, -one)]
    with pytest.raises(Exception, match="too long"):
        found_matches(spark, [(0, [1e30])])


def plain_clusters(kept, k=40, rounds=5):
    """Every distance computed, in plain integers."""
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centers = [kept[i] for i in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centers))
    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centers = [[sum(x) // len(members[n]) for x in zip(*members[n])] if n in members else c
                   for n, c in enumerate(centers)]
    placed = {i: nearest(v) for i, v in kept.items()}
    total = lambda n: sum(d for d, m in placed.values() if n in (m, None))
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted((i, n, d, total(n), total(None), digest[n]) for i, (d, n) in placed.items())


def test_clusters_equal_plain_integer_rounds(spark, random_rows):
    rows = random_rows[:300] + random_rows[-4:] + [(5000, [0.5] * 63)]
    found = centroids.cluster_vectors(vectors.integer_vectors(embeddings(spark, rows)))
    assert sorted(tuple(row) for row in found.collect()) == plain_clusters(whole(rows[:-1]))


def test_ties_go_to_the_smaller_centroid():
    game = centroids.Tournament.between(np.array([[4.0], [0.0], [4.0], [2.0]]))
    assert game.nearest(np.array([[1.0], [3.0], [2.0], [4.0], [-9.0]])).tolist() == [1, 0, 3, 0, 1]


def test_clusters_of_few_or_no_vectors(spark):
    cluster = lambda rows: centroids.cluster_vectors(vectors.integer_vectors(embeddings(spark, rows)), dimensions=2).collect()
    assert cluster([]) == []
    repeated = cluster([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [1.0, 0.0])])
    assert sorted((row.vec_id or 0, row.distance, row.inertia) for row in repeated) == [(0, 0, 0), (1, 0, 0), (1, 0, 0)]
