"""Nearest vectors: recall against brute force, exact scores, odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm.nearest import nearest_pairs, nearest_vectors, probes_for

ROWS = "vec_id long, embedding array<float>, key long, query string"


def brute_force(rows, top=5):
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    unit = {i: v / np.linalg.norm(v) for i, v in usable}
    return {
        q: sorted(((-round(float(unit[q] @ unit[i]), 9), i) for i in unit if i != q and len(unit[i]) == len(unit[q])))[:top]
        for q in unit if q % 50 == 0
    }


def search(spark, rows):
    docs = spark.createDataFrame([(i, v, 1, "q") for i, v in rows], ROWS)
    found = {}
    for r in nearest_vectors(docs, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((-round(r["score"], 9), r["vec_id"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_and_scores(spark, tables):
    rows = [(r[0], r[1]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()]
    want, found = brute_force(rows), search(spark, rows)
    assert set(found) == set(want) and all(len(f) == 5 for f in found.values())
    hits = sum(len({i for _, i in want[q]} & {i for _, i in found[q]}) for q in want)
    assert hits >= 0.9 * 5 * len(want)


def test_comparisons_grow_slower_than_the_table():
    """Ten times as many vectors take at most seven times as many comparisons for each query, at the same recall."""
    random, compared = np.random.default_rng(1), []
    for rows in (2_000, 20_000):
        vectors = random.normal(size=(rows, 64))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        asked = vectors[:100] + random.normal(scale=0.06, size=(100, 64))  # near copies to be found
        fifth = np.sort(asked @ vectors.T / np.linalg.norm(asked, axis=1, keepdims=True), axis=1)[:, -5]
        probes, met, hits = probes_for(fifth, 64), 0, 0
        assert probes.min() > 0
        for table in range(10):
            filed, probed = nearest_pairs(vectors, table, 1)[:, 0], nearest_pairs(asked, table, probes.max())
            met += sum(np.isin(filed, row[:most]).sum() for row, most in zip(probed, probes))
            hits += sum(own in row[:most] for own, row, most in zip(filed, probed, probes))
        compared.append(met / 100)
        assert hits >= 500
    assert compared[1] < 7 * compared[0] and compared[1] < 0.3 * 20_000


def test_recall_does_not_depend_on_how_many_others_there_are(spark):
    """Neighbours that are far apart are still found in a table full of vectors elsewhere."""
    random = np.random.default_rng(2)
    crowd = random.normal(size=64) + random.normal(scale=0.1, size=(20_000, 64))
    rows = list(enumerate(random.normal(size=(2_000, 64)).tolist()))
    others = [(50 * i + 1 + 100_000, v) for i, v in enumerate(crowd.tolist())]
    want, found = brute_force(rows + others), search(spark, rows + others)
    hits = sum(len({i for _, i in want[q]} & {i for _, i in found[q]}) for q in want)
    assert len(want) == 40 and hits >= 0.9 * 5 * len(want)


def test_few_and_odd_vectors_are_found_exactly(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [-1.0, 0.0, 0.0]), (4, None), (5, []), (6, [0.0, 0.0, 0.0]),
        (7, [nan, 1.0, 0.0]), (8, [inf, 0.0, 0.0]), (9, [None, 1.0, 0.0]), (10, [1e30, 1e30, 0.0]), (50, [2.0, 0.0, 0.0]), (100, [1.0, 2.0]),
        (150, [0.0, 0.0, 0.0]), (200, [3.0, 4.0]),
    ]
    assert search(spark, rows) == {q: f for q, f in brute_force(rows).items() if f}


def test_large_group_of_equal_vectors_gives_smallest_ids(spark):
    rows = [(i, [1.0, 1.0, 0.0, 0.0]) for i in range(300)] + [(i, [0.0, float(i), 1.0, 0.0]) for i in range(300, 330)]
    assert search(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert nearest_vectors(spark.createDataFrame([], ROWS), F.lit(True)).collect() == []
