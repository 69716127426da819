import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.vector_forest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def nearest(vectors, query, count):
    own = np.array(vectors[query], np.float32).astype(float)
    scores = sorted((-float(np.array(v, np.float32).astype(float) @ own), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scores[:count]]


def test_recall_against_all_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((8, 32))
    vectors = {i: (centres[i % 8] * (i % 2) + 0.3 * rng.standard_normal(32)).tolist() for i in range(3000)}
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    found = nearest_vectors(frame, F.col("vec_id") % 50 == 0, 20, block=700, query_block=40).collect()
    hits = {q: {r.vec_id for r in found if r.query_id == q} & set(nearest(vectors, q, 20)) for q in range(0, 3000, 50)}
    assert sum(map(len, hits.values())) >= 0.9 * 20 * len(hits)
    assert sorted((r.query_id, r["rank"]) for r in found) == [(q, k) for q in sorted(hits) for k in range(1, 21)]


@pytest.mark.parametrize("long", [5, 200])
def test_long_vectors_are_found_beside_a_tight_cluster(spark, long):
    rng = np.random.default_rng(3)
    centre = np.eye(64)[0]
    rows = centre + 0.04 * rng.standard_normal((4000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    aside = rng.standard_normal((long, 64)) * (1 - centre)
    aside *= 0.95 / np.linalg.norm(aside, axis=1, keepdims=True)
    # At a cosine of about 0.3 to the cluster, but long enough to be nearest.
    rows[7 :: 4000 // long] = rng.uniform(4, 9, (long, 1)) * (0.3 * centre + aside)
    vectors = dict(enumerate(rows.tolist()))
    frame = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], SCHEMA)
    found = nearest_vectors(frame, F.col("vec_id") % 100 == 0, 20).collect()
    hits = [len({r.vec_id for r in found if r.query_id == q} & {*nearest(vectors, q, 20)}) for q in range(0, 4000, 100)]
    assert sum(hits) >= 0.9 * 20 * len(hits)


def test_ties_few_candidates_and_unusable_vectors(spark):
    rows = [(i, [1.0, 0.5], "x") for i in range(30)] + [
        (100, None, "x"), (101, [0.0, 0.0], "x"), (102, [1.0, None], "x"), (103, [float("nan"), 1.0], "x"), (104, [float("inf"), 1.0], "x"),
        (None, [1.0, 0.5], "x"), (200, [1.0, 2.0, 3.0], "x"), (201, [1.0, 2.0, 2.0], "x"), (105, [], "x"),
    ]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(frame, F.col("vec_id").isin(0, 7, 100, 101, 102, 103, 104, 200), 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, i) for i in range(1, 6)] + [(7, i) for i in range(5)] + [(200, 201)]
    assert found[-1].score == 11.0
    assert nearest_vectors(frame.limit(0), F.lit(True), 5).count() == 0
