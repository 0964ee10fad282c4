import os

import numpy as np
import pytest

from barflow.llm.nearest_neighbours import embedding_neighbours, nearest

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x") for i, v in rows], SCHEMA)


def brute_force(ids, vectors, queries, k):
    scores = vectors @ vectors.T
    out = {}
    for q in np.flatnonzero(queries):
        order = [j for j in np.lexsort((ids, -np.round(scores[q], 12))) if j != q][:k]
        out[int(ids[q])] = [(int(ids[j]), scores[q, j]) for j in order]
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.1"])
def test_recall_on_stored_embeddings(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").toPandas()
    ids, vectors = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    true, found = brute_force(ids, vectors, ids % 20 == 0, 20), {}
    for r in embedding_neighbours(spark, root).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    assert found.keys() == true.keys() and all(len(x) == 20 for x in found.values())
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / 20 for q in true]) >= 0.93
    exact = dict(zip(ids.tolist(), vectors))
    assert all(abs(s - exact[q] @ exact[i]) < 1e-12 for q in found for i, s in found[q])


def test_small_and_odd_tables(spark):
    good = [(k, [k % 3 + 1, k % 2, 1]) for k in range(12)]
    odd = [(20, None), (40, [0, 0, 0]), (60, [1, None, 2]), (80, [float("nan"), 1, 1]), (100, [float("inf"), 1, 1]), (None, [1, 1, 1]), (120, [1, 2]), (3, [9, 9, 9])]
    vectors = table(spark, good + odd)
    found = nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id = 5"), 20).collect()
    ids, data = np.arange(12), np.array([v for _, v in good], float)
    wanted = brute_force(ids, data, (ids == 0) | (ids == 5), 20)
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == {(q, k + 1, i, s) for q, x in wanted.items() for k, (i, s) in enumerate(x)}
    assert nearest(table(spark, []), table(spark, [])).count() == 0


def test_ties_go_to_smaller_ids(spark):
    vectors = table(spark, [(k, [1, 1]) for k in range(3000)])
    found = nearest(vectors, vectors.where("vec_id = 7"), 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [0, 1, 2, 3, 4]
