import os

import numpy as np
import pytest

from triplake.llm import vector_search
from triplake.llm.common import read


def plain(queries, vectors, k):
    size = max(len(v) for _, v in vectors)
    pad = lambda v: np.pad(np.array(v, np.int64), (0, size - len(v)))
    out = {}
    for q, x in queries:
        scores = sorted((-int(pad(x) @ pad(v)), i) for i, v in vectors if i != q)[:k]
        out[q] = [(rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return out


def found(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    return out


@pytest.mark.parametrize("block", [16384, 300])
def test_equals_comparing_everything(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(vector_search, "HEAD_VECTORS", 50)
    monkeypatch.setattr(vector_search, "STEP", 64)
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(1500, 12)) * rng.gamma(1, 40, (1500, 1))).astype(int)
    vectors[300:900] = vectors[7]  # one vector with very many copies
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, [0] * 12), (5001, [3]), (-4, vectors[7].tolist())]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    queries = [r for r in rows if r[0] % 25 == 0]
    got = found(vector_search.top_k(frame.filter("id % 25 = 0"), frame))
    assert got == plain(queries, rows, 5)


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (2, [2, 1]), (2, [2, 1]), (3, None), (4, [None, 1]), (None, [9, 9]), (5, [])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = found(vector_search.top_k(frame, frame))
    assert got[1] == [(1, 2, 4), (2, 2, 4), (3, 5, 0)] and got[2] == [(1, 1, 4), (2, 5, 0)]
    assert set(got) == {1, 2, 5}
    for left, right in ((frame.limit(0), frame), (frame, frame.limit(0))):
        assert vector_search.top_k(left, right).count() == 0


def test_embeddings(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = [(r.vec_id, np.floor(np.array(r.embedding, float) * 256).astype(int).tolist())
            for r in read(spark, data, "embeddings").collect()]
    got = vector_search.nearest_embeddings(spark, data).withColumnRenamed("vec_id", "id")
    assert found(got) == plain([r for r in rows if r[0] % 50 == 0], rows, 5)


def test_short_vectors_are_left_out_by_their_length():
    longest = np.array([1.0, 10.0, 100.0])
    floors, lengths = np.array([-np.inf, 5.0, 20.0, 1000.0, 0.0]), np.array([1.0, 5.0, 1.0, 10.0, 0.0])
    assert vector_search.first_blocks(floors, lengths, longest).tolist() == [0, 0, 2, 2, 0]


def test_large_components(spark):
    rows = [(i, [x, 1]) for i, x in enumerate([2_900_000, 2_899_999, -2_900_000, 5])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    assert found(vector_search.top_k(frame, frame, 2)) == plain(rows, rows, 2)
    too_long = spark.createDataFrame([(9, [3_000_000, 0])], "id long, vector array<long>")
    with pytest.raises(Exception, match="too long for exact scores"):
        vector_search.top_k(frame, frame.union(too_long), 2)
