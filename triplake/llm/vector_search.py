"""Exact top-k search by inner product over integer vectors.

Vectors are cut into blocks by length and compared with blocks of queries, the
longest first. A vector can't score more than the product of both lengths
(Cauchy-Schwarz), so a query stops where that falls below its k-th best score,
and blocks of vectors too short for a block of queries are never sent to it.
Vectors in between are tested on a few leading coordinates of a rotated space
that holds most of the data's spread, plus the product of the remaining lengths;
only those that can still win are multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read, saved

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
# Longest vectors of all, from which every query gets a first bound.
HEAD_VECTORS = 2_048
LEADING = 16
STEP = 1_024
_ID_BITS = (BLOCK_VECTORS * 4).bit_length()
# Bits of a hash by which equal values are told apart when rows are cut into blocks.
_HASH_BITS = 20
# Greatest squared length that can be sorted and scored in 64 bits.
MAX_SQUARED_LENGTH = (1 << 63 - _HASH_BITS) - 1
_NONE = -(1 << 62)


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows of doubles, which hold these integers and their products exactly; short vectors get zeros."""
    out = np.zeros((len(vectors), size))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _spread(vectors: DataFrame, size: int) -> np.ndarray:
    """The rotation to the vectors' principal axes, widest first, from their summed outer products."""
    def outer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for part in parts:
            x = _matrix(part["vector"], size)
            total += x.T @ x
        yield pd.DataFrame({"at": np.arange(size * size), "x": total.ravel()})

    rows = vectors.select("vector").mapInPandas(outer, "at int, x double").groupBy("at").agg(F.sum("x")).collect()
    gram = np.zeros(size * size)
    for at, x in rows:
        gram[at] = x
    return np.linalg.svd(gram.reshape(size, size))[0]


def _best(keys: np.ndarray, k: int) -> np.ndarray:
    return keys if keys.shape[1] <= k else -np.partition(-keys, k - 1, axis=1)[:, :k]


def search_block(queries: np.ndarray, own: np.ndarray, floors: np.ndarray, vectors: np.ndarray,
                 ids: np.ndarray, k: int, rotation: np.ndarray) -> list[tuple[int, int, int]]:
    """The k best (query position, id, score) of each query within one block.

    ``own`` are the queries' ids, which never match themselves; ``floors`` are
    scores that k vectors elsewhere reach already. A score and the rank of its
    id share one integer, so ties fall to the smaller id.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    by_id = np.unique(ids)
    last = (1 << _ID_BITS) - 1
    ranks = last - np.searchsorted(by_id, ids)
    q_turned, v_turned = queries @ rotation[:, :LEADING], vectors @ rotation[:, :LEADING]
    q_lengths = np.linalg.norm(queries, axis=1)
    q_rest = np.sqrt(np.maximum(q_lengths ** 2 - (q_turned ** 2).sum(axis=1), 0))
    v_rest = np.sqrt(np.maximum(lengths ** 2 - (v_turned ** 2).sum(axis=1), 0))

    best = np.full((len(queries), k), _NONE)
    floors = floors.astype(float).copy()
    for start in range(0, len(vectors), STEP):
        part = slice(start, start + STEP)
        alive = np.flatnonzero(q_lengths * lengths[start] * (1 + 1e-9) + 1e-6 >= floors)
        if not len(alive):
            break
        bound = q_turned[alive] @ v_turned[part].T + np.outer(q_rest[alive], v_rest[part])
        slack = 1e-6 + 1e-9 * q_lengths[alive, None] * lengths[start]
        open_ = bound + slack >= floors[alive, None]
        rows, columns = np.flatnonzero(open_.any(axis=1)), np.flatnonzero(open_.any(axis=0)) + start
        if not len(rows):
            continue
        rows = alive[rows]
        scores = np.rint(queries[rows] @ vectors[columns].T).astype(np.int64)
        keys = np.where(ids[columns][None, :] == own[rows, None], _NONE,
                        (scores << _ID_BITS) + ranks[columns][None, :])
        best[rows] = _best(np.hstack([best[rows], keys]), k)
        kth = best[rows].min(axis=1)
        floors[rows] = np.where(kth == _NONE, floors[rows], np.maximum(floors[rows], kth >> _ID_BITS))
    at, column = np.nonzero(best != _NONE)
    keys = best[at, column]
    return list(zip(at.tolist(), by_id[last - (keys & last)].tolist(), (keys >> _ID_BITS).tolist()))


def _spreading(value: Column) -> Column:
    """A key that sorts by ``value`` and, among equal ones, by a hash of the id."""
    return F.shiftleft(value.cast("long"), _HASH_BITS) + F.shiftrightunsigned(F.xxhash64("id"), 64 - _HASH_BITS)


def _cuts(rows: DataFrame, key: str, parts: int) -> list[int]:
    """Keys at which the rows fall into about equal parts; a part ends with its cut."""
    if parts == 1:
        return []
    return rows.agg(F.percentile_approx(
        key, F.array(*[F.lit(i / parts) for i in range(1, parts)]), 100 * parts)).first()[0]


def _part_of(cuts: list[int]):
    @F.pandas_udf("int")
    def part(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key).astype(np.int32))

    return part


def first_blocks(floors: np.ndarray, lengths: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """The first block with vectors long enough to reach each query's floor.

    ``lengths`` are the queries' own, ``longest`` bounds the vectors of each
    block and rises with it.
    """
    needed = np.full(len(floors), -np.inf)
    some = lengths > 0
    needed[some] = (floors[some] - 1e-6) / (lengths[some] * (1 + 1e-9))
    return np.minimum(np.searchsorted(longest, needed), len(longest) - 1)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have ``id`` and ``vector`` (array of integers). Returns
    ``query_id``, ``rank`` from 1, ``id`` and ``score``; ties go to the smaller
    id, and rows with the query's own id don't count. Rows with a null id, a
    null vector or a null component take no part, shorter vectors count as
    padded with zeros, repeated queries are answered once.

    A task holds one block of vectors and one of queries. Blocks are cut by
    length and a hash of the id, so equally long or equal vectors spread over
    blocks too; queries are grouped by the blocks they need. Vectors whose
    squared length exceeds ``MAX_SQUARED_LENGTH`` are an error.
    """
    whole = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    length = F.aggregate("vector", F.lit(0).cast("long"), lambda a, x: a + x.cast("long") * x.cast("long"))
    length = F.when(length <= MAX_SQUARED_LENGTH, length).otherwise(
        F.raise_error(F.lit("a vector is too long for exact scores")).cast("long"))
    vectors = saved(vectors.filter(whole).select("id", "vector").withColumn("at", _spreading(length)))
    queries = saved(queries.filter(whole).select("id", "vector", length.alias("squared")).dropDuplicates(["id"]))
    out = "query_id long, id long, score long"
    n, size, last = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max("at")).first()
    asked, longest = queries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n or not asked:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    size = max(size, longest, 1)
    rotation = _spread(vectors, size)

    head = vectors.orderBy(F.desc("at"), "id").limit(HEAD_VECTORS).toPandas()
    head_ids, head_vectors = head["id"].to_numpy(), _matrix(head["vector"], size)

    blocks, groups = -(-n // BLOCK_VECTORS), -(-asked // BLOCK_QUERIES)
    cuts = _cuts(vectors, "at", blocks)
    longest_in = np.sqrt([(at >> _HASH_BITS) for at in [*cuts, last]])

    def first_bounds(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            scores = _matrix(part["vector"], size) @ head_vectors.T
            scores[part["id"].to_numpy()[:, None] == head_ids[None, :]] = -np.inf
            floor = np.full(len(part), -np.inf) if len(head_ids) < k else _best(scores, k).min(axis=1)
            first = first_blocks(floor, np.sqrt(part["squared"].to_numpy()), longest_in)
            yield part[["id", "vector"]].assign(floor=floor, first=first)

    bounded = saved(queries.mapInPandas(first_bounds, "id long, vector array<long>, floor double, first int")
                    .withColumn("turn", _spreading(F.col("first"))))
    turns = _cuts(bounded, "turn", groups)
    # A group needs no block before the one that its first query starts with.
    starts = F.array(F.lit(0), *[F.lit(turn >> _HASH_BITS) for turn in turns])
    left = (bounded.withColumn("group", _part_of(turns)("turn"))
            .select("id", "vector", "floor", "group", F.explode(F.sequence("first", F.lit(blocks - 1))).alias("block")))
    right = (vectors.select("id", "vector", _part_of(cuts)("at").alias("block"))
             .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .filter(F.col("block") >= F.get(starts, F.col("group"))))

    def compare(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(v):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        found = search_block(_matrix(q["vector"], size), q["id"].to_numpy(), q["floor"].to_numpy(),
                             _matrix(v["vector"], size), v["id"].to_numpy(), k, rotation)
        found = pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")
        return found.assign(query_id=q["id"].to_numpy()[found["query_id"]])

    return (left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInPandas(compare, out)
            .groupBy("query_id").agg(F.array_sort(F.collect_list(
                F.struct((-F.col("score")).alias("less"), "id"))).alias("found"))
            .select("query_id", F.posexplode(F.slice("found", 1, k)).alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.id", (-F.col("hit.less")).alias("score")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, components in steps of 1/256."""
    finite = "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    vectors = read(spark, data_dir, "embeddings").filter("embedding IS NOT NULL").filter(finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_k(vectors.filter("id % 50 = 0"), vectors).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")
