import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from triplake.llm import sharding
from triplake.llm.sharding import Shard, even_tree, grow, shard_documents, shard_of


def placed(spark, tree, n=20000):
    rows = spark.range(n).select("id", shard_of(F.col("id"), tree).alias("shard")).collect()
    return {r.id: r.shard for r in rows}


def test_sizes_follow_weights(spark):
    tree = [Shard("a", "a1", 0, 3.0), Shard("a", "a2", 1, 1.0), Shard("b", "b1", 2, 4.0), Shard("b", "b1", 3, 0.0)]
    counts = Counter(placed(spark, tree).values())
    assert set(counts) == {0, 1, 2}
    for shard, share in ((0, 3 / 8), (1, 1 / 8), (2, 4 / 8)):
        assert abs(counts[shard] / 20000 - share) < 0.02


def test_each_new_shard_only_takes(spark):
    tree = even_tree()
    before = placed(spark, tree)
    for new in (16, 17, 18):
        tree = grow(tree)
        after = placed(spark, tree)
        assert {after[k] for k in before if before[k] != after[k]} == {new}
        before = after


def test_a_heavier_shard_moves_nothing_between_other_regions(spark):
    tree = even_tree()
    heavier = [s._replace(weight=3.0) if s.number == 5 else s for s in tree]
    before, after = placed(spark, tree), placed(spark, heavier)
    region = {s.number: s.region for s in tree}
    moved = [(region[before[k]], region[after[k]]) for k in before if region[before[k]] != region[after[k]]]
    assert moved and {to for _, to in moved} == {region[5]}


def test_slots_and_odd_rows(spark):
    rows = [(i, f"text {i}") for i in range(500)] + [(7, "text 7"), (None, "x"), (None, None), (1000, ""), (1001, "ä")]
    docs = spark.createDataFrame([(i, t, 0, "s") for i, t in rows], "doc_id long, text string, slot int, shard string")
    got = shard_documents(docs, even_tree()).collect()
    assert len(got) == len(rows)
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    by_id = {r.doc_id: r for r in got if r.doc_id is not None}
    assert (by_id[1000].size, by_id[1000].text_crc32) == (1, 0)
    assert (by_id[1001].size, by_id[1001].text_crc32) == (3, zlib.crc32("ä".encode()))
    assert len({r.shard for r in got if r.doc_id is None}) == 1
    assert all(r.grown_shard is None for r in got)
    assert shard_documents(docs.limit(0), even_tree()).count() == 0


def test_a_tree_without_weight_is_an_error():
    with pytest.raises(ValueError):
        sharding.shard_of(None, [Shard("a", "a", 0, 0.0)])
