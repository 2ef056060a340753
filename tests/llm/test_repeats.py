import random
from collections import defaultdict

import pytest

from triplake.llm import repeats


def plain(texts, length):
    """Cover every string of the given length that starts at two places at least."""
    starts = defaultdict(list)
    for n, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            starts[text[at:at + length]].append((n, at))
    gone = [bytearray(len(t)) for t in texts]
    for places in starts.values():
        if len(places) > 1:
            for n, at in places:
                gone[n][at:at + length] = b"\1" * length
    return [bytes(b for b, g in zip(t, mark) if not g) for t, mark in zip(texts, gone)]


def corpus(seed):
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdefghijklmnop é") for _ in range(n))
    passages = [fresh(rng.randint(60, 700)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts.append(fresh(rng.randint(0, 300)))
            if rng.random() < 0.6:
                p = rng.choice(passages)
                a = rng.randint(0, len(p) // 3)
                p = p[a:len(p) - rng.randint(0, len(p) // 3)]
                if rng.random() < 0.4:
                    i = rng.randrange(len(p))
                    p = p[:i] + fresh(1) + p[i + 1:]
                parts.append(p)
        texts.append("".join(parts))
    near = fresh(1500)
    texts += [near[:i] + "#" + near[i + 1:] for i in (rng.randrange(1500) for _ in range(40))]
    return texts + ["ab" * 400, "ab" * 150, "z" * 199, "z" * 200, "y" * 201, texts[3], texts[3], "", None]


@pytest.mark.parametrize("seed,length", [(1, 200), (2, 64), (3, 97)])
def test_equals_comparing_all_strings(spark, seed, length):
    texts = corpus(seed)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    encoded = [(t or "").encode() for t in texts]
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs, length).collect()}
    want = plain(encoded, length)
    assert sum(map(len, want)) < 0.9 * sum(map(len, encoded))
    for n, text in enumerate(encoded):
        row = rows[n]
        assert row.n_bytes == len(text) and bytes(row.kept) == want[n]
        assert len(text) - sum(s.end - s.start for s in row.removed) == len(want[n])
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_a_common_string_over_many_tasks(spark):
    rng = random.Random(9)
    common = "".join(rng.choice("abcdefgh") for _ in range(260))
    texts = [f"{rng.getrandbits(900)} {common} {rng.getrandbits(900)}" for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        rows = repeats.remove_repeats(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = plain([t.encode() for t in texts], 200)
    assert {r.doc_id: bytes(r.kept) for r in rows} == dict(enumerate(want))


def test_odd_rows(spark):
    long = "a passage that is given twice " * 10
    docs = spark.createDataFrame([(1, long, "x"), (1, long, "x"), (None, None, "x"), (None, "", "x"), (2, "short", "x")],
                                 "doc_id long, text string, doc string")
    rows = repeats.remove_repeats(docs).collect()
    assert sorted(bytes(r.kept) for r in rows) == [b"", b"", b"", b"", b"short"]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeats.remove_repeats(docs, 50)


def test_only_edge_rows_of_a_common_string_are_grouped(spark):
    shared = [(5, 5, doc, 0, 10, 10, True) for doc in range(1000)]
    edges = [(5, 5, 0, 0, 10, 10, False), (5, 5, 600, 0, 10, 10, False),  # goes on in the next task
             (6, 6, 7, 0, 20, 20, False), (6, 6, 7, 3, 20, 20, False)]  # one place, listed from two seeds
    judged = spark.createDataFrame(shared + edges, repeats._RUNS + ", repeated boolean")
    found = repeats._repeated_over_edges(judged).collect()
    assert sorted((r.doc, r.low) for r in found) == [(0, 10), (600, 10)]
