import random
import re

import pytest

from triplake.llm import minhash


def shingle_set(text):
    words = re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def by_comparing_all(rows):
    """The smallest id reachable over pairs of texts with a similarity of 0.8."""
    sets = [shingle_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if group[i] != group[j] and jaccard(sets[i], sets[j]) >= 0.8:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [(i, min(k for (k, _), h in zip(rows, group) if h == g)) for (i, _), g in zip(rows, group)]


def invented_texts(rng):
    """Groups of near copies, chains of slowly changing texts, and texts that share a long passage."""
    words = [f"w{i}" for i in range(3000)]
    shared = rng.choices(words, k=60)
    out = []
    for _ in range(6):
        text = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(12):
            copy = list(text)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(copy)
            text = copy if rng.random() < 0.4 else text
    out += [shared + rng.choices(words, k=rng.randint(5, 30)) for _ in range(60)]
    return [" ".join(t) for t in out]


@pytest.mark.parametrize("block", [1000, 7])
def test_groups_equal_those_of_all_pairs(spark, block):
    texts = invented_texts(random.Random(3))
    rows = list(enumerate(texts + texts[:20] + ["", None, "Two words", "two\tWORDS", "one"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = minhash.near_duplicates(docs, block=block).collect()
    assert sorted((r.doc_id, r.group_id) for r in got) == by_comparing_all(rows)


def test_likeness_estimates_similarity(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for share in [0, 0.2, 0.5, 0.8, 1] * 20:
        text = rng.choices(words, k=400)
        rows.append((" ".join(text), " ".join(text[:int(400 * share)] + rng.choices(words, k=400 - int(400 * share)))))
    rows += [(None, ""), ("A b", "a  B "), ("a b", "a b c")]
    got = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b")).alias("x")).collect()
    errors = [r.x - jaccard(shingle_set(r.a), shingle_set(r.b)) for r in got]
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.02
    assert [r.x for r in got[-3:]] == [1, 1, 0]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "c"), (2, "c"), (2, "c")],
                                 "doc_id long, text string").selectExpr("*", "'x' AS print", "1 AS node")
    got = minhash.near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.group_id or 0) for r in got) == [(0, 0), (0, 0), (2, 2), (2, 2), (4, 2)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0
    missing = spark.createDataFrame([(None, "00"), ("00" * 250, "00" * 250)], "a string, b string")
    assert [r[0] for r in missing.select(minhash.likeness("a", "b")).collect()] == [None, 1]
