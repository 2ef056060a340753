import random

import pytest
import xxhash

from triplake.llm import simhash
from triplake.llm.components import components


def plain_fingerprint(text):
    """Bit by bit, from the definition."""
    words = [w for w in (text or "").translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    grams = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


TEXTS = ["", None, "One", "two Words", "ÄPFEL und\tBirnen\x0bund\x85NÜSSE  x", "a a a a a a a", "a b " * 500]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_follows_its_definition(text):
    assert simhash.simhash((text or "").encode()) == plain_fingerprint(text)


def by_comparing_all(prints, bits):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {p: find(p) for p in prints}


def signed(x):
    return x - (1 << 64) if x >> 63 else x


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
@pytest.mark.parametrize("crowded", [1, 1000])
def test_links_connect_what_comparing_all_pairs_connects(spark, bits, crowded):
    rng = random.Random(bits)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(25)}
    prints |= {0, (1 << 64) - 1, 1 << 63}
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    got = {r.node: r.component for r in components(simhash.links(rows, bits, crowded)).collect()}
    expected = by_comparing_all([signed(p) for p in prints], 0) if bits == 0 else None
    want = by_comparing_all(prints, bits)
    groups = {}
    for p, r in want.items():
        groups.setdefault(r, set()).add(signed(p))
    found = {}
    for p in prints:
        found.setdefault(got.get(signed(p), signed(p)), set()).add(signed(p))
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))
    assert expected is None or not got


def test_odd_rows(spark):
    rows = [(5, "the same text here"), (3, "the same text here"), (3, "the same text here"), (9, None), (8, ""),
            (None, "alone in this table"), (7, "quite another text than these")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                 "doc_id long, text string, fingerprint string, component_id int")
    got = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, None), (7, 7)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1000), (2000, 2001)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 2001: 2000}
