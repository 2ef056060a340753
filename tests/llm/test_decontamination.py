import random

from triplake.llm.decontamination import leaks


def grams(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def plain(docs, items, least):
    found = {}
    for d, text in docs:
        for i, item in items:
            want = grams(item)
            share = len(want & grams(text)) / len(want) if want else 0
            if share >= least:
                found[d, i] = max(share, found.get((d, i), 0))
    return found


def test_finds_what_comparing_everything_finds(spark):
    rng = random.Random(4)
    word = lambda: rng.choice("red blue green old new big small cat dog bird tree river stone cloud wind".split()) \
        + str(rng.randrange(30))
    items = [(i, " ".join(word() for _ in range(rng.randint(5, 60)))) for i in range(40)]
    docs = []
    for d in range(200):
        words = [word() for _ in range(rng.randint(0, 400))]
        for _, item in rng.sample(items, rng.randint(0, 3)):
            part = item.split()
            for _ in range(rng.randint(0, 3)):  # a few words of the item are changed
                part[rng.randrange(len(part))] = word()
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs.append((d, ",  ".join(words).upper() if d % 3 else " ".join(words)))
    got = leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                spark.createDataFrame(items, "item_id long, text string")).collect()
    want = plain(docs, items, 0.8)
    assert len(want) > 50
    assert {(r.doc_id, r.item_id): r.containment for r in got} == want


def test_odd_rows(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame(
        [(1, f"x {item} y", 0), (1, f"x {item} y", 0), (2, None, 0), (3, "", 0), (None, item, 0), (4, "one two three", 0)],
        "doc_id long, text string, item long")
    items = spark.createDataFrame([(7, item, 0), (None, item, 0), (8, "one two three", 0), (9, None, 0), (10, "", 0)],
                                  "item_id long, text string, hash int")
    got = sorted(((r.doc_id, r.item_id) for r in leaks(docs, items).collect()), key=str)
    assert got == sorted([(1, 7), (1, None), (None, 7), (None, None)], key=str)
    assert leaks(docs.limit(0), items).count() == leaks(docs, items.limit(0)).count() == 0
