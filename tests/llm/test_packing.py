import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from triplake.llm import packing

WORDS = packing.vocabulary()
PLAIN = Tokenizer.from_str(WORDS)


def ids_of(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids + [1]


ODD = [None, "", " ", "a  b\tc\n\nd", "it's <|endoftext|> here<|startoftext|>", "x\x01y \x01 z", "ÀÉ ﬁ Ω é 3 4",
       "漢字 🙂🙂", "　wide line"]


def test_words_encode_like_whole_texts():
    rng = np.random.default_rng(8)
    letters = list("aB é.,;:!?%$&*#|<>'sT\n\t 3½x\x01ßİΣς漢-_(ﬁ") + ["e\u0301", "\u0338", "\u3000", "'re"]
    texts = ODD + ["".join(rng.choice(letters, rng.integers(0, 50))) for _ in range(3000)]
    assert [x.tolist() + [1] for x in packing.encode(pa.array(texts), WORDS)] == [ids_of(t) for t in texts]
    assert packing.encode(pa.array([], pa.string()), WORDS) == []


def read_back(rows):
    """Each document's ids, put together again from its pieces; sequences must have no holes."""
    by_sequence, by_doc = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_doc.setdefault(r.doc_id, []).append(r)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    lengths = [sum(r.length for r in p) for p in by_sequence.values()]
    out = {}
    for doc, pieces in by_doc.items():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
        assert {r.doc_tokens for r in pieces} == {sum(r.length for r in pieces)}
        out[doc] = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
    return out, lengths


def test_every_token_is_packed_once(spark):
    texts = [*ODD, "long text of words " * 300, *[f"topic{i % 7} word{i} " * (i % 40) for i in range(300)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, start string")
    for shard_tokens in (10 ** 6, 3000):
        got, lengths = read_back(packing.pack(docs, WORDS, window=64, shard_tokens=shard_tokens).collect())
        assert got == {i: ids_of(t) for i, t in enumerate(texts)}
        assert sum(n < 64 for n in lengths) <= max(1, sum(lengths) // shard_tokens + 1)
    assert packing.pack(docs.limit(0), WORDS).count() == 0


def test_repeated_rows_and_null_keys_are_packed_each(spark):
    docs = spark.createDataFrame([(1, "same")] * 3 + [(None, "other")] * 2, "doc_id long, text string")
    rows = packing.pack(docs, WORDS, window=64).collect()
    assert sum(r.length for r in rows) == 3 * len(ids_of("same")) + 2 * len(ids_of("other"))


def test_a_window_is_filled_with_similar_documents():
    rng = np.random.default_rng(2)
    topics = [np.arange(100 * t + 10, 100 * t + 35) for t in range(8)]
    docs = [rng.choice(topics[i % 8], 16).astype("<u2") for i in range(64)]
    index = packing.Index(docs, np.ones(1 << 16), 16.0)
    together = {}
    for doc, _, _, sequence, _ in packing.fill_windows(docs, index, 128):
        together.setdefault(sequence, set()).add(doc % 8)
    assert sum(len(t) == 1 for t in together.values()) >= 7


def plain_scores(docs, doc, weights, mean):
    out = []
    for other in docs:
        score = 0.0
        for term in set(docs[doc].tolist()):
            n = other.tolist().count(term)
            score += weights[term] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(other) / mean))
        out.append(score)
    return out


def test_scores_follow_the_formula():
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 20, rng.integers(1, 25)).astype("<u2") for _ in range(30)]
    weights = np.zeros(1 << 16)
    weights[:20] = rng.random(20)
    index = packing.Index(docs, weights, 11.0)
    assert np.allclose(index.scores(4), plain_scores(docs, 4, weights, 11.0))


def test_all_terms_of_a_long_document_count():
    rng = np.random.default_rng(5)
    docs = [rng.integers(0, 400, rng.integers(60, 200)).astype("<u2") for _ in range(40)]
    weights = np.zeros(1 << 16)
    weights[:400] = rng.random(400)
    index = packing.Index(docs, weights, 130.0)
    assert np.allclose(index.scores(7), plain_scores(docs, 7, weights, 130.0))


def test_similar_documents_share_a_shard_and_copies_are_spread():
    rng = np.random.default_rng(6)
    weights = np.ones(1 << 16)
    docs = [rng.integers(100 * (i % 8), 100 * (i % 8) + 60, 50).astype("<u2").tobytes() for i in range(1600)]
    sketch, spread = packing.sketches(docs, weights, 50.0), rng.random(1600)
    found = packing.Shards(sketch, np.full(1600, 50), spread, 8).of(sketch, spread)
    assert np.bincount(found, minlength=8).max() <= 300
    most = [np.bincount(found[topic::8]).max() for topic in range(8)]
    assert np.mean(most) > 150  # of 200; a random deal gives about 30

    copies = np.repeat(sketch[:1], 1600, axis=0)
    found = packing.Shards(copies, np.full(1600, 50), spread, 8).of(copies, spread)
    assert np.bincount(found, minlength=8).max() <= 210


def test_windows_bring_topics_together_over_many_shards(spark):
    rng = np.random.default_rng(7)
    names = [[f"{a}{b}" for b in "bcdfghjklm"] for a in ("alpha", "river", "stone", "cloud", "metal", "sugar")]
    docs = spark.createDataFrame([(i, " ".join(rng.choice(names[i % 6], 12))) for i in range(600)],
                                 "doc_id long, text string")
    rows = packing.pack(docs, WORDS, window=128, shard_tokens=3000).collect()
    topics = {}
    for r in rows:
        topics.setdefault(r.sequence_id, []).append(r.doc_id % 6)
    assert len({s >> 32 for s in topics}) >= 4
    assert np.mean([len(set(t)) == 1 for t in topics.values()]) > 0.7
