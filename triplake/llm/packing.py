"""Pack documents into training sequences together with lexically similar ones.

Documents become token ids and are dealt by content to shards of a bounded
size. Each shard holds an inverted index with BM25 weights. A seed document asks it for
its closest unused neighbours, which fill the seed's window one after another;
the last one is cut to fit, and what is left of it seeds the next window.
"""

from __future__ import annotations

import math
import os
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from triplake.llm.common import read, saved

WINDOW = 2048
END_ID = 1
SHARD_TOKENS = 2_000_000
# BM25: how fast repeated terms saturate, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
# Terms in more than one of this many documents of a shard are kept as full rows of scores.
COMMON_SHARE = 8
# Numbers that sketch a document's terms when it is dealt to a shard, and documents sampled for each shard's bounds.
SKETCH_SIZE = 64
SAMPLED_DOCS = 32
# How often a cut between shards is turned towards the line between the middles of its two sides.
CUT_STEPS = 10
# Encoded words a task remembers before it starts afresh.
CACHED_WORDS = 200_000

class _Words:
    """A tokenizer and the ids of the words it has met, as bytes of 32-bit ids."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self._normal, self._cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self._model, self._bytes = self.tokenizer.model, pre_tokenizers.ByteLevel(False, use_regex=False)
        self._letters: dict[str, str] = {}
        self._known: dict[str, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, word: str) -> bytes:
        """One word, step by step as the tokenizer takes whole texts; that is quicker for short ones."""
        if word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            # There is nothing to normalise or cut.
            parts = [word if word.isascii() else "".join([self._letters.get(c) or self._letter(c) for c in word])]
        else:
            parts = [part for part, _ in self._cut.pre_tokenize_str(self._normal.normalize_str(word))]
        return array("I", [token.id for part in parts for token in self._model.tokenize(part)]).tobytes()

    def _letter(self, letter: str) -> str:
        """How the vocabulary writes a letter's bytes."""
        self._letters[letter] = self._bytes.pre_tokenize_str(letter)[0][0]
        return self._letters[letter]

    def ids_of(self, words: list[str]) -> list[bytes]:
        """The ids of each word. ASCII words must be in lower case."""
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        known = self._known
        for word in words:
            if word not in known:
                known[word] = self._encode(word)
        return [known[word] for word in words]


_words = lru_cache(maxsize=1)(_Words)


def encode(texts: pa.Array, definition: str) -> list[np.ndarray]:
    """Token ids of each text, special tokens not added; nulls are empty.

    For tokenizers that ignore case and white space and split letters from
    punctuation. What stands between spaces is then encoded on its own, once
    for all its uses. Texts that may name special tokens are encoded whole.
    """
    words = _words(definition)
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring(texts, "<|")
    plain = pc.ascii_lower(pc.replace_substring(pc.if_else(whole, "", texts), "\n", " "))
    apart = pc.split_pattern(pc.replace_substring_regex(plain, r"([a-z0-9])([.,;:!?%$&*#|])", r"\1 \2"), " ")
    used = apart.flatten().dictionary_encode()
    found = words.ids_of(used.dictionary.to_pylist())

    # All ids in one array: each word's place among the distinct words' ids, spread over its tokens.
    ids = np.frombuffer(b"".join(found), "<u4")
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    at = used.indices.to_numpy()
    ends = np.cumsum(sizes[at])
    starts = (np.cumsum(sizes) - sizes)[at]
    spread = ids[np.repeat(starts - (ends - sizes[at]), sizes[at]) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.append(0, ends)[apart.offsets.to_numpy() - apart.offsets[0].as_py()]
    out = [spread[a:b] for a, b in zip(bounds, bounds[1:])]
    for i in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
        out[i] = words.ids(texts[i].as_py())
    return out


def tokenize(docs: DataFrame, definition: str, end_id: int = END_ID, key: str = "doc_id",
             text: str = "text") -> DataFrame:
    """``doc`` and ``ids`` (little-endian 16-bit ids, the end id last) of every row; null texts are empty.

    Tokenizers with more than 65,536 ids are refused.
    """
    if Tokenizer.from_str(definition).get_vocab_size() > 1 << 16:
        raise ValueError("token ids must fit into 16 bits")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.slice(start, 2000)
                ids = [np.append(x, end_id).astype("<u2").tobytes()
                       for x in encode(part.column(1).cast(pa.string()), shared.value)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc", "ids"])

    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(each, f"doc {rows.schema['doc'].dataType.simpleString()}, ids binary")


def document_frequencies(tokens: DataFrame) -> tuple[np.ndarray, int, int]:
    """In how many documents each id occurs, the number of documents, and that of all tokens.

    The result is as long as the vocabulary, however large the corpus.
    """
    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, place = np.zeros(1 << 16, np.int64), np.zeros(1 << 16, np.int64)
        for part in parts:
            for data in part["ids"]:
                ids = np.frombuffer(data, "<u2")
                at = np.arange(len(ids))
                place[ids] = at
                seen[ids[place[ids] == at]] += 1  # each id once, at its last place
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"id": used, "n": seen[used]})

    out = np.zeros(1 << 16, np.int64)
    for term, n in tokens.select("ids").mapInPandas(count, "id int, n long").groupBy("id").agg(F.sum("n")).collect():
        out[term] = n
    docs, size = tokens.agg(F.count(F.lit(1)), F.sum(F.octet_length("ids"))).first()
    return out, docs, (size or 0) // 2


def term_scores(counts: np.ndarray, weights: np.ndarray, lengths: np.ndarray | int,
                mean_length: float) -> np.ndarray:
    """BM25 scores of terms that occur ``counts`` times in documents of these lengths."""
    held = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / mean_length)
    return weights * counts * (SATURATION + 1) / (counts + held)


def sketches(docs: Sequence[bytes], weights: np.ndarray, mean_length: float) -> np.ndarray:
    """A short vector for each document; documents that score alike by the same terms lie close together."""
    out = np.empty((len(docs), SKETCH_SIZE), np.float32)
    for i, data in enumerate(docs):
        ids = np.frombuffer(data, "<u2")
        terms, counts = np.unique(ids, return_counts=True)
        out[i] = term_scores(counts, weights[terms], len(ids), mean_length).astype(np.float32) @ _directions()[terms]
    return out


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    return np.random.default_rng(7).standard_normal((1 << 16, SKETCH_SIZE), np.float32)


class Shards:
    """Cuts the space of sketches into parts that hold about equally many tokens.

    Each cut starts across the direction in which the sampled documents of a
    part differ most and then turns to keep groups of similar ones whole. ``spread``, a number from 0 to 1 for each document,
    decides between documents with the same content, so that a large group of
    copies is cut too.
    """

    def __init__(self, sample: np.ndarray, lengths: np.ndarray, spread: np.ndarray, shards: int):
        self._cuts: list[tuple[np.ndarray, float, int, int]] = []  # direction, bound, and what lies below and above
        self._root = self._cut(sample, lengths, spread, shards, 0)

    def _cut(self, sample: np.ndarray, lengths: np.ndarray, spread: np.ndarray, shards: int, first: int) -> int:
        """The number of a cut, or ``-1 - shard`` for a part that is one shard."""
        if shards == 1:
            return -1 - first
        below = shards // 2
        direction, bound = np.zeros(SKETCH_SIZE), 0.0
        if len(sample):
            apart = (sample - sample.mean(axis=0)).astype(float)
            direction = np.linalg.eigh(apart.T @ apart)[1][:, -1]
            for step in range(CUT_STEPS + 1):
                at = self._places(sample, spread, direction)
                order = np.argsort(at, kind="stable")
                tokens = np.cumsum(lengths[order])
                cut = int(np.searchsorted(tokens, tokens[-1] * below / shards))
                bound = float(at[order[cut]])
                between = apart[order[cut:]].mean(axis=0) - apart[order[:cut]].mean(axis=0) if cut else direction
                size = np.linalg.norm(between)
                if step == CUT_STEPS or size < 1e-3:
                    break
                direction = between / size
        low, number = at < bound if len(sample) else np.zeros(0, bool), len(self._cuts)
        self._cuts.append((direction, bound, 0, 0))
        self._cuts[number] = (direction, bound,
                              self._cut(sample[low], lengths[low], spread[low], below, first),
                              self._cut(sample[~low], lengths[~low], spread[~low], shards - below, first + below))
        return number

    @staticmethod
    def _places(sketch: np.ndarray, spread: np.ndarray, direction: np.ndarray) -> np.ndarray:
        # Far more than rounding errors, far less than what tells documents apart.
        return sketch.astype(float) @ direction + 1e-3 * spread

    def of(self, sketch: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """The shard of each document."""
        out = np.zeros(len(sketch), np.int64)
        open_parts = [(self._root, np.arange(len(sketch)))]
        while open_parts:
            number, docs = open_parts.pop()
            if number < 0:
                out[docs] = -1 - number
            elif len(docs):
                direction, bound, below, above = self._cuts[number]
                low = self._places(sketch[docs], spread[docs], direction) < bound
                open_parts += [(below, docs[low]), (above, docs[~low])]
        return out


def deal(tokens: DataFrame, weights: np.ndarray, mean_length: float, shards: int, count: int) -> DataFrame:
    """``tokens`` with the ``shard`` of each of its ``count`` documents; similar ones mostly share one."""
    if shards == 1:
        return tokens.withColumn("shard", F.lit(0).cast("long"))
    context = tokens.sparkSession.sparkContext
    terms = context.broadcast(weights)
    spread = (F.pmod(F.xxhash64("doc", "ids"), F.lit(1 << 20)) / (1 << 20)).alias("spread")

    def sketch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"sketch": [v.tobytes() for v in sketches(part["ids"], terms.value, mean_length)],
                                "length": part["ids"].str.len() // 2, "spread": part["spread"]})

    wanted = max(10_000, SAMPLED_DOCS * shards)
    sample = tokens.select("ids", spread)
    if wanted < count:
        sample = sample.sample(wanted / count, seed=3)
    sample = sample.mapInPandas(sketch, "sketch binary, length long, spread double").toPandas()
    plan = context.broadcast(Shards(
        np.frombuffer(b"".join(sample["sketch"]), np.float32).reshape(-1, SKETCH_SIZE),
        sample["length"].to_numpy(), sample["spread"].to_numpy(), shards))

    @F.pandas_udf("long")
    def shard(ids: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series(plan.value.of(sketches(ids, terms.value, mean_length), spread.to_numpy()))

    return tokens.withColumn("shard", shard("ids", spread))


class Index:
    """BM25 postings of one shard."""

    def __init__(self, docs: list[np.ndarray], weights: np.ndarray, mean_length: float):
        terms, counts = zip(*(np.unique(d, return_counts=True) for d in docs))
        sizes = np.array([len(t) for t in terms])
        owner, term = np.repeat(np.arange(len(docs)), sizes), np.concatenate(terms)
        lengths = np.array([len(d) for d in docs])[owner]
        score = term_scores(np.concatenate(counts), weights[term], lengths, mean_length)
        order = np.argsort(term, kind="stable")
        self._docs, self._scores = owner[order], score[order]
        self._starts = np.searchsorted(term[order], np.arange((1 << 16) + 1))
        self._terms, self._size = terms, len(docs)
        common = np.flatnonzero(np.diff(self._starts) * COMMON_SHARE > len(docs))
        self._row = np.full(1 << 16, -1)
        self._row[common] = np.arange(len(common))
        self._rows = np.zeros((len(common), len(docs)), np.float32)
        full = self._row[term] >= 0
        self._rows[self._row[term[full]], owner[full]] = score[full]

    def scores(self, doc: int) -> np.ndarray:
        """How close every document of the shard is to ``doc``, by all terms of ``doc``."""
        rows = self._row[self._terms[doc]]
        out = self._rows[rows[rows >= 0]].sum(axis=0, dtype=np.float32).astype(float)
        rare = self._terms[doc][rows < 0]
        parts = [slice(a, b) for a, b in zip(self._starts[rare].tolist(), self._starts[rare + 1].tolist())]
        if parts:
            out += np.bincount(np.concatenate([self._docs[p] for p in parts]),
                               np.concatenate([self._scores[p] for p in parts]), self._size)
        return out


def fill_windows(docs: list[np.ndarray], index: Index, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset); every token is in exactly one.

    All windows but the last are full.
    """
    left = [len(d) for d in docs]
    unused = np.array(left) > 0
    sequence, filled, seed = 0, 0, 0
    cut: int | None = None
    while True:
        while seed < len(docs) and not left[seed]:
            seed += 1
        if seed == len(docs):
            return
        first = cut if cut is not None and left[cut] else seed
        queue: Iterator[int] = iter([first])
        asked = False
        while filled < window:
            doc = next(queue, None)
            if doc is None:
                if asked:
                    return  # nothing is left
                queue, asked = _closest(np.where(unused, index.scores(first), -1.0), np.count_nonzero(unused)), True
                continue
            length = min(left[doc], window - filled)
            if length:
                yield doc, len(docs[doc]) - left[doc], length, sequence, filled
                left[doc] -= length
                unused[doc] = left[doc] > 0
                filled += length
                cut = doc
        sequence, filled = sequence + 1, 0


def _closest(scores: np.ndarray, count: int) -> Iterator[int]:
    """The ``count`` places with the highest scores, highest first; few are usually asked for."""
    size = min(32, count)
    if size < len(scores):
        top = np.argpartition(-scores, size)[:size]
        yield from top[np.argsort(-scores[top], kind="stable")].tolist()
        scores[top] = -2.0
        count -= size
    yield from np.argsort(-scores, kind="stable")[:count].tolist()


def pack(docs: DataFrame, definition: str, window: int = WINDOW, end_id: int = END_ID,
         shard_tokens: int = SHARD_TOKENS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into pieces and lay them out in sequences of ``window`` tokens.

    Returns for each piece ``key``, ``start`` (tokens of its document before
    it), ``length``, ``ids`` (little-endian 32-bit ids), ``doc_tokens``,
    ``sequence_id`` and ``offset``. A null or empty text is its end id alone;
    repeated rows are packed each; other columns are left out. Only the last
    sequence of a shard may be short.

    Term weights come from all documents. Shards are dealt by content, so most
    close neighbours meet in one, and cut so that each gets about
    ``shard_tokens``, however large a group of copies is.
    """
    tokens = saved(tokenize(docs, definition, end_id, key, text))
    seen, n, total = document_frequencies(tokens)
    weights = np.log(1 + (n - seen + 0.5) / (seen + 0.5))
    weights[end_id] = 0.0
    mean_length = max(total / max(n, 1), 1.0)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    shards = max(1, math.ceil(total / shard_tokens))

    def lay_out(shard: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc", "ids"], ignore_index=True)
        ids = [np.frombuffer(x, "<u2") for x in part["ids"]]
        pieces = pd.DataFrame(fill_windows(ids, Index(ids, shared.value, mean_length), window),
                              columns=["at", "start", "length", "sequence_id", "offset"])
        return pieces.assign(
            doc=part["doc"].to_numpy()[pieces["at"]],
            ids=[ids[d][s:s + m].astype("<u4").tobytes()
                 for d, s, m in zip(pieces["at"], pieces["start"], pieces["length"])],
            doc_tokens=np.array([len(x) for x in ids])[pieces["at"]],
            sequence_id=pieces["sequence_id"] + (int(shard[0]) << 32)).drop(columns="at")

    kind = tokens.schema["doc"].dataType.simpleString()
    out = (f"doc {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, "
           "offset long")
    return (deal(tokens, weights, mean_length, shards, n)
            .groupBy("shard").applyInPandas(lay_out, out).withColumnRenamed("doc", key))


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    return pack(read(spark, data_dir, "documents"), vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
