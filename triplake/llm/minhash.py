"""Document fingerprints by MinHash, and near-duplicates found with them.

A fingerprint holds, for each of many random orders of all word shingles, a few
bits of the document's first shingle. The share of equal places in two
fingerprints estimates the Jaccard similarity of the shingle sets. Documents
that agree on a whole band of places are compared by their shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.llm.common import read, saved
from triplake.llm.components import components
from triplake.operators.dimensions import small_side

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two documents with a similarity of 0.8 agree on one of these bands in 99.995 % of cases.
BANDS, BAND_PLACES = 25, 5
PLACES = BANDS * BAND_PLACES
# Documents with one band value that are compared in one go.
BLOCK = 1_000
# Pairs this far below the wanted similarity by their fingerprints are not compared further: five standard errors.
MARGIN = 0.18

_DRAWS = np.random.default_rng(11).integers(0, 1 << 64, (2, PLACES), np.uint64)
_FACTORS, _SHIFTS = _DRAWS[0] | np.uint64(1), _DRAWS[1]
_WORD_FACTOR, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: str | Column = "text") -> Column:
    """A hash for each word: lower-case runs of characters other than ASCII white space."""
    column = F.col(text) if isinstance(text, str) else text
    words = F.split(F.lower(F.coalesce(column.cast("string"), F.lit(""))), r"\s+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(words: np.ndarray, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the shingles of documents that lie one after another in ``words``, and where each one's start.

    A document with fewer words than ``size`` is one shingle, an empty one too.
    """
    starts = np.append(0, ends[:-1])
    counts = np.maximum(ends - starts - size + 1, 1)
    first = np.cumsum(counts) - counts
    at = np.arange(counts.sum()) + np.repeat(starts - first, counts)
    end = np.repeat(ends, counts)
    padded = np.append(words, np.zeros(size, np.uint64))
    out = np.zeros(len(at), np.uint64)
    for i in range(size):
        out = (out + np.where(at + i < end, padded[at + i], np.uint64(i))) * _WORD_FACTOR
        out ^= out >> np.uint64(32)
    return out * _MIX, first


def signatures(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of 16-bit numbers for each document: bits of its lowest shingle under each universal hash."""
    out = np.empty((len(first), PLACES), "<u2")
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        out[:, i] = np.minimum.reduceat(hashes * factor + shift, first) >> np.uint64(24) & np.uint64(0xFFFF)
    return out


def _each(words: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Signatures, shingle hashes and their starts, for a bounded number of documents at a time."""
    for at in range(0, len(words), 500):
        part = words.slice(at, 500)
        ends = part.offsets.to_numpy()
        hashes, first = shingles(part.flatten().to_numpy().view(np.uint64), ends[1:] - ends[0], size)
        yield signatures(hashes, first), hashes, first


def fingerprint(text: str | Column = "text", size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text as hex digits. Equal texts have equal ones; null is the empty text."""
    @F.pandas_udf("string")
    def each(words: pd.Series) -> pd.Series:
        found = [row.tobytes().hex() for sigs, *_ in _each(pa.array(words, pa.list_(pa.int64())), size)
                 for row in sigs]
        return pd.Series(found, index=words.index, dtype=object)

    return each(word_hashes(text))


def likeness(left: str | Column, right: str | Column) -> Column:
    """The share of places, from 0 to 1, on which two fingerprints agree; null if one is null."""
    @F.pandas_udf("double")
    def each(a: pd.Series, b: pd.Series) -> pd.Series:
        whole = a.notna() & b.notna()
        values = [np.frombuffer("".join(x[whole]).encode(), "<u4").reshape(-1, PLACES) for x in (a, b)]
        out = pd.Series(np.nan, index=a.index).astype("Float64")
        out[whole] = (values[0] == values[1]).mean(axis=1)
        return out.where(whole)

    return each(left, right)


def prints(docs: DataFrame, size: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``print`` (bytes), ``shingles`` (the set, sorted) and ``node``, which equal sets share."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found, hashes, first in _each(batch.column(1), size):
                sets = [np.unique(part) for part in np.split((hashes >> np.uint64(32)).astype("<u4"), first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(found)), pa.array([s.tobytes() for s in found], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array([hashlib.md5(s.tobytes()).digest() for s in sets], pa.binary())],
                    [key, "print", "shingles", "node"])
                at += len(found)

    rows = docs.select(F.col(key), word_hashes(text).alias("words"))
    return rows.mapInArrow(each, f"`{key}` {rows.schema[key].dataType.simpleString()}, print binary, "
                                 "shingles binary, node binary")


def similarity(a: bytes, b: bytes) -> float:
    """The Jaccard similarity of two shingle sets."""
    left, right = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
    both = np.concatenate([left, right])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return shared / (len(both) - shared)


@F.pandas_udf(T.DoubleType())
def _similarities(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similarity(x, y) for x, y in zip(a, b)], dtype=float)


def _compare(members: pd.DataFrame, least: float) -> list[tuple[bytes, bytes]]:
    """Links that connect all similar members of one band value; those of one component need none."""
    names = members["component"].tolist()
    root = {c: c for c in names}

    def find(c: bytes) -> bytes:
        while root[c] != c:
            c = root[c]
        return c

    places = np.frombuffer(b"".join(members["print"]), "<u2").reshape(-1, PLACES)
    sets, nodes, found = members["shingles"].tolist(), members["node"].tolist(), []
    for i in range(1, len(members)):
        if len(root) == 1:
            break
        close = np.flatnonzero((places[:i] == places[i]).mean(axis=1) >= least - MARGIN)
        for j in close.tolist():
            a, b = find(names[i]), find(names[j])
            if a != b and similarity(sets[i], sets[j]) >= least:
                root[a] = b
                found.append((nodes[i], nodes[j]))
    return found


def links(texts: DataFrame, rows: DataFrame, least: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all texts that share a band and are similar enough.

    ``texts`` has one row for each ``node``, with its ``print``; ``rows`` has
    at least one for each, with ``print`` and ``shingles``. Only texts that
    share a band have their shingles read.
    Each text is first compared with the smallest one of its bands, which
    joins up large groups of near copies with one link a text. Only bands that
    still hold several components are then compared throughout, in blocks of a
    bounded size and without listing pairs.
    """
    bands = texts.select("node", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("print", i * 2 * BAND_PLACES + 1, 2 * BAND_PLACES))
        for i in range(BANDS)])).alias("band"))
    heads = saved(bands.groupBy("band").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("size"))
                  .filter("size > 1"))
    pairs = saved(bands.join(small_side(heads), "band").filter("node <> head").select("node", "head").distinct())
    close = pairs.select("node").union(pairs.select("head")).distinct()
    sets = saved(rows.join(close, "node", "left_semi").dropDuplicates(["node"]).select("node", "print", "shingles"))
    shingles = sets.select("node", "shingles")
    starred = saved(
        pairs.join(shingles, "node").join(shingles.toDF("head", "other"), "head")
        .filter(_similarities("shingles", "other") >= least).select(F.col("node").alias("a"), F.col("head").alias("b")))

    named = components(starred)
    members = (bands.join(small_side(heads.filter("size > 2")), "band").join(named, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    mixed = (members.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low <> high").select("band"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    groups = (members.join(mixed, "band").withColumn("blocks", F.ceil(F.col("size") / block))
              .withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("node", "component", F.xxhash64("band", F.least("own", "other"),
                                                      F.greatest("own", "other")).alias("group")))

    def each(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            found = [pair for _, group in rows.groupby("group", sort=False) if len(group) > 1
                     for pair in _compare(group, least)]
            return pd.DataFrame(found, columns=["a", "b"])

        rest = None
        for part in parts:  # sorted by group; the last one may go on in the next part
            part = part if rest is None else pd.concat([rest, part], ignore_index=True)
            last = part["group"].iloc[-1] if len(part) else None
            rest = part[part["group"] == last]
            yield linked(part[part["group"] != last])
        if rest is not None:
            yield linked(rest)

    compared = (groups.join(sets, "node")
                .repartition("group").sortWithinPartitions("group")
                .mapInPandas(each, "a binary, b binary"))
    return starred.union(compared)


def near_duplicates(docs: DataFrame, least: float = SIMILARITY, size: int = SHINGLE_WORDS, block: int = BLOCK,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Returns ``key``, ``fingerprint`` and ``group_id``: the smallest key
    reachable over pairs whose shingle sets have a Jaccard similarity of at
    least ``least``, the document's own included. Null and empty texts are
    copies of each other; null keys never name a group unless all its keys are
    null; repeated rows are kept; other columns are left out.
    """
    rows = saved(prints(docs, size, key, text))
    texts = saved(rows.groupBy("node").agg(F.min(key).alias("first"), F.min("print").alias("print")))
    named = texts.select("node", "first").join(components(links(texts, rows, least, block)), "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first").alias("group_id"))
    groups = named.join(names, "component").select("node", "group_id")
    return rows.select(key, "print", "node").join(groups, "node").select(
        key, F.lower(F.hex("print")).alias("fingerprint"), "group_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents: five-word shingles, a similarity of 0.8."""
    return near_duplicates(read(spark, data_dir, "documents"))
