"""Remove every passage that occurs more than once anywhere in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts somewhere
else. As in prefix doubling for suffix arrays, Spark sorts positions by pairs of
ranks at growing lengths: positions that are alone with their string leave, the
others go on with longer strings until these reach the full length.

A corpus has as many positions as bytes, so neighbours travel together. The
first round sorts one position for each run of starts whose strings hold the
same smallest hash; equal strings pick it at the same place, so runs that differ
there share nothing. From then on a run has two ranks: that of the bytes common
to all its strings, and that of the bytes they span together. A run alone with
its common bytes holds no repeat and leaves; one whose whole span occurs twice
is repeated from end to end; any other is split, which lengthens the common
bytes, down to single strings of the full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_intdigest

from triplake.llm.common import read, saved, text_bytes

LENGTH = 200
SEED_LENGTH = 32
#: Starts a run may hold in the rounds after the first.
RUN_WIDTHS = (32, 8, 1)
#: Lists of runs to split up to this size are sent to the texts; larger ones are joined by a shuffle.
BROADCAST_BYTES = 64 << 20

_RUNS = "name long, span long, doc long, at int, low int, high int"
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_PART = 1 << 23  # bytes hashed at once; positions in a part fit into 24 bits


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _seed_names(data: np.ndarray) -> np.ndarray:
    """A hash of the ``SEED_LENGTH`` bytes from each position, built by doubling."""
    names, size = _BYTE_VALUES[data], 1
    while size < SEED_LENGTH:
        names = names[:-size] * np.uint64(0x9E3779B97F4A7C15) + names[size:]
        names ^= names >> np.uint64(29)
        size *= 2
    return names


def first_runs(text: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """(name, span, at, low, high): starts ``low`` to ``high`` share the smallest seed, at ``at``."""
    last = len(text) - length
    width = length - SEED_LENGTH + 1
    for part in range(0, last + 1, _PART):
        data = np.frombuffer(text, np.uint8, min(_PART + length - 1, len(text) - part), part)
        names = _seed_names(data)
        least = (names >> np.uint64(24) << np.uint64(24)) | np.arange(len(names), dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        if rest := width - size:
            least = np.minimum(least[:-rest], least[rest:])
        at = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
        low = np.flatnonzero(np.diff(at, prepend=-1))
        high = np.append(low[1:], len(at)) - 1
        seeds = at[low]
        for name, a, s, e in zip(names[seeds].view(np.int64).tolist(), (seeds + part).tolist(),
                                 (low + part).tolist(), (high + part).tolist()):
            yield name, _signed(xxh3_64_intdigest(text[s:e + length], a - s)), a, s, e


def split_run(text: bytes, at: int, low: int, high: int, width: int,
              length: int = LENGTH) -> Iterator[tuple[int, int, int, int, int]]:
    """The runs of ``width`` starts that cover ``low`` to ``high``, counted backwards from ``at``.

    Counting from the seed aligns the runs of equal passages. A run that
    would reach over an end of the text is cut, and its span says by how much.
    """
    for block in range((at - high) // width, (at - low) // width + 1):
        first, last = at - (block + 1) * width + 1, at - block * width
        if width == 1:
            both = xxh3_128_intdigest(text[first:first + length])
            yield _signed(both & (1 << 64) - 1), _signed(both >> 64), at, first, last
            continue
        a, b = max(first, 0), min(last, len(text) - length)
        cut = (a - first) * 2 * width + last - b
        yield (_signed(xxh3_64_intdigest(text[last:first + length])),
               _signed(xxh3_64_intdigest(text[a:b + length], cut)), at, a, b)


def _sorted_by_ranks(runs: DataFrame, first: bool, final: bool) -> DataFrame:
    """Sort runs by their pairs of ranks and judge each by its neighbours.

    Adds ``repeated``: true for runs whose span occurs elsewhere, false for
    one run of each span that has to be split further. Runs that are alone
    leave. Sorting also by position lets a very common string fill several
    tasks; a string at the edge of a task may go on in the next one, so it
    always stays in.
    """
    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [p for p in parts if len(p)]
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        name, span, doc, low = (rows[c].to_numpy() for c in ("name", "span", "doc", "low"))
        new_name = np.append(True, name[1:] != name[:-1])
        new_pair = new_name | np.append(True, span[1:] != span[:-1])
        starts = np.flatnonzero(new_pair)
        ends = np.append(starts[1:], len(rows)) - 1
        # A run can be listed from two seeds of its text; that is no repeat. In the first round it is listed once.
        again = ends > starts if first else (doc[starts] != doc[ends]) | (low[starts] != low[ends])
        names = np.cumsum(new_name)[starts]
        edge = (names == 1) | (names == names[-1])
        if final:
            edge = np.isin(np.arange(len(starts)), (0, len(starts) - 1))
            go_on = edge
        else:
            go_on = edge | (np.bincount(names)[names] > 1)
        yield rows[np.repeat(again, ends - starts + 1)].assign(repeated=True)
        yield rows.iloc[starts[go_on]].assign(repeated=False)

    order = ["name", "span", "doc", "low"]
    return runs.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        judge, _RUNS + ", repeated boolean")


def _with_open_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts that still have runs to split, and these in ``runs``."""
    lists = saved(runs.groupBy("doc").agg(F.collect_set(F.struct("at", "low", "high")).alias("runs")))
    size = lists.agg(F.sum(16 + 12 * F.size("runs"))).first()[0] or 0
    return docs.join(F.broadcast(lists) if size <= BROADCAST_BYTES else lists, "doc")


def _repeated_over_edges(judged: DataFrame) -> DataFrame:
    """Strings at the edges of tasks that go on in another task, from the last round's rows.

    Every task lists one row of its first and of its last string as not
    repeated, so a group has at most two rows for each task, however common
    its string is.
    """
    edges = judged.filter("NOT repeated")
    return (edges.groupBy("name", "span").agg(F.collect_set(F.struct("doc", "low", "high")).alias("all"))
            .filter(F.size("all") > 1).select("name", "span", F.inline("all")))


def remove_repeats(docs: DataFrame, length: int = LENGTH, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text without the bytes that repeated strings of ``length`` bytes cover.

    Returns ``key``, ``n_bytes``, ``removed`` (start and end of each removed
    stretch, in bytes of the input) and ``kept`` (the rest as one binary).
    Texts are compared as UTF-8 and judged as they came in; matches may
    overlap and lie in one text, but never reach from one text into another.
    Null texts count as empty, repeated rows repeat each other, null keys are
    kept, other columns are left out. ``length`` must be at least 64.
    """
    if length < 2 * SEED_LENGTH:
        raise ValueError(f"length must be at least {2 * SEED_LENGTH}")
    docs = docs.select(F.col(key), text_bytes(text).alias("text")).withColumn("doc", F.xxhash64(key, "text"))

    def start(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 200):
                some = part[at:at + 200]
                rows = [(n, s, d, a, low, high) for d, t in zip(some["doc"], some["text"])
                        for n, s, a, low, high in first_runs(t, length)]
                yield pd.DataFrame(rows, columns=["name", "span", "doc", "at", "low", "high"])

    def splitter(width: int):
        def split(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                for at in range(0, len(part), 200):
                    some = part[at:at + 200]
                    rows = [(n, s, d, a, low, high) for d, t, runs in zip(some["doc"], some["text"], some["runs"])
                            for r in runs for n, s, a, low, high in split_run(t, r["at"], r["low"], r["high"], width, length)]
                    yield pd.DataFrame(rows, columns=["name", "span", "doc", "at", "low", "high"])
        return split

    judged = saved(_sorted_by_ranks(docs.select("doc", "text").mapInPandas(start, _RUNS), True, False))
    repeated = judged.filter("repeated")
    for width in RUN_WIDTHS:
        texts = _with_open_runs(docs.select("doc", "text"), judged.filter("NOT repeated"))
        judged = saved(_sorted_by_ranks(texts.mapInPandas(splitter(width), _RUNS), False, width == 1))
        repeated = repeated.union(judged.filter("repeated"))
    starts = (repeated.select("doc", "low", "high").union(_repeated_over_edges(judged).select("doc", "low", "high"))
              .groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("runs")))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [_without(t, r, length) for t, r in zip(part["text"], part["runs"])]
            yield pd.DataFrame({key: part[key], "n_bytes": [len(t) for t in part["text"]],
                                "removed": [[{"start": a, "end": b} for a, b in spans] for spans, _ in found],
                                "kept": [kept for _, kept in found]})

    kind = docs.schema[key].dataType.simpleString()
    return docs.join(starts, "doc", "left").select(key, "text", "runs").mapInPandas(
        cut, f"`{key}` {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def _without(text: bytes, runs: list | None, length: int) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal removed stretches of a text and what is left of it."""
    spans: list[tuple[int, int]] = []
    for low, high in sorted((r["low"], r["high"]) for r in (runs if runs is not None else ())):
        if spans and low <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], high + length))
        else:
            spans.append((low, high + length))
    kept = [text[a:b] for (_, a), (b, _) in zip([(0, 0), *spans], [*spans, (len(text), 0)])]
    return spans, b"".join(kept)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    found = remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
