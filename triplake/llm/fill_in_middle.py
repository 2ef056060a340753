"""Rearrange documents for fill-in-the-middle training, and restore them exactly.

A text is cut into prefix, middle and suffix at line ends. A marker goes in
front of each part, and the parts change places inside one buffer: two
neighbouring stretches are exchanged by reversing each of them and then both
together. The same exchange, made backwards, restores the text.
"""

from __future__ import annotations

import hashlib
import struct
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read, text_bytes

#: Suffix before prefix, prefix before suffix, and unchanged.
SUFFIX_FIRST, PREFIX_FIRST, PLAIN = "spm", "psm", "plain"


class Markers(NamedTuple):
    """What stands before each part; texts that hold one of them stay plain."""

    prefix: bytes = b"<P>"
    suffix: bytes = b"<S>"
    middle: bytes = b"<M>"

    def check(self) -> None:
        """Refuse markers that could be found where none was put."""
        firsts = {m[:1] for m in self}
        if not all(self) or any(b[:1] in m[1:] for b in self for m in self) or any(
                a != b and b.startswith(a) for a in self for b in self) or len(set(self)) < 3:
            raise ValueError(f"markers must differ and start with a character used nowhere else in them: {firsts}")


def exchange(buffer: bytearray, start: int, border: int, end: int) -> None:
    """Swap ``buffer[start:border]`` with ``buffer[border:end]`` in place, by three reversals."""
    for a, b in ((start, border), (border, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line break included; a last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def characters(text: bytes) -> int:
    """Code points of UTF-8 bytes: all bytes but those that continue a character."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))


def rearranged(text: bytes, first: int, second: int, form: str, markers: Markers = Markers()) -> bytes:
    """The parts before ``first``, up to ``second`` and after it, marked and in the order of ``form``."""
    buffer = bytearray(text)
    for at, marker in ((second, markers.suffix), (first, markers.middle), (0, markers.prefix)):
        buffer[at:at] = marker
    middle = len(markers.prefix) + first
    suffix = middle + len(markers.middle) + second - first
    exchange(buffer, middle if form == PREFIX_FIRST else 0, suffix, len(buffer))
    return bytes(buffer)


def restored(output: bytes, form: str, markers: Markers = Markers()) -> bytes:
    """The text that ``rearranged`` was given."""
    if form == PLAIN:
        return output
    buffer = bytearray(output)
    suffix = buffer.find(markers.suffix)
    border = buffer.find(markers.middle if form == PREFIX_FIRST else markers.prefix, suffix)
    exchange(buffer, suffix, border, len(buffer))
    for marker in (markers.suffix, markers.middle, markers.prefix):
        at = buffer.find(marker)
        del buffer[at:at + len(marker)]
    return bytes(buffer)


def rearrange(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50,
              markers: Markers = Markers(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with two cuts and an order drawn from its key.

    Returns ``key``, ``n`` (lines), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points, null if plain) and ``output``. Of all
    documents ``percent`` in a hundred are rearranged, ``suffix_first`` in a
    hundred of those with the suffix in front. Null and empty texts and texts
    that hold a marker stay plain. Equal keys draw alike, null ones too;
    repeated rows are kept; other columns are left out.
    """
    markers.check()

    def one(key: str | None, text: bytes) -> tuple:
        draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key or ''}".encode()).digest()[:16])
        ends = line_ends(text)
        n = len(ends)
        if not text or draws[2] % 100 >= percent or any(m in text for m in markers):
            return n, PLAIN, None, None, text
        first, second = (int(ends[d - 1]) if d else 0 for d in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
        form = SUFFIX_FIRST if draws[3] % 100 < suffix_first else PREFIX_FIRST
        return (n, form, characters(text[:first]), characters(text[first:second]),
                rearranged(text, first, second, form, markers))

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output binary")
    def each(keys: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [one(k, t) for k, t in zip(keys, texts)]
        out = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return out.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = docs.select(F.col(key), each(F.col(key).cast("string"), text_bytes(text)).alias("_made"))
    return made.select(key, "_made.n", "_made.form", "_made.prefix_chars", "_made.middle_chars",
                       F.col("_made.output").cast("string").alias("output"))


def restore(docs: DataFrame, markers: Markers = Markers(), output: str = "output", form: str = "form",
            text: str = "text") -> DataFrame:
    """``docs`` with the original text of each rearranged document as ``text``; null outputs stay null."""
    @F.pandas_udf("binary")
    def each(outputs: pd.Series, forms: pd.Series) -> pd.Series:
        return pd.Series([None if o is None else restored(o, f, markers) for o, f in zip(outputs, forms)],
                         dtype=object)

    return docs.withColumn(text, each(F.col(output).cast("binary"), F.col(form)).cast("string"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts, order and checksums of every rearranged document, and of the text restored from it."""
    made = restore(rearrange(read(spark, data_dir, "documents")))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))
