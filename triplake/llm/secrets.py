"""Find credentials in documents and confirm encoded keys and tokens by their structure.

Three plain patterns find assigned secrets, cloud access ids and long hex
strings. Encoded material is reported only if it decodes to what it claims to
be: a private key whose nested lengths add up, or a signed token whose header
names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.llm.common import read

#: In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "key", "token")
PLAIN_KINDS = KINDS[:3]

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")  # a run is matched whole, so shorter ones need no second test
# A DER sequence starts with byte 0x30, which base64 writes as M and hex as 30.
_DER_BASE64 = re.compile(r"M[A-P][A-Za-z0-9+/_-]{30,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
_DER_HEX = re.compile(r"30[0-9a-fA-F]{60,}")
_OPENSSH = re.compile(r"b3BlbnNzaC1rZXktdjE[A-Za-z0-9+/]+(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
# A run of token characters before a dot, and what follows it in a signed token.
_TOKEN_HEAD = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{10,}+(?=\.)")
_TOKEN_REST = re.compile(r"\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")
_WORD = re.compile(r"[A-Za-z0-9+/_-]")


class Span(NamedTuple):
    start: int  # code points
    end: int  # exclusive
    kind: str


def _decode(text: str) -> bytes:
    """Base64 of either alphabet, over several lines and with or without padding; empty if it isn't any."""
    text = re.sub(r"[\s=]", "", text).replace("-", "+").replace("_", "/")
    text = text[:len(text) - 1] if len(text) % 4 == 1 else text
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def _element(data: bytes, at: int, limit: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``; None if it ends after ``limit``."""
    if at + 2 > limit:
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or start + size > limit:
            return None
        length, start = int.from_bytes(data[start:start + size], "big"), start + size
    return (tag, start, start + length) if start + length <= limit else None


def key_length(data: bytes) -> int:
    """Bytes of the DER private key that ``data`` starts with, or 0.

    Accepted are a version number followed by the numbers of an RSA or DSA
    key, by an elliptic-curve secret, or by an algorithm and a wrapped key.
    The inner lengths must fill the outer one exactly.
    """
    outer = _element(data, 0, len(data))
    if outer is None or outer[0] != 0x30:
        return 0
    tags, at = [], outer[1]
    while at < outer[2]:
        inner = _element(data, at, outer[2])
        if inner is None:
            return 0
        if not tags and data[inner[1]:inner[2]] not in (b"\x00", b"\x01"):
            return 0
        if inner[0] == 0x30 and len(tags) == 1:
            name = _element(data, inner[1], inner[2])
            if name is None or name[0] != 0x06:
                return 0
        tags.append(inner[0])
        at = inner[2]
    numbers = tags[:6] == [0x02] * 6
    curve = tags[:2] == [0x02, 0x04]
    wrapped = tags[:3] == [0x02, 0x30, 0x04]
    return outer[2] if numbers or curve or wrapped else 0


def _is_openssh_key(data: bytes) -> bool:
    """The format's name, then three strings with their lengths: cipher, derivation and its options."""
    at = len(b"openssh-key-v1\0")
    if data[:at] != b"openssh-key-v1\0":
        return False
    for _ in range(3):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        if at + 4 > len(data):
            return False
    return True


def _is_token(text: str) -> bool:
    """Whether the part before the first dot is a JSON object that names its algorithm."""
    try:
        header = json.loads(_decode(text.partition(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _encoded_end(text: str, start: int, symbols: int) -> int:
    """Where the first ``symbols`` characters of an encoding from ``start`` end, line breaks and padding included."""
    at = start
    while symbols:
        symbols -= not text[at].isspace()
        at += 1
    while at < len(text) and text[at] == "=":
        at += 1
    return at


def _tokens(text: str) -> list[Span]:
    """What has the shape of a signed token: a head that starts like encoded JSON, and two more parts."""
    found, end = [], 0
    for head in _TOKEN_HEAD.finditer(text):
        start = text.find("ey", max(head.start(), end), head.end() - 8)
        rest = _TOKEN_REST.match(text, head.end()) if start >= 0 else None
        if rest:
            end = rest.end()
            found.append(Span(start, end, "token"))
    return found


def _structures(text: str) -> list[Span]:
    found = []
    for m in _DER_BASE64.finditer(text):
        if (m.start() == 0 or not _WORD.match(text[m.start() - 1])) and (n := key_length(_decode(m[0]))):
            found.append(Span(m.start(), _encoded_end(text, m.start(), -(-n * 4 // 3)), "key"))
    for m in _DER_HEX.finditer(text):
        if n := key_length(bytes.fromhex(m[0][:len(m[0]) // 2 * 2])):
            found.append(Span(m.start(), m.start() + 2 * n, "key"))
    found += [Span(*m.span(), "key") for m in _OPENSSH.finditer(text) if _is_openssh_key(_decode(m[0]))]
    return found + [s for s in _tokens(text) if _is_token(text[s.start:s.end])]


def find(text: str) -> list[Span]:
    """All spans of one text, by start and then in the order of ``KINDS``; they may overlap."""
    found = [Span(*m.span(), "hex") for m in _HEX.finditer(text)]
    found += [Span(*m.span(), "access") for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    lower = text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [Span(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    return sorted(found + _structures(text), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


@F.pandas_udf(T.ArrayType(T.StructType().add("start", "long").add("end", "long").add("kind", "string")))
def _spans(texts: pd.Series) -> pd.Series:
    return pd.Series([[s._asdict() for s in find(t or "")] for t in texts], dtype=object)


@F.pandas_udf(T.StringType())
def _masked(texts: pd.Series, mask: pd.Series) -> pd.Series:
    def clean(text: str | None, mask: str) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for s in find(text):
            if s.end > at:
                if s.start >= at:
                    parts += [text[at:s.start], mask]
                at = s.end
        return text if not parts else "".join(parts) + text[at:]

    return pd.Series([clean(t, m) for t, m in zip(texts, mask)], dtype=object)


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``spans`` (start, end, kind) of every row; null texts are empty and have none.

    Repeated rows and null keys are kept; other columns are left out.
    """
    return docs.select(F.col(key), _spans(F.col(text).cast("string")).alias("spans"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every span that ``find`` reports in ``text`` replaced by ``mask``; a null text stays null.

    Long hex strings go too, even if some are checksums or plain numbers: a
    bare key looks the same, and long numbers may be those of cards.
    """
    return docs.withColumn(text, _masked(F.col(text).cast("string"), F.lit(mask)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN_KINDS))
    return found.select("doc_id", *map(count, PLAIN_KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
