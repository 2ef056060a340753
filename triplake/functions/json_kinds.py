"""Type-aware access to JSON text without leaving the JVM.

Landed records and queue envelopes are JSON objects whose values may carry
the wrong JSON kind: numbers as text ("12.5"), ids as 5.0 or true, bare NaN
tokens. The quality rules and typed readers must tell these apart, so every
object is parsed once into ``map<string, variant>``; the variant keeps each
value's JSON kind (integer literal, decimal, double, string, boolean, null)
and Spark's JSON reader accepts bare NaN and Infinity as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OBJECT_SCHEMA = "map<string,variant>"

# Java regular expression for text that is empty or white space only, of any script.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"

# ISO-8601 date-time text with a yyyy-MM-dd date, optional time of day with
# up to six fraction digits, and an optional UTC offset or Z.
ISO_DATETIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)?)?)?$"
)

# Wall-clock timestamp text as the encoder writes it: no offset.
PLAIN_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text) -> Column:
    """True for empty or white-space-only text."""
    return _col(text).rlike(BLANK_PATTERN)


def wrapped(text) -> Column:
    """A JSON text as the only element of the list ``v``, with the field ``end`` behind it.

    Spark's parser stops after the first value of a text; wrapped like this,
    a text with anything after its object is no longer valid.
    """
    return F.concat(F.lit('{"v":['), _col(text), F.lit('],"end":1}'))


def parse_object(text) -> Column:
    """``map<string, variant>`` of a JSON object; null when the text is not one.

    A key written twice keeps its last value, as JSON readers do; the map
    is rebuilt under the session's last-wins key policy (see
    ``triplake.session.prepare``).
    """
    whole = F.from_json(wrapped(text), f"struct<v:array<{OBJECT_SCHEMA}>,end:int>", {"allowSingleQuotes": "false"})

    def checked(parsed: Column) -> Column:
        return F.when((parsed["end"] == 1) & (F.size(parsed["v"]) == 1),
                      F.map_from_entries(F.map_entries(F.get(parsed["v"], F.lit(0)))))

    # Bound to a variable, so that the text is parsed once for all its uses.
    return F.get(F.transform(F.array(whole), checked), F.lit(0))


def field(obj, name: str) -> Column:
    """The variant value of one key, or null when the key is missing."""
    return F.try_element_at(_col(obj), F.lit(name))


def kind(value: Column) -> Column:
    """The JSON kind of a variant: BIGINT, DOUBLE, DECIMAL(p,s), STRING, BOOLEAN, VOID ..."""
    return F.schema_of_variant(value)


def is_json_null(value: Column) -> Column:
    return kind(value) == F.lit("VOID")


def is_integer(value: Column) -> Column:
    """A JSON integer literal (no fraction, no exponent; booleans excluded)."""
    return F.coalesce(kind(value) == F.lit("BIGINT"), F.lit(False))


def is_number(value: Column) -> Column:
    """Any JSON number, NaN included; text and booleans excluded."""
    return F.coalesce(F.substring_index(kind(value), "(", 1).isin("BIGINT", "DOUBLE", "DECIMAL"), F.lit(False))


def is_text(value: Column) -> Column:
    return F.coalesce(kind(value) == F.lit("STRING"), F.lit(False))


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def is_present(value: Column) -> Column:
    """Present: the key exists, the value is not null and not the empty string.

    Zero, false, NaN and text all count as present.
    """
    return F.coalesce(
        value.isNotNull() & ~is_json_null(value)
        & ~(is_text(value) & (as_text(value) == F.lit(""))),
        F.lit(False),
    )


def number_value(value: Column) -> Column:
    """The value as a double when it is a JSON number, else null."""
    return F.when(is_number(value), as_double(value))


def integer_value(value: Column) -> Column:
    """The value as a bigint when it is a JSON integer literal, else null."""
    return F.when(is_integer(value), as_long(value))


def text_value(value: Column) -> Column:
    """The value when it is JSON text, else null."""
    return F.when(is_text(value), as_text(value))


def plain_timestamp_value(value: Column) -> Column:
    """Wall-clock timestamp from text 'yyyy-MM-ddTHH:mm:ss[.ffffff]' without offset."""
    return plain_timestamp(text_value(value))


def plain_timestamp(text: Column) -> Column:
    """``plain_timestamp_value`` of a string."""
    return F.when(text.rlike(PLAIN_TIMESTAMP_PATTERN), F.try_to_timestamp(text).cast("timestamp_ntz"))


def iso_year_month(value: Column) -> Column:
    """The wall-clock yyyy-MM of ISO date-time text, ignoring any offset.

    Null unless the value is text that starts with a valid yyyy-MM-dd date
    and is an ISO date-time; a bare month, a compact date or a number give
    null.
    """
    s = text_value(value)
    valid_date = F.try_to_timestamp(F.substring(s, 1, 10), F.lit("yyyy-MM-dd")).isNotNull()
    return F.when(s.rlike(ISO_DATETIME_PATTERN) & valid_date, F.substring(s, 1, 7))


def _unquote_non_finite(text: Column, record: Column) -> Column:
    """Restore bare NaN / Infinity tokens that Spark's JSON writer quoted.

    ``record`` is the variant of the same object; only keys whose value was
    a non-finite JSON number are touched, so text such as "NaN" stays text.
    """
    fields = F.try_variant_get(record, "$", OBJECT_SCHEMA)
    non_finite = F.map_keys(F.map_filter(
        fields,
        lambda k, v: (kind(v) == F.lit("DOUBLE"))
        & F.coalesce(F.isnan(as_double(v)) | (F.abs(as_double(v)) == F.lit(float("inf"))),
                     F.lit(False)),
    ))
    return F.aggregate(
        F.coalesce(non_finite, F.array().cast("array<string>")),
        text,
        lambda acc, k: F.regexp_replace(
            acc,
            F.concat(F.lit('"\\Q'), k, F.lit('\\E":"(NaN|Infinity|-Infinity)"')),
            F.concat(F.lit('"'), F.regexp_replace(k, r"([\\$])", r"\\$1"), F.lit('":$1')),
        ),
    )


def record_texts(value) -> Column:
    """The JSON text of each element of an envelope's ``records`` array.

    Elements keep their values as sent: text numbers stay text, 5.0 stays a
    decimal, nulls stay null and NaN stays a bare number. The variant parse
    that tells a quoted "NaN" (text) from a bare NaN (number) only runs for
    messages whose records show such a value, so the common path parses the
    message once. Records are only searched for one if the message has it.
    """
    raw = F.from_json(_col(value), "struct<records:array<string>>")["records"]

    non_finite = F.contains(_col(value), F.lit("NaN")) | F.contains(_col(value), F.lit("Infinity"))

    def suspicious(text: Column) -> Column:
        return text.rlike('"(NaN|Infinity|-Infinity)"')

    def restored(texts: Column) -> Column:
        variants = F.try_variant_get(field(parse_object(value), "records"), "$", "array<variant>")
        return F.when(non_finite & F.exists(texts, suspicious), F.zip_with(
            texts, variants, lambda t, v: F.when(suspicious(t), _unquote_non_finite(t, v)).otherwise(t))).otherwise(texts)

    # Bound to a variable, so that the text is parsed once for all its uses.
    return F.get(F.transform(F.array(raw), restored), F.lit(0))
