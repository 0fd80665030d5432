"""Column expressions that turn raw feed payloads into typed values.

A payload is parsed once into ``map<string,string>``. A map keeps the
difference between an absent key and an explicit JSON null, which a struct
schema would lose, and a repeated key keeps its first value on lookup.
Non-string JSON values arrive as their JSON text (``12``, ``true``), so the
typed conversions below accept both quoted and bare forms where allowed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON insignificant white space (RFC 8259): space, tab, line feed, return.
JSON_WHITESPACE = " \t\r\n"

# Strict JSON: no single quotes and no NaN / Infinity literals.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A bare JSON scalar: string, number, true, false or null.
JSON_SCALAR_PATTERN = (
    r'^("([^"\\]|\\.)*"|-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?|true|false|null)\z'
)

# Marks the end of a payload while it is parsed; no feed key or value has this name.
END_MARK = "end of payload"

# ISO-8601 date-time with optional fraction and a Z or numeric offset.
ISO_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})\z"
)

# Accepted spellings of the boolean flag, as JSON literals or as text.
FLAG_TEXT = {"true": True, "false": False}


def object_text(payload: Column) -> Column:
    """The payload with surrounding white space and one trailing comma removed."""
    trimmed = trim_json(payload)
    without_comma = trim_json(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1))
    return F.when(trimmed.endswith(","), without_comma).otherwise(trimmed)


def trim_json(text: Column) -> Column:
    """Strip JSON white space from both ends."""
    return F.btrim(text, F.lit(JSON_WHITESPACE))


def parse_object(text: Column) -> Column:
    """``map<string,string>`` of a JSON object text, null unless it is one.

    The parser stops at the end of the first value and ignores what follows.
    So the text is read as the first of two array elements, the second being a
    known end mark: any further value, bracket or junk breaks that shape.
    """
    framed = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARK}":""}}]'))
    parsed = F.from_json(framed, "array<map<string,string>>", JSON_OPTIONS)
    # One expression over the parsed value, so that it is parsed once.
    only = F.filter(F.array(parsed), lambda x: (F.size(x) == 2) & F.map_contains_key(F.get(x, F.lit(1)), END_MARK))
    return F.when(text.startswith("{"), F.get(F.get(only, F.lit(0)), F.lit(0)))


def is_json_non_object(trimmed: Column) -> Column:
    """True for valid JSON that is an array or a scalar (not an object)."""
    shaped = (trimmed.startswith("[") & trimmed.endswith("]")) | trimmed.rlike(
        JSON_SCALAR_PATTERN
    )
    # As in parse_object, an end mark shows that nothing follows the value.
    values = F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit(f',"{END_MARK}"]')))
    return F.coalesce(shaped & (F.try_variant_get(values, "$[1]", "string") == END_MARK), F.lit(False))


def field(m: Column, key: str, default: str | None = None) -> Column:
    """Value text of ``key``; ``default`` only when the key is absent.

    An explicit JSON null stays null. The default is text so that a later
    ``try_cast`` handles it like any received value. The key-presence test
    runs only for a null lookup of a key that has a default, so the common
    case is a single lookup.
    """
    value = F.element_at(m, F.lit(key))
    if default is None:
        return value
    return F.when(value.isNotNull(), value).when(
        F.map_contains_key(m, key), F.lit(None).cast("string")
    ).otherwise(F.lit(default))


def to_id(text: Column) -> Column:
    """BIGINT from a JSON integer or numeric text; null if not convertible."""
    return text.try_cast("bigint")


def to_flag(text: Column) -> Column:
    """BOOLEAN from JSON true/false or the text 'true'/'false'."""
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def to_time(text: Column) -> Column:
    """TIMESTAMP from ISO-8601 text with a zone; a bare number is not a time."""
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))


def fails(text: Column, converted: Column) -> Column:
    """True when a present non-null value did not convert."""
    return text.isNotNull() & converted.isNull()
