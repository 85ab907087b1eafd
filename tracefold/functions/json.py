"""Column builders over Spark's VARIANT type for schemaless span JSON.

A record value is parsed once into a VARIANT. Everything afterwards navigates
that binary form with ``variant_get``; the JSON text is never parsed again.
Keeping VARIANT (instead of ``from_json`` with a fixed struct) preserves what
the rules depend on: whether a field is missing, JSON null, a string, a number,
an object or an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Session settings the parsers rely on. Duplicate keys in an object are legal
# JSON; the last value wins, as in the span producers' JSON libraries.
VARIANT_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# JSON insignificant white space, which may follow a document.
JSON_WS = " \t\r\n"

# Digits with an optional sign and nothing else (``\z``: no trailing newline).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
NUMBER = rf'\G([^"0-9-]*+(?:{_STRING}[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def vget(v: Column, path: str, type_: str = "variant") -> Column:
    """``try_variant_get`` with a literal path: null when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def vtext(v: Column) -> Column:
    """A JSON value as text: strings unquoted, numbers and booleans as their
    JSON text, objects and arrays as JSON, JSON null and missing as null."""
    return F.try_variant_get(v, "$", "string")


def _int_of_text(text: Column, sql_type: str) -> Column:
    """Digits with an optional sign, cast to the type; null otherwise or on overflow."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


def text_int(text: Column) -> Column:
    """Integer text (digits, optional sign) as int, else null."""
    return _int_of_text(text, "int")


def vlong(v: Column) -> Column:
    """A JSON integer, or a string holding one, as bigint; else null. A number
    written with a fraction, such as 10.0, is no integer."""
    kind = F.schema_of_variant(v)
    return F.when(kind == "BIGINT", vget(v, "$", "bigint")).when(kind == "STRING", _int_of_text(vtext(v), "bigint"))


def parse_with_seal(text: Column) -> Column:
    """The text and its digest parsed together, as the elements of one JSON array.

    The JSON parser stops at the end of a document and ignores what follows. Only if
    the text is exactly one document are there two elements, the second being the
    digest; ``is_whole`` checks that.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]')))


def is_whole(sealed: Column, text: Column) -> Column:
    """Whether the text parsed as ``sealed`` is one document and nothing else; null if it didn't parse."""
    return (vget(sealed, "$[1]", "string") == F.sha2(text, 256)) & vget(sealed, "$[2]").isNull()


def whole_document(sealed: Column, text: Column) -> Column:
    """The parsed document if the text holds nothing else, or null."""
    return F.when(is_whole(sealed, text), vget(sealed, "$[0]"))


def quoted_numbers(text: Column) -> Column:
    """The same JSON with every number as a string of its own text, such as 1.50 or 1e3, which parsing would change.

    Each match goes on where the last one ended and passes over whole strings, so digits inside them stay.
    """
    return F.regexp_replace(text, NUMBER, '$1"$2"')


def as_object(v: Column, fields: dict[str, str]) -> Column:
    """The object's chosen fields as a struct of the given types; null when the
    value is not a JSON object. Absent fields are null, extra fields ignored."""
    inner = ", ".join(f"`{k}`: {t}" for k, t in fields.items())
    return F.try_variant_get(v, "$", f"struct<{inner}>")


def as_array(v: Column) -> Column:
    """The value's elements as array<variant>; null when it is not an array."""
    return F.try_variant_get(v, "$", "array<variant>")
