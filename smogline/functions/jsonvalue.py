"""JSON text to VARIANT, JSON type tests and the contract's lax coercions.

Parsing goes through Spark's JSON reader into a VARIANT, which accepts the
bare ``NaN``, ``Infinity`` and ``-Infinity`` tokens that API bodies and
landed files carry. A repeated member keeps its last value when the session
has ``spark.sql.variant.allowDuplicateKeys`` on (see
:func:`smogline.session.configure`).

The coercions follow the usual lax rules of JSON data contracts: numeric
strings and booleans become numbers, an integer may be written with a zero
fraction, and a string field must really be a JSON string.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VARIANT = T.VariantType()

# Text of a decimal number: optional sign, digits with an optional point,
# optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Text of an integer with an optional all-zero fraction.
_INTEGER_TEXT = r"^([+-]?[0-9]+)([.]0+)?$"
_EDGE_BLANKS = r"^\s+|\s+$"

_INTEGER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def text_kind(text: Column) -> Column:
    """JSON type a text would have, from its first non-blank character."""
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .when(first != "", "number")
    )


_STRICT = {"allowSingleQuotes": "false"}
# Follows a text to show that its value ended there. No text is expected to contain it.
_END = "end of text 5d41b0a6"
# A JSON string, and infinities in spellings that Spark reads but JSON data doesn't use.
_STRING_LITERAL = r'"(?:[^"\\]|\\.)*+"'
_OTHER_INFINITY = r"\+I|INF"


def parse_json(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null unless the text is exactly one JSON value.

    Spark's reader stops after the first value, whatever follows. So the text
    is read as the first of two elements of an array. Only if the text is one whole
    value is the second element the end mark written after it.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')), T.ArrayType(_VARIANT), _STRICT)
    return F.when(_usual_numbers(text), _before_end(pair, lambda last: last))


def parse_json_array(text: Column) -> Column:
    """The elements of a text that is exactly one JSON array, as ``array<variant>``; null for other texts.

    Each element is a value of its own, so the array may exceed the largest VARIANT.
    """
    lists = T.ArrayType(T.ArrayType(_VARIANT))
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(f',["{_END}"]]')), lists, _STRICT)
    return F.when(_usual_numbers(text), _before_end(pair, lambda last: F.get(last, F.lit(0))))


def _before_end(pair: Column, mark: Callable[[Column], Column]) -> Column:
    """The first element of an array of two whose second holds the end mark, else null; ``pair`` is computed once."""

    def first(p: Column) -> Column:
        ended = F.try_variant_get(mark(F.get(p, F.lit(1))), "$", "string") == _END
        return F.when((F.size(p) == 2) & ended, F.get(p, F.lit(0)))

    return F.element_at(F.transform(F.array(pair), first), 1)


def _usual_numbers(text: Column) -> Column:
    """Whether no infinity outside strings is written other than ``Infinity`` or ``-Infinity``."""
    outside = F.regexp_replace(text, _STRING_LITERAL, "")
    return ~(F.contains(text, F.lit("INF")) | F.contains(text, F.lit("+I"))) | ~outside.rlike(_OTHER_INFINITY)


def field(value: Column, path: str) -> Column:
    """The member at ``path`` (e.g. ``"$.datetime.utc"``) as a VARIANT.

    SQL NULL when the member is missing; a VARIANT null when it is JSON null.
    """
    return F.try_variant_get(value, path, "variant")


def as_array(value: Column) -> Column:
    """``array<variant>`` when ``value`` is a JSON array, else null."""
    return F.try_variant_get(value, "$", "array<variant>")


def json_kind(value: Column) -> Column:
    """JSON type name of a (small) VARIANT: object, array, string, number, boolean or null.

    Reads the value's schema, which walks the whole value: for large
    documents prefer :func:`text_kind` on the source text.
    """
    return kind_of_schema(value, F.schema_of_variant(value))


def kind_of_schema(value: Column, schema: Column) -> Column:
    """JSON type name of ``value`` given its ``schema_of_variant`` text."""
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", "null")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def set_apart(value: Column, compute: Callable[[Column], Column]) -> Column:
    """``compute(value)`` as a function of its own, for long expressions that few rows need.

    Written in line they make the code that every row runs too long to be compiled.
    """
    return F.element_at(F.transform(F.array(value), compute), 1)


def _trimmed_text(value: Column) -> Column:
    return F.regexp_replace(F.try_variant_get(value, "$", "string"), _EDGE_BLANKS, "")


def strict_string(value: Column, kind: Column | None = None) -> Column:
    """The text of a JSON string; null for any other JSON type.

    ``kind`` may pass the value's :func:`json_kind` when already computed.
    """
    kind = json_kind(value) if kind is None else kind
    return F.when(kind == "string", F.try_variant_get(value, "$", "string"))


def lax_double(value: Column, kind: Column | None = None) -> Column:
    """A number, a boolean (true = 1) or a string holding a decimal number or
    nan / inf / infinity (signed or not, trimmed, any case), as a double.

    Null for anything else, including JSON null and spellings such as
    ``"1.5d"`` that Spark's own cast would accept.
    """
    kind = json_kind(value) if kind is None else kind
    return (
        F.when(kind == "number", F.try_variant_get(value, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("double"))
        .when(kind == "string", set_apart(value, _double_from_text))
    )


def _double_from_text(value: Column) -> Column:
    text = _trimmed_text(value)
    lowered = F.lower(text)
    special = (
        F.when(lowered.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(lowered.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(lowered.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double")).otherwise(special)


def lax_long(value: Column, kind: Column | None = None, schema: Column | None = None) -> Column:
    """An integer within 64 bits: a number with no fractional part, a boolean,
    or a trimmed string of an optionally signed integer with an optional
    all-zero fraction. Null for anything else (``7.5``, ``"abc"``, NaN)."""
    kind = json_kind(value) if kind is None else kind
    from_number = set_apart(value, _long_from_number)
    if schema is not None:
        # ``schema`` (the value's schema_of_variant) lets JSON integers skip the decimal check.
        from_number = F.when(schema.isin(*_INTEGER_SCHEMAS), F.try_variant_get(value, "$", "bigint")).otherwise(
            from_number
        )
    return (
        F.when(kind == "number", from_number)
        .when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("bigint"))
        .when(kind == "string", set_apart(value, _long_from_text))
    )


def _long_from_number(value: Column) -> Column:
    written = F.try_variant_get(value, "$", "string")
    double = F.try_variant_get(value, "$", "double")
    exact = F.try_variant_get(value, "$", "decimal(38,18)")
    # Written plainly, a number is an integer if its fraction is all zeros; with an
    # exponent, if its double has none. Rounding first would turn 1e-20 into 0.
    return F.when(
        written.rlike(_INTEGER_TEXT), F.regexp_extract(written, _INTEGER_TEXT, 1).try_cast("bigint")
    ).when(
        written.rlike("[eE]") & (double == F.floor(double)) & exact.between(-(2**63), 2**63 - 1), exact.cast("bigint")
    )


def _long_from_text(value: Column) -> Column:
    text = _trimmed_text(value)
    return F.when(text.rlike(_INTEGER_TEXT), F.regexp_extract(text, _INTEGER_TEXT, 1).try_cast("bigint"))


def typed_long(value: Column) -> Column:
    """A JSON integer token as a bigint; null for every other type, 7.0 included."""
    schema = F.schema_of_variant(value)
    return F.when(
        value.isNotNull() & ~F.is_variant_null(value) & schema.isin(*_INTEGER_SCHEMAS),
        F.try_variant_get(value, "$", "bigint"),
    )


def typed_double(value: Column) -> Column:
    """A JSON number (NaN and infinities included) as a double; null otherwise."""
    schema = F.schema_of_variant(value)
    number = ~schema.isin("STRING", "BOOLEAN", "VOID") & ~schema.startswith("OBJECT") & ~schema.startswith("ARRAY")
    return F.when(number, F.try_variant_get(value, "$", "double"))
