"""JSON column expressions: payload text, schema-bound parsing, schema-free inspection, encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON string appended after the payload inside a two-element array. The
# payload is one JSON value exactly when the array parses with two elements and
# this string second; trailing text or a second value breaks that.
_END_MARK = "\\u0001end-of-payload"
_END_VALUE = "\u0001end-of-payload"

# Standard JSON plus the non-finite numbers NaN and +-Infinity; bad input gives nulls.
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload_text(payload) -> Column:
    """Payload bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


# Closes the array that a payload is parsed in, so that text after the payload's
# own value shows: as another element, or as an array that is none.
_CLOSING_KEY = "\\u0001end"
_CLOSING_FIELD = "\u0001end"


def parse_payload(text, schema: T.StructType) -> Column:
    """Parse text as exactly one JSON object against a schema, permissively.

    Bad input gives nulls and keeps the row; a field of the wrong JSON type is
    null on its own; names are case-sensitive and extra fields are ignored. A
    text field receives a number or object as its JSON text (42 as '42'). Text
    after the object (a second value, stray words) makes the whole payload
    unreadable, as does anything but an object.
    """
    elements = T.StructType([*schema.fields, T.StructField(_CLOSING_FIELD, T.IntegerType())])
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',{{"{_CLOSING_KEY}":1}}]'))
    parsed = F.from_json(wrapped, T.ArrayType(elements), _JSON_OPTIONS)

    def only_value(parts: Column) -> Column:
        value, closing = F.get(parts, 0), F.get(parts, 1)
        alone = (F.size(parts) == 2) & value.isNotNull() & (closing[_CLOSING_FIELD] == 1)
        return F.when(alone, F.struct(*(value[f.name].alias(f.name) for f in schema.fields)))

    # Inside a transform the parsed array has a name, so the plan parses once.
    return F.get(F.transform(F.array(parsed), only_value), 0)


def json_value(text) -> Column:
    """Parse text as exactly one JSON value into a variant; null when it is not one.

    White space around the value is allowed and NaN and +-Infinity count as
    numbers. An object with a repeated key is accepted (last value wins) when
    ``spark.sql.variant.allowDuplicateKeys`` is on (see
    ``session.allow_repeated_json_keys``); otherwise it is not a value.
    """
    wrapped = F.concat(F.lit("["), _col(text), F.lit(f',"{_END_MARK}"]'))
    parts = F.from_json(wrapped, "array<variant>", _JSON_OPTIONS)
    whole = (F.size(parts) == 2) & (F.try_variant_get(F.get(parts, 1), "$", "string") == F.lit(_END_VALUE))
    return F.when(whole, F.get(parts, 0))


def json_kind(text) -> Column:
    """JSON kind of a text holding one value: object, array, string, number, boolean,
    null; 'invalid' for any other text and 'missing' for a null text."""
    t = _col(text)
    first = F.regexp_extract(t, r"^[ \t\n\r]*(.)", 1)
    kind = (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number")
    )
    return F.when(t.isNull(), "missing").when(json_value(t).isNull(), "invalid").otherwise(kind)


def variant_kind(v) -> Column:
    """JSON kind of a variant value: object, array, string, number, boolean or null."""
    s = F.schema_of_variant(_col(v))
    return (
        F.when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .otherwise("number")
    )


def object_fields(value) -> Column:
    """Top-level fields of a JSON object variant as map<string, variant>; null otherwise."""
    return F.try_variant_get(_col(value), "$", "map<string,variant>")


def encode_json(*cols) -> Column:
    """UTF-8 JSON object bytes of the given columns; nulls written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
