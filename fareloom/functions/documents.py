"""Strict JSON parsers that accept exactly one complete value and preserve numeric precision."""

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_INTEGER = r"-?(?:0|[1-9]\d*+)"
_VALUE_END_LOOKAHEAD = r"(?=\s*+[,\]}])"
_NUMBER = rf"{_INTEGER}(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Captures the text before the next number with a fraction or exponent (group 1) and that number (group 2).
NEXT_NON_INTEGER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING}|{_INTEGER}{_VALUE_END_LOOKAHEAD})*+)({_NUMBER}){_VALUE_END_LOOKAHEAD}'

# Numbers with an exponent beyond this limit do not fit a decimal in any notation.
_MAX_DECIMAL_SHIFT = 100


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants for this session. The last value wins, as in Spark's other JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def quote_fractions(text: Column, unless_key: str | None = None) -> Column:
    """Quote non-integer JSON numbers so they are read verbatim and never converted to doubles.

    Few records contain any, so a cheap check runs first. The check ignores ``unless_key``, where a double suffices.
    """
    key_lookbehind = f'(?<!"{unless_key}")' if unless_key else ""
    has_fraction = text.rlike(rf'"{key_lookbehind}\s*+:\s*+-?\d++[.eE]')
    return F.when(
        has_fraction, F.regexp_replace(text, NEXT_NON_INTEGER_PATTERN, '$1"$2"')
    ).otherwise(text)


def _normalize_number(token: Column) -> Column:
    """Rewrite a numeric token without an exponent or redundant zeros. Other tokens are unchanged."""
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(token, r"(-?)(\d+)\.?(\d*)[eE]?(.*)", group)
        for group in range(1, 5)
    )
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int"))
    padding = F.lit("0" * _MAX_DECIMAL_SHIFT)
    padded_decimal = F.overlay(
        F.concat(padding, integer_part, fractional_part, padding),
        F.lit("."),
        _MAX_DECIMAL_SHIFT + F.length(integer_part) + shift + 1,
        0,
    )
    normalized = F.concat(
        sign, F.regexp_replace(padded_decimal, r"\A0+(?=\d)|\.?0*+\z", "")
    )
    return F.when(
        token.rlike(rf"\A{_NUMBER}\z")
        & shift.between(-_MAX_DECIMAL_SHIFT, _MAX_DECIMAL_SHIFT),
        normalized,
    ).otherwise(token)


def normalize_json_numbers(text: Column) -> Column:
    """Normalize JSON numbers so equal values share a representation. Variants store up to 38 digits exactly."""
    tokens = F.regexp_extract_all(text, F.lit(rf'{_STRING}|[\w.+-]++|[^"\w.+-]++|"'), 0)
    needs_normalization = text.rlike(
        rf"\d(?:[eE][+-]?\d++{_VALUE_END_LOOKAHEAD}|[\d.]{{38}})"
    )
    return F.when(
        needs_normalization, F.array_join(F.transform(tokens, _normalize_number), "")
    ).otherwise(text)


def _end_sentinel(text: Column) -> Column:
    """Return a sentinel for detecting content after the first JSON value, which Spark's parsers ignore.

    The text is parsed as the first element of a two-element array, with the sentinel as the second.
    The sentinel is a hash of the text, so in practice the text cannot contain it.
    """
    return F.xxhash64(text).cast("string")


def parse_json_envelope(text: Column, schema: str) -> Column:
    """Parse an object with ``schema`` for ``extract_envelope_body``. Parsing is a separate step to preserve codegen."""
    wrapped_json = F.concat(
        F.lit('{"body":['),
        quote_fractions(text),
        F.lit(',{"_seal":"'),
        _end_sentinel(text),
        F.lit('"}]}'),
    )
    element_schema = schema.replace("struct<", "struct<_seal:string,", 1)
    return F.from_json(
        wrapped_json,
        f"body array<{element_schema}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )


def extract_envelope_body(envelope: Column, text: Column) -> Column:
    """Extract the object parsed by ``parse_json_envelope``, or null on malformed JSON or a schema mismatch."""
    body = envelope["body"]
    return F.when(
        (F.get(body, 1)["_seal"] == _end_sentinel(text)) & envelope["corrupt"].isNull(),
        F.get(body, 0),
    )


def parse_json_variant(text: Column, normalized_text: Column | None = None) -> Column:
    """Parse any JSON value as a variant, returning null unless the text is one complete value.

    Numbers are read from ``normalized_text``, which defaults to ``normalize_json_numbers(text)``.
    See also ``allow_duplicate_json_keys``.
    """
    wrapped_json = F.concat(
        F.lit("["),
        normalize_json_numbers(text) if normalized_text is None else normalized_text,
        F.lit(","),
        _end_sentinel(text),
        F.lit("]"),
    )

    def extract_body(envelope: Column) -> Column:
        return F.when(
            F.try_variant_get(envelope, "$[1]", "string") == _end_sentinel(text),
            F.try_variant_get(envelope, "$[0]", "variant"),
        )

    return F.transform(F.array(F.try_parse_json(wrapped_json)), extract_body)[0]


def string_fields_schema(*keys: str) -> str:
    """Build a DDL struct schema with one string field per key."""
    return f"struct<{','.join(f'`{key}`:string' for key in keys)}>"


def canonical_json(document: Column) -> Column:
    """Serialize a variant with normalized key order, whitespace and escapes. Array order is preserved."""
    return F.to_json(document)


def member_paths(json_text: Column) -> Column:
    """Return the distinct paths of all object members at any depth, e.g. ``$.items[].quota.limit``.

    Built-in expressions cannot recurse, so the traversal runs in an Arrow-optimized Python UDF.
    """

    @F.udf("array<string>", useArrow=True)
    def extract_paths(text):
        paths = set()
        stack = [("$", json.loads(text or "null"))]
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                members = [(f"{path}.{key}", member) for key, member in value.items()]
                paths.update(member_path for member_path, _ in members)
                stack.extend(members)
            elif isinstance(value, list):
                stack.extend((f"{path}[]", element) for element in value)
        return sorted(paths)

    return extract_paths(json_text)
