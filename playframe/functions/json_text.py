"""Strict JSON decoding.

``from_json`` stops after the first value and reads a bare object as a single-element array. To enforce the
JSON standard, the input is parsed as the first element of an array whose second element is a marker. The
marker appears in the expected position only if the input was exactly one JSON value.
"""

import secrets

from pyspark.sql.types import StructType

from playframe.functions.sql import let, literal, quoted

_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_corrupt')"""
_JSON_TYPES = "map('s', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null', '[', 'array', '{', 'object')"
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# Spark's parser rejects numbers over 1,000 digits. Three digit sequences of this length stay under that limit.
_MAX_DIGITS = 300
_OVERLONG_NUMBER = rf"(\d{{{_MAX_DIGITS}}})\d++"

# Matches numeric literals whose exact text would not survive a round trip through Spark.
_LOSSY_NUMBER = rf"(?=-0|-?\d{{{_MAX_DIGITS}}}|-?\d++[.eE])-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# The wrapper field name and marker are randomized per process so that input cannot spoof them. The marker
# parses as an array of records of any type.
_WRAPPER_FIELD = f"pair_{secrets.token_hex(8)}"
_MARKER_NULLS = [bool(secrets.randbits(1)) for _ in range(48)]
_MARKER = f"[{','.join('null' if is_null else '{}' for is_null in _MARKER_NULLS)}]"


def is_well_formed(text: str) -> str:
    """Check whether the text is exactly one JSON value. Null input returns false."""
    return _is_single_json_value(
        f"if({_has_overlong_number(text)}, {_truncate_long_numbers(text)}, {text})"
    )


def quote_numbers(text: str) -> str:
    """Quote numeric field values such as ``1.50``, ``1e2`` and ``-0`` to preserve their exact text.

    Spark would otherwise convert them through a numeric type. The expensive scan runs only if a pre-check matches.
    """
    pattern = (
        rf'\G((?:[^":]++|{_STRING}|:(?!\s*{_LOSSY_NUMBER}))*+:\s*)({_LOSSY_NUMBER})'
    )
    replaced = f"""regexp_replace({text}, {literal(pattern)}, '$1"$2"')"""
    precheck_pattern = literal(rf":\s*{_LOSSY_NUMBER}")
    return f"if({text} RLIKE {precheck_pattern}, {replaced}, {text})"


def parse_typed_records(text: str, schema: StructType) -> str:
    """Parse a JSON array of objects into an array of structs, returning null for any other input.

    Fields are matched by name. Missing fields and type mismatches become null, except that a string field
    accepts any JSON value as text.
    """
    fields = [
        f"{quoted(field.name)}: {field.dataType.simpleString()}" for field in schema
    ]
    return _parse_records(text, f"struct<{', '.join(fields)}>")


def infer_field_types(text: str) -> str:
    """Return the ``name`` and ``json_type`` of every field for each object in a JSON array.

    Invalid input returns null, as in ``parse_typed_records``. Values are read as text without decoding nested
    data. Strings are first prefixed with ``s`` so that the first character of any value identifies its type.
    """
    tagged_json = f"""regexp_replace({text}, {literal(f'"({_STRING[1:]})')}, '"s$1')"""
    json_type = f"coalesce(try_element_at({_JSON_TYPES}, left(coalesce(field.value, 'null'), 1)), 'number')"
    fields = f"transform(map_entries(record), field -> struct(substr(field.key, 2) AS name, {json_type} AS json_type))"
    return f"transform({_parse_records(tagged_json, 'map<string, string>')}, record -> {fields})"


def _parse_records(text: str, record_type: str) -> str:
    checks = [
        f"size(parsed.{_WRAPPER_FIELD}) = 2",
        f"transform(parsed.{_WRAPPER_FIELD}[1], item -> item IS NULL) = array({', '.join(map(str, _MARKER_NULLS))})",
        f"forall(parsed.{_WRAPPER_FIELD}[0], item -> item IS NOT NULL)",
        # Spark skips fields it cannot parse, whether due to a type mismatch or a malformed string.
        f"(parsed._corrupt IS NULL OR {is_well_formed('given')})",
    ]
    records = f"if({' AND '.join(checks)}, parsed.{_WRAPPER_FIELD}[0], NULL)"
    # Overlong numbers are rare, so scan for them only when the parser flags the input as corrupt.
    parsed_original, parsed_truncated = (
        _parse_with_marker(json_expr, f"array<{record_type}>")
        for json_expr in ("given", _truncate_long_numbers("given"))
    )
    parsed_with_fallback = f"if(attempt._corrupt IS NOT NULL AND {_has_overlong_number('given')}, {parsed_truncated}, attempt)"
    return let(
        "given",
        text,
        let("parsed", let("attempt", parsed_original, parsed_with_fallback), records),
    )


def _has_overlong_number(text: str) -> str:
    return f"{text} RLIKE {literal(_OVERLONG_NUMBER)}"


def _truncate_long_numbers(text: str) -> str:
    """Truncate overlong digit sequences outside strings. They overflow every integer type either way."""
    return (
        f"regexp_replace({text}, {literal(f'({_STRING})|{_OVERLONG_NUMBER}')}, '$1$2')"
    )


def _is_single_json_value(text: str) -> str:
    return f"(slice({_parse_with_marker(text, 'string')}.{_WRAPPER_FIELD}, 2, 2) <=> array('{_MARKER}'))"


def _parse_with_marker(text: str, value_type: str) -> str:
    wrapped_json = f"""concat('{{"{_WRAPPER_FIELD}":[', {text}, ',{_MARKER}]}}')"""
    return f"from_json({wrapped_json}, {literal(f'{_WRAPPER_FIELD} array<{value_type}>, _corrupt string')}, {_OPTIONS})"
