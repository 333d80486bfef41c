"""Test scalar expressions against hand-computed values and Python reference implementations."""

import json
from decimal import Decimal

import pyarrow as pa
import pytest
import regex
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from playframe.codes import TEAM_CODES
from playframe.functions import football, json_text, lists, numbers, text, times
from playframe.functions.sql import literal
from tests.support import utc

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values):
    df = spark.createDataFrame(
        pa.table({"value": pa.array(values, pa.string())})
    ).coalesce(1)
    return df.selectExpr(f"{expression} AS result").toArrow()["result"].to_pylist()


def assert_evaluates_to(spark, expression, expected):
    assert dict(zip(expected, evaluate(spark, expression, list(expected)))) == expected


def test_integers_are_truncated_toward_zero(spark):
    valid = {
        "3.7": 3,
        "-3.7": -3,
        " 4 ": 4,
        "\t4\n": 4,
        "1e2": 100,
        "+5": 5,
        "06": 6,
        ".5": 0,
        "5.": 5,
        "true": 1,
    }
    edge_cases = {
        "2147483647.9": 2147483647,
        "-2147483648.9": -2147483648,
        "0.99999999999999999999": 0,
        "0e99": 0,
    }
    assert_evaluates_to(
        spark,
        numbers.parse_lenient_integer("value"),
        valid | edge_cases | {"1e-99999999999": 0},
    )


def test_invalid_integers_are_null(spark):
    invalid = [
        "",
        " ",
        "x",
        ".",
        "e5",
        "1e",
        "4,5",
        "1f",
        "0x1A",
        "NaN",
        "Infinity",
        "TRUE",
        " true",
        "٣",
        "\xa04",
    ]
    out_of_range = ["2147483648", "3000000000", "1e10", "1e99999999999"]
    assert_evaluates_to(
        spark,
        numbers.parse_lenient_integer("value"),
        dict.fromkeys([None, *invalid, *out_of_range]),
    )


@few_examples
@given(
    st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,21}(\.[0-9]{0,21})?(e[+-]?[0-9]{1,2})?", fullmatch=True
        ),
        min_size=20,
    )
)
def test_bigint_parsing_preserves_precision(spark, values):
    values = [
        *values,
        "9007199254740993.0",
        "9.223372036854775807e18",
        "-9223372036854775808",
    ]
    exact = [int(Decimal(value)) for value in values]
    expected = [number if -(2**63) <= number < 2**63 else None for number in exact]
    assert (
        evaluate(spark, numbers.parse_lenient_integer("value", "bigint"), values)
        == expected
    )


def test_booleans_are_parsed_via_integers(spark):
    expected = {
        "0": False,
        "0.4": False,
        "false": False,
        "1": True,
        "2": True,
        "-1": True,
        "": None,
        "yes": None,
    }
    assert_evaluates_to(spark, numbers.parse_lenient_boolean("value"), expected)


def test_parses_month_first_timestamps(spark):
    afternoon = [
        "9/8/2023 13:02:03",
        "9/8/2023 1:02:03 PM",
        "09-08-2023 13:02:03",
        "9/8/23 13:02:03",
    ]
    invalid = [
        None,
        "",
        "pending",
        "2/30/2023 1:02:03",
        "13/1/2023 1:02:03",
        "1/1/2023 24:00:00",
        "1/1/202 1:02:03",
    ]
    almost_valid = [
        "1/1/2023 1:02:60",
        "1/1/2023 13:02:03 PM",
        "1/1/2023 0:02:03 AM",
        "1/1/2023 1:02:03\n",
        "1/1/2023",
    ]
    expected = {
        **dict.fromkeys(afternoon, utc(2023, 9, 8, 13, 2, 3)),
        **dict.fromkeys(invalid + almost_valid),
        "2/29/24 12:00:00 AM": utc(2024, 2, 29),
        "1/1/99 12:00:00 PM": utc(2099, 1, 1, 12),
        "3/12/2023 2:30:00": utc(2023, 3, 12, 2, 30),
    }
    assert_evaluates_to(spark, times.parse_month_first("value"), expected)


def test_game_keys(spark):
    key = football.game_key("2023", "int(value)", "'JAC'", "'SLB'")
    assert_evaluates_to(
        spark,
        key,
        {
            "1": "2023_01_JAX_SLB",
            "17": "2023_17_JAX_SLB",
            "123": "2023_123_JAX_SLB",
            None: None,
        },
    )


def test_clean_text_normalizes_team_codes_and_whitespace(spark):
    team_codes = {
        "SD": "LAC",
        "STLR": "LA",
        "JACKSON": "JAXKSON",
        "CLARK": "CLAK",
        "Jackson": "Jackson",
    }
    whitespace = {
        " a\r\n  b ": "a b",
        "a\xa0\u2003b\x85": "a b",
        " ": "",
        "": "",
        None: None,
        "a\u200bb": "a\u200bb",
    }
    long_strings = {
        "word " * 50_000 + "SD": "word " * 50_000 + "LAC",
        "A b " * 50_000 + "c": "A b " * 50_000 + "c",
    }
    assert_evaluates_to(
        spark, football.clean_text("value"), team_codes | whitespace | long_strings
    )


@few_examples
@given(
    st.lists(
        st.text("STLARJCDé漢 \t\n\x85\xa0\u1680\u3000\x1c", max_size=6), min_size=100
    )
)
def test_clean_text_fast_path_does_not_change_results(spark, values):
    def clean(value):
        for old, new in TEAM_CODES.items():
            value = value.replace(old, new)
        return regex.sub(r"\p{White_Space}+", " ", value).strip(" ")

    assert evaluate(spark, football.clean_text("value"), values) == [
        clean(value) for value in values
    ]
    assert evaluate(spark, text.has_content("value"), values) == [
        clean(value) != "" for value in values
    ]


def test_labels(spark):
    assert_evaluates_to(
        spark,
        football.formation_label("value"),
        {"U": "UNDER CENTER", "u": None, "": None},
    )
    assert_evaluates_to(
        spark,
        football.coverage_label("value"),
        {"2M": "2_MAN", "N": "BLOWN", "9": "COVER_9", "5": None},
    )
    routes = {
        "12 - Hitch/Curl": "HITCH/CURL",
        "1 - Out 2 - Up": "OUT UP",
        "9-Go": "9-GO",
        "Straße é": "STRASSE É",
    }
    assert_evaluates_to(spark, football.route_label("value"), routes)


def test_blank_to_null_and_remove_line_feeds(spark):
    assert_evaluates_to(spark, text.blank_to_null("value"), {"": None, " ": " "})
    assert_evaluates_to(spark, text.remove_line_feeds("value"), {"a\nb\r\n": "ab\r"})


def test_format_item_counts(spark):
    items = "transform(split(value, ','), item -> nullif(item, '?'))"
    assert_evaluates_to(
        spark,
        lists.format_item_counts(items),
        {"WR,?,QB,WR": "1 QB, 2 WR", "?": "", None: None},
    )


def test_literal_escapes_strings_and_rejects_naive_datetimes(spark):
    special_chars = "it's a \\ back\nslash {x} %s"
    assert evaluate(spark, literal(special_chars), ["any"]) == [special_chars]
    with pytest.raises(ValueError, match="time zone"):
        literal(utc(2026, 1, 1).replace(tzinfo=None))


# The malformed payloads below are synthetic test data.
MALFORMED_JSON = [
    *[None, "", " ", "[", '[{"a":1}'],
    *['[{"a":1}] x', '[{"a":1}]]', "[],[]"],
    *['[{"a":1},]', "[{'a':1}]", '[{"a":NaN}]'],
]
NON_RECORD_JSON = [
    "null",
    "7",
    '"x"',
    '{"a":1}',
    "[null]",
    '[""]',
    '["{}"]',
    '[{"a":1},2]',
    "[[]]",
]


def test_only_standard_json_is_well_formed(spark):
    expected = dict.fromkeys(MALFORMED_JSON, False) | dict.fromkeys(
        [*NON_RECORD_JSON, " [ ]\n"], True
    )
    assert_evaluates_to(spark, json_text.is_well_formed("value"), expected)


def test_only_arrays_of_objects_parse_as_records(spark):
    records = json_text.parse_typed_records(
        "value", StructType().add("a", "string").add("n", "integer")
    )
    valid = {
        "[]": [],
        '[{"n":2,"other":[1],"a":true},{}]': [
            {"a": "true", "n": 2},
            {"a": None, "n": None},
        ],
        '[{"n":"2","a":3.7},{"n":{"n":1},"a":"é"}]': [
            {"a": "3.7", "n": None},
            {"a": "é", "n": None},
        ],
        '[{"n":3000000000,"a":1},{"n":2.0}]': [
            {"a": "1", "n": None},
            {"a": None, "n": None},
        ],
    }
    assert_evaluates_to(
        spark, records, dict.fromkeys(MALFORMED_JSON + NON_RECORD_JSON) | valid
    )


def test_corrupt_json_handling_matches_standard_library(spark):
    # Generate every truncation, single-character deletion and single-character insertion of a synthetic body.
    body = '[{"a": 1.50, "b":"x\\": 2.5,"},\n{"b":[true],"a":-1e2}, {"a":"\\u00e9"},{"a":9007199254740993.0}]'
    payloads = [body[:n] for n in range(len(body) + 1)] + [
        body[:n] + body[n + 1 :] for n in range(len(body))
    ]
    payloads += [
        body[:n] + char + body[n:]
        for n in range(len(body) + 1)
        for char in '[]{}",:\\0. \n'
    ]

    def parse_with_stdlib(payload):
        try:
            return [
                record.get("a")
                for record in json.loads(payload, parse_float=str, parse_int=str)
            ]
        except json.JSONDecodeError:
            return None

    expected = {payload: parse_with_stdlib(payload) for payload in payloads}
    records = json_text.parse_typed_records(
        json_text.quote_numbers("value"), StructType().add("a", "string")
    )
    assert_evaluates_to(spark, f"{records}.a", expected)
    for is_valid in (
        json_text.is_well_formed("value"),
        f"{json_text.parse_typed_records('value', StructType())} IS NOT NULL",
        f"{json_text.infer_field_types('value')} IS NOT NULL",
    ):
        assert_evaluates_to(
            spark,
            is_valid,
            {payload: parsed is not None for payload, parsed in expected.items()},
        )


def test_infers_json_field_types(spark):
    values = {
        "string": "5",
        "number": -1.5,
        "boolean": False,
        "null": None,
        "array": [],
        "object": {"a": 1},
    }
    expression = f"{json_text.infer_field_types('value')}[0][0].json_type"
    assert_evaluates_to(
        spark,
        expression,
        {json.dumps([{"x": value}]): name for name, value in values.items()},
    )
