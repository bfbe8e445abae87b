"""Tests for parsing, text, JSON and money column functions. All names and invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from fareloom.functions import dates, documents, money, parsing, text
from fareloom.operators.frames import normalize_nulls
from tests.support.feeds import make_df, values


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_maps(column_fn, cases):
        input_df = make_df(spark, "row_id bigint, text string", enumerate(cases))
        assert (
            dict(
                zip(
                    cases,
                    values(
                        input_df.withColumn("result", column_fn(F.col("text"))),
                        "result",
                    ),
                )
            )
            == cases
        )

    return assert_maps


def test_parse_date_requires_valid_complete_date(check):
    invalid_inputs = [
        "2025-02-29",
        "2025-3-1",
        "2025-03",
        " 2025-03-01",
        "2025-03-01\n",
        "2025-03-01T00",
        "0000-01-01",
        "",
    ]
    check(
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid_inputs)},
    )


def test_parse_local_time_does_not_shift_times_in_dst_gap(check):
    invalid_inputs = [
        "2025-03-09 24:00:00",
        "2025-03-09 10:00:60",
        "2025-03-09T02:30:00",
        "2025-03-09",
    ]
    check(
        parsing.parse_local_time,
        {
            "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parse_iso_time_drops_time_zone(check):
    cases = {
        "2025-03-14T09:30:00Z": datetime(2025, 3, 14, 9, 30),
        "2025-03-14T09:30:00.25-05:00": datetime(2025, 3, 14, 9, 30, 0, 250000),
        "2025-03-14": datetime(2025, 3, 14),
    }
    check(
        parsing.parse_iso_time,
        cases
        | dict.fromkeys(["2025-03-14T09:30:00 UTC", "2025-13-14T09:30:00Z", "now", ""]),
    )


def test_parse_log_time_applies_offset_unless_disabled(check):
    raw_timestamp = "01/Jul/2025:01:00:00 +0200"
    invalid_cases = dict.fromkeys(
        [
            "31/Feb/2025:01:00:00 +0000",
            "01/Foo/2025:01:00:00 +0000",
            "2025-07-01T01:00:00Z",
        ]
    )
    check(
        parsing.parse_log_time,
        {raw_timestamp: datetime(2025, 6, 30, 23), **invalid_cases},
    )
    check(
        lambda value: parsing.parse_log_time(value, apply_offset=False),
        {raw_timestamp: datetime(2025, 7, 1, 1)},
    )


def test_parse_decimal_rounds_half_away_from_zero(check):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.5E3": Decimal(1500),
        ".5": Decimal("0.5"),
    }
    check(
        lambda value: parsing.parse_decimal(value, 2),
        cases | dict.fromkeys(["1,5", " 1", "1e16", "NaN", ""]),
    )


def test_double_integer_and_boolean_parsers_are_strict(check):
    check(
        parsing.parse_double, {"12.5": 12.5, "NaN": None, "Infinity": None, "1d": None}
    )
    check(parsing.parse_integer, {"-12": -12, "1.5": None, "9" * 20: None})
    check(parsing.parse_boolean, {"true": True, "false": False, "yes": None, "1": None})


def test_clean_text_normalizes_only_spaces_case_and_null_markers(check):
    check(
        text.clean_text,
        {
            "  ana   lima ": "ANA LIMA",
            "ира é": "ИРА É",
            "a\tb\t": "A\tB\t",
            " Null ": None,
            "  ": None,
        },
    )


def test_removes_only_one_trailing_title(check):
    check(
        text.without_title,
        {"ANA MRS": "ANA", "ANA MR MS": "ANA MR", "ADAMS": "ADAMS", "MR ANA": "MR ANA"},
    )


def test_name_keys_ignore_accents_script_and_punctuation(check):
    spellings = ["SASHA LE-ON", "SÁSHA LEÓN", "SA\u0301SHA LEON", "САША ЛЕОН"]
    check(text.name_key, dict.fromkeys(spellings, "SASHALEON"))


def test_percent_encode_escapes_special_and_non_ascii_characters(check):
    check(text.percent_encode, {"a b+c/%3A=é": "a%20b%2Bc%2F%253A%3D%C3%A9", "": ""})


def test_date_in_zone_returns_null_for_unknown_time_zones(check):
    timestamp = dates.timestamp_ntz_lit(datetime(2025, 7, 1, 5))
    cases = {"America/Mexico_City": date(2025, 6, 30), "Asia/Riyadh": date(2025, 7, 1)}
    check(
        lambda zone: dates.date_in_zone(timestamp, zone),
        cases | dict.fromkeys(["Mars/Base", "Asia/Riyadh ", "", None]),
    )


def test_seconds_between_rounds_down(check):
    start = dates.timestamp_ntz_lit(datetime(2025, 3, 9, 1))
    cases = {"2025-03-09 04:00:00.9": 10800, "2025-03-09 00:59:59.9": -1}
    check(lambda end: dates.seconds_between(start, end.cast("timestamp_ntz")), cases)


# Synthetic JSON, intentionally malformed.
INCOMPLETE_JSON = [
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": "',
    "",
    None,
    '{"a": 1},"x":1',
    '{"a": 1},{"a": 2}',
    '{"a": 1},null],"x":[1',
    '{"a": 1},1]',
]


def test_json_envelope_requires_one_complete_value_matching_schema(check):
    cases = {
        ' {"a": 1.5, "b": [{}]}\n': '{"a":"1.5"}',
        '{"A": 1}': "{}",
        '[{"a": 1}]': None,
        "null": None,
    }
    schema = documents.string_fields_schema("a")
    check(
        lambda value: F.to_json(
            documents.extract_envelope_body(
                documents.parse_json_envelope(value, schema), value
            )
        ),
        cases | dict.fromkeys(INCOMPLETE_JSON),
    )


def test_only_fractions_outside_strings_are_quoted(check):
    cases = {
        r'{"a": 12345678.50, "b": "x\": 1.5,", "c": 7}': r'{"a": "12345678.50", "b": "x\": 1.5,", "c": 7}',
        '{"a": 1E2, "b": [7, -1e-05]}': '{"a": "1E2", "b": [7, "-1e-05"]}',
        '{"a": 01.5}': '{"a": 01.5}',
        '{"a": 1.5, 2.5: 1}': '{"a": "1.5", 2.5: 1}',
    }
    check(documents.quote_fractions, cases)


def test_canonical_json_normalizes_equivalent_numbers(check):
    equivalent_literals = {
        "100": ["100", "100.0", "1e2", "1E+2", "0.1e3", "100." + "0" * 50],
        "0.00001": ["0.00001", "1e-05", "10.0e-6"],
        "-1.00000000000000000001": [
            "-1.00000000000000000001",
            "-100000000000000000001e-20",
        ],
        "0": ["0", "-0.0", "0e5"],
        "1.0E300": ["1e300", "1" + "0" * 300],
    }
    cases = {
        f'["1e2,", {literal}]': f'["1e2,",{canonical}]'
        for canonical, literals in equivalent_literals.items()
        for literal in literals
    }
    check(
        lambda value: documents.canonical_json(documents.parse_json_variant(value)),
        cases | {"[1e2, 01e2]": None},
    )


def test_canonical_json_sorts_keys_but_not_arrays(check):
    cases = {
        '{"b": [2, 1], "a": {"z": "\\u00e9", "y": 1.50}}': '{"a":{"y":1.5,"z":"é"},"b":[2,1]}'
    }
    check(
        lambda value: documents.canonical_json(documents.parse_json_variant(value)),
        cases | dict.fromkeys(INCOMPLETE_JSON),
    )


def test_member_paths_handles_deeply_nested_json(check):
    cases = {
        '{"a": [[{"b": null}], {"c": {}}], "d.e": []}': [
            "$.a",
            "$.a[].c",
            "$.a[][].b",
            "$.d.e",
        ],
        '{"k":' * 40 + "1" + "}" * 40: ["$" + ".k" * depth for depth in range(1, 41)],
    }
    check(documents.member_paths, cases)


def test_total_to_eur_preserves_precision_for_large_totals(check):
    rate = Decimal("1.123457")
    with localcontext(prec=60):
        cases = {
            total: Decimal(total) * rate
            for total in ["123456789012345678.654321", "-0.000001", "-7.5", "0"]
        }
    rate_column = F.lit(rate).cast("decimal(18,6)")
    check(
        lambda total: money.total_to_eur(
            total.cast(money.NATIVE_TOTAL_TYPE), rate_column
        ),
        cases,
    )


def test_normalizes_null_markers_in_string_and_variant_columns(spark):
    input_df = make_df(
        spark, "row_id bigint, text string", enumerate(["null", '"NULL"', '"nullable"'])
    )
    normalized_df = normalize_nulls(
        input_df.withColumn("variant", F.parse_json("text")), ["text", "variant"]
    )
    assert values(normalized_df, "text", "variant") == [
        (None, None),
        ('"NULL"', None),
        ('"nullable"', "nullable"),
    ]
