"""Tests for data quality checks and profiling, using deliberately invalid data."""

import pytest

from fareloom.operators.quality import checks, rules
from fareloom.queries import expected
from fareloom.queries.warehouse import warehouse_profile
from tests.support import compare
from tests.support.feeds import make_df, values

RULES = [
    *rules.not_null("m", "code", "note"),
    rules.unique("m", "code"),
    rules.accepted_values("m", "code", "A"),
]


@pytest.fixture
def model(spark):
    return make_df(
        spark,
        "code string, note string",
        [(code, "") for code in ["A", "A", "A", "a", "", "", None, None]],
    )


def test_checks_return_violations_and_only_not_null_flags_nulls(model):
    assert checks.check_not_null(model, "code").count() == 2
    assert values(
        checks.check_unique(model, ["code", "note"]), "code", "occurrences"
    ) == [("", 2), ("A", 3)]
    assert values(
        checks.check_accepted_values(model, "code", ["A"]), "code", "occurrences"
    ) == [("", 2), ("a", 1)]


def test_report_counts_null_rows_and_distinct_invalid_values(model):
    assert values(
        checks.quality_report({"m": model}, RULES),
        "column_name",
        "check_name",
        "failures",
        "passed",
    ) == [
        ("code", "accepted_values", 2, False),
        ("code", "not_null", 2, False),
        ("code", "unique", 2, False),
        ("note", "not_null", 0, True),
    ]


def test_empty_model_passes_all_rules(model):
    assert (
        values(checks.quality_report({"m": model.limit(0)}, RULES), "failures")
        == [0] * 4
    )


def test_unknown_check_type_raises_value_error():
    with pytest.raises(ValueError, match="unknown check"):
        rules.Rule("m", "code", "positive")


def test_profile_matches_table_row_and_null_counts(spark, awkward_store):
    profile_df = warehouse_profile(spark, awkward_store)
    model_names = set(values(profile_df, "model"))
    expected_rows = []
    for model_name in model_names:
        table = compare.connect(awkward_store).sql(expected.sql(model_name))
        rows = table.fetchall()
        for position, column in enumerate(table.columns):
            expected_rows.append(
                (
                    model_name,
                    column,
                    position + 1,
                    len(rows),
                    sum(row[position] is None for row in rows),
                )
            )
    assert len(model_names) == 6
    compare.assert_same_rows(profile_df.drop("data_type").collect(), expected_rows)
    assert values(profile_df.filter("column_name = 'amount_native'"), "data_type") == [
        "decimal(18,2)"
    ]
