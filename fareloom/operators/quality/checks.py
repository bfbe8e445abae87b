"""Evaluate data quality rules: list violating rows and values, and report failure counts.

Functions that take ``models``, a mapping from name to DataFrame, apply the rules for those models.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.currencies import ISO_4217_CODES
from fareloom.functions.expressions import alias_columns
from fareloom.functions.money import sum_or_zero
from fareloom.operators.frames import union_all
from fareloom.operators.quality.rules import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    WAREHOUSE_RULES,
    Rule,
)

Models = Mapping[str, DataFrame]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain nulls."""
    key_counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
    return key_counts.filter(F.col("occurrences") > 1)


def _is_unaccepted(column: str, values: Iterable[object]) -> Column:
    return F.isnotnull(column) & ~F.col(column).isin(*values)


def check_accepted_values(
    df: DataFrame, column: str, values: Iterable[object]
) -> DataFrame:
    """Return the non-null values that are not in ``values``, with their ``occurrences``."""
    return (
        df.filter(_is_unaccepted(column, values))
        .groupBy(column)
        .agg(F.count("*").alias("occurrences"))
    )


def _applicable_rules(
    models: Iterable[str], rules: Iterable[Rule], *checks: str
) -> list[Rule]:
    return [
        rule
        for rule in dict.fromkeys(rules)
        if rule.model in models and rule.check in checks
    ]


def _rule_label_columns(rule: Rule) -> list[Column]:
    return [F.lit(rule.model).alias("model"), F.lit(rule.column).alias("column_name")]


def _find_violations(models: Models, rule: Rule) -> DataFrame:
    if rule.check == UNIQUE:
        return check_unique(models[rule.model], [rule.column])
    return check_accepted_values(models[rule.model], rule.column, rule.values)


def _list_violations(
    models: Models, rules: Iterable[Rule], check: str, value_alias: str
) -> DataFrame:
    return union_all(
        _find_violations(models, rule).select(
            *_rule_label_columns(rule),
            F.col(rule.column).cast("string").alias(value_alias),
            "occurrences"
        )
        for rule in _applicable_rules(models, rules, check)
    )


def duplicate_keys(
    models: Models, rules: Iterable[Rule] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the values that violate uniqueness rules."""
    return _list_violations(models, rules, UNIQUE, "key_value")


def unaccepted_values(
    models: Models, rules: Iterable[Rule] = WAREHOUSE_RULES
) -> DataFrame:
    """Return the values that violate accepted-values rules."""
    return _list_violations(models, rules, ACCEPTED_VALUES, "bad_value")


def null_rows(models: Models, rules: Sequence[Rule] = WAREHOUSE_RULES) -> DataFrame:
    """Trace not-null violations to their source records. Each model must have ``feed`` and ``row_id`` columns."""

    def find_nulls(model: str) -> DataFrame:
        null_columns = [
            F.when(F.col(rule.column).isNull(), rule.column)
            for rule in _applicable_rules([model], rules, NOT_NULL)
        ]
        column_name = F.explode(F.array(*null_columns).cast("array<string>")).alias(
            "column_name"
        )
        return (
            models[model]
            .select(F.lit(model).alias("model"), column_name, "feed", "row_id")
            .dropna(subset="column_name")
        )

    violations = union_all(map(find_nulls, models))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("null_rows"))


def _failure_count_expr(rule: Rule) -> Column:
    """Build a rule's failure count, aggregated over duplicate keys for uniqueness rules and over the model otherwise."""
    if rule.check == NOT_NULL:
        return F.count_if(F.isnull(rule.column))
    if rule.check == ACCEPTED_VALUES:
        return F.count_distinct(
            F.when(_is_unaccepted(rule.column, rule.values), F.col(rule.column))
        )
    return F.count("*")


def quality_report(
    models: Models, rules: Sequence[Rule] = WAREHOUSE_RULES
) -> DataFrame:
    """Return one row per rule, where ``failures`` counts null rows or distinct violating values.

    A model's not-null and accepted-values rules share one scan, and a failed rule never stops the others.
    """

    def build_result(rule: Rule) -> Column:
        return F.struct(
            *_rule_label_columns(rule),
            F.lit(rule.check).alias("check_name"),
            _failure_count_expr(rule).alias("failures")
        )

    scans = [
        (df, _applicable_rules([model], rules, NOT_NULL, ACCEPTED_VALUES))
        for model, df in models.items()
    ]
    scans += [
        (_find_violations(models, rule), [rule])
        for rule in _applicable_rules(models, rules, UNIQUE)
    ]
    results = union_all(
        df.agg(F.array(*map(build_result, ruleset)).alias("outcomes"))
        for df, ruleset in scans
        if ruleset
    )
    return results.select(F.inline("outcomes")).withColumn(
        "passed", F.col("failures") == 0
    )


def catalog_quality_report(
    versions: DataFrame,
    items: DataFrame,
    prices: DataFrame,
    currencies: Sequence[str] = ISO_4217_CODES,
) -> DataFrame:
    """Run four checks per hub: non-null catalog hashes, non-null item names, unique plans and valid currency codes."""
    item_counts = items.groupBy("hub", "catalog_hash", "item_name").count()
    hash_is_null = F.isnull("catalog_hash")
    name_is_null = F.isnull("item_name")
    row_count = F.col("count")
    invalid_prices = prices.filter(_is_unaccepted("currency", currencies))
    failure_counts = {
        "hash_not_null": sum_or_zero(F.when(hash_is_null, row_count), "bigint"),
        "item_name_not_null": sum_or_zero(F.when(name_is_null, row_count), "bigint"),
        "item_unique": F.count_if(~hash_is_null & ~name_is_null & (row_count > 1)),
        "currency_valid": F.count("currency"),
    }
    return (
        union_all(
            [
                versions.select("hub"),
                item_counts,
                invalid_prices.select("hub", "currency").distinct(),
            ]
        )
        .groupBy("hub")
        .agg(*alias_columns(failure_counts))
        .unpivot("hub", list(failure_counts), "check_name", "failures")
        .withColumn("passed", F.col("failures") == 0)
    )


def profile_tables(models: Models) -> DataFrame:
    """Report each column's position, type and null count, plus the table's row count, in one scan per table."""

    def profile_table(model: str) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(position).alias("column_position"),
                F.lit(data_type).alias("data_type"),
                F.count("*").alias("row_count"),
                F.count_if(F.col(name).isNull()).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(models[model].dtypes, start=1)
        ]
        return models[model].agg(
            F.lit(model).alias("model"), F.array(*column_stats).alias("columns")
        )

    return union_all(map(profile_table, models)).select("model", F.inline("columns"))
