"""Detect price, quota, rule and schema changes between consecutive versions of a hub's catalog.

Versions are paired on a few narrow columns. Their contents are then joined by version ID, which
avoids skew even when one hub has most of the versions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.documents import canonical_json, member_paths
from fareloom.operators.catalog.staging import (
    VERSION_COLUMNS,
    materialize_versions_and_items,
)
from fareloom.operators.catalog.versions import (
    PRICE_KEY,
    change_type,
    version_order,
    with_previous_version,
)
from fareloom.operators.grouping import OrderedRows, last_per_key
from fareloom.sources.scratch import materialize

_VERSION_PAIR_COLUMNS = ("row_id", "hub", "effective_date", "previous_row_id")


def _steps(versions: DataFrame) -> DataFrame:
    """Pair each version with its predecessor, dropping versions that have none."""
    return with_previous_version(versions).dropna(subset="previous_row_id")


def _join_version_contents(version_pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join each version pair to the ``contents`` of both versions; ``is_later`` flags the newer one.

    Spark estimates the size of exploded rows from the compressed source documents, which is far too low.
    The merge hint prevents it from broadcasting them.
    """
    sides = version_pairs.select(
        *_VERSION_PAIR_COLUMNS,
        F.explode(F.array_compact(F.array("previous_row_id", "row_id"))).alias(
            "version"
        )
    )
    joined = sides.join(
        contents.withColumnRenamed("row_id", "version").hint("merge"), "version"
    )
    return joined.withColumn("is_later", F.col("version") == F.col("row_id"))


def _previous_value(column: str) -> Column:
    return F.when(~F.col("is_later"), F.col(column))


def _current_value(column: str) -> Column:
    return F.when(F.col("is_later"), F.col(column))


def _list_prices(prices: DataFrame) -> DataFrame:
    return prices.selectExpr(
        "row_id", "'PRICE' AS attribute", *PRICE_KEY, "amount AS value"
    ).dropna()


def _diff_values(version_pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Return values that differ within each version pair, taking the maximum when a version repeats a key."""
    return (
        _join_version_contents(version_pairs, values)
        .groupBy(
            "hub",
            "row_id",
            "effective_date",
            "item_name",
            "attribute",
            "currency",
            "billing_period",
        )
        .agg(
            F.max(_previous_value("value")).alias("previous_value"),
            F.max(_current_value("value")).alias("current_value"),
        )
        .filter(~F.col("previous_value").eqNullSafe(F.col("current_value")))
    )


def catalog_change_feed(
    versions: DataFrame, items: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return every list price and quota added, removed or changed by a version."""
    quotas = items.selectExpr(
        "row_id", "'QUOTA' AS attribute", "item_name", "quota_limit AS value"
    )
    values = _list_prices(prices).unionByName(quotas.dropna(), allowMissingColumns=True)
    changes = _diff_values(
        _steps(versions),
        values.withColumn("value", F.col("value").cast("decimal(21,2)")),
    )
    return changes.withColumn(
        "change_type", change_type(F.col("previous_value"), F.col("current_value"))
    )


def price_changes(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return list price changes that have an effective date, excluding additions and removals."""
    changes = (
        _diff_values(_steps(versions), _list_prices(prices)).drop("attribute").dropna()
    )
    return changes.withColumnsRenamed(
        {"previous_value": "previous_price", "current_value": "current_price"}
    )


def catalog_price_history(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each list price with its validity interval: ``valid_from`` inclusive, ``valid_to`` exclusive.

    When versions share an effective date, only the latest takes effect.
    """
    effective_versions = last_per_key(
        versions.dropna(subset="effective_date"),
        ["hub", "effective_date"],
        version_order(),
    )
    changes = _diff_values(
        with_previous_version(effective_versions), _list_prices(prices)
    )
    key = ("hub", *PRICE_KEY)
    interval_starts = changes.selectExpr(
        *key, "effective_date AS valid_from", "current_value AS list_price"
    )
    intervals = (
        OrderedRows.of(interval_starts, key, F.col("valid_from"))
        .with_next("valid_to", F.col("valid_from"))
        .rows
    )
    return intervals.dropna(subset="list_price").select(
        *key, "valid_from", "valid_to", "list_price"
    )


def catalog_rule_changes(documents: DataFrame) -> DataFrame:
    """Diff the top-level fields, including undeclared ones, of plans present in two consecutive versions."""
    versions, plans = materialize_versions_and_items(
        documents, canonical_json(F.col("item")).alias("plan")
    )
    named_plans = plans.dropna(subset="item_name").select(
        "row_id", "item_name", "item_position", "plan"
    )
    changed_plans = (
        _join_version_contents(_steps(versions), named_plans)
        .groupBy("row_id", "hub", "item_name")
        .agg(
            F.min_by("plan", _previous_value("item_position")).alias("earlier"),
            F.min_by("plan", _current_value("item_position")).alias("later"),
        )
        .filter(F.col("earlier") != F.col("later"))
    )
    earlier, later = (
        F.parse_json(plan).cast("map<string,variant>") for plan in ("earlier", "later")
    )
    change_types = F.map_zip_with(
        earlier,
        later,
        lambda _, old, new: change_type(canonical_json(old), canonical_json(new)),
    )
    fields = changed_plans.select(
        "hub",
        "row_id",
        "item_name",
        F.explode(change_types).alias("field_name", "change_type"),
    )
    return fields.filter(F.col("change_type") != "UNCHANGED")


def catalog_schema_drift(documents: DataFrame) -> DataFrame:
    """Return the JSON paths, at any depth, added or removed by each version."""
    paths = member_paths(canonical_json(F.col("document"))).alias("paths")
    versions = materialize(documents.select(*VERSION_COLUMNS, paths))
    pairs = (
        _join_version_contents(_steps(versions), versions.select("row_id", "paths"))
        .groupBy(*_VERSION_PAIR_COLUMNS)
        .agg(
            F.max(_previous_value("paths")).alias("earlier"),
            F.max(_current_value("paths")).alias("later"),
        )
        .withColumns(
            {
                "added": F.array_except("later", "earlier"),
                "removed": F.array_except("earlier", "later"),
            }
        )
    )
    drift = pairs.select(
        "*", F.posexplode(F.concat("added", "removed")).alias("position", "json_path")
    )
    drift_type = F.when(F.col("position") < F.size("added"), "ADDED").otherwise(
        "REMOVED"
    )
    return drift.select(
        "hub", "row_id", "previous_row_id", "json_path", drift_type.alias("change_type")
    )
