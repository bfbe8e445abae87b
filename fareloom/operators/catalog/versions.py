"""Catalog version ordering per hub, and views of the latest versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareloom.functions.documents import string_fields_schema
from fareloom.operators.catalog.staging import (
    VERSION_COLUMNS,
    materialize_versions_and_items,
)
from fareloom.operators.grouping import OrderedRows, repartition_without_coalescing

PRICE_KEY = ("item_name", "currency", "billing_period")


def version_order() -> Column:
    """Build the version sort key: effective date, detection time, then row ID. Null times sort as the latest."""
    return F.struct(
        F.col("effective_date").isNull().alias("undated"),
        "effective_date",
        F.col("detected_ts").isNull().alias("undetected"),
        "detected_ts",
        "row_id",
    )


def change_type(previous: Column, current: Column) -> Column:
    """Classify a value as REMOVED, ADDED, CHANGED or UNCHANGED, treating null as absent."""
    return (
        F.when(current.isNull(), "REMOVED")
        .when(previous.isNull(), "ADDED")
        .when(previous != current, "CHANGED")
        .otherwise("UNCHANGED")
    )


def with_previous_version(versions: DataFrame) -> DataFrame:
    """Link each version to its hub's preceding version through ``previous_row_id``, which is null for the first."""
    version_keys = versions.select("hub", "row_id", "effective_date", "detected_ts")
    return (
        OrderedRows.of(version_keys, ["hub"], version_order())
        .with_previous("previous_row_id", F.col("row_id"))
        .rows
    )


def latest_versions(versions: DataFrame, limit: int) -> DataFrame:
    """Return each hub's latest versions, ranked by ``rn``. Spark applies the limit before the shuffle for any hub size."""
    rank = F.row_number().over(
        Window.partitionBy("hub").orderBy(version_order().desc())
    )
    return versions.withColumn("rn", rank).filter(F.col("rn") <= limit)


def catalog_current(versions: DataFrame) -> DataFrame:
    """Return each hub's latest version, even if its effective date is in the future."""
    return latest_versions(versions, 1).select(
        "hub", *(name for name in VERSION_COLUMNS if name != "hub"), "rn"
    )


def catalog_diff(versions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare prices between each hub's two latest versions.

    Prices are joined by content hash, so a document stored twice contributes them twice. A price with
    a null in its join key never matches, and an unparseable current price is reported as REMOVED.

    Duplicate prices are aggregated into counts before the join. The previous side's duplicates are then
    exploded and repartitioned across all tasks, each of which explodes the current side's duplicates.
    """
    content_keys = ["hub", "catalog_hash"]
    join_keys = ["hub", *PRICE_KEY]
    price_counts = (
        prices.join(
            latest_versions(versions, 2).select(*content_keys, "rn"), content_keys
        )
        .groupBy("rn", *join_keys, "amount")
        .count()
    )

    def select_version(rank: int, prefix: str) -> DataFrame:
        return (
            price_counts.filter(F.col("rn") == rank)
            .drop("rn")
            .toDF(*join_keys, f"{prefix}_amount", f"{prefix}_copies")
        )

    def replicate(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumn(
            "copy", F.explode_outer(F.sequence(F.lit(1), f"{prefix}_copies"))
        )

    joined = select_version(2, "previous").join(
        select_version(1, "current"), join_keys, "full"
    )
    pairs = replicate(
        repartition_without_coalescing(
            replicate(joined, "previous"), *join_keys, "copy"
        ),
        "current",
    )
    amounts = F.col("previous_amount"), F.col("current_amount")
    return pairs.select(
        *join_keys, *amounts, change_type(*amounts).alias("change_type")
    )


def price_listing(
    versions: DataFrame, items: DataFrame, prices: DataFrame
) -> DataFrame:
    """List every price with its version, including the version's ``items`` count and ``is_current`` flag.

    A version without prices produces one row with null price columns.
    """
    current_versions = catalog_current(versions).select(
        "row_id", F.lit(True).alias("is_current")
    )
    return (
        versions.select("row_id", "hub", "effective_date", "detected_ts")
        .join(current_versions, "row_id", "left")
        .join(
            items.groupBy("row_id").agg(F.count("*").alias("items")), "row_id", "left"
        )
        .fillna({"is_current": False, "items": 0})
        .join(
            prices.select(
                "row_id", "item_name", "billing_period", "currency", "amount"
            ),
            "row_id",
            "left",
        )
    )


def plan_dimension(documents: DataFrame) -> DataFrame:
    """Return every plan a hub has offered, with attributes and product from the latest version containing it."""
    product_schema = (
        f"array<{string_fields_schema('name', 'category', 'network', 'tripType')}>"
    )
    with_products = documents.withColumn(
        "products", F.try_variant_get("document", "$.products", product_schema)
    )
    product = F.get(
        F.filter(
            "products", lambda candidate: candidate["name"] == F.col("product_code")
        ),
        0,
    )
    plan_attributes = F.struct(
        "item_pretty_name",
        "visible",
        "product_code",
        "quota_limit",
        product["category"].alias("category"),
        product["network"].alias("network"),
        product["tripType"].alias("trip_type"),
    )
    versions, items = materialize_versions_and_items(
        with_products, plan_attributes.alias("plan")
    )
    sort_key = F.struct(version_order(), -F.col("item_position"))
    current_versions = catalog_current(versions).select(
        "row_id", F.lit(True).alias("is_current")
    )
    plans = (
        items.dropna(subset="item_name")
        .groupBy("hub", "item_name")
        .agg(
            F.max_by(F.struct("row_id", "plan"), sort_key).alias("last"),
            F.count_distinct("row_id").alias("versions"),
            F.min("effective_date").alias("first_effective_date"),
        )
    )
    return (
        plans.join(current_versions, F.col("last.row_id") == F.col("row_id"), "left")
        .select(
            "hub",
            "item_name",
            "last.plan.*",
            "versions",
            "first_effective_date",
            "is_current",
        )
        .fillna({"is_current": False})
    )
