"""Flatten catalog documents into version, item and price rows. Documents use VARIANT, so their schemas may vary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.functions.documents import (
    allow_duplicate_json_keys,
    canonical_json,
    parse_json_variant,
    string_fields_schema,
)
from fareloom.functions.expressions import built_once
from fareloom.functions.parsing import (
    is_unparseable,
    parse_boolean,
    parse_decimal,
    parse_integer,
    parse_iso_time,
)
from fareloom.operators.screening import RecordValidator, accepted
from fareloom.sources.scratch import materialize

VERSION_COLUMNS = (
    "row_id",
    "hub",
    "catalog_type",
    "effective_date",
    "catalog_hash",
    "filename",
    "detected_ts",
)

_PHASES_SCHEMA = "array<struct<billingPeriod: string, recurringPrice: struct<prices: array<string>>>>"


@built_once
def _catalog_validator() -> RecordValidator:
    raw_date = F.col("_header.effectiveDate")
    effective_date = parse_iso_time(raw_date)
    return RecordValidator(
        "payload",
        steps=[
            {"document": parse_json_variant(F.col("payload"))},
            {
                "_header": F.try_variant_get(
                    "document", "$", string_fields_schema("type", "effectiveDate")
                )
            },
        ],
        values={
            "document": F.col("document"),
            "catalog_type": F.col("_header.type"),
            "effective_date": effective_date,
        },
        bad_json=F.isnull("_header"),
        bad_values=[is_unparseable(raw_date, effective_date)],
    )


def screen_catalogs(records: DataFrame) -> DataFrame:
    """Validate archived or polled catalogs: each must be a JSON object whose effective date, if present, parses."""
    allow_duplicate_json_keys(records.sparkSession)
    return _catalog_validator().apply(records)


def parse_detection_time(path: Column) -> Column:
    """Parse the timestamp in a path's first ``ts=`` directory, or return null if absent. Colons may be URL-encoded."""
    return parse_iso_time(
        F.replace(F.regexp_extract(path, "ts=([^/]*)/", 1), F.lit("%3A"), F.lit(":"))
    )


def versioned_documents(screened: DataFrame) -> DataFrame:
    """Return the version columns and parsed ``document`` for archive files that passed validation."""
    with_metadata = accepted(screened).withColumns(
        {
            "catalog_hash": F.md5(canonical_json(F.col("document"))),
            "filename": F.col("file_path"),
            "detected_ts": parse_detection_time(F.col("file_path")),
        }
    )
    return with_metadata.select(*VERSION_COLUMNS, "document")


def catalog_documents(archive_files: DataFrame) -> DataFrame:
    """Return one parsed row per valid archive file, without deduplicating documents."""
    return versioned_documents(screen_catalogs(archive_files))


def catalog_versions(documents: DataFrame) -> DataFrame:
    """Select each document's type, effective date, content hash, file name and detection time."""
    return documents.select(*VERSION_COLUMNS)


def _item_text(path: str) -> Column:
    return F.try_variant_get("item", f"$.{path}", "string")


def _with_items(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per ``item`` with typed attributes. A document without items gets one null item."""
    items = F.try_variant_get("document", "$.items", "array<variant>")
    exploded_items = F.posexplode_outer(items).alias("item_position", "item")
    phases = F.try_variant_get("item", "$.phases", "variant")
    return documents.select("*", exploded_items).withColumns(
        {
            "item_position": F.col("item_position") + 1,
            "item_name": _item_text("name"),
            "item_pretty_name": _item_text("prettyName"),
            "visible": parse_boolean(_item_text("visible")),
            "product_code": _item_text("product"),
            "price_list": _item_text("priceList"),
            "quota_limit": parse_integer(_item_text("quota.limit")),
            "phases": F.when(~F.is_variant_null(phases), phases),
        }
    )


def materialize_versions_and_items(
    documents: DataFrame, *item_columns: str | Column
) -> tuple[DataFrame, DataFrame]:
    """Materialize versions and items from a single parse. Items include their name, position and ``item_columns``."""
    materialized = materialize(
        _with_items(documents).select(
            *VERSION_COLUMNS, "item_position", "item_name", *item_columns
        )
    )
    versions = catalog_versions(
        materialized.filter("item_position IS NULL OR item_position = 1")
    )
    return versions, materialized.filter("item_position > 0")


def catalog_items(documents: DataFrame) -> DataFrame:
    """Return one row per version and plan, including unnamed and duplicate plans. ``phases`` stays nested."""
    items = _with_items(documents).filter("item_position > 0")
    return items.select(
        "row_id",
        "item_position",
        "hub",
        "catalog_hash",
        "item_name",
        "item_pretty_name",
        "visible",
        "product_code",
        "price_list",
        "quota_limit",
        "phases",
    )


def catalog_prices(items: DataFrame) -> DataFrame:
    """Return one row per plan, phase and price (e.g. ``USD 79.50``). Unparseable amounts become null."""
    item_columns = ("row_id", "hub", "catalog_hash", "item_name")
    price_parts = F.split("price", " ", 3)
    return (
        items.select(
            *item_columns, F.inline(F.try_variant_get("phases", "$", _PHASES_SCHEMA))
        )
        .withColumn("price", F.explode("recurringPrice.prices"))
        .select(
            *item_columns,
            F.col("billingPeriod").alias("billing_period"),
            F.get(price_parts, 0).alias("currency"),
            parse_decimal(F.get(price_parts, 1), 2).alias("amount"),
        )
    )


def catalog_sizes(archive_files: DataFrame) -> DataFrame:
    """Count the ``items`` and ``prices`` in each valid archive file. The input must have a ``folder_date`` column."""
    items = F.coalesce(
        F.try_variant_get("document", "$.items", "array<variant>"), F.array()
    )
    phases = F.flatten(
        F.array_compact(
            F.transform(
                items, lambda item: F.try_variant_get(item, "$.phases", _PHASES_SCHEMA)
            )
        )
    )
    prices = F.flatten(F.array_compact(phases["recurringPrice"]["prices"]))
    return accepted(screen_catalogs(archive_files)).select(
        F.col("file_path").alias("filename"),
        "hub",
        "folder_date",
        "catalog_type",
        "effective_date",
        parse_detection_time(F.col("file_path")).alias("detected_ts"),
        F.size(items).cast("bigint").alias("items"),
        F.size(prices).cast("bigint").alias("prices"),
    )
