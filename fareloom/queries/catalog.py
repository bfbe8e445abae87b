"""Catalog models, change reports and price audits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.catalog import changes, polls, pricing, versions
from fareloom.operators.catalog.staging import (
    catalog_items,
    catalog_prices,
    catalog_sizes,
    catalog_versions,
)
from fareloom.plans.build import build_catalog
from fareloom.plans.catalog_archive import CatalogArchive
from fareloom.plans.catalog_tiers import CatalogTiers
from fareloom.queries import inputs
from fareloom.sources.feeds import CATALOGS
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.store import LandingStore
from fareloom.sources.warehouse import ANALYTICS, Warehouse


def catalog_capture(spark: SparkSession, store: str) -> DataFrame:
    """Archive the polled snapshots, deduplicated by content, and return the archived versions."""
    archive = CatalogArchive(spark, new_scratch_path(spark, "landing"))
    archive.capture(LandingStore(spark, store).polls(), "backfill")
    return archive.versions()


def catalog_build(spark: SparkSession, store: str) -> DataFrame:
    """Run the catalog job on the landed archive and compare the prices of each hub's two latest versions."""
    landing_root = inputs.create_landing_root(spark, store, [CATALOGS])
    return build_catalog(
        spark, landing_root, new_scratch_path(spark, "warehouse")
    ).models["catalog_diff"]


def _restore_archive(spark: SparkSession, store: str) -> tuple[LandingZone, DataFrame]:
    """Restore archived files to their paths in a scratch landing zone; return it with a manifest of hubs and row IDs."""
    landing_zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    return landing_zone, landing_zone.restore(
        LandingStore(spark, store).read(CATALOGS)
    ).select("file_path", "hub", "row_id")


def catalog_archive_range(
    spark: SparkSession,
    store: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 6, 30),
) -> DataFrame:
    """List the valid documents in an effective date range, reading only the matching date partitions."""
    landing_zone, manifest = _restore_archive(spark, store)
    return catalog_sizes(
        landing_zone.read_effective(CATALOGS, first, last)
        .drop("hub", "row_id")
        .join(manifest, "file_path")
    )


def catalog_cold_storage(spark: SparkSession, store: str) -> DataFrame:
    """Move all but each hub's two latest versions to compressed cold storage, and read every file back."""
    landing_zone, manifest = _restore_archive(spark, store)
    tiers = CatalogTiers(spark, landing_zone.root)
    tiers.cool(manifest)
    return tiers.audit()


def stg_catalog_versions(spark: SparkSession, store: str) -> DataFrame:
    """Return every archived document with its content hash, effective date and detection time."""
    return catalog_versions(inputs.catalogs(spark, store))


def stg_catalog_items(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per catalog version and plan, with its phases serialized as JSON."""
    return catalog_items(inputs.catalogs(spark, store)).withColumn(
        "phases", F.to_json("phases")
    )


def stg_catalog_prices(spark: SparkSession, store: str) -> DataFrame:
    """Return one row per catalog version, plan, phase and price."""
    return catalog_prices(catalog_items(inputs.catalogs(spark, store)))


def catalog_current(spark: SparkSession, store: str) -> DataFrame:
    """Return the current catalog version of each hub."""
    return versions.catalog_current(stg_catalog_versions(spark, store))


def dim_plan(spark: SparkSession, store: str) -> DataFrame:
    """Write the plan dimension: every plan ever offered, with its latest attributes and its product."""
    plans = versions.plan_dimension(inputs.catalogs(spark, store))
    return Warehouse.temporary(spark).write_table(ANALYTICS, "dim_plan", plans)


def catalog_schema_drift(spark: SparkSession, store: str) -> DataFrame:
    """Detect JSON fields, at any depth, that are added or removed between consecutive versions."""
    return changes.catalog_schema_drift(inputs.catalogs(spark, store))


def catalog_rule_changes(spark: SparkSession, store: str) -> DataFrame:
    """Detect plan fields that change between versions, including undeclared business rules."""
    return changes.catalog_rule_changes(inputs.catalogs(spark, store))


def catalog_change_feed(spark: SparkSession, store: str) -> DataFrame:
    """Return every price and quota change between consecutive versions, for change alerts."""
    return changes.catalog_change_feed(*inputs.catalog_tables(spark, store))


def catalog_price_history(spark: SparkSession, store: str) -> DataFrame:
    """Write each plan's list prices as validity intervals, for point-in-time lookups."""
    catalog = inputs.catalog_tables(spark, store)
    history = changes.catalog_price_history(catalog.versions, catalog.prices)
    return Warehouse.temporary(spark).write_table(
        ANALYTICS, "catalog_price_history", history
    )


def catalog_activation_log(spark: SparkSession, store: str) -> DataFrame:
    """Return when each catalog version was active, exposing rollbacks and versions missing from the archive."""
    landing_store = LandingStore(spark, store)
    return polls.catalog_activation_log(
        landing_store.polls(), landing_store.read(CATALOGS)
    )


def renewal_price_audit(spark: SparkSession, store: str) -> DataFrame:
    """Compare each charge with the list price in effect when it was made."""
    return pricing.renewal_price_audit(
        *inputs.charges_and_price_report(spark, store, changes.catalog_price_history)
    )


def price_change_exposure(spark: SparkSession, store: str) -> DataFrame:
    """Return each price change with the subscribers on that plan and the billing impact if all renew."""
    return pricing.price_change_exposure(
        *inputs.charges_and_price_report(spark, store, changes.price_changes)
    )
