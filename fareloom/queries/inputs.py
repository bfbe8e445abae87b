"""Staged input DataFrames for queries, derived on demand from a landing store."""

from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.dates import timestamp_ntz_lit
from fareloom.operators.bookings.segments import current_segments
from fareloom.operators.bookings.staging import standardize_bookings
from fareloom.operators.catalog.pricing import PLAN_COLUMNS
from fareloom.operators.catalog.staging import (
    catalog_prices,
    materialize_versions_and_items,
)
from fareloom.operators.revenue import recognition
from fareloom.operators.revenue.fx import monthly_fx_rates
from fareloom.operators.revenue.staging import stage_clients
from fareloom.plans import intake
from fareloom.session import run_concurrently
from fareloom.sources.feeds import (
    BOOKING_FEEDS,
    CATALOGS,
    FX_QUOTES,
    RENEWALS,
    TENANTS,
    Feed,
)
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import materialize, new_scratch_path
from fareloom.sources.store import LandingStore

# End of H1 2025: the default cutoff between the initial load and incremental loads.
HALF_YEAR_CLOSE = date(2025, 7, 1)


def landed_before(cutoff: date) -> Column:
    """Return a predicate matching records that landed before the start of the cutoff date."""
    return F.col("landed_at") < timestamp_ntz_lit(cutoff)


def create_landing_root(spark: SparkSession, store: str, feeds: Iterable[Feed]) -> str:
    """Write the feeds to a new landing zone as their original source files and return its root path."""
    landing_zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    landing_zone.land_from(LandingStore(spark, store), feeds)
    return landing_zone.root


def load_staged_feed(spark: SparkSession, store: str, feed: Feed) -> DataFrame:
    """Return the staged rows for the given feed."""
    return intake.stage_feed(LandingStore(spark, store), feed)


def bookings(
    spark: SparkSession, store: str, feeds: Iterable[Feed] = BOOKING_FEEDS
) -> DataFrame:
    """Return booking records in the unified schema, before standardization."""
    return intake.booking_records(LandingStore(spark, store), feeds)


def standardized_bookings(
    spark: SparkSession, store: str, feeds: Iterable[Feed] = BOOKING_FEEDS
) -> DataFrame:
    """Return booking records with standardized text columns."""
    return standardize_bookings(bookings(spark, store, feeds))


def segments(
    spark: SparkSession, store: str, feeds: Iterable[Feed] = BOOKING_FEEDS
) -> DataFrame:
    """Return the latest state of each flight segment."""
    return current_segments(standardized_bookings(spark, store, feeds))


def events(spark: SparkSession, store: str) -> DataFrame:
    """Return staged renewal events, including duplicate deliveries."""
    return load_staged_feed(spark, store, RENEWALS)


def clients(spark: SparkSession, store: str) -> DataFrame:
    """Return staged tenant settings."""
    return stage_clients(LandingStore(spark, store).read(TENANTS))


def daily_rates(spark: SparkSession, store: str) -> DataFrame:
    """Return staged daily exchange rates."""
    return load_staged_feed(spark, store, FX_QUOTES)


def monthly_rates(spark: SparkSession, store: str) -> DataFrame:
    """Return the closing exchange rate for each currency and month."""
    return monthly_fx_rates(daily_rates(spark, store))


def renewals(spark: SparkSession, store: str) -> DataFrame:
    """Return successful renewals with their recognition month and monthly amount."""
    return recognition.recognized_renewals(events(spark, store), clients(spark, store))


def fact(spark: SparkSession, store: str) -> DataFrame:
    """Return the MRR fact table."""
    return recognition.mrr_fact(
        events(spark, store), clients(spark, store), monthly_rates(spark, store)
    )


def charges(spark: SparkSession, store: str, *extra_columns: str) -> DataFrame:
    """Return deduplicated charges, materialized for reuse."""
    return materialize(
        recognition.charges(events(spark, store), clients(spark, store), *extra_columns)
    )


def catalogs(spark: SparkSession, store: str) -> DataFrame:
    """Return the valid documents in the catalog archive."""
    return load_staged_feed(spark, store, CATALOGS)


class CatalogTables(NamedTuple):
    """The version, item and price tables derived from the catalog archive."""

    versions: DataFrame
    items: DataFrame
    prices: DataFrame


def catalog_tables(spark: SparkSession, store: str) -> CatalogTables:
    """Return catalog versions, items and prices, parsing the archive only once."""
    versions, items = materialize_versions_and_items(
        catalogs(spark, store), "quota_limit", "phases"
    )
    return CatalogTables(versions, items, catalog_prices(items))


def charges_and_price_report(
    spark: SparkSession,
    store: str,
    build_price_report: Callable[[DataFrame, DataFrame], DataFrame],
) -> list[DataFrame]:
    """Concurrently materialize charges with plan columns and a report built from catalog versions and prices."""
    catalog = catalog_tables(spark, store)
    return run_concurrently(
        spark,
        [
            lambda: charges(spark, store, *PLAN_COLUMNS),
            lambda: materialize(build_price_report(catalog.versions, catalog.prices)),
        ],
    )
