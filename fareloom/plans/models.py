"""Warehouse model definitions: the tables, views and layers of each subject area."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from fareloom.functions.dates import truncate_to_month
from fareloom.operators.bookings.dimensions import booking_dimension
from fareloom.operators.bookings.staging import unify_bookings
from fareloom.operators.bookings.traffic import route_summary
from fareloom.operators.catalog.staging import (
    catalog_items,
    catalog_prices,
    catalog_versions,
)
from fareloom.operators.catalog.versions import catalog_current, catalog_diff
from fareloom.operators.revenue.fx import monthly_fx_rates
from fareloom.operators.revenue.recognition import mrr_fact
from fareloom.operators.revenue.reports import (
    consolidated_monthly_mrr,
    tenant_monthly_mrr,
)
from fareloom.operators.revenue.staging import (
    CLIENT_COLUMNS,
    EVENT_COLUMNS,
    RATE_COLUMNS,
)
from fareloom.session import run_concurrently
from fareloom.sources.feeds import (
    BOOKING_FEEDS,
    CATALOGS,
    FX_QUOTES,
    RENEWALS,
    REVENUE_FEEDS,
    TENANTS,
    Feed,
)
from fareloom.sources.warehouse import ANALYTICS, STAGING, Warehouse

StagedFeeds = Mapping[Feed, DataFrame]
Models = dict[str, DataFrame]

# The raw layer: views that parse the booking feeds in place.
RAW_VIEWS = dict(zip(BOOKING_FEEDS, ("amadeus_flat", "sabre_flat", "vueling_flat")))

# Columns that stored tables add to the feed schema: the load timestamp and the month partition columns.
STORAGE_COLUMNS = ("loaded_at", "departure_month", "event_month")


class SubjectArea(NamedTuple):
    """A part of the warehouse that can be built independently. Its views belong to the analytics layer."""

    name: str
    feeds: tuple[Feed, ...]
    table_layers: dict[str, str]
    write_tables: Callable[[Warehouse, StagedFeeds], Models]
    views: Callable[[Models], Models]


def booking_table(staged: StagedFeeds) -> DataFrame:
    """Build the ``stg_bookings`` DataFrame."""
    bookings = unify_bookings(*(staged[feed] for feed in BOOKING_FEEDS))
    return bookings.withColumn("departure_month", truncate_to_month("departure_date"))


def event_table(events: DataFrame) -> DataFrame:
    """Build the ``stg_subscription_events`` DataFrame."""
    return events.select(
        *EVENT_COLUMNS, truncate_to_month("event_ts_utc").alias("event_month")
    )


def write_bookings(warehouse: Warehouse, staged: StagedFeeds) -> DataFrame:
    """Overwrite ``stg_bookings``."""
    return warehouse.write_table(STAGING, "stg_bookings", booking_table(staged))


def write_booking_dimension(warehouse: Warehouse, bookings: DataFrame) -> DataFrame:
    """Overwrite ``dim_bookings``."""
    return warehouse.write_table(ANALYTICS, "dim_bookings", booking_dimension(bookings))


def write_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite ``stg_subscription_events``."""
    return warehouse.write_table(
        STAGING, "stg_subscription_events", event_table(events)
    )


def write_clients(warehouse: Warehouse, clients: DataFrame) -> DataFrame:
    """Overwrite ``stg_clients``."""
    return warehouse.write_table(
        STAGING, "stg_clients", clients.select(*CLIENT_COLUMNS)
    )


def write_daily_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Overwrite ``stg_fx_rates``."""
    return warehouse.write_table(STAGING, "stg_fx_rates", rates.select(*RATE_COLUMNS))


def write_monthly_rates(warehouse: Warehouse, rates: DataFrame) -> DataFrame:
    """Overwrite ``stg_fx_rates_monthly`` from the daily rates."""
    return warehouse.write_table(
        STAGING, "stg_fx_rates_monthly", monthly_fx_rates(rates)
    )


def _write_booking_tables(warehouse: Warehouse, staged: StagedFeeds) -> Models:
    bookings = write_bookings(warehouse, staged)
    return {
        "stg_bookings": bookings,
        "dim_bookings": write_booking_dimension(warehouse, bookings),
    }


def _booking_views(tables: Models) -> Models:
    return {"vw_bookings_summary": route_summary(tables["stg_bookings"])}


def _write_revenue_tables(warehouse: Warehouse, staged: StagedFeeds) -> Models:
    def write_rates() -> Models:
        daily_rates = write_daily_rates(warehouse, staged[FX_QUOTES])
        return {
            "stg_fx_rates": daily_rates,
            "stg_fx_rates_monthly": write_monthly_rates(warehouse, daily_rates),
        }

    events, clients, rate_tables = run_concurrently(
        warehouse.spark,
        [
            lambda: write_events(warehouse, staged[RENEWALS]),
            lambda: write_clients(warehouse, staged[TENANTS]),
            write_rates,
        ],
    )
    return {"stg_subscription_events": events, "stg_clients": clients, **rate_tables}


def _revenue_views(tables: Models) -> Models:
    fact_df = mrr_fact(
        tables["stg_subscription_events"],
        tables["stg_clients"],
        tables["stg_fx_rates_monthly"],
    )
    return {
        "dim_client": tables["stg_clients"],
        "fct_mrr_alloc": fact_df,
        "mart_customer__mrr_monthly": tenant_monthly_mrr(fact_df),
        "mart_internal__mrr_monthly_eur": consolidated_monthly_mrr(fact_df),
    }


def _write_catalog_tables(warehouse: Warehouse, staged: StagedFeeds) -> Models:
    items = warehouse.write_table(
        STAGING, "stg_catalog_items", catalog_items(staged[CATALOGS])
    )
    versions, prices = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.write_table(
                STAGING, "stg_catalog_versions", catalog_versions(staged[CATALOGS])
            ),
            lambda: warehouse.write_table(
                STAGING, "stg_catalog_prices", catalog_prices(items)
            ),
        ],
    )
    return {
        "stg_catalog_versions": versions,
        "stg_catalog_items": items,
        "stg_catalog_prices": prices,
    }


def _catalog_views(tables: Models) -> Models:
    versions = tables["stg_catalog_versions"]
    return {
        "catalog_current": catalog_current(versions),
        "catalog_diff": catalog_diff(versions, tables["stg_catalog_prices"]),
    }


BOOKINGS = SubjectArea(
    name="bookings",
    feeds=BOOKING_FEEDS,
    table_layers={"stg_bookings": STAGING, "dim_bookings": ANALYTICS},
    write_tables=_write_booking_tables,
    views=_booking_views,
)
REVENUE = SubjectArea(
    name="revenue",
    feeds=REVENUE_FEEDS,
    table_layers={
        "stg_subscription_events": STAGING,
        "stg_clients": STAGING,
        "stg_fx_rates": STAGING,
        "stg_fx_rates_monthly": STAGING,
    },
    write_tables=_write_revenue_tables,
    views=_revenue_views,
)
CATALOG = SubjectArea(
    name="catalog",
    feeds=(CATALOGS,),
    table_layers={
        "stg_catalog_versions": STAGING,
        "stg_catalog_items": STAGING,
        "stg_catalog_prices": STAGING,
    },
    write_tables=_write_catalog_tables,
    views=_catalog_views,
)
SUBJECT_AREAS = (BOOKINGS, REVENUE, CATALOG)

# Maps each stored table to its layer.
TABLE_LAYERS = {
    name: layer
    for subject in SUBJECT_AREAS
    for name, layer in subject.table_layers.items()
}
