"""Warehouse-level queries for source registration, full refresh and data quality."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.bookings.dimensions import booking_dimension
from fareloom.operators.bookings.segments import SEGMENT_KEY_COLUMNS
from fareloom.operators.catalog.staging import catalog_items, catalog_prices
from fareloom.operators.frames import union_all
from fareloom.operators.quality import anomalies, audits, checks
from fareloom.operators.revenue.fx import monthly_fx_rates
from fareloom.operators.revenue.recognition import (
    FACT_INPUT_COLUMNS,
    mrr_fact,
    successful_renewals,
    with_billing_period,
)
from fareloom.plans import intake, publishing
from fareloom.plans.build import build_warehouse, write_tables
from fareloom.plans.models import BOOKINGS, REVENUE, STORAGE_COLUMNS
from fareloom.plans.tenant_export import export_tenant_data
from fareloom.queries import inputs
from fareloom.session import run_concurrently
from fareloom.sources import registry
from fareloom.sources.feeds import (
    ALL_FEEDS,
    CATALOGS,
    FX_QUOTES,
    RENEWALS,
    VUELING,
    WAREHOUSE_FEEDS,
)
from fareloom.sources.landing import LandingZone
from fareloom.sources.scratch import materialize, new_scratch_path
from fareloom.sources.store import LandingStore
from fareloom.sources.warehouse import AUDIT, Warehouse


def warehouse_full_refresh(spark: SparkSession, store: str) -> DataFrame:
    """Rebuild all three layers from the six landed feeds and return the build summary."""
    landing_root = inputs.create_landing_root(spark, store, WAREHOUSE_FEEDS)
    return build_warehouse(
        spark, landing_root, new_scratch_path(spark, "warehouse")
    ).summary()


def source_registration(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Register sources as of the cutoff, land later files, and return row counts before and after a refresh."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    source = LandingStore(spark, store)
    before_cutoff = inputs.landed_before(cutoff)
    zone.land_from(source, WAREHOUSE_FEEDS, before_cutoff)
    registry.register_sources(zone)
    counts_before = materialize(
        registry.source_row_counts(spark).withColumnRenamed("row_count", "rows_before")
    )
    zone.land_from(source, WAREHOUSE_FEEDS, ~before_cutoff)
    registry.refresh_sources(spark)
    return counts_before.join(
        registry.source_row_counts(spark).withColumnRenamed("row_count", "rows_after"),
        "source_name",
    )


def warehouse_publish(
    spark: SparkSession, store: str, cutoff: date = inputs.HALF_YEAR_CLOSE
) -> DataFrame:
    """Publish the warehouse to the catalog and compare row counts from another session before and after a reload."""
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    warehouse = Warehouse.temporary(spark)
    source = LandingStore(spark, store)
    before_cutoff = inputs.landed_before(cutoff)
    prefix = f"fareloom_{uuid.uuid4().hex[:12]}"
    zone.land_from(source, WAREHOUSE_FEEDS, before_cutoff)
    initial_build = build_warehouse(
        spark, zone.root, warehouse.root, rules=(), database_prefix=prefix
    )
    summary_before = materialize(
        publishing.summarize_published_objects(publishing.reader_session(spark), prefix)
    )

    zone.land_from(source, WAREHOUSE_FEEDS, ~before_cutoff)
    build_warehouse(spark, zone.root, warehouse.root, rules=(), previous=initial_build)
    publishing.refresh(warehouse, [BOOKINGS, REVENUE], prefix)
    summary_after = materialize(
        publishing.summarize_published_objects(publishing.reader_session(spark), prefix)
    )
    count_columns = summary_before["row_count"].alias("rows_before"), summary_after[
        "row_count"
    ].alias("rows_after")
    comparison = summary_before.join(summary_after, ["object_name", "layer", "kind"])
    return warehouse.table(AUDIT, "published_objects").replace(
        comparison.select(
            "object_name", "layer", "kind", *count_columns, summary_after["mrr_eur"]
        )
    )


def tenant_data_export(spark: SparkSession, store: str) -> DataFrame:
    """Export each tenant's renewals, revenue and catalog prices separately, and return the manifest."""
    prices = catalog_prices(catalog_items(inputs.catalogs(spark, store)))
    revenue_inputs = (
        inputs.events(spark, store),
        inputs.clients(spark, store),
        inputs.monthly_rates(spark, store),
    )
    return export_tenant_data(
        new_scratch_path(spark, "export"), *revenue_inputs, prices
    ).drop("folder")


def landing_inventory(spark: SparkSession, store: str) -> DataFrame:
    """Restore the document feeds to their original paths and publish an inventory of files and sizes."""
    source = LandingStore(spark, store)
    zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    documents = union_all(
        source.read(feed).withColumn("feed", F.lit(feed.name))
        for feed in (VUELING, CATALOGS)
    )
    restored_files = zone.restore(documents, "feed")
    inventory = (
        zone.inventory()
        .drop("feed")
        .join(restored_files.select("file_path", "feed"), "file_path", "left")
    )
    inventory.createOrReplaceTempView("landing_inventory")
    return inventory.select("feed", "file_path", "size_bytes")


def feed_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Quarantine landed records that cannot be staged and list them with their rejection reasons."""
    validation_results = {
        feed: intake.screen(feed, LandingStore(spark, store).read(feed))
        for feed in ALL_FEEDS
    }
    return intake.write_quarantine(
        Warehouse.temporary(spark), validation_results
    ).select("feed", "row_id", "reason")


def warehouse_profile(spark: SparkSession, store: str) -> DataFrame:
    """Write the six tables and profile their columns, data types, row counts and nulls."""
    staged_feeds = {
        feed: inputs.load_staged_feed(spark, store, feed) for feed in WAREHOUSE_FEEDS
    }
    tables = write_tables(Warehouse.temporary(spark), staged_feeds, [BOOKINGS, REVENUE])
    return checks.profile_tables(
        {name: df.drop(*STORAGE_COLUMNS) for name, df in tables.items()}
    )


def warehouse_quality_report(spark: SparkSession, store: str) -> DataFrame:
    """Run all declared data quality checks on the models and return the results."""
    staging_dfs = {
        "stg_bookings": inputs.bookings(spark, store).select(
            *SEGMENT_KEY_COLUMNS, "booking_created_at"
        ),
        "stg_subscription_events": inputs.events(spark, store).select(
            "event_id", "event_name", *FACT_INPUT_COLUMNS
        ),
        "stg_clients": inputs.clients(spark, store),
        "stg_fx_rates": inputs.daily_rates(spark, store),
    }
    tables = dict(
        zip(
            staging_dfs,
            run_concurrently(
                spark, [partial(materialize, df) for df in staging_dfs.values()]
            ),
        )
    )
    tables["dim_bookings"] = booking_dimension(tables["stg_bookings"])
    tables["stg_fx_rates_monthly"] = monthly_fx_rates(tables["stg_fx_rates"])
    return checks.quality_report(tables | REVENUE.views(tables))


def quality_null_rows(spark: SparkSession, store: str) -> DataFrame:
    """Return not-null violations in row-level models, each traced to its landed source record."""
    events = materialize(
        inputs.events(spark, store).select("event_id", *FACT_INPUT_COLUMNS)
    )
    rates = inputs.daily_rates(spark, store)
    fact = mrr_fact(events, inputs.clients(spark, store), monthly_fx_rates(rates))
    feed_names = {system: feed.name for feed, system in intake.SOURCE_SYSTEMS.items()}
    bookings = inputs.bookings(spark, store).withColumn("feed", F.col("source_system"))
    return checks.null_rows(
        {
            "stg_bookings": bookings.replace(feed_names, subset=["feed"]),
            "stg_fx_rates": rates.withColumn("feed", F.lit(FX_QUOTES.name)),
            "stg_subscription_events": events.withColumn("feed", F.lit(RENEWALS.name)),
            "fct_mrr_alloc": fact.withColumn("feed", F.lit(RENEWALS.name)),
        }
    )


def quality_duplicate_keys(spark: SparkSession, store: str) -> DataFrame:
    """Return the duplicate keys that fail uniqueness checks."""
    clients = inputs.clients(spark, store)
    return checks.duplicate_keys(
        {
            "stg_clients": clients,
            "dim_client": clients,
            "stg_subscription_events": inputs.events(spark, store),
            "dim_bookings": booking_dimension(inputs.bookings(spark, store)),
        }
    )


def quality_unaccepted_values(spark: SparkSession, store: str) -> DataFrame:
    """Return the values that fail accepted-values checks, with their counts."""
    event_columns = (
        "event_name",
        "is_success",
        "client_code",
        "billing_period_hint",
        "quota_from_date",
        "quota_to_date",
    )
    events = materialize(inputs.events(spark, store).select(*event_columns))
    clients = inputs.clients(spark, store)
    fact = with_billing_period(successful_renewals(events, clients))
    return checks.unaccepted_values(
        {
            "stg_clients": clients,
            "stg_subscription_events": events,
            "fct_mrr_alloc": fact,
        }
    )


def catalog_quality_report(spark: SparkSession, store: str) -> DataFrame:
    """Check each hub's catalog for missing names, duplicate plans and invalid currency codes."""
    return checks.catalog_quality_report(*inputs.catalog_tables(spark, store))


def fx_coverage_gaps(spark: SparkSession, store: str) -> DataFrame:
    """Find missing exchange rates that cause revenue to be silently underreported."""
    return audits.fx_coverage_gaps(
        inputs.fact(spark, store), inputs.monthly_rates(spark, store)
    )


def renewal_reconciliation(spark: SparkSession, store: str) -> DataFrame:
    """Reconcile landed renewal records from source files to the MRR fact, by sender and month."""
    validation_results = intake.screen(
        RENEWALS, LandingStore(spark, store).read(RENEWALS)
    )
    validation_results = materialize(
        validation_results.select(
            "sender", "landed_at", "reason", "event_id", *FACT_INPUT_COLUMNS
        )
    )
    return audits.renewal_reconciliation(
        validation_results,
        inputs.clients(spark, store),
        inputs.monthly_rates(spark, store),
    )


def feed_freshness(spark: SparkSession, store: str) -> DataFrame:
    """Measure event arrival lag per tenant to help decide when a month can be closed."""
    return audits.feed_freshness(inputs.events(spark, store))


def fx_rate_outliers(spark: SparkSession, store: str) -> DataFrame:
    """Detect exchange rate outliers relative to neighbouring days and flag those used as the monthly rate."""
    return anomalies.fx_rate_outliers(inputs.daily_rates(spark, store))


def event_conflicts(spark: SparkSession, store: str) -> DataFrame:
    """Find event IDs with conflicting duplicates that deduplication must resolve."""
    return anomalies.event_conflicts(inputs.events(spark, store))


def tenant_config_issues(spark: SparkSession, store: str) -> DataFrame:
    """Report tenants whose settings drop, double-count or misdate revenue, with the affected renewals."""
    events = inputs.events(spark, store)
    clients = inputs.clients(spark, store)
    return anomalies.tenant_config_issues(
        events, clients, inputs.daily_rates(spark, store)
    )
