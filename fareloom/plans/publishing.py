"""Publish the warehouse as persistent catalog objects that any session can query by name without this library.

Each layer is a database named ``<prefix>_<layer>``. The catalog stores views as SQL text, so ``views/`` defines
the eight views as Spark SQL templates. Their patterns and limits are substituted from the operators' constants.
"""

from collections.abc import Sequence
from pathlib import Path
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fareloom.functions import money, parsing
from fareloom.functions.documents import (
    NEXT_NON_INTEGER_PATTERN,
    allow_duplicate_json_keys,
)
from fareloom.operators.bookings.staging import (
    AMADEUS_FIELDS,
    SABRE_FIELDS,
    VUELING_SCHEMA,
)
from fareloom.operators.frames import union_all
from fareloom.plans.models import BOOKINGS, REVENUE, SubjectArea
from fareloom.sources import files
from fareloom.sources.feeds import ALL_FEEDS, Feed, Layout
from fareloom.sources.landing import LandingZone
from fareloom.sources.warehouse import ANALYTICS, RAW, STAGING, Warehouse

# Database for the external tables over landed files, which back the source views.
_LANDING = "landing"

# Spark assumes a 4 MB open cost per file when packing partitions, so by default each task reads only a few documents.
_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_OPEN_COST = "128k"

# Each subject area's views and their layers, in dependency order.
_VIEWS = {
    BOOKINGS.name: {
        "amadeus_flat": RAW,
        "sabre_flat": RAW,
        "vueling_flat": RAW,
        "vw_bookings_summary": ANALYTICS,
    },
    REVENUE.name: dict.fromkeys(
        (
            "dim_client",
            "fct_mrr_alloc",
            "mart_customer__mrr_monthly",
            "mart_internal__mrr_monthly_eur",
        ),
        ANALYTICS,
    ),
}

# The two CSV views share one SQL template.
_CSV_VIEWS = {
    "amadeus_flat": {"source": "amadeus_lines", "fields": ", ".join(AMADEUS_FIELDS)},
    "sabre_flat": {"source": "sabre_lines", "fields": ", ".join(SABRE_FIELDS)},
}

_SQL_CONSTANTS = {
    "date": parsing.DATE_PATTERN,
    "clock": parsing.TIME_PATTERN,
    "iso_time": parsing.ISO_TIME_PATTERN,
    "number": parsing.NUMBER_PATTERN,
    "up_to_fraction": NEXT_NON_INTEGER_PATTERN,
    "vueling_schema": " ".join(VUELING_SCHEMA.split()),
    "quarterly_days": " AND ".join(map(str, money.QUARTERLY_DAYS)),
    "annual_days": " AND ".join(map(str, money.ANNUAL_DAYS)),
}


def _publish_source(
    warehouse: Warehouse, zone: LandingZone, feed: Feed, prefix: str
) -> None:
    """Register an external table over the feed's folder and a source view of its non-blank records."""
    spark = warehouse.spark
    table = f"{warehouse.database(_LANDING, prefix)}.{feed.name}"
    files.make_folder(spark, zone.folder(feed))
    location = files.qualified_path(spark, zone.folder(feed))
    options = zone.reader_options(feed)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION :location", {"location": location})
    else:
        spark.catalog.createTable(
            table,
            location,
            options.pop("format"),
            StructType().add("value", "string"),
            **options,
        )
    duplicate_index_sql = (
        "0"
        if feed.layout is Layout.DOCUMENTS
        else "row_number() OVER (PARTITION BY row_id ORDER BY row_id) - 1"
    )
    spark.sql(
        rf"""CREATE OR REPLACE VIEW {warehouse.database(RAW, prefix)}.{feed.name} AS
        SELECT row_id ^ ({duplicate_index_sql}) AS row_id, * EXCEPT (row_id)
        FROM (SELECT {", ".join(zone.record_columns(feed))} FROM {table})
        WHERE {feed.text_column} RLIKE r'(?U)\S'"""
    )


def _publish_view(warehouse: Warehouse, layer: str, name: str, prefix: str) -> None:
    sql_template = (
        Path(__file__).with_name("views")
        / f"{'csv_flat' if name in _CSV_VIEWS else name}.sql"
    ).read_text("utf-8")
    databases = {
        layer_name: f"{prefix}_{layer_name}" for layer_name in (RAW, STAGING, ANALYTICS)
    }
    view_sql = Template(sql_template).substitute(
        databases | _SQL_CONSTANTS | _CSV_VIEWS.get(name, {})
    )
    warehouse.spark.sql(
        f"CREATE OR REPLACE VIEW {warehouse.database(layer, prefix)}.{name} AS\n{view_sql}"
    )


def refresh(warehouse: Warehouse, subjects: Sequence[SubjectArea], prefix: str) -> None:
    """Refresh source file listings and point each table at its new data after a load. Views need no refresh."""
    for subject in subjects:
        for feed in subject.feeds:
            warehouse.spark.catalog.refreshTable(f"{prefix}_{_LANDING}.{feed.name}")
        for name, layer in subject.table_layers.items():
            warehouse.register_table(layer, name, prefix)


def publish(
    warehouse: Warehouse,
    zone: LandingZone,
    subjects: Sequence[SubjectArea],
    prefix: str,
) -> None:
    """Idempotently register the subject areas' sources, built tables and views in the catalog.

    No data is copied. Spark caches file listings per session, so a session that stays open across a load
    must run ``REFRESH TABLE`` on the tables to see the new data.
    """
    if not prefix.isidentifier():
        raise ValueError(
            f"a database prefix consists of letters, digits and '_', not {prefix!r}"
        )
    allow_duplicate_json_keys(warehouse.spark)
    for subject in subjects:
        for feed in subject.feeds:
            _publish_source(warehouse, zone, feed, prefix)
        refresh(warehouse, [subject], prefix)
        for name, layer in _VIEWS.get(subject.name, {}).items():
            _publish_view(warehouse, layer, name, prefix)


def reader_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same catalog that packs many small files per task, unless an open cost is already set."""
    session = spark.newSession()
    if session.conf.get(_OPEN_COST_SETTING, None) is None:
        session.conf.set(_OPEN_COST_SETTING, _OPEN_COST)
    return session


def summarize_published_objects(spark: SparkSession, prefix: str) -> DataFrame:
    """Return the kind, row count and total ``mrr_eur`` (if present) of each published object visible to the session."""
    source_names = {feed.name for feed in ALL_FEEDS}
    summaries = []
    for layer in (RAW, STAGING, ANALYTICS):
        listings = (
            spark.sql(f"SHOW {object_type} IN {prefix}_{layer}").collect()
            for object_type in ("TABLES", "VIEWS")
        )
        object_names, view_names = (
            [name for _, name, is_temporary in listing if not is_temporary]
            for listing in listings
        )
        for name in object_names:
            table = f"{prefix}_{layer}.{name}"
            kind = (
                "source"
                if name in source_names
                else "view" if name in view_names else "table"
            )
            total_mrr_sql = (
                "sum(mrr_eur)" if "mrr_eur" in spark.table(table).columns else "NULL"
            )
            summaries.append(
                spark.sql(
                    f"""SELECT '{name}' AS object_name, '{layer}' AS layer, '{kind}' AS kind, count(*) AS row_count,
                    CAST({total_mrr_sql} AS {money.EUR_TOTAL_TYPE}) AS mrr_eur FROM {table}"""
                )
            )
    return union_all(summaries)
