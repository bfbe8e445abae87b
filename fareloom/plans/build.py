"""Full warehouse builds: load landed files into tables, publish views and write a quality report.

A build is safe to rerun at any time, including after a partial failure. Each table switches to its new
data only after the write completes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.operators.frames import union_all
from fareloom.operators.quality.checks import quality_report
from fareloom.operators.quality.rules import WAREHOUSE_RULES, Rule
from fareloom.plans import intake, publishing
from fareloom.plans.models import (
    BOOKINGS,
    CATALOG,
    RAW_VIEWS,
    REVENUE,
    SUBJECT_AREAS,
    TABLE_LAYERS,
    Models,
    StagedFeeds,
    SubjectArea,
)
from fareloom.session import run_concurrently
from fareloom.sources.feeds import Feed, Layout
from fareloom.sources.landing import LandingZone, disambiguate_stored_row_ids
from fareloom.sources.scratch import materialize, materialize_lookup
from fareloom.sources.warehouse import ANALYTICS, AUDIT, QUARANTINE, RAW, Warehouse


@dataclass(frozen=True)
class BuildResult:
    """A completed build's published models, keyed by name, and the validated records from its landing zone."""

    models: Models
    zone: LandingZone | None = None
    screened: Mapping[Feed, DataFrame] = field(default_factory=dict)

    def summary(self) -> DataFrame:
        """Return one row per model with its layer, materialization (table or view) and row count."""
        return union_all(
            df.agg(
                F.lit(name).alias("model"),
                F.lit(
                    RAW
                    if name in RAW_VIEWS.values()
                    else TABLE_LAYERS.get(name, ANALYTICS)
                ).alias("layer"),
                F.lit("table" if name in TABLE_LAYERS else "view").alias(
                    "materialization"
                ),
                F.count("*").alias("row_count"),
            )
            for name, df in self.models.items()
        )


def write_tables(
    warehouse: Warehouse, staged: StagedFeeds, subjects: Sequence[SubjectArea]
) -> Models:
    """Overwrite each subject area's tables from its staged feeds."""
    results = run_concurrently(
        warehouse.spark,
        [partial(subject.write_tables, warehouse, staged) for subject in subjects],
    )
    return {name: df for tables in results for name, df in tables.items()}


def _publish(warehouse: Warehouse, subject: SubjectArea, tables: Models) -> Models:
    models = {name: tables[name] for name in subject.table_layers} | subject.views(
        tables
    )
    return {name: warehouse.publish_view(name, df) for name, df in models.items()}


def _write_quality_reports(
    warehouse: Warehouse, models_by_subject: dict[str, Models], rules: Sequence[Rule]
) -> None:
    write_tasks = [
        partial(
            warehouse.table(AUDIT, f"quality_{subject}").replace,
            quality_report(models, rules),
        )
        for subject, models in models_by_subject.items()
        if any(rule.model in models for rule in rules)
    ]
    if write_tasks:
        warehouse.publish_view(
            "quality_report", union_all(run_concurrently(warehouse.spark, write_tasks))
        )


def _validate_and_materialize(feed: Feed, records: DataFrame) -> DataFrame:
    """Validate a feed and materialize it to shared storage, so quarantine and table writes read only their columns."""
    validated_df = materialize(intake.screen(feed, records))
    return (
        validated_df
        if feed.layout is Layout.DOCUMENTS
        else disambiguate_stored_row_ids(validated_df)
    )


def _validate_landed_records(
    zone: LandingZone, feed: Feed, earlier: DataFrame | None
) -> DataFrame:
    """Return all validated records for a feed, reusing ``earlier`` unless one of its files was modified or deleted."""
    records = zone.scan(feed)
    if earlier is not None:
        parsed_files = materialize_lookup(
            earlier.select("file_path", "landed_at").distinct()
        )
        if parsed_files.subtract(
            zone.contents(zone.folder(feed)).select("file_path", "modified_at")
        ).isEmpty():
            return earlier.unionByName(
                _validate_and_materialize(
                    feed, records.join(parsed_files, "file_path", "left_anti")
                )
            )
    return _validate_and_materialize(feed, records)


def build_warehouse(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    *,
    subjects: Sequence[SubjectArea] = (BOOKINGS, REVENUE),
    strict: bool = False,
    file_pattern: str | None = None,
    rules: Sequence[Rule] = WAREHOUSE_RULES,
    database_prefix: str | None = None,
    previous: BuildResult | None = None,
) -> BuildResult:
    """Rebuild the subject areas from all landed files whose names match ``file_pattern``.

    Each record is parsed once, for both the quarantine and the tables. Rejected records and failed
    quality checks do not fail the build; they are stored and published as ``feed_quarantine`` and
    ``quality_report``. With ``strict``, a rejected record fails the build before any model table is overwritten.
    With ``database_prefix``, sources, tables and views also become persistent catalog objects, one database per layer.

    Given a ``previous`` build of the same landing zone in this session, only new files are parsed. A feed
    is fully reparsed if a previously parsed file was deleted or its modification time changed.
    """
    zone = LandingZone(spark, landing_root, file_pattern)
    warehouse = Warehouse(spark, output_root)
    feeds = [feed for subject in subjects for feed in subject.feeds]
    previous_records = previous.screened if previous and previous.zone == zone else {}
    validation_tasks = [
        partial(_validate_landed_records, zone, feed, previous_records.get(feed))
        for feed in feeds
    ]
    validated = dict(zip(feeds, run_concurrently(spark, validation_tasks)))
    staged = {feed: intake.staged_rows(feed, df) for feed, df in validated.items()}
    write_tasks = [
        partial(intake.write_quarantine, warehouse, validated, strict),
        partial(write_tables, warehouse, staged, subjects),
    ]
    _, tables = (
        [task() for task in write_tasks]
        if strict
        else run_concurrently(spark, write_tasks)
    )

    if database_prefix:
        publishing.publish(warehouse, zone, subjects, database_prefix)
    models = {
        subject.name: _publish(warehouse, subject, tables) for subject in subjects
    }
    if BOOKINGS in subjects:
        models[BOOKINGS.name] |= {
            name: warehouse.publish_view(name, staged[feed])
            for feed, name in RAW_VIEWS.items()
        }
    _write_quality_reports(warehouse, models, rules)
    return BuildResult(
        {
            name: df
            for subject_models in models.values()
            for name, df in subject_models.items()
        },
        zone,
        validated,
    )


def build_bookings(
    spark: SparkSession, landing_root: str, output_root: str, **options
) -> BuildResult:
    """Rebuild the unified bookings, the booking dimension and the route summary. See ``build_warehouse``."""
    return build_warehouse(
        spark, landing_root, output_root, subjects=[BOOKINGS], **options
    )


def build_revenue(
    spark: SparkSession, landing_root: str, output_root: str, **options
) -> BuildResult:
    """Rebuild the revenue staging tables, the MRR fact and both monthly reports. See ``build_warehouse``."""
    return build_warehouse(
        spark, landing_root, output_root, subjects=[REVENUE], **options
    )


def build_catalog(
    spark: SparkSession, landing_root: str, output_root: str, **options
) -> BuildResult:
    """Rebuild the catalog tables, the current versions and the price diff. See ``build_warehouse``."""
    return build_warehouse(
        spark, landing_root, output_root, subjects=[CATALOG], **options
    )


def open_warehouse(
    spark: SparkSession, output_root: str, landing_root: str | None = None
) -> BuildResult:
    """Publish previously built tables and their views in this session without writing any data.

    The raw views read the landed files, so they are published only when ``landing_root`` is given.
    """
    warehouse = Warehouse(spark, output_root)
    models: Models = {}
    if landing_root:
        zone = LandingZone(spark, landing_root)
        models |= {
            name: warehouse.publish_view(name, intake.stage_feed(zone, feed))
            for feed, name in RAW_VIEWS.items()
        }
    for subject in SUBJECT_AREAS:
        tables = {
            name: warehouse.table(layer, name)
            for name, layer in subject.table_layers.items()
        }
        if all(table.exists() for table in tables.values()):
            models |= _publish(
                warehouse,
                subject,
                {name: table.read() for name, table in tables.items()},
            )

    quality_tables_by_view = {
        "feed_quarantine": [
            warehouse.table(QUARANTINE, feed.name)
            for subject in SUBJECT_AREAS
            for feed in subject.feeds
        ],
        "quality_report": [
            warehouse.table(AUDIT, f"quality_{subject.name}")
            for subject in SUBJECT_AREAS
        ],
    }
    for name, quality_tables in quality_tables_by_view.items():
        if dfs := [table.read() for table in quality_tables if table.exists()]:
            warehouse.publish_view(name, union_all(dfs))
    return BuildResult(models)
