"""Layered warehouse: stored tables under an output root, and views for SQL queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareloom.session import default_settings
from fareloom.sources import files
from fareloom.sources.scratch import new_scratch_path
from fareloom.sources.tables import KeyedTable, StoredTable

RAW = "raw"
STAGING = "staging"
ANALYTICS = "analytics"
QUARANTINE = "quarantine"
AUDIT = "audit"
STATE = "state"

# Streaming jobs use a separate layer so they never append to tables loaded by a full build.
LIVE = "live"

# Partition columns for large tables, regardless of layer.
PARTITION_COLUMNS = {
    "stg_subscription_events": ("event_month",),
    "stg_bookings": ("source_system", "departure_month"),
    "invoice_attempts": ("period",),
    "payment_signals": ("bucket",),
}


@dataclass(frozen=True)
class Warehouse:
    """Stores tables at ``<root>/<layer>/<name>`` and publishes models as temporary views named ``<name>``."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the scratch directory, for runs that need no persistent output."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(
        self,
        layer: str,
        name: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> StoredTable:
        """Return a handle to a stored table, which may not exist yet."""
        return StoredTable(
            self.spark,
            f"{self.root}/{layer}/{name}",
            combine,
            PARTITION_COLUMNS.get(name, ()),
        )

    def keyed_table(self, layer: str, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a handle to a table upserted by ``keys``, which may not exist yet."""
        return KeyedTable(self.spark, f"{self.root}/{layer}/{name}", keys)

    def write_table(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Replace a table, publish it as a temporary view and return the new snapshot."""
        return self.publish_view(name, self.table(layer, name).replace(df))

    def publish_view(self, name: str, df: DataFrame) -> DataFrame:
        """Register a DataFrame as a temporary view without materializing it."""
        df.createOrReplaceTempView(name)
        return df

    def database(self, layer: str, prefix: str) -> str:
        """Create the layer's catalog database if needed and return its name."""
        sql_args = {
            "name": f"{prefix}_{layer}",
            "location": files.qualified_path(
                self.spark, f"{self.root}/databases/{layer}"
            ),
        }
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            sql_args,
        )
        return sql_args["name"]

    def register_table(self, layer: str, name: str, database_prefix: str) -> None:
        """Register a stored table as the external table ``<prefix>_<layer>.<name>`` for use in other sessions."""
        location = files.qualified_path(self.spark, self.table(layer, name).location())
        sql_args = {
            "table": f"{self.database(layer, database_prefix)}.{name}",
            "location": location,
        }
        if self.spark.catalog.tableExists(sql_args["table"]):
            self.spark.sql(
                "ALTER TABLE IDENTIFIER(:table) SET LOCATION :location", sql_args
            )
            return
        columns = self.table(layer, name).read().schema.toNullable().toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS[name])})"
            if name in PARTITION_COLUMNS
            else ""
        )
        # Discover partitions from the file system so that SET LOCATION switches all of them atomically.
        with default_settings(
            self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}
        ):
            self.spark.sql(
                f"CREATE TABLE IDENTIFIER(:table) ({columns}) USING parquet {partition_clause} LOCATION :location",
                sql_args,
            )

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept alongside its output tables so they stay consistent."""
        return f"{self.root}/checkpoints/{stream_name}"
