"""Export isolated per-tenant datasets, each containing only that tenant's rows."""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareloom.operators.frames import union_all
from fareloom.operators.revenue.recognition import mrr_fact
from fareloom.operators.revenue.reports import tenant_monthly_mrr
from fareloom.operators.revenue.staging import EVENT_COLUMNS
from fareloom.session import run_concurrently
from fareloom.sources import files
from fareloom.sources.scratch import materialize
from fareloom.sources.tables import StoredTable

WITHHELD_RECIPIENT = "held_back"


def _recipient_folder_name(client_code: Column) -> Column:
    """Build a safe folder name. The hash suffix distinguishes codes that differ only in case or special characters."""
    sanitized_code = F.left(
        F.regexp_replace(client_code, "[^A-Za-z0-9]", "_"), F.lit(32)
    )
    return F.coalesce(
        F.concat(
            sanitized_code, F.lit("-"), F.left(F.sha2(client_code, 256), F.lit(32))
        ),
        F.lit(WITHHELD_RECIPIENT),
    )


def _single_tenant_hubs(events: DataFrame) -> DataFrame:
    """Return the hubs referenced by the events of exactly one ``tenant``."""
    hub_tenants = (
        events.dropna(subset="tenant")
        .groupBy("hub")
        .agg(F.min("tenant").alias("tenant"), F.max("tenant").alias("last"))
    )
    return hub_tenants.filter("tenant = last").drop("last")


def _export_dataset(delivery: str, dataset: str, df: DataFrame) -> None:
    output_df = df.withColumns(
        {
            "recipient": _recipient_folder_name(F.col("tenant")),
            "dataset": F.lit(dataset),
        }
    )
    output_df.hint("rebalance", "recipient").write.partitionBy(
        "recipient", "dataset"
    ).parquet(delivery, "append")
    files.make_folder(
        df.sparkSession, f"{delivery}/recipient={WITHHELD_RECIPIENT}/dataset={dataset}"
    )


def _count_exported_rows(delivery: str, dataset: str, like: DataFrame) -> DataFrame:
    reader = like.sparkSession.read.schema(
        f"{like.schema.toDDL()}, recipient string, dataset string"
    )
    exported_df = reader.option("basePath", delivery).parquet(
        f"{files.escape_glob(delivery)}/*/dataset={dataset}"
    )
    source_record_count = (
        F.count_distinct("row_id")
        if "row_id" in like.columns
        else F.lit(None).cast("bigint")
    )
    return materialize(
        exported_df.groupBy("dataset", "recipient").agg(
            F.count("*").alias("rows"), source_record_count.alias("records")
        )
    )


def export_tenant_data(
    root: str,
    events: DataFrame,
    clients: DataFrame,
    monthly_rates: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Export four datasets partitioned by tenant, then store and return a manifest of counts read from the files.

    Every row is tagged with its ``tenant``. Events and revenue go to the configured tenant whose code matches
    exactly, and prices go to the only tenant whose events reference their hub. Unmatched rows are withheld in
    a separate folder, listed in the manifest with a null ``client_code``.

    Each run writes a new delivery and then overwrites ``<root>/manifest``, whose ``folder`` column holds each
    dataset's path. Recipients therefore see either the old delivery or the new one, never a mix.
    """
    spark = events.sparkSession
    delivery_path = f"{root}/delivery-{uuid.uuid4().hex}"
    events, clients = run_concurrently(
        spark,
        [partial(materialize, df) for df in (events.select(*EVENT_COLUMNS), clients)],
    )
    tenants = (
        clients.select("client_code", F.col("client_code").alias("tenant"))
        .dropna()
        .distinct()
    )
    fact_df = mrr_fact(events, clients, monthly_rates)
    revenue_datasets = {
        "stg_subscription_events": events,
        "fct_mrr_alloc": fact_df,
        "tenant_mrr_report": tenant_monthly_mrr(fact_df),
    }
    datasets = {
        name: df.join(tenants, "client_code", "left").select(*df.columns, "tenant")
        for name, df in revenue_datasets.items()
    }
    hub_owners = materialize(_single_tenant_hubs(datasets["stg_subscription_events"]))
    datasets["stg_catalog_prices"] = prices.join(hub_owners, "hub", "left").select(
        *prices.columns, "tenant"
    )
    for name, df in datasets.items():
        _export_dataset(delivery_path, name, df)

    counts = union_all(
        run_concurrently(
            spark,
            [
                partial(_count_exported_rows, delivery_path, *dataset)
                for dataset in datasets.items()
            ],
        )
    )
    client_codes = tenants.select("client_code").union(
        spark.range(1).select(F.lit(None))
    )
    manifest_entries = client_codes.withColumns(
        {
            "recipient": _recipient_folder_name(F.col("client_code")),
            "dataset": F.explode(F.lit(list(datasets))),
        }
    )
    has_row_id = F.col("dataset").isin(
        [name for name, df in datasets.items() if "row_id" in df.columns]
    )
    manifest = manifest_entries.join(counts, ["dataset", "recipient"], "left").select(
        "dataset",
        "client_code",
        F.coalesce("rows", F.lit(0)).alias("row_count"),
        F.when(has_row_id, F.coalesce("records", F.lit(0))).alias("source_records"),
        F.concat(
            F.lit(f"{delivery_path}/recipient="),
            "recipient",
            F.lit("/dataset="),
            "dataset",
        ).alias("folder"),
    )
    return StoredTable(spark, f"{root}/manifest").replace(manifest)
