"""Tests for full builds and incremental merges: expected outputs, reruns, failure recovery and the CLI."""

import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fareloom import cli
from fareloom.operators.quality.rules import WAREHOUSE_RULES, accepted_values
from fareloom.plans import build
from fareloom.plans.booking_merges import merge_booking_dimension, merge_segments
from fareloom.plans.intake import RejectedRecordsError
from fareloom.plans.revenue_ledger import RevenueLedger
from fareloom.queries import inputs
from fareloom.sources.feeds import POLLS_SCHEMA
from fareloom.sources.scratch import materialize
from tests.support import compare
from tests.support.faults import fail_before_write
from tests.support.feeds import (
    amadeus,
    catalog,
    make_event,
    make_df,
    make_plan,
    make_fx_quote,
    sabre,
    make_tenant,
    values,
    make_vueling_booking,
    write_file,
)


@pytest.fixture
def landing(tmp_path):
    """Landing zone with nine synthetic bookings, four July renewals in four currencies, and two catalog versions."""
    root = tmp_path / "landing"
    amadeus_lines = [
        amadeus(f"AAA00{n}", f"PAX {n}", route)
        for n, route in enumerate(["JED,DOH", "YYC,MSP", "MAD,CDG"])
    ]
    sabre_lines = [
        sabre("S1", "PAX A", "MAD,SCL"),
        sabre("S3", "PAX D", "CDG,MIA", status="XX"),
    ]
    sabre_lines += [sabre("S2", name, "LHR,JFK") for name in ("PAX B", "PAX C")]
    vueling_bookings = [
        make_vueling_booking("V1", ["Pax E", "Pax F"], ["BCN,SVQ", "SVQ,BCN"]),
        make_vueling_booking("V2", ["Pax G"], ["SCQ,BCN"]),
    ]
    write_file(
        root,
        "csv/amadeus/a.csv",
        "\r\n".join(f'"{line}"' for line in ["header", *amadeus_lines]),
    )
    write_file(root, "csv/sabre/a.csv", "\n".join(["header", *sabre_lines]))
    write_file(
        root,
        "json/vueling/a.json",
        json.dumps(
            [*vueling_bookings, make_vueling_booking("V3", ["Pax H"], ["FRA,LIS"])],
            indent=2,
        ),
    )

    july_renewals = {
        "MXN": ("639", "2025-07-31", 0.051),
        "USD": ("300", "2025-09-30", 0.93),
    }
    july_renewals |= {
        "GBP": ("1000", "2026-06-30", 1.17),
        "EUR": ("50", "2025-07-31", 1),
    }
    for currency, (amount, end_date, rate) in july_renewals.items():
        renewal = make_event(
            eventId=currency,
            clientCode=currency,
            currency=currency,
            amount=amount,
            quotaToDate=end_date,
        )
        write_file(root, f"json/mrr/events/{currency}.jsonl", renewal)
        write_file(
            root,
            f"json/mrr/clients/{currency}.jsonl",
            make_tenant(currency, currency=currency),
        )
        write_file(root, f"json/mrr/fx/{currency}.jsonl", make_fx_quote(currency, rate))

    for day, price in ((1, "ZAR 4800.00"), (2, "ZAR 5200.00")):
        path = f"catalog/effective_date=2025-07-01/ts=2025-08-0{day}T09:00:00Z/catalog.json"
        write_file(
            root, path, catalog(make_plan("A", "ZAR 4000.00"), make_plan("B", price))
        )
    return root


def test_full_build_recovers_from_failure_and_passes_quality_checks(
    spark, landing, warehouse
):
    with fail_before_write("dim_bookings"):
        build.build_warehouse(spark, str(landing), warehouse.root)
    row_counts = dict(
        values(
            build.build_warehouse(spark, str(landing), warehouse.root).summary(),
            "model",
            "row_count",
        )
    )

    assert len(row_counts) == 14
    assert [
        row_counts[model] for model in ("amadeus_flat", "sabre_flat", "vueling_flat")
    ] == [3, 4, 6]
    assert [
        row_counts[model]
        for model in ("stg_bookings", "dim_bookings", "vw_bookings_summary")
    ] == [13, 9, 10]
    multi_passenger_df = spark.sql(
        "SELECT * FROM vw_bookings_summary WHERE segments = 2 AND bookings = 1 AND passengers = 2"
    )
    assert values(multi_passenger_df, "origin") == ["BCN", "LHR", "SVQ"]
    assert spark.table("mart_internal__mrr_monthly_eur").collect() == [
        (date(2025, 7, 1), Decimal("273.08899961"))
    ]
    reporting_currency_mrr = values(
        spark.table("mart_customer__mrr_monthly"), "mrr_reporting_currency"
    )
    assert reporting_currency_mrr == [50, Decimal("83.333333"), 100, 639]
    assert spark.table("stg_bookings").select("loaded_at").distinct().count() == 1
    assert values(spark.table("quality_report"), "passed") == [True] * 46
    assert spark.table("feed_quarantine").isEmpty()


def test_rejected_record_is_quarantined_once_and_fails_only_strict_builds(
    spark, landing, warehouse
):
    # Synthetic record, intentionally truncated.
    write_file(
        landing,
        "json/mrr/events/late.tmp",
        '{"eventId": "cut\n' + make_event(eventId="extra"),
    )
    rules = [
        *WAREHOUSE_RULES,
        accepted_values("dim_client", "reporting_currency", "EUR"),
    ]
    build.build_revenue(
        spark,
        str(landing),
        warehouse.root,
        strict=True,
        file_pattern="*.jsonl",
        rules=rules,
    )
    assert values(
        spark.table("quality_report").filter("NOT passed"), "model", "failures"
    ) == [("dim_client", 3)]

    with pytest.raises(RejectedRecordsError, match="late.tmp"):
        build.build_revenue(spark, str(landing), warehouse.root, strict=True)
    assert (
        build.open_warehouse(spark, warehouse.root).models["fct_mrr_alloc"].count() == 4
    )

    assert (
        build.build_revenue(spark, str(landing), warehouse.root)
        .models["fct_mrr_alloc"]
        .count()
        == 5
    )
    quarantined = values(
        spark.table("feed_quarantine"), "file_path", "reason", "record"
    )
    assert quarantined == [("json/mrr/events/late.tmp", "BAD_JSON", '{"eventId": "cut')]


def test_archive_without_hubs_builds_and_rebuild_refreshes_metastore_tables(
    spark, landing, warehouse
):
    build.build_catalog(spark, str(landing), warehouse.root, database_prefix="trial")
    assert values(spark.table("catalog_current"), "detected_ts") == [
        datetime(2025, 8, 2, 9)
    ]
    assert values(spark.table("catalog_diff"), "item_name", "change_type") == [
        ("A", "UNCHANGED"),
        ("B", "CHANGED"),
    ]
    assert spark.table("trial_staging.stg_catalog_prices").count() == 4

    write_file(landing, "catalog/extra.json", catalog(make_plan("C", "ZAR 1")))
    build.build_catalog(spark, str(landing), warehouse.root, database_prefix="trial")
    assert spark.table("trial_staging.stg_catalog_prices").count() == 5


def test_build_does_not_cache_and_month_filter_prunes_partitions(
    spark, landing, warehouse, monkeypatch, capsys
):
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    models = build.build_warehouse(spark, str(landing), warehouse.root, rules=()).models
    for name, partition_col, expected_count in (
        ("stg_subscription_events", "event_month", 4),
        ("stg_bookings", "departure_month", 0),
    ):
        july_df = models[name].filter(F.col(partition_col) == date(2025, 7, 1))
        july_df.explain("formatted")
        assert july_df.count() == expected_count and re.search(
            f"PartitionFilters: .*{partition_col}", capsys.readouterr().out
        )


def test_cli_runs_build_sql_and_stream_commands(spark, landing, warehouse, capsys):
    path_args = ["--landing", str(landing), "--output", warehouse.root]
    assert cli.main(["build", *path_args, "--subjects", "revenue"]) == 0
    assert (
        cli.main(
            [
                "sql",
                *path_args,
                "SELECT round(mrr_eur, 2) FROM mart_internal__mrr_monthly_eur",
            ]
        )
        == 0
    )
    assert "273.09" in capsys.readouterr().out

    for job in ("monthly_revenue", "events"):
        assert cli.main(["stream", job, *path_args]) == 0
    spark.catalog.dropTempView("sabre_flat")
    assert (
        cli.main(["sql", *path_args, "SELECT sum(mrr_eur) FROM live_monthly_revenue"])
        == 0
    )
    assert "273.08899961" in capsys.readouterr().out
    published_tables = (
        "renewal_lines",
        "live_events",
        "stg_subscription_events",
        "sabre_flat",
    )
    assert [spark.table(name).count() for name in published_tables] == [4] * 4
    assert cli.main(["sql", *path_args, "SELECT * FROM no_such_model"]) == 1

    write_file(landing, "catalog/error.json", "<html>")
    assert cli.main(["build", *path_args, "--subjects", "catalog", "--strict"]) == 1
    assert "catalog/error.json" in capsys.readouterr().err


def test_cli_runs_capture_export_and_cool_commands(
    spark, landing, warehouse, tmp_path, capsys
):
    make_df(
        spark, POLLS_SCHEMA, [(1, "H1", datetime(2025, 8, 1), catalog())]
    ).write.parquet(str(tmp_path / "polls"))
    assert (
        cli.main(
            ["capture", "--polls", str(tmp_path / "polls"), "--landing", str(landing)]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "build",
                "--landing",
                str(landing),
                "--output",
                warehouse.root,
                "--subjects",
                "revenue",
                "catalog",
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "export",
                "--output",
                warehouse.root,
                "--deliveries",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert cli.main(["cool", "--landing", str(landing)]) == 0
    stdout = capsys.readouterr().out
    assert all(
        fragment in stdout
        for fragment in (
            "holds 3 versions",
            "tenant_mrr_report",
            f"superseded: {landing}/catalog",
        )
    )


def test_cli_lists_and_saves_named_queries(spark, small_store, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.QUERIES)
    assert (
        cli.main(
            [
                "query",
                "sabre_flat",
                "--store",
                small_store,
                "--save",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == cli.QUERIES["sabre_flat"](spark, small_store).count()
    )


def select_split(df, split_index):
    """Return one of three hash-based splits, independent of arrival order."""
    return df.filter(F.pmod(F.hash("row_id"), F.lit(3)) == split_index)


@pytest.mark.parametrize(
    "merge, name",
    [
        (merge_segments, "current_segments"),
        (merge_booking_dimension, "dim_bookings_upsert"),
    ],
)
def test_booking_merges_match_rebuild_with_out_of_order_and_replayed_batches(
    spark, awkward_store, warehouse, merge, name
):
    bookings_df = materialize(inputs.bookings(spark, awkward_store))
    for split_index in (2, 0, 2, 1):
        table = merge(
            warehouse, select_split(bookings_df, split_index), f"part-{split_index}"
        )
    compare.assert_table_matches_sql(table.read(), awkward_store, name)


def test_ledger_matches_rebuild_after_interrupted_merge(
    spark, awkward_store, warehouse
):
    renewals_df = materialize(inputs.renewals(spark, awkward_store))
    rates_df = inputs.daily_rates(spark, awkward_store)

    def merge_split(split_index):
        RevenueLedger(warehouse).merge(
            select_split(renewals_df, split_index),
            select_split(rates_df, split_index - 1),
            f"part-{split_index}",
        )

    merge_split(0)
    with fail_before_write("mrr_monthly_by_tenant"):
        merge_split(1)
    for split_index in (2, 1, 3, 0):
        merge_split(split_index)
    compare.assert_table_matches_sql(
        RevenueLedger(warehouse).table.read(), awkward_store, "stream_mrr_monthly"
    )
