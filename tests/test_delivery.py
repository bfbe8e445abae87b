"""Tests for data delivery: publishing to the Spark catalog, tenant exports and cold storage tiering."""

from pathlib import Path

import pytest

from fareloom.plans import build, publishing
from fareloom.plans.catalog_tiers import CatalogTiers
from fareloom.plans.models import BOOKINGS, REVENUE, TABLE_LAYERS
from fareloom.plans.tenant_export import export_tenant_data
from fareloom.queries import expected, inputs
from fareloom.queries import warehouse as queries
from fareloom.sources import files
from fareloom.sources.feeds import WAREHOUSE_FEEDS
from fareloom.sources.landing import LandingZone
from tests.support import compare
from tests.support.faults import fail_after_write
from tests.support.feeds import (
    catalog,
    make_event,
    make_df,
    make_plan,
    make_tenant,
    values,
    write_file,
    write_store,
)


def test_published_views_return_same_rows_in_another_session(
    spark, awkward_store, warehouse
):
    zone = LandingZone(
        spark, inputs.create_landing_root(spark, awkward_store, WAREHOUSE_FEEDS)
    )
    models = build.build_warehouse(
        spark, zone.root, warehouse.root, rules=(), database_prefix="shared"
    ).models
    publishing.publish(warehouse, zone, [BOOKINGS, REVENUE], "shared")
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    for name in models.keys() - TABLE_LAYERS.keys():
        published_df = other_session.table(
            f"shared_{'raw' if name.endswith('_flat') else 'analytics'}.{name}"
        )
        expected_df = models[name].drop("file_path", "landed_at")
        assert published_df.dtypes == expected_df.dtypes
        compare.assert_same_rows(published_df.collect(), expected_df.collect())


def test_published_objects_reflect_second_load(spark, awkward_store):
    objects_df = queries.warehouse_publish(spark, awkward_store)
    connection = compare.connect(awkward_store)
    sources_df = objects_df.filter(
        "kind = 'source' AND layer = 'raw'"
    ).withColumnRenamed("object_name", "source_name")
    compare.assert_table_matches_sql(sources_df, awkward_store, "source_registration")
    models_df = objects_df.filter("kind != 'source'").toDF(
        "model", "layer", "materialization", "before", "row_count", "mrr_eur"
    )
    compare.assert_table_matches_sql(models_df, awkward_store, "warehouse_full_refresh")
    [(expected_mrr,)] = (
        connection.sql(expected.sql("mrr_build")).sum("mrr_eur").fetchall()
    )
    assert values(models_df.dropna(), "model", "mrr_eur") == [
        ("fct_mrr_alloc", expected_mrr),
        ("mart_internal__mrr_monthly_eur", expected_mrr),
    ]
    assert values(
        models_df.filter("model = 'stg_bookings'").selectExpr(
            "before BETWEEN 1 AND row_count - 1 AS grew"
        ),
        "grew",
    ) == [True]


def test_export_writes_one_directory_per_tenant_and_rerun_leaves_no_stale_rows(
    spark, tmp_path
):
    client_codes = ["AA", "aa", "../A A", "", "é" * 300]
    event_lines = [
        make_event(clientCode=code, hub="shared")
        for code in [*client_codes, "stranger"]
    ] + [make_event(hub="own"), make_event(clientCode="stranger", hub="own")]
    store = write_store(
        tmp_path,
        renewal_lines=event_lines,
        tenant_lines=[make_tenant(code) for code in client_codes],
    )
    prices_df = make_df(spark, "row_id bigint, hub string", [(1, "own"), (2, "shared")])

    def run_export(events_df):
        return export_tenant_data(
            f"{store}/out",
            events_df,
            inputs.clients(spark, store),
            inputs.monthly_rates(spark, store),
            prices_df,
        )

    run_export(inputs.events(spark, store))
    manifest_df = run_export(inputs.events(spark, store).filter("row_id != 2")).filter(
        "row_count > 0 AND dataset LIKE 'stg%'"
    )
    exported_rows = {
        (row.dataset, row.client_code): values(
            spark.read.parquet(row.folder), "row_id", "tenant"
        )
        for row in manifest_df.collect()
    }
    assert exported_rows == {
        ("stg_subscription_events", "AA"): [(1, "AA"), (7, "AA")],
        **{
            ("stg_subscription_events", code): [(row_id, code)]
            for row_id, code in enumerate(client_codes[2:], start=3)
        },
        ("stg_subscription_events", None): [(6, None), (8, None)],
        ("stg_catalog_prices", "AA"): [(1, "AA")],
        ("stg_catalog_prices", None): [(2, None)],
    }


@pytest.fixture
def archive(tmp_path):
    """Write three synthetic catalog versions and an error page, and return their payloads by path."""
    payloads = {
        f"catalog/hub=H1/{month}.json": catalog(
            make_plan("é"), effective=f"2025-0{month}-01"
        )
        for month in (1, 2, 3)
    }
    payloads["catalog/hub=H1/ts=09:30/error.json"] = "\ufeff<html>\r\n"
    for path, payload in payloads.items():
        write_file(tmp_path, path, payload)
    return payloads


def _read_catalog_documents(root):
    return {
        str(path.relative_to(root)): path.read_bytes().decode()
        for path in Path(root, "catalog").rglob("*.json")
    }


def test_tiering_recovers_from_failure_handles_new_versions_and_restores_exact_bytes(
    spark, tmp_path, archive
):
    tiers = CatalogTiers(spark, str(tmp_path))
    with fail_after_write("cold"):
        tiers.cool()
    assert tiers.hot_zone().root == str(tmp_path)
    tiers.cool()
    assert values(tiers.audit(), "filename", "tier") == list(
        zip(archive, ["COLD", "HOT", "HOT", "COLD"])
    )

    new_version = {"catalog/hub=H1/4.json": catalog(effective="2025-04-01")}
    write_file(Path(tiers.hot_zone().root), *next(iter(new_version.items())))
    tiers.cool()
    assert [tier for _, tier in values(tiers.audit(), "filename", "tier")] == [
        "COLD",
        "COLD",
        "HOT",
        "HOT",
        "COLD",
    ]
    tiers.restore(str(tmp_path / "restored"))
    hot_documents = _read_catalog_documents(tiers.hot_zone().root)
    restored_documents = _read_catalog_documents(tmp_path / "restored")
    assert (
        len(hot_documents),
        len(restored_documents),
        hot_documents | restored_documents,
    ) == (2, 3, archive | new_version)
    assert len(tiers.superseded()) == 2 and _read_catalog_documents(tmp_path) == archive


def test_hot_zone_is_unchanged_when_copy_verification_fails(
    spark, tmp_path, archive, monkeypatch
):
    tiers = CatalogTiers(spark, str(tmp_path))
    monkeypatch.setattr(files, "write_documents", lambda documents_df, root: None)
    with pytest.raises(OSError, match="does not read back"):
        tiers.cool()
    assert tiers.hot_zone().root == str(tmp_path)
