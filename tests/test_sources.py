"""Tests for the landing zone, source registry, warehouse tables and scratch storage."""

import os
from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fareloom.sources import files, registry, scratch, tables
from fareloom.sources.feeds import AMADEUS, CATALOGS, RENEWALS, SABRE
from fareloom.sources.landing import LandingZone, disambiguate_stored_row_ids
from tests.support.feeds import make_df, make_landed_df, values, write_file


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing zone ts=1+é"


@pytest.fixture
def zone(spark, root):
    return LandingZone(spark, str(root))


def test_reads_quoted_and_unquoted_csv_records_with_crlf_or_lf(zone, root):
    write_file(root, "csv/amadeus/windows.csv", '\ufeff"h1,h2"\r\n"a,""b"","\r\n')
    write_file(root, "csv/amadeus/2025/unix.csv", "h1,h2\n c,007\n")
    assert sorted(values(zone.read(AMADEUS), "c1", "file_path")) == [
        (" c,007", "csv/amadeus/2025/unix.csv"),
        ('a,"b",', "csv/amadeus/windows.csv"),
    ]


def test_landing_round_trip_preserves_lines(spark, zone):
    texts = [
        ' a,"b" ,\\',
        "record",
        '"',
        "#,é\x01",
        "x" * 100_000,
        "JED\r",
        "A\nB+%41",
        "A\tB",
        "\x1b%41",
        "\ufeffa",
    ]
    for feed in (SABRE, RENEWALS):
        zone.land(feed, make_landed_df(spark, feed, *texts))
        assert sorted(values(zone.read(feed), feed.text_column)) == sorted(texts)


def test_row_ids_are_unique_and_stable_across_file_splits_and_new_files(
    zone, root, settings
):
    write_file(
        root,
        "json/mrr/events/b.jsonl",
        "".join(f"line {number % 40}\n" for number in range(42)),
    )
    original_rows = values(zone.read(RENEWALS), "row_id", "payload")
    assert len(dict(original_rows)) == 42
    write_file(root, "json/mrr/events/a.jsonl", "line 0\n" * 1000)
    settings({"spark.sql.files.maxPartitionBytes": "200b"})
    for df in (zone.read(RENEWALS), disambiguate_stored_row_ids(zone.scan(RENEWALS))):
        assert (
            values(df.filter("file_path LIKE '%b.jsonl'"), "row_id", "payload")
            == original_rows
        )


def test_read_effective_prunes_partitions_outside_date_range(zone, root, monkeypatch):
    included_paths = [
        "hub=A[1]/effective_date=2025-01-01/ts=09:30/a",
        "x/y/effective_date=2025-06-30/effective_date=2020-01-01/b",
    ]
    excluded_paths = [
        f"hub=A[1]/effective_date={day}/effective_date=2025-02-02/c"
        for day in ("2025-07-01", "2025-02-30", "20250202")
    ]
    for path in [*included_paths, *excluded_paths, "undated"]:
        write_file(root, f"catalog/{path}", "{}")
    listed_dirs, list_dirs = [], files.subfolders
    monkeypatch.setattr(
        files,
        "subfolders",
        lambda spark, folder: listed_dirs.append(folder) or list_dirs(spark, folder),
    )
    result_df = zone.read_effective(CATALOGS, date(2025, 1, 1), date(2025, 6, 30))
    assert sorted(values(result_df, "folder_date", "file_path")) == [
        (date(2025, 1, 1), f"catalog/{included_paths[0]}"),
        (date(2025, 6, 30), f"catalog/{included_paths[1]}"),
    ]
    assert len(result_df.inputFiles()) == 2 and not any(
        "effective_date=" in folder for folder in listed_dirs
    )
    assert zone.read_effective(CATALOGS, date(2030, 1, 1), date(2030, 1, 1)).isEmpty()


@pytest.mark.parametrize("tasks_can_list", [True, False])
def test_partition_discovery_runs_on_executors_with_driver_fallback(
    zone, root, monkeypatch, tasks_can_list
):
    for hub in range(20):
        for day in ("2024-12-31", "2025-01-01", "2025-02-30"):
            write_file(root, f"catalog/hub={hub}/effective_date={day}/a", "{}")
    if not tasks_can_list:
        monkeypatch.setattr(files, "uri", lambda spark, path: "unknown://store/landing")
    listed_dirs, list_dirs = [], files.subfolders
    monkeypatch.setattr(
        files,
        "subfolders",
        lambda spark, folder: listed_dirs.append(folder) or list_dirs(spark, folder),
    )
    result_df = zone.read_effective(CATALOGS, date(2025, 1, 1), date(2025, 6, 30))
    assert values(result_df, "folder_date") == [date(2025, 1, 1)] * 20
    assert len(listed_dirs) == (0 if tasks_can_list else 21)


def test_documents_preserve_row_id_and_hub_when_paths_collide(spark, zone):
    path = "catalog/hub=old/../_hidden/ts=2025-01-01T00:00:00Z/_a b.json"
    zone.land(
        CATALOGS,
        make_landed_df(
            spark,
            CATALOGS,
            *({"payload": text, "file_path": path, "hub": "H/1"} for text in "é\n"),
        ),
    )
    assert values(zone.read(CATALOGS), "row_id", "hub", "payload") == [
        (1, "H/1", "é"),
        (2, "H/1", "\n"),
    ]


def test_write_documents_rejects_path_traversal(spark, root):
    with pytest.raises(PySparkException, match="leaves the root"):
        files.write_documents(
            make_df(spark, "file_path string, payload string", [("a/../../b", "x")]),
            str(root),
        )


def test_inventory_lists_exact_file_metadata_and_skips_hidden_files(zone, root):
    path = "catalog/ts=09:30%3A00 +1/é.json"
    for name in (path, "stray.txt", "catalog/_SUCCESS", "catalog/.partial"):
        write_file(root, name, "é")
        os.utime(root / name, (86400, 86400))
    assert values(
        zone.inventory(), "file_path", "feed", "size_bytes", "modified_at"
    ) == [
        (path, "catalog_files", 2, datetime(1970, 1, 2)),
        ("stray.txt", None, 2, datetime(1970, 1, 2)),
    ]


def test_new_files_are_visible_only_in_refreshed_sources(spark, zone, root):
    def get_row_counts():
        return [
            spark.sql(f"SELECT count(*) FROM {name}").first()[0]
            for name in ("fx_lines", "tenant_lines")
        ]

    registry.register_sources(zone)
    write_file(root, "json/mrr/fx/a.jsonl", "{}\n\n  \nbroken\n")
    write_file(root, "json/mrr/clients/a.jsonl", "{}\n")
    assert get_row_counts() == [0, 0]
    registry.refresh_sources(spark, "fx_lines")
    assert get_row_counts() == [2, 0]
    registry.register_sources(zone, "tenant_lines")
    assert get_row_counts() == [2, 1]
    with pytest.raises(ValueError, match="unknown source"):
        registry.register_sources(zone, "nothing")


def totals(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, **amounts_by_key):
    return make_df(spark, "key string, amount bigint", amounts_by_key.items())


def test_replace_is_atomic_and_preserves_reader_snapshots(spark, warehouse):
    table = warehouse.table("staging", "numbers")
    snapshot_df = table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('stop')) AS id")
        )
    assert table.read().count() == 3
    table.replace(spark.range(5))
    assert (
        snapshot_df.count(),
        warehouse.table("staging", "numbers").read().count(),
    ) == (3, 5)


def test_add_is_idempotent_and_ignores_uncommitted_writes(spark, warehouse):
    table = warehouse.table("state", "totals", totals)
    assert table.add(make_amounts_df(spark, a=1), "one") and table.add(
        make_amounts_df(spark, a=2, b=5), "two"
    )
    uncommitted_writer = make_amounts_df(spark, a=1000).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    uncommitted_writer.parquet(f"{table.path}/0000000003-0a-three")
    assert not table.add(make_amounts_df(spark, a=2, b=5), "two")
    assert table.add(make_amounts_df(spark, a=4), "three")
    assert values(table.read(), "key", "amount") == [("a", 7), ("b", 5)]


def test_merged_table_skips_replayed_batches_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_FOLDERS", 2)
    table = warehouse.table("state", "totals", totals)
    for batch in "abca":
        table.add(make_amounts_df(spark, a=1), batch)
    assert [commit.batch for commit in table.commits()] == ["a", "b", "", "c"]
    assert [path[-1] for path in table.superseded()] == ["a", "b"]
    assert values(spark.read.parquet(table.location()), "amount") == [3]


@pytest.mark.parametrize("combine", [totals, None], ids=["merged", "appended"])
def test_compacts_small_batches_without_rewriting_large_table(
    spark, warehouse, monkeypatch, combine
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_FOLDERS", 3)
    table = warehouse.table("state", "totals", combine)
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "id AS amount"))
    for batch in "abcdefga":
        table.add(make_amounts_df(spark, a=1), batch)
    assert table.commits()[0].path not in table.superseded()
    assert len(table.commits()) - len(table.superseded()) <= 3
    assert values(totals(table.read()).filter("key IN ('a', '7')"), "amount") == [7, 7]


def test_upsert_replaces_entire_row_including_nulls(spark, warehouse):
    table = warehouse.keyed_table("analytics", "latest", ["key"])
    table.upsert(make_amounts_df(spark, a=1, b=2), "one")
    table.upsert(make_amounts_df(spark, b=9), "two")
    table.stored.compact()
    table.upsert(make_amounts_df(spark, b=None, c=3), "three")
    assert values(table.read(), "key", "amount") == [("a", 1), ("b", None), ("c", 3)]


def test_raises_on_missing_table_or_unsafe_batch_name(spark, warehouse):
    table = warehouse.table("staging", "absent")
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="batch name"):
        table.add(spark.range(1), "../elsewhere")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_checkpoint_dir(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session("yarn"))
