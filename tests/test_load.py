"""Tests for bundle loading, including idempotency and recovery from interrupted loads."""

import gzip
import json
import os
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import pytest

from closebook import Warehouse
from closebook.plans import load
from closebook.plans.build import REPORT_TABLE, run_bundles_to_pnl
from closebook.plans.preview import run_delivery_impact
from closebook.sources.bundles import read_bundle_files
from closebook.sources.schemas import RAW_TABLES
from tests import brute_force
from tests.samples import (
    make_bundle,
    clean_tables,
    document,
    append_parquet_file,
    line,
    write_source,
)
from tests.support import assert_same_rows, run_reference_query, collect_rows


def assert_same_tables(warehouse: Warehouse, expected: brute_force.LoadResult) -> None:
    for table in RAW_TABLES:
        assert_same_rows(
            collect_rows(warehouse.read(table.name)), expected.tables[table.name]
        )


def test_load_into_empty_tables(spark, sample, target):
    expected = brute_force.load(sample.tables["json_bundles"])
    summary = [
        {"table_name": table.name}
        | {
            name: expected.counts[table.name, name]
            for name in ("offered", "skipped_empty", "ignored_repeats", "inserted")
        }
        for table in RAW_TABLES
    ]
    assert_same_rows(
        collect_rows(load.run_load_bundles(spark, sample.source, target)), summary
    )

    warehouse = Warehouse(spark, target)
    assert_same_tables(warehouse, expected)
    rejected = load.refused_bundles(warehouse.read(load.LOAD_LOG)).collect()
    assert {row.bundle_id for row in rejected if row.reason} == {
        entry["bundle_id"] for entry in expected.log if entry["outcome"] != "loaded"
    }


def test_load_into_existing_tables_is_idempotent(spark, sample, target):
    expected = brute_force.load(sample.tables["json_bundles"], sample.tables)
    for _ in range(2):
        ledger_df = load.run_load_new_keys(spark, sample.source, target)
        assert_same_rows(collect_rows(ledger_df), expected.tables["ledger"])
    assert_same_tables(Warehouse(spark, target), expected)


def test_resumed_load_matches_full_load(spark, sample, target):
    expected = brute_force.load(sample.tables["json_bundles"])
    log_df = load.run_resume_bundle_load(spark, sample.source, target)
    assert_same_rows(collect_rows(log_df), expected.log)
    assert_same_tables(Warehouse(spark, target), expected)


def test_load_interrupted_before_commit_leaves_tables_unchanged(
    spark, awkward, target, monkeypatch
):
    bundles = awkward.tables["json_bundles"]
    pause_at = datetime(2026, 3, 1, 2)
    original_commit = Warehouse.commit

    def commit_only_once(warehouse: Warehouse) -> None:
        if warehouse.version > 0:
            raise KeyboardInterrupt
        original_commit(warehouse)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "commit", commit_only_once)
        load.run_resume_bundle_load(spark, awkward.source, target, pause_at)
    committed_bundles = [
        bundle for bundle in bundles if bundle["received_at"] <= pause_at
    ]
    assert_same_tables(Warehouse(spark, target), brute_force.load(committed_bundles))

    log_df = load.run_resume_bundle_load(spark, awkward.source, target, pause_at)
    assert_same_rows(collect_rows(log_df), brute_force.load(bundles).log)
    assert_same_tables(Warehouse(spark, target), brute_force.load(bundles))


def test_incremental_load_inserts_only_new_keys(spark, make_source, target):
    source = make_source(
        json_bundles=[make_bundle(1, document(ledger=[line("x", 1.0)]))]
    )
    load.run_load_new_keys(spark, source, target)
    incoming_lines = [line("a", 2.0), line("x", 2.0), line("y", 2.0)]
    append_parquet_file(
        source, "json_bundles", [make_bundle(2, document(ledger=incoming_lines))]
    )

    ledger_df = load.run_load_new_keys(spark, source, target).filter(
        "id IN ('a', 'x', 'y')"
    )
    assert sorted(ledger_df.select("id", "amount", "bundle_id").collect()) == [
        ("a", 100.0, None),
        ("x", 1.0, 1),
        ("y", 2.0, 2),
    ]


def test_builds_mart_from_bundles(spark, sample, target, tmp_path):
    loaded = brute_force.load(sample.tables["json_bundles"], sample.tables)
    expected_source = write_source(tmp_path / "loaded", loaded.tables)
    mart_df = run_bundles_to_pnl(spark, sample.source, target)
    assert_same_rows(
        collect_rows(mart_df), run_reference_query("pnl_monthly", expected_source)
    )
    report_df = Warehouse(spark, target).read(REPORT_TABLE)
    assert_same_rows(
        collect_rows(report_df), run_reference_query("quality_report", expected_source)
    )


def test_strict_mart_build_from_json_file_is_idempotent(
    spark, make_source, target, tmp_path
):
    file = tmp_path / "books.json"
    file.write_text(json.dumps(document(**clean_tables()), default=str, indent=2))
    for _ in range(2):
        mart_df = run_bundles_to_pnl(spark, f"json:{file}", target, strict=True)
        assert_same_rows(
            collect_rows(mart_df), run_reference_query("pnl_monthly", make_source())
        )
    assert len(Warehouse(spark, target).folders("fx_rates")) == 2


def test_preview_reports_pnl_impact_of_load(spark, sample, tmp_path):
    loaded = brute_force.load(sample.tables["json_bundles"], sample.tables)
    snapshots = [
        ("before", -1, sample.source),
        ("after", 1, write_source(tmp_path, loaded.tables)),
    ]
    amount_columns = (
        "net_before_eur",
        "net_after_eur",
        "revenue_change_eur",
        "expense_change_eur",
    )
    monthly_totals = defaultdict(lambda: Counter(dict.fromkeys(amount_columns, 0.0)))
    for label, sign, source in snapshots:
        for row in run_reference_query("reported_lines", source):
            totals = monthly_totals[row["entity_id"], row["pnl_month"]]
            totals[f"net_{label}_eur"] += row["revenue"] - row["expense"]
            totals["revenue_change_eur"] += sign * row["revenue"]
            totals["expense_change_eur"] += sign * row["expense"]
            totals["line_change"] += sign
    expected = [
        {"entity_id": key[0], "pnl_month": key[1], **sums}
        for key, sums in monthly_totals.items()
    ]
    assert_same_rows(collect_rows(run_delivery_impact(spark, sample.source)), expected)


def test_late_arriving_bundle_is_loaded_without_reloading_later_bundles(
    spark, make_source, target
):
    def make_rate_bundle(bundle_id: int) -> dict:
        return make_bundle(bundle_id, document(fx_rates=[{"rate_to_eur": bundle_id}]))

    source = make_source(json_bundles=[make_rate_bundle(1), make_rate_bundle(3)])
    load.run_load_bundles(spark, source, target)
    append_parquet_file(source, "json_bundles", [make_rate_bundle(2)])
    load.run_load_bundles(spark, source, target)
    rates = Warehouse(spark, target).read("fx_rates").collect()
    assert sorted(row.rate_to_eur for row in rates) == [1, 2, 3]


def test_rejected_file_path_is_logged(spark, tmp_path, target):
    # The corruption in this document is synthetic.
    file = tmp_path / "cut-off.json"
    file.write_text('{"ledger": ')
    load.run_load_bundles(spark, f"json:{file}", target)
    (rejected,) = load.refused_bundles(
        Warehouse(spark, target).read(load.LOAD_LOG)
    ).collect()
    assert rejected.file_path.endswith(str(file)) and rejected.outcome == "unreadable"


def test_file_is_reloaded_only_when_content_changes(spark, tmp_path, target):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    (input_dir / "empty.json").touch()
    valid_json = json.dumps(document(fx_rates=[{"rate_to_eur": 2}]))
    # The corruption in the first version is synthetic.
    for mtime, text in enumerate(
        [valid_json[:-1], valid_json, valid_json], start=10**9
    ):
        (input_dir / "day.json").write_text(text)
        os.utime(input_dir / "day.json", (mtime, mtime))
        load.run_load_bundles(spark, f"json:{input_dir}", target)
    log_df = (
        Warehouse(spark, target).read(load.LOAD_LOG).orderBy("file_path", "load_run")
    )
    assert log_df.select("outcome", "inserted_rows").collect() == [
        ("unreadable", 0),
        ("loaded", 1),
        ("unchanged", 0),
        ("unreadable", 0),
    ]


def test_regenerated_files_load_in_natural_sort_order_regardless_of_mtime(
    spark, tmp_path, target
):
    def write_and_reload(**amounts_by_file: dict[str, int]) -> list[tuple]:
        for name, amounts_by_id in amounts_by_file.items():
            records = [
                {"id": id, "amount": amount} for id, amount in amounts_by_id.items()
            ]
            (tmp_path / f"{name}.json").write_text(json.dumps(document(ledger=records)))
            os.utime(tmp_path / f"{name}.json", (10**9, 10**9))
        log_df = load.reload_files(spark, f"{tmp_path}/*.json", target).orderBy(
            "bundle_id"
        )
        return log_df.select("load_run", "outcome", "inserted_rows").collect()

    first_log = write_and_reload(day10={"a": 1, "b": 1}, day9={"a": 2})
    assert first_log == [(1, "loaded", 1), (1, "loaded", 1)]
    assert write_and_reload(day10={"c": 3, "b": 3}) == [
        *first_log,
        (2, "unchanged", 0),
        (2, "loaded", 1),
    ]
    ledger_df = Warehouse(spark, target).read("ledger").select("id", "amount")
    assert dict(ledger_df.collect()) == {"a": 2, "b": 1, "c": 3}


def test_interrupted_backlog_load_keeps_committed_batches(
    spark, awkward, target, monkeypatch, dying_commits
):
    bundles = awkward.tables["json_bundles"]
    (file,) = Path(awkward.source).glob("json_bundles.parquet/*")
    monkeypatch.setattr(load, "COMMIT_BYTES", file.stat().st_size * 0.6)
    with dying_commits(after_committing=True):
        load.run_load_bundles(spark, awkward.source, target)
    assert 0 < Warehouse(spark, target).read(load.LOAD_LOG).count() < len(bundles)
    load.run_load_bundles(spark, awkward.source, target)
    assert_same_tables(Warehouse(spark, target), brute_force.load(bundles))


@pytest.mark.parametrize(
    "job, prefix", [(load.reload_files, ""), (load.run_load_bundles, "json:")]
)
def test_small_files_are_packed_into_few_partitions(
    spark, tmp_path, target, configure, monkeypatch, job, prefix
):
    open_cost_key = "spark.sql.files.openCostInBytes"
    configure({open_cost_key: "32m", "spark.sql.files.minPartitionNum": "2"})
    for i in range(100):
        (tmp_path / f"{i}.json").write_text(json.dumps(document(ledger=[{"id": i}])))
    task_counts = []
    original_materialize = load.materialize

    def materialize_and_count_tasks(df, **options):
        materialized_df = original_materialize(df, **options)
        task_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(load, "materialize", materialize_and_count_tasks)
    job(spark, f"{prefix}{tmp_path}/*.json", target)
    assert Warehouse(spark, target).read("ledger").count() == 100
    assert max(task_counts) <= 3
    assert spark.conf.get(open_cost_key) == "32m"


def test_files_are_numbered_without_listing_paths_in_python(
    spark, tmp_path, monkeypatch
):
    names = [
        "0",
        "00",
        "007",
        "7",
        "7a",
        "10",
        "9" * 30,
        "a",
        "a2b9",
        "a2b10",
        "a10",
        "a-1",
        "é",
    ]
    for name in names:
        (tmp_path / name).write_text("" if name == "10" else name)
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    files_df = read_bundle_files(spark.read, tmp_path, numbered=True).select(
        "position", "body"
    )
    assert sorted(files_df.collect()) == [
        (position, "" if name == "10" else name)
        for position, name in enumerate(names, 1)
    ]


def test_gzip_file_is_decompressed_without_affecting_other_bundles(spark, tmp_path):
    # The byte order mark and the invalid UTF-8 byte are synthetic.
    (tmp_path / "1.json").write_bytes(b"\xef\xbb\xbf{}\r\n\xff")

    def collect_bundles() -> list[tuple]:
        files_df = read_bundle_files(spark.read, tmp_path, numbered=True)
        return sorted(
            files_df.selectExpr("position", "hex(body)", "bundle_id").collect()
        )

    (plain_before,) = collect_bundles()
    (tmp_path / "2.json.gz").write_bytes(gzip.compress(b"{}"))
    plain_after, decompressed = collect_bundles()
    assert (plain_after, plain_before[1], decompressed[1]) == (
        plain_before,
        "EFBBBF7B7D0D0AFF",
        "7B7D",
    )
