"""Tests for the supported source types and for exporting tables as JSON bundles."""

import json
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from closebook import Books
from closebook.operators import joins
from closebook.plans.export import (
    IncompleteExportError,
    validate_export,
    run_export_json_bundles,
)
from closebook.plans.load import run_load_bundles
from closebook.plans.views import run_publish_staging_views
from closebook.sources.bundle_files import read_json_bundle
from closebook.sources.bundles import read_bundle_files
from closebook.sources.schemas import (
    CRM_CUSTOMERS,
    IX_CODES,
    JOURNALS,
    LEDGER,
    RAW_TABLES,
)
from closebook.sources.tables import Source, conform_schema
from tests import brute_force
from tests.samples import document, line, rows
from tests.support import (
    assert_same_rows,
    run_reference_query,
    executed_plan,
    collect_rows,
)


def test_conform_schema_adds_drops_reorders_and_casts_columns(spark):
    input_df = spark.sql(
        "SELECT '2024-01-31' AS created_date, 'x' AS memo, 3 AS ix_code"
    )
    conformed_df = conform_schema(input_df, IX_CODES.fields)
    assert conformed_df.dtypes == [
        (field.name, field.type) for field in IX_CODES.fields
    ]
    assert conformed_df.collect() == [(3.0, None, None, None, date(2024, 1, 31))]


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_other_file_formats_return_same_rows(spark, awkward, tmp_path, file_format):
    for table in (LEDGER, JOURNALS, CRM_CUSTOMERS):
        writer = Source(spark, awkward.source).scan(table).write.format(file_format)
        writer.save(str(tmp_path / f"{table.name}.{file_format}"))
        assert_same_rows(
            collect_rows(Source(spark, tmp_path).scan(table)),
            awkward.tables[table.name],
        )


def test_reads_csv_in_database_export_format(spark, tmp_path):
    (tmp_path / "ix_codes.csv").write_text(
        "ix_code,description,category,is_active,created_date\n"
        '1.74,"two\nlines, ""quoted""","",t,2024-01-31\n'
        "2, padded ,,f,\n"
    )
    assert Source(spark, tmp_path).scan(IX_CODES).collect() == [
        (1.74, 'two\nlines, "quoted"', "", True, date(2024, 1, 31)),
        (2.0, " padded ", None, False, None),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="No table ledger"):
        Source(spark, tmp_path).scan(LEDGER)


def test_large_bucketed_tables_join_without_shuffle(
    spark, make_source, configure, monkeypatch
):
    source = make_source(
        ledger=[line(f"L{n}", journal_id=f"J{n % 300}") for n in range(600)],
        journal_entries=rows(
            "journal_entries", *((f"J{n}", "", "", "posted") for n in range(250))
        ),
    )
    file_books = Books.read(spark, source)
    spark.sql("CREATE NAMESPACE bucketed")
    for table in (LEDGER, JOURNALS):
        file_books.raw(table).write.bucketBy(4, "journal_id").saveAsTable(
            f"bucketed.{table.name}"
        )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    posted_df = Books.read(spark, "catalog:bucketed").posted
    assert "Exchange" not in executed_plan(posted_df)
    assert_same_rows(collect_rows(posted_df), collect_rows(file_books.posted))


def test_views_over_catalog_tables_persist_across_sessions(spark, awkward):
    spark.sql("CREATE NAMESPACE landed")
    for table in RAW_TABLES:
        spark.catalog.createTable(
            f"landed.{table.name}", f"{awkward.source}/{table.name}.parquet"
        )
    run_publish_staging_views(spark, "catalog:landed", namespace="landed")
    rates_df = spark.newSession().table("landed.staged_fx_rates")
    assert_same_rows(
        collect_rows(rates_df), run_reference_query("stage_fx_rates", awkward.source)
    )


def test_export_writes_each_row_once_and_respects_max_records(spark, sample, target):
    ledger_df = run_export_json_bundles(spark, sample.source, target, max_records=400)
    assert_same_rows(collect_rows(ledger_df), sample.tables[LEDGER.name])

    bodies = [json.loads(file.read_bytes()) for file in Path(target).glob("part-*")]
    for body in bodies:
        assert brute_force.outcome(body) == "loaded"
        assert sum(len(brute_force.section(body, table)) for table in RAW_TABLES) <= 400
    for table in RAW_TABLES:
        records = [
            record for body in bodies for record in brute_force.section(body, table)
        ]
        exported_rows = [brute_force.typed_row(record, table) for record in records]
        assert sorted(map(repr, exported_rows)) == sorted(
            map(repr, sample.tables[table.name])
        )


def test_export_and_load_round_trip_is_lossless(spark, make_source, tmp_path, target):
    amounts = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -123456789.12345679, 1e22]
    ledger_rows = [line(f'"{amount}"\n\\ 🧾', amount) for amount in amounts]
    run_export_json_bundles(
        spark, make_source(ledger=ledger_rows), str(tmp_path / "export")
    )
    run_load_bundles(spark, f"json:{tmp_path}/export", target)
    loaded_rows = collect_rows(Source(spark, target).scan(LEDGER))
    assert sorted(map(repr, loaded_rows)) == sorted(map(repr, ledger_rows))


def test_incomplete_export_fails_validation(spark, make_source, tmp_path):
    (tmp_path / "part.json").write_text(json.dumps(document(ledger=[{"id": "a"}])))
    tables = {LEDGER: Source(spark, make_source()).scan(LEDGER)}
    with pytest.raises(IncompleteExportError, match="'ledger': -8"):
        validate_export(tables, read_bundle_files(spark.read, tmp_path))


# These malformed sections are synthetic test data.
@pytest.mark.parametrize("section", [None, [{"id": "a", "amount": "n/a"}]])
def test_strict_reader_fails_on_malformed_bundle(spark, tmp_path, section):
    (tmp_path / "part.json").write_text(json.dumps(document(ledger=section)))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="no array at|MALFORMED_RECORD"
    ):
        read_json_bundle(spark, tmp_path, LEDGER).collect()
