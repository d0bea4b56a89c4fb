"""Tests that Bloom filters reduce shuffled rows and preserve results, even when saturated."""

import re

import pyarrow.parquet as pq
import pytest

from closebook import Books, Warehouse
from closebook.operators import joins, sieve
from closebook.plans import build, raw_tables
from closebook.quality import report
from closebook.sources.schemas import LEDGER
from closebook.sources.scratch import materialize
from tests import brute_force
from tests.samples import write_source
from tests.support import (
    assert_same_rows,
    run_reference_query,
    executed_plan,
    collect_rows,
)


@pytest.fixture(autouse=True)
def low_broadcast_limit(configure, monkeypatch) -> None:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def ids(spark, start: int, end: int, *extra_ids: str | None):
    extra_df = spark.createDataFrame([(value,) for value in extra_ids], "id string")
    range_df = spark.range(start, end).selectExpr("string(id) AS id")
    return materialize(range_df.union(extra_df).selectExpr("md5(id) AS id").coalesce(1))


@pytest.mark.parametrize("words", [1, 16, sieve.WORDS])
def test_bloom_filter_join_matches_inner_join(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = ids(spark, 0, 2000, None, "5", "500")
    keys_df = ids(spark, 200, 2100, None, "500", "600")
    assert_same_rows(
        collect_rows(sieve.bloom_filter_join(df, keys_df)),
        collect_rows(df.join(keys_df, "id")),
    )


def test_build_lines_for_checks_avoids_shuffle_on_journal_id(
    spark, generated, monkeypatch
):
    monkeypatch.setattr(build, "materialize", lambda df, **options: df)
    books = Books.read(spark, generated.source)
    lines_df = build.build_lines_for_checks(books)
    assert not re.search(r"hashpartitioning\(journal_id", executed_plan(lines_df))
    assert_same_rows(
        collect_rows(lines_df), collect_rows(books.lines.select(lines_df.columns))
    )


def test_uniqueness_check_aggregates_only_duplicate_ids(spark, monkeypatch):
    row_counts = []
    count_failures = report._failures_per_value
    monkeypatch.setattr(
        report,
        "_failures_per_value",
        lambda models, checks: row_counts.append(models["m"].count())
        or count_failures(models, checks),
    )
    models = {"m": ids(spark, 0, 2000, None, None, "7", "7", "8")}
    assert (
        report.quality_report(models, [report.unique("m", "id")]).first().failures == 2
    )
    assert row_counts == [5]


def test_large_batch_joins_only_overlapping_existing_keys(spark, target, monkeypatch):
    existing_counts = []
    original_unseen_keys = raw_tables.unseen_keys
    monkeypatch.setattr(
        raw_tables,
        "unseen_keys",
        lambda df, existing_df, key: existing_counts.append(existing_df.count())
        or original_unseen_keys(df, existing_df, key),
    )
    warehouse = Warehouse(spark, target)
    raw_tables.append_new_keys(warehouse, LEDGER, ids(spark, 0, 3000))
    appended_df = raw_tables.append_new_keys(warehouse, LEDGER, ids(spark, 2990, 4000))
    assert (appended_df.count(), existing_counts) == (1000, [10])
    metadata = pq.read_metadata(appended_df.inputFiles()[0].removeprefix("file://"))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_bundles_to_pnl_matches_reference_with_bloom_filters(
    spark, generated, target, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "WORDS", 64)
    loaded = brute_force.load(generated.tables["json_bundles"], generated.tables)
    expected_source = write_source(tmp_path / "loaded", loaded.tables)
    mart_df = build.run_bundles_to_pnl(spark, generated.source, target)
    assert_same_rows(
        collect_rows(mart_df), run_reference_query("pnl_monthly", expected_source)
    )
    report_df = Warehouse(spark, target).read(build.REPORT_TABLE)
    assert_same_rows(
        collect_rows(report_df), run_reference_query("quality_report", expected_source)
    )
