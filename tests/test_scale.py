"""Tests for the query plan properties needed to handle very large or highly skewed ledgers."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebook import Books
from closebook.jobs import discover_jobs
from closebook.operators import joins
from closebook.operators.merge import unseen_keys
from closebook.plans.refresh import in_months
from closebook.reports import drilldowns, rankings
from closebook.sources import scratch
from closebook.sources.schemas import LEDGER
from closebook.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    run_reference_query,
    executed_plan,
    collect_rows,
)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Lower the size thresholds so the ledger, journals and customers are treated as large."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.fixture
def skewed_books(spark, generated) -> Books:
    """Return Books with a third of the ledger rows in one journal and a third on one customer."""
    books = Books.read(spark, generated.source)
    hot_journal_id = (
        books.journals.where("journal_status = 'posted'").first().journal_id
    )
    skewed_columns = {
        "journal_id": F.expr(f"if(hash(id) % 3 = 0, '{hot_journal_id}', journal_id)"),
        "account_number": F.expr("if(xxhash64(id) % 3 = 0, 7, account_number)"),
    }
    ledger_df = books.raw(LEDGER).withColumns(skewed_columns).repartition(8)
    return books.replacing(LEDGER, materialize(ledger_df))


@pytest.mark.parametrize("model", ["posted", "lines", "weighted_lines"])
def test_hot_keys_are_spread_across_partitions(
    skewed_books, as_if_large, configure, model
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.files.minPartitionNum": "8"}
    )
    df = getattr(skewed_books, model).withColumn("task", F.spark_partition_id())
    partition_sizes = Counter(row["task"] for row in collect_rows(df)).values()
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_aqe_handles_skew_missed_by_sampling(skewed_books, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "hot_keys", lambda df, key: {})
    plan = executed_plan(skewed_books.mart)
    skew_join_keys = re.findall(r"Join\(skew=true\) \[(\w+)#", plan)
    assert sorted(skew_join_keys) == ["customer_account_id", "journal_id"]
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "ledger_posted_eur",
        "ledger_to_mart_bridge",
        "check_relationships",
        "duplicate_postings",
        "retired_master_data_usage",
        "stream_posted_lines",
        "quality_report",
        "quarantined_pnl_build",
        "incremental_pnl_refresh",
        "pnl_star_view",
    ],
)
def test_hot_key_handling_preserves_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1500)
    actual_df = discover_jobs()[name](spark, awkward.source)
    assert_same_rows(collect_rows(actual_df), run_reference_query(name, awkward.source))


def test_report_pushes_down_filters_and_prunes_columns(spark, generated, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(rankings.run_pnl_by_entity(spark, generated.source))
    assert "EqualTo(status,posted)" in plan
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*amount.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == (
        "journal_id account_number account_code date currency amount entity_code".split()
    )


def test_refresh_pushes_down_month_filter(spark, generated, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    ledger_df = Books.read(spark, generated.source).raw(LEDGER)
    month = ledger_df.agg(F.max("date")).first()[0].replace(day=1)
    plan = executed_plan(ledger_df.where(in_months("date", [month])))
    assert f"GreaterThanOrEqual(date,{month})" in plan


def test_largest_expense_lines_applies_group_limit_before_shuffle(spark, generated):
    plan = executed_plan(drilldowns.run_largest_expense_lines(spark, generated.source))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_oversized_lookups_fall_back_to_shuffle_join(
    spark, awkward, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    mart_df = Books.read(spark, awkward.source).mart
    assert "Broadcast" not in executed_plan(mart_df)
    assert_same_rows(
        collect_rows(mart_df), run_reference_query("pnl_monthly", awkward.source)
    )


def test_small_batch_avoids_shuffling_existing_table(
    spark, generated, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100_000)
    existing_df = Books.read(spark, generated.source).raw(LEDGER)
    ids = [(generated.tables["ledger"][0]["id"],), ("new",)]
    new_df = unseen_keys(
        materialize(spark.createDataFrame(ids, "id string")), existing_df, "id"
    )
    assert re.search("BroadcastHashJoin.*LeftSemi", executed_plan(new_df))
    assert new_df.collect() == [("new",)]


def test_two_salted_joins_scan_ledger_once(skewed_books, as_if_large, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(skewed_books.mart)
    assert (
        len(re.findall(r"Join.*\[(?:journal_id|customer_account_id)#\w+, _salt#", plan))
        == 2
    )
    assert len(re.findall(r"ReadSchema: .*amount", plan)) == 1
    assert len(re.findall(r"ReadSchema: .*status", plan)) == 1


def test_reconciliation_scans_ledger_once(spark, awkward, as_if_large, monkeypatch):
    written_dfs = []
    original_write = scratch._write_table
    monkeypatch.setattr(
        scratch,
        "_write_table",
        lambda df, created: written_dfs.append(df) or original_write(df, created),
    )
    result_df = discover_jobs()["check_reconciliation"](spark, awkward.source)
    assert (
        sum(
            "ledger.parquet" in str(df.inputFiles()) for df in [*written_dfs, result_df]
        )
        == 1
    )
