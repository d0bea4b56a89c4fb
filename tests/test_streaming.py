"""Tests that streaming output is unaffected by arrival order, batching and crash recovery."""

import json
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from closebook import Warehouse
from closebook.operators import joins
from closebook.sources.schemas import JOURNALS
from closebook.streaming import deliveries, journals, ledger
from tests import brute_force
from tests.samples import document, append_parquet_file, line, write_source
from tests.support import assert_same_rows, run_reference_query, collect_rows


@pytest.fixture
def run_roughly(
    spark, awkward, tmp_path, target, dying_commits
) -> Callable[..., DataFrame]:
    """Return a job runner that writes the named tables in three randomly ordered chunks.

    It injects two failures: one before a batch is committed, and one after the warehouse commit
    but before Spark records the batch in its checkpoint.
    """

    def run_with_failures(
        job: Callable[..., DataFrame], *streamed_tables: str
    ) -> DataFrame:
        source = tmp_path / "source"
        for name, rows in awkward.tables.items():
            if name not in streamed_tables:
                append_parquet_file(source, name, rows)

        def write_chunk(index: int) -> None:
            for name in streamed_tables:
                rows = awkward.tables[name]
                append_parquet_file(
                    source, name, random.Random(name).sample(rows, len(rows))[index::3]
                )

        write_chunk(0)
        with dying_commits(after_committing=True):
            job(spark, str(source), target)
        write_chunk(1)
        with dying_commits():
            job(spark, str(source), target)
        write_chunk(2)
        return job(spark, str(source), target)

    return run_with_failures


def compute_expected_monthly_trend(tables: dict, output_dir: Path) -> list[dict]:
    """Return the expected monthly totals after upserting every delivered journal header."""
    headers = {row["journal_id"]: row for row in tables[JOURNALS.name]}
    for _, _, row in brute_force.delivered(tables["json_bundles"], JOURNALS):
        headers[row["journal_id"]] = row
    source = write_source(output_dir, tables | {JOURNALS.name: list(headers.values())})
    monthly_rows = run_reference_query("pnl_monthly_trend", source)
    return [
        {name: row[name] for name in row if name != "net_margin"}
        for row in monthly_rows
    ]


def test_monthly_totals(awkward, run_roughly):
    totals_df = run_roughly(ledger.run_stream_pnl_monthly, "ledger")
    assert_same_rows(
        collect_rows(totals_df),
        run_reference_query("stream_pnl_monthly", awkward.source),
    )


def test_journal_activity(awkward, run_roughly):
    weekly_df = run_roughly(journals.run_stream_journal_activity, "journal_entries")
    assert_same_rows(
        collect_rows(weekly_df),
        run_reference_query("stream_journal_activity", awkward.source),
    )


def test_each_row_is_either_clean_or_quarantined(spark, awkward, target, run_roughly):
    violations = collect_rows(run_roughly(ledger.run_stream_ledger_quality, "ledger"))
    assert_same_rows(
        violations, run_reference_query("stream_ledger_quality", awkward.source)
    )
    quarantined_ids = {row["ledger_id"] for row in violations}
    clean_rows = [
        row for row in awkward.tables["ledger"] if row["id"] not in quarantined_ids
    ]
    assert_same_rows(
        collect_rows(Warehouse(spark, target).read(ledger.CLEAN_ROWS)), clean_rows
    )


def test_recheck_releases_quarantined_rows_after_journal_arrives(
    spark, make_source, target
):
    source = make_source(
        ledger=[line("sound"), line("early", journal_id="J9"), line("bad", None)]
    )
    assert ledger.run_stream_ledger_quality(spark, source, target).count() == 2
    append_parquet_file(source, "journal_entries", [{"journal_id": "J9"}])
    violations_df = ledger.run_stream_ledger_quality(
        spark, source, target, recheck=True
    )
    assert [row.ledger_id for row in violations_df.collect()] == ["bad"]
    clean_df = Warehouse(spark, target).read(ledger.CLEAN_ROWS)
    assert sorted(row.id for row in clean_df.collect()) == ["early", "sound"]


def test_lines_stay_pending_until_header_arrives(spark, awkward, target, run_roughly):
    posted_df = run_roughly(ledger.run_stream_posted_lines, "ledger", "journal_entries")
    assert_same_rows(
        collect_rows(posted_df),
        run_reference_query("stream_posted_lines", awkward.source),
    )
    resolved_ids = {
        None,
        *(row["journal_id"] for row in awkward.tables["journal_entries"]),
    }
    pending_rows = Warehouse(spark, target).read(ledger.PENDING_LINES).collect()
    assert sorted(row.ledger_id for row in pending_rows) == sorted(
        row["id"]
        for row in awkward.tables["ledger"]
        if row["journal_id"] not in resolved_ids
    )


def test_ingest_keeps_earliest_record_regardless_of_arrival_order(
    spark, awkward, target, run_roughly
):
    bundles = awkward.tables["json_bundles"]
    ingested_df = run_roughly(deliveries.run_stream_bundle_ingest, "json_bundles")
    assert_same_rows(
        collect_rows(ingested_df), brute_force.load(bundles).tables["ledger"]
    )
    rejected_df = (
        Warehouse(spark, target)
        .read(deliveries.REFUSED_BUNDLES)
        .filter("reason IS NOT NULL")
    )
    invalid_bundles = [
        bundle
        for bundle in bundles
        if brute_force.outcome(brute_force.parse_bundle(bundle)) != "loaded"
    ]
    assert_same_rows(
        collect_rows(rejected_df.select("bundle_id", "received_at", "body")),
        invalid_bundles,
    )


def test_totals_reflect_latest_journal_status(
    awkward, run_roughly, tmp_path, monkeypatch
):
    # Treat the existing tables as large so that each batch prefilters them by its keys.
    monkeypatch.setattr(joins, "is_small", lambda df: "record_index" in df.columns)
    totals_df = run_roughly(deliveries.run_stream_status_restatement, "json_bundles")
    assert_same_rows(
        collect_rows(totals_df),
        compute_expected_monthly_trend(awkward.tables, tmp_path / "expected"),
    )


def test_ingest_in_single_batch(spark, sample):
    ingested_df = deliveries.run_stream_bundle_ingest(spark, sample.source)
    expected = brute_force.load(sample.tables["json_bundles"]).tables["ledger"]
    assert_same_rows(collect_rows(ingested_df), expected)


def test_ingest_one_json_file_per_batch(spark, tmp_path):
    for index, ids in enumerate(["ab", "bc"]):
        body = document(ledger=[{"id": ledger_id} for ledger_id in ids])
        (tmp_path / f"{index}.json").write_text(json.dumps(body, indent=2))
    ingested_df = deliveries.run_stream_bundle_ingest(
        spark, f"json:{tmp_path}", files_per_batch=1
    )
    assert sorted(row.id for row in ingested_df.collect()) == ["a", "b", "c"]


def test_restatement_in_single_batch(spark, sample, tmp_path):
    totals_df = deliveries.run_stream_status_restatement(spark, sample.source)
    assert_same_rows(
        collect_rows(totals_df), compute_expected_monthly_trend(sample.tables, tmp_path)
    )


def test_stream_can_start_with_empty_source(spark, awkward, tmp_path, target):
    (tmp_path / "journal_entries.parquet").mkdir()
    assert journals.run_stream_journal_activity(spark, str(tmp_path), target).isEmpty()
    append_parquet_file(tmp_path, "journal_entries", awkward.tables["journal_entries"])
    weekly_df = journals.run_stream_journal_activity(spark, str(tmp_path), target)
    assert_same_rows(
        collect_rows(weekly_df),
        run_reference_query("stream_journal_activity", awkward.source),
    )


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, make_source, target
):
    def wait_for_commits(count: int) -> None:
        deadline = time.monotonic() + 120
        while Warehouse(spark, target).version < count:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    source = make_source(ledger=[line("first", 1.0)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            ledger.run_stream_pnl_monthly, spark, source, target, "1 second"
        )
        try:
            wait_for_commits(1)
            append_parquet_file(source, "ledger", [line("second", 2.0)])
            wait_for_commits(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [row.revenue_eur for row in future.result().collect()] == [3.0]


def test_batch_cleans_up_scratch_tables(
    spark, awkward, target, checkpoint_folder, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1500)
    paths_before = set(Path(checkpoint_folder).iterdir())
    ledger.run_stream_ledger_quality(spark, awkward.source, target)
    assert set(Path(checkpoint_folder).iterdir()) == paths_before


def test_resume_fails_when_checkpoint_is_missing(spark, awkward, target):
    warehouse = Warehouse(spark, target)
    warehouse.marks["journal_activity.last_batch"] = 5
    warehouse.commit()
    with pytest.raises(RuntimeError, match="lost the checkpoint"):
        journals.run_stream_journal_activity(spark, awkward.source, target)


def test_batch_does_not_rewrite_unrelated_pending_lines(spark, make_source, target):
    def get_pending_files() -> set[str]:
        return set(Warehouse(spark, target).read(ledger.PENDING_LINES).inputFiles())

    source = make_source(ledger=[line("patient", journal_id="J8")])
    ledger.run_stream_posted_lines(spark, source, target)
    files_before = get_pending_files()
    append_parquet_file(
        source, "ledger", [line("prompt"), line("early", journal_id="J9")]
    )
    posted_df = ledger.run_stream_posted_lines(spark, source, target)
    assert [row.ledger_id for row in posted_df.collect()] == ["prompt"]
    assert files_before < get_pending_files()
