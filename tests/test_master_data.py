"""Tests for master data upserts, SCD Type 2 history, FX rate reloads and dimension backfills."""

from collections import Counter, defaultdict

from closebook import Warehouse
from closebook.plans import master_data
from closebook.sources.schemas import CODE_TABLES, CRM_CUSTOMERS, FX_RATES, JOURNALS
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


def test_upsert_keeps_latest_journal_header(spark, sample, target):
    stored = {row["journal_id"]: row for row in sample.tables["journal_entries"]}
    incoming = brute_force.delivered(sample.tables["json_bundles"], JOURNALS)
    merged = stored | {row["journal_id"]: row for _, _, row in incoming}
    merged.pop(None, None)

    def get_merge_action(key: str) -> str:
        if key not in stored:
            return "inserted"
        return "unchanged" if merged[key] == stored[key] else "updated"

    first_run_df = master_data.run_upsert_journal_entries(spark, sample.source, target)
    expected = [
        row | {"merge_action": get_merge_action(key)} for key, row in merged.items()
    ]
    assert_same_rows(collect_rows(first_run_df), expected)

    rerun_df = master_data.run_upsert_journal_entries(spark, sample.source, target)
    assert_same_rows(
        collect_rows(rerun_df),
        [row | {"merge_action": "unchanged"} for row in expected],
    )


def test_customer_history(spark, sample, target, many_partitions):
    versions_by_id = defaultdict(list)
    for row in sample.tables["salesforce_customers"]:
        versions_by_id[row["id"]].append((row, None))
    for bundle, _, row in brute_force.delivered(
        sample.tables["json_bundles"], CRM_CUSTOMERS
    ):
        if row["id"] is not None and row not in [
            state for state, _ in versions_by_id[row["id"]][-1:]
        ]:
            versions_by_id[row["id"]].append((row, bundle["received_at"]))
    expected = [
        {"id": key, "version": version, **row, "valid_from": valid_from}
        | {"valid_to": versions[version][1] if version < len(versions) else None}
        | {"is_current": version == len(versions)}
        for key, versions in versions_by_id.items()
        for version, (row, valid_from) in enumerate(versions, start=1)
    ]
    master_data.run_crm_customer_history(spark, sample.source, target)
    assert_same_rows(
        collect_rows(Warehouse(spark, target).read(master_data.CRM_HISTORY)), expected
    )


def test_fx_rate_reload_adds_no_duplicates(spark, sample, target):
    stored_counts = Counter(tuple(row.values()) for row in sample.tables["fx_rates"])
    incoming = brute_force.delivered(sample.tables["json_bundles"], FX_RATES)
    incoming_rates = {tuple(row.values()) for _, _, row in incoming} - {
        (None, None, None)
    }
    counts_after = stored_counts | Counter(incoming_rates)
    for counts_before in (stored_counts, counts_after):
        expected = [
            dict(zip(FX_RATES.columns, rate))
            | {"rows_before": counts_before[rate], "rows_after": count}
            for rate, count in counts_after.items()
        ]
        actual = master_data.run_reload_fx_rates(spark, sample.source, target)
        assert_same_rows(collect_rows(actual), expected)


def test_dimension_backfill_preserves_existing_rows_and_is_idempotent(
    spark, awkward, target
):
    first_run_df = master_data.run_fill_dimensions_from_ledger(
        spark, awkward.source, target
    )
    rerun_df = master_data.run_fill_dimensions_from_ledger(
        spark, awkward.source, target
    )
    assert first_run_df.filter("is_new").count() > 0
    assert_same_rows(
        collect_rows(rerun_df),
        [row | {"is_new": False} for row in collect_rows(first_run_df)],
    )

    for table in CODE_TABLES:
        stored = collect_rows(
            Warehouse(spark, target).read(table.name).drop("bundle_id")
        )
        inserted = [row for row in stored if row not in awkward.tables[table.name]]
        assert len(stored) - len(inserted) == len(awkward.tables[table.name])
        assert all(
            row[column] is None for row in inserted for column in table.value_columns
        )
