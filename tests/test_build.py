"""Test building, validating and publishing the mart, on data small enough to verify by hand."""

from datetime import date, datetime

import pytest

from closebook import Books, Warehouse
from closebook.books import MART_TABLE
from closebook.jobs import discover_jobs
from closebook.plans import build, catalog, load, quarantine, refresh
from closebook.quality.report import ChecksFailedError
from tests.samples import (
    make_bundle,
    clean_tables,
    document,
    append_parquet_file,
    line,
    rows,
)
from tests.support import assert_same_rows, run_reference_query, collect_rows

CLEAN = clean_tables()
FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)

# Expected revenue, expense, net and line count for the clean tables, by CRM customer and month.
CLEAN_MART = {
    ("S1", FEBRUARY): (158.0, 30.0, 128.0, 3),
    ("S2", MARCH): (0.0, 220.0, -220.0, 1),
    (None, MARCH): (51.0, 0.0, 51.0, 2),
}

# Overrides for the clean tables, each paired with the expected failure count per check.
DEFECTS = {
    "none": ({}, {}),
    "missing_rate": (
        {"fx_rates": CLEAN["fx_rates"][:3]},
        {
            ("lines", "not_null", "rate_to_eur"): 2,
            ("lines", "not_null", "amount_eur"): 2,
            ("mart", "not_null", "expense_eur"): 1,
            ("mart", "not_null", "net_eur"): 1,
        },
    ),
    "repeated_rate": (
        {"fx_rates": CLEAN["fx_rates"] + rows("fx_rates", ("2026-02", "USD", 1.08))},
        {
            ("fx_rates", "unique_rate", None): 1,
            ("lines", "unique", "ledger_id"): 1,
            ("lines", "no_fanout", None): 1,
        },
    ),
    "broken_keys": (
        {"ledger": CLEAN["ledger"] + [line("a"), line("a"), line(None), line(None)]},
        {
            ("ledger", "unique", "id"): 1,
            ("ledger", "not_null", "id"): 2,
            ("lines", "unique", "ledger_id"): 1,
            ("lines", "not_null", "ledger_id"): 2,
        },
    ),
    "asset_flagged_as_pnl": (
        {
            "accounts": [
                account | {"is_pl_account": True} for account in CLEAN["accounts"]
            ]
        },
        {("mart", "reconciles", None): 1},
    ),
}


def stored_mart(spark, target: str) -> dict:
    mart = Warehouse(spark, target).read(MART_TABLE).collect()
    return {(row.salesforce_customer_id, row.pnl_month): row[-4:] for row in mart}


def non_passing_statuses(results) -> dict[str, str]:
    return {
        row.model: row.status for row in results.collect() if row.status != "passed"
    }


def test_rebuild_overwrites_entire_mart(spark, make_source, target):
    build.run_pnl_monthly(spark, make_source(), target)
    assert stored_mart(spark, target) == CLEAN_MART

    build.run_pnl_monthly(spark, make_source(ledger=[line("only", 7.0)]), target)
    assert stored_mart(spark, target) == {("S1", FEBRUARY): (7.0, 0.0, 7.0, 1)}


def test_per_eur_quote_divides_amount_by_rate(spark, make_source, target):
    source = make_source(ledger=[line("a", 108.0, currency="USD")])
    build.run_pnl_monthly(spark, source, target, quote="per_eur")
    assert stored_mart(spark, target) == {("S1", FEBRUARY): (100.0, 0.0, 100.0, 1)}


def test_interrupted_build_preserves_previous_mart(
    spark, make_source, target, dying_commits
):
    build.run_pnl_monthly(spark, make_source(), target)
    with dying_commits():
        build.run_pnl_monthly(spark, make_source(ledger=[line("only")]), target)
    assert stored_mart(spark, target) == CLEAN_MART


@pytest.mark.parametrize("defect", DEFECTS)
def test_defect_fails_only_expected_checks(spark, make_source, defect):
    overrides, expected = DEFECTS[defect]
    report = build.run_quality_report(spark, make_source(**overrides)).collect()
    assert len(report) == 74
    assert {row[:3]: row.failures for row in report if not row.passed} == expected


def test_gated_build_publishes_only_when_checks_pass(spark, make_source, target):
    assert (
        non_passing_statuses(
            build.run_gated_build(spark, make_source(), target, strict=True)
        )
        == {}
    )
    assert stored_mart(spark, target) == CLEAN_MART

    for defect, expected in {
        "repeated_rate": {"fx_rates": "failed", "lines": "skipped", "mart": "skipped"},
        "missing_rate": {"lines": "failed", "mart": "skipped"},
        "asset_flagged_as_pnl": {"mart": "failed"},
    }.items():
        with pytest.raises(ChecksFailedError):
            build.run_gated_build(
                spark, make_source(**DEFECTS[defect][0]), target, strict=True
            )
        assert (
            non_passing_statuses(Warehouse(spark, target).read(build.RESULTS_TABLE))
            == expected
        )
        assert stored_mart(spark, target) == CLEAN_MART


def test_quarantined_rows_include_all_failure_reasons(spark, make_source, target):
    invalid_lines = [
        line("q1", None, territory="cz"),
        line("q2", date=None),
        line("q3", account_code="9999", account_number=5),
        line("unposted", None, journal_id="JU"),
    ]
    duplicates = rows("salesforce_customers", ("T1", False, 5), ("T2", False, 5))
    source = make_source(
        ledger=CLEAN["ledger"] + invalid_lines,
        salesforce_customers=CLEAN["salesforce_customers"] + duplicates,
    )
    quarantine.run_quarantined_pnl_build(spark, source, target)

    assert stored_mart(spark, target) == CLEAN_MART
    assert_same_rows(
        collect_rows(Warehouse(spark, target).read(quarantine.QUARANTINE_TABLE)),
        [
            invalid_lines[0] | {"reasons": ["missing_amount", "bad_territory"]},
            invalid_lines[1] | {"reasons": ["missing_date", "no_single_rate"]},
            invalid_lines[2]
            | {"reasons": ["unclassified_account", "ambiguous_customer"]},
        ],
    )


def test_refresh_rewrites_only_affected_month_partitions(spark, make_source, target):
    posted_at = datetime(2026, 4, 1)
    late_journal = rows("journal_entries", ("JL", "ERP", "clerk", "posted", posted_at))
    source = make_source(
        ledger=CLEAN["ledger"] + [line("late", 2.0, journal_id="JL")],
        journal_entries=CLEAN["journal_entries"] + late_journal,
    )
    build.run_pnl_monthly(spark, make_source(), target)
    _, march_partition = Warehouse(spark, target).folders(MART_TABLE)

    for is_first_run in (True, False):
        summary = refresh.run_incremental_pnl_refresh(spark, source, target)
        replaced = dict(summary.select("pnl_month", "replaced").collect())
        assert replaced == {FEBRUARY: is_first_run, MARCH: False}
        assert stored_mart(spark, target) == CLEAN_MART | {
            ("S1", FEBRUARY): (160, 30, 130, 4)
        }
        assert march_partition in Warehouse(spark, target).folders(MART_TABLE)


def test_incremental_refresh_matches_full_rebuild(spark, make_source, target):
    january = date(2026, 1, 1)

    def with_journals(**statuses: str) -> dict:
        extra = rows(
            "journal_entries",
            *((id, "", "", status) for id, status in statuses.items()),
        )
        return {"journal_entries": CLEAN["journal_entries"] + extra}

    ledger = CLEAN["ledger"] + [line("x", journal_id="X")]
    ledger += [line(f"y{day}", journal_id="Y", date=day) for day in (january, None)]
    other_customers = {"salesforce_customers": CLEAN["salesforce_customers"][:1]}
    tables, partitions = {}, set()
    for overrides, expected in [
        (
            {"ledger": ledger} | with_journals(X="unposted", Y="posted"),
            {FEBRUARY, MARCH},
        ),
        (with_journals(X="posted", Y="error"), {january, FEBRUARY, None}),
        ({"ledger": [*ledger, line("late")]} | other_customers, {FEBRUARY, MARCH}),
        ({"fx_rates": CLEAN["fx_rates"][:3]}, {MARCH}),
    ]:
        tables |= overrides
        source = make_source(**tables)
        refresh.run_incremental_pnl_refresh(spark, source, target)
        warehouse = Warehouse(spark, target)
        assert_same_rows(
            collect_rows(warehouse.read(MART_TABLE)),
            run_reference_query("pnl_monthly", source),
        )
        rewritten = {
            name.split("=")[-1]
            for name in partitions - set(warehouse.folders(MART_TABLE))
        }
        if partitions:
            assert rewritten == {
                str(month or "__HIVE_DEFAULT_PARTITION__") for month in expected
            }
        partitions = set(warehouse.folders(MART_TABLE))


def test_refresh_handles_null_and_pre_gregorian_dates(spark, make_source):
    days = [None, date(24, 5, 17), date(1582, 10, 10)]
    source = make_source(ledger=[line(str(day), date=day) for day in days])
    summary = refresh.run_incremental_pnl_refresh(spark, source)
    assert_same_rows(
        collect_rows(summary), run_reference_query("incremental_pnl_refresh", source)
    )


@pytest.fixture(scope="module")
def mart_without_ledger(spark, awkward, tmp_path_factory) -> str:
    source = str(tmp_path_factory.mktemp("published"))
    for name in awkward.tables.keys() - {"ledger"}:
        append_parquet_file(source, name, awkward.tables[name])
    build.run_pnl_monthly(spark, awkward.source, target=source)
    return source


@pytest.mark.parametrize(
    "report",
    [
        "pnl_headline",
        "pnl_monthly_trend",
        "pnl_by_business_unit",
        "pnl_entity_territory_pivot",
        "top_customers",
        "consolidated_pnl_rollup",
        "margin_mix_bridge",
        "intercompany_elimination",
    ],
)
def test_reports_read_stored_mart(spark, awkward, mart_without_ledger, report):
    actual = discover_jobs()[report](spark, mart_without_ledger)
    assert_same_rows(collect_rows(actual), run_reference_query(report, awkward.source))


def reported_revenues(spark, source: str) -> list[float]:
    """Return total revenue from a report that can read the mart and from one that cannot."""
    reports = (
        discover_jobs()[name]
        for name in ("pnl_by_entity", "revenue_by_entity_territory_month")
    )
    return [
        sum(row.revenue_eur for row in report(spark, source).collect())
        for report in reports
    ]


def test_reports_bypass_stale_mart_after_inputs_change(spark, make_source):
    bundle = make_bundle(1, document(ledger=[line("delivered", 43.0)]))
    source = make_source(ledger=[line("stored", 100.0)], json_bundles=[bundle])
    build.run_pnl_monthly(spark, source, f"file://{source}/")
    assert Books.read(spark, source).has_current_mart

    append_parquet_file(source, "ledger", [line("landed", 7.0)])
    assert reported_revenues(spark, source) == [107, 107]
    build.run_pnl_monthly(spark, source, source)
    load.run_load_new_keys(spark, source, source)
    assert reported_revenues(spark, source) == [150, 150]
    assert discover_jobs()["check_reconciliation"](spark, source).collect() == [
        (150, 107, False)
    ]


def test_fx_quote_convention_is_stored_with_mart(spark, make_source):
    source = make_source(ledger=[line("a", 108.0, currency="USD")])
    build.run_pnl_monthly(spark, source, source, quote="per_eur")
    assert reported_revenues(spark, source) == [100, 100]
    assert discover_jobs()["check_reconciliation"](spark, source).collect() == [
        (100, 100, True)
    ]


def test_catalog_describes_every_published_column(spark, make_source, target):
    entries = catalog.run_publish_model_catalog(
        spark, make_source(territories=[]), target
    ).collect()
    columns = {row[:2]: row for row in entries}
    assert len({row.model for row in entries}) == 13
    assert len(
        {(row.model, row.description) for row in entries if row.description}
    ) == len(entries)
    assert sum(len(row.checks.split(",")) for row in entries if row.checks) == 71
    assert columns["ledger", "gl_account_id"][-2:] == ("not_null,relationships", 9)
    assert columns["fx_rates", "fx_month_date"][2::2] == ("date", "")
    assert columns["territories", "region"].row_count == 0

    for field in Warehouse(spark.newSession(), target).read(MART_TABLE).schema:
        assert field.metadata["comment"] == columns["mart", field.name].description
    assert all(row.comment for row in spark.sql("DESCRIBE ledger_posted_eur").collect())
