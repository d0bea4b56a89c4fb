"""Test custom data quality checks and edge cases that the shared test tables cannot contain."""

import json
from collections import Counter

import pytest

from closebook import Warehouse
from closebook.quality import extended, findings, offenders
from closebook.quality.report import (
    ColumnCheck,
    QueryCheck,
    quality_report,
    relationship,
)
from closebook.sources.schemas import IX_CODES
from tests.samples import ERP, line, rows
from tests.support import run_reference_query


def test_custom_checks_run_alongside_built_in_checks(spark):
    models = {
        "budget": spark.createDataFrame(
            [(-0.0,), (1.5,), (1.5,), (None,)], "code double"
        ),
        IX_CODES.name: spark.createDataFrame([(0.0,), (None,)], "ix_code double"),
    }
    suite = [
        relationship("budget", "code", IX_CODES),
        ColumnCheck("budget", "below_ten", "code", looks_at="code >= 10"),
        QueryCheck("budget", "is_empty", lambda dfs: dfs["budget"]),
    ]
    assert sorted(quality_report(models, suite).collect()) == [
        ("budget", "below_ten", "code", 0, True),
        ("budget", "is_empty", None, 4, False),
        ("budget", "relationships", "code", 2, False),
    ]


def test_counts_column_constraint_violations(spark, make_source):
    source = make_source(
        ledger=[
            line(None),
            line("x" * 64, currency="€€€"),
            line("x" * 65, currency="EURO"),
        ],
        **{ERP: rows(ERP, ("12345",), ("",))},
    )
    report = extended.run_column_constraint_violations(spark, source).filter(
        "NOT passed"
    )
    assert {row[:3]: row.failures for row in report.collect()} == {
        ("ledger", "null_key", "id"): 1,
        ("ledger", "too_long", "id"): 1,
        ("ledger", "too_long", "currency"): 1,
        (ERP, "bad_uuid", "id"): 2,
    }


def test_duplicate_numeric_keys_are_reported_without_scientific_notation(
    spark, make_source
):
    source = make_source(ix_codes=rows("ix_codes", (1.74,), (1e8,), (None,)) * 2)
    duplicates = findings.run_check_unique(spark, source).select(
        "repeated_value", "row_count"
    )
    assert dict(duplicates.collect()) == {"1.74": 2, "100000000": 2}


@pytest.mark.parametrize("sign", [1, -1])
def test_total_on_half_cent_boundary_reconciles(
    spark, make_source, many_partitions, sign
):
    ledger = [line(f"L{n}", sign * 0.07, territory=f"T{n % 9}") for n in range(1001)]
    source = make_source(
        ledger=ledger, fx_rates=rows("fx_rates", ("2026-02", "EUR", 0.5))
    )
    result = findings.run_check_reconciliation(spark, source).collect()
    assert result == [(sign * 35.04, sign * 35.04, True)]


def test_totals_too_large_for_cent_precision_reconcile(
    spark, make_source, many_partitions
):
    amounts = [1e17, *(n * 1.37 for n in range(3000))]
    ledger = [
        line(f"L{n}", amount, territory=f"T{n % 50}")
        for n, amount in enumerate(amounts)
    ]
    (result,) = findings.run_check_reconciliation(
        spark, make_source(ledger=ledger)
    ).collect()
    assert result.passed and result.actual_total_eur == pytest.approx(
        sum(amounts), rel=1e-12
    )


@pytest.mark.parametrize("huge", [5e15, 5e300])
def test_large_offsetting_amounts_do_not_mask_mismatch(
    spark, make_source, many_partitions, huge
):
    source = make_source(
        ledger=[
            line("a", huge),
            line("b", -huge, territory="DE"),
            line("c", 5e5, account_code="3"),
        ],
        accounts=rows(
            "accounts", ("4000", "", "Revenue", "", True), ("3", "", "Equity", "", True)
        ),
    )
    assert findings.run_check_reconciliation(spark, source).collect() == [
        (5e5, 0, False)
    ]


def test_stored_failures_match_report_counts_and_clear_when_fixed(
    spark, awkward, make_source, target
):
    failures = offenders.run_store_check_failures(
        spark, awkward.source, target
    ).collect()
    assert Counter(row[:2] for row in failures) == {
        (row["check_name"], row["column_name"]): row["failures"]
        for row in run_reference_query("quality_report", awkward.source)
        if row["model"] == "mart" and row["column_name"] and row["failures"]
    }

    source = make_source(ledger=[line(None, journal_id="JU", currency="EURO")])
    assert offenders.run_store_check_failures(spark, source, target).collect() == []
    violations = sorted(
        Warehouse(spark, target).read(offenders.CONSTRAINT_FAILURES).collect()
    )
    assert [row[:3] for row in violations] == [
        ("ledger", "currency", "too_long"),
        ("ledger", "id", "null_key"),
    ]
    assert json.loads(violations[0].record)["currency"] == "EURO"
