"""Test values exactly on a threshold, where floating-point summation could change the result."""

import pytest

from closebook.reports.audit import run_amount_outliers, run_monetary_unit_sample
from closebook.reports.customers import run_customer_abc_classes
from closebook.reports.rankings import run_pnl_by_entity
from tests.samples import line


@pytest.fixture
def with_amounts(make_source):
    """Return a source factory that writes one revenue line per amount, each for a new customer."""
    return lambda *amounts: make_source(
        ledger=[
            line(f"L{n:04d}", amount, account_number=n)
            for n, amount in enumerate(amounts)
        ]
    )


def test_offsetting_revenue_has_null_margin_and_ties_with_zero(spark, make_source):
    offsetting_lines = [
        line(str(amount), amount, entity_code="B") for amount in (0.1, 0.2, -0.3)
    ]
    source = make_source(ledger=[*offsetting_lines, line("zero", 0.0, entity_code="A")])
    assert run_pnl_by_entity(spark, source).collect() == [
        ("A", 0, 0, 0, None, 1),
        ("B", 0, 0, 0, None, 2),
    ]


def test_abc_class_ends_exactly_at_threshold(spark, with_amounts):
    customers = run_customer_abc_classes(spark, with_amounts(0.7, 0.1, 0.1, 0.05, 0.05))
    assert "".join(row.abc_class for row in sorted(customers.collect())) == "AABBC"


def test_sampling_point_on_boundary_selects_earlier_line(spark, with_amounts):
    sampled_rows = run_monetary_unit_sample(
        spark, with_amounts(*[0.1] * 1000)
    ).collect()
    assert sorted(sampled_rows) == [
        (f"L{2 * n:04d}", 0.1, 1, n + 1) for n in range(500)
    ]


def test_sampling_overflow_error_includes_amount(spark, with_amounts):
    with pytest.raises(Exception, match="value_eur of 9.0E300 is too large"):
        run_monetary_unit_sample(spark, with_amounts(9e300, 5.0)).collect()


def test_abc_threshold_keeps_six_decimal_precision_with_large_amounts(
    spark, with_amounts
):
    customers = run_customer_abc_classes(
        spark, with_amounts(8e17, 2e17, 1e-6)
    ).collect()
    assert [row.abc_class for row in sorted(customers)] == ["A", "A", "C"]


def test_extreme_amounts_are_sampled_and_classified(spark, with_amounts):
    source = with_amounts(9e17, 5.0, 1e17)
    assert sorted(run_monetary_unit_sample(spark, source).collect()) == [
        ("L0000", 9e17, 450, 1),
        ("L0002", 1e17, 50, 451),
    ]
    customers = sorted(run_customer_abc_classes(spark, source).collect())
    assert [row.abc_class for row in customers] == ["A", "C", "B"]


def test_outlier_threshold_is_exclusive(spark, with_amounts):
    source = with_amounts(*[99.0, 100.0, 101.0] * 7, 120.0, 79.5)
    assert [row[3:] for row in run_amount_outliers(spark, source).collect()] == [
        (79.5, 100, 1, -20.5)
    ]
