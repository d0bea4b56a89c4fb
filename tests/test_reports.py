"""Tests that the main reports match hand-calculated values and reconcile with each other."""

from datetime import date
from functools import cache
from itertools import batched

import pytest

from closebook.jobs import discover_jobs
from tests.samples import clean_tables, write_source

FEBRUARY = date(2026, 2, 1)
MARCH = date(2026, 3, 1)
MEASURES = ("revenue_eur", "expense_eur", "net_eur")

# Of the nine clean rows, seven are posted and six of those are on P&L accounts. February has
# revenue of 108 + 50 and expense of 30, all for S1. March has expense of 220 for S2, and revenue
# of 40 + 11 from two customers with no CRM match.
TOTALS, MARGIN = (209, 250, -41), -41 / 209
EXPECTED_REPORT_ROWS = {
    "pnl_headline": [(3, FEBRUARY, MARCH, 2, *TOTALS, MARGIN)],
    "grain_profile": [(1, 1, 1 / 3), (2, 1, 1 / 3), (3, 1, 1 / 3)],
    "pnl_monthly_trend": [
        (FEBRUARY, 158, 30, 128, 128 / 158, 3),
        (MARCH, 51, 220, -169, -169 / 51, 3),
    ],
    "period_completeness": [
        (FEBRUARY, 3, date(2026, 2, 3), date(2026, 2, 28), 2),
        (MARCH, 3, date(2026, 3, 1), date(2026, 3, 6), 3),
    ],
    "pnl_by_entity": [("E1", *TOTALS, MARGIN, 1)],
    "pnl_by_territory": [("CZ", *TOTALS, MARGIN, 1)],
    "pnl_by_business_unit": [("U1", *TOTALS, MARGIN, 250 / 209, 1)],
    "pnl_by_consolidation_group": [("G1", *TOTALS, MARGIN, 1)],
    "pnl_by_ix_code": [(1.74, *TOTALS, 3, 1)],
    "pnl_entity_territory_pivot": [("E1", -41, None, None, None, None, None)],
    "crm_coverage": [(False, 1, 51, 51 / 209), (True, 2, 158, 158 / 209)],
    "crm_line_match_rate": [(7, 5, 5 / 7)],
    "top_customers": [
        (1, "S1", "First Inn", "CZ", 158, 30, 128, 1),
        (2, "S2", "Closed Lodge", "DE", 0, 220, -220, 1),
    ],
    "customer_concentration": [(2, 2, 158, 1, 79)],
}


@pytest.fixture(scope="module")
def clean(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("clean"), clean_tables())


@pytest.fixture(scope="module")
def report(spark, awkward):
    """Return a cached function that runs a named report on the edge-case tables."""
    return cache(lambda name: discover_jobs()[name](spark, awkward.source).collect())


def approx_column_sum(rows: list, column: str) -> float:
    return pytest.approx(sum(row[column] or 0 for row in rows), abs=1e-6)


def group_rows_by(rows: list, *columns: str) -> dict[tuple, list]:
    assert rows
    groups: dict[tuple, list] = {}
    for row in rows:
        groups.setdefault(tuple(row[column] for column in columns), []).append(row)
    return groups


@pytest.mark.parametrize("name", EXPECTED_REPORT_ROWS)
def test_report_matches_expected_rows_on_clean_data(spark, clean, name):
    assert (
        sorted(discover_jobs()[name](spark, clean).collect())
        == EXPECTED_REPORT_ROWS[name]
    )


@pytest.mark.parametrize(
    "name", ["pnl_monthly_trend", *(n for n in EXPECTED_REPORT_ROWS if "_by_" in n)]
)
def test_breakdown_sums_to_headline_totals(report, name):
    (headline,) = report("pnl_headline")
    for measure in MEASURES:
        assert headline[measure] == approx_column_sum(report(name), measure)


@pytest.mark.parametrize(
    "name", [name for name in EXPECTED_REPORT_ROWS if "_by_" in name]
)
def test_ranks_are_consecutive_and_ordered_by_net_descending(report, name):
    ranked = sorted(report(name), key=lambda row: row.net_rank)
    assert [row.net_rank for row in ranked] == list(range(1, len(ranked) + 1))
    assert ranked == sorted(ranked, key=lambda row: -round(row.net_eur, 6))


def test_pivot_rows_sum_to_entity_net(report):
    net_by_entity = {
        entity: sum(filter(None, cells))
        for entity, *cells in report("pnl_entity_territory_pivot")
    }
    assert net_by_entity == pytest.approx(
        {row.entity_id: row.net_eur for row in report("pnl_by_entity")}
    )


def test_grain_profile_reconciles_with_mart_row_and_line_counts(report):
    grain, (headline,) = report("grain_profile"), report("pnl_headline")
    assert (1, headline.mart_rows) == (
        approx_column_sum(grain, "share"),
        approx_column_sum(grain, "mart_rows"),
    )
    line_count = sum(row.ledger_line_count * row.mart_rows for row in grain)
    assert line_count == len(report("pnl_lines"))
    assert line_count == approx_column_sum(report("pnl_monthly_trend"), "ledger_lines")
    assert line_count == approx_column_sum(
        report("period_completeness"), "ledger_lines"
    )


def test_customer_concentration_reconciles_with_crm_coverage(report):
    (concentration,), (_, matched) = report("customer_concentration"), sorted(
        report("crm_coverage")
    )
    assert concentration.mart_rows == matched.mart_rows
    assert concentration.matched_revenue_eur == pytest.approx(matched.revenue_eur)
    assert 1 == approx_column_sum(report("crm_coverage"), "revenue_share")


def test_audit_sample_has_500_hits_and_cumulative_revenue_share_reaches_one(report):
    assert 500 == approx_column_sum(report("monetary_unit_sample"), "hits")
    pareto_curve = sorted(row[2:4] for row in report("customer_abc_classes"))
    assert [rank for rank, _ in pareto_curve] == list(
        range(1, len(pareto_curve) + 1)
    ) and pareto_curve[-1][1] == 1


def test_rollup_subtotals_equal_sum_of_children(report):
    levels = ["pnl_month", "consolidation_group_id", "entity_id"]
    rows_by_depth = group_rows_by(report("consolidated_pnl_rollup"), "depth")
    for depth in range(len(levels)):
        parents, children = (
            group_rows_by(rows_by_depth[(n,)], *levels[: depth + 1])
            for n in (depth, depth + 1)
        )
        assert parents.keys() == children.keys()
        for key, (parent,) in parents.items():
            assert all(
                parent[name] == approx_column_sum(children[key], name)
                for name in MEASURES
            )


def test_business_units_sum_to_territory_totals(report):
    units = group_rows_by(report("territory_cost_structure"), "territory_id")
    for territory in report("pnl_by_territory"):
        assert all(
            territory[name] == approx_column_sum(units[(territory.territory_id,)], name)
            for name in MEASURES
        )


def test_bridge_reconciles_with_ledger_and_mart(report, awkward):
    bridge, (headline,) = report("ledger_to_mart_bridge"), report("pnl_headline")
    assert len(awkward.tables["ledger"]) == approx_column_sum(bridge, "ledger_rows")
    assert headline.revenue_eur + headline.expense_eur == approx_column_sum(
        bridge, "reported_eur"
    )


def test_star_view_does_not_drop_or_duplicate_mart_rows(report):
    star_rows, (headline,) = report("pnl_star_view"), report("pnl_headline")
    assert (headline.mart_rows, headline.net_eur) == (
        len(star_rows),
        approx_column_sum(star_rows, "net_eur"),
    )


def test_mix_and_rate_effects_sum_to_margin_change(report):
    for rows in group_rows_by(report("margin_mix_bridge"), "pnl_month").values():
        current_margin = sum(row.revenue_share * row.net_margin for row in rows)
        prior_margin = sum(row.prior_share * row.prior_margin for row in rows)
        assert current_margin - prior_margin == pytest.approx(
            sum(row.mix_effect + row.rate_effect for row in rows)
        )


def test_customer_revenue_rolls_forward_across_quarters(report):
    closing = 0
    for _, (row,) in sorted(
        group_rows_by(report("customer_revenue_movement"), "quarter_start").items()
    ):
        assert row.opening_eur == pytest.approx(closing, abs=1e-6)
        closing += row.new_eur + row.returning_eur + row.expansion_eur
        closing -= abs(row.contraction_eur) + abs(row.lost_eur)
        assert row.closing_eur == pytest.approx(closing, abs=1e-6)


def test_december_ytd_equals_annual_total(report):
    statement = report("pnl_statement_ytd")
    for series in group_rows_by(
        statement, "entity_id", "account_type", "reporting_group"
    ).values():
        for year_rows in batched(sorted(series, key=lambda row: row.pnl_month), 12):
            assert [row.pnl_month.month for row in year_rows] == list(range(1, 13))
            assert year_rows[-1].year_to_date_eur == approx_column_sum(
                year_rows, "month_eur"
            )


def test_constant_currency_report_does_not_drop_or_duplicate_revenue(report):
    (headline,) = report("pnl_headline")
    assert headline.revenue_eur == approx_column_sum(
        report("constant_currency_revenue"), "revenue_eur"
    )
