"""Tests that approximate aggregations stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from closebook.reports import estimates
from tests.support import run_reference_query


def test_active_customers(spark, sample):
    groups = defaultdict(list)
    for row in run_reference_query("posted_rows", sample.source):
        customer = row["account_number"]
        entity = row["entity_code"]
        month = row["ledger_month"]
        if None not in (customer, entity, month):
            groups["entity_month", entity, month].append(customer)
            groups["entity", entity, None].append(customer)
            groups["month", None, month].append(customer)
            groups["total", None, None].append(customer)

    result = estimates.run_approx_active_customers(spark, sample.source).collect()
    assert Counter(row[:3] for row in result) == Counter(groups.keys())
    for row in result:
        exact_count = len(set(groups[row[:3]]))
        assert row.ledger_rows == len(groups[row[:3]])
        assert abs(row.active_customers - exact_count) <= max(2, 0.03 * exact_count)


def test_amount_quantiles(spark, sample):
    amounts_by_account = defaultdict(list)
    for row in run_reference_query("pnl_lines", sample.source):
        if row["amount_eur"] is not None:
            amounts_by_account[row["gl_account_id"]].append(row["amount_eur"])

    result = estimates.run_approx_amount_quantiles(spark, sample.source).collect()
    assert sorted(row.gl_account_id for row in result) == sorted(amounts_by_account)
    for account, count, *quantiles in result:
        amounts = sorted(amounts_by_account[account])
        assert count == len(amounts)
        tolerance = count / 1000 + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitter_customers(spark, sample):
    keys = [
        (row["entity_code"], row["account_number"]) for row in sample.tables["ledger"]
    ]
    customer_counts = Counter(key for key in keys if None not in key)
    entity_counts = Counter(entity for entity, _ in customer_counts.elements())

    def get_heavy_hitters(min_share: float) -> set:
        return {
            key
            for key, count in customer_counts.items()
            if count >= min_share * entity_counts[key[0]]
        }

    result = estimates.run_heavy_customer_accounts(spark, sample.source).collect()
    assert (
        get_heavy_hitters(0.01)
        <= {row[:2] for row in result}
        <= get_heavy_hitters(0.005)
    )
    for row in result:
        assert row.entity_rows == entity_counts[row.entity_id]
        assert (
            abs(row.estimated_rows - customer_counts[row[:2]])
            <= 0.002 * row.entity_rows
        )
