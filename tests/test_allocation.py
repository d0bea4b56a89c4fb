"""Test allocations, eliminations and customer clusters against brute-force implementations."""

from collections import Counter, defaultdict

import pytest

from closebook.reports import allocation
from closebook.reports.customer_matching import run_customer_identity_clusters
from closebook.sources.schemas import CRM_CUSTOMERS, ERP_CUSTOMERS
from tests import brute_force
from tests.samples import line, rows
from tests.support import assert_same_rows, run_reference_query, query, collect_rows


def allocate_costs_iteratively(source: str) -> list[dict]:
    """Compute the reciprocal allocation of support unit costs by fixed-point iteration."""
    units = query(source, "FROM business_units WHERE unit_type IN ('Service', 'Admin')")
    support_units = {unit["business_unit"] for unit in units}
    direct_costs = defaultdict(float)
    customers = defaultdict(set)
    for row in run_reference_query("reported_lines", source):
        if None not in (unit := (row["entity_id"], row["business_unit_id"])):
            direct_costs[unit] += row["expense"]
            customers[unit] |= {row["customer_account_id"]} - {None}
    weights = {
        sender: Counter(
            receiver
            for receiver in direct_costs
            if receiver[0] == sender[0] and receiver != sender
            for _ in customers[sender] & customers[receiver]
        )
        for sender in direct_costs
    }
    senders = {
        unit
        for component in brute_force.merge_overlapping(
            {unit, *weights[unit]} for unit in direct_costs
        )
        if any(name not in support_units for _, name in component)
        for unit in component
        if unit[1] in support_units
    }
    gross_costs = dict(direct_costs)
    for _ in range(300):
        rates = {
            sender: gross_costs[sender] / weights[sender].total() for sender in senders
        }
        gross_costs = {
            receiver: cost
            + sum(rates[sender] * weights[sender][receiver] for sender in senders)
            for receiver, cost in direct_costs.items()
        }
    return [
        dict(zip(("entity_id", "business_unit_id"), unit))
        | {"direct_eur": cost, "gross_eur": gross_costs[unit]}
        | {"final_eur": 0.0 if unit in senders else gross_costs[unit]}
        for unit, cost in direct_costs.items()
    ]


def test_reciprocal_allocation(spark, sample):
    actual = allocation.run_reciprocal_cost_allocation(spark, sample.source)
    assert_same_rows(collect_rows(actual), allocate_costs_iteratively(sample.source))


def test_allocates_costs_transitively_but_skips_support_only_cycles(spark, make_source):
    customers_by_unit = {
        "far": [1],
        "near": [1, 2],
        "sales": [2],
        "one": [3],
        "other": [3],
        "alone": [None],
    }
    source = make_source(
        business_units=rows(
            "business_units",
            *((unit, "", "Admin") for unit in customers_by_unit if unit != "sales"),
        ),
        ledger=[
            line(
                f"{unit}{number}",
                account_code="5000",
                business_unit=unit,
                account_number=number,
            )
            for unit, account_numbers in customers_by_unit.items()
            for number in account_numbers
        ],
    )
    result = allocation.run_reciprocal_cost_allocation(spark, source)
    assert dict(
        result.select("business_unit_id", "final_eur").collect()
    ) == pytest.approx(
        {"far": 0, "near": 0, "sales": 40, "one": 10, "other": 10, "alone": 10}
    )


def test_customer_clusters(spark, sample):
    accounts_by_customer = defaultdict(set)
    for table in (CRM_CUSTOMERS, ERP_CUSTOMERS):
        delivered = brute_force.delivered(sample.tables["json_bundles"], table)
        for row in sample.tables[table.name] + [row for _, _, row in delivered]:
            if None not in (row["id"], row["account_number"]):
                accounts_by_customer[table.name, row["id"]].add(row["account_number"])
    expected = [
        {
            "customer_account_id": number,
            "cluster_id": min(cluster),
            "cluster_size": len(cluster),
        }
        for cluster in brute_force.merge_overlapping(accounts_by_customer.values())
        for number in cluster
    ]
    assert_same_rows(
        collect_rows(run_customer_identity_clusters(spark, sample.source)), expected
    )
