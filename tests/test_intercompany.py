"""Tests for intercompany elimination and invoice reconciliation."""

from datetime import date

from closebook.reports import intercompany
from tests.samples import line, rows

FEBRUARY = date(2026, 2, 1)


def test_only_eligible_charges_between_different_entities_are_eliminated(
    spark, make_source
):
    def make_recharge_lines(name: str, **overrides) -> list[dict]:
        expense_line = line(
            f"{name} borne", 7.0, account_code="5000", entity_code="E2", **overrides
        )
        return [line(f"{name} charged", 7.0, **overrides), expense_line]

    source = make_source(
        ledger=[
            line("charged", 100.0),
            line("own cost", 80.0, account_code="5000"),
            line("borne by a sister", 30.0, account_code="5000", entity_code="E2"),
            *make_recharge_lines("no code", ix_code=None),
            *make_recharge_lines("withdrawn code", ix_code=2.0),
            *make_recharge_lines("no trade", ix_code=3.0),
            *make_recharge_lines("outside", consolidation_group="G2"),
        ],
        ix_codes=rows(
            "ix_codes",
            (1.74, "", "Service", True),
            (2.0, "", "Service", False),
            (3.0, "", "Region", True),
        ),
        consolidation_groups=rows(
            "consolidation_groups", ("G1", "", "Internal"), ("G2", "", "External")
        ),
    )
    assert sorted(
        intercompany.run_intercompany_elimination(spark, source).collect()
    ) == [
        ("G1", FEBRUARY, 121, 131, 30, 91, 101, -10, 70, 80),
        ("G2", FEBRUARY, 7, 7, 0, 7, 7, 0, 0, 0),
    ]


def test_each_invoice_gets_first_applicable_status(spark, make_source):
    buyer_fields = {"account_code": "5000", "entity_code": "E2"}
    invoices = {
        None: ("no_invoice", [(5.0, {}), (5.0, buyer_fields)]),
        1: ("seller_only", [(5.0, {}), (5.0, buyer_fields | {"journal_id": "JU"})]),
        2: ("buyer_only", [(None, buyer_fields)]),
        3: ("unconverted", [(5.0, {}), (9.0, buyer_fields | {"currency": "XXX"})]),
        4: (
            "amount_differs",
            [(100.0, {}), (98.99, buyer_fields | {"date": date(2026, 3, 1)})],
        ),
        5: (
            "timing",
            [(100.0, {}), (100.0, buyer_fields | {"date": date(2026, 3, 1)})],
        ),
        6: ("matched", [(0.1, {}), (0.9, {}), (0.99, buyer_fields)]),
    }
    ledger, tags = [], []
    for invoice_number, (_, invoice_lines) in invoices.items():
        for amount, overrides in invoice_lines:
            ledger.append(line(f"L{len(ledger)}", amount, **overrides))
            for tag in (
                ("superseded", 99),
                ("E1" if overrides else "E2", invoice_number),
            ):
                tags.append((len(tags), ledger[-1]["id"], *tag))
    source = make_source(
        ledger=ledger, intercompany_tags=rows("intercompany_tags", *tags)
    )
    result = intercompany.run_intercompany_reconciliation(spark, source).collect()
    assert {row[:3]: row.match_status for row in result} == {
        ("E1", "E2", invoice_number): status
        for invoice_number, (status, _) in invoices.items()
    }
