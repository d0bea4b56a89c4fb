"""Tests for bundle parsing and validation against a row-by-row reference implementation."""

import json
import random
from collections import defaultdict
from datetime import datetime

from closebook.quality import deliveries
from closebook.sources.bundles import (
    delivered_records,
    validate_bundles,
    split_sections,
)
from closebook.sources.schemas import BUNDLES, JOURNALS, LEDGER, RAW_TABLES
from closebook.sources.tables import Source
from tests import brute_force
from tests.samples import make_bundle, document
from tests.support import assert_same_rows, collect_rows


def test_section_counts(spark, sample):
    expected = []
    for bundle in sample.tables["json_bundles"]:
        body = brute_force.parse_bundle(bundle)
        for table in RAW_TABLES:
            records = brute_force.section(body, table)
            absent_state = "unreadable" if body is None else "missing"
            expected.append(
                {
                    "bundle_id": bundle["bundle_id"],
                    "table_name": table.name,
                    "state": absent_state if records is None else "present",
                    "record_count": None if records is None else len(records),
                }
            )
    assert_same_rows(
        collect_rows(deliveries.run_bundle_section_counts(spark, sample.source)),
        expected,
    )


def test_ledger_records(spark, sample):
    expected = [
        {"bundle_id": bundle["bundle_id"], "record_index": index} | row
        for bundle, index, row in brute_force.delivered(
            sample.tables["json_bundles"], LEDGER
        )
    ]
    assert_same_rows(
        collect_rows(deliveries.run_read_bundle_ledger(spark, sample.source)), expected
    )


def test_constraint_violations(spark, sample):
    columns = ("bundle_id", "table_name", "record_index", "column_name", "violation")
    expected = [
        dict(zip(columns, (bundle["bundle_id"], *violation)))
        for bundle in sample.tables["json_bundles"]
        for violation in brute_force.violations(brute_force.parse_bundle(bundle))
    ]
    actual = deliveries.run_bundle_constraint_violations(spark, sample.source)
    assert_same_rows(collect_rows(actual), expected)


def test_schema_drift(spark, sample):
    bundles_by_drift = defaultdict(list)
    for bundle in sample.tables["json_bundles"]:
        body = brute_force.parse_bundle(bundle)
        for table in RAW_TABLES:
            for record in brute_force.section(body, table) or []:
                for name in set(record) ^ set(table.columns):
                    drift = "undeclared" if name in record else "absent"
                    bundles_by_drift[table.name, name, drift].append(bundle)
    expected = [
        {
            "table_name": table_name,
            "field_name": name,
            "drift": drift,
            "record_count": len(occurrences),
            "bundle_count": len({bundle["bundle_id"] for bundle in occurrences}),
            "first_received_at": min(bundle["received_at"] for bundle in occurrences),
        }
        for (table_name, name, drift), occurrences in bundles_by_drift.items()
    ]
    assert_same_rows(
        collect_rows(deliveries.run_bundle_schema_drift(spark, sample.source)), expected
    )


def test_ignored_corrections(spark, sample):
    stored_by_id = {row["id"]: row for row in sample.tables["ledger"]}
    expected = [
        {
            "bundle_id": bundle["bundle_id"],
            "record_index": index,
            "ledger_id": incoming["id"],
            "changed_columns": ",".join(
                sorted(name for name in incoming if incoming[name] != stored[name])
            ),
            "stored_amount": stored["amount"],
            "sent_amount": incoming["amount"],
        }
        for bundle, index, incoming in brute_force.delivered(
            sample.tables["json_bundles"], LEDGER
        )
        if (stored := stored_by_id.get(incoming["id"], incoming)) != incoming
    ]
    actual = deliveries.run_ignored_ledger_corrections(spark, sample.source)
    assert_same_rows(collect_rows(actual), expected)


def test_rejection_reason_includes_error_and_location(spark, make_source):
    # The corruption in these documents is synthetic.
    source = make_source(
        json_bundles=[
            make_bundle(1, '{"ledger": '),
            make_bundle(2, document(ledger=None, ix_codes={})),
            make_bundle(
                3,
                document(ledger=[{}, {"id": "x", "currency": "EURO", "amount": "n/a"}]),
            ),
            make_bundle(4, document()),
        ]
    )
    validated_df = validate_bundles(Source(spark, source).scan(BUNDLES))
    assert dict(validated_df.select("outcome", "reason").collect()) == {
        "unreadable": "not exactly one JSON object",
        "missing_section": "no array at ledger.lines, ix_codes",
        "bad_record": "too_long at ledger[1].currency (2 in all)",
        "loaded": None,
    }


def test_non_object_elements_are_treated_as_empty_records(spark, make_source):
    records = [
        None,
        3,
        ["x"],
        {"journal_id": 17, "posted_at": "2026-03-29 02:30:00.25"},
    ]
    source = make_source(
        json_bundles=[make_bundle(1, document(journal_entries=records))]
    )
    (row,) = delivered_records(Source(spark, source).scan(BUNDLES), JOURNALS).collect()
    assert (row.record_index, row.journal_id) == (3, "17")
    assert row.posted_at == datetime(2026, 3, 29, 2, 30, 0, 250_000)


def test_fuzzed_json_is_readable_iff_it_is_a_single_object(spark, make_source):
    # The corruption in this document is synthetic.
    text = json.dumps({"a": [1.5, {"b": None}], "c": 'é"\\', "d": True})
    rng = random.Random(5)
    fuzz_tokens = [*' \n\f\ufeff,[]}"\\0', "{}", "/**/", '","']
    bundles = []
    for bundle_id in range(3000):
        start = rng.choice([0, len(text), rng.randrange(len(text))])
        inserted = "".join(rng.choices(fuzz_tokens, k=rng.randrange(4)))
        suffix = text[start + rng.choice([0, 0, 1, 100]) :]
        bundles.append(make_bundle(bundle_id, text[:start] + inserted + suffix))
    sections_df = split_sections(
        Source(spark, make_source(json_bundles=bundles)).scan(BUNDLES)
    )
    assert dict(sections_df.select("bundle_id", "is_object").collect()) == {
        bundle["bundle_id"]: brute_force.parse_bundle(bundle) is not None
        for bundle in bundles
    }


def test_quoted_scalars_are_cast_and_nested_values_are_type_violations(
    spark, make_source
):
    # The corruption in these records is synthetic.
    records = [
        {
            "id": {"a": 1},
            "entity_code": ["E1"],
            "territory": "[]",
            "amount": [1],
            "currency": None,
        },
        {
            "id": '{"a":1}',
            "amount": "12.5",
            "is_manual": "true",
            "account_number": "12",
        },
        {"id": 7, "amount": " 12 ", "account_number": "12\n", "ix_code": 1e300},
        {},
    ]
    source = make_source(json_bundles=[make_bundle(1, document(ledger=records))])
    violations = deliveries.run_bundle_constraint_violations(spark, source).collect()
    assert sorted(row[1:] for row in violations) == sorted(
        brute_force.violations(document(ledger=records))
    )
    assert sorted(row[2:4] for row in violations if row.violation == "bad_type") == [
        *((0, name) for name in ("amount", "entity_code", "id")),
        *((2, name) for name in ("account_number", "amount")),
    ]
    typed_df = deliveries.run_read_bundle_ledger(spark, source).select(*LEDGER.columns)
    assert_same_rows(
        collect_rows(typed_df),
        [brute_force.typed_row(record, LEDGER) for record in records[:3]],
    )


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(
    spark, make_source, configure
):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    text = json.dumps(document(ledger=[{"id": "last"}])).replace(
        '"id"', '"id": "first", "id"'
    )
    source = make_source(
        json_bundles=[make_bundle(1, '{"note": 1, "note": 2, ' + text[1:])]
    )
    (record,) = deliveries.run_read_bundle_ledger(spark, source).collect()
    assert record.id == "last"


def test_reads_document_exceeding_variant_size_limit(spark, tmp_path):
    records = [{"id": str(i), "amount": 1.5, "memo": "x" * 10**6} for i in range(140)]
    (tmp_path / "large.json").write_text(json.dumps(document(ledger=records)))
    (validated,) = validate_bundles(
        Source(spark, f"json:{tmp_path}").scan(BUNDLES)
    ).collect()
    assert validated.outcome == "loaded"
    assert [(row.id, row.amount) for row in validated.ledger] == [
        (str(i), "1.5") for i in range(140)
    ]
