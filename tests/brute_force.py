"""Row-by-row Python reference implementations for the jobs without a SQL definition."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import datetime

from closebook.sources.schemas import RAW_TABLES, Field, Table
from tests.samples import Tables

_INTEGER_BITS = {"int": 31, "bigint": 63}


def sort_by_arrival(bundles: list[dict]) -> list[dict]:
    return sorted(
        bundles, key=lambda bundle: (bundle["received_at"], bundle["bundle_id"])
    )


def parse_bundle(bundle: dict) -> dict | None:
    try:
        body = json.loads(bundle["body"])
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def section(body: dict | None, table: Table) -> list | None:
    node = body
    for name in table.section.split("."):
        node = node.get(name) if isinstance(node, dict) else None
    return node if isinstance(node, list) else None


def typed(value: object, column: Field) -> object:
    """Cast the value to the column's type, or return None if the cast fails."""
    if value is None or isinstance(value, (dict, list)):
        return None
    if column.type == "string":
        text = value if isinstance(value, str) else json.dumps(value)
        return text.lower() if column.is_uuid else text
    if isinstance(value, str) and re.fullmatch(
        r"true|false|-?\d+(\.\d+)?([eE][-+]?\d+)?", value
    ):
        value = json.loads(value)
    value_type = type(value)
    if column.type == "boolean":
        return value if value_type is bool else None
    if column.type == "double":
        return float(value) if value_type in (int, float) else None
    if column.type in _INTEGER_BITS:
        limit = 2 ** _INTEGER_BITS[column.type]
        return value if value_type is int and -limit <= value < limit else None
    try:
        if column.type == "date":
            return datetime.strptime(value, "%Y-%m-%d").date()
        return datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except (TypeError, ValueError):
        return None


def non_empty_records(body: dict | None, table: Table) -> Iterator[tuple[int, dict]]:
    for index, record in enumerate(section(body, table) or []):
        if any(record.get(column) is not None for column in table.columns):
            yield index, record


def typed_row(record: dict, table: Table) -> dict:
    return {
        column.name: typed(record.get(column.name), column) for column in table.fields
    }


def delivered(bundles: list[dict], table: Table) -> Iterator[tuple[dict, int, dict]]:
    """Yield the bundle, index and typed row of every non-empty record, in arrival order."""
    for bundle in sort_by_arrival(bundles):
        for index, record in non_empty_records(parse_bundle(bundle), table):
            yield bundle, index, typed_row(record, table)


def violation(value: object, column: Field, table: Table) -> str | None:
    if value is None:
        return "null_key" if column.name == table.key else None
    if column.is_uuid:
        value = str(value)
        group_lengths = [len(part) for part in value.split("-")]
        is_hexadecimal = re.fullmatch("(?i)[-0-9a-f]+", value)
        return (
            None if group_lengths == [8, 4, 4, 4, 12] and is_hexadecimal else "bad_uuid"
        )
    if column.max_length and len(typed(value, column) or "") > column.max_length:
        return "too_long"
    return "bad_type" if typed(value, column) is None else None


def violations(body: dict | None) -> list[tuple[str, int, str, str]]:
    return [
        (table.name, index, column.name, violation_type)
        for table in RAW_TABLES
        for index, record in non_empty_records(body, table)
        for column in table.fields
        if (violation_type := violation(record.get(column.name), column, table))
    ]


def outcome(body: dict | None) -> str:
    if body is None:
        return "unreadable"
    if any(section(body, table) is None for table in RAW_TABLES):
        return "missing_section"
    return "bad_record" if violations(body) else "loaded"


@dataclass
class LoadResult:
    tables: Tables
    log: list[dict] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)


def load(bundles: list[dict], existing_tables: Tables | None = None) -> LoadResult:
    """Insert records one at a time, skipping duplicate primary keys."""
    result = LoadResult({table.name: [] for table in RAW_TABLES})
    seen_keys = set()

    def insert(table: Table, row: dict, bundle_id: int | None) -> bool:
        if table.key and (table.name, row[table.key]) in seen_keys:
            return False
        seen_keys.add((table.name, row.get(table.key)))
        result.tables[table.name].append(row | {"bundle_id": bundle_id})
        return True

    for table in RAW_TABLES:
        for row in (existing_tables or {}).get(table.name, []):
            insert(table, row, None)
    for bundle in sort_by_arrival(bundles):
        body = parse_bundle(bundle)
        entry = {
            "bundle_id": bundle["bundle_id"],
            "outcome": outcome(body),
            "inserted_rows": 0,
        }
        result.log.append(entry)
        for table in RAW_TABLES if entry["outcome"] == "loaded" else ():
            records = [record for _, record in non_empty_records(body, table)]
            result.counts[table.name, "offered"] += len(section(body, table))
            result.counts[table.name, "skipped_empty"] += len(
                section(body, table)
            ) - len(records)
            for record in records:
                is_new = insert(table, typed_row(record, table), bundle["bundle_id"])
                result.counts[
                    table.name, "inserted" if is_new else "ignored_repeats"
                ] += 1
                entry["inserted_rows"] += is_new
    return result


def merge_overlapping(groups: Iterable[set]) -> list[set]:
    """Transitively merge overlapping sets into connected components."""
    merged: list[set] = []
    for group in groups:
        overlapping = [other for other in merged if other & group]
        merged = [other for other in merged if not other & group] + [
            group.union(*overlapping)
        ]
    return merged
