"""Column constraints for the raw tables, which Spark's types do not enforce."""

from collections.abc import Mapping

from closebook.sources.schemas import Field, Table

_UUID = "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
_UUID_LENGTH = 36


def constraint_rules(table: Table, field: Field, value_sql: str) -> dict[str, str]:
    """Map a column's violation names to SQL conditions on ``value_sql``, in priority order."""
    rules = {}
    if field.name == table.key:
        rules["null_key"] = f"{value_sql} IS NULL"
    if field.is_uuid:
        # Check the length too, because the regex alone would accept a trailing newline.
        rules["bad_uuid"] = (
            f"length({value_sql}) != {_UUID_LENGTH} OR {value_sql} NOT RLIKE '{_UUID}'"
        )
    if field.max_length:
        rules["too_long"] = f"length({value_sql}) > {field.max_length}"
    return rules


def first_violation(rules: Mapping[str, str]) -> str:
    """Build SQL that returns the name of the first violated rule, or null if there is none."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in rules.items()
    )
    return f"CASE {cases} END"
