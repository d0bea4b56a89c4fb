"""Define data quality checks and run any number of them as a single query.

Row-level conditions, such as null checks, are combined into one filter per model. For large models,
codes are validated with broadcast joins during the scan. Only id, journal and customer columns are
shuffled, each separately and pre-aggregated, so a skewed key covering a third of the ledger is
shuffled as a count. Uniqueness checks shuffle hashes, and full ids only where a hash is duplicated.
The values of all small models share a single shuffle instead, which avoids many tiny jobs.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.codes import code_and_number_exprs
from closebook.operators.joins import is_small
from closebook.operators.merge import union_all
from closebook.operators.sieve import find_duplicate_candidates
from closebook.quality.checks import check_relationship
from closebook.sources.schemas import Table

logger = logging.getLogger(__name__)

# DataFrames to check, keyed by model name. Raw tables are keyed by table name.
Models = Mapping[str, DataFrame]

_IS_DUPLICATE = "row_count > 1"


class ChecksFailedError(RuntimeError):
    """Raised when checks fail. ``report`` holds the results of all checks that ran."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


@dataclass(frozen=True)
class ColumnCheck:
    """A check on one column, applied to the rows matching the SQL predicate ``looks_at``.

    By default, every matching row is a failure. With ``parent``, only rows whose value is not a key
    of the parent table fail. With ``bad_values``, a predicate on each value's ``row_count``,
    failures are counted per distinct value instead of per row.
    """

    model: str
    name: str
    column: str
    looks_at: str
    bad_values: str | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class QueryCheck:
    """A check defined by a custom query. Each row returned by ``violations`` is one failure."""

    model: str
    name: str
    violations: Callable[[Models], DataFrame]
    column: str | None = None


Check = ColumnCheck | QueryCheck


def not_null(model: str, column: str) -> Check:
    """Build a check that counts one failure per row where the column is null."""
    return ColumnCheck(model, "not_null", column, f"{column} IS NULL")


def unique(model: str, column: str) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return ColumnCheck(model, "unique", column, f"{column} IS NOT NULL", _IS_DUPLICATE)


def relationship(model: str, column: str, parent: Table) -> Check:
    """Build a check that counts rows whose non-null foreign key is missing from ``parent``."""
    return ColumnCheck(
        model, "relationships", column, f"{column} IS NOT NULL", parent=parent
    )


def accepted_values(model: str, column: str, allowed: Sequence[str]) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``allowed``."""
    is_invalid = f"{column} NOT IN ({', '.join(map(repr, allowed))})"
    return ColumnCheck(model, "accepted_values", column, is_invalid, bad_values="true")


def quality_report(models: Models, suite: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its number of ``failures`` and whether it ``passed``."""
    is_large = cache(lambda model: not is_small(models[model]))
    failure_dfs = []
    row_checks = defaultdict(dict)
    batched_checks = {}
    for check_id, check in enumerate(suite):
        if isinstance(check, QueryCheck):
            violations = check.violations(models)
            failure_dfs.append(
                violations.selectExpr(f"{check_id} AS check_id", "1L AS failures")
            )
        elif not (check.parent or check.bad_values):
            row_checks[check.model][check_id] = check
        elif not is_large(check.model):
            batched_checks[check_id] = check
        elif check.parent:
            failure_dfs.append(_find_orphans(models, check_id, check))
        elif check.bad_values == _IS_DUPLICATE:
            candidates = find_duplicate_candidates(
                models[check.model].filter(check.looks_at), check.column
            )
            failure_dfs.append(
                _failures_per_value({check.model: candidates}, {check_id: check})
            )
        else:
            failure_dfs.append(_failures_per_value(models, {check_id: check}))
    failure_dfs += [
        _failing_rows(models[model], checks) for model, checks in row_checks.items()
    ]
    if batched_checks:
        failure_dfs.append(_failures_per_value(models, batched_checks))
    totals = (
        union_all(failure_dfs).groupBy("check_id").agg(F.sum("failures").alias("found"))
    )

    check_metadata = pa.table(
        {
            "check_id": range(len(suite)),
            "model": [check.model for check in suite],
            "check_name": [check.name for check in suite],
            "column_name": pa.array([check.column for check in suite], pa.string()),
        }
    )
    return (
        totals.sparkSession.createDataFrame(check_metadata)
        .join(totals, "check_id", "left")
        .selectExpr(
            "model", "check_name", "column_name", "coalesce(found, 0) AS failures"
        )
        .withColumn("passed", F.expr("failures = 0"))
    )


def log_or_raise_failures(report: DataFrame, strict: bool) -> None:
    """Log a stored report's failed checks, or raise :class:`ChecksFailedError` if ``strict``."""
    failed = report.filter("NOT passed").selectExpr(
        "concat_ws(' ', model, check_name, column_name)"
    )
    names = sorted(name for (name,) in failed.collect())
    if not names:
        return
    message = f"{len(names)} checks failed: {'; '.join(names)}"
    if strict:
        raise ChecksFailedError(message, report)
    logger.warning(message)


def _failing_rows(rows: DataFrame, checks: Mapping[int, ColumnCheck]) -> DataFrame:
    """Emit a ``check_id`` for each check a row fails. Valid rows are filtered out at the scan."""
    id_exprs = ", ".join(
        f"if({check.looks_at}, {check_id}, -1)" for check_id, check in checks.items()
    )
    invalid_rows = rows.filter(
        " OR ".join(f"({check.looks_at})" for check in checks.values())
    )
    return invalid_rows.selectExpr(
        f"explode(array_remove(array({id_exprs}), -1)) AS check_id", "1L AS failures"
    )


def _find_orphans(models: Models, check_id: int, check: ColumnCheck) -> DataFrame:
    child_df = models[check.model].filter(check.looks_at)
    parent_df = models[check.parent.name]
    if is_small(parent_df):
        parent_df = F.broadcast(parent_df)
        failures_expr = "1L"
    else:
        child_df = child_df.groupBy(check.column).count()
        failures_expr = "count"
    orphans = check_relationship(child_df, check.column, parent_df, check.parent.key)
    return orphans.selectExpr(f"{check_id} AS check_id", f"{failures_expr} AS failures")


def _failures_per_value(models: Models, checks: Mapping[int, ColumnCheck]) -> DataFrame:
    """Return ``failures`` counts, with one row per ``check_id`` and distinct value."""
    structs_by_model = defaultdict(list)
    ids_by_rule = defaultdict(list)

    def add_struct(
        model: str, column: str, condition: str, check_id: int, is_key: bool
    ) -> None:
        value_exprs = ", ".join(code_and_number_exprs(models[model], column))
        struct_expr = (
            f"struct({check_id} AS check_id, {value_exprs}, {is_key} AS is_key)"
        )
        structs_by_model[model].append(f"if({condition}, {struct_expr}, NULL)")

    for check_id, check in checks.items():
        add_struct(check.model, check.column, check.looks_at, check_id, is_key=False)
        if check.parent:
            # Include the parent's keys in the same shuffle to avoid a separate join.
            add_struct(
                check.parent.name, check.parent.key, "true", check_id, is_key=True
            )
        rule = (
            "if(in_parent, 0, row_count)"
            if check.parent
            else f"if({check.bad_values}, 1L, 0L)"
        )
        ids_by_rule[rule].append(str(check_id))

    values = union_all(
        models[model].selectExpr(f"inline(array({', '.join(struct_exprs)}))")
        for model, struct_exprs in structs_by_model.items()
    )
    cases = (
        f"WHEN check_id IN ({', '.join(ids)}) THEN {rule}"
        for rule, ids in ids_by_rule.items()
    )
    # An aggregation that spills sorts by its keys, which is much faster if the first key has
    # high cardinality.
    return (
        values.filter("check_id IS NOT NULL")
        .groupBy("code", "number", "check_id")
        .agg(
            F.expr("count_if(NOT is_key) AS row_count"),
            F.expr("bool_or(is_key) AS in_parent"),
        )
        .selectExpr("check_id", f"CASE {' '.join(cases)} END AS failures")
    )
