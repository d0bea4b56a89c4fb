"""Incremental refresh of a stored mart.

Each refresh snapshots the mart's inputs: the posted journals, the CRM account numbers, and a
checksum of each month's converted rows. A single ledger scan then finds the months that changes to
these may have affected. Those partitions are rebuilt, and overwritten only if they differ.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import INPUTS_PROPERTY, MART_TABLE, Books
from closebook.descriptions import MART_DESCRIPTIONS, with_column_comments
from closebook.functions.periods import month_start, timestamp_ntz_literal
from closebook.operators.joins import join_lookup
from closebook.operators.lines import (
    POSTED,
    attach_fx_rate,
    classify_accounts,
    convert_to_eur,
    pnl_lines,
)
from closebook.operators.mart import MART_COLUMNS, aggregate_pnl
from closebook.operators.staging import DIMENSION_IDS
from closebook.plans.build import prepare_build, write_mart
from closebook.sources.schemas import JOURNALS, LEDGER
from closebook.sources.scratch import materialize, scratch_scope
from closebook.sources.warehouse import Warehouse

# Default cutoff: a target's initial mart includes the journals posted before this time.
DEFAULT_SINCE = datetime(2025, 12, 1)

JOURNAL_SNAPSHOT_TABLE = "pnl_monthly_journals"
CUSTOMER_SNAPSHOT_TABLE = "pnl_monthly_customers"
MONTH_CHECKSUMS_TABLE = "pnl_monthly_digests"

# Metadata key for the mart version that the three tables above correspond to.
_REFRESHED_MART_KEY = "pnl_monthly.refreshed"

# Month start dates. None represents lines with a null date.
Months = list[date | None]


def refresh_mart(warehouse: Warehouse, books: Books) -> Months:
    """Update the stored mart to match a full rebuild, and return the overwritten months.

    A mart written by another job has no matching snapshots, so all of its months are compared.
    """
    stored, ledger = warehouse.read(MART_TABLE), books.raw(LEDGER)
    snapshots_match_mart = warehouse.marks.get(
        _REFRESHED_MART_KEY
    ) == warehouse.table_version(MART_TABLE)
    affected_months = _update_input_snapshots(warehouse, books)
    if snapshots_match_mart:
        stored = stored.filter(in_months("pnl_month", affected_months))
        ledger = ledger.filter(in_months("date", affected_months))

    rebuilt = materialize(books.replacing(LEDGER, ledger).mart)
    checksums = (
        mart.groupBy("pnl_month").agg(_checksum(MART_COLUMNS))
        for mart in (stored, rebuilt)
    )
    changed_months = _collect_months(_symmetric_difference(*checksums))
    if changed_months:
        updates = with_column_comments(
            rebuilt.filter(in_months("pnl_month", changed_months)), MART_DESCRIPTIONS
        )
        warehouse.replace_partitions(MART_TABLE, updates, "pnl_month", changed_months)
    warehouse.marks[_REFRESHED_MART_KEY] = warehouse.table_version(MART_TABLE)
    return changed_months


def _update_input_snapshots(warehouse: Warehouse, books: Books) -> Months:
    """Snapshot the current inputs and return the months affected since the previous snapshot."""

    def replace_and_diff(name: str, current: DataFrame) -> DataFrame:
        previous = warehouse.read(name) if name in warehouse else None
        current = warehouse.replace(name, current)
        return (
            current.limit(0)
            if previous is None
            else _symmetric_difference(previous, current)
        )

    lines = attach_fx_rate(
        pnl_lines(classify_accounts(books.ledger, books.accounts)), books.rates
    )
    snapshots = {
        JOURNAL_SNAPSHOT_TABLE: books.journals.filter(
            F.col("journal_status") == POSTED
        ).select("journal_id"),
        CUSTOMER_SNAPSHOT_TABLE: books.crm.select(
            "customer_account_id", "salesforce_customer_id"
        ),
    }
    join_keys = [snapshot.columns[0] for snapshot in snapshots.values()]
    for key, (name, snapshot) in zip(join_keys, snapshots.items()):
        changed_keys = materialize(
            replace_and_diff(name, snapshot)
            .selectExpr(key, f"true AS {name}")
            .distinct()
        )
        lines = join_lookup(
            lines, changed_keys, key, spread_by="ledger_id", origin=books.ledger
        )

    checksum = _checksum(
        [*join_keys, *DIMENSION_IDS.values(), "account_type", "amount_eur"]
    )
    monthly_checksums = materialize(
        convert_to_eur(lines, books.quote)
        .groupBy(month_start("ledger_date").alias("pnl_month"))
        .agg(checksum, F.bool_or(F.coalesce(*snapshots)).alias("has_changed_key"))
    )
    checksum_diff = replace_and_diff(
        MONTH_CHECKSUMS_TABLE, monthly_checksums.drop("has_changed_key")
    )
    return _collect_months(
        checksum_diff.union(
            monthly_checksums.filter("has_changed_key").drop("has_changed_key")
        )
    )


def _checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of the columns that is independent of row order."""
    # xxhash64 skips nulls, so include a null flag for each column.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in columns)
    return F.expr(f"sum(cast(xxhash64({hash_inputs}) AS decimal(28, 0))) AS digest")


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    combined = left.withColumn("side", F.lit(1)).union(
        right.withColumn("side", F.lit(-1))
    )
    count_diffs = combined.groupBy(left.columns).agg(F.sum("side").alias("balance"))
    return count_diffs.filter("balance != 0").drop("balance")


def _collect_months(df: DataFrame) -> Months:
    return [month for (month,) in df.select("pnl_month").distinct().collect()]


def in_months(date_column: str, months: Months) -> Column:
    """Build a filter for dates in the given months, with a lower bound for predicate pushdown."""
    literals = [f"DATE '{month}'" for month in sorted(filter(None, months))]
    predicate = F.isnull(date_column) if None in months else F.lit(False)
    if literals:
        predicate |= F.expr(
            f"{date_column} >= {literals[0]} AND trunc({date_column}, 'month') IN ({', '.join(literals)})"
        )
    return predicate


def refresh_summary(before: DataFrame, after: DataFrame, months: Months) -> DataFrame:
    """Return each month's ``replaced`` flag, before and after row counts, and new totals."""
    combined = before.select("pnl_month").unionByName(after, allowMissingColumns=True)
    return aggregate_pnl(
        combined,
        ["pnl_month"],
        in_months("pnl_month", months).eqNullSafe(True).alias("replaced"),
        F.expr("count_if(ledger_line_count IS NULL) AS rows_before"),
        F.expr("count(ledger_line_count) AS rows_after"),
    )


@scratch_scope()
def run_incremental_pnl_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = DEFAULT_SINCE,
) -> DataFrame:
    """Overwrite only the stale monthly partitions of the stored mart.

    If the target has no mart, one is first built from the journals posted before ``since``.
    """
    books, warehouse = prepare_build(spark, source, target)
    if MART_TABLE not in warehouse:
        is_before_cutoff = F.isnull("posted_at") | (
            F.col("posted_at") < timestamp_ntz_literal(since)
        )
        baseline = books.replacing(
            JOURNALS, books.raw(JOURNALS).filter(is_before_cutoff)
        )
        write_mart(warehouse, baseline.mart)
        _update_input_snapshots(warehouse, baseline)
        # The baseline mart does not reflect all inputs, so reports must not treat it as current.
        inputs = warehouse.marks.pop(INPUTS_PROPERTY)
        warehouse.marks[_REFRESHED_MART_KEY] = warehouse.table_version(MART_TABLE)
        warehouse.commit()
        warehouse.marks[INPUTS_PROPERTY] = inputs

    before = warehouse.read(MART_TABLE)
    changed_months = refresh_mart(warehouse, books)
    warehouse.commit()
    return refresh_summary(before, warehouse.read(MART_TABLE), changed_months)
