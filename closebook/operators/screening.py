"""Flag data quality issues in raw ledger rows without dropping or duplicating rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import broadcast_if_small, is_small, join_lookup
from closebook.operators.merge import unseen_keys
from closebook.operators.weighted import aggregate_monthly_rates
from closebook.sources.schemas import Table
from closebook.sources.scratch import materialize


def flag_unknown_keys(
    ledger: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add an ``unknown_<key>`` flag per parent table for non-null foreign keys with no match.

    For a large parent, the distinct orphan keys are computed first. They are usually few enough
    to broadcast, which avoids shuffling the ledger rows.
    """
    flagged, flag_exprs = ledger, []
    for table, parent in parents.items():
        key = table.key
        if is_small(parent):
            lookup_keys = parent
            is_unknown = f"{key} IS NOT NULL AND listed_{key} IS NULL"
        else:
            orphan_keys = materialize(
                unseen_keys(ledger.select(key).distinct(), parent, key)
            )
            lookup_keys = orphan_keys
            is_unknown = f"listed_{key} IS NOT NULL"
        lookup = lookup_keys.selectExpr(key, f"true AS listed_{key}")
        flagged = join_lookup(flagged, lookup, key, origin=ledger)
        flag_exprs.append(f"{is_unknown} AS unknown_{key}")
    return flagged.selectExpr(*ledger.columns, *flag_exprs)


def any_unknown_key_expr(tables: Iterable[Table]) -> str:
    """Return a SQL predicate for rows that :func:`flag_unknown_keys` flagged for any table."""
    return " OR ".join(f"unknown_{table.key}" for table in tables)


def attach_sole_rate(ledger: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``sole_rate``, which is null unless exactly one staged rate row matches."""
    unique_rates = broadcast_if_small(
        aggregate_monthly_rates(rates).filter("rate_rows = 1")
    )
    cond = F.expr(
        "currency = transaction_currency AND trunc(date, 'month') = pnl_month"
    )
    return ledger.join(unique_rates, cond, "left").selectExpr(
        *ledger.columns, "rate_sum AS sole_rate"
    )
