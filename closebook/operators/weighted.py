"""Weighted lines: the line-level fact with join fan-out represented as weights.

The fact duplicates a ledger row for every matching FX rate and CRM record. Reports that do not
group by CRM ID only need the number of duplicates, so weighted lines keep exactly one row per
ledger row, with measures that include the fan-out. Totals match the fact, but no join multiplies
rows, and only the few account numbers shared by multiple CRM records need a lookup.

In addition to the input columns, a weighted line has:

``pnl_month``, ``revenue_eur``, ``expense_eur``, ``ledger_line_count``
    The mart's month and measures.
``amount_eur``, ``converted_line_count``
    Sum and count of the non-null EUR amounts after fan-out. The sum is null if there are none.
``crm_copies``
    Fan-out factor of the CRM join; 1 if the customer has no CRM record.

It also has the columns of :func:`aggregate_monthly_rates`, which are null if no rate row matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.periods import month_start
from closebook.operators.joins import broadcast_if_small, is_small, join_lookup
from closebook.operators.mart import with_measures
from closebook.sources.scratch import materialize

RATE_KEY = ["transaction_currency", "pnl_month"]


def aggregate_monthly_rates(rates: DataFrame) -> DataFrame:
    """Aggregate FX rates to one row per currency and month."""
    renamed = rates.withColumnsRenamed(
        dict(zip(("currency", "fx_month_date"), RATE_KEY))
    )
    return renamed.groupBy(*RATE_KEY).agg(
        F.expr("count(*) AS rate_rows"),
        F.expr("count(rate_to_eur) AS known_rates"),
        F.expr("avg(rate_to_eur) AS mean_rate"),
        F.expr("sum(rate_to_eur) AS rate_sum"),
        F.expr("sum(abs(rate_to_eur)) AS absolute_rate_sum"),
        F.expr("sum(try_divide(1, rate_to_eur)) AS inverse_rate_sum"),
    )


def join_monthly_rates(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``pnl_month`` and the monthly rate aggregates to staged ledger rows without fan-out."""
    with_month = df.withColumn("pnl_month", month_start("ledger_date"))
    return with_month.join(
        broadcast_if_small(aggregate_monthly_rates(rates)), RATE_KEY, "left"
    )


def count_crm_records(crm: DataFrame, having: str) -> DataFrame:
    """Count ``crm_records`` and ``deleted_crm_records`` per account number, filtered by ``having``.

    For a large CRM table the result is materialized, since it is usually small enough to broadcast.
    """
    counts = crm.groupBy("customer_account_id").agg(
        F.expr("count(*) AS crm_records"),
        F.expr("count_if(is_deleted) AS deleted_crm_records"),
    )
    filtered = counts.filter(having)
    return filtered if is_small(crm) else materialize(filtered)


def find_shared_accounts(crm: DataFrame) -> DataFrame:
    """Return record counts for account numbers shared by multiple CRM records."""
    return count_crm_records(crm, having="crm_records > 1")


def build_weighted_lines(
    df: DataFrame, rates: DataFrame, record_counts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Build weighted lines from classified rows of the staged ``ledger``.

    ``record_counts`` is the output of :func:`count_crm_records` and must include all accounts
    returned by :func:`find_shared_accounts`.
    """
    with_counts = join_lookup(
        df, record_counts, "customer_account_id", spread_by="ledger_id", origin=ledger
    ).withColumn("crm_copies", F.expr("coalesce(crm_records, 1)"))
    converted = join_monthly_rates(with_counts, rates).withColumns(
        {
            "amount_eur": F.expr("amount_original_currency * rate_sum * crm_copies"),
            "converted_line_count": F.expr(
                "if(amount_original_currency IS NULL, 0, coalesce(known_rates, 0) * crm_copies)"
            ),
        }
    )
    return with_measures(
        converted, line_count=F.expr("coalesce(rate_rows, 1) * crm_copies")
    )
