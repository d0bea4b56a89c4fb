"""Build the line-level fact table of posted lines in EUR from staged ledger rows.

The lookups deliberately use left joins. A missing rate or account leaves nulls for the data quality
checks to catch, and a duplicate rate or customer duplicates the line; neither is masked here.

The two large joins optionally take the source ``ledger``. It does not affect the result, but makes
detecting hot journal and customer keys cheaper.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.joins import broadcast_if_small, join_lookup
from closebook.operators.sieve import bloom_filter_join
from closebook.operators.staging import DIMENSION_IDS

POSTED = "posted"

# How a rate is quoted: euros per unit of the currency, or units of the currency per euro.
QuoteConvention = Literal["multiplier", "per_eur"]

LINE_COLUMNS = (
    "ledger_id",
    "journal_id",
    "gl_account_id",
    "customer_account_id",
    *DIMENSION_IDS.values(),
    "salesforce_customer_id",
    "transaction_currency",
    "account_type",
    "reporting_group",
    "ledger_date",
    "amount_original_currency",
    "rate_to_eur",
    "amount_eur",
    "is_pl_account",
    "is_adjustment_entry",
    "is_manual",
)


def _get_salt_column(rows: DataFrame) -> str | None:
    """Return the column used to salt hot journal or customer keys, or None if it is absent."""
    return "ledger_id" if "ledger_id" in rows.columns else None


def posted_lines(
    rows: DataFrame,
    journals: DataFrame,
    *header_columns: str,
    ledger: DataFrame | None = None,
    sifted: bool = False,
) -> DataFrame:
    """Return rows whose journal status is exactly 'posted', with any requested header columns.

    If no header columns are requested, ``sifted`` uses a Bloom filter join to avoid shuffling a
    large ledger. This eagerly writes two small scratch tables that are valid only for the current
    ledger and journal data.
    """
    posted = journals.filter(F.col("journal_status") == POSTED).select(
        "journal_id", *header_columns
    )
    if sifted and not header_columns:
        return bloom_filter_join(rows, posted, _get_salt_column(rows), ledger)
    joined = join_lookup(
        rows, posted, "journal_id", "inner", _get_salt_column(rows), ledger
    )
    return joined.selectExpr(*rows.columns, *header_columns)


def attach_fx_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``rate_to_eur`` for each line's currency and month.

    There is no fallback to other months, and EUR needs its own row in ``rates``.
    """
    join_condition = F.expr(
        "transaction_currency = currency AND trunc(ledger_date, 'month') = fx_month_date"
    )
    lookup = broadcast_if_small(
        rates.select("currency", "fx_month_date", "rate_to_eur")
    )
    return lines.join(lookup, join_condition, "left").drop("currency", "fx_month_date")


def convert_to_eur(
    lines: DataFrame, quote: QuoteConvention = "multiplier"
) -> DataFrame:
    """Add the unrounded ``amount_eur``, which is null if there is no amount or usable rate."""
    amount = F.col("amount_original_currency")
    rate = F.col("rate_to_eur")
    if quote == "multiplier":
        return lines.withColumn("amount_eur", amount * rate)
    if quote == "per_eur":
        return lines.withColumn("amount_eur", F.try_divide(amount, rate))
    raise ValueError(f"quote must be 'multiplier' or 'per_eur', not {quote!r}")


def classify_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account type, reporting group and P&L flag. Unmatched accounts get nulls."""
    lookup = accounts.selectExpr(
        "account_id AS gl_account_id",
        "account_type",
        "reporting_group",
        "is_pl_account",
    )
    return lines.join(broadcast_if_small(lookup), "gl_account_id", "left")


def match_crm_customer(
    lines: DataFrame, crm: DataFrame, ledger: DataFrame | None = None
) -> DataFrame:
    """Add the CRM customer id by joining on account number, including deleted CRM records."""
    lookup = crm.select("customer_account_id", "salesforce_customer_id")
    return join_lookup(
        lines, lookup, "customer_account_id", "left", _get_salt_column(lines), ledger
    )


def pnl_lines(lines: DataFrame) -> DataFrame:
    """Filter to lines on profit-and-loss accounts, excluding those with a null flag."""
    return lines.filter("is_pl_account")


def ledger_posted_eur(
    ledger: DataFrame,
    journals: DataFrame,
    rates: DataFrame,
    accounts: DataFrame,
    crm: DataFrame,
    quote: QuoteConvention = "multiplier",
    sifted: bool = False,
) -> DataFrame:
    """Build the fact table of posted lines in EUR, with account classification and CRM customer."""
    # Join the small lookups first so that filters on their columns apply before the large joins.
    return (
        ledger.transform(classify_accounts, accounts)
        .transform(attach_fx_rate, rates)
        .transform(convert_to_eur, quote)
        .transform(posted_lines, journals, ledger=ledger, sifted=sifted)
        .transform(match_crm_customer, crm, ledger=ledger)
        .selectExpr(*LINE_COLUMNS)
    )
