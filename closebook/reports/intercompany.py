"""Reconciliation and elimination of intercompany transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import RANK_DECIMALS, total
from closebook.operators.joins import broadcast_if_small
from closebook.operators.lines import classify_accounts, pnl_lines, posted_lines
from closebook.operators.mart import (
    EXPENSE,
    REVENUE,
    has_account_type,
    aggregate_pnl,
    with_measures,
)
from closebook.operators.merge import dedupe_last_wins
from closebook.operators.weighted import join_monthly_rates
from closebook.sources.schemas import CONSOLIDATION_GROUPS, INTERCOMPANY_TAGS, IX_CODES

# Only groups of this type are consolidated, and only codes in these categories count as trade.
CONSOLIDATED_GROUP_TYPE = "Internal"
TRADE_CATEGORIES = ("Service", "Product")

# An invoice's seller and buyer amounts match if they differ by at most this percent of the larger.
TOLERANCE_PERCENT = 1


def intercompany_elimination(
    facts: DataFrame, ix_codes: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute each consolidation group's monthly P&L after eliminating intercompany charges.

    Nearly every line has an intercompany code, so the code alone does not identify a recharge. A
    line is eligible if its group is internal, its code is active and in a trade category, and it
    has an entity and a date. Within a group, code and month, as much eligible revenue as possible
    is matched to the expense of *other* entities. That amount is subtracted from both revenue and
    expense, so net is unchanged. Remaining eligible amounts are kept and reported as unmatched.
    """
    group_month_keys = ["consolidation_group_id", "pnl_month"]
    is_eligible = (
        (F.col("group_type") == CONSOLIDATED_GROUP_TYPE)
        & F.col("ix_code_category").isin(*TRADE_CATEGORIES)
        & F.expr("is_active AND entity_id IS NOT NULL AND pnl_month IS NOT NULL")
    )
    entity_totals = (
        aggregate_pnl(facts, [*group_month_keys, "ix_code_id", "entity_id"])
        .join(groups, group_month_keys[0], "left")
        .join(ix_codes, "ix_code_id", "left")
        .withColumn("eligible", is_eligible)
        .selectExpr(
            "*",
            "if(eligible, greatest(revenue_eur, 0), 0) AS charged",
            "if(eligible, greatest(expense_eur, 0), 0) AS borne",
        )
    )
    eligible_sums = [
        total(col_name).alias(col_name) for col_name in ("charged", "borne")
    ]
    code_totals = aggregate_pnl(
        entity_totals,
        [*group_month_keys, "ix_code_id"],
        *eligible_sums,
        F.expr("max(charged + borne) AS busiest_entity"),
    )
    # An entity cannot match itself, so every match has at least one side outside the
    # highest-volume entity. That gives the third upper bound.
    matched_amount = F.expr(
        "greatest(least(charged, borne, charged + borne - busiest_entity), 0)"
    )
    return aggregate_pnl(
        code_totals,
        group_month_keys,
        *eligible_sums,
        total(matched_amount).alias("eliminated_eur"),
    ).selectExpr(
        *group_month_keys,
        "revenue_eur AS gross_revenue_eur",
        "expense_eur AS gross_expense_eur",
        "eliminated_eur",
        "revenue_eur - eliminated_eur AS consolidated_revenue_eur",
        "expense_eur - eliminated_eur AS consolidated_expense_eur",
        "net_eur",
        "charged - eliminated_eur AS unmatched_revenue_eur",
        "borne - eliminated_eur AS unmatched_expense_eur",
    )


def get_intercompany_trades(books: Books, tags: DataFrame) -> DataFrame:
    """Return posted revenue and expense rows whose latest tag has another entity as counterparty.

    Each row appears once and is converted to EUR at the mean rate for its currency and month.
    """
    latest_tags = dedupe_last_wins(
        tags.dropna(subset=["ledger_id"]), "ledger_id", ["tag_id"]
    )
    lines = pnl_lines(classify_accounts(books.ledger, books.accounts))
    # The join key is unique on both sides, so no skew detection is needed.
    tagged_lines = lines.filter(has_account_type(REVENUE, EXPENSE)).join(
        broadcast_if_small(latest_tags), "ledger_id"
    )
    trades = tagged_lines.filter("counterparty_entity != entity_id")
    posted = posted_lines(trades, books.journals, ledger=books.ledger)
    return join_monthly_rates(posted, books.multipliers).withColumn(
        "amount_eur", F.expr("amount_original_currency * mean_rate")
    )


def intercompany_reconciliation(trades: DataFrame) -> DataFrame:
    """Return one row per seller, buyer and invoice, with the first mismatch reason, if any."""
    entity = F.col("entity_id")
    counterparty = F.col("counterparty_entity")
    is_seller = has_account_type(REVENUE)
    seller = F.when(is_seller, entity).otherwise(counterparty).alias("seller_entity_id")
    buyer = F.when(is_seller, counterparty).otherwise(entity).alias("buyer_entity_id")
    invoices = aggregate_pnl(
        with_measures(trades),
        [seller, buyer, "invoice_number"],
        F.count("*").alias("ledger_rows"),
        F.count_if(is_seller).alias("seller_rows"),
        F.count("amount_eur").alias("converted_rows"),
        F.expr("min(pnl_month) != max(pnl_month) AS spans_months"),
    )
    larger_amount = "greatest(abs(revenue_eur), abs(expense_eur))"
    excess_over_tolerance = f"round(100 * abs(net_eur) - {TOLERANCE_PERCENT} * {larger_amount}, {RANK_DECIMALS})"
    return invoices.selectExpr(
        "seller_entity_id",
        "buyer_entity_id",
        "invoice_number",
        "ledger_rows",
        "revenue_eur",
        "expense_eur",
        f"""CASE WHEN invoice_number IS NULL THEN 'no_invoice'
                 WHEN seller_rows = ledger_rows THEN 'seller_only'
                 WHEN seller_rows = 0 THEN 'buyer_only'
                 WHEN converted_rows < ledger_rows THEN 'unconverted'
                 WHEN {excess_over_tolerance} > 0 THEN 'amount_differs'
                 WHEN spans_months THEN 'timing'
                 ELSE 'matched' END AS match_status""",
    )


def run_intercompany_elimination(spark: SparkSession, source: str) -> DataFrame:
    """Report each consolidation group's monthly P&L after intercompany elimination."""
    books = Books.read(spark, source)
    return intercompany_elimination(
        books.facts, books.staged(IX_CODES), books.staged(CONSOLIDATION_GROUPS)
    )


def run_intercompany_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile seller and buyer entries per intercompany invoice and report mismatch reasons."""
    books = Books.read(spark, source)
    return intercompany_reconciliation(
        get_intercompany_trades(books, books.raw(INTERCOMPANY_TAGS))
    )
