"""The 74 standard data quality checks on the raw tables, the line-level fact table and the mart."""

from pyspark.sql import DataFrame

from closebook.books import Books
from closebook.operators.mart import MART_COLUMNS
from closebook.operators.staging import stage, staged_key
from closebook.quality import checks
from closebook.quality.report import (
    Models,
    QueryCheck,
    accepted_values,
    not_null,
    relationship,
    unique,
)
from closebook.sources.schemas import (
    ACCOUNTS,
    CODE_TABLES,
    CRM_CUSTOMERS,
    FX_RATES,
    JOURNALS,
    LEDGER,
    LEDGER_PARENTS,
    RAW_TABLES,
    Table,
)

# Model names for the line-level fact table, its subtotals at the mart grain, and the mart.
LINES = "lines"
CELLS = "cells"
MART = "mart"

# Accepted values for journal status and account type.
JOURNAL_STATUSES = ("posted", "unposted", "error")
ACCOUNT_TYPES = ("Revenue", "Expense", "Asset", "Liability")

# Unique keys. The CRM account number is included because it is the join key from lines to the CRM.
UNIQUE_COLUMNS = (
    *((table, table.key) for table in RAW_TABLES if table.key),
    (CRM_CUSTOMERS, "account_number"),
)

# The excluded columns are nullable: overheads have no customer, and a null flag means false.
REQUIRED_LEDGER_COLUMNS = tuple(
    column
    for column in LEDGER.value_columns
    if column not in ("account_number", "is_adjustment_entry", "is_manual")
)
REQUIRED_LINE_COLUMNS = (
    "account_type",
    "ledger_date",
    "amount_original_currency",
    "rate_to_eur",
    "amount_eur",
    "is_pl_account",
)
_CRM_ID = "salesforce_customer_id"


def raw_models(books: Books) -> dict[str, DataFrame]:
    """Return the raw tables keyed by the model names used in checks."""
    return {table.name: books.raw(table) for table in RAW_TABLES}


def staged_model(models: Models, table: Table) -> DataFrame:
    """Return the staging view of a raw table in ``models``."""
    return stage(models[table.name], table)


def _find_duplicate_rates(models: Models) -> DataFrame:
    return checks.check_fx_rate_unique(staged_model(models, FX_RATES))


def _find_fanout_failures(models: Models) -> DataFrame:
    posted = checks.posted_row_counts(
        staged_model(models, LEDGER), staged_model(models, JOURNALS)
    )
    return checks.check_no_fanout(posted, models[LINES]).filter("NOT passed")


def _find_reconciliation_failures(models: Models) -> DataFrame:
    return checks.check_reconciliation(models[CELLS], models[MART]).filter("NOT passed")


TABLE_CHECKS = (
    *(unique(table.name, column) for table, column in UNIQUE_COLUMNS),
    *(not_null(table.name, column) for table, column in UNIQUE_COLUMNS),
    *(not_null(FX_RATES.name, column) for column in FX_RATES.columns),
    QueryCheck(FX_RATES.name, "unique_rate", _find_duplicate_rates),
    not_null(ACCOUNTS.name, "is_pl_account"),
    accepted_values(ACCOUNTS.name, "account_type", ACCOUNT_TYPES),
    not_null(JOURNALS.name, "status"),
    accepted_values(JOURNALS.name, "status", JOURNAL_STATUSES),
    *(not_null(LEDGER.name, column) for column in REQUIRED_LEDGER_COLUMNS),
    *(relationship(LEDGER.name, table.key, table) for table in LEDGER_PARENTS),
)
LINE_CHECKS = (
    unique(LINES, "ledger_id"),
    *(not_null(LINES, column) for column in ("ledger_id", *REQUIRED_LINE_COLUMNS)),
    relationship(LINES, _CRM_ID, CRM_CUSTOMERS),
    QueryCheck(LINES, "no_fanout", _find_fanout_failures),
)
MART_CHECKS = (
    *(not_null(MART, column) for column in MART_COLUMNS if column != _CRM_ID),
    *(relationship(MART, staged_key(table), table) for table in CODE_TABLES),
    relationship(MART, _CRM_ID, CRM_CUSTOMERS),
    QueryCheck(MART, "reconciles", _find_reconciliation_failures),
)
STANDARD_CHECKS = (*TABLE_CHECKS, *LINE_CHECKS, *MART_CHECKS)
