"""Extended data quality checks that flag likely errors but never block a build."""

from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.operators.lines import POSTED
from closebook.operators.mart import EXPENSE, MART_GRAIN, REVENUE
from closebook.quality.checks import check_relationship, find_duplicate_keys
from closebook.quality.report import (
    ColumnCheck,
    Models,
    QueryCheck,
    not_null,
    quality_report,
    relationship,
)
from closebook.quality.suite import MART, raw_models, staged_model
from closebook.sources.constraints import constraint_rules
from closebook.sources.schemas import (
    ACCOUNTS,
    CONSOLIDATION_GROUPS,
    CRM_CUSTOMERS,
    ENTITIES,
    ERP_CUSTOMERS,
    FX_RATES,
    JOURNALS,
    LEDGER,
    RAW_TABLES,
)


def _find_unparseable_rate_months(models: Models) -> DataFrame:
    return staged_model(models, FX_RATES).filter(
        "fx_month IS NOT NULL AND fx_month_date IS NULL"
    )


def _find_duplicate_rate_months(models: Models) -> DataFrame:
    """Find duplicate rates. Unlike the standard check, treat '2024-8' and '2024-08' as equal."""
    keys = ["fx_month_date", "currency"]
    return find_duplicate_keys(staged_model(models, FX_RATES).dropna(subset=keys), keys)


def _find_journals_without_lines(models: Models) -> DataFrame:
    referenced_ids = models[LEDGER.name].select(JOURNALS.key).distinct()
    return check_relationship(
        models[JOURNALS.name], JOURNALS.key, referenced_ids, JOURNALS.key
    )


def _find_unknown_customers(models: Models) -> DataFrame:
    key = "account_number"
    ledger, crm, erp = (
        models[table.name].select(key)
        for table in (LEDGER, CRM_CUSTOMERS, ERP_CUSTOMERS)
    )
    return check_relationship(ledger.distinct(), key, crm.union(erp).distinct(), key)


EXTENDED_CHECKS = (
    QueryCheck(FX_RATES.name, "names_a_month", _find_unparseable_rate_months, "month"),
    QueryCheck(FX_RATES.name, "unique_month", _find_duplicate_rate_months),
    ColumnCheck(FX_RATES.name, "positive", "rate_to_eur", "rate_to_eur <= 0"),
    ColumnCheck(
        FX_RATES.name,
        "eur_is_1",
        "rate_to_eur",
        "currency = 'EUR' AND rate_to_eur != 1",
    ),
    not_null(ACCOUNTS.name, "account_type"),
    ColumnCheck(
        ACCOUNTS.name,
        "matches_type",
        "is_pl_account",
        f"is_pl_account != (account_type IN ('{REVENUE}', '{EXPENSE}'))",
    ),
    relationship(CONSOLIDATION_GROUPS.name, "lead_entity", ENTITIES),
    ColumnCheck(
        JOURNALS.name,
        "set_if_posted",
        "posted_at",
        f"status = '{POSTED}' AND posted_at IS NULL",
    ),
    QueryCheck(JOURNALS.name, "has_lines", _find_journals_without_lines),
    ColumnCheck(LEDGER.name, "positive", "amount", "amount <= 0"),
    QueryCheck(
        LEDGER.name, "known_customer", _find_unknown_customers, "account_number"
    ),
    QueryCheck(
        MART,
        "unique_grain",
        lambda models: find_duplicate_keys(models[MART], MART_GRAIN),
    ),
)

CONSTRAINT_CHECKS = tuple(
    ColumnCheck(table.name, violation, field.name, condition)
    for table in RAW_TABLES
    for field in table.fields
    for violation, condition in constraint_rules(table, field, field.name).items()
)


def run_extended_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report issues the standard checks miss, such as a rate duplicated in two month formats."""
    books = Books.read(spark, source)
    return quality_report({**raw_models(books), MART: books.mart}, EXTENDED_CHECKS)


def run_column_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Count the stored values that a load would have rejected, per column and constraint.

    Tables read from files or a catalog bypass the loader's validation.
    """
    return quality_report(raw_models(Books.read(spark, source)), CONSTRAINT_CHECKS)
