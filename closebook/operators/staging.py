"""Staging views that rename raw columns to consistent business names.

Staging maps rows one-to-one and never filters, joins, trims or changes case. Every key ends in
``_id``, and the ledger's two unrelated "account" columns get unambiguous names.
"""

from pyspark.sql import DataFrame

from closebook.functions.periods import parse_month
from closebook.sources import schemas
from closebook.sources.schemas import Table

# The ledger's five dimension codes, which are also the keys of the five dimension tables.
DIMENSION_IDS = {
    "entity_code": "entity_id",
    "territory": "territory_id",
    "business_unit": "business_unit_id",
    "consolidation_group": "consolidation_group_id",
    "ix_code": "ix_code_id",
}

# Per-table mapping from raw column names to business names, in staging view column order.
BUSINESS_NAMES: dict[Table, dict[str, str]] = {
    schemas.LEDGER: {
        "id": "ledger_id",
        "journal_id": "journal_id",
        "account_code": "gl_account_id",
        "account_number": "customer_account_id",
        **DIMENSION_IDS,
        "currency": "transaction_currency",
        "date": "ledger_date",
        "amount": "amount_original_currency",
        "is_adjustment_entry": "is_adjustment_entry",
        "is_manual": "is_manual",
    },
    schemas.JOURNALS: {
        "journal_id": "journal_id",
        "source_system": "source_system",
        "posted_by": "posted_by",
        "status": "journal_status",
        "posted_at": "posted_at",
    },
    schemas.FX_RATES: {
        "month": "fx_month",
        "currency": "currency",
        "rate_to_eur": "rate_to_eur",
    },
    schemas.ACCOUNTS: {
        "account_code": "account_id",
        "account_name": "account_name",
        "account_type": "account_type",
        "reporting_group": "reporting_group",
        "is_pl_account": "is_pl_account",
    },
    schemas.CRM_CUSTOMERS: {
        "id": "salesforce_customer_id",
        "account_number": "customer_account_id",
        "name": "customer_name",
        "billing_country": "billing_country",
        "capacity_s": "capacity_s",
        "capacity_m": "capacity_m",
        "capacity_l": "capacity_l",
        "is_deleted": "is_deleted",
    },
    schemas.ERP_CUSTOMERS: {
        "id": "business_central_customer_id",
        "account_number": "customer_account_id",
        "currency": "customer_currency",
        "country_code": "country_code",
    },
    schemas.ENTITIES: {
        "entity_code": "entity_id",
        "description": "entity_description",
        "created_at": "entity_created_date",
    },
    schemas.TERRITORIES: {
        "territory": "territory_id",
        "description": "territory_description",
        "region": "region",
        "country_group": "country_group",
    },
    schemas.BUSINESS_UNITS: {
        "business_unit": "business_unit_id",
        "description": "business_unit_description",
        "unit_type": "unit_type",
        "manager": "manager",
    },
    schemas.CONSOLIDATION_GROUPS: {
        "consolidation_group": "consolidation_group_id",
        "lead_entity": "lead_entity_id",
        "description": "consolidation_group_description",
        "group_type": "group_type",
    },
    schemas.IX_CODES: {
        "ix_code": "ix_code_id",
        "description": "ix_code_description",
        "category": "ix_code_category",
        "created_date": "ix_code_created_date",
        "is_active": "is_active",
    },
}


def staged_columns(table: Table) -> list[str]:
    """Return the SQL select expressions for a table's staging view.

    FX rates also get ``fx_month_date``, the date used to join them to ledger lines. It is null if
    the month string cannot be parsed.
    """
    select_exprs = [
        f"{column} AS {alias}" for column, alias in BUSINESS_NAMES[table].items()
    ]
    if table == schemas.FX_RATES:
        select_exprs.insert(-1, f"{parse_month('month')} AS fx_month_date")
    return select_exprs


def stage(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return the staging view of a raw table."""
    return raw_df.selectExpr(*staged_columns(table))


def staged_key(table: Table) -> str:
    """Return the business name of a table's key column."""
    return BUSINESS_NAMES[table][table.key]
