"""Descriptions of published columns, applied as column comments on the views and the mart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.sources import schemas
from closebook.sources.schemas import Table

_DIMENSIONS = {
    "entity_id": "Legal entity in whose books the amount was recorded.",
    "territory_id": "Market to which the amount is attributed.",
    "business_unit_id": "Part of the organisation that answers for the amount.",
    "consolidation_group_id": "Group of entities under which the amount is reported.",
    "ix_code_id": "Intercompany label. It looks like a number but is never added or rounded.",
}

# Staging view columns for each raw table, in schema order.
STAGING_DESCRIPTIONS: dict[Table, dict[str, str]] = {
    schemas.LEDGER: {
        "ledger_id": "Identifies the line in the general ledger.",
        "journal_id": "Journal that holds the line, and whose status decides whether it counts.",
        "gl_account_id": "Account in the chart of accounts. Unrelated to the customer's number.",
        "customer_account_id": "Number under which the customer is billed; null for overheads.",
        **_DIMENSIONS,
        "transaction_currency": "Three-letter code of the currency in which the line was booked.",
        "ledger_date": "Accounting day, which decides the month however late the posting came.",
        "amount_original_currency": "Value in the transaction currency, with no debit or credit.",
        "is_adjustment_entry": "True if the line corrects or accrues rather than records a sale.",
        "is_manual": "True if a person keyed the line in instead of a system producing it.",
    },
    schemas.JOURNALS: {
        "journal_id": "Identifies a batch of ledger lines that are posted together.",
        "source_system": "Application that sent the journal.",
        "posted_by": "Clerk or service that submitted the journal.",
        "journal_status": "One of posted, unposted and error. Only posted journals are reported.",
        "posted_at": "Wall-clock time of the posting attempt, without a zone.",
    },
    schemas.FX_RATES: {
        "fx_month": "Month for which the rate holds, as the delivered text.",
        "currency": "Three-letter code of the currency that the rate converts.",
        "fx_month_date": "First day of that month; null if the text names no month.",
        "rate_to_eur": "EUR per unit of the currency, unless the books are quoted per euro.",
    },
    schemas.ACCOUNTS: {
        "account_id": "Code in the chart of accounts. Leading zeros are part of it.",
        "account_name": "Title under which accountants know the account.",
        "account_type": "One of Revenue, Expense, Asset and Liability.",
        "reporting_group": "Line of the financial statement on which the account is shown.",
        "is_pl_account": "True if the account belongs in profit and loss, not the balance sheet.",
    },
    schemas.CRM_CUSTOMERS: {
        "salesforce_customer_id": "Identifies the record in the CRM.",
        "customer_account_id": "Billing number by which ledger lines find the record.",
        "customer_name": "Name as the sales team entered it. Several customers may share one.",
        "billing_country": "Two-letter code of the country to which invoices go.",
        "capacity_s": "Number of small units that the customer has.",
        "capacity_m": "Number of medium units that the customer has.",
        "capacity_l": "Number of large units that the customer has.",
        "is_deleted": "True if the CRM has retired the record. Its lines are still reported.",
    },
    schemas.ERP_CUSTOMERS: {
        "business_central_customer_id": "Identifies the record in the ERP, as a lower-case UUID.",
        "customer_account_id": "Billing number. It can repeat here, so never join lines on it.",
        "customer_currency": "Three-letter code of the currency in which the customer is billed.",
        "country_code": "Two-letter country according to the ERP, which may differ from the CRM.",
    },
    schemas.ENTITIES: {
        "entity_id": "Code by which ledger lines name a legal entity.",
        "entity_description": "Readable name of the company.",
        "entity_created_date": "Day on which the entity was set up in the books.",
    },
    schemas.TERRITORIES: {
        "territory_id": "Code by which ledger lines name a market.",
        "territory_description": "Readable name of the market.",
        "region": "Part of the world in which the market lies, such as EMEA.",
        "country_group": "Whether the market lies inside or outside the European Union.",
    },
    schemas.BUSINESS_UNITS: {
        "business_unit_id": "Code by which ledger lines name a part of the organisation.",
        "business_unit_description": "Readable name of that part.",
        "unit_type": "Sales, Service or Admin. The last two pass their cost on to other units.",
        "manager": "Person who answers for the result of the unit.",
    },
    schemas.CONSOLIDATION_GROUPS: {
        "consolidation_group_id": "Code by which ledger lines name a group of entities.",
        "lead_entity_id": "Entity that prepares the statements of the group.",
        "consolidation_group_description": "Readable name of the group.",
        "group_type": "Internal or External. Recharges are eliminated only in internal groups.",
    },
    schemas.IX_CODES: {
        "ix_code_id": _DIMENSIONS["ix_code_id"],
        "ix_code_description": "What kind of dealing between entities the label stands for.",
        "ix_code_category": "One of Revenue, Service, Product and Region.",
        "ix_code_created_date": "Day from which the label could be used.",
        "is_active": "False once the label is withdrawn. Lines that carry it are still reported.",
    },
}

LINE_DESCRIPTIONS = {
    **STAGING_DESCRIPTIONS[schemas.ACCOUNTS],
    **STAGING_DESCRIPTIONS[schemas.LEDGER],
    "ledger_id": "Posted ledger line. It repeats if several rates or CRM records match it.",
    "salesforce_customer_id": "CRM record of the customer; null if the CRM has none.",
    "rate_to_eur": "Rate between the currency and EUR in the month of the line; null if missing.",
    "amount_eur": "Unrounded value in EUR; null without an amount or a usable rate.",
}

MART_DESCRIPTIONS = {
    **_DIMENSIONS,
    "salesforce_customer_id": "CRM record of the customer. Null gathers all lines without one.",
    "pnl_month": "First day of the month in which the lines are dated; null for undated ones.",
    "revenue_eur": "EUR on revenue accounts; null if there are only such lines, all unconverted.",
    "expense_eur": "EUR on expense accounts; null if there are only such lines, all unconverted.",
    "net_eur": "Revenue less expense in EUR; null if either is.",
    "ledger_line_count": "Number of posted profit-and-loss lines behind the row.",
}


def with_column_comments(df: DataFrame, descriptions: Mapping[str, str]) -> DataFrame:
    """Attach each column's description as its ``comment`` metadata."""
    return df.select(
        [
            F.col(name).alias(name, metadata={"comment": descriptions[name]})
            for name in df.columns
        ]
    )
