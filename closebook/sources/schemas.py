"""Schemas for the eleven raw tables: columns, constraints, keys and JSON paths within a bundle."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A raw table column and the constraints enforced on load."""

    name: str
    type: str
    max_length: int | None = None
    is_uuid: bool = False


@dataclass(frozen=True)
class Table:
    """A raw table definition. ``section`` is the path of its record array in a bundle."""

    name: str
    section: str
    key: str | None
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """The names of all non-key columns."""
        return [column for column in self.columns if column != self.key]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


LEDGER = Table(
    name="ledger",
    section="ledger.lines",
    key="id",
    fields=(
        Field("id", "string", 64),
        Field("journal_id", "string", 64),
        Field("account_number", "bigint"),
        Field("account_code", "string", 16),
        Field("date", "date"),
        Field("currency", "string", 3),
        Field("amount", "double"),
        Field("ix_code", "double"),
        Field("entity_code", "string", 16),
        Field("territory", "string", 8),
        Field("business_unit", "string", 16),
        Field("consolidation_group", "string", 16),
        Field("is_adjustment_entry", "boolean"),
        Field("is_manual", "boolean"),
    ),
)

JOURNALS = Table(
    name="journal_entries",
    section="journal_entries.entries",
    key="journal_id",
    fields=(
        Field("journal_id", "string", 64),
        Field("source_system", "string", 32),
        Field("posted_by", "string", 32),
        Field("status", "string", 16),
        Field("posted_at", "timestamp_ntz"),
    ),
)

FX_RATES = Table(
    name="fx_rates",
    section="fx_rates.rates",
    key=None,
    fields=(
        Field("month", "string", 7),
        Field("currency", "string", 3),
        Field("rate_to_eur", "double"),
    ),
)

ACCOUNTS = Table(
    name="accounts",
    section="accounts.dimension",
    key="account_code",
    fields=(
        Field("account_code", "string", 16),
        Field("account_name", "string"),
        Field("account_type", "string", 32),
        Field("reporting_group", "string", 32),
        Field("is_pl_account", "boolean"),
    ),
)

CRM_CUSTOMERS = Table(
    name="salesforce_customers",
    section="salesforce.customers",
    key="id",
    fields=(
        Field("id", "string", 64),
        Field("is_deleted", "boolean"),
        Field("account_number", "bigint"),
        Field("name", "string"),
        Field("billing_country", "string", 2),
        Field("capacity_s", "int"),
        Field("capacity_m", "int"),
        Field("capacity_l", "int"),
    ),
)

ERP_CUSTOMERS = Table(
    name="business_central_global_customers",
    section="business_central.global_customers",
    key="id",
    fields=(
        Field("id", "string", is_uuid=True),
        Field("account_number", "bigint"),
        Field("currency", "string", 3),
        Field("country_code", "string", 2),
    ),
)

ENTITIES = Table(
    name="entity_codes",
    section="entity_codes",
    key="entity_code",
    fields=(
        Field("entity_code", "string", 16),
        Field("description", "string"),
        Field("created_at", "date"),
    ),
)

TERRITORIES = Table(
    name="territories",
    section="territories",
    key="territory",
    fields=(
        Field("territory", "string", 8),
        Field("description", "string"),
        Field("region", "string", 16),
        Field("country_group", "string", 16),
    ),
)

BUSINESS_UNITS = Table(
    name="business_units",
    section="business_units",
    key="business_unit",
    fields=(
        Field("business_unit", "string", 16),
        Field("description", "string"),
        Field("unit_type", "string", 32),
        Field("manager", "string", 32),
    ),
)

CONSOLIDATION_GROUPS = Table(
    name="consolidation_groups",
    section="consolidation_groups",
    key="consolidation_group",
    fields=(
        Field("consolidation_group", "string", 16),
        Field("description", "string"),
        Field("group_type", "string", 32),
        Field("lead_entity", "string", 16),
    ),
)

# Intercompany codes are numeric identifiers, so they are never rounded or cast to a narrower type.
IX_CODES = Table(
    name="ix_codes",
    section="ix_codes",
    key="ix_code",
    fields=(
        Field("ix_code", "double"),
        Field("description", "string"),
        Field("category", "string", 32),
        Field("is_active", "boolean"),
        Field("created_date", "date"),
    ),
)

CODE_TABLES = (ENTITIES, TERRITORIES, BUSINESS_UNITS, CONSOLIDATION_GROUPS, IX_CODES)

# The ledger references each of these through a foreign key with the same name as the table's key.
LEDGER_PARENTS = (JOURNALS, ACCOUNTS, *CODE_TABLES)

# These tables do not grow with the ledger.
LOOKUP_TABLES = (FX_RATES, ACCOUNTS, *CODE_TABLES)

# Inputs to the line-level fact table, and therefore to the mart.
LINE_INPUTS = (LEDGER, JOURNALS, FX_RATES, ACCOUNTS, CRM_CUSTOMERS)

RAW_TABLES = (
    LEDGER,
    JOURNALS,
    FX_RATES,
    ACCOUNTS,
    CRM_CUSTOMERS,
    ERP_CUSTOMERS,
    *CODE_TABLES,
)

# Maps a ledger line to its counterparty entity. This table is never included in a bundle.
INTERCOMPANY_TAGS = Table(
    name="intercompany_tags",
    section="",
    key="tag_id",
    fields=(
        Field("tag_id", "bigint"),
        Field("ledger_id", "string", 64),
        Field("counterparty_entity", "string", 16),
        Field("invoice_number", "bigint"),
    ),
)

BUNDLES = Table(
    name="json_bundles",
    section="",
    key="bundle_id",
    fields=(
        Field("bundle_id", "bigint"),
        Field("received_at", "timestamp_ntz"),
        Field("body", "string"),
    ),
)
