"""Build dimension tables and join them to the mart."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.functions.codes import code_and_number_exprs
from closebook.operators.joins import is_small, join_lookup
from closebook.operators.merge import dedupe_first_wins
from closebook.operators.staging import staged_key
from closebook.sources import schemas
from closebook.sources.schemas import Table
from closebook.sources.scratch import materialize

UNKNOWN = "UNKNOWN"

# The attributes that each dimension adds to the star view.
STAR_ATTRIBUTES = {
    schemas.ENTITIES: ["entity_description"],
    schemas.TERRITORIES: ["region", "country_group"],
    schemas.BUSINESS_UNITS: ["unit_type"],
    schemas.CONSOLIDATION_GROUPS: ["group_type"],
    schemas.IX_CODES: ["ix_code_category"],
    schemas.CRM_CUSTOMERS: ["customer_name", "billing_country"],
}


def attach_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join a dimension's columns on its unique key. Null or unmatched keys produce nulls."""
    joined = join_lookup(facts, dimension.select(key, *columns), key)
    return joined.selectExpr(*facts.columns, *columns)


def pnl_star_view(mart: DataFrame, dimensions: Mapping[Table, DataFrame]) -> DataFrame:
    """Join the mart to its six staged dimensions without dropping or duplicating rows."""
    # Join customers first, while rows are still narrow, because it is the only join that shuffles.
    # That join samples the mart for hot and null keys, so materialize it to avoid recomputation.
    star = mart if is_small(dimensions[schemas.CRM_CUSTOMERS]) else materialize(mart)
    for table, columns in reversed(STAR_ATTRIBUTES.items()):
        star = attach_dimension(star, dimensions[table], staged_key(table), columns)
    attributes = [column for columns in STAR_ATTRIBUTES.values() for column in columns]
    return star.selectExpr(*mart.columns, *attributes)


def distinct_dimension_keys(ledger: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values and their ``ledger_rows`` counts in one scan.

    ``dimension`` holds the column name. Numeric values go in ``number`` and all others in ``code``.
    """
    struct_exprs = ", ".join(
        f"struct('{column}' AS dimension, {', '.join(code_and_number_exprs(ledger, column))})"
        for column in columns
    )
    return (
        ledger.selectExpr(f"inline(array({struct_exprs}))")
        .filter("code IS NOT NULL OR number IS NOT NULL")
        .groupBy("dimension", "code", "number")
        .agg(F.count("*").alias("ledger_rows"))
    )


def enrich_territories(ledger: DataFrame, territories: DataFrame) -> DataFrame:
    """Return a row per territory in the raw ledger, defaulting missing attributes to 'UNKNOWN'."""
    ledger_territories = ledger.select("territory").dropna().distinct()
    return ledger_territories.join(territories, "territory", "left").select(
        "territory",
        F.format_string("Territory %s description", "territory").alias("description"),
        F.coalesce("region", F.lit(UNKNOWN)).alias("region"),
        F.coalesce("country_group", F.lit(UNKNOWN)).alias("country_group"),
    )


def build_customer_dimension(crm: DataFrame, erp: DataFrame) -> DataFrame:
    """Return one row per account number in the CRM or ERP, so joins to it never fan out.

    CRM duplicates are resolved by preferring non-deleted records, then the smallest id. ERP
    duplicates are resolved by the smallest id. Country comes from the CRM, falling back to the ERP.
    """
    key = "customer_account_id"
    valid_crm = crm.dropna(subset=[key]).fillna({"is_deleted": False})
    deduped_crm = dedupe_first_wins(
        valid_crm, key, ["is_deleted", "salesforce_customer_id"]
    )
    deduped_erp = dedupe_first_wins(
        erp.dropna(subset=[key]), key, ["business_central_customer_id"]
    )
    return deduped_crm.join(deduped_erp, key, "full").select(
        key,
        "salesforce_customer_id",
        "business_central_customer_id",
        "customer_name",
        F.coalesce("billing_country", "country_code").alias("customer_country"),
        "customer_currency",
    )
