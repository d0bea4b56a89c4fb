"""Maintenance jobs for master data tables that need more than an insert-only load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.codes import code_and_number_exprs
from closebook.operators.dimensions import distinct_dimension_keys, enrich_territories
from closebook.operators.history import build_version_history
from closebook.operators.joins import prefilter_by_batch_keys
from closebook.operators.merge import (
    dedupe_last_wins,
    drop_empty_rows,
    union_all,
    find_new_rows,
)
from closebook.plans.raw_tables import (
    append_new_keys,
    to_stored_schema,
    initialize_missing_tables,
    write_tables_in_parallel,
)
from closebook.sources.bundles import ARRIVAL_ORDER, delivered_records
from closebook.sources.schemas import (
    BUNDLES,
    CODE_TABLES,
    CRM_CUSTOMERS,
    FX_RATES,
    IX_CODES,
    JOURNALS,
    LEDGER,
    TERRITORIES,
    Table,
)
from closebook.sources.scratch import materialize
from closebook.sources.tables import Source
from closebook.sources.warehouse import Warehouse

CRM_HISTORY = "crm_customer_history"


def upsert_journal_entries(warehouse: Warehouse, bundles: DataFrame) -> DataFrame:
    """Upsert the latest delivered header for each journal.

    Returns the merged table, with this run's ``merge_action`` for each row.
    """
    key = JOURNALS.key
    delivered = delivered_records(bundles, JOURNALS).dropna(subset=[key])
    latest = dedupe_last_wins(delivered, key, ARRIVAL_ORDER)
    header = F.struct(*JOURNALS.columns)
    stored = warehouse.read(JOURNALS.name).select(key, header.alias("stored"))
    changes = materialize(
        latest.join(prefilter_by_batch_keys(stored, latest, key), key, "left")
        .filter(~header.eqNullSafe(F.col("stored")))
        .withColumn("merge_action", F.expr("if(stored IS NULL, 'inserted', 'updated')"))
        .drop("stored")
    )
    warehouse.upsert(JOURNALS.name, to_stored_schema(changes, JOURNALS), key)
    merged = warehouse.read(JOURNALS.name).join(
        changes.select(key, "merge_action"), key, "left"
    )
    return merged.select(*JOURNALS.columns, "merge_action").fillna(
        {"merge_action": "unchanged"}
    )


def crm_customer_history(stored: DataFrame, bundles: DataFrame) -> DataFrame:
    """Build the version history of each CRM record from its stored raw row and all deliveries."""
    delivered = delivered_records(bundles, CRM_CUSTOMERS)
    # Materialize: range partitioning reads its input twice and would parse the payloads twice.
    records = materialize(stored.unionByName(delivered, allowMissingColumns=True))
    return build_version_history(
        records,
        CRM_CUSTOMERS.key,
        CRM_CUSTOMERS.value_columns,
        ARRIVAL_ORDER,
        "received_at",
    )


def reload_fx_rates(warehouse: Warehouse, bundles: DataFrame) -> DataFrame:
    """Append deduplicated FX rates, skipping any (month, currency, rate) already stored.

    The table has no key, so a plain reload would double every amount. Conflicting rates are still
    inserted so the checks can report them. Returns before and after row counts per distinct rate.
    """
    columns = FX_RATES.columns
    before = warehouse.read(FX_RATES.name)
    grouped = drop_empty_rows(delivered_records(bundles, FX_RATES), columns).groupBy(
        *columns
    )
    deduped = grouped.agg(
        F.min_by("bundle_id", F.struct(*ARRIVAL_ORDER)).alias("bundle_id")
    )
    append_new_keys(warehouse, FX_RATES, find_new_rows(deduped, before, columns))
    after = warehouse.read(FX_RATES.name)
    combined = union_all(
        [before.selectExpr("*", "true AS old"), after.selectExpr("*", "false AS old")]
    )
    return combined.groupBy(*columns).agg(
        F.expr("count_if(old) AS rows_before"),
        F.expr("count_if(NOT old) AS rows_after"),
    )


def insert_missing_dimension_keys(warehouse: Warehouse, ledger: DataFrame) -> DataFrame:
    """Insert a row for each code in the raw ledger that is missing from its dimension table.

    Returns all rows of the five tables, with an ``is_new`` flag and a ``ledger_rows`` count.
    """
    ledger_keys = materialize(
        distinct_dimension_keys(ledger, [table.key for table in CODE_TABLES])
    )

    def insert_missing_keys(table: Table) -> DataFrame:
        key_column = "number" if table == IX_CODES else "code"
        codes = ledger_keys.filter(F.col("dimension") == table.key).withColumnRenamed(
            key_column, table.key
        )
        stored = warehouse.read(table.name).withColumn("is_new", F.lit(False))
        inserted = append_new_keys(warehouse, table, codes).withColumn(
            "is_new", F.lit(True)
        )
        return stored.unionByName(inserted).selectExpr(
            f"'{table.key}' AS dimension",
            *code_and_number_exprs(stored, table.key),
            "is_new",
        )

    dimension_keys = union_all(
        write_tables_in_parallel(warehouse.spark, CODE_TABLES, insert_missing_keys)
    )
    return (
        dimension_keys.unionByName(ledger_keys, allowMissingColumns=True)
        .groupBy("dimension", "code", F.col("number").alias("ix_code"))
        .agg(
            F.expr("bool_or(is_new) AS is_new"),
            F.expr("coalesce(sum(ledger_rows), 0) AS ledger_rows"),
        )
    )


def run_upsert_journal_entries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert delivered journal headers into the warehouse, including status changes."""
    tables = Source(spark, source)
    warehouse = Warehouse(spark, target)
    initialize_missing_tables(warehouse, tables, [JOURNALS])
    merged = upsert_journal_entries(warehouse, tables.scan(BUNDLES))
    warehouse.commit()
    return merged


def run_crm_customer_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write every version of each CRM customer with its validity period (SCD Type 2)."""
    tables = Source(spark, source)
    warehouse = Warehouse(spark, target)
    history = crm_customer_history(tables.scan(CRM_CUSTOMERS), tables.scan(BUNDLES))
    stored = warehouse.replace(CRM_HISTORY, history)
    warehouse.commit()
    return stored


def run_reload_fx_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load delivered exchange rates idempotently."""
    tables = Source(spark, source)
    warehouse = Warehouse(spark, target)
    initialize_missing_tables(warehouse, tables, [FX_RATES])
    counts = reload_fx_rates(warehouse, tables.scan(BUNDLES))
    warehouse.commit()
    return counts


def run_fill_dimensions_from_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Backfill the five code tables with missing codes referenced by the ledger."""
    tables = Source(spark, source)
    warehouse = Warehouse(spark, target)
    initialize_missing_tables(warehouse, tables, CODE_TABLES)
    codes = insert_missing_dimension_keys(warehouse, tables.scan(LEDGER))
    warehouse.commit()
    return codes


def run_distinct_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct dimension codes in the ledger with their row counts."""
    ledger = Source(spark, source).scan(LEDGER)
    return distinct_dimension_keys(ledger, [table.key for table in CODE_TABLES])


def run_enrich_territories(spark: SparkSession, source: str) -> DataFrame:
    """Build a territory dimension that covers exactly the codes in the ledger."""
    tables = Source(spark, source)
    return enrich_territories(tables.scan(LEDGER), tables.scan(TERRITORIES))
