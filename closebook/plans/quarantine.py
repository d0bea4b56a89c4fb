"""Build a mart that passes its data quality checks by quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import MART_TABLE, Books
from closebook.operators.joins import broadcast_if_small, join_lookup
from closebook.operators.lines import (
    attach_fx_rate,
    convert_to_eur,
    match_crm_customer,
    posted_lines,
)
from closebook.operators.mart import EXPENSE, REVENUE, aggregate_mart_cells, pnl_monthly
from closebook.operators.screening import attach_sole_rate, flag_unknown_keys
from closebook.operators.staging import BUSINESS_NAMES
from closebook.operators.weighted import find_shared_accounts
from closebook.plans.build import REPORT_TABLE, prepare_build, write_mart
from closebook.quality.checks import check_no_fanout
from closebook.quality.report import QueryCheck, quality_report, log_or_raise_failures
from closebook.quality.suite import CELLS, MART, MART_CHECKS
from closebook.sources.schemas import (
    ACCOUNTS,
    CODE_TABLES,
    CRM_CUSTOMERS,
    JOURNALS,
    LEDGER,
)
from closebook.sources.scratch import materialize, scratch_scope
from closebook.sources.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_postings"

# Maps each quarantine reason to the SQL predicate that flags a posted row.
QUARANTINE_RULES = {
    "missing_amount": "amount IS NULL",
    "missing_date": "date IS NULL",
    **{
        f"bad_{table.key}": f"{table.key} IS NULL OR unknown_{table.key}"
        for table in CODE_TABLES
    },
    "unclassified_account": "is_pl_account IS NULL",
    "bad_account_type": (
        f"is_pl_account AND (account_type IN ('{REVENUE}', '{EXPENSE}')) IS NOT TRUE"
    ),
    "no_single_rate": "sole_rate IS NULL",
    "ambiguous_customer": "crm_records > 1",
}


def validate_postings(books: Books) -> DataFrame:
    """Return each posted raw ledger row once, with its quarantine ``reasons`` (empty if valid)."""
    ledger = books.raw(LEDGER)
    shared_accounts = find_shared_accounts(books.crm).withColumnRenamed(
        "customer_account_id", "account_number"
    )
    enriched = (
        posted_lines(ledger, books.journals)
        .transform(join_lookup, shared_accounts, "account_number", origin=ledger)
        .join(broadcast_if_small(books.raw(ACCOUNTS)), ACCOUNTS.key, "left")
        .transform(
            flag_unknown_keys, {table: books.raw(table) for table in CODE_TABLES}
        )
        .transform(attach_sole_rate, books.rates)
    )
    reason_exprs = ", ".join(
        f"if({predicate}, '{reason}', '')"
        for reason, predicate in QUARANTINE_RULES.items()
    )
    return enriched.selectExpr(
        *LEDGER.columns,
        "account_type",
        "is_pl_account",
        "sole_rate",
        f"array_remove(array({reason_exprs}), '') AS reasons",
    )


def quarantined_pnl_build(books: Books, warehouse: Warehouse) -> DataFrame:
    """Quarantine invalid rows, write the mart from the rest, and return its quality report.

    The mart is built with the standard lookups. Its line count and total are then reconciled
    against the validated rows, each converted at the single rate found during validation.
    """
    is_invalid = F.size("reasons") > 0
    # The two IDs account for most of the row size, and only the quarantine table needs them.
    id_columns = {
        name: F.when(is_invalid, F.col(name)) for name in (LEDGER.key, JOURNALS.key)
    }
    validated = materialize(
        validate_postings(books)
        .withColumns(id_columns)
        .filter(is_invalid | F.col("is_pl_account"))
    )
    invalid_rows = validated.filter(is_invalid)
    warehouse.replace(QUARANTINE_TABLE, invalid_rows.select(*LEDGER.columns, "reasons"))

    valid_rows = (
        validated.filter(~is_invalid)
        .drop(*id_columns)
        .withColumnsRenamed(BUSINESS_NAMES[LEDGER])
    )
    matched = match_crm_customer(valid_rows, books.crm, ledger=books.ledger)
    lines = convert_to_eur(attach_fx_rate(matched, books.rates), books.quote)
    mart = write_mart(warehouse, pnl_monthly(lines))

    expected_lines = convert_to_eur(
        matched.withColumnRenamed("sole_rate", "rate_to_eur"), books.quote
    )
    models = {
        **{table.name: books.raw(table) for table in (*CODE_TABLES, CRM_CUSTOMERS)},
        CELLS: aggregate_mart_cells(expected_lines),
        MART: mart,
    }
    fanout_failures = check_no_fanout(valid_rows, mart).filter("NOT passed")
    suite = [*MART_CHECKS, QueryCheck(MART, "no_fanout", lambda _: fanout_failures)]
    return warehouse.replace(REPORT_TABLE, quality_report(models, suite))


@scratch_scope()
def run_quarantined_pnl_build(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a mart from the valid postings and quarantine the invalid ones.

    If the mart still fails a check, ``ChecksFailedError`` is raised and nothing is published.
    """
    books, warehouse = prepare_build(spark, source, target)
    log_or_raise_failures(quarantined_pnl_build(books, warehouse), strict=True)
    warehouse.commit()
    return warehouse.read(MART_TABLE)
