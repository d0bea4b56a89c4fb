"""Streaming jobs over delivered bundles.

Records are compared by their recorded arrival order rather than processing order, so the results
do not depend on how the bundles are batched or reordered.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.operators.joins import broadcast_if_small, prefilter_by_batch_keys
from closebook.operators.lines import POSTED, classify_accounts, pnl_lines, posted_lines
from closebook.operators.mart import ledger_lines, aggregate_pnl
from closebook.operators.merge import dedupe_first_wins, dedupe_last_wins
from closebook.sources.bundles import (
    ARRIVAL_ORDER,
    LOADED,
    OUTCOME_COLUMNS,
    delivered_records,
    validate_bundles,
    section_records,
)
from closebook.sources.schemas import BUNDLES, JOURNALS, LEDGER
from closebook.sources.scratch import materialize
from closebook.sources.tables import Source
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import apply_stream

INGESTED_LEDGER = "ingested_ledger"
REFUSED_BUNDLES = "refused_bundles"
DELIVERED_STATUSES = "delivered_journal_statuses"
JOURNAL_TOTALS = "journal_monthly_totals"
RESTATED_TOTALS = "restated_monthly_totals"


def ingest_bundles(bundles: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine rejected bundles with their bodies, and keep the earliest record per line id."""
    is_accepted = F.col("outcome") == LOADED
    rejected_body = F.when(~is_accepted, F.col("body")).alias("body")
    validated = materialize(
        validate_bundles(bundles, keep_body=True).select(
            *OUTCOME_COLUMNS, rejected_body, LEDGER.name
        )
    )
    warehouse.append(REFUSED_BUNDLES, validated.filter(~is_accepted).drop(LEDGER.name))
    _upsert_earliest_records(
        section_records(validated.filter(is_accepted), LEDGER), warehouse
    )


def _upsert_earliest_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Insert new line ids, and replace an existing line only with a record received earlier."""
    key = LEDGER.key
    arrival = F.struct(*ARRIVAL_ORDER)
    earliest = dedupe_first_wins(records, key, ARRIVAL_ORDER)
    if INGESTED_LEDGER not in warehouse:
        warehouse.append(INGESTED_LEDGER, earliest)
        return
    existing = warehouse.read(INGESTED_LEDGER).select(key, arrival.alias("held"))
    joined = earliest.join(
        prefilter_by_batch_keys(existing, earliest, key), key, "left"
    )
    upserts = materialize(joined.filter(F.isnull("held") | (arrival < F.col("held"))))
    # Only out-of-order bundles supersede existing lines and require a second table scan.
    superseded_keys = upserts.filter(F.isnotnull("held")).select(key)
    if not superseded_keys.isEmpty():
        warehouse.remove_keys(INGESTED_LEDGER, broadcast_if_small(superseded_keys))
    warehouse.append(INGESTED_LEDGER, upserts.select(*earliest.columns))


def restate_totals(headers: DataFrame, warehouse: Warehouse, books: Books) -> None:
    """Upsert delivered journal statuses, and adjust totals for newly posted or unposted journals.

    The ledger is read only in the first batch, which stores each journal's monthly totals. Posting
    a journal then adds those amounts, and unposting it subtracts the same amounts.
    """
    key = JOURNALS.key
    if JOURNAL_TOTALS not in warehouse:
        warehouse.replace(JOURNAL_TOTALS, _journal_totals(books))
    latest = materialize(
        dedupe_last_wins(headers.dropna(subset=[key]), key, ARRIVAL_ORDER)
    )
    changes = materialize(_status_changes(latest, warehouse, books.journals))
    warehouse.upsert(DELIVERED_STATUSES, changes.drop("direction"), key)
    _apply_status_changes(changes.filter("direction != 0"), warehouse, books.journals)


def _journal_totals(books: Books) -> DataFrame:
    """Aggregate P&L by journal and month, including unposted journals."""
    rows = pnl_lines(classify_accounts(books.ledger, books.accounts))
    return aggregate_pnl(
        books.weigh(rows), [JOURNALS.key, "pnl_month"], ledger_lines()
    ).drop("net_eur")


def _status_changes(
    latest: DataFrame, warehouse: Warehouse, journals: DataFrame
) -> DataFrame:
    """Return the headers newer than any stored version, with a ``direction`` column.

    ``direction`` is 1 if the header posts its journal, -1 if it unposts it, and 0 otherwise.
    """
    key = JOURNALS.key
    arrival = F.struct(*ARRIVAL_ORDER)
    existing = warehouse.read_or_empty(DELIVERED_STATUSES, like=latest).select(
        key, arrival.alias("held"), F.col("status").alias("held_status")
    )
    was_posted = f"if(held IS NULL, journal_status, held_status) <=> '{POSTED}'"
    return (
        latest.join(prefilter_by_batch_keys(existing, latest, key), key, "left")
        .filter(F.isnull("held") | (arrival > F.col("held")))
        .join(
            prefilter_by_batch_keys(
                journals.select(key, "journal_status"), latest, key
            ),
            key,
            "left",
        )
        .selectExpr(
            *latest.columns,
            f"int(status <=> '{POSTED}') - int({was_posted}) AS direction",
        )
    )


def _apply_status_changes(
    changes: DataFrame, warehouse: Warehouse, journals: DataFrame
) -> None:
    journal_totals = warehouse.read(JOURNAL_TOTALS)
    measures = ("revenue_eur", "expense_eur", "ledger_lines")
    deltas = journal_totals.join(broadcast_if_small(changes), JOURNALS.key).selectExpr(
        "pnl_month", *(f"direction * {name} AS {name}" for name in measures)
    )
    if RESTATED_TOTALS in warehouse:
        opening_totals = warehouse.read(RESTATED_TOTALS)
    else:
        opening_totals = posted_lines(journal_totals, journals)
    facts = opening_totals.select(*deltas.columns).unionByName(deltas)
    line_count = F.sum("ledger_lines").alias("ledger_lines")
    totals = aggregate_pnl(facts, ["pnl_month"], line_count).filter("ledger_lines > 0")
    warehouse.replace(
        RESTATED_TOTALS,
        totals.select(
            "pnl_month", "revenue_eur", "expense_eur", "net_eur", "ledger_lines"
        ),
    )


def run_stream_bundle_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest arriving bundles into a ledger deduplicated by line id."""
    bundles = Source(spark, source).stream(BUNDLES, files_per_batch)
    warehouse = apply_stream("bundle_ingest", bundles, target, ingest_bundles, every)
    return warehouse.read(INGESTED_LEDGER).select(*LEDGER.columns, "bundle_id")


def run_stream_status_restatement(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Restate monthly totals as arriving bundles post or unpost journals."""

    def process_batch(headers: DataFrame, warehouse: Warehouse) -> None:
        restate_totals(headers, warehouse, Books.read(headers.sparkSession, source))

    bundles = Source(spark, source).stream(BUNDLES, files_per_batch)
    headers = delivered_records(bundles, JOURNALS).select(
        JOURNALS.key, "status", *ARRIVAL_ORDER
    )
    return apply_stream(
        "status_restatement", headers, target, process_batch, every
    ).read(RESTATED_TOTALS)
