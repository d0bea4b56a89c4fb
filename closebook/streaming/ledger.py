"""Streaming ledger jobs. None uses a watermark, because late data is normal in accounting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.periods import posting_lag_days
from closebook.operators.joins import broadcast_if_small, join_lookup
from closebook.operators.lines import POSTED
from closebook.operators.mart import aggregate_pnl
from closebook.operators.screening import (
    any_unknown_key_expr,
    attach_sole_rate,
    flag_unknown_keys,
)
from closebook.quality.suite import REQUIRED_LEDGER_COLUMNS
from closebook.sources.schemas import (
    ACCOUNTS,
    CODE_TABLES,
    JOURNALS,
    LEDGER,
    LEDGER_PARENTS,
)
from closebook.sources.scratch import materialize
from closebook.sources.tables import Source
from closebook.sources.warehouse import Warehouse
from closebook.streaming.runner import apply_stream

RUNNING_TOTALS = "running_monthly_totals"
CLEAN_ROWS = "clean_ledger"
QUARANTINED_ROWS = "quarantined_ledger"
RELEASED_LINES = "released_lines"
PENDING_LINES = "waiting_lines"
SEEN_HEADERS = "seen_headers"

# Maps each rule name to a SQL predicate that is true when a row violates the rule.
VALIDATION_RULES = {
    "missing_value": " OR ".join(
        f"{name} IS NULL" for name in ("id", *REQUIRED_LEDGER_COLUMNS)
    ),
    "unknown_journal": any_unknown_key_expr([JOURNALS]),
    "unknown_account": any_unknown_key_expr([ACCOUNTS]),
    "unknown_dimension": any_unknown_key_expr(CODE_TABLES),
    "bad_rate": "date IS NOT NULL AND currency IS NOT NULL AND sole_rate IS NULL",
}


def add_to_totals(facts: DataFrame, warehouse: Warehouse) -> None:
    """Add facts to the stored totals per entity, territory and month."""
    keys = ["entity_id", "territory_id", "pnl_month"]
    deltas = facts.select(*keys, "revenue_eur", "expense_eur", "ledger_line_count")
    existing = warehouse.read_or_empty(RUNNING_TOTALS, like=deltas).select(
        *deltas.columns
    )
    line_count = F.sum("ledger_line_count").alias("ledger_line_count")
    totals = aggregate_pnl(existing.unionByName(deltas), keys, line_count)
    warehouse.replace(
        RUNNING_TOTALS,
        totals.select(
            *keys, "revenue_eur", "expense_eur", "net_eur", "ledger_line_count"
        ),
    )


def flag_violations(books: Books) -> DataFrame:
    """Return each raw ledger row once, with a non-null flag per :data:`VALIDATION_RULES` entry."""
    parents = {table: books.raw(table) for table in LEDGER_PARENTS}
    rows = flag_unknown_keys(books.raw(LEDGER), parents)
    flags = [f"({predicate}) AS {name}" for name, predicate in VALIDATION_RULES.items()]
    return attach_sole_rate(rows, books.rates).selectExpr(*LEDGER.columns, *flags)


def route_by_violations(flagged: DataFrame, warehouse: Warehouse) -> None:
    """Append valid rows to the clean table and invalid rows to the quarantine table."""
    rows = materialize(flagged)
    is_invalid = F.expr(" OR ".join(VALIDATION_RULES))
    warehouse.append(CLEAN_ROWS, rows.filter(~is_invalid).drop(*VALIDATION_RULES))
    warehouse.append(QUARANTINED_ROWS, rows.filter(is_invalid))


def recheck_quarantine(warehouse: Warehouse, books: Books) -> None:
    """Revalidate quarantined rows, and release those whose journal, code or rate has arrived."""
    quarantined = warehouse.read(QUARANTINED_ROWS)
    warehouse.replace(QUARANTINED_ROWS, quarantined.limit(0))
    route_by_violations(
        flag_violations(books.replacing(LEDGER, quarantined.drop(*VALIDATION_RULES))),
        warehouse,
    )


def release_posted_lines(
    lines: DataFrame, headers: DataFrame, warehouse: Warehouse
) -> None:
    """Emit lines that match a posted header, and buffer lines whose header has not arrived.

    Unlike a stream-stream join without a watermark, this does not keep every line in state forever.
    Pending lines are joined only to new headers. Headers are stored sorted by join key, so the
    lookup for new lines can skip files outside their key range.
    """
    key = JOURNALS.key
    lines = materialize(lines.dropna(subset=[key]))
    headers = warehouse.append(SEEN_HEADERS, materialize(headers).orderBy(key))
    in_key_range = F.col(key).between(*lines.agg(F.min(key), F.max(key)).first())
    seen_headers = warehouse.read(SEEN_HEADERS).filter(in_key_range)
    joined = materialize(join_lookup(lines, seen_headers, key, spread_by="ledger_id"))

    candidates = joined
    if PENDING_LINES in warehouse:
        resolved = warehouse.remove_keys(
            PENDING_LINES, broadcast_if_small(headers.select(key))
        )
        candidates = joined.unionByName(
            join_lookup(resolved, headers, key, spread_by="ledger_id")
        )
    released = candidates.filter("is_posted").select(
        *lines.columns, "posted_at", posting_lag_days().alias("lag_days")
    )
    warehouse.append(RELEASED_LINES, released)
    warehouse.append(
        PENDING_LINES, joined.filter("is_posted IS NULL").select(*lines.columns)
    )


def run_stream_pnl_monthly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update totals per entity, territory and month as ledger rows arrive.

    Each row is valued once, using the journals, rates and customers available when it arrives.
    """

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        books = Books.read(batch.sparkSession, source).replacing(LEDGER, batch)
        add_to_totals(books.weighted_pnl_lines, warehouse)

    ledger = Source(spark, source).stream(LEDGER, files_per_batch)
    return apply_stream("pnl_monthly", ledger, target, process_batch, every).read(
        RUNNING_TOTALS
    )


def run_stream_ledger_quality(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    recheck: bool = False,
) -> DataFrame:
    """Route arriving ledger rows to the clean or quarantine table, and return the violations.

    With ``recheck``, rows quarantined by earlier runs are revalidated first.
    """
    if recheck and QUARANTINED_ROWS in (initial_warehouse := Warehouse(spark, target)):
        recheck_quarantine(initial_warehouse, Books.read(spark, source))
        initial_warehouse.commit()

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        books = Books.read(batch.sparkSession, source).replacing(LEDGER, batch)
        route_by_violations(flag_violations(books), warehouse)

    ledger = Source(spark, source).stream(LEDGER, files_per_batch)
    warehouse = apply_stream("ledger_quality", ledger, target, process_batch, every)
    return warehouse.read(QUARANTINED_ROWS).selectExpr(
        "id AS ledger_id", *VALIDATION_RULES
    )


def run_stream_posted_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit each ledger row once both it and its posted header have arrived, in either order."""
    lines = (
        Source(spark, source)
        .stream(LEDGER, files_per_batch)
        .selectExpr(
            "struct(id AS ledger_id, journal_id, date AS ledger_date, currency, amount) AS line"
        )
    )
    headers = (
        Source(spark, source)
        .stream(JOURNALS, files_per_batch)
        .selectExpr(
            f"struct(journal_id, status <=> '{POSTED}' AS is_posted, posted_at) AS header"
        )
    )

    def process_batch(batch: DataFrame, warehouse: Warehouse) -> None:
        release_posted_lines(
            batch.filter("line IS NOT NULL").select("line.*"),
            batch.filter("header IS NOT NULL").select("header.*"),
            warehouse,
        )

    events = lines.unionByName(headers, allowMissingColumns=True)
    return apply_stream("posted_lines", events, target, process_batch, every).read(
        RELEASED_LINES
    )
