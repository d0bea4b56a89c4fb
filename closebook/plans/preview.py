"""Dry-run a load to preview its impact on the P&L.

Loads are insert-only but can still restate a closed month: through a late-arriving line, a header
that posts existing lines, or an extra FX rate or CRM record that causes join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import total
from closebook.operators.mart import net_amount
from closebook.operators.merge import union_all, unseen_keys
from closebook.plans.load import LOAD_LOG, get_first_records, find_pending_bundles
from closebook.sources.bundles import LOADED, validate_bundles
from closebook.sources.schemas import BUNDLES, Table
from closebook.sources.scratch import materialize
from closebook.sources.tables import Source


def simulate_load(books: Books, bundles: DataFrame) -> Books:
    """Return the books as they would be after loading the bundles. No stored table is copied."""
    accepted = materialize(validate_bundles(bundles)).filter(F.col("outcome") == LOADED)

    def read_with_new_records(table: Table) -> DataFrame:
        stored = books.raw(table)
        records = get_first_records(accepted, table)
        if table.key:
            records = unseen_keys(records, stored, table.key)
        return stored.unionByName(materialize(records.select(*table.columns)))

    return Books(read_with_new_records)


def compare_monthly_net(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return before and after net amounts and the deltas for each entity and month."""
    columns = [
        "entity_id",
        "pnl_month",
        "revenue_eur",
        "expense_eur",
        "ledger_line_count",
    ]
    signed_facts = union_all(
        facts.selectExpr(*columns, f"{sign} AS sign")
        for facts, sign in ((before, -1), (after, 1))
    )
    sign = F.col("sign")
    return signed_facts.groupBy("entity_id", "pnl_month").agg(
        total(F.when(sign < 0, net_amount())).alias("net_before_eur"),
        total(F.when(sign > 0, net_amount())).alias("net_after_eur"),
        total(sign * F.col("revenue_eur")).alias("revenue_change_eur"),
        total(sign * F.col("expense_eur")).alias("expense_change_eur"),
        F.sum(sign * F.col("ledger_line_count")).alias("line_change"),
    )


def run_delivery_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report how loading the pending bundles would change each entity's monthly P&L."""
    books = Books.read(spark, source)
    bundles = books.raw(BUNDLES)
    load_log = Source(spark, source).committed(LOAD_LOG)
    simulated = simulate_load(
        books, bundles if load_log is None else find_pending_bundles(bundles, load_log)
    )
    return compare_monthly_net(books.weighted_pnl_lines, simulated.weighted_pnl_lines)
