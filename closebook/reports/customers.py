"""Customer reports: rankings, concentration, revenue movement and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import HALF_CENT, RANK_DECIMALS, total
from closebook.functions.periods import month_index
from closebook.operators.dimensions import attach_dimension, build_customer_dimension
from closebook.operators.mart import (
    REVENUE,
    has_account_type,
    aggregate_pnl,
    with_margin,
)
from closebook.operators.ordered import (
    assign_range_slices,
    with_running_total,
    with_weights,
)
from closebook.reports.rankings import net_sort_order, with_net_rank

# Cumulative revenue thresholds in percent. A customer gets the first class whose threshold
# exceeds the combined share of all higher-ranked customers.
ABC_PERCENTAGES = {"A": 80, "B": 95}


def _pnl_by_crm_customer(mart: DataFrame) -> DataFrame:
    matched = mart.filter("salesforce_customer_id IS NOT NULL")
    return aggregate_pnl(
        matched, ["salesforce_customer_id"], F.count("*").alias("mart_rows")
    )


def _customer_revenue(weighted_lines: DataFrame) -> DataFrame:
    return weighted_lines.filter(has_account_type(REVENUE)).filter(
        "customer_account_id IS NOT NULL"
    )


def _active_quarters(weighted_lines: DataFrame) -> DataFrame:
    """Sum ``revenue`` by customer account and quarter, keeping totals of at least half a cent."""
    return (
        _customer_revenue(weighted_lines)
        .filter("ledger_date IS NOT NULL")
        .groupBy(
            "customer_account_id",
            F.trunc("ledger_date", "quarter").alias("quarter_start"),
        )
        .agg(total("revenue_eur").alias("revenue"))
        .filter(F.col("revenue") >= HALF_CENT)
    )


def top_customers(mart: DataFrame, crm: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top CRM customers by net result, grouped by ID because names are not unique.

    ``crm`` is the table that the mart was built from, or a later snapshot of it.
    """
    key = "salesforce_customer_id"
    top_ranked = with_net_rank(
        _pnl_by_crm_customer(mart).orderBy(*net_sort_order(key)).limit(top_n), key
    )
    # Safe to broadcast: at most ``top_n`` rows.
    return crm.join(F.broadcast(top_ranked), key).select(
        "net_rank",
        key,
        "customer_name",
        "billing_country",
        "revenue_eur",
        "expense_eur",
        "net_eur",
        "mart_rows",
    )


def customer_concentration(mart: DataFrame) -> DataFrame:
    """Summarize CRM-matched revenue in one row, including the largest customer's share."""
    mart_rows = F.coalesce(F.sum("mart_rows"), F.lit(0))
    revenue = total("revenue_eur")
    return _pnl_by_crm_customer(mart).agg(
        F.count("*").alias("customer_count"),
        mart_rows.alias("mart_rows"),
        revenue.alias("matched_revenue_eur"),
        F.try_divide(F.max("revenue_eur"), revenue).alias("top_customer_share"),
        F.try_divide(revenue, mart_rows).alias("revenue_per_row_eur"),
    )


def customer_abc_classes(weighted_lines: DataFrame) -> DataFrame:
    """Rank customer accounts with positive revenue and assign ABC classes by cumulative share."""
    customers = (
        _customer_revenue(weighted_lines)
        .groupBy("customer_account_id")
        .agg(F.round(total("revenue_eur"), RANK_DECIMALS).alias("revenue_eur"))
        .filter("revenue_eur > 0")
    )
    sort_order = [F.desc("revenue_eur"), "customer_account_id"]
    sliced = with_weights(assign_range_slices(customers, sort_order), "revenue_eur")
    running_totals = with_running_total(sliced, sort_order, "weight")
    when_clauses = " ".join(
        f"WHEN (running_total - weight) * 100 < grand_total * {percentage} THEN '{name}'"
        for name, percentage in ABC_PERCENTAGES.items()
    )
    return running_totals.selectExpr(
        "customer_account_id",
        "revenue_eur",
        "position AS revenue_rank",
        "double(running_total) / double(grand_total) AS cumulative_share",
        f"CASE {when_clauses} ELSE 'C' END AS abc_class",
    )


def customer_revenue_movement(weighted_lines: DataFrame) -> DataFrame:
    """Build a quarterly bridge of new, returning, expansion, contraction and churned revenue.

    Quarters with no active customers are included if they fall between active quarters.
    """
    customer_window = Window.partitionBy("customer_account_id").orderBy("quarter_start")
    month_idx = month_index("quarter_start")
    customer_changes = _active_quarters(weighted_lines).withColumns(
        {
            "months_since": month_idx - F.lag(month_idx).over(customer_window),
            "months_until": F.lead(month_idx).over(customer_window) - month_idx,
            "change": F.col("revenue") - F.lag("revenue").over(customer_window),
        }
    )
    movement_exprs = {
        "new_eur": "if(months_since IS NULL, revenue, 0)",
        "returning_eur": "if(months_since > 3, revenue, 0)",
        "expansion_eur": "if(months_since = 3 AND change > 0, change, 0)",
        "contraction_eur": "if(months_since = 3 AND change < 0, -change, 0)",
        "leaving_eur": "if(months_until = 3, 0, revenue)",
        "closing_eur": "revenue",
    }
    quarterly_totals = customer_changes.groupBy("quarter_start").agg(
        *(
            total(F.expr(sql_expr)).alias(name)
            for name, sql_expr in movement_exprs.items()
        )
    )

    quarter_window = Window.orderBy("quarter_start")
    span_months = F.coalesce(
        F.lead(month_idx).over(quarter_window) - month_idx, F.lit(3)
    )
    gap_filled = (
        quarterly_totals.withColumn("span", span_months)
        .withColumn("offset", F.expr("explode(sequence(0, span - 3, 3))"))
        .selectExpr(
            "add_months(quarter_start, offset) AS quarter_start",
            *(f"if(offset = 0, {name}, 0) AS {name}" for name in movement_exprs),
        )
    )
    return gap_filled.select(
        "quarter_start",
        F.lag("closing_eur", default=0.0).over(quarter_window).alias("opening_eur"),
        "new_eur",
        "returning_eur",
        "expansion_eur",
        "contraction_eur",
        F.lag("leaving_eur", default=0.0).over(quarter_window).alias("lost_eur"),
        "closing_eur",
    )


def customer_cohort_retention(weighted_lines: DataFrame) -> DataFrame:
    """Compute quarterly customer and revenue retention, with cohorts by first active quarter.

    Both rates are relative to the cohort's first quarter. Revenue retention can exceed 1.
    """
    first_quarter = F.min("quarter_start").over(
        Window.partitionBy("customer_account_id")
    )
    cohort_totals = (
        _active_quarters(weighted_lines)
        .withColumn("cohort_quarter", first_quarter)
        .groupBy("cohort_quarter", "quarter_start")
        .agg(
            F.count("*").alias("active_customers"),
            total("revenue").alias("revenue_eur"),
        )
    )
    cohort_window = Window.partitionBy("cohort_quarter").orderBy("quarter_start")
    metrics = {
        "customer_retention": "active_customers",
        "revenue_retention": "revenue_eur",
    }
    return cohort_totals.withColumns(
        {
            name: F.col(metric) / F.first(metric).over(cohort_window)
            for name, metric in metrics.items()
        }
    )


def pnl_by_customer_country(
    weighted_lines: DataFrame, customer_dim: DataFrame
) -> DataFrame:
    """Aggregate P&L by country from the customer dimension, which includes ERP-only customers.

    Overheads and customers without a known country are grouped under a null country.
    """
    key = "customer_account_id"
    customer_pnl = attach_dimension(
        aggregate_pnl(weighted_lines, [key]), customer_dim, key, ["customer_country"]
    )
    return with_margin(
        aggregate_pnl(
            customer_pnl, ["customer_country"], F.count(key).alias("customer_count")
        )
    )


def run_top_customers(spark: SparkSession, source: str) -> DataFrame:
    """Report the ten most profitable CRM customers."""
    books = Books.read(spark, source)
    return top_customers(books.mart, books.crm)


def run_customer_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Report the largest customer's share of CRM-matched revenue."""
    return customer_concentration(Books.read(spark, source).mart)


def run_customer_abc_classes(spark: SparkSession, source: str) -> DataFrame:
    """Report each customer's revenue rank and ABC class."""
    return customer_abc_classes(Books.read(spark, source).weighted_pnl_lines)


def run_customer_revenue_movement(spark: SparkSession, source: str) -> DataFrame:
    """Report the quarterly revenue bridge: new, returning, expansion, contraction and churn."""
    return customer_revenue_movement(Books.read(spark, source).weighted_pnl_lines)


def run_customer_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Report customer and revenue retention for each quarterly cohort."""
    return customer_cohort_retention(Books.read(spark, source).weighted_pnl_lines)


def run_pnl_by_customer_country(spark: SparkSession, source: str) -> DataFrame:
    """Report P&L by customer country rather than by booking territory."""
    books = Books.read(spark, source)
    customer_dim = build_customer_dimension(books.crm, books.erp)
    return pnl_by_customer_country(books.weighted_pnl_lines, customer_dim)
