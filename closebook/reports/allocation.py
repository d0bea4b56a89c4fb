"""Cost allocation to customers and between business units."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import HALF_CENT, total
from closebook.operators.joins import broadcast_if_small
from closebook.operators.mart import aggregate_pnl
from closebook.sources.schemas import BUSINESS_UNITS
from closebook.sources.scratch import materialize

SUPPORT_UNIT_TYPES = ("Service", "Admin")


def customer_overhead_allocation(weighted_lines: DataFrame) -> DataFrame:
    """Compute each customer account's net result after allocating overhead.

    Overhead is expense with no customer. It is allocated pro rata by revenue within each entity
    and month, and stays unallocated where no customer has revenue.
    """
    # Materialize both steps: cells is read twice, and accurate size statistics let pools broadcast.
    cells = materialize(
        aggregate_pnl(weighted_lines, ["entity_id", "pnl_month", "customer_account_id"])
    )
    is_eligible = f"customer_account_id IS NOT NULL AND revenue_eur >= {HALF_CENT}"
    cells = cells.withColumns(
        {
            "pool": F.struct("entity_id", "pnl_month"),
            "basis": F.expr(f"if({is_eligible}, revenue_eur, 0)"),
        }
    )
    overhead = total(F.expr("if(customer_account_id IS NULL, expense_eur, 0)"))
    pools = materialize(
        cells.groupBy("pool").agg(
            F.try_divide(overhead, total("basis")).alias("overhead_rate")
        )
    )
    return (
        cells.where("customer_account_id IS NOT NULL")
        .join(broadcast_if_small(pools), "pool")
        .groupBy("customer_account_id")
        .agg(
            total("revenue_eur").alias("revenue_eur"),
            total("expense_eur").alias("direct_expense_eur"),
            F.expr("coalesce(sum(basis * overhead_rate), 0) AS overhead_eur"),
        )
        .withColumn(
            "loaded_net_eur", F.expr("revenue_eur - direct_expense_eur - overhead_eur")
        )
    )


def reciprocal_cost_allocation(
    weighted_lines: DataFrame, business_units: DataFrame
) -> DataFrame:
    """Allocate support unit costs to the units they share customers with, within each entity.

    Support units also serve each other, so their gross costs are solved as a system of linear
    equations. A support unit keeps its cost if it has no path to an operating unit through shared
    customers.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def allocate_entity_costs(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        direct = pdf.groupby("business_unit_id")["direct_eur"].sum()
        unit_pairs = pdf.dropna().query("giver != business_unit_id")
        weights = unit_pairs.pivot(
            index="giver", columns="business_unit_id", values="customers"
        )
        weights = weights.reindex(columns=direct.index).fillna(0.0)

        reaches_operating = pd.Series(~direct.index.isin(pdf["giver"]), direct.index)
        for _ in weights.index:
            reaches_operating[weights.index] = weights.loc[:, reaches_operating].any(
                axis=1
            )
        source_units = weights.index[reaches_operating[weights.index]]

        shares = weights.loc[source_units].div(
            weights.loc[source_units].sum(axis=1), axis=0
        )
        reciprocal = shares[source_units].to_numpy(float).T
        allocated = np.linalg.solve(
            np.eye(len(source_units)) - reciprocal, direct[source_units].to_numpy()
        )
        gross = direct + allocated @ shares.to_numpy(float)
        final = gross.mask(gross.index.isin(source_units), 0.0)
        result = pd.DataFrame(
            {"direct_eur": direct, "gross_eur": gross, "final_eur": final}
        )
        return result.reset_index().assign(entity_id=key[0])

    return (
        _count_shared_customers(weighted_lines, business_units)
        .groupBy("entity_id")
        .applyInPandas(
            allocate_entity_costs,
            "entity_id string, business_unit_id string, "
            "direct_eur double, gross_eur double, final_eur double",
        )
    )


def _count_shared_customers(
    weighted_lines: DataFrame, business_units: DataFrame
) -> DataFrame:
    """Count the ``customers`` each unit shares with each support unit (``giver``), per entity.

    An extra row with a null ``giver`` holds the unit's ``direct_eur``. Customers are pre-aggregated
    by the set of support units that serve them, so unit pairs explode per set, not per customer.
    """
    unit_keys = ["entity_id", "business_unit_id"]
    support_units = business_units.where(
        F.col("unit_type").isin(*SUPPORT_UNIT_TYPES)
    ).selectExpr("business_unit_id", "business_unit_id AS support_unit")
    serving_units = F.expr(
        "collect_set(if(customer_account_id IS NULL, NULL, support_unit))"
    ).over(Window.partitionBy("entity_id", "customer_account_id"))
    return (
        weighted_lines.dropna(subset=unit_keys)
        .groupBy(*unit_keys, "customer_account_id")
        .agg(total("expense_eur").alias("expense"))
        .join(broadcast_if_small(support_units), "business_unit_id", "left")
        .withColumn("givers", F.sort_array(serving_units))
        .groupBy(*unit_keys, "givers")
        .agg(F.count("*").alias("customers"), total("expense").alias("expense"))
        .withColumn("giver", F.expr("explode(array_append(givers, string(NULL)))"))
        .groupBy(*unit_keys, "giver")
        .agg(
            F.sum("customers").alias("customers"),
            total(F.expr("if(giver IS NULL, expense, 0)")).alias("direct_eur"),
        )
    )


def run_customer_overhead_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Report customer profitability after allocating overhead by revenue."""
    return customer_overhead_allocation(Books.read(spark, source).weighted_pnl_lines)


def run_reciprocal_cost_allocation(spark: SparkSession, source: str) -> DataFrame:
    """Report each business unit's cost after allocating service and admin unit costs."""
    books = Books.read(spark, source)
    return reciprocal_cost_allocation(
        books.weighted_pnl_lines, books.staged(BUSINESS_UNITS)
    )
