"""Customer match rates, reconciliation and identity resolution across the CRM, ERP and ledger."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.money import total
from closebook.operators.components import connected_components
from closebook.operators.joins import join_lookup
from closebook.operators.lines import attach_fx_rate, match_crm_customer
from closebook.operators.merge import union_all
from closebook.sources.bundles import section_records, split_sections
from closebook.sources.schemas import BUNDLES, CRM_CUSTOMERS, ERP_CUSTOMERS
from closebook.sources.scratch import materialize


def crm_coverage(mart: DataFrame) -> DataFrame:
    """Aggregate mart row counts and revenue by whether a CRM customer was matched."""
    coverage = mart.groupBy(
        F.expr("salesforce_customer_id IS NOT NULL AS is_matched")
    ).agg(F.count("*").alias("mart_rows"), total("revenue_eur").alias("revenue_eur"))
    total_revenue = total("revenue_eur", over=Window.partitionBy())
    return coverage.withColumn(
        "revenue_share", F.try_divide("revenue_eur", total_revenue)
    )


def crm_line_match_rate(lines: DataFrame) -> DataFrame:
    """Return one row with the share of lines matched to a CRM customer, across all accounts."""
    counts = lines.agg(
        F.count("*").alias("posted_lines"),
        F.count("salesforce_customer_id").alias("matched_lines"),
    )
    return counts.withColumn(
        "match_rate", F.try_divide("matched_lines", "posted_lines")
    )


def crm_erp_reconciliation(
    crm: DataFrame, erp: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return each account number's presence and row count per source, flagging country conflicts.

    Each table is aggregated to one row per account number first, so the joins cannot fan out.
    """
    join_key = "customer_account_id"

    def aggregate_by_account(df: DataFrame, *agg_exprs: str) -> DataFrame:
        return (
            df.filter(f"{join_key} IS NOT NULL")
            .groupBy(join_key)
            .agg(*map(F.expr, agg_exprs))
        )

    crm_accounts = aggregate_by_account(
        crm,
        "count(*) AS crm",
        "min(billing_country) AS crm_min",
        "max(billing_country) AS crm_max",
    )
    erp_accounts = aggregate_by_account(
        erp,
        "count(*) AS erp",
        "min(country_code) AS erp_min",
        "max(country_code) AS erp_max",
    )
    ledger_accounts = aggregate_by_account(ledger, "count(*) AS booked")
    accounts = crm_accounts.join(erp_accounts, join_key, "full").join(
        ledger_accounts, join_key, "full"
    )
    return accounts.selectExpr(
        join_key,
        "coalesce(crm, 0) AS crm_records",
        "coalesce(erp, 0) AS erp_records",
        "coalesce(booked, 0) AS ledger_rows",
        """CASE WHEN crm > 0 AND erp > 0 THEN 'both'
                WHEN crm > 0 THEN 'crm_only'
                WHEN erp > 0 THEN 'erp_only'
                ELSE 'ledger_only' END AS presence""",
        "crm_min != erp_max OR crm_max != erp_min AS country_conflict",
    )


def customer_identity_clusters(record_accounts: DataFrame) -> DataFrame:
    """Cluster account numbers that are linked, directly or transitively, by a shared record.

    ``record_accounts`` has one row per occurrence of a (``record_id``, ``customer_account_id``)
    pair. The cluster ID is the smallest account number in the cluster.
    """
    valid_pairs = record_accounts.selectExpr(
        "record_id", "customer_account_id AS node"
    ).dropna()
    distinct_pairs = materialize(valid_pairs.distinct())
    # Link each account number to its record's minimum to avoid generating all pairwise edges.
    multi_account_records = (
        distinct_pairs.groupBy("record_id")
        .agg(F.min("node").alias("other"), F.count("*").alias("numbers"))
        .filter("numbers > 1")
    )
    edges = join_lookup(distinct_pairs, multi_account_records, "record_id", "inner")
    components = materialize(connected_components(edges))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    clustered_nodes = join_lookup(components, clusters, "component")
    nodes = distinct_pairs.select("node").distinct()
    return nodes.join(clustered_nodes, "node", "left").selectExpr(
        "node AS customer_account_id",
        "coalesce(smallest, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def run_crm_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report mart row counts and revenue with and without a matched CRM customer."""
    return crm_coverage(Books.read(spark, source).mart)


def run_crm_line_match_rate(spark: SparkSession, source: str) -> DataFrame:
    """Report the share of posted lines that match a CRM customer."""
    books = Books.read(spark, source)
    enriched_lines = match_crm_customer(books.posted, books.crm, books.ledger)
    return crm_line_match_rate(attach_fx_rate(enriched_lines, books.rates))


def run_crm_erp_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Report each account number's presence in the CRM, the ERP and the ledger."""
    books = Books.read(spark, source)
    return crm_erp_reconciliation(books.crm, books.erp, books.ledger)


def run_customer_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster account numbers by customer, using records from the raw tables and the bundles."""
    books = Books.read(spark, source)
    tables_by_system = {"crm": CRM_CUSTOMERS, "erp": ERP_CUSTOMERS}
    sections = materialize(
        split_sections(books.raw(BUNDLES), tables_by_system.values())
    )
    record_accounts = union_all(
        df.selectExpr(
            f"concat('{system}:', {'lower(id)' if table is ERP_CUSTOMERS else 'id'}) AS record_id",
            "account_number AS customer_account_id",
        )
        for system, table in tables_by_system.items()
        for df in (books.raw(table), section_records(sections, table))
    )
    return customer_identity_clusters(record_accounts)
