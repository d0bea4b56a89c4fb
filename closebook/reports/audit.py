"""Audit tests for postings that pass all key checks but still warrant review."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.operators.dimensions import attach_dimension
from closebook.operators.joins import broadcast_if_small, join_lookup
from closebook.operators.lines import classify_accounts, pnl_lines, posted_lines
from closebook.operators.mart import ledger_lines, aggregate_pnl
from closebook.operators.medians import exact_medians
from closebook.operators.ordered import (
    assign_range_slices,
    with_running_total,
    with_weights,
)
from closebook.operators.weighted import count_crm_records, build_weighted_lines
from closebook.sources.schemas import ENTITIES, IX_CODES, LEDGER
from closebook.sources.scratch import materialize

SAMPLE_POINTS = 500

# Benford's law: the expected frequency of each leading digit in naturally occurring amounts.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

# Raw ledger rows that match on all of these columns represent the same transaction.
TRANSACTION_KEY_COLUMNS = (
    "account_number",
    "account_code",
    "entity_code",
    "date",
    "currency",
    "amount",
)


def duplicate_postings(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """Find groups of posted raw ledger rows with the same transaction key.

    Duplicates are rare, so the first pass shuffles only a hash of each key. Only rows with a
    duplicate hash are then joined to their journals and compared on the full key.
    """
    eligible = ledger.filter("date IS NOT NULL AND amount != 0")
    fingerprint = F.xxhash64(*TRANSACTION_KEY_COLUMNS).alias("fingerprint")
    hashed = eligible.select("id", "journal_id", *TRANSACTION_KEY_COLUMNS, fingerprint)
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        join_lookup(hashed, duplicate_hashes, "fingerprint", "inner")
    )
    return (
        posted_lines(candidates, journals)
        .groupBy(*TRANSACTION_KEY_COLUMNS)
        .agg(
            F.count("*").alias("ledger_rows"),
            F.count_distinct("journal_id").alias("journal_count"),
            F.min("id").alias("first_ledger_id"),
        )
        .filter("ledger_rows > 1")
        .withColumn("excess_amount", F.expr("amount * (ledger_rows - 1)"))
    )


def retired_master_data_usage(books: Books) -> DataFrame:
    """Aggregate monthly P&L booked to master data that was deleted, inactive or not yet created.

    A line with multiple issues is counted under each one.
    """
    posted = posted_lines(
        pnl_lines(classify_accounts(books.ledger, books.accounts)), books.journals
    )
    crm_counts = count_crm_records(
        books.crm, having="crm_records > 1 OR deleted_crm_records > 0"
    )
    entities, ix_codes = (
        broadcast_if_small(books.staged(table)) for table in (ENTITIES, IX_CODES)
    )
    lines = (
        build_weighted_lines(posted, books.multipliers, crm_counts, books.ledger)
        .transform(attach_dimension, entities, "entity_id", ["entity_created_date"])
        .transform(
            attach_dimension,
            ix_codes,
            "ix_code_id",
            ["is_active", "ix_code_created_date"],
        )
    )
    # ``copies`` is the number of rows in the line's CRM fan-out that have the issue.
    issues = lines.selectExpr(
        "*",
        """stack(4,
            'deleted_customer', deleted_crm_records,
            'inactive_ix_code', if(NOT is_active, crm_copies, 0),
            'before_ix_created', if(ledger_date < ix_code_created_date, crm_copies, 0),
            'before_entity_created', if(ledger_date < entity_created_date, crm_copies, 0)
        ) AS (issue, copies)""",
    )
    affected = issues.filter("copies > 0").selectExpr(
        "issue",
        "pnl_month",
        "ledger_line_count div crm_copies * copies AS ledger_line_count",
        "revenue_eur * (copies / crm_copies) AS revenue_eur",
        "expense_eur * (copies / crm_copies) AS expense_eur",
    )
    return aggregate_pnl(affected, ["issue", "pnl_month"], ledger_lines())


def amount_outliers(
    ledger: DataFrame, journals: DataFrame, min_rows: int = 20, max_score: float = 20
) -> DataFrame:
    """Find posted raw rows over ``max_score`` median absolute deviations (MAD) from the median.

    Rows are grouped by account and currency. Medians are used because, unlike means, they are
    robust to outliers. Groups with fewer than ``min_rows`` rows or a zero MAD are skipped.
    """
    keys = ["account_code", "currency"]
    df = ledger.selectExpr("id AS ledger_id", "journal_id", *keys, "amount")
    df = df.dropna(subset=[*keys, "amount"])
    # The medians do not need ids, so ids are shuffled only for the few outliers.
    amounts = materialize(posted_lines(df, journals).select(*keys, "amount"))
    medians = exact_medians(amounts, keys, F.col("amount"), "median_amount")
    medians = broadcast_if_small(
        medians.filter(F.col("group_size") >= min_rows).drop("group_size")
    )
    deviation = F.expr("abs(amount - median_amount)")
    mad_by_group = exact_medians(
        amounts.join(medians, keys), keys, deviation, "median_deviation"
    )
    outliers = materialize(
        df.join(medians, keys)
        .join(broadcast_if_small(mad_by_group), keys)
        .withColumn(
            "score", F.expr("try_divide(amount - median_amount, median_deviation)")
        )
        .filter(F.abs("score") > max_score)
    )
    return posted_lines(outliers, journals).select(
        "ledger_id", *keys, "amount", "median_amount", "median_deviation", "score"
    )


def monetary_unit_sample(
    weighted_lines: DataFrame, num_points: int = SAMPLE_POINTS
) -> DataFrame:
    """Draw a systematic sample of lines with probability proportional to absolute EUR value.

    The running total in id order is split into ``num_points`` equal intervals, and a line is
    selected once for each interval midpoint it covers. Positions are integers, so the sample is
    deterministic for a given ledger.
    """
    values = weighted_lines.selectExpr(
        "ledger_id",
        "abs(amount_original_currency) * absolute_rate_sum * crm_copies AS value_eur",
    )
    sliced = assign_range_slices(values.filter("value_eur > 0"), ["ledger_id"])

    def count_points_up_to(position: str) -> Column:
        return F.expr(
            f"(({position}) * {2 * num_points} + grand_total) div (grand_total * 2)"
        )

    running_totals = with_running_total(
        with_weights(sliced, "value_eur"),
        ["ledger_id"],
        "weight",
        wanted_slices=count_points_up_to("slice_end")
        > count_points_up_to("slice_start"),
    )
    preceding_points = count_points_up_to("running_total - weight")
    return running_totals.select(
        "ledger_id",
        "value_eur",
        (count_points_up_to("running_total") - preceding_points)
        .cast("int")
        .alias("hits"),
        (preceding_points + 1).cast("int").alias("first_point"),
    ).filter("hits > 0")


def leading_digit_profile(ledger: DataFrame, journals: DataFrame) -> DataFrame:
    """Compare each poster's leading-digit distribution with :data:`BENFORD_PROBABILITIES`.

    Fabricated amounts, and amounts kept just under an approval limit, overrepresent certain
    digits. Auditors treat a ``mean_deviation`` above 0.015 as a warning, given several hundred
    rows. Amounts with an absolute value below 1 are excluded.
    """
    digit_counts = (
        posted_lines(
            ledger.filter("abs(amount_original_currency) >= 1"), journals, "posted_by"
        )
        .groupBy(
            "posted_by",
            F.expr("left(string(abs(amount_original_currency)), 1) AS digit"),
        )
        .count()
    )
    deviations_sql = ", ".join(
        f"sum(if(digit = '{digit}', count, 0)) / sum(count) - {probability}D"
        for digit, probability in BENFORD_PROBABILITIES.items()
    )
    poster_stats = digit_counts.groupBy("posted_by").agg(
        F.sum("count").alias("ledger_rows"),
        F.expr(f"array({deviations_sql}) AS excesses"),
    )
    return poster_stats.selectExpr(
        "posted_by",
        "ledger_rows",
        """aggregate(excesses, 0D, (so_far, excess) -> so_far + abs(excess)) / size(excesses)
           AS mean_deviation""",
        "int(array_position(excesses, array_max(excesses))) AS overused_digit",
        "array_max(excesses) AS excess_share",
    )


def run_duplicate_postings(spark: SparkSession, source: str) -> DataFrame:
    """Report transactions that were posted again under a new line id."""
    books = Books.read(spark, source)
    return duplicate_postings(books.raw(LEDGER), books.journals)


def run_retired_master_data_usage(spark: SparkSession, source: str) -> DataFrame:
    """Report activity on deleted customers, inactive codes and entities not yet created."""
    return retired_master_data_usage(Books.read(spark, source))


def run_amount_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Report posted amounts that are outliers for their account and currency."""
    books = Books.read(spark, source)
    return amount_outliers(books.raw(LEDGER), books.journals)


def run_monetary_unit_sample(spark: SparkSession, source: str) -> DataFrame:
    """Draw a 500-point monetary unit sample of reported EUR and return the selected lines."""
    return monetary_unit_sample(Books.read(spark, source).weighted_pnl_lines)


def run_leading_digit_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report how far each poster's amounts deviate from Benford's law."""
    books = Books.read(spark, source)
    return leading_digit_profile(books.ledger, books.journals)
