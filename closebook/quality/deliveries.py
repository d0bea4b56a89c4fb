"""Profile delivered bundles and report data that a load would reject or silently ignore."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.joins import join_lookup
from closebook.sources.bundles import delivered_records, split_sections, with_violations
from closebook.sources.schemas import BUNDLES, LEDGER, RAW_TABLES
from closebook.sources.scratch import materialize
from closebook.sources.tables import Source


def bundle_section_counts(bundles: DataFrame) -> DataFrame:
    """Return the section state and record count for each bundle and table."""
    size_exprs = ", ".join(
        f"'{table.name}', array_size({table.name})" for table in RAW_TABLES
    )
    sections = split_sections(bundles, record_type="struct<>").selectExpr(
        "bundle_id",
        "is_object",
        f"stack({len(RAW_TABLES)}, {size_exprs}) AS (table_name, record_count)",
    )
    return sections.selectExpr(
        "bundle_id",
        "table_name",
        """CASE WHEN NOT is_object THEN 'unreadable'
                WHEN record_count IS NULL THEN 'missing'
                ELSE 'present' END AS state""",
        "bigint(record_count) AS record_count",
    )


def bundle_constraint_violations(bundles: DataFrame) -> DataFrame:
    """List null keys, malformed UUIDs, overlong strings and unparseable values by location."""
    validated = with_violations(split_sections(bundles))
    return validated.select("bundle_id", F.inline_outer("violations")).filter(
        "violation IS NOT NULL"
    )


def bundle_schema_drift(bundles: DataFrame) -> DataFrame:
    """Report undeclared fields in delivered records, and declared fields missing from them."""
    drift_exprs = []
    for table in RAW_TABLES:
        declared_columns = f"array({', '.join(map(repr, table.columns))})"
        for drift_type, fields_expr in (
            ("undeclared", f"array_except(map_keys(record), {declared_columns})"),
            (
                "absent",
                f"array_except({declared_columns}, coalesce(map_keys(record), array()))",
            ),
        ):
            drift_exprs.append(
                f"""struct('{table.name}' AS table_name, '{drift_type}' AS drift,
                           flatten(transform({table.name}, record -> {fields_expr})) AS names)"""
            )
    return (
        split_sections(bundles, record_type="map<string, variant>")
        .selectExpr(
            "bundle_id", "received_at", f"inline(array({', '.join(drift_exprs)}))"
        )
        .withColumn("field_name", F.explode("names"))
        .groupBy("table_name", "field_name", "drift")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("bundle_id").alias("bundle_count"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def ignored_ledger_corrections(bundles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the delivered records that differ from the stored raw row with the same ID.

    Loads are insert-only, so these changes would be silently dropped.
    """
    changed_column_exprs = ", ".join(
        f"if({column} <=> stored.{column}, NULL, '{column}')"
        for column in sorted(LEDGER.value_columns)
    )
    delivered = materialize(delivered_records(bundles, LEDGER))
    stored = ledger.select(LEDGER.key, F.struct(*LEDGER.value_columns).alias("stored"))
    return (
        join_lookup(delivered, stored, LEDGER.key, "inner")
        .selectExpr(
            "bundle_id",
            "record_index",
            "id AS ledger_id",
            f"concat_ws(',', {changed_column_exprs}) AS changed_columns",
            "stored.amount AS stored_amount",
            "amount AS sent_amount",
        )
        .filter("changed_columns != ''")
    )


def run_bundle_section_counts(spark: SparkSession, source: str) -> DataFrame:
    """Report the state and record count of every section in every bundle."""
    return bundle_section_counts(Source(spark, source).scan(BUNDLES))


def run_read_bundle_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Return all delivered ledger records as typed rows, with their bundle ID and record index."""
    return delivered_records(Source(spark, source).scan(BUNDLES), LEDGER).drop(
        "received_at"
    )


def run_bundle_constraint_violations(spark: SparkSession, source: str) -> DataFrame:
    """Report the constraint violations that cause a bundle to be rejected."""
    return bundle_constraint_violations(Source(spark, source).scan(BUNDLES))


def run_bundle_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report schema drift in the delivered bundles and when it was first seen."""
    return bundle_schema_drift(Source(spark, source).scan(BUNDLES))


def run_ignored_ledger_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Report delivered updates to stored ledger rows, which a load does not apply."""
    tables = Source(spark, source)
    return ignored_ledger_corrections(tables.scan(BUNDLES), tables.scan(LEDGER))
