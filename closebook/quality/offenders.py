"""Persist the rows that fail mart column checks or raw table constraints so they can be fixed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.operators.joins import broadcast_if_small
from closebook.operators.mart import MART_COLUMNS, pnl_monthly
from closebook.operators.merge import union_all
from closebook.quality.checks import check_not_null, check_relationship
from closebook.quality.report import Models
from closebook.quality.suite import MART, MART_CHECKS, raw_models
from closebook.sources.constraints import constraint_rules
from closebook.sources.schemas import RAW_TABLES, Table
from closebook.sources.scratch import materialize, scratch_scope
from closebook.sources.warehouse import Warehouse

MART_FAILURES = "mart_check_failures"
CONSTRAINT_FAILURES = "constraint_failures"


def find_failing_mart_rows(models: Models) -> DataFrame:
    """Return each mart row once per failed column check, with the check and column names."""
    mart = models[MART]
    required_columns = [
        check.column for check in MART_CHECKS if check.name == "not_null"
    ]
    failures = [
        check_not_null(mart, required_columns).withColumn(
            "check_name", F.lit("not_null")
        )
    ]
    for check in MART_CHECKS:
        if check.name == "relationships":
            # Find the orphaned keys first. There are few, so the join avoids shuffling the mart.
            keys = mart.select(check.column).distinct()
            parent = models[check.parent.name]
            orphan_keys = check_relationship(
                keys, check.column, parent, check.parent.key
            )
            orphans = mart.join(
                broadcast_if_small(materialize(orphan_keys)), check.column, "left_semi"
            )
            labels = {
                "check_name": F.lit(check.name),
                "column_name": F.lit(check.column),
            }
            failures.append(orphans.withColumns(labels))
    return union_all(failures).select("check_name", "column_name", *MART_COLUMNS)


def find_failing_raw_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per constraint violation, with the raw row as a JSON ``record``."""
    rules = [
        (
            f"struct('{field.name}' AS column_name, '{violation}' AS violation)",
            condition,
        )
        for field in table.fields
        for violation, condition in constraint_rules(table, field, field.name).items()
    ]
    violations_sql = ", ".join(
        f"if({condition}, {label}, NULL)" for label, condition in rules
    )
    return df.filter(
        " OR ".join(f"({condition})" for _, condition in rules)
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"inline(array_compact(array({violations_sql})))",
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
    )


@scratch_scope()
def run_store_check_failures(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store the mart rows that fail a column check and the raw rows that violate a constraint.

    Both output tables are overwritten, even if there are no failures. Uses the source's stored
    mart if it has one, and returns the failing mart rows.
    """
    books = Books.read(spark, source)
    warehouse = Warehouse(spark, target)
    mart = (
        materialize(pnl_monthly(books.lines))
        if books.stored_mart is None
        else books.stored_mart
    )
    raw_failures = union_all(
        find_failing_raw_rows(books.raw(table), table) for table in RAW_TABLES
    )
    warehouse.replace(CONSTRAINT_FAILURES, raw_failures)
    warehouse.replace(
        MART_FAILURES, find_failing_mart_rows({**raw_models(books), MART: mart})
    )
    warehouse.commit()
    return warehouse.read(MART_FAILURES)
