"""Suggest corrections for mistyped ledger codes by matching them to reference tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.operators.dimensions import distinct_dimension_keys
from closebook.operators.merge import union_all
from closebook.sources.schemas import ACCOUNTS, CODE_TABLES, FX_RATES, IX_CODES, LEDGER

# Maps each string code column in the ledger to its reference table, which uses the same name.
REFERENCE_TABLES_BY_COLUMN = {
    **{table.key: table for table in (ACCOUNTS, *CODE_TABLES) if table != IX_CODES},
    "currency": FX_RATES,
}


def _normalize_code() -> Column:
    """Normalize case, padding and leading zeros in ``code``; typing and spreadsheets alter them."""
    return F.expr("trim(LEADING '0' FROM upper(trim(code)))")


def code_repair_suggestions(
    ledger: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Suggest a valid code for each unknown code in the raw ledger columns named in ``lookups``.

    ``suggested_code`` is null unless exactly one valid code has the same normalized form.
    """
    valid_codes = union_all(
        df.selectExpr(f"'{column}' AS dimension", f"{column} AS code")
        for column, df in lookups.items()
    )
    candidates = valid_codes.groupBy(
        "dimension", _normalize_code().alias("spelling")
    ).agg(F.expr("if(min(code) = max(code), min(code), NULL) AS suggested_code"))
    return (
        distinct_dimension_keys(ledger, list(lookups))
        .join(valid_codes, ["dimension", "code"], "left_anti")
        .withColumn("spelling", _normalize_code())
        .join(candidates, ["dimension", "spelling"], "left")
        .selectExpr(
            "dimension AS column_name",
            "code AS orphan_code",
            "ledger_rows",
            "suggested_code",
        )
    )


def run_code_repair_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Report unknown accounts, codes and currencies in the ledger, with suggested corrections."""
    books = Books.read(spark, source)
    lookups = {
        column: books.raw(table) for column, table in REFERENCE_TABLES_BY_COLUMN.items()
    }
    return code_repair_suggestions(books.raw(LEDGER), lookups)
