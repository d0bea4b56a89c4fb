"""Lossless conversion of differently typed columns to a common schema."""

from pyspark.sql import DataFrame


def code_and_number_exprs(df: DataFrame, column: str) -> tuple[str, str]:
    """Return SQL expressions for ``code`` and ``number``; one holds the value, the other is null.

    Doubles stay numeric because they must be compared by value. Other types are cast to string.
    """
    if df.schema[column].dataType.typeName() == "double":
        return "cast(NULL AS string) AS code", f"{column} AS number"
    return f"cast({column} AS string) AS code", "cast(NULL AS double) AS number"
