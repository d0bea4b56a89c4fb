"""Column profiling: completeness and cardinality."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebook.operators.merge import union_all

_NO_TEXT = "string(NULL)"
_NO_NUMBER = "double(NULL)"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts for every column, scanning each table once."""
    labels, unpivoted = [], []
    for name, df in tables.items():
        structs = []
        for column, column_type in df.dtypes:
            text, number = _string_or_double_sql(column, column_type)
            structs.append(
                f"struct({text} AS text, {number} AS number, {len(labels)} AS column_id)"
            )
            labels.append(
                {"column_id": len(labels), "table_name": name, "column_name": column}
            )
        unpivoted.append(df.selectExpr(f"inline(array({', '.join(structs)}))"))

    is_null = "text IS NULL AND number IS NULL"
    counts = (
        union_all(unpivoted)
        .groupBy("text", "number", "column_id")
        .count()
        .groupBy("column_id")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(count) FILTER (WHERE {is_null}) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
        )
    )
    column_metadata = counts.sparkSession.createDataFrame(pa.Table.from_pylist(labels))
    return column_metadata.join(counts, "column_id", "left").drop("column_id").fillna(0)


def _string_or_double_sql(column: str, column_type: str) -> tuple[str, str]:
    """Build a (string, double) SQL pair for a column, using the cheaper double where lossless."""
    if column_type in ("double", "int", "boolean"):
        return _NO_TEXT, f"double({column})"
    if column_type == "date":
        return _NO_TEXT, f"double(unix_date({column}))"
    return f"string({column})", _NO_NUMBER
