"""Data catalog that exposes the published models' column descriptions and checks to SQL users."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from closebook.books import MART_TABLE
from closebook.operators.mart import pnl_monthly
from closebook.operators.merge import union_all
from closebook.operators.staging import BUSINESS_NAMES
from closebook.plans.build import prepare_build, write_mart
from closebook.plans.views import (
    create_temp_view,
    publish_lines_view,
    publish_staging_views,
)
from closebook.quality.suite import LINES, MART, STANDARD_CHECKS

CATALOG_TABLE = "model_catalog"


def model_catalog(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model column with its type, comment, checks and the model's row count."""
    published_names = {table.name: names for table, names in BUSINESS_NAMES.items()}

    def format_check_names(model: str, column: str) -> str:
        aliases = published_names.get(model, {})
        checks = [check for check in STANDARD_CHECKS if check.model == model]
        names = (
            check.name
            for check in checks
            if aliases.get(check.column, check.column) == column
        )
        return ",".join(sorted(names))

    column_metadata = [
        {
            "model": model,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "description": field.metadata["comment"],
            "checks": format_check_names(model, field.name),
        }
        for model, df in models.items()
        for field in df.schema
    ]
    row_counts = union_all(
        df.selectExpr(f"'{model}' AS model", "count(*) AS row_count")
        for model, df in models.items()
    )
    return spark.createDataFrame(pa.Table.from_pylist(column_metadata)).join(
        row_counts, "model"
    )


def run_publish_model_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the staging views, line-level fact and a new mart, and write their column catalog."""
    books, warehouse = prepare_build(spark, source, target)
    mart = create_temp_view(write_mart(warehouse, pnl_monthly(books.lines)), MART_TABLE)
    models = {
        **publish_staging_views(books),
        LINES: publish_lines_view(books),
        MART: mart,
    }
    catalog = warehouse.replace(CATALOG_TABLE, model_catalog(spark, models))
    warehouse.commit()
    return create_temp_view(catalog, CATALOG_TABLE)
