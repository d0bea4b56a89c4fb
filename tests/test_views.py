"""Tests for the column names, contents and data profile of the staging views."""

from closebook.plans.views import run_publish_staging_views
from closebook.sources.schemas import FX_RATES, RAW_TABLES
from tests.support import assert_same_rows, collect_rows

# Expected first row of each lookup table's staging view, given the clean test dataset.
STAGED_LOOKUPS = {
    "accounts": {
        "account_id": "4000",
        "account_name": "Fees",
        "account_type": "Revenue",
        "reporting_group": "Sales",
        "is_pl_account": "True",
    },
    "entity_codes": {
        "entity_id": "E1",
        "entity_description": "Head office",
        "entity_created_date": "2020-01-01",
    },
    "territories": {
        "territory_id": "CZ",
        "territory_description": "Czechia",
        "region": "EMEA",
        "country_group": "EU",
    },
    "business_units": {
        "business_unit_id": "U1",
        "business_unit_description": "Direct",
        "unit_type": "Sales",
        "manager": "lead",
    },
    "consolidation_groups": {
        "consolidation_group_id": "G1",
        "lead_entity_id": "E1",
        "consolidation_group_description": "Core",
        "group_type": "Internal",
    },
    "ix_codes": {
        "ix_code_id": "1.74",
        "ix_code_description": "Recharge",
        "ix_code_category": "Service",
        "ix_code_created_date": "2020-01-01",
        "is_active": "True",
    },
}


def test_lookup_views_use_business_column_names(spark, make_source):
    run_publish_staging_views(spark, make_source())
    for name, expected in STAGED_LOOKUPS.items():
        row = spark.table(f"staged_{name}").first().asDict()
        assert {column: str(value) for column, value in row.items()} == expected


def test_views_preserve_values_and_profile_counts_are_exact(spark, sample):
    def get_sorted_values(rows: list[dict]) -> list[list[str]]:
        return sorted(sorted(map(repr, row.values())) for row in rows)

    profile = collect_rows(run_publish_staging_views(spark, sample.source))
    expected = []
    for table in RAW_TABLES:
        view_df = spark.table(f"staged_{table.name}")
        rows = collect_rows(view_df)
        if table != FX_RATES:
            assert get_sorted_values(rows) == get_sorted_values(
                sample.tables[table.name]
            )
        expected += [
            {
                "table_name": table.name,
                "column_name": column,
                "row_count": len(sample.tables[table.name]),
                "null_count": sum(row[column] is None for row in rows),
                "distinct_count": len({row[column] for row in rows} - {None}),
            }
            for column in view_df.columns
        ]
    assert_same_rows(profile, expected)
