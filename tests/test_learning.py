"""Test that the ML models outperform simple baselines on held-out data and handle edge cases."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from closebook.learning.account_suggestion import run_account_code_suggestion
from closebook.learning.anomalies import run_ledger_anomaly_scores
from closebook.learning.capacity import CAPACITY_COLUMNS, run_capacity_revenue_model
from closebook.learning.forecast import run_revenue_forecast
from closebook.learning.journal_errors import run_journal_error_model
from closebook.learning.segments import MEASURES, run_customer_segments
from tests.samples import line, rows, write_source
from tests.support import (
    assert_same_rows,
    run_reference_query,
    query,
    collect_rows,
    shared_tables_dir,
)

MODELS = [
    run_account_code_suggestion,
    run_capacity_revenue_model,
    run_customer_segments,
    run_journal_error_model,
    run_ledger_anomaly_scores,
    run_revenue_forecast,
]


@pytest.fixture(scope="module")
def source() -> str:
    return shared_tables_dir("sf0.1")


def compute_roc_auc(is_positive: pd.Series, score: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (score.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty, model):
    assert model(spark, empty.source).collect() == []


@pytest.mark.parametrize("model", MODELS)
def test_predictions_on_dirty_data_are_independent_of_row_order(
    spark, awkward, tmp_path, model
):
    predictions = collect_rows(model(spark, awkward.source))
    assert predictions and all(pd.notna(list(row.values())[-1]) for row in predictions)
    reversed_source = write_source(
        tmp_path, {name: rows[::-1] for name, rows in awkward.tables.items()}
    )
    assert_same_rows(collect_rows(model(spark, reversed_source)), predictions)


def test_account_suggestions_outperform_most_frequent_account_per_code(spark, source):
    ledger = pd.DataFrame(
        query(
            source,
            """SELECT id AS ledger_id, ix_code::TEXT AS ix_code, accounts.account_code,
                      (date < '2025-07-01' AND accounts.account_code IS NOT NULL) IS TRUE AS is_past
               FROM ledger LEFT JOIN accounts ON accounts.account_code = ledger.account_code""",
        )
    ).fillna({"ix_code": ""})
    mode_by_code = (
        ledger[ledger.is_past]
        .groupby("ix_code")
        .account_code.agg(lambda c: c.mode()[0])
    )
    result = (
        run_account_code_suggestion(spark, source)
        .toPandas()
        .merge(ledger, on="ledger_id")
    )

    assert sorted(result.ledger_id) == sorted(ledger.ledger_id[~ledger.is_past])
    assert result.known_account.equals(result.account_code)
    labeled = result.dropna(subset="known_account")
    baseline = (labeled.ix_code.map(mode_by_code) == labeled.known_account).mean()
    assert (labeled.suggested_account == labeled.known_account).mean() > baseline + 0.03


def test_journal_error_model_outperforms_source_system_error_rate(spark, source):
    labeled_sql = "FROM journal_entries WHERE status IN ('posted', 'error') AND posted_at IS NOT NULL"
    journals = pd.DataFrame(query(source, labeled_sql))
    is_train = journals.posted_at < "2025-01-01"
    error_rates = (
        journals[is_train]
        .groupby("source_system")
        .status.agg(lambda s: (s == "error").mean())
    )
    result = (
        run_journal_error_model(spark, source)
        .toPandas()
        .merge(journals, on="journal_id")
    )

    assert sorted(result.journal_id) == sorted(journals.journal_id[~is_train])
    assert result.is_error.equals(result.status == "error")
    assert result.error_probability.between(0, 1).all()
    baseline = compute_roc_auc(
        result.is_error, result.source_system.map(error_rates).fillna(0)
    )
    assert compute_roc_auc(result.is_error, result.error_probability) > baseline


def test_forecast_outperforms_prior_year_mean(spark, source):
    result = run_revenue_forecast(spark, source).toPandas()
    assert set(result.groupby("entity_id").pnl_month.nunique()) == {6}
    abs_errors = (
        result[["forecast_eur", "baseline_eur"]]
        .sub(result.actual_eur, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.forecast_eur < abs_errors.baseline_eur


def test_forecast_follows_trend_and_ignores_outliers_and_future_data(
    spark, make_source
):
    months = [date(2023 + i // 12, i % 12 + 1, 1) for i in range(36)]
    trend = [1000 * 1.02**i for i in range(36)]
    booked = trend[:20] + [trend[20] * 100] + trend[21:30] + [5.0] * 6
    source = make_source(
        ledger=[
            line(str(month), amount, date=month)
            for month, amount in zip(months, booked)
        ],
        fx_rates=rows(
            "fx_rates", *((f"{month:%Y-%m}", "EUR", 1.0) for month in months)
        ),
    )
    result = run_revenue_forecast(spark, source).orderBy("pnl_month").collect()
    assert [(row.pnl_month, row.actual_eur) for row in result] == [
        (m, 5.0) for m in months[30:]
    ]
    assert [row.forecast_eur for row in result] == pytest.approx(trend[30:], rel=0.01)
    assert result[0].baseline_eur == pytest.approx(sum(booked[18:30]) / 12)


def test_segments_are_much_tighter_than_revenue_bands(spark, source):
    result = run_customer_segments(spark, source).toPandas()
    features = np.log1p(result[list(MEASURES)].clip(lower=0))

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    revenue_quintiles = pd.qcut(
        result.revenue_eur.rank(method="first"), 5, labels=False
    )
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert compute_inertia(result.segment) <= compute_inertia(revenue_quintiles) / 2


@pytest.mark.parametrize(
    "amounts, expected", [([5.0], [1]), ([5.0, 900.0, 5.0], [2, 1, 2])]
)
def test_segment_count_is_reduced_for_few_customers(
    spark, make_source, amounts, expected
):
    ledger = [
        line(f"L{n}", amount, account_number=n) for n, amount in enumerate(amounts)
    ]
    customers = sorted(
        run_customer_segments(spark, make_source(ledger=ledger)).collect()
    )
    assert [row.segment for row in customers] == expected


def test_expected_revenue_matches_least_squares_fit(spark, generated):
    lines = pd.DataFrame(run_reference_query("reported_lines", generated.source))
    revenue_lines = lines.query("account_type == 'Revenue'").dropna(subset="amount_eur")
    by_customer = revenue_lines.groupby("salesforce_customer_id")
    monthly_revenue = (
        by_customer.amount_eur.sum() / by_customer.pnl_month.nunique()
    ).rename("monthly")
    capacities = pd.DataFrame(generated.tables["salesforce_customers"]).set_index("id")[
        list(CAPACITY_COLUMNS)
    ]
    train_df = (
        capacities[(capacities >= 0).all(axis=1)]
        .join(monthly_revenue)
        .query("monthly >= 0.005")
    )
    design_matrix = np.column_stack(
        [np.ones(len(train_df)), np.log1p(train_df[list(CAPACITY_COLUMNS)])]
    )
    train_df["expected"] = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(train_df.monthly))[0]
    )

    assert_same_rows(
        collect_rows(run_capacity_revenue_model(spark, generated.source)),
        [
            {
                "salesforce_customer_id": id,
                "monthly_revenue_eur": actual,
                "expected_revenue_eur": fitted,
            }
            for id, actual, fitted in train_df[["monthly", "expected"]].itertuples()
        ],
    )


def test_capacity_model_handles_collinear_features(spark, make_source):
    customers = [
        (f"S{n}", False, n, "", "CZ", size, size, 0) for n, size in enumerate([1, 1, 9])
    ]
    source = make_source(
        salesforce_customers=rows("salesforce_customers", *customers),
        ledger=[
            line(f"L{n}", eur, account_number=n)
            for n, eur in enumerate([10.0, 40.0, 70.0])
        ],
    )
    fitted = sorted(run_capacity_revenue_model(spark, source).collect())
    assert [row.expected_revenue_eur for row in fitted] == pytest.approx([20, 20, 70])


def test_injected_anomalies_score_highest_and_are_explained(spark, make_source):
    normal_lines = [line(f"L{i}", 100.0 + i % 20) for i in range(255)]
    anomalies = [line("huge", 1e6), line("elsewhere", 100.0, consolidation_group="G2")]
    scores = run_ledger_anomaly_scores(
        spark, make_source(ledger=normal_lines + anomalies)
    ).collect()
    assert len(scores) == 257
    assert sorted(row for row in scores if row.anomaly_score > 0) == [
        ("elsewhere", 8, "consolidation_group", 8),
        ("huge", 8, "amount", 8),
    ]


def test_low_variance_features_still_produce_five_segments(spark, make_source):
    amounts = (
        np.random.default_rng(1).uniform([1000, 480], [1040, 510], (600, 2)).round(2)
    )
    ledger = [
        line(f"{code}-{number}", amount, account_number=number, account_code=code)
        for number, pair in enumerate(amounts.tolist())
        for code, amount in zip(("4000", "5000"), pair)
    ]
    test_segments_are_much_tighter_than_revenue_bands(spark, make_source(ledger=ledger))


def test_forecast_for_new_entity_uses_its_available_history(spark, make_source):
    months = [date(2025, month, 1) for month in (4, 5, 6)]
    source = make_source(
        ledger=[line(str(month), 700.0, date=month) for month in months],
        fx_rates=rows(
            "fx_rates", *((f"{month:%Y-%m}", "EUR", 1.0) for month in months)
        ),
    )
    forecasts = [
        row.forecast_eur for row in run_revenue_forecast(spark, source).collect()
    ]
    assert forecasts == pytest.approx([700] * 6)
