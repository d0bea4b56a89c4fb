"""Predict the probability that a journal ends in error status."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.periods import timestamp_ntz_literal
from closebook.learning.patterns import categorical_exprs, count_patterns
from closebook.sources.scratch import materialize

DEFAULT_CUTOFF = date(2025, 1, 1)

CATEGORICAL_FEATURES = {
    "source": "source_system",
    "poster": "posted_by",
    "time_of_day": "hour(posted_at) div 3",
}
NUMERIC_FEATURES = {
    "size": "round(ln(1 + coalesce(line_count, 0)) * 2) / 2",
    "manual_share": "round(coalesce(manual_share, 0) * 2) / 2",
    "on_weekend": "double(weekday(posted_at) >= 5)",
}

# Standard deviation of the Gaussian prior on the log-odds coefficients (L2 regularization). It
# prevents overfitting to rare categories, such as a clerk with one error in three journals.
_PRIOR_STDDEV = 0.7

# Round probabilities well above the floating-point noise that summation order adds to the fit.
_DECIMALS = 6


def build_journal_features(journals: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row per dated posted or errored journal, with features known before the outcome."""
    line_stats = ledger.groupBy("journal_id").agg(
        F.expr("count(*) AS line_count"), F.expr("avg(int(is_manual)) AS manual_share")
    )
    completed = journals.filter(
        "journal_status IN ('posted', 'error') AND posted_at IS NOT NULL"
    )
    return completed.join(line_stats, "journal_id", "left").selectExpr(
        "journal_id",
        "posted_at",
        "int(journal_status = 'error') AS label",
        *categorical_exprs(CATEGORICAL_FEATURES),
        *(f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items()),
    )


def predict_journal_errors(
    journals: DataFrame, ledger: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on the journals before ``cutoff``, and score all later ones."""
    features = materialize(build_journal_features(journals, ledger))
    is_before_cutoff = F.col("posted_at") < timestamp_ntz_literal(cutoff)
    feature_cols = [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES]
    training_df = count_patterns(
        features.filter(is_before_cutoff), [*feature_cols, "label"]
    )
    journal_count, error_count = training_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()

    scoring_df = features.filter(~is_before_cutoff)
    if 0 < error_count < journal_count:
        regression = LogisticRegression(
            weightCol="weight",
            regParam=1 / (journal_count * _PRIOR_STDDEV**2),
            standardization=False,
            tol=1e-5,
        )
        hasher = FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=2**15
        )
        scoring_df = (
            Pipeline(stages=[hasher, regression]).fit(training_df).transform(scoring_df)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        probability = F.lit((error_count + 1) / (journal_count + 2))
    return scoring_df.select(
        "journal_id",
        F.expr("label = 1 AS is_error"),
        F.round(probability, _DECIMALS).alias("error_probability"),
    )


def run_journal_error_model(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each recent journal's error probability with a model trained on earlier journals."""
    books = Books.read(spark, source)
    return predict_journal_errors(books.journals, books.ledger, cutoff)
