"""Predict the most likely GL account for a ledger row."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession

from closebook.books import Books
from closebook.learning.patterns import categorical_exprs, count_patterns
from closebook.operators.joins import broadcast_if_small

DEFAULT_CUTOFF = date(2025, 7, 1)

FEATURES = {
    "ix_code": "ix_code_id",
    "unit": "business_unit_id",
    "is_overhead": "customer_account_id IS NULL",
    "magnitude": "round(log2(1 + abs(amount_original_currency)))",
    "entry_kind": "struct(is_manual, is_adjustment_entry)",
}

_HASH_BUCKETS = 2**13

# Smoothing is added to every hash bucket, used or not, so it has to be small.
_SMOOTHING = 0.005


def suggest_account_codes(
    ledger: DataFrame, accounts: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train naive Bayes on rows before ``cutoff`` with a known account, and classify all others.

    ``known_account`` is null where a suggestion is needed. Otherwise it serves as ground truth.
    """
    lookup = accounts.selectExpr(
        "account_id AS gl_account_id", "account_id AS known_account"
    )
    features = ledger.join(
        broadcast_if_small(lookup), "gl_account_id", "left"
    ).selectExpr(
        "ledger_id",
        "known_account",
        f"(known_account IS NOT NULL AND ledger_date < DATE '{cutoff}') IS TRUE AS is_example",
        *categorical_exprs(FEATURES),
    )
    training_df = count_patterns(
        features.filter("is_example"), [*FEATURES, "known_account"]
    )
    scoring_df = features.filter("NOT is_example")
    if training_df.isEmpty():
        null_suggestion = "string(NULL) AS suggested_account"
        return scoring_df.selectExpr("ledger_id", "known_account", null_suggestion)

    indexer = StringIndexer(
        inputCol="known_account", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training_df)
    classifier = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(FEATURES),
                outputCol="features",
                numFeatures=_HASH_BUCKETS,
            ),
            NaiveBayes(weightCol="weight", smoothing=_SMOOTHING, probabilityCol=""),
            IndexToString(
                inputCol="prediction",
                outputCol="suggested_account",
                labels=indexer.labels,
            ),
        ]
    ).fit(indexer.transform(training_df))
    return classifier.transform(scoring_df).select(
        "ledger_id", "known_account", "suggested_account"
    )


def run_account_code_suggestion(
    spark: SparkSession, source: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Suggest an account for every row without a valid one, and for recent rows as a holdout."""
    books = Books.read(spark, source)
    return suggest_account_codes(books.ledger, books.accounts, cutoff)
