"""Explainable, frequency-based anomaly scoring for ledger rows.

Each feature is a value conditioned on a context, such as amount magnitude *given the account* or
poster *given the source system*. A feature's score, in bits, is log2 of how many times rarer the
value is than the most frequent one in its context. The anomaly score is the sum over features, so
a completely typical row scores 0 and every score decomposes into feature contributions. Training
consists only of counting frequencies over all rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.functions.periods import posting_lag_days
from closebook.operators.joins import broadcast_if_small, join_lookup
from closebook.operators.lines import classify_accounts
from closebook.operators.weighted import join_monthly_rates
from closebook.sources.scratch import materialize

# Feature name -> (context, value), both lists of SQL expressions over the enriched ledger.
FEATURES = {
    "account": (["business_unit_id"], ["gl_account_id"]),
    "amount": (
        ["gl_account_id", "if(mean_rate IS NULL, transaction_currency, 'EUR')"],
        ["sign(amount)", "floor(log2(1 + abs(amount)))"],
    ),
    "ix_code": (["gl_account_id"], ["ix_code_id"]),
    "customer": (["reporting_group"], ["isnull(customer_account_id)"]),
    "business_unit": (["account_type"], ["business_unit_id"]),
    "consolidation_group": (["entity_id"], ["consolidation_group_id"]),
    "entity": ([], ["entity_id", "territory_id"]),
    "currency": (["territory_id"], ["transaction_currency"]),
    "poster": (["source_system"], ["posted_by"]),
    "entry_kind": (["source_system"], ["is_manual", "is_adjustment_entry"]),
    "time_of_day": (["source_system"], ["hour(posted_at) div 3"]),
    "posting_lag": ([], ["lag_days < 0", "floor(log2(1 + abs(lag_days) div 7))"]),
}


def build_anomaly_features(books: Books) -> DataFrame:
    """Return each ledger row once, posted or not, enriched with the inputs to ``FEATURES``.

    ``amount`` is in EUR where the month has an FX rate, and in the original currency otherwise.
    """
    joined = join_lookup(
        books.ledger, books.journals, "journal_id", spread_by="ledger_id"
    )
    classified = classify_accounts(joined, books.accounts)
    return join_monthly_rates(classified, books.multipliers).withColumns(
        {
            "amount": F.expr("amount_original_currency * coalesce(mean_rate, 1)"),
            "lag_days": posting_lag_days(),
        }
    )


def score_ledger_anomalies(features: DataFrame) -> DataFrame:
    """Return each row's ``anomaly_score``, top contributing feature and that feature's score."""
    key_exprs = [f"{_feature_key(name)} AS {name}" for name in FEATURES]
    df = materialize(features.selectExpr("ledger_id", *key_exprs))

    counts = (
        df.select(F.explode(F.array(*FEATURES)).alias("value")).groupBy("value").count()
    )
    context_window = Window.partitionBy(F.shiftright("value", 32))
    max_count = F.max("count").over(context_window)
    feature_score = F.log2(max_count / F.col("count"))
    model = broadcast_if_small(
        materialize(counts.select("value", feature_score.alias("bits")))
    )

    for name in FEATURES:
        df = df.join(model.toDF(name, f"{name}_bits"), name, "left")
    contributions = ", ".join(
        f"struct({name}_bits AS bits, '{name}' AS trait)" for name in FEATURES
    )
    return df.withColumn("largest", F.expr(f"greatest({contributions})")).selectExpr(
        "ledger_id",
        f"{' + '.join(f'{name}_bits' for name in FEATURES)} AS anomaly_score",
        "if(largest.bits > 0, largest.trait, NULL) AS main_reason",
        "largest.bits AS main_reason_score",
    )


def _feature_key(feature: str) -> str:
    """Return SQL for a 64-bit key: context hash in the high 32 bits, value hash in the low 32."""

    def hash_sql(exprs: list[str]) -> str:
        # Spark's hash() skips nulls, so add a null indicator for each input.
        return f"bigint(hash({', '.join(f'{expr}, isnull({expr})' for expr in exprs)}))"

    context, value = FEATURES[feature]
    return f"shiftleft({hash_sql([repr(feature), *context])}, 32) + pmod({hash_sql(value)}, {2**32})"


def run_ledger_anomaly_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute an anomaly score for every ledger row to prioritize review."""
    return score_ledger_anomalies(build_anomaly_features(Books.read(spark, source)))
