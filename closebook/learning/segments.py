"""Customer segmentation by revenue, cost and activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.books import Books
from closebook.learning.patterns import count_patterns
from closebook.operators.mart import aggregate_pnl
from closebook.sources.scratch import materialize

MEASURES = ("revenue_eur", "expense_eur", "active_months")

# Stop once no centroid moves by more than this fraction of the points' standard deviation.
_CONVERGENCE_TOLERANCE = 0.005


def segment_customers(
    weighted_lines: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customer accounts with k-means on their log-transformed measures.

    Segments are numbered from 1 in descending order of revenue.
    """
    active_months = F.count_distinct("pnl_month").alias("active_months")
    customer_lines = weighted_lines.filter("customer_account_id IS NOT NULL")
    totals = aggregate_pnl(customer_lines, ["customer_account_id"], active_months)
    customers = materialize(totals.select("customer_account_id", *MEASURES))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(1))

    features = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    training_df = count_patterns(
        customers.select(F.array(*features).alias("point")), ["point"]
    )
    (stddev,) = customers.agg(F.sqrt(sum(map(F.var_pop, features)))).first()
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments, seed=seed, weightCol="weight", maxIter=50, solver="row"
    )
    k_means.setTol(_CONVERGENCE_TOLERANCE * stddev)
    model = k_means.fit(
        training_df.withColumn("features", array_to_vector(F.col("point")))
    )

    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()), reverse=True
    )
    distances = F.array(
        *(
            sum((x - c) ** 2 for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest = F.array_position(distances, F.array_min(distances))
    return customers.withColumn("segment", nearest.cast("int"))


def run_customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Assign each customer to one of five planning segments."""
    return segment_customers(Books.read(spark, source).weighted_pnl_lines)
