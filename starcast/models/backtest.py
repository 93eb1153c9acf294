"""Walk-forward backtest of the GBT model: train on earlier years and evaluate on the next."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.models.trees import (
    TreeSettings,
    fit_trees,
    max_concurrent_fits,
    score_with_trees,
    repartition_for_training,
)
from starcast.operators.errors import rmse
from starcast.operators.history import (
    PRIOR_FEATURE_COLUMNS,
    compute_point_in_time_features,
)
from starcast.workspace import map_concurrently, materialize

_REPORT_SCHEMA = (
    "test_year int, train_rows bigint, test_rows bigint, cold_rows bigint, "
    "constant_rmse double, model_rmse double"
)


def run_yearly_backtest(
    reviews: DataFrame, tips: DataFrame, settings: TreeSettings
) -> DataFrame:
    """Report the RMSE for each review year after the first, training on all earlier years.

    Features are point-in-time counts and averages from strictly before each review. Missing
    averages are imputed with the mean training label, which is also the baseline prediction behind
    ``constant_rmse``. ``cold_rows`` counts reviews whose user or business has no earlier review.
    """
    spark = reviews.sparkSession
    features_df = compute_point_in_time_features(
        reviews, tips, "year(posted_at) AS year"
    )
    examples = materialize(
        features_df.withColumnRenamed("review_id", "line_no"), "year"
    )

    def evaluate_year(year: int) -> tuple:
        train_df, test_df = examples.filter(f"year < {year}"), examples.filter(
            f"year = {year}"
        )
        train_rows, mean = train_df.agg(F.count("*"), F.avg("label")).first()
        features = array_to_vector(
            F.array(*[F.coalesce(n, F.lit(mean)) for n in PRIOR_FEATURE_COLUMNS])
        )
        train_df, test_df = (
            df.withColumn("features", features) for df in (train_df, test_df)
        )
        model = fit_trees(
            repartition_for_training(train_df, partitions=settings.partitions), settings
        )
        cold_start_count = F.expr(
            "count_if(user_prior_count = 0 OR business_prior_count = 0)"
        )
        metrics = F.count("*"), cold_start_count, rmse(F.lit(mean)), rmse()
        return year, train_rows, *score_with_trees(model, test_df).agg(*metrics).first()

    years = sorted(row.year for row in examples.select("year").distinct().collect())
    max_workers = max_concurrent_fits(
        spark, examples.count(), len(PRIOR_FEATURE_COLUMNS)
    )
    return spark.createDataFrame(
        map_concurrently(spark, evaluate_year, years[1:], max_workers), _REPORT_SCHEMA
    )
