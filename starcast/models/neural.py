"""Multilayer perceptron rating model that uses the same features as the GBT model."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import MAX_RATING, MIN_RATING, clip_rating

_STAR_RATINGS = range(int(MIN_RATING), int(MAX_RATING) + 1)


@dataclass(frozen=True)
class NetworkSettings:
    """Spark's MLP has no weight penalty, so a narrow layer and few iterations limit overfitting."""

    hidden_layers: tuple[int, ...] = (8,)
    iterations: int = 30
    seed: int = 42


@dataclass(frozen=True)
class NeuralModel:
    """Classifier over whole-star ratings that predicts the probability-weighted mean rating."""

    stages: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, settings: NetworkSettings = NetworkSettings()):
        """Fit both the scaler and the network only on rows from ``repartition_for_training``."""
        num_features = train_df.select("features").first()[0].size
        scaler = StandardScaler(
            inputCol="compressed", outputCol="scaled", withMean=True
        )
        network = MultilayerPerceptronClassifier(
            featuresCol="scaled",
            labelCol="star",
            predictionCol="likeliest_star",
            layers=[num_features, *settings.hidden_layers, len(_STAR_RATINGS)],
            maxIter=settings.iterations,
            seed=settings.seed,
        )
        class_index = F.round(clip_rating(F.col("label"))) - MIN_RATING
        labeled_df = _log_scale_features(train_df).withColumn("star", class_index)
        return cls(Pipeline(stages=[scaler, network]).fit(labeled_df))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the expected rating as ``prediction``."""
        expected = " + ".join(
            f"{star} * chances[{i}]" for i, star in enumerate(_STAR_RATINGS)
        )
        return (
            self.stages.transform(_log_scale_features(examples))
            .withColumn("chances", vector_to_array("probability"))
            .select(
                *examples.columns, clip_rating(F.expr(expected)).alias("prediction")
            )
        )


def _log_scale_features(examples: DataFrame) -> DataFrame:
    """Apply a signed log1p: most features are long-tailed counts that would saturate a unit."""
    log_features = F.transform(
        vector_to_array("features"), lambda x: F.signum(x) * F.log1p(F.abs(x))
    )
    return examples.withColumn("compressed", array_to_vector(log_features))
