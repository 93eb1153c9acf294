"""Spark ML stages for the features and GBT model, for use with ``Pipeline`` and tuning tools."""

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import clip_rating
from starcast.models.trees import PRODUCTION_TREES, TreeSettings
from starcast.operators.attributes import MIN_SUPPORT
from starcast.operators.features import FeatureSpace, FeatureTables
from starcast.sources.inputs import SourceTables


class PairFeaturesModel(Model):
    """Adds the feature columns and the ``features`` vector to pairs that have a ``line_no``."""

    def __init__(self, tables: FeatureTables):
        super().__init__()
        self.tables = tables

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.tables.examples(dataset)


class PairFeatures(Estimator):
    """Fits the global mean and vocabulary on the source tables rather than the input pairs."""

    def __init__(self, sources: SourceTables, min_support: float = MIN_SUPPORT):
        super().__init__()
        self.site = sources
        self.min_support = min_support

    def _fit(self, dataset: DataFrame) -> PairFeaturesModel:
        space = FeatureSpace.fit(self.site.businesses, self.min_support)
        return PairFeaturesModel(FeatureTables.build(self.site, space).materialized())


class RatingClipper(Transformer):
    """Adds ``prediction``, which is ``raw_score`` clipped to the rating scale."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", clip_rating(F.col("raw_score")))


def build_rating_pipeline(
    sources: SourceTables, settings: TreeSettings = PRODUCTION_TREES
) -> Pipeline:
    """Build a pipeline from rated pairs to predictions. To save a model, use ``RatingModel``."""
    return Pipeline(
        stages=[PairFeatures(sources), settings.estimator(), RatingClipper()]
    )
