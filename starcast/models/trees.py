"""The rating model: squared-error gradient-boosted trees over the feature vector."""

import math
from dataclasses import asdict, dataclass, replace

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.ratings import clip_rating
from starcast.operators.features import FeatureSpace
from starcast.operators.sizing import cache_bytes
from starcast.sources.store import Store
from starcast.workspace import checkpoint

# Every tree level is a Spark job. Below the minimum, scheduling overhead outweighs the extra
# parallelism; above the maximum, partitions no longer fit comfortably in the cache.
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000
# Large fits use a multiple of this many tasks, which divides evenly by most small core counts.
_TASKS_PER_STEP = 24

# Each task is serialized with all trees since the last checkpoint, so frequent checkpoints pay off.
_TREES_PER_CHECKPOINT = 5

# A fit caches each example's label, sample count and running error, and a bin for each feature.
_CACHED_BYTES_PER_ROW = 200
_CACHED_BYTES_PER_FEATURE = 4
# Fraction of cache memory that fits may use. The rest is left for task execution memory.
_CACHE_MEMORY_FRACTION = 0.6


@dataclass(frozen=True)
class TreeSettings:
    """GBT hyperparameters. The defaults are those of the production model.

    Spark samples rows per partition, so ``partitions`` affects the model like any other setting.
    If 0, it is derived from the number of examples alone, independent of the hardware.
    """

    tree_count: int = 500
    max_depth: int = 7
    learning_rate: float = 0.05
    row_share: float = 0.7
    feature_share: float = 0.7
    min_rows_per_leaf: int = 3
    max_bins: int = 32
    seed: int = 42
    partitions: int = 0

    def estimator(self) -> GBTRegressor:
        """Build a Spark ML estimator with these settings."""
        return GBTRegressor(
            predictionCol="raw_score",
            lossType="squared",
            maxIter=self.tree_count,
            maxDepth=self.max_depth,
            # Spark fits each tree to twice the residual, so halve the learning rate to compensate.
            stepSize=self.learning_rate / 2,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_rows_per_leaf,
            maxBins=self.max_bins,
            checkpointInterval=_TREES_PER_CHECKPOINT,
            seed=self.seed,
        )


PRODUCTION_TREES = TreeSettings()
# For reports and experiments, which compare models rather than ship one.
SHORT_TREES = TreeSettings(tree_count=20)


def repartition_for_training(
    examples: DataFrame, *extra_columns: str, partitions: int = 0
) -> DataFrame:
    """Repartition, sort and checkpoint ``label``, ``features`` and ``extra_columns`` for reuse.

    Partitioning and sorting by ``line_no`` makes row sampling independent of the input's layout
    and reproducible when a lost partition is recomputed. The checkpoint also truncates lineage,
    keeping the feature plan out of the thousands of tasks that a fit launches.
    """
    df = examples.select("line_no", "label", "features", *extra_columns)
    if df.isEmpty():
        raise ValueError("There are no rated examples to learn from.")
    repartitioned = df.repartition(
        partitions or default_partitions(df.count()), "line_no"
    )
    return checkpoint(repartitioned.sortWithinPartitions("line_no"))


def default_partitions(row_count: int) -> int:
    """Choose a partition count: count and size grow together at first, then count only when full.

    Every task builds and shuffles full histograms at every tree level, however few rows it has.
    """
    balanced = min(round(math.sqrt(row_count / 1000)), row_count // MIN_ROWS_PER_TASK)
    required = math.ceil(row_count / MAX_ROWS_PER_TASK)
    return max(
        2,
        required,
        min(balanced, _TASKS_PER_STEP * math.ceil(required / _TASKS_PER_STEP)),
    )


def fit_trees(train_df: DataFrame, settings: TreeSettings) -> GBTRegressionModel:
    """Fit a GBT model on rows from ``repartition_for_training``."""
    return settings.estimator().fit(train_df)


def max_concurrent_fits(spark: SparkSession, row_count: int, feature_count: int) -> int:
    """Return how many fits of this size can run concurrently with all their examples in memory.

    Each fit caches its own copy and scans it once per tree level. Evicted copies are re-read from
    disk at every level, which costs far more than fitting sequentially.
    """
    bytes_per_fit = max(row_count, 1) * (
        _CACHED_BYTES_PER_ROW + _CACHED_BYTES_PER_FEATURE * feature_count
    )
    return max(1, int(cache_bytes(spark) * _CACHE_MEMORY_FRACTION / bytes_per_fit))


def score_with_trees(trees: GBTRegressionModel, examples: DataFrame) -> DataFrame:
    """Add ``raw_score``, and ``prediction``, which is that score clipped to the rating scale."""
    return trees.transform(examples).withColumn(
        "prediction", clip_rating(F.col("raw_score"))
    )


@dataclass(frozen=True)
class RatingModel:
    """A fitted GBT model with the feature space and settings it was trained with."""

    space: FeatureSpace
    settings: TreeSettings
    trees: GBTRegressionModel

    @classmethod
    def fit(
        cls, examples: DataFrame, space: FeatureSpace, settings: TreeSettings
    ) -> "RatingModel":
        """Fit ``label`` on the ``features`` of all examples and record the partition count used."""
        partitions = settings.partitions or default_partitions(examples.count())
        trees = fit_trees(
            repartition_for_training(examples, partitions=partitions), settings
        )
        return cls(space, replace(settings, partitions=partitions), trees)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Load the latest fully saved model under ``path``."""
        store = Store.open(spark, path)
        if "trees" not in store.properties:
            raise FileNotFoundError(f"No model has been saved under {path}.")
        return cls(
            FeatureSpace.from_dict(store.properties["space"]),
            TreeSettings(**store.properties["settings"]),
            GBTRegressionModel.load(store.path_of(store.properties["trees"])),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save as a new version. The previous model stays usable until the save completes."""
        store = Store.open(spark, path)
        folder = store.new_folder("trees")
        self.trees.save(store.path_of(folder))
        properties = {
            "trees": folder,
            "space": self.space.to_dict(),
            "settings": asdict(self.settings),
        }
        store.with_properties(**properties).publish()

    def check_space(self, space: FeatureSpace) -> None:
        """Raise if the stored features were built with a different global mean or vocabulary."""
        if space != self.space:
            raise ValueError(
                "The features don't use the model's global mean and vocabulary."
            )

    def score(self, examples: DataFrame) -> DataFrame:
        """Add ``raw_score`` and the clipped ``prediction`` to examples built in ``self.space``."""
        return score_with_trees(self.trees, examples)
