"""Matrix factorisation with user and business offsets, by alternating least squares.

Spark ML's ALS has no bias terms, requires integer ids and keeps all ratings of a business in one
block. Here each side's normal equations are plain sums, so hot business keys can be salted and
pre-aggregated to avoid skew.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.ratings import clip_rating
from starcast.operators.joins import (
    PartitionedFacts,
    Salting,
    join_lookup_tables,
    pinned,
)
from starcast.operators.pairs import PAIR_KEY, PAIR_ROW_COLUMNS, mean_rating
from starcast.operators.sizing import choose_partition_count
from starcast.workspace import materialize

_INIT_SCALE = 0.5


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: factor rank, ridge penalties and number of iterations (``sweeps``)."""

    rank: int = 4
    offset_penalty: float = 5.0
    factor_penalty: float = 12.0
    sweeps: int = 6
    seed: int = 42


@dataclass(frozen=True)
class FactorModel:
    """Fitted ALS model. Each user and business has ``weights``: its offset, then its factors."""

    mean: float
    rank: int
    users: DataFrame
    businesses: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, settings: FactorSettings = FactorSettings()
    ) -> "FactorModel":
        """Minimise the regularised squared error on a materialized rating matrix."""
        mean = mean_rating(ratings)
        residuals = ratings.select(
            *PAIR_KEY, (F.col("rating") - mean).alias("residual")
        )
        businesses = ratings.select("business_id").distinct()
        businesses = businesses.withColumn("weights", _initial_weights(settings))
        with (
            pinned(residuals, "business_id", ["user_id"]) as by_business,
            pinned(residuals, "user_id", ["business_id"]) as by_user,
        ):

            def solve_side(
                target: PartitionedFacts, fixed: PartitionedFacts, weights: DataFrame
            ) -> DataFrame:
                num_partitions = choose_partition_count(residuals)
                return _solve_factors(
                    fixed.join(weights), target.salting, num_partitions, settings
                )

            for _ in range(settings.sweeps):
                users = solve_side(by_user, by_business, businesses)
                businesses = materialize(solve_side(by_business, by_user, users))
            users = materialize(solve_side(by_user, by_business, businesses))
        return cls(mean, settings.rank, users, businesses)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict a rating for every pair. Ids not seen in training get zero weights."""
        lookup_tables = {
            "user_id": self.users.withColumnRenamed("weights", "user"),
            "business_id": self.businesses.withColumnRenamed("weights", "business"),
        }
        terms = ["user[0]", "business[0]"]
        terms += [f"user[{i}] * business[{i}]" for i in range(1, self.rank + 1)]
        score = F.expr(" + ".join(f"coalesce({term}, 0)" for term in terms)) + self.mean
        return join_lookup_tables(
            pairs.select(*PAIR_ROW_COLUMNS), lookup_tables
        ).select(
            *PAIR_ROW_COLUMNS,
            F.isnotnull("user").alias("user_known"),
            F.isnotnull("business").alias("business_known"),
            clip_rating(score).alias("prediction"),
        )


def _initial_weights(settings: FactorSettings) -> Column:
    """Initialise small factors from a hash of the id, so that task retries are deterministic."""
    factors = [
        F.hash("business_id", F.lit(settings.seed), F.lit(i)) * (_INIT_SCALE / 2**31)
        for i in range(settings.rank)
    ]
    return F.array(F.lit(0.0), *factors)


def _solve_factors(
    ratings: DataFrame, salting: Salting, num_partitions: int, settings: FactorSettings
) -> DataFrame:
    """Solve the ridge regression for each id on one side, given the other side's ``weights``.

    Ratings are shuffled before the outer products are computed. Few ratings of one id share a
    partition, so map-side aggregation would shuffle nearly as many rows, each with a full matrix.
    """
    size = settings.rank + 1
    rows, columns = np.triu_indices(size)
    ridge = np.diag(
        [settings.offset_penalty] + [settings.factor_penalty] * settings.rank
    )

    @F.pandas_udf("array<double>")
    def solve(sums: pd.Series) -> pd.Series:
        packed = np.stack(sums.to_numpy())
        gram = np.empty((len(packed), size, size))
        gram[:, rows, columns] = gram[:, columns, rows] = packed[:, size:]
        return pd.Series(
            list(np.linalg.solve(gram + ridge, packed[:, :size, None])[..., 0])
        )

    inputs = ["1D", *[f"factor_{i}" for i in range(1, size)]]
    products = [f"{value} * target" for value in inputs]
    products += [
        f"{inputs[row]} * {inputs[column]}" for row, column in zip(rows, columns)
    ]
    sums = {f"sum_{i}": F.sum(F.expr(product)) for i, product in enumerate(products)}
    terms = salting.spread(ratings, PAIR_KEY).selectExpr(
        *salting.join_columns,
        "residual - weights[0] AS target",
        *[f"weights[{i}] AS {inputs[i]}" for i in range(1, size)],
    )
    grouped = terms.repartition(num_partitions, *salting.join_columns).groupBy(
        *salting.join_columns
    )
    totals = grouped.agg(*[total.alias(name) for name, total in sums.items()])
    if salting.salts:
        totals = totals.groupBy(*salting.columns).agg(
            *[F.sum(name).alias(name) for name in sums]
        )
    return totals.select(*salting.columns, solve(F.array(*sums)).alias("weights"))
