"""Test the shuffle volume of collaborative filtering. All ids and ratings are synthetic."""

import pytest

from starcast.models.factors import FactorModel, FactorSettings
from starcast.workspace import materialize
from tests.builders import measure_shuffle_bytes


def make_sparse_ratings(
    spark,
    num_users: int,
    ratings_per_user: int,
    num_businesses: int,
    id_template: str = "md5(string({}))",
):
    user_expr = f"id div {ratings_per_user}"
    business_expr = f"pmod(xxhash64(id), {num_businesses})"
    pairs = spark.range(num_users * ratings_per_user).selectExpr(
        f"{id_template.format(user_expr)} AS user_id",
        f"{id_template.format(business_expr)} AS business_id",
    )
    rating_expr = "pmod(hash(user_id, business_id), 5) + 1D AS rating"
    return materialize(pairs.distinct().selectExpr("*", rating_expr))


def test_factor_fit_does_not_shuffle_per_rating_outer_products(spark):
    ratings = make_sparse_ratings(spark, 3000, 2, 3000)
    settings = FactorSettings(rank=8, sweeps=1)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: FactorModel.fit(ratings, settings)
    )
    assert 0 < shuffle_bytes / (3 * ratings.count()) < 250
