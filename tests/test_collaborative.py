"""Test similarities, rating biases and latent factors against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from starcast.models.biases import fit_rating_biases
from starcast.models.factors import FactorModel, FactorSettings
from starcast.plans.catalog import build_equivalent_sql
from starcast.plans.collaborative import queries
from starcast.sources.schemas import TEST_PAIRS
from starcast.workspace import materialize
from tests.builders import make_df, pair
from tests.compare import assert_same_rows

RATING_MATRIX_SCHEMA = "user_id string, business_id string, rating double"


def make_random_ratings() -> list[tuple[str, str, float]]:
    """Generate ratings from five heavy users and many light users. One business is always rated 4."""
    rng = random.Random(5)
    counts = [30, 28, 25, 25, 20] + [rng.randint(1, 8) for _ in range(40)]
    return [
        (f"u{user}", f"b{business}", float(rng.randint(1, 5) if business else 4))
        for user, count in enumerate(counts)
        for business in rng.sample(range(30), count)
    ]


def group_ratings_by_business(ratings) -> dict[str, dict[str, float]]:
    ratings_by_business = defaultdict(dict)
    for user, business, rating in ratings:
        ratings_by_business[business][user] = rating
    return ratings_by_business


def compute_expected_overlaps(ratings) -> list[tuple]:
    raters = {
        name: set(by_user)
        for name, by_user in group_ratings_by_business(ratings).items()
        if len(by_user) >= 5
    }
    pairs = [
        (
            a,
            b,
            len(raters[a] & raters[b]),
            len(raters[a] & raters[b]) / len(raters[a] | raters[b]),
        )
        for a, b in combinations(sorted(raters), 2)
    ]
    return [overlap for overlap in pairs if overlap[3] >= 0.2]


@pytest.mark.usefixtures("either_scale")
def test_biases_match_exact_ridge_solution(spark, data_dir, database):
    ratings = database.execute(build_equivalent_sql("rating_matrix")).fetchall()
    entities = sorted(
        {entity for u, b, _ in ratings for entity in (("user", u), ("business", b))}
    )
    column_index = {entity: index for index, entity in enumerate(entities)}
    design = np.zeros((len(ratings), len(entities)))
    for row, (user, business, _) in enumerate(ratings):
        design[
            row, [column_index["user", user], column_index["business", business]]
        ] = 1
    values = np.array([rating for *_, rating in ratings])
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(len(entities)),
        design.T @ (values - values.mean()),
    )
    expected = [
        (*entity, int(count), float(values.mean() + bias))
        for entity, count, bias in zip(entities, design.sum(axis=0), biases)
    ]
    assert_same_rows(queries.rating_biases(spark, data_dir), expected)


def test_factors_recover_preferences_that_biases_cannot(spark):
    """Two user groups prefer opposite halves of the businesses, so every user and business mean is 3."""
    cells = [
        (f"u{u}", f"b{b}", 3.0 + 2 * (-1) ** (u + b))
        for u in range(30)
        for b in range(30)
    ]
    holdout = random.Random(1).sample(cells, 60)
    ratings = make_df(
        spark, [cell for cell in cells if cell not in holdout], RATING_MATRIX_SCHEMA
    )
    model = FactorModel.fit(
        ratings, FactorSettings(rank=2, factor_penalty=1.0, sweeps=4)
    )
    test_pairs = [pair(user, business) for user, business, _ in holdout] + [
        pair(None, "new")
    ]
    *known, cold_start = sorted(
        model.predict(make_df(spark, test_pairs, TEST_PAIRS)).collect()
    )
    assert [row.prediction for row in known] == pytest.approx(
        [r for *_, r in holdout], abs=0.2
    )
    assert cold_start[3:] == (False, False, pytest.approx(model.mean))
