"""Estimate user and business rating biases by ridge regression on the two ids."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starcast.operators.joins import PartitionedFacts, pinned
from starcast.operators.pairs import PAIR_KEY, mean_rating
from starcast.operators.records import union_by_name
from starcast.workspace import checkpoint, materialize

PENALTY = 5.0
# Maximum absolute error allowed in any offset, in stars.
TOLERANCE = 1e-9
MAX_ITERATIONS = 500


def fit_rating_biases(
    ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the global mean rating plus the fitted offset for each user and business.

    The offsets uniquely minimise the squared error of ``mean + user offset + business offset``
    with an L2 penalty weighted by ``penalty``. ``ratings`` must be a materialized rating matrix.
    """
    mean = mean_rating(ratings)
    residuals = ratings.select(*PAIR_KEY, (F.col("rating") - mean).alias("residual"))
    with (
        pinned(residuals, "business_id", ["user_id"]) as by_business,
        pinned(residuals, "user_id", ["business_id"]) as by_user,
    ):
        business_offsets = _solve_business_offsets(
            by_business, by_user, penalty, tolerance
        )
        user_offsets = (
            by_business.join(business_offsets.select("business_id", "offset"))
            .groupBy("user_id")
            .agg(
                F.count("*").alias("rating_count"),
                F.expr(f"sum(residual - offset) / (count(*) + {penalty}D) AS offset"),
            )
        )
        adjusted_rating = (F.col("offset") + mean).alias("adjusted_rating")
        offsets = union_by_name(
            user_offsets.selectExpr("'user' AS kind", "user_id AS entity_id", "*"),
            business_offsets.selectExpr(
                "'business' AS kind", "business_id AS entity_id", "*"
            ),
        )
        return materialize(
            offsets.select("kind", "entity_id", "rating_count", adjusted_rating)
        )


def _solve_business_offsets(
    by_business: PartitionedFacts,
    by_user: PartitionedFacts,
    penalty: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the business offsets after eliminating the user offsets, which follow from them.

    Uses conjugate gradients with a diagonal preconditioner, which needs far fewer passes over the
    ratings than alternating user and business updates. Each iteration is one Spark action: the
    inner products are collected as observed metrics while the vectors are checkpointed.
    """

    def join_user_offsets(df: DataFrame, value_col: str) -> DataFrame:
        """Add ``absorbed`` to each rating: the part of ``value_col`` its user's offset explains."""
        user_offset = F.expr(f"sum({value_col}) / (count(*) + {penalty}D) AS absorbed")
        return by_user.join(df.groupBy("user_id").agg(user_offset))

    diagonal = f"(rating_count + {penalty}D)"
    state = checkpoint(
        join_user_offsets(by_user.facts, "residual")
        .groupBy("business_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.expr("sum(residual - absorbed) AS gap"),
        )
        .selectExpr("*", "0D AS offset", f"gap / {diagonal} AS direction")
    )
    state_aggs = [
        F.max(name).alias(name)
        for name in ("rating_count", "gap", "offset", "direction")
    ]
    metric_exprs = {
        "largest_gap": "max(abs(gap))",
        "curvature": "sum(direction * effect)",
        "gap_gap": f"sum(gap * gap / {diagonal})",
        "gap_effect": f"sum(gap * effect / {diagonal})",
        "effect_effect": f"sum(effect * effect / {diagonal})",
    }
    metrics = [
        F.expr(f"coalesce({sql}, 0D) AS {name}") for name, sql in metric_exprs.items()
    ]

    for _ in range(MAX_ITERATIONS):
        directions = by_business.join(state.select("business_id", "direction"))
        observation = Observation()
        state = checkpoint(
            union_by_name(
                state,
                join_user_offsets(directions, "direction").select(
                    "business_id", "absorbed"
                ),
            )
            .groupBy("business_id")
            .agg(
                *state_aggs,
                F.expr(f"max({diagonal} * direction) - sum(absorbed) AS effect"),
            )
            .observe(observation, *metrics)
        )
        stats = observation.get
        # The system is diagonally dominant by the penalty, which bounds every offset's error.
        if stats["largest_gap"] <= tolerance * penalty:
            return state.select("business_id", "rating_count", "offset")
        step = stats["gap_gap"] / stats["curvature"]
        next_squared_norm = (
            stats["gap_gap"]
            - 2 * step * stats["gap_effect"]
            + step**2 * stats["effect_effect"]
        )
        next_residual = f"(gap - {step!r}D * effect)"
        state = state.selectExpr(
            "business_id",
            "rating_count",
            f"{next_residual} AS gap",
            f"offset + {step!r}D * direction AS offset",
            f"{next_residual} / {diagonal} + {next_squared_norm / stats['gap_gap']!r}D * direction AS direction",
        )
    raise RuntimeError(f"The offsets didn't converge in {MAX_ITERATIONS} iterations.")
