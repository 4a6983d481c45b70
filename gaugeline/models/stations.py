"""Per-station models of the running hours, all fitted from means and covariances."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    covar_pop,
    covar_samp,
    least,
    lit,
    sequence,
    size,
    transform,
    try_divide,
    when,
)

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.functions.payloads import build_struct
from gaugeline.operators.pumps import PUMP_ROLES
from gaugeline.skew.lookup import lookup

# A variable with a smaller range than this is treated as constant, and no model is fitted to it.
MIN_VALUE_RANGE = 1e-6
MAX_SQUARED_CORRELATION = 0.9999
MIN_CORRELATION_DETERMINANT = 1e-9

# The 99.9th percentile of chi-square with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47


def fit_pump_curves(hourly: DataFrame, min_hours: int = 24) -> DataFrame:
    """Fit ``flow = intercept + speed_coef * speed + lift_coef * lift`` by least squares.

    The fit is null where a variable is constant or speed and lift are collinear.
    """
    columns = ["speed", "lift", "flow"]
    # Each covariance is named after the initials of its two variables.
    pairs = {a[0] + b[0]: (a, b) for a, b in combinations_with_replacement(columns, 2)}
    moments = (
        hourly.withColumn("lift", col("outlet") - col("inlet"))
        .groupBy("station_id")
        .agg(
            count("*").alias("running_hours"),
            _all_vary(columns).alias("all_vary"),
            *[avg(name).alias(name) for name in columns],
            *[covar_pop(a, b).alias(initials) for initials, (a, b) in pairs.items()],
        )
        .filter(col("running_hours") >= min_hours)
    )
    ss, sl, sf, ll, lf, ff = map(col, pairs)
    is_identifiable = col("all_vary") & (sl * sl <= MAX_SQUARED_CORRELATION * ss * ll)
    determinant = when(is_identifiable, ss * ll - sl * sl)
    speed_coef = try_divide(sf * ll - lf * sl, determinant)
    lift_coef = try_divide(lf * ss - sf * sl, determinant)
    intercept = col("flow") - speed_coef * col("speed") - lift_coef * col("lift")
    return moments.select(
        "station_id",
        "running_hours",
        intercept.alias("intercept"),
        speed_coef.alias("speed_coef"),
        lift_coef.alias("lift_coef"),
        try_divide(speed_coef * sf + lift_coef * lf, ff).alias("r_squared"),
    )


def fit_normal_behaviour(hourly: DataFrame, min_hours: int = 48) -> DataFrame:
    """Compute the ``means``, ``covariance`` and its inverse ``precision`` of the four pump roles.

    ``precision`` is null where a role is constant or linearly dependent on the others.
    """
    covariances = [
        array(*[covar_samp(*sorted([row, column])) for column in PUMP_ROLES])
        for row in PUMP_ROLES
    ]
    moments = hourly.groupBy("station_id").agg(
        count("*").alias("running_hours"),
        _all_vary(PUMP_ROLES).alias("all_vary"),
        array(*[avg(role) for role in PUMP_ROLES]).alias("means"),
        array(*covariances).alias("covariance"),
    )
    determinant = col("inverted.determinant")
    is_invertible = col("all_vary") & (determinant >= MIN_CORRELATION_DETERMINANT)
    return (
        moments.filter(col("running_hours") >= min_hours)
        .withColumn("inverted", evaluate_once(_invert_covariance(col("covariance"))))
        .withColumn("precision", when(is_invertible, col("inverted.matrix")))
        .drop("all_vary", "inverted")
    )


def with_scores(hourly: DataFrame, models: DataFrame) -> DataFrame:
    """Add the station's model and each hour's ``score``, its squared Mahalanobis distance."""
    with_model = lookup(hourly, models, ["station_id"], ["hour_start"], "inner")
    return with_model.withColumn(
        "score",
        dot(deviations_from_mean(), multiply_by_precision(deviations_from_mean())),
    )


def anomaly_scores(
    hourly: DataFrame, models: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each hour against its station's joint distribution of the roles and flag anomalies."""
    return with_scores(hourly, models).select(
        "station_id",
        "hour_start",
        "score",
        (col("score") > threshold).alias("anomalous"),
    )


def deviations_from_mean() -> list[Column]:
    """Return each role's deviation from the model's mean."""
    return [col(role) - col("means")[index] for index, role in enumerate(PUMP_ROLES)]


def multiply_by_precision(vector: list[Column]) -> list[Column]:
    """Multiply the model's precision matrix by a vector."""
    indices = range(len(vector))
    return [dot([col("precision")[i][j] for j in indices], vector) for i in indices]


def dot(left: list[Column], right: list[Column]) -> Column:
    """Return the dot product of two vectors of columns."""
    return sum(a * b for a, b in zip(left, right))


def _all_vary(columns: list[str]) -> Column:
    return least(*[F.max(name) - F.min(name) for name in columns]) >= MIN_VALUE_RANGE


def _invert_covariance(covariance: Column) -> Column:
    """Return the Gauss-Jordan inverse ``matrix`` and the correlation matrix's ``determinant``."""

    def eliminate(state: Column, k: Column) -> Column:
        matrix = state["matrix"]
        pivot = matrix[k][k]

        def update_entry(value: Column, i: Column, j: Column) -> Column:
            numerator = (
                when((i == k) & (j == k), 1.0)
                .when(i == k, value)
                .when(j == k, -value)
                .otherwise(value * pivot - matrix[i][k] * matrix[k][j])
            )
            return try_divide(numerator, pivot)

        def update_row(row: Column, i: Column) -> Column:
            return transform(row, lambda value, j: update_entry(value, i, j))

        return build_struct(
            matrix=transform(matrix, update_row),
            determinant=try_divide(state["determinant"] * pivot, covariance[k][k]),
        )

    pivot_indices = sequence(lit(0), size(covariance) - 1)
    return aggregate(
        pivot_indices, build_struct(matrix=covariance, determinant=lit(1.0)), eliminate
    )
