"""Estimate the probability that a reading is bad, using some bridges' quality flags as labels.

A reading has two features: how far its value deviates from the sensor's baseline, and its range
status under its unit rule. Both are discrete, so the model is a small table of smoothed rates.
Training is a single count aggregation, and the scores do not depend on how the data is partitioned.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    try_divide,
    when,
)

from gaugeline.functions.readings import INPUT_ORDER, arrival_date, has_finite_value
from gaugeline.operators.points import breached_side, with_unit_rules
from gaugeline.skew.lookup import lookup
from gaugeline.skew.quantiles import exact_quantiles
from gaugeline.workspace import stage

RANGE_STATUSES = ["idle", "no_rule", "low", "high", "in_range"]

# The ``surprise`` feature rises by this many levels each time the distance from baseline doubles.
LEVELS_PER_DOUBLING = 3
MAX_LEVEL = 24

# The prior probability of a bad reading is 0.5 at this level. The prior has the weight of this
# many labelled readings, and determines the estimate for feature combinations without labels.
_EVEN_ODDS_LEVEL = 9
_PRIOR_READINGS = 2


def extract_features(
    readings: DataFrame, baselines: DataFrame, unit_rules: DataFrame
) -> DataFrame:
    """Return the finite readings with features ``surprise`` and ``standing`` and label ``is_bad``.

    A sensor without its own baseline falls back to that of the other sensors with the same unit.
    """
    value = col("value")
    with_rules = with_unit_rules(readings.filter(has_finite_value()), unit_rules)
    with_baselines = lookup(with_rules, baselines, ["sensor_id", "unit"], INPUT_ORDER)
    with_baselines = lookup(
        with_baselines, stage(_baselines_by_unit(baselines)), ["unit"], INPUT_ORDER
    )
    deviation = F.abs(value - coalesce("usual_value", "unit_value"))
    distance = try_divide(deviation, coalesce("usual_spread", "unit_spread"))
    level = (
        log2(1 + nanvl(coalesce(distance, lit(0.0)), lit(0.0))) * LEVELS_PER_DOUBLING
    )
    range_status = (
        when(value == 0, "idle")
        .when(col("rule_id").isNull(), "no_rule")
        .otherwise(coalesce(breached_side(), lit("in_range")))
    )
    return with_baselines.select(
        *readings.columns,
        least(level, lit(MAX_LEVEL)).cast("int").alias("surprise"),
        range_status.alias("standing"),
        when(col("quality").isin("good", "bad"), col("quality") == "bad").alias(
            "is_bad"
        ),
    )


def compute_baselines(readings: DataFrame) -> DataFrame:
    """Return the median and half the interquartile range per sensor and unit, minus idle zeros."""
    keys = ["sensor_id", "unit"]
    by_value = readings.filter(has_finite_value() & (col("value") != 0)).groupBy(
        *keys, "value"
    )
    probabilities = {"lower": 0.25, "usual_value": 0.5, "upper": 0.75}
    # Floor the spread at 0.1% of the median for near-constant sensors.
    spread = greatest((col("upper") - col("lower")) / 2, F.abs("usual_value") / 1000)
    quartiles = exact_quantiles(by_value.count(), keys, "value", probabilities)
    return quartiles.select(*keys, "usual_value", spread.alias("usual_spread"))


def _baselines_by_unit(baselines: DataFrame) -> DataFrame:
    """Return the median of the sensor baselines per unit, and a spread covering their variation."""
    probabilities = {"lower": 0.05, "unit_value": 0.5, "upper": 0.95}
    histogram = baselines.groupBy("unit", "usual_value").count()
    min_spreads = baselines.groupBy("unit").agg(F.min("usual_spread").alias("least"))
    spread = greatest((col("upper") - col("lower")) / 2, "least").alias("unit_spread")
    quantiles = exact_quantiles(histogram, ["unit"], "usual_value", probabilities)
    return quantiles.join(min_spreads, "unit").select("unit", "unit_value", spread)


def train(features: DataFrame, test_from: date) -> DataFrame:
    """Estimate ``p_bad`` for every feature combination from labels received before ``test_from``."""
    counts = (
        features.filter(col("is_bad").isNotNull() & (arrival_date() < test_from))
        .groupBy("standing", "surprise")
        .agg(count("*").alias("labelled"), count_if("is_bad").alias("bad"))
    )
    feature_grid = features.sparkSession.range(MAX_LEVEL + 1, numPartitions=1).select(
        explode(lit(RANGE_STATUSES)).alias("standing"),
        col("id").cast("int").alias("surprise"),
    )
    prior = 1 / (1 + exp(_EVEN_ODDS_LEVEL - col("surprise")))
    p_bad = (col("bad") + _PRIOR_READINGS * prior) / (col("labelled") + _PRIOR_READINGS)
    return (
        feature_grid.join(counts, ["standing", "surprise"], "left")
        .fillna(0)
        .withColumn("p_bad", p_bad)
    )


def score(features: DataFrame, model: DataFrame, test_from: date) -> DataFrame:
    """Score the unlabelled readings and the test set: labelled readings from ``test_from`` on."""
    is_test = col("is_bad").isNotNull() & (arrival_date() >= test_from)
    to_score = features.filter(is_test | col("quality").isNull())
    return lookup(to_score, model, ["standing", "surprise"], INPUT_ORDER).select(
        *INPUT_ORDER,
        when(is_test, "test").otherwise("unlabelled").alias("subset"),
        "is_bad",
        "p_bad",
    )


def evaluate(scores: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC and the Brier score on the test set."""
    p_bad = col("p_bad")
    bad = col("bad")
    good = col("good")
    counts_by_score = (
        scores.filter("subset = 'test'")
        .groupBy("subset", "p_bad")
        .agg(count_if("is_bad").alias("bad"), count_if(~col("is_bad")).alias("good"))
    )
    # The window is small: there is at most one distinct score per feature combination.
    good_below = (
        F.sum(good).over(Window.partitionBy("subset").orderBy(p_bad)) - good / 2
    )
    squared_error = bad * (1 - p_bad) ** 2 + good * p_bad**2
    n_pairs = F.sum(bad).cast("double") * F.sum(good)
    return counts_by_score.withColumn("good_below", good_below).agg(
        F.sum(bad).alias("bad_readings"),
        F.sum(good).alias("good_readings"),
        try_divide(F.sum(bad * col("good_below")), n_pairs).alias("roc_auc"),
        try_divide(F.sum(squared_error), F.sum(bad + good)).alias("brier_score"),
    )
