"""Cluster flow meters by their daily flow profile, using k-means.

Multiple k-means++ runs execute together and share each pass over the profiles. Every step is an
aggregation over all profiles, and only centroids are collected. Sampling is hash-based, so the
clusters do not depend on the partitioning, as they would with the initialisation in ``pyspark.ml``.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    explode,
    expr,
    from_json,
    get,
    inline,
    lit,
    log,
    min_by,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gaugeline.functions.evaluation import evaluate_once
from gaugeline.functions.payloads import build_struct

HOURS_PER_DAY = 24

Centroids = list[list[float]]
_CENTROIDS_TYPE = "array<array<double>>"

# A run converges when an iteration cuts its sum of squared distances by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-4


def daily_profiles(flow_points: DataFrame) -> DataFrame:
    """Return each meter's mean flow by hour of day, divided by its average. Needs all 24 hours."""
    hour, flow = col("hour"), col("base_value")
    means = array(
        *[avg(when(hour == hour_of_day, flow)) for hour_of_day in range(HOURS_PER_DAY)]
    )
    average = aggregate("means", lit(0.0), lambda acc, x: acc + x) / HOURS_PER_DAY
    return (
        flow_points.withColumn("hour", F.hour("instant"))
        .groupBy("sensor_id")
        .agg(means.alias("means"))
        .withColumn("average", evaluate_once(average))
        .filter("average > 0")
        .select(
            "sensor_id",
            transform("means", lambda m: m / col("average")).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_runs: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with ``cluster_id`` and ``distance``, and each cluster's mean profile.

    Every run is iterated to convergence, and the one with the lowest cost is used. Clusters are
    numbered in order of their smallest sensor id. ``profiles`` is read once per iteration.
    """
    centroids, clusters = _run_kmeans(
        profiles, _init_centroids(profiles, n_clusters, n_runs)
    )
    centroid_order = lit([cluster.nearest for cluster in clusters]).cast("array<int>")
    means = _json_literal([cluster.mean for cluster in clusters], _CENTROIDS_TYPE)
    cluster_id = (array_position(centroid_order, col("nearest")) - 1).cast("int")
    assignments = _with_nearest_centroid(profiles, {0: centroids}).withColumn(
        "cluster_id", cluster_id
    )
    mean = get(means, "cluster_id")
    distance = sqrt(_squared_distance(mean))
    sizes = assignments.groupBy("cluster_id").agg(count("*").alias("sensors"))
    return (
        assignments.select(
            "sensor_id", "profile", "cluster_id", distance.alias("distance")
        ),
        sizes.withColumn("mean_profile", mean),
    )


def _json_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _squared_distance(centroid: Column) -> Column:
    squares = zip_with("profile", centroid, lambda a, b: (a - b) * (a - b))
    return aggregate(squares, lit(0.0), lambda acc, x: acc + x)


def _with_nearest_centroid(
    profiles: DataFrame, centroids_by_run: Mapping[int, Centroids]
) -> DataFrame:
    """Return a row per profile and run, with its ``nearest`` centroid and the squared distance."""
    run_records = [
        {"start": run_id, "centres": centroids}
        for run_id, centroids in centroids_by_run.items()
    ]
    runs = _json_literal(
        run_records, f"array<struct<start int, centres {_CENTROIDS_TYPE}>>"
    )

    def find_nearest(run: Column) -> Column:
        def build_candidate(centroid: Column, index: Column) -> Column:
            return build_struct(
                cost=_squared_distance(centroid), nearest=index, start=run["start"]
            )

        return array_min(transform(run["centres"], build_candidate))

    return profiles.select("*", inline(transform(runs, find_nearest)))


def _init_centroids(
    profiles: DataFrame, n_clusters: int, n_runs: int
) -> dict[int, Centroids]:
    """Sample each centroid weighted by squared distance to the run's earlier ones (k-means++)."""
    centroids_by_run = defaultdict(list)
    candidates = profiles.withColumns(
        {"start": explode(lit(list(range(n_runs)))), "cost": lit(1)}
    )
    for index in range(n_clusters):
        uniform = (
            pmod(xxhash64("sensor_id", "start", lit(index)), 2**52) + 0.5
        ) / 2**52
        sampling_key = struct(-log(uniform) / col("cost"), "sensor_id")
        sampled = (
            candidates.filter("cost > 0")
            .groupBy("start")
            .agg(min_by("profile", sampling_key))
        )
        for run_id, profile in sampled.collect():
            centroids_by_run[run_id].append(profile)
        candidates = _with_nearest_centroid(profiles, centroids_by_run)
    return dict(centroids_by_run)


def _run_kmeans(
    profiles: DataFrame, active_runs: dict[int, Centroids]
) -> tuple[Centroids, list[Row]]:
    """Run Lloyd's algorithm and return the best run's centroids and cluster summaries."""
    costs, converged_runs = {}, {}
    while active_runs:
        for run_id, clusters in _summarise_clusters(profiles, active_runs).items():
            # Round off floating-point noise, which depends on the merge order of partial sums.
            cost = round(sum(cluster.cost for cluster in clusters), 9)
            if cost < (1 - _CONVERGENCE_TOLERANCE) * costs.get(run_id, math.inf):
                active_runs[run_id] = [
                    [round(mean, 9) for mean in cluster.mean] for cluster in clusters
                ]
            else:
                converged_runs[run_id] = active_runs.pop(run_id), clusters
            costs[run_id] = cost
    return converged_runs[min(sorted(costs), key=costs.get)] if costs else ([], [])


def _summarise_clusters(
    profiles: DataFrame, centroids_by_run: Mapping[int, Centroids]
) -> dict[int, list[Row]]:
    """Collect one row per non-empty cluster of each run, ordered by smallest sensor id."""
    summaries = (
        _with_nearest_centroid(profiles, centroids_by_run)
        .groupBy("start", "nearest")
        .agg(
            F.min("sensor_id").alias("least_sensor"),
            F.sum("cost").alias("cost"),
            array(
                *[expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY)]
            ).alias("mean"),
        )
    )
    clusters_by_run = defaultdict(list)
    for cluster in sorted(summaries.collect(), key=lambda row: row.least_sensor):
        clusters_by_run[cluster.start].append(cluster)
    return clusters_by_run
