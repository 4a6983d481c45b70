"""Determine when bridge settings first allow a reading to be posted, and why it was held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    when,
)

from gaugeline.functions.answers import is_valid_id
from gaugeline.functions.times import epoch_micros
from gaugeline.operators import routing
from gaugeline.operators.delivery_reports import UNMAPPED
from gaugeline.skew.as_of import MIN_TIMESTAMP, VersionIndex
from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import OrderedSeries
from gaugeline.workspace import stage

SENSOR_KEY = ["bridge_id", "sensor_id"]

_RELEASE_COLUMNS = ["config_id", "server", "datastream_id"]


def versions_since(versions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return versions in effect at or after each bridge's first arrival, with ``replaced_at``."""
    first_arrivals = stage(
        arrivals.groupBy("bridge_id").agg(F.min("received_at").alias("first_arrival"))
    )
    bridge_versions = lookup(
        versions, first_arrivals, ["bridge_id"], ["config_id"], "inner"
    )
    series = OrderedSeries.of_latest(
        bridge_versions, ["bridge_id"], ["deployed_at"], ["config_id"]
    )
    periods = series.with_neighbours(
        lambda window: {"replaced_at": lead("deployed_at").over(window)}
    )
    relevant = periods.rows.filter("replaced_at IS NULL OR replaced_at > first_arrival")
    return relevant.drop("first_arrival")


def schedule_releases(configured: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace the settings in effect at each reading's arrival with those that release it.

    ``held_for`` is the blocking reason at arrival: ``no_server``, ``no_datastreams``, ``unmapped``
    or null. ``released_at`` is the earliest time at or after arrival when the reading is unblocked.
    ``config_id``, ``server`` and ``datastream_id`` are the values as of that time. All four are
    null while the reading is still held.
    """
    periods = _deliverable_mappings(versions).select(
        *SENSOR_KEY, *_RELEASE_COLUMNS, "deployed_at", "replaced_at"
    )
    # Negate timestamps so the backward as-of join finds the first period ending after each arrival.
    negated_end = coalesce(-epoch_micros(col("replaced_at")), lit(MIN_TIMESTAMP))
    negated_arrival = -epoch_micros(col("received_at"))
    period_index = VersionIndex.of(periods, SENSOR_KEY, negated_end)
    matched = period_index.attach(
        configured, negated_arrival - 1, "release", ["batch_id", "pos"]
    )

    deployed_at = col("release.deployed_at")
    received_at = col("received_at")
    reason = coalesce(routing.blocking_reason(), lit(UNMAPPED))
    schedule_cols = {
        "held_for": when(deployed_at <= received_at, None).otherwise(reason),
        "released_at": when(
            deployed_at.isNotNull(), greatest(deployed_at, received_at)
        ),
        **{name: col("release")[name] for name in _RELEASE_COLUMNS},
    }
    return matched.withColumns(schedule_cols).drop(
        "release", "connector", "has_datastreams"
    )


def filter_status_changes(scheduled: DataFrame) -> DataFrame:
    """Keep readings that are released or whose hold reason differs from ``was_held_for``."""
    return scheduled.filter("released_at IS NOT NULL OR NOT held_for <=> was_held_for")


def find_affected_waiting_sensors(
    waiting: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return the waiting sensors of bridges that have new settings versions.

    ``waiting_since`` is clamped to the affected time range. A version that gives a sensor a server
    and a datastream may release all its readings. Any other version can only change the hold
    reason of readings that arrived after its deployment.
    """
    first_deployments = new_versions.groupBy("bridge_id").agg(
        F.min("deployed_at").alias("deployed_at")
    )
    deliverable = (
        _deliverable_mappings(new_versions)
        .select(*SENSOR_KEY, lit(True).alias("is_opened"))
        .distinct()
    )
    affected = lookup(waiting, first_deployments, ["bridge_id"], ["sensor_id"], "inner")
    affected_since = greatest(
        "waiting_since", when(isnull("is_opened"), col("deployed_at"))
    )
    return affected.join(deliverable, SENSOR_KEY, "left").select(
        *SENSOR_KEY, affected_since.alias("waiting_since")
    )


def compute_waiting_updates(waiting: DataFrame, scheduled: DataFrame) -> DataFrame:
    """Return sensors whose ``waiting_since`` changes, with null if no readings remain held.

    If ``scheduled`` releases a held reading, it must include all previously held readings of that
    sensor.
    """
    is_held = isnull("released_at")
    affected = (
        scheduled.filter(is_held | isnotnull("was_held_for"))
        .groupBy(*SENSOR_KEY)
        .agg(
            F.min(when(is_held, col("received_at"))).alias("oldest_held"),
            bool_and(is_held).alias("frees_none"),
        )
    )
    new_since = least("oldest_held", when(col("frees_none"), col("waiting_since")))
    changed = affected.join(waiting, SENSOR_KEY, "left").filter(
        ~equal_null("waiting_since", new_since)
    )
    return changed.select(*SENSOR_KEY, new_since.alias("waiting_since"))


def _deliverable_mappings(versions: DataFrame) -> DataFrame:
    """Explode versions that have a server to one row per sensor with a valid ``datastream_id``."""
    entry = explode("datastreams").alias("sensor_id", "datastream_id")
    entries = (
        versions.filter("server IS NOT NULL").select("*", entry).drop("datastreams")
    )
    return entries.filter(is_valid_id("datastream_id"))
