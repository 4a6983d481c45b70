"""Incrementally update the stored observations and their hourly means as requests arrive.

An update appends only the changed rows and is atomic: readers see either all of them or none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.jobs.screening import validate_envelopes
from gaugeline.operators.points import (
    POINT_KEY,
    filter_clean_points,
    deduplicate_points,
)
from gaugeline.operators.summaries import hour_start, hourly_means
from gaugeline.operators.validation import accepted_readings
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import (
    DAY_COLUMN,
    MergeOnReadTable,
    prune_to_matching_days,
    with_day_partition,
)
from gaugeline.skew.bloom import build_key_filter
from gaugeline.skew.lookup import lookup
from gaugeline.skew.task_sizes import compute_task_count
from gaugeline.workspace import stage

_VALUE_COLUMNS = [*INPUT_ORDER, "observed_property", "unit", "value", "quality"]
_HOUR_KEY = ["sensor_id", "hour_start"]


def get_observation_store(out: JobOutput) -> MergeOnReadTable:
    """Return the ``observations`` table, with one row per sensor and instant."""
    return out.store("observations", POINT_KEY)


def get_hourly_means_store(out: JobOutput) -> MergeOnReadTable:
    """Return the ``hourly_means`` table, with one row per sensor and hour that has clean points."""
    return out.store("hourly_means", _HOUR_KEY)


def merge_observation_store(
    archive: DataFrame, envelopes: DataFrame, out: JobOutput
) -> DataFrame:
    """Upsert the valid requests into ``observations``, which is initialised from ``archive``.

    Return the whole store, with each row's merge ``action``: ``inserted``, ``updated``
    or ``kept``.
    """
    store = _load_store(archive, out)
    existing = store.read()
    merged = _upsert_points(store, envelopes, out)
    unchanged = existing.join(merged, POINT_KEY, "anti").withColumn(
        "action", lit("kept")
    )
    return unchanged.unionByName(merged.select(unchanged.columns)).drop(DAY_COLUMN)


def refresh_hourly_means(
    archive: DataFrame, envelopes: DataFrame, unit_rules: DataFrame, out: JobOutput
) -> DataFrame:
    """Recompute the ``hourly_means`` affected by the valid requests. Return old and new values.

    A correction can replace or invalidate a point, so each affected hour is recomputed from its
    points rather than adjusted. The points are stored in ``observations``; only the first run reads
    ``archive``.
    """
    store = _load_store(archive, out)
    hourly_store = get_hourly_means_store(out)
    if not hourly_store.is_loaded():
        hourly_store.append(
            with_day_partition(
                hourly_means(filter_clean_points(store.read(), unit_rules)),
                "hour_start",
            )
        )
    merged = _upsert_points(store, envelopes, out)

    affected_hours = stage(
        merged.select("sensor_id", hour_start(), DAY_COLUMN).distinct()
    )
    candidates = stage(
        _prefilter_store(store, merged, ["sensor_id", hour_start()])
    ).select("*", hour_start())
    current_points = lookup(
        candidates, affected_hours.select(_HOUR_KEY), _HOUR_KEY, INPUT_ORDER, "semi"
    )
    old_means = _prefilter_store(hourly_store, affected_hours, _HOUR_KEY).select(
        *_HOUR_KEY, "points", "mean"
    )
    comparison = stage(
        affected_hours.join(
            old_means.toDF(*_HOUR_KEY, "old_points", "old_mean"), _HOUR_KEY, "left"
        )
        .join(
            hourly_means(filter_clean_points(current_points, unit_rules)),
            _HOUR_KEY,
            "left",
        )
        .fillna(0, ["old_points", "points"])
    )
    changed = comparison.filter("points <> old_points OR mean <> old_mean").select(
        *_HOUR_KEY, "points", "mean", DAY_COLUMN
    )
    hourly_store.append(
        changed.filter("points > 0"), removed=changed.filter("points = 0")
    )
    renamed = comparison.withColumnsRenamed(
        {"points": "new_points", "mean": "new_mean"}
    )
    return renamed.drop(DAY_COLUMN)


def _load_store(archive: DataFrame, out: JobOutput) -> MergeOnReadTable:
    store = get_observation_store(out)
    if not store.is_loaded():
        store.append(_to_store_rows(archive, compute_task_count(archive)))
    return store


def _upsert_points(
    store: MergeOnReadTable, envelopes: DataFrame, out: JobOutput
) -> DataFrame:
    """Append new or changed points, and return all incoming points with their ``action``."""
    incoming = stage(
        _to_store_rows(accepted_readings(validate_envelopes(envelopes, out)))
    )
    # Corrections are rare, so filter the stored rows by key before joining their values.
    matched = _prefilter_store(store, incoming, POINT_KEY).join(
        incoming, POINT_KEY, "semi"
    )
    old_values = matched.select(*POINT_KEY, struct(*_VALUE_COLUMNS).alias("old"))
    merged = stage(
        incoming.join(old_values, POINT_KEY, "left").select(
            *incoming.columns,
            when(isnull("old"), "inserted").otherwise("updated").alias("action"),
            struct(*_VALUE_COLUMNS).eqNullSafe(col("old")).alias("is_stored"),
        )
    )
    store.append(merged.filter("NOT is_stored").select(incoming.columns))
    return merged


def _prefilter_store(
    store: MergeOnReadTable, lookup_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return the stored rows matching the keys in ``lookup_df``, plus a few false positives.

    All other rows are dropped before any shuffle. Partition pruning alone is not enough, since one
    late reading per day would select every partition.
    """
    key_filter = build_key_filter(lookup_df, keys)
    return store.read(lambda df: key_filter(prune_to_matching_days(df, lookup_df)))


def _to_store_rows(readings: DataFrame, num_tasks: int = 1) -> DataFrame:
    return with_day_partition(
        deduplicate_points(readings, num_tasks).select(*POINT_KEY, *_VALUE_COLUMNS),
        "instant",
    )
