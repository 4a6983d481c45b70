"""Find unlinked entities and misrouted observations caused by failed or repeated registrations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    inline,
    isnull,
    lit,
    nullif,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from gaugeline.functions.answers import is_success
from gaugeline.functions.evaluation import evaluate_once
from gaugeline.functions.payloads import build_struct
from gaugeline.functions.readings import INPUT_ORDER, has_finite_value
from gaugeline.functions.times import epoch_micros
from gaugeline.operators import entities, entity_ids
from gaugeline.operators.entity_ids import PARENT_ID_COLUMNS
from gaugeline.operators.registry import datastream_assignments, usable_mappings
from gaugeline.settings import DATASTREAM
from gaugeline.skew.as_of import MIN_TIMESTAMP, VersionIndex
from gaugeline.skew.bloom import build_key_filter
from gaugeline.skew.lookup import lookup
from gaugeline.skew.ranking import get_first_row_per_key, last_rows
from gaugeline.skew.series import MergeableAggregate, OrderedSeries
from gaugeline.workspace import stage

_POSITION_BUCKET_BITS = 4


def find_incomplete_registrations(
    readings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find sensors whose latest registration is missing a parent id or the Datastream id.

    Each row is the sensor's last reading in a registered batch, with that batch's ``thing_name``.
    It includes the parent ids assigned to the batch, and the Datastream id as ``old_id``. Missing
    or empty ids are null.
    """
    batches = responses.select("batch_id").distinct()
    registered = stage(
        lookup(entities.descriptions(readings), batches, ["batch_id"], ["pos"], "semi")
    )
    batch_things = stage(
        get_first_row_per_key(registered, ["batch_id"], ["pos"]).select(
            "batch_id", "thing_name"
        )
    )
    latest_readings = stage(
        last_rows(registered, ["sensor_id"], INPUT_ORDER).drop("thing_name")
    )
    sensors = stage(
        lookup(latest_readings, batch_things, ["batch_id"], ["pos"], "inner")
    )

    id_columns = {**PARENT_ID_COLUMNS, DATASTREAM: "old_id"}
    normalized_ids = {name: nullif(name, lit("")) for name in id_columns.values()}
    with_ids = entity_ids.with_batch_ids(sensors, responses, id_columns).withColumns(
        normalized_ids
    )
    return with_ids.filter(concat(*id_columns.values()).isNull())


def find_missing_parents(incomplete: DataFrame) -> DataFrame:
    """Return one row per parent ``kind`` and ``local_key`` whose id is missing for any sensor."""
    missing_parents = [
        when(
            isnull(name),
            build_struct(kind=kind, local_key=col(entities.LOCAL_KEYS[kind])),
        )
        for kind, name in PARENT_ID_COLUMNS.items()
    ]
    exploded = incomplete.select("*", inline(array_compact(array(*missing_parents))))
    return get_first_row_per_key(exploded, ["kind", "local_key"], INPUT_ORDER)


def fill_parent_ids(incomplete: DataFrame, parent_ids: DataFrame) -> DataFrame:
    """Fill null parent ids from a table with the ``known_ids`` schema, preserving logged ids."""
    id_columns = list(PARENT_ID_COLUMNS.values())
    with_logged_ids = incomplete.withColumn("logged", struct(*id_columns)).drop(
        *id_columns
    )
    filled_ids = {name: coalesce(col("logged")[name], name) for name in id_columns}
    return (
        entity_ids.with_known_parent_ids(with_logged_ids, parent_ids)
        .withColumns(filled_ids)
        .drop("logged")
    )


def position_bucket() -> Column:
    """Return a bucket number for each group of 16 consecutive positions in a batch.

    Adjacent readings in a batch are similar, so shuffling by bucket compresses far better than
    shuffling by reading. Unlike shuffling by batch, it also avoids skew from very large batches.
    """
    return shiftright("pos", _POSITION_BUCKET_BITS)


def find_misrouted_observations(
    readings: DataFrame, registry: DataFrame, responses: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Find finite readings that were delivered, but never to their sensor's current datastream.

    An accepted attempt is attributed to the datastream the sensor had just before it was sent.
    Each row has the current ``datastream_id`` and the sorted ``old_ids`` that received the reading.
    Only readings of sensors whose datastream has ever changed are joined with the attempts.
    """
    periods = stage(_datastream_periods(registry, responses))
    outdated = periods.filter("then_id <> datastream_id")
    remapped = stage(outdated.select("sensor_id", "datastream_id").distinct())
    finite_readings = readings.filter(has_finite_value())
    reading_keys = finite_readings.select(*INPUT_ORDER, "sensor_id")
    remapped_keys = stage(
        lookup(
            reading_keys,
            remapped.select("sensor_id"),
            ["sensor_id"],
            INPUT_ORDER,
            "semi",
        )
    )

    accepted = attempts.filter(is_success()).select(
        *INPUT_ORDER, "response_id", "sent_at"
    )
    matched_attempts = lookup(
        accepted, remapped_keys, INPUT_ORDER, ["response_id"], "inner"
    )
    posts = stage(matched_attempts.drop("response_id").distinct())
    valid_from = coalesce(epoch_micros(col("responded_at")), lit(MIN_TIMESTAMP))
    history = VersionIndex.of(
        periods.join(remapped, "sensor_id", "semi"), ["sensor_id"], valid_from
    )
    as_of_time = epoch_micros(col("sent_at")) - 1
    posts_with_period = history.attach(
        posts, as_of_time, "period", [*INPUT_ORDER, "sent_at"]
    )
    candidates = finite_readings.transform(build_key_filter(remapped, ["sensor_id"]))
    delivered = _with_datastream_ids(
        candidates, posts_with_period.filter("period IS NOT NULL")
    )
    return delivered.filter("NOT array_contains(old_ids, datastream_id)")


def _with_datastream_ids(
    readings: DataFrame, posts_with_period: DataFrame
) -> DataFrame:
    """Keep posted readings, adding ``datastream_id`` and ``old_ids`` from their posts' periods."""
    post_struct = struct("pos", "sensor_id", "period.datastream_id", "period.then_id")
    buckets = posts_with_period.groupBy("batch_id", position_bucket().alias("_stretch"))
    posts_by_bucket = buckets.agg(collect_set(post_struct).alias("_places"))

    def matches_reading(post: Column) -> Column:
        return (post["pos"] == col("pos")) & (post["sensor_id"] == col("sensor_id"))

    return (
        readings.withColumn("_stretch", position_bucket())
        .join(posts_by_bucket, ["batch_id", "_stretch"])
        .select(
            *readings.columns,
            evaluate_once(F.filter("_places", matches_reading)).alias("_own"),
        )
        .filter(size("_own") > 0)
        .withColumn("datastream_id", get("_own", 0)["datastream_id"])
        .withColumn("old_ids", sort_array("_own.then_id"))
        .drop("_own")
    )


def _datastream_periods(registry: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each sensor's ``then_id`` as of ``responded_at`` and its current ``datastream_id``."""
    # Registry ids have a null timestamp and response id, so they sort before ids from responses.
    assignments = usable_mappings(registry).unionByName(
        datastream_assignments(responses), allowMissingColumns=True
    )
    latest_response = F.max(struct("response_id", "datastream_id")).alias("answer")
    per_timestamp = stage(
        assignments.groupBy("sensor_id", "responded_at").agg(latest_response)
    )
    latest_agg = MergeableAggregate.max(col("answer"))
    series = OrderedSeries.of(per_timestamp, ["sensor_id"], ["responded_at"])
    return series.with_folds(
        running={"then": latest_agg}, whole={"now": latest_agg}
    ).rows.select(
        "sensor_id",
        "responded_at",
        col("then.datastream_id").alias("then_id"),
        "now.datastream_id",
    )
