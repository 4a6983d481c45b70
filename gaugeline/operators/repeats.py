"""Detect duplicate readings and duplicate batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    explode,
    expr,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from gaugeline.functions.payloads import SENSOR_FIELDS
from gaugeline.functions.readings import (
    INPUT_ORDER,
    has_finite_value,
    measurement_time_utc,
    quality_or_default,
    thing_name,
)
from gaugeline.functions.times import seconds_between
from gaugeline.operators.points import POINT_KEY
from gaugeline.skew.lookup import lookup
from gaugeline.skew.series import OrderedSeries
from gaugeline.workspace import stage


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Summarize duplicate readings per sensor and timestamp, flagging conflicting values."""
    timestamped = readings.withColumn("instant", measurement_time_utc())
    # Find duplicate keys with a plain count so the expensive distinct counts run only on those.
    duplicate_keys = (
        timestamped.groupBy(*POINT_KEY).count().filter("count > 1").select(POINT_KEY)
    )
    finite_position = when(has_finite_value(), struct(*INPUT_ORDER))
    return (
        lookup(timestamped, duplicate_keys, POINT_KEY, INPUT_ORDER, "semi")
        .groupBy(*POINT_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("batch_id").alias("batches"),
            count_distinct("value").alias("distinct_values"),
            (count_distinct("value") > 1).alias("conflict"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            max_by("value", finite_position).alias("kept_value"),
        )
    )


def repeated_batches(readings: DataFrame) -> DataFrame:
    """Find batches that contain the same readings, in the same order, as an earlier batch.

    A fingerprint identifies each batch's candidate original, which is then verified row by row.
    Batches that fail verification may still duplicate each other, so the process repeats on them.
    """
    entries = readings.select(
        *INPUT_ORDER, "received_at", _content_struct().alias("content")
    )
    unmatched = stage(_fingerprint_batches(entries))
    confirmed = []
    while not confirmed or not unmatched.isEmpty():
        compared = stage(
            _compare_with_original(stage(_with_candidate_original(unmatched)), entries)
        )
        confirmed.append(compared.filter("agrees"))
        unmatched = compared.filter("NOT agrees").select(unmatched.columns)
    duplicates = reduce(DataFrame.union, confirmed)
    return (
        OrderedSeries.of(duplicates, ["original_batch_id"], ["batch_id"])
        .numbered("copy_no")
        .rows.select(
            "batch_id",
            "original_batch_id",
            "copy_no",
            "readings",
            seconds_between(col("original_at"), col("received_at")).alias("delay_s"),
        )
    )


def _content_struct() -> Column:
    defaults = [quality_or_default().alias("quality"), thing_name().alias("thing_name")]
    return struct(*SENSOR_FIELDS, "value", "event_time", "utc_offset", *defaults)


def _entry_hash() -> Column:
    """Hash the content with its rank so a commutative aggregate still reflects entry order."""
    return xxhash64("content", "rank")


def _rank_within_batch(entries: DataFrame) -> DataFrame:
    return OrderedSeries.of(entries, ["batch_id"], ["pos"]).numbered("rank").rows


def _fingerprint_batches(entries: DataFrame) -> DataFrame:
    hashed = entries.withColumn("content", xxhash64("content"))
    return (
        _rank_within_batch(hashed)
        .groupBy("batch_id")
        .agg(
            count("*").alias("readings"),
            F.min("received_at").alias("received_at"),
            bit_xor(_entry_hash()).alias("fingerprint"),
        )
    )


def _with_candidate_original(batches: DataFrame) -> DataFrame:
    join_keys = ["readings", "fingerprint"]
    originals = batches.groupBy(join_keys).agg(
        F.min("batch_id").alias("original_batch_id"),
        min_by("received_at", "batch_id").alias("original_at"),
    )
    return lookup(batches, originals, join_keys, ["batch_id"]).filter(
        "batch_id > original_batch_id"
    )


def _compare_with_original(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``agrees``, which is true if the candidate matches its original at every rank."""
    pairs = candidates.select("batch_id", "original_batch_id")
    batch_ids = pairs.select(explode(array("*")).alias("batch_id")).distinct()
    ranked = stage(
        _rank_within_batch(lookup(entries, batch_ids, ["batch_id"], ["pos"], "semi"))
    )
    candidate_entries = lookup(ranked, pairs, ["batch_id"], ["pos"], "inner")
    original_entries = ranked.selectExpr(
        "batch_id AS original_batch_id", "rank", "content AS original"
    )
    match_results = (
        lookup(
            candidate_entries,
            original_entries,
            ["original_batch_id", "rank"],
            ["batch_id"],
            "inner",
        )
        .groupBy("batch_id")
        .agg(expr("bool_and(content = original)").alias("agrees"))
    )
    return candidates.join(match_results, "batch_id")
