"""Report the delivery outcome of each reading from the log of POST attempts.

Attempts are aggregated to one row per reading before they are joined to the readings, so neither
a frequently retried reading nor a high-volume sensor can skew the join. Both sides grow with the
archive, so a merge hint prevents a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    from_json,
    inline,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from gaugeline.functions.answers import truncate_body, is_success, parse_location_id
from gaugeline.functions.readings import INPUT_ORDER, has_finite_value
from gaugeline.operators.observations import UNMAPPED_MESSAGE, resolve_datastreams
from gaugeline.skew.task_sizes import reduce_by_key, compute_task_count

SENT = "sent"
UNMAPPED = "unmapped"
UNSENT = "unsent"

_RESPONSE_COLUMNS = ["status_code", "body", "transport_error"]


def last_attempt_value(value: Column | str) -> Column:
    """Return an aggregate that selects ``value`` from a group's latest attempt, even if null."""
    return max_by(value, "response_id")


def delivery_log(
    readings: DataFrame, registry: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Return exactly one row per reading: its latest attempt's outcome, or why it was not sent."""
    resolved_readings = resolve_datastreams(readings, registry, "left")
    num_tasks = compute_task_count(readings, attempts)
    if num_tasks > 1:
        resolved_readings = resolved_readings.repartition(num_tasks, *INPUT_ORDER)
    responses = attempts.withColumn("body", truncate_body()).select(
        *INPUT_ORDER, "response_id", *_RESPONSE_COLUMNS
    )
    latest_responses = reduce_by_key(
        responses, INPUT_ORDER, _get_latest_responses, num_tasks
    )
    latest_responses = latest_responses.select(
        *INPUT_ORDER, lit(SENT).alias("outcome"), *_RESPONSE_COLUMNS
    )
    not_sent_reason = when(col("datastream_id").isNull(), UNMAPPED).otherwise(UNSENT)
    outcome = coalesce("outcome", not_sent_reason)
    message = when(outcome == UNMAPPED, UNMAPPED_MESSAGE).otherwise(
        col("transport_error")
    )
    return resolved_readings.join(
        latest_responses.hint("merge"), INPUT_ORDER, "left"
    ).select(
        *INPUT_ORDER,
        "sensor_id",
        "datastream_id",
        outcome.alias("outcome"),
        "status_code",
        is_success().alias("ok"),
        "body",
        message.alias("message"),
    )


def delivery_summary(log: DataFrame) -> DataFrame:
    """Count the outcomes in a delivery log per batch. ``sent`` includes failed POSTs."""
    failed_position = when((col("outcome") == SENT) & ~col("ok"), col("pos"))
    return log.groupBy("batch_id").agg(
        count("*").alias("readings"),
        *_outcome_counts(),
        count_if(col("outcome") == UNSENT).alias("unsent"),
        sort_array(collect_list(failed_position)).alias("failed_positions"),
    )


def build_request_responses(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Add delivery counts and per-reading ``results`` to each request.

    Requests with no log rows get zero counts and an empty array. There is one result per reading
    in the request body, so the array fits in a single row just as the body did.
    """
    result = struct(
        "sensor_id", "datastream_id", "status_code", "ok", "body", "message"
    )
    sorted_results = sort_array(collect_list(struct("pos", result.alias("result"))))
    totals = log.groupBy("batch_id").agg(
        *_outcome_counts(), sorted_results["result"].alias("results")
    )
    return (
        requests.join(totals, "batch_id", "left")
        .fillna(0, ["sent", "succeeded", "unmapped"])
        .withColumn("results", coalesce("results", array()))
    )


def attempts_per_reading(attempts: DataFrame) -> DataFrame:
    """Deduplicate the attempt log and aggregate it to one row per attempted reading."""
    columns = ["response_id", *INPUT_ORDER, "sensor_id", "sent_at", "status_code"]
    return (
        attempts.select(columns)
        .distinct()
        .groupBy(*INPUT_ORDER)
        .agg(
            count("*").alias("attempts"),
            count_if(is_success()).alias("ok_attempts"),
            F.max("sent_at").alias("last_sent_at"),
            last_attempt_value("status_code").alias("last_status"),
            last_attempt_value("sensor_id").alias("last_sensor_id"),
        )
    )


def find_undelivered_readings(attempts: DataFrame) -> DataFrame:
    """Return the ``attempts_per_reading`` rows for readings whose attempts all failed."""
    delivered_keys = (
        attempts.filter(is_success()).select(INPUT_ORDER).distinct().hint("merge")
    )
    return attempts_per_reading(attempts.filter(~is_success())).join(
        delivered_keys, INPUT_ORDER, "anti"
    )


def bulk_outcomes(answers: DataFrame) -> DataFrame:
    """Explode bulk responses into one row per reading, with its assigned ``observation_id``.

    The server responds to a bulk request with an array holding a link or ``error`` for each entry.
    """
    links = when(is_success(), from_json("response_text", "array<string>"))
    member_links = inline(arrays_zip("members", coalesce(links, array()).alias("link")))
    observation_id = parse_location_id(col("link"))
    return (
        answers.select("datastream_id", "status_code", member_links)
        .filter("members IS NOT NULL")
        .select(
            "members.*",
            "datastream_id",
            "status_code",
            observation_id.alias("observation_id"),
            observation_id.isNotNull().alias("ok"),
        )
    )


def delivery_reconciliation(
    readings: DataFrame, registry: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Find readings that were not delivered exactly once, and attempts that match no reading."""
    is_deliverable = col("datastream_id").isNotNull() & has_finite_value()
    archived_readings = resolve_datastreams(readings, registry, "left").select(
        *INPUT_ORDER, "sensor_id", is_deliverable.alias("is_due")
    )
    finding = (
        when(col("is_due").isNull(), "orphan")
        .when(col("is_due") & col("attempts").isNull(), "never_sent")
        .when(col("ok_attempts") == 0, "undelivered")
        .when(col("ok_attempts") > 1, "duplicated")
    )
    return (
        archived_readings.join(attempts_per_reading(attempts), INPUT_ORDER, "full")
        .select(
            *INPUT_ORDER,
            coalesce("sensor_id", "last_sensor_id").alias("sensor_id"),
            finding.alias("finding"),
            "attempts",
            "ok_attempts",
            "last_sent_at",
        )
        .filter("finding IS NOT NULL")
        .fillna(0, ["attempts", "ok_attempts"])
    )


def _get_latest_responses(answers: DataFrame) -> DataFrame:
    latest_values = [last_attempt_value(name).alias(name) for name in _RESPONSE_COLUMNS]
    return answers.groupBy(*INPUT_ORDER).agg(
        *latest_values, F.max("response_id").alias("response_id")
    )


def _outcome_counts() -> list[Column]:
    return [
        count_if(col("outcome") == SENT).alias("sent"),
        count_if("ok").alias("succeeded"),
        count_if(col("outcome") == UNMAPPED).alias("unmapped"),
    ]
