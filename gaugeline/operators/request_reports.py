"""Acceptance and payload profiling reports for bridge requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, size, when

from gaugeline.functions.json_values import json_type
from gaugeline.functions.readings import arrival_date
from gaugeline.operators.validation import FIELD_TYPES, is_sound, read_readings


def bridge_acceptance_report(validated: DataFrame) -> DataFrame:
    """Count validation results per bridge and day.

    ``lost_readings`` counts valid readings rejected because their batch contained an invalid one.
    """
    is_valid = col("valid")
    is_malformed = col("readings").isNull()
    is_rejected = ~is_valid & ~is_malformed
    reading_count = size("readings")
    valid_count = size(F.filter("readings", is_sound))
    return validated.groupBy("bridge_id", arrival_date().alias("utc_day")).agg(
        count("*").alias("requests"),
        count_if(is_valid).alias("accepted"),
        count_if(is_malformed).alias("malformed"),
        count_if(is_rejected).alias("rejected"),
        F.sum(when(is_valid, reading_count).otherwise(0)).alias("accepted_readings"),
        F.sum(when(is_rejected, reading_count - valid_count).otherwise(0)).alias(
            "invalid_readings"
        ),
        F.sum(when(is_rejected, valid_count).otherwise(0)).alias("lost_readings"),
    )


def payload_field_profile(envelopes: DataFrame) -> DataFrame:
    """Count each top-level reading field by JSON type, including fields not in the schema."""
    fields = explode(col("reading").try_cast("map<string,variant>")).alias(
        "field", "member"
    )
    # Each request is a single input row, so partial aggregation reduces rows before the shuffle.
    per_request = (
        read_readings(envelopes)
        .select("batch_id", "bridge_id", "received_at", fields)
        .groupBy(
            "field",
            json_type(col("member")).alias("json_type"),
            "bridge_id",
            "batch_id",
        )
        .agg(count("*").alias("occurrences"), F.min("received_at").alias("first_seen"))
    )
    per_bridge = per_request.groupBy("field", "json_type", "bridge_id").agg(
        F.sum("occurrences").alias("occurrences"),
        count("*").alias("requests"),
        F.min("first_seen").alias("first_seen"),
    )
    return per_bridge.groupBy("field", "json_type").agg(
        col("field").isin(list(FIELD_TYPES)).alias("known"),
        F.sum("occurrences").alias("occurrences"),
        F.sum("requests").alias("requests"),
        count("*").alias("bridges"),
        F.min("first_seen").alias("first_seen"),
    )
