"""Plans that process raw bridge requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, to_json, transform

from gaugeline.functions.json_values import json_type
from gaugeline.jobs import ingest, screening
from gaugeline.operators import request_reports, validation
from gaugeline.operators.documents import ENDPOINT_KINDS
from gaugeline.settings import Settings
from gaugeline.sinks import rehearsal
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.transport import Transport
from gaugeline.sources.request_files import read_request_lines
from gaugeline.sources.tables import Tables, create_stream_reader
from gaugeline.streaming.imports import import_request_lines


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw, unvalidated elements of every well-formed request."""
    elements = validation.read_readings(Tables(spark, folder).envelopes)
    element = col("reading")
    return elements.withColumns(
        {"reading": to_json(element), "json_type": json_type(element)}
    )


def validate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each element of every well-formed request and flag whether its batch is accepted."""
    return validation.validate_readings(
        validation.check_envelopes(Tables(spark, folder).envelopes)
    )


def accepted_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return typed readings from fully valid requests, with defaults applied."""
    return validation.accepted_readings(
        validation.check_envelopes(Tables(spark, folder).envelopes)
    )


def reading_rejects(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Report validation errors by request, position and field for bridge owners."""
    validated = validation.check_envelopes(Tables(spark, folder).envelopes)
    return JobOutput.at(spark, out).publish(
        "rejects", validation.reading_rejects(validated)
    )


def land_readings(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store every valid reading as a typed row and quarantine only the invalid elements."""
    return screening.land_readings(
        Tables(spark, folder).envelopes, JobOutput.at(spark, out)
    )


def import_request_files(
    spark: SparkSession, folder: str, out: str | None = None, every: str | None = None
) -> DataFrame:
    """Import line-delimited request files, assign stable IDs and land the accepted readings."""
    output = JobOutput.at(spark, out)
    lines = read_request_lines(create_stream_reader(spark), folder)
    import_request_lines(lines, output, every).awaitTermination()
    return output.log("verdicts").read()


def ingest_preview(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the observations that each valid request would produce, without sending them."""
    return ingest.ingest_preview(
        Tables(spark, folder).envelopes, JobOutput.at(spark, out), settings
    )


def registration_preview(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = rehearsal.DRY_RUN_SETTINGS,
) -> DataFrame:
    """Write the entities that each valid request would register, with their endpoints."""

    def flatten_unit(datastream: Column) -> Column:
        unit = datastream["unitOfMeasurement"]["symbol"]
        return datastream.dropFields("unitOfMeasurement", "properties").withField(
            "unit", unit
        )

    envelopes = Tables(spark, folder).envelopes
    return ingest.registration_preview(
        envelopes, JobOutput.at(spark, out), settings
    ).select(
        "batch_id",
        "mode",
        col("thing.name").alias("thing_name"),
        "sensors",
        "observed_properties",
        transform("datastreams", flatten_unit).alias("datastreams"),
        array(*[f"endpoints.{name}" for name in ENDPOINT_KINDS]).alias("endpoints"),
    )


def dry_run(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return a reason and a preview for each request whose bridge settings prevent delivery."""
    tables = Tables(spark, folder)
    output = JobOutput.at(spark, out)
    return ingest.dry_run(tables.envelopes, tables.connector_settings, output, settings)


def route_and_dry_run(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Identify requests whose bridge settings allow live delivery, and dry-run the rest."""
    tables = Tables(spark, folder)
    return ingest.route_and_dry_run(
        tables.envelopes, tables.connector_settings, JobOutput.at(spark, out), settings
    )


def ingest_and_deliver(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Validate requests, post their mapped readings and return the results for each request."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    responses = ingest.ingest_and_deliver(
        tables.envelopes, tables.registry, JobOutput.at(spark, out), settings, transport
    )
    return responses.drop("endpoint")


def register_entities(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    settings: Settings = Settings(),
    transport: Transport | None = None,
) -> DataFrame:
    """Validate requests, register each one independently and return its assigned entity IDs."""
    tables = Tables(spark, folder)
    transport = transport or rehearsal.select_transport(settings)
    return ingest.ingest_and_register(
        tables.envelopes, tables.registry, JobOutput.at(spark, out), settings, transport
    )


def bridge_acceptance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected requests and the valid readings they contained, per bridge and day."""
    validated = validation.check_envelopes(Tables(spark, folder).envelopes)
    return request_reports.bridge_acceptance_report(validated)


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the keys and JSON types in bridge payloads, including ignored fields."""
    return request_reports.payload_field_profile(Tables(spark, folder).envelopes)
