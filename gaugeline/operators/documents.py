"""Build one document per accepted request, previewing the payloads that would be sent.

Documents are built directly from the request's array of readings, which preserves their order and
avoids a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, get, lit, transform, when, zip_with

from gaugeline.functions import payloads
from gaugeline.functions.payloads import build_struct
from gaugeline.functions.readings import thing_name
from gaugeline.functions.text import joined
from gaugeline.settings import (
    DATASTREAM,
    OBSERVATION,
    OBSERVED_PROPERTY,
    SENSOR,
    THING,
    Settings,
)

LIVE = "live"
PREVIEW = "preview"

# Entity kind for each field of a registration document's endpoints struct, in output order.
ENDPOINT_KINDS = {
    "things": THING,
    "sensors": SENSOR,
    "observed_properties": OBSERVED_PROPERTY,
    "datastreams": DATASTREAM,
    "observations": OBSERVATION,
}


def preview_documents(batches: DataFrame, settings: Settings) -> DataFrame:
    """Return each batch's normalised readings and their observation payloads."""
    return _flatten_document(
        batches, preview_document(settings, *_connector_and_base_url(settings))
    )


def registration_plan(batches: DataFrame, settings: Settings) -> DataFrame:
    """Return the entities that registering each batch would create, along with the endpoints."""
    return _flatten_document(
        batches, registration_document(settings, *_connector_and_base_url(settings))
    )


def preview_document(settings: Settings, connector: Column, base: Column) -> Column:
    """Build the preview struct for ``readings``. The connector name and URL may vary by row."""
    return build_struct(
        connector=connector,
        mode=_mode(base),
        observations_endpoint=joined(base, settings.observations_path),
        readings=transform(
            "readings", lambda reading: payloads.normalise_reading(reading.getField)
        ),
        payloads=transform(
            "readings",
            lambda reading: payloads.build_preview_observation(reading.getField),
        ),
    )


def registration_document(
    settings: Settings, connector: Column, base: Column
) -> Column:
    """Build a struct of the entities to register for the row's ``readings``.

    The Thing comes from the first reading. Every reading, including duplicates, produces a Sensor
    and a Datastream, while ObservedProperty entities are deduplicated in first-seen order.
    """
    first_reading = get("readings", 0)
    endpoints = {
        name: joined(base, settings.path(kind)) for name, kind in ENDPOINT_KINDS.items()
    }
    return build_struct(
        connector=connector,
        mode=_mode(base),
        thing=payloads.build_thing(
            thing_name(first_reading.getField), settings, connector
        ),
        sensors=transform(
            "readings",
            lambda reading: payloads.build_sensor(reading.getField, settings),
        ),
        observed_properties=transform(
            distinct_properties(), lambda key: payloads.observed_property(key, settings)
        ),
        datastreams=transform(
            "readings",
            lambda reading: payloads.build_planned_datastream(
                reading.getField, connector
            ),
        ),
        endpoints=build_struct(**endpoints),
    )


def fleet_registration_document(
    settings: Settings, connector: Column, base: Column
) -> Column:
    """Like ``registration_document``, but link each sensor to the Thing in its ``thing_name``."""

    def with_thing_name(datastream: Column, reading: Column) -> Column:
        return datastream.withField("thing_name", reading["thing_name"])

    document = registration_document(settings, connector, base)
    thing_names = array_distinct("readings.thing_name")
    things = transform(
        thing_names, lambda name: payloads.build_thing(name, settings, connector)
    )
    linked_datastreams = zip_with(document["datastreams"], "readings", with_thing_name)
    return (
        document.withField("datastreams", linked_datastreams)
        .withField("things", things)
        .dropFields("thing")
    )


def distinct_properties() -> Column:
    """Return the distinct observed properties of the row's ``readings`` in first-seen order."""
    return array_distinct("readings.observed_property")


def _connector_and_base_url(settings: Settings) -> tuple[Column, Column]:
    return lit(settings.connector_name), lit(settings.base).cast("string")


def _mode(base: Column) -> Column:
    return when(base.isNull(), PREVIEW).otherwise(LIVE)


def _flatten_document(batches: DataFrame, document: Column) -> DataFrame:
    return batches.select("batch_id", document.alias("document")).select(
        "batch_id", "document.*"
    )
