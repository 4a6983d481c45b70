"""Build observation and entity payloads for previews and server requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, struct, to_json, transform

from gaugeline.functions.readings import (
    FieldGetter,
    phenomenon_time,
    quality_or_default,
    thing_name,
)
from gaugeline.functions.text import display_name, joined
from gaugeline.settings import DATASTREAM, OBSERVED_PROPERTY, SENSOR, THING, Settings

# Constants defined by the server's data model.
ID_FIELD = "@iot.id"
OBSERVATION_TYPE = "OM_Measurement"
SENSOR_ENCODING = "application/json"

SENSOR_FIELDS = ["sensor_id", "sensor_name", "observed_property", "unit"]


def build_struct(**fields: Column | str) -> Column:
    """Build a struct from columns and string literals, preserving argument order."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])


def to_json_body(payload: Column) -> Column:
    """Serialise a struct to JSON, including null fields."""
    return to_json(payload, {"ignoreNullFields": "false"})


def build_entity_ref(entity_id: Column) -> Column:
    """Build a reference to an entity on the server."""
    return struct(entity_id.alias(ID_FIELD))


def get_sensor_fields(get_field: FieldGetter = col) -> dict[str, Column]:
    """Return a reading's sensor metadata fields."""
    return {name: get_field(name) for name in SENSOR_FIELDS}


def get_measurement_fields(get_field: FieldGetter = col) -> dict[str, Column]:
    """Return the fields common to all observation formats."""
    return {
        "phenomenonTime": phenomenon_time(get_field),
        "result": get_field("value"),
        "resultQuality": quality_or_default(get_field),
    }


def normalise_reading(get_field: FieldGetter = col) -> Column:
    """Convert a reading to the format bridges send, with defaults and a canonical timestamp."""
    return build_struct(
        **get_sensor_fields(get_field),
        value=get_field("value"),
        timestamp=phenomenon_time(get_field),
        quality=quality_or_default(get_field),
        thing_name=thing_name(get_field),
    )


def build_preview_parameters(get_field: FieldGetter = col) -> Column:
    """Build the parameters of a preview observation, including the asset name."""
    return build_struct(
        **get_sensor_fields(get_field), thing_name=thing_name(get_field)
    )


def build_preview_observation(get_field: FieldGetter = col) -> Column:
    """Build a preview observation, which has no Datastream reference."""
    return build_struct(
        **get_measurement_fields(get_field),
        parameters=build_preview_parameters(get_field),
    )


def build_live_observation(get_field: FieldGetter = col) -> Column:
    """Build the observation POST payload for a reading that has a ``datastream_id``."""
    return build_struct(
        **get_measurement_fields(get_field),
        **{DATASTREAM: build_entity_ref(get_field("datastream_id"))},
        parameters=build_struct(**get_sensor_fields(get_field)),
    )


def build_bulk_observations() -> Column:
    """Build one data array for the row's ``datastream_id`` from the measurements in ``entries``."""
    field_names = list(get_measurement_fields())

    def to_value_array(entry: Column) -> Column:
        return array(*[entry[name].cast("variant") for name in field_names])

    data_array = build_struct(
        **{DATASTREAM: build_entity_ref(col("datastream_id"))},
        components=lit(field_names),
        dataArray=transform("entries", to_value_array),
    )
    return array(data_array)


def build_thing(name: Column, settings: Settings, connector: Column | str) -> Column:
    """Build the Thing payload for a monitored asset."""
    return build_struct(
        name=name,
        description=settings.thing_description,
        properties=build_struct(project=settings.project, connector=connector),
    )


def build_sensor(get_field: FieldGetter, settings: Settings) -> Column:
    """Build a reading's Sensor payload, with the local key ``sensor_id`` as the first field."""
    return build_struct(
        sensor_id=get_field("sensor_id"),
        name=get_field("sensor_name"),
        description=joined(
            get_field("observed_property"), settings.sensor_description_suffix
        ),
        encodingType=SENSOR_ENCODING,
        metadata=joined(settings.sensor_link_prefix, get_field("sensor_id")),
    )


def observed_property(key: Column, settings: Settings) -> Column:
    """Build an ObservedProperty payload, with the local ``key`` as the first field."""
    return build_struct(
        key=key,
        name=display_name(key),
        definition=joined(settings.property_link_prefix, key),
        description=joined("Observed property for ", key, " values"),
    )


def get_datastream_fields(
    get_field: FieldGetter, connector: Column | str
) -> dict[str, Column]:
    """Return a Datastream's own fields, excluding references to its parent entities."""
    unit = get_field("unit")
    return {
        "name": joined(get_field("sensor_name"), " Datastream"),
        "description": joined("Datastream for ", get_field("sensor_name")),
        "observationType": lit(OBSERVATION_TYPE),
        "unitOfMeasurement": build_struct(name=unit, symbol=unit, definition=unit),
        "properties": build_struct(
            sensor_id=get_field("sensor_id"), unit=unit, connector=connector
        ),
    }


def build_planned_datastream(get_field: FieldGetter, connector: Column | str) -> Column:
    """Build a Datastream that references its parents by local key rather than server id."""
    return build_struct(
        sensor_id=get_field("sensor_id"),
        sensor_name=get_field("sensor_name"),
        observed_property_key=get_field("observed_property"),
        **get_datastream_fields(get_field, connector),
    )


def build_linked_datastream(get_field: FieldGetter, connector: Column | str) -> Column:
    """Build the Datastream POST payload for a reading whose parents' server ids are resolved."""
    parent_refs = {
        THING: build_entity_ref(get_field("thing_id")),
        SENSOR: build_entity_ref(get_field("sensor_ref")),
        OBSERVED_PROPERTY: build_entity_ref(get_field("property_ref")),
    }
    return build_struct(**get_datastream_fields(get_field, connector), **parent_refs)
