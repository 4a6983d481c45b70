"""Column expressions derived from the fields of a typed reading.

The ``get_field`` argument maps a field name to a column. Pass ``F.col`` for a DataFrame of
readings, or ``element.getField`` for a reading nested in an array.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gaugeline.functions.times import format_iso_time, to_utc_time

FieldGetter = Callable[[str], Column]

# Defaults for a reading's two optional fields.
DEFAULT_QUALITY = "good"
DEFAULT_THING_NAME = "Wastewater Treatment Demo"

# Composite key of a reading. Sorting by these columns gives submission order.
INPUT_ORDER = ["batch_id", "pos"]


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def has_finite_value(get_field: FieldGetter = col) -> Column:
    """Check whether the reading's value is finite and so can be serialised as a JSON number."""
    return is_finite(get_field("value"))


def quality_or_default(get_field: FieldGetter = col) -> Column:
    """Return the reading's quality flag, or the default if null."""
    return coalesce(get_field("quality"), lit(DEFAULT_QUALITY))


def thing_name(get_field: FieldGetter = col) -> Column:
    """Return the name of the monitored asset, or the default if null."""
    return coalesce(get_field("thing_name"), lit(DEFAULT_THING_NAME))


def measurement_time_utc(get_field: FieldGetter = col) -> Column:
    """Return the measurement timestamp in UTC."""
    return to_utc_time(get_field("event_time"), get_field("utc_offset"))


def phenomenon_time(get_field: FieldGetter = col) -> Column:
    """Format the measurement timestamp as ISO 8601, preserving its original UTC offset."""
    return format_iso_time(get_field("event_time"), get_field("utc_offset"))


def arrival_date() -> Column:
    """Return the UTC date on which the reading's batch was received."""
    return col("received_at").cast("date")
