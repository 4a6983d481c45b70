"""Validate input and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugeline.functions.readings import INPUT_ORDER, has_finite_value
from gaugeline.operators import validation
from gaugeline.operators.data_checks import with_violations
from gaugeline.operators.observations import preview_observations
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import DAY_COLUMN
from gaugeline.workspace import stage


def validate_envelopes(envelopes: DataFrame, out: JobOutput) -> DataFrame:
    """Parse the requests once, log the invalid ones in ``rejected_envelopes`` and return them all.

    Requests already quarantined in the same directory by another job or run are not logged again.
    """
    validated = stage(validation.check_envelopes(envelopes))
    out.log("rejected_envelopes").append_new(
        validation.rejected_envelopes(validated), ["batch_id"]
    )
    return validated


def land_readings(envelopes: DataFrame, out: JobOutput) -> DataFrame:
    """Append valid readings to ``readings`` and everything else to ``rejected_elements``.

    Unlike the ingest jobs, this keeps the valid readings of an invalid batch.
    """
    readings_table = out.log("readings")
    validated = stage(validation.check_envelopes(envelopes))
    out.log("rejected_elements").append_new(
        validation.rejected_elements(validated), INPUT_ORDER
    )
    readings_table.append_new(validation.valid_readings(validated), INPUT_ORDER)
    return readings_table.read()


def publish_observations(readings: DataFrame, out: JobOutput) -> DataFrame:
    """Append each reading to ``observations``, partitioned by day, or ``non_finite_readings``."""
    out.log("non_finite_readings").append_new(
        readings.filter(~has_finite_value()), INPUT_ORDER
    )
    observations = out.log("observations", by=DAY_COLUMN)
    observations.append_new(preview_observations(readings), INPUT_ORDER)
    return observations.read()


def check_units_and_ranges(
    readings: DataFrame, unit_rules: DataFrame, out: JobOutput
) -> DataFrame:
    """Write each reading to ``checked_readings`` or ``violating_readings``; return the latter."""
    flagged = with_violations(readings, unit_rules)
    out.publish(
        "checked_readings", flagged.filter("violation IS NULL").select(readings.columns)
    )
    return out.publish("violating_readings", flagged.filter("violation IS NOT NULL"))
