"""Readings waiting for settings, partitioned so that a deployment reads only what it can affect.

The ``backlog`` table stores the readings, partitioned by bridge bucket and arrival day. The small
``waiting_sensors`` table tracks the arrival time of each sensor's oldest waiting reading, and gets
a new row only when that changes. It drives partition pruning, so older partitions whose readings
have all been released are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, pmod, to_date, unix_date

from gaugeline.functions.readings import INPUT_ORDER
from gaugeline.operators import releases
from gaugeline.operators.releases import SENSOR_KEY
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import ChangeLog
from gaugeline.skew.lookup import lookup
from gaugeline.sources import schemas
from gaugeline.streaming.runner import ensure_log
from gaugeline.workspace import stage

# Changing this value breaks the partition layout of existing output folders.
_NUM_BRIDGE_BUCKETS = 32
_PARTITION_COLUMN = "shelf"

_SENSORS_SCHEMA = "bridge_id BIGINT, sensor_id STRING, waiting_since TIMESTAMP_NTZ"


class Backlog:
    """Waiting readings in an output folder. Only that folder's stream may call ``update``."""

    def __init__(self, out: JobOutput) -> None:
        # Including the sensor in the key lets other sensors be filtered out before deduplication.
        self._readings = out.changes(
            "backlog", [*SENSOR_KEY, *INPUT_ORDER], _PARTITION_COLUMN
        )
        self._sensors = ChangeLog(
            ensure_log(out, "waiting_sensors", _SENSORS_SCHEMA), SENSOR_KEY
        )

    def sensors(self, before_run: int | None = None) -> DataFrame:
        """Return each bridge's waiting sensors with ``waiting_since``, now or before a given run."""
        return self._sensors.read(before=before_run).filter("waiting_since IS NOT NULL")

    def readings(self) -> DataFrame:
        """Return the currently waiting readings with all columns and their ``held_for`` reason."""
        return self._readings_of(self.sensors())

    def affected_by(self, deployments: DataFrame, run_id: int) -> DataFrame:
        """Return a superset of the readings waiting before the run that ``deployments`` affect."""
        return self._readings_of(
            releases.find_affected_waiting_sensors(self.sensors(run_id), deployments),
            run_id,
        )

    def update(self, scheduled_df: DataFrame, run_id: int) -> None:
        """Upsert readings that are newly held or held for a new reason, and delete released ones."""
        partition_key = concat_ws("_", _bridge_bucket(), _epoch_day("received_at"))
        changes_df = (
            releases.filter_status_changes(scheduled_df)
            .withColumn(_PARTITION_COLUMN, partition_key)
            .hint("rebalance", _PARTITION_COLUMN)
        )
        held_df = changes_df.filter("released_at IS NULL")
        released_df = changes_df.filter(
            "released_at IS NOT NULL AND was_held_for IS NOT NULL"
        )
        self._readings.complete_run(
            held_df.select(*schemas.columns("readings"), "held_for", _PARTITION_COLUMN),
            run_id,
            removed=released_df.select(*SENSOR_KEY, *INPUT_ORDER, _PARTITION_COLUMN),
        )
        self._sensors.complete_run(
            releases.compute_waiting_updates(self.sensors(run_id), scheduled_df), run_id
        )

    def _readings_of(
        self, sensors: DataFrame, before_run: int | None = None
    ) -> DataFrame:
        """Read the sensors' waiting readings from each bucket's earliest ``waiting_since`` day on."""
        staged_sensors = stage(sensors)
        bucket_starts = staged_sensors.groupBy(_bridge_bucket()).agg(
            F.min(_epoch_day("waiting_since"))
        )
        first_day_by_bucket = dict(bucket_starts.collect())

        def should_read(partition: str) -> bool:
            bucket, day = map(int, partition.split("_"))
            return bucket in first_day_by_bucket and day >= first_day_by_bucket[bucket]

        partitions = list(filter(should_read, self._readings.log.periods()))
        held_df = self._readings.read(partitions, before_run).drop(_PARTITION_COLUMN)
        return lookup(held_df, staged_sensors, SENSOR_KEY, INPUT_ORDER, "semi")


def _bridge_bucket() -> Column:
    return pmod(F.hash("bridge_id"), lit(_NUM_BRIDGE_BUCKETS))


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(to_date(timestamp_col))
