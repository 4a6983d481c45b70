"""Alerts for out-of-range values, throttled by a quiet period after each alert."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    collect_list,
    desc,
    element_at,
    floor,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.payloads import build_struct
from gaugeline.functions.readings import INPUT_ORDER, has_finite_value
from gaugeline.functions.times import to_micros, micros_between
from gaugeline.operators.points import breached_limit, breached_side, with_unit_rules
from gaugeline.sinks.output import JobOutput
from gaugeline.sinks.tables import ChangeLog
from gaugeline.skew.lookup import lookup
from gaugeline.skew.ranking import get_first_row_per_key, top_rows
from gaugeline.streaming.runner import MicroBatch, for_each_batch
from gaugeline.workspace import cached, stage

QUIET_PERIOD = timedelta(hours=6)
BREACHES_PER_PERIOD = 1_000

_ALERT_KEY = ["received_at", "sensor_id"]
_ARRIVAL_ORDER = ["received_at", *INPUT_ORDER]
_DETAIL_COLUMNS = ["value", "unit", "side", "limit_value"]


def alerts_table(out: JobOutput) -> ChangeLog:
    """Return the ``alerts`` change log."""
    return out.changes("alerts", _ALERT_KEY)


def stream_range_alerts(
    readings: DataFrame,
    unit_rules: DataFrame,
    out: JobOutput,
    trigger_interval: str | None = None,
    quiet_period: timedelta = QUIET_PERIOD,
) -> StreamingQuery:
    """Append to ``alerts`` each breach at least ``quiet_period`` after its sensor's last alert.

    The stream must arrive in ``received_at`` order. A breach in a later micro-batch supersedes an
    alert if it has the same ``received_at`` but precedes the alert in input order.
    """
    alerts = alerts_table(out)
    state_table = out.snapshot("last_alerts")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with_rules = with_unit_rules(batch_df, unit_rules, "inner")
        flagged_df = with_rules.withColumns(
            {"side": breached_side(), "limit_value": breached_limit()}
        )
        breaches = flagged_df.filter("side IS NOT NULL").select(
            "sensor_id", *_ARRIVAL_ORDER, *_DETAIL_COLUMNS
        )
        if batch.number:
            previous_alerts = state_table.read(batch.number - 1)
            last_alert_times = previous_alerts.select(
                "sensor_id", col("received_at").alias("last_alert")
            )
            new_alerts = select_alerts(
                breaches, last_alert_times, quiet_period
            ).unionByName(_find_superseding_breaches(breaches, previous_alerts))
        else:
            new_alerts = select_alerts(breaches, None, quiet_period)
            previous_alerts = new_alerts.select("sensor_id", *_ARRIVAL_ORDER).limit(0)
        alerts.complete_run(new_alerts, batch.number)
        combined_alerts = (
            alerts.log.read_run(batch.number)
            .select(previous_alerts.columns)
            .union(previous_alerts)
        )
        latest_alerts = top_rows(
            combined_alerts,
            ["sensor_id"],
            [desc("received_at"), *INPUT_ORDER],
            1,
            "rank",
        )
        state_table.replace(latest_alerts.drop("rank"), batch.number)

    required_cols = ["sensor_id", *_ARRIVAL_ORDER, "observed_property", "unit", "value"]
    finite_readings = readings.filter(has_finite_value()).select(required_cols)
    return for_each_batch(
        finite_readings, out, "alerts", process_batch, trigger_interval
    )


def select_alerts(
    breaches: DataFrame,
    last_alerts: DataFrame | None,
    quiet_period: timedelta = QUIET_PERIOD,
    max_per_period: int = BREACHES_PER_PERIOD,
) -> DataFrame:
    """Return the breaches that trigger an alert, given each sensor's prior ``last_alert`` time.

    Each alert depends on the previous one, but a busy sensor's breaches must not all go to one
    task. Its alerts are roughly one quiet period apart, so each pass scans only the first
    ``max_per_period`` breaches of each period after the last alert. If those are not enough to
    resolve a period, the scan stops and the next pass resumes from the last alert found.
    """
    alert_dfs = []
    with cached(breaches):
        if last_alerts is None:
            candidates = breaches.withColumn(
                "last_alert", lit(None).cast("timestamp_ntz")
            )
        else:
            candidates = lookup(breaches, last_alerts, ["sensor_id"], INPUT_ORDER)
        while True:
            scan_results = stage(
                _scan_breaches(candidates, quiet_period, max_per_period)
            )
            alert_dfs.append(scan_results.select("sensor_id", inline("alerts")))
            incomplete_scans = scan_results.filter("has_stopped")
            if incomplete_scans.isEmpty():
                break
            last_alert = _last_alert_field(col("alerts"), "received_at")
            resume_points = incomplete_scans.select(
                "sensor_id", last_alert.alias("last_alert")
            )
            candidates = lookup(
                breaches, resume_points, ["sensor_id"], INPUT_ORDER, "inner"
            )
    alerts = reduce(DataFrame.unionByName, alert_dfs)
    return alerts.select(*INPUT_ORDER, "sensor_id", "received_at", *_DETAIL_COLUMNS)


def _find_superseding_breaches(
    breaches: DataFrame, last_alerts: DataFrame
) -> DataFrame:
    """Return each sensor's first breach received with its last alert but earlier in input order."""
    alert_positions = last_alerts.select(
        *_ALERT_KEY, struct(*INPUT_ORDER).alias("holder")
    )
    tied_breaches = lookup(breaches, alert_positions, _ALERT_KEY, INPUT_ORDER, "inner")
    earlier_breaches = tied_breaches.filter(struct(*INPUT_ORDER) < col("holder")).drop(
        "holder"
    )
    return get_first_row_per_key(earlier_breaches, _ALERT_KEY, INPUT_ORDER)


def _scan_breaches(
    candidates: DataFrame, quiet_period: timedelta, max_per_period: int
) -> DataFrame:
    """Return confirmed ``alerts`` per sensor, with ``has_stopped`` set if the scan ended early."""

    def update_state(state: Column, breach: Column) -> Column:
        alerts = state["alerts"]
        has_stopped = state["has_stopped"]
        should_alert = ~has_stopped & (
            breach["received_at"]
            >= _last_alert_field(alerts, "received_at") + quiet_period
        )
        # A period has at most one alert, so its remaining breaches can be ignored once it has one.
        is_resolved = breach["period"].isNotNull() & (
            should_alert | (breach["period"] == _last_alert_field(alerts, "period"))
        )
        return build_struct(
            alerts=when(should_alert, array_append(alerts, breach)).otherwise(alerts),
            has_stopped=has_stopped
            | ((breach["rank"] == max_per_period) & ~is_resolved),
        )

    # A sensor with no previous alert has a single null period.
    period = floor(
        micros_between(col("last_alert"), col("received_at")) / to_micros(quiet_period)
    )
    eligible_breaches = candidates.withColumn("period", period).filter(
        "period IS NULL OR period >= 1"
    )
    earliest_breaches = top_rows(
        eligible_breaches,
        ["sensor_id", "period"],
        _ARRIVAL_ORDER,
        max_per_period,
        "rank",
    )
    sorted_breaches = sort_array(
        collect_list(struct(*_ARRIVAL_ORDER, *_DETAIL_COLUMNS, "period", "rank"))
    )
    initial_state = build_struct(
        alerts=F.slice(sorted_breaches, 1, 1), has_stopped=lit(False)
    )
    scan_results = earliest_breaches.groupBy("sensor_id").agg(
        aggregate(sorted_breaches, initial_state, update_state).alias("walk")
    )
    return scan_results.select("sensor_id", "walk.*")


def _last_alert_field(alerts: Column, field: str) -> Column:
    return element_at(alerts, -1)[field]
