"""Temporary Spark session config overrides."""

from contextlib import contextmanager

from gaugeline.skew.heavy_keys import SPLIT_ROWS_SETTING

# Treat even low-volume keys as skewed and disable automatic broadcast joins.
FORCED_SKEW_CONF = {
    SPLIT_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def session_settings(spark, settings):
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
