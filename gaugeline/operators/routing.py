"""Route each request to live or preview mode using its bridge's settings at arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    rtrim,
    size,
    when,
)

from gaugeline.functions.json_values import object_members
from gaugeline.functions.payloads import build_struct
from gaugeline.functions.text import joined
from gaugeline.operators import documents
from gaugeline.operators.documents import LIVE, PREVIEW
from gaugeline.settings import Settings
from gaugeline.skew.as_of import VersionIndex
from gaugeline.skew.ranking import last_rows

PUSH = "push"
REGISTER = "register"

NO_SERVER = "no_server"
NO_DATASTREAMS = "no_datastreams"

MESSAGES = {
    NO_SERVER: "Nothing was sent, because no observation server is configured.",
    NO_DATASTREAMS: "Nothing was sent. Register the sensors or configure a datastream map first.",
}


def settings_versions(connector_settings: DataFrame) -> DataFrame:
    """Return each settings version with its ``connector``, ``server`` and ``datastreams`` map.

    ``server`` is the base URL without trailing slashes, or null if the result is empty.
    """
    return connector_settings.select(
        *("config_id", "bridge_id", "deployed_at"),
        col("connector_name").alias("connector"),
        nullif(rtrim("base_url", lit("/")), lit("")).alias("server"),
        object_members(col("datastream_map")).alias("datastreams"),
    )


def effective_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by bridge and deployment time, keeping the highest ``config_id``."""
    return last_rows(versions, ["bridge_id", "deployed_at"], ["config_id"])


def settings_history(versions: DataFrame) -> VersionIndex:
    """Index the versions for as-of lookups by bridge, dropping their datastream maps."""
    pruned = versions.withColumn("has_datastreams", size("datastreams") > 0).drop(
        "datastreams"
    )
    return VersionIndex.of(
        effective_versions(pruned), ["bridge_id"], col("deployed_at")
    )


def with_effective_settings(
    df: DataFrame, history: VersionIndex, settings: Settings
) -> DataFrame:
    """Add ``config_id``, ``connector``, ``server`` and ``has_datastreams`` as of each arrival.

    ``df`` holds requests or readings. It is not shuffled as long as the history is small enough
    to broadcast, and no row is ever joined with all versions of its bridge.
    """
    return history.attach(df, col("received_at"), "in_force", ["batch_id"]).select(
        *df.columns,
        "in_force.config_id",
        coalesce("in_force.connector", lit(settings.connector_name)).alias("connector"),
        "in_force.server",
        coalesce("in_force.has_datastreams", lit(False)).alias("has_datastreams"),
    )


def blocking_reason(action: str = PUSH) -> Column:
    """Return the reason the row's settings block live mode for the action, or null if allowed."""
    no_server = when(col("server").isNull(), NO_SERVER)
    if action == REGISTER:
        return no_server
    return no_server.when(~col("has_datastreams"), NO_DATASTREAMS)


def route_batches(
    batches: DataFrame, history: VersionIndex, settings: Settings
) -> DataFrame:
    """Return a ``push`` and a ``register`` row per batch, with the mode and any blocking reason.

    ``items`` is the number of requests that the action would make.
    """
    batch_counts = batches.select(
        *("batch_id", "bridge_id", "received_at"),
        size("readings").cast("long").alias("reading_count"),
        size(documents.distinct_properties()).alias("property_count"),
    )
    actions = [
        build_struct(action=action, reason=blocking_reason(action))
        for action in (PUSH, REGISTER)
    ]
    configured = with_effective_settings(batch_counts, history, settings)
    is_push = col("action") == PUSH
    reason = col("reason")
    path = when(is_push, settings.observations_path).otherwise(
        settings.datastreams_path
    )
    reading_count = col("reading_count")
    entity_count = 1 + 2 * reading_count + col("property_count")
    inner_mode = when(reason == NO_SERVER, PREVIEW).when(reason == NO_DATASTREAMS, LIVE)
    return configured.select("*", inline(array(*actions))).select(
        "batch_id",
        "action",
        "config_id",
        "connector",
        when(reason.isNull(), LIVE).otherwise(PREVIEW).alias("mode"),
        "reason",
        joined(col("server"), path).alias("endpoint"),
        inner_mode.alias("inner_mode"),
        when(is_push, reading_count).otherwise(entity_count).alias("items"),
    )


def dry_run(configured: DataFrame, settings: Settings, action: str) -> DataFrame:
    """Return an explanatory message and a preview for each batch whose action is blocked."""
    build_preview = {
        PUSH: documents.preview_document,
        REGISTER: documents.registration_document,
    }[action]
    message = when(blocking_reason(action) == NO_SERVER, MESSAGES[NO_SERVER])
    return configured.filter(blocking_reason(action).isNotNull()).select(
        "batch_id",
        lit(PREVIEW).alias("mode"),
        message.otherwise(MESSAGES[NO_DATASTREAMS]).alias("message"),
        build_preview(settings, col("connector"), col("server")).alias("preview"),
    )


def with_fixed_settings(
    batches: DataFrame, settings: Settings, has_datastreams: bool
) -> DataFrame:
    """Prepare batches for routing when one set of settings applies to all of them."""
    return batches.withColumns(
        {
            "config_id": lit(None).cast("long"),
            "connector": lit(settings.connector_name),
            "server": lit(settings.base).cast("string"),
            "has_datastreams": lit(has_datastreams),
        }
    )
