"""Materialise intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gaugeline.files import TempFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A scratch folder is never read before its write completes, so tasks can commit their own files.
# This avoids sequential renames on the driver, and no _SUCCESS marker is needed.
_SCRATCH_OPTIONS = {
    "mapreduce.fileoutputcommitter.algorithm.version": "2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_staging_scope: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder and return a DataFrame that reads them back.

    This truncates the lineage and lets Spark plan later joins using the file sizes. The staging
    folder is removed when the enclosing ``staging_scope`` exits, or otherwise at application exit.
    """
    return _stage(rows, partition_by, _staging_scope.get())


def stage_result(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    spark_conf: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stage the result of ``build`` and clean up its intermediate files.

    Shuffle files are removed as soon as their query finishes, and tables staged by ``build`` are
    removed on return. The ``spark_conf`` overrides apply to the session until then.
    """
    outer_scope = _staging_scope.get()
    overrides = {_SHUFFLE_CLEANUP_SETTING: "true", **(spark_conf or {})}
    with ExitStack() as restore_stack, staging_scope():
        for key, value in overrides.items():
            restore_stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        return _stage(build(), None, outer_scope)


def _stage(
    rows: DataFrame, partition_by: str | None, scope: ExitStack | None
) -> DataFrame:
    spark = rows.sparkSession
    scratch = TempFolder(spark, new_scratch_path(spark, "stage"))
    try:
        rows.write.options(**_SCRATCH_OPTIONS).parquet(
            scratch.folder, partitionBy=partition_by
        )
    finally:
        if scope:
            scope.callback(scratch.remove)
        else:
            scratch.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch.folder)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Remove data staged inside the block on exit, so that streams do not leak scratch files."""
    with ExitStack() as scope:
        scope.callback(_staging_scope.reset, _staging_scope.set(scope))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
