"""Incrementally drop exact duplicates against a persistent index of all texts seen so far.

The index is a Spark table of digests, bucketed and sorted by digest. Each batch is reduced to one
row per digest and repartitioned to match the buckets. A sort-merge anti-join then finds the new
digests without shuffling the index, and these are appended. Only built-in functions are used.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    sha2,
    struct,
    unhex,
    when,
)

from gaugeline.files import FolderStorage
from gaugeline.llm.columns import text_or_empty
from gaugeline.llm.execution import TEXT_SPARK_CONF
from gaugeline.llm.key_filter import filter_kept_rows
from gaugeline.session import shuffle_partitions
from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage, stage_result

Normaliser = Callable[[Column], Column]

_BUCKETS_FILE = "_buckets"

# Lets Spark skip re-sorting a bucket that consists of a single sorted file.
_SPARK_CONF = {
    **TEXT_SPARK_CONF,
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]", "")


class DigestIndex:
    """Persistent index from each text's ``digest`` to ``keep_id``, the id of the row kept for it.

    The index is stored under ``path`` and registered in the session catalog inside a ``with``
    block. A new index has ``buckets`` buckets, defaulting to the number of shuffle partitions, and
    the count is fixed at creation. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        storage = FolderStorage(spark, path)
        if not storage.exists(_BUCKETS_FILE):
            storage.create(_BUCKETS_FILE, str(buckets or shuffle_partitions(spark)))
        self.buckets = int(storage.read_text(_BUCKETS_FILE))
        self._spark = spark
        self._path = path
        self._table = f"digest_index_{uuid.uuid4().hex}"

    def __enter__(self) -> DigestIndex:
        location = (
            FolderStorage(self._spark, self._path)
            .url.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {self._table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        return self

    def __exit__(self, *exc_info) -> None:
        # The table is external, so dropping it does not delete its files.
        self._spark.sql(f"DROP TABLE {self._table}")

    def entries(self) -> DataFrame:
        """Return all index entries."""
        return self._spark.table(self._table)

    def joined(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``df`` with the index on ``digest``, shuffling only ``df``."""
        return self._bucketed(df).join(self.entries().hint("merge"), "digest", how)

    def add(self, entries: DataFrame) -> None:
        """Append the entries (one per digest) not yet in the index, writing one file per bucket."""
        new_entries = self.joined(entries.select("digest", "keep_id"), "anti")
        new_entries.write.insertInto(self._table)

    def compact_into(self, path: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new folder with one sorted file per bucket, so joins skip its sort."""
        with DigestIndex(self._spark, path, buckets or self.buckets) as compacted:
            compacted.add(self.entries())
        return compacted

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "digest")


def deduplicate(
    docs: DataFrame, index: DigestIndex, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Add a batch to the index and return a deduplication decision for each of its rows.

    The result has only ``doc_id``, ``keep_id``, ``group_size``, ``kept``, the SHA-256 ``digest`` of
    the normalised text and the ``length`` of the original. ``group_size`` counts the batch's rows
    with that digest. For a new digest the longest original is kept, with ties broken by smallest
    id, nulls last. A digest already in the index retains its ``keep_id``, so re-adding a batch,
    for example after a crash, is idempotent.

    A null text is treated as empty, and texts of any length are hashed in full. Exactly one of a
    set of identical rows is kept. Empty input adds and returns no rows. Texts are never shuffled.
    """

    def compute_decisions() -> DataFrame:
        fingerprint_cols = _digest_and_length(normalise)
        hashed = docs.select(col("doc_id").cast("long"), *fingerprint_cols)
        rows = stage(hashed.withColumn("row", monotonically_increasing_id()))
        groups = stage(
            rows.groupBy("digest").agg(_best_row_agg(), count("*").alias("group_size"))
        )
        index.add(groups.select("digest", col("best.doc_id").alias("keep_id")))

        best_matches_keep_id = col("best.doc_id").eqNullSafe(col("keep_id"))
        indexed_groups = index.joined(groups, "inner").select(
            "digest",
            "keep_id",
            "group_size",
            when(best_matches_keep_id, col("best.row")).alias("kept_row"),
        )
        group_decisions = _resolve_reingested_rows(stage(indexed_groups), rows)
        kept = col("row").eqNullSafe(col("kept_row")).alias("kept")
        row_decisions = lookup(rows, group_decisions, ["digest"], ["row"], "inner")
        return row_decisions.select(
            "doc_id", "keep_id", "group_size", kept, "digest", "length"
        )

    return stage_result(docs.sparkSession, compute_decisions, _SPARK_CONF)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return the rows that ``deduplicate`` keeps, preserving all input columns regardless of name."""
    decisions = deduplicate(docs, index, normalise).withColumn(
        "mark", struct("digest", "length")
    )
    return filter_kept_rows(docs, struct(*_digest_and_length(normalise)), decisions)


def _best_row_agg() -> Column:
    return F.min(struct(-col("length"), isnull("doc_id"), "doc_id", "row")).alias(
        "best"
    )


def _resolve_reingested_rows(decisions: DataFrame, rows: DataFrame) -> DataFrame:
    """Fill in ``kept_row`` where a previously kept row is re-ingested with a higher-ranked one."""
    unresolved = decisions.filter("kept_row IS NULL AND group_size > 1")
    if unresolved.isEmpty():
        return decisions
    lookup_keys = stage(
        unresolved.select("digest", concat_ws("", "keep_id").alias("id"))
    )
    keyed_rows = rows.withColumn("id", concat_ws("", "doc_id"))
    reingested = lookup(
        keyed_rows, lookup_keys, ["digest", "id"], ["row"], "semi"
    ).groupBy("digest")
    resolved = decisions.join(reingested.agg(_best_row_agg()), "digest", "left")
    return stage(
        resolved.withColumn("kept_row", coalesce("kept_row", "best.row")).drop("best")
    )


def _digest_and_length(normalise: Normaliser) -> list[Column]:
    digest = unhex(sha2(normalise(text_or_empty()), 256))
    return [digest.alias("digest"), length(text_or_empty()).alias("length")]
