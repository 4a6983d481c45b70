"""Track stalled servers, so that they do not block delivery to the others."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from gaugeline.skew.lookup import lookup
from gaugeline.workspace import stage

_logger = logging.getLogger(__name__)


class StallMonitor:
    """Tracks ``stalled`` servers within an ``impatient`` block. Outside one, none are skipped.

    Input DataFrames must have the columns ``server`` and ``batch_id``.
    """

    def __init__(self, patience: int) -> None:
        self.patience: int | None = None
        self.stalled: DataFrame | None = None
        self._slow_answers = patience

    @contextmanager
    def impatient(self, known_stalled: DataFrame | None = None) -> Iterator[None]:
        """Within the block, skip servers that stall or are listed in ``known_stalled``."""
        self.patience = self._slow_answers
        self.stalled = None if known_stalled is None else known_stalled.select("server")
        try:
            yield
        finally:
            self.patience = self.stalled = None

    def turns(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield all rows with stall detection enabled, then any deferred rows with it disabled."""
        with self.impatient():
            yield rows
            if self.stalled is None:
                return
            deferred = stage(self.set_aside(rows))
        _logger.warning("Only servers that are very slow to answer are left")
        yield deferred

    def note(self, responses: DataFrame) -> None:
        """Mark a server as stalled if any lane has stopped sending to it."""
        newly_stalled = responses.filter("pace = 0").select("server")
        if self.patience and not newly_stalled.isEmpty():
            stalled = (
                newly_stalled
                if self.stalled is None
                else newly_stalled.union(self.stalled)
            )
            self.stalled = stage(stalled.distinct())

    def served(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose server has not stalled or is null."""
        return rows if self.stalled is None else self._matched(rows, "anti")

    def set_aside(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose server has stalled."""
        return rows.limit(0) if self.stalled is None else self._matched(rows, "semi")

    def _matched(self, rows: DataFrame, how: str) -> DataFrame:
        return lookup(rows, self.stalled, ["server"], ["batch_id"], how).select(
            rows.columns
        )
