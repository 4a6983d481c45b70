"""Fault injection for simulating a job crash during a table write."""

from contextlib import contextmanager
from unittest import mock

import pytest

from gaugeline.files import FolderStorage
from gaugeline.sinks.tables import FileTable

# Simulates a write in which only some tasks finished.
PARTIAL_WRITE = "partly"


@contextmanager
def crash_at_commit(table, committed):
    """Fail the next write to a table after committing all, some or none of its rows."""
    original_save = FileTable._save
    original_rename = FolderStorage.rename

    def save_or_crash(file_table, df, *partitions):
        if not file_table.path.endswith(f"/{table}"):
            return original_save(file_table, df, *partitions)
        if committed == PARTIAL_WRITE:
            original_save(
                file_table,
                df.filter("monotonically_increasing_id() % 2 = 0"),
                *partitions,
            )
        elif committed:
            original_save(file_table, df, *partitions)
        else:
            df.write.save(format="noop", mode="append")
        raise RuntimeError("simulated crash")

    def rename_or_crash(storage, old, new):
        if not storage.folder.endswith(f"/{table}"):
            return original_rename(storage, old, new)
        if committed:
            original_rename(storage, old, new)
        raise RuntimeError("simulated crash")

    with (
        mock.patch.object(FileTable, "_save", save_or_crash),
        mock.patch.object(FolderStorage, "rename", rename_or_crash),
        pytest.raises(Exception, match="simulated crash"),
    ):
        yield
