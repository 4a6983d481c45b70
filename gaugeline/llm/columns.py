"""Text column expressions, and helpers for adding columns without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    trim,
    unhex,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DIGEST_BYTES = 16
_PASSTHROUGH_PREFIX = "carried_"


def text_or_empty() -> Column:
    """Return the ``text`` column, with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def split_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalise_whitespace(text: Column) -> Column:
    """Collapse whitespace to single spaces and trim. The regex skips existing single spaces."""
    return trim(regexp_replace(text, r"\s(?:\s++|(?<!\x20))", " "))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return regexp_count(text, lit(pattern)).cast("long")


def text_digest() -> Column:
    """Return a 128-bit hash of the text for use as a join or grouping key."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, _DIGEST_BYTES)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unique_column_name(rows, "_fields")
    with_struct = rows.withColumn(temp_name, struct_col)
    columns = {
        field: col(temp_name)[field]
        for field in with_struct.schema[temp_name].dataType.names
    }
    return with_struct.withColumns(columns).drop(temp_name)


def select_with_passthrough(docs: DataFrame, **columns: Column) -> DataFrame:
    """Select the given columns, passing all input columns through under a collision-safe prefix."""
    passthrough = (
        _quoted_col(name).alias(_PASSTHROUGH_PREFIX + name) for name in docs.columns
    )
    return docs.select(
        *passthrough, *(value.alias(name) for name, value in columns.items())
    )


def passthrough_col(name: str) -> Column:
    """Return the passthrough column with the given original name."""
    return _quoted_col(_PASSTHROUGH_PREFIX + name)


def drop_passthrough(rows: DataFrame, *names: str) -> DataFrame:
    """Drop the passthrough columns with the given original names."""
    return rows.drop(*(_PASSTHROUGH_PREFIX + name for name in names))


def passthrough_hash(rows: DataFrame) -> Column:
    """Hash the passthrough columns other than ``text``, to distinguish rows with the same text."""
    other_columns = (
        passthrough_col(name).cast("string")
        for name in _get_passthrough_names(rows)
        if name != "text"
    )
    return xxhash64(lit(0), *other_columns)


def restore_passthrough(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Undo ``select_with_passthrough``; ``new_columns`` overwrite or follow the input columns."""
    columns = {
        name.lower(): passthrough_col(name).alias(name)
        for name in _get_passthrough_names(rows)
    }
    columns |= {name: value.alias(name) for name, value in new_columns.items()}
    return rows.select(*columns.values())


def _get_passthrough_names(rows: DataFrame) -> list[str]:
    return [
        name.removeprefix(_PASSTHROUGH_PREFIX)
        for name in rows.columns
        if name.startswith(_PASSTHROUGH_PREFIX)
    ]


def _quoted_col(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")
