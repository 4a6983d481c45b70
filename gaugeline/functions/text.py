"""String expressions for display names, case-insensitive matching and message normalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    initcap,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
    translate,
    trim,
)

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def joined(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. Return null if any column is null."""
    return concat(*[lit(part) for part in parts])


def display_name(key: Column) -> Column:
    """Replace underscores with spaces and apply title case: ``h2s_GAS`` becomes ``H2S Gas``.

    ``initcap`` only starts a new word after a space, so it is applied per run of cased letters.
    """
    pattern = lit(f"[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+")
    tokens = regexp_extract_all(translate(key, "_", " "), pattern, 0)
    return array_join(transform(tokens, lambda token: initcap(token)), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def message_signature(message: Column) -> Column:
    """Normalise a message for grouping: lowercase it, mask numbers and collapse whitespace."""
    masked = regexp_replace(ascii_lower(message), "[0-9]+", "#")
    return trim(regexp_replace(masked, r"[ \t\r\n]+", " "))
