"""Detect, summarise and replace text spans within each row, using built-in Spark functions.

A span is a struct with ``start`` and ``end``: zero-based code point offsets, end exclusive. All
operations run in near-linear time in the text length, regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from gaugeline.functions.evaluation import let
from gaugeline.functions.payloads import build_struct

SubstringFn = Callable[[Column, Column], Column]

_WIDE_CHARSET = "UTF-32"
_WIDE_BYTES = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Detector:
    """A rule for one span kind: leftmost non-overlapping ``pattern`` matches that pass ``accepts``.

    ``clues`` is an optional substring prefilter. Every match must contain one of them, so texts
    that contain none skip the regex search.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    clues: tuple[str, ...] = ()


def detect(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return all detected spans with ``kind`` and ``value``, sorted by start, then by detector."""

    def find_spans(rank: int, detector: Detector) -> Column:
        regex_matches = matches(text, detector.pattern)
        if detector.accepts:
            regex_matches = F.filter(
                regex_matches, lambda match: detector.accepts(match["value"])
            )
        spans = transform(
            regex_matches, lambda match: _match_to_span(match, rank, detector.kind)
        )
        if not detector.clues:
            return spans
        passes_prefilter = reduce(operator.or_, map(text.contains, detector.clues))
        return when(passes_prefilter, spans).otherwise(F.array())

    return sort_array(concat(*(find_spans(*ranked) for ranked in enumerate(detectors))))


def _match_to_span(match: Column, rank: int, kind: str) -> Column:
    """Convert a match to a span of ``kind``. For equal starts, the lower ``rank`` sorts first."""
    start = match["start"]
    end = match["end"]
    value = match["value"]
    return build_struct(
        start=start, rank=lit(rank), end=end, kind=lit(kind), value=value
    )


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match.

    The pattern must not produce empty matches. Spark does not return match offsets, so they are
    computed as a cumulative sum of the lengths of the matches and the gaps between them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        lengths = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        match_structs = zip_with(
            values,
            prefix_scan(lengths, operator.add),
            lambda value, end: build_struct(
                start=end - length(value), end=end, value=value
            ),
        )
        return when(size(values) > 0, match_structs).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(get(acc, index - stride), value)
            ),
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        strides = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
        return aggregate(strides, array, scan_step)

    return let(values, scan)


def with_substring_slicer(
    text: Column, body: Callable[[SubstringFn], Column]
) -> Column:
    """Return ``body(substring)``, where ``substring(start, end)`` slices the text without a scan.

    A UTF-8 substring has to count characters from the start, so the text is first converted to a
    fixed-width encoding.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            sliced = F.substring(
                utf32_bytes, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), sliced), _WIDE_CHARSET)

        return body(substring)

    return let(encode(text, _WIDE_CHARSET), apply_body)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start. Overlapping spans merge into the first."""

    def rewrite(substring: SubstringFn, max_ends: Column) -> Column:
        def build_fragment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            fragment = concat(substring(prev_end, span["start"]), replacement(span))
            return when(span["start"] >= prev_end, fragment)

        tail = substring(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, build_fragment), tail)

    rewritten = let(
        prefix_scan(spans["end"], greatest),
        lambda max_ends: with_substring_slicer(
            text, lambda substring: rewrite(substring, max_ends)
        ),
    )
    return when(size(spans) > 0, rewritten).otherwise(text)


def span_summary_columns(
    spans: Column, base_detectors: Sequence[Detector]
) -> list[Column]:
    """Return a count per base kind, a SHA-256 of the base spans, and all spans as one string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize(selected_spans: Column) -> Column:
        entries = transform(
            selected_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    kinds = [detector.kind for detector in base_detectors]
    return [
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
