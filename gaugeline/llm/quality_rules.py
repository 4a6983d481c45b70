"""Threshold-based document quality rules, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from gaugeline.functions.evaluation import let
from gaugeline.functions.payloads import build_struct
from gaugeline.llm.columns import (
    WORD_PATTERN,
    count_matches,
    text_or_empty,
    with_struct_fields,
    split_words,
)

# Common English, German, French and Spanish stop words, one language per line.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by at this have from are or not
    der die das und den von zu mit ist des sich im dem nicht ein eine als auch für auf
    le la les de et un une du est que qui dans pour pas sur par au avec ce il
    el los las y en del se por con una para es al lo como más su no
""".split()

_REPEAT_WINDOW = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class Rule:
    """Requires the ``count`` statistic, divided by ``per`` if set, to be in ``[low, high]``.

    Both bounds are inclusive. A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    low: float = 0
    high: float = float("inf")

    def is_broken(self, stats: Column) -> Column:
        """Return whether a struct of text statistics violates this rule."""
        value = stats[self.count]
        metric = try_divide(value, stats[self.per]) if self.per else value
        return coalesce(~metric.between(self.low, self.high), lit(False))


BASE_RULES = (
    Rule("too_short", "n_words", low=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", high=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=3, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("non_letters", "n_non_letters", per="word_chars", high=0.4),
    Rule("capitals", "n_capitals", per="word_chars", high=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.5),
    Rule("short_lines", "n_words", per="n_lines", low=3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add ``failed_rules``, the ``kept`` flag and the text statistics that rules can reference.

    ``n_words``, ``word_chars``   words, and the code points in them
    ``n_symbols``                 characters among ``# * $ % & | < >``
    ``n_non_letters``             characters that are neither letters nor whitespace
    ``n_capitals``                upper-case letters
    ``n_stop_words``              stop words, as given or capitalised
    ``n_repeat_words``            words covered by a trigram that occurs more than once in the text
    ``n_lines``                   non-blank lines
    ``n_dup_lines``               non-blank lines that duplicate an earlier line
    ``n_bullet_lines``            non-blank lines that start with a bullet
    ``n_ellipsis_lines``          non-blank lines that end with an ellipsis

    Each row is evaluated independently, using only its full text, so duplicate rows get the same
    result and no shuffle is needed. Null or empty text has all-zero counts and fails ``too_short``.
    """
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def evaluate_rules(stats: Column) -> Column:
        violations = [when(rule.is_broken(stats), rule.name) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return stats.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        docs,
        let(_compute_text_stats(text_or_empty(), stop_word_variants), evaluate_rules),
    )


def _compute_text_stats(text: Column, stop_words: list[str]) -> Column:
    def count_items(
        items: Column, predicate: Callable[[Column], Column] | None = None
    ) -> Column:
        return size(F.filter(items, predicate) if predicate else items).cast("long")

    def build_stats(words: Column, lines: Column) -> Column:
        return build_struct(
            n_words=count_items(words),
            word_chars=length(concat_ws("", words)).cast("long"),
            n_symbols=count_matches(text, "[#*$%&|<>]"),
            n_non_letters=count_matches(text, r"[^\p{L}\s\p{M}]"),
            n_capitals=count_matches(text, r"\p{Lu}"),
            n_stop_words=count_items(words, lambda word: word.isin(stop_words)),
            n_repeat_words=count_items(_find_repeated_positions(words)),
            n_lines=count_items(lines),
            n_dup_lines=count_items(lines) - count_items(array_distinct(lines)),
            n_bullet_lines=count_items(
                lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")
            ),
            n_ellipsis_lines=count_items(lines, _ends_in_ellipsis),
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        split_words(text),
        lambda words: let(lines, lambda lines: build_stats(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _find_repeated_positions(words: Column) -> Column:
    """Return the positions of words covered by an n-gram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each n-gram's hash and position are
    packed into a long and sorted first. Only n-grams that share a hash are compared as strings.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def pack(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS) + start

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return build_struct(text=concat_ws(" ", *get_ngram(start)), start=start)

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    candidates = _filter_duplicates_by_key(
        transform(starts, pack), lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_duplicates_by_key(
        transform(candidates, unpack), lambda ngram: ngram["text"]
    )
    position_ranges = transform(
        duplicates,
        lambda ngram: sequence(ngram["start"], ngram["start"] + _REPEAT_WINDOW - 1),
    )
    positions = array_distinct(flatten(position_ranges))
    return when(size(words) > _REPEAT_WINDOW, positions).otherwise(array())


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep items whose key occurs more than once. The items' sort order must follow their key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            prev_item = get(sorted_items, idx - 1)
            next_item = get(sorted_items, idx + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_duplicates)
