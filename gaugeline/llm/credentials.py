"""Detect secrets, including credential parts that are only reported when they occur together.

A credential is a secret combined with an identifier (who it belongs to) or an endpoint (where it is
used). Some parts are strong matches on their own. A user name, a service address or a short
password is only a weak candidate, and is reported when a partner part is in the same scope.
"""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)

from gaugeline.functions.evaluation import let, evaluate_once
from gaugeline.functions.payloads import build_struct
from gaugeline.llm.columns import (
    select_with_passthrough,
    restore_passthrough,
    text_or_empty,
)
from gaugeline.llm.spans import Detector, detect, replace_spans, prefix_scan

_ASSIGN_OPERATOR_PATTERN = r"""["']?\x20*+[:=]\x20*+["']?"""
_ASSIGNMENT_PATTERN = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)"
_VALUE_PATTERN = r"""[^\s"',;]{3,}"""
# Matches a closing quote, the end of a line or map, a comment, or the next setting.
_SETTING_END_PATTERN = (
    r"""["']|(?<!\.)[,;]?[\x20\t]*+(?:[\r\n#}]|$|[\w.-]++\x20*+[:=](?!//))"""
)
_ASSIGN_OPERATORS = (":", "=")
_MIN_SECRET_LENGTH = 6


def _has_min_secret_length(match: Column) -> Column:
    return length(regexp_extract(match, _ASSIGNMENT_PATTERN, 1)) >= _MIN_SECRET_LENGTH


def _has_mixed_char_classes(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Z]") & match.rlike("[a-z]")


def _is_service_url(match: Column) -> Column:
    """Return true for any URL other than a plain website link."""
    return ~match.rlike(r"\Ahttps?://(?!api[.-])[\w.-]++\z")


def _make_setting_detector(
    kind: str, name_pattern: str, value_pattern: str
) -> Detector:
    """Build a detector for config settings: ``name=value``, ``"name": value`` or ``name: value``.

    Colons also occur in prose, so the last form must not follow a word or continue as a sentence.
    """
    key_pattern = f"(?i:{name_pattern})"
    value_pattern = rf"""\x20*+["']?(?>{value_pattern})"""
    explicit = rf"""{key_pattern}(?:["']?\x20*+=|["']\x20*+:){value_pattern}"""
    bare = rf"(?<![A-Za-z]\x20){key_pattern}\x20*+:{value_pattern}(?={_SETTING_END_PATTERN})"
    return Detector(
        kind, rf"(?<![A-Za-z])(?:{explicit}|{bare})", clues=_ASSIGN_OPERATORS
    )


STRONG_DETECTORS = (
    Detector(
        "assign", _ASSIGNMENT_PATTERN, _has_min_secret_length, clues=_ASSIGN_OPERATORS
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    _make_setting_detector(
        "user", "user(?:_?name|_?id)?|uid|login|account|client_?id", r"[\w.@-]{2,}"
    ),
    _make_setting_detector(
        "passphrase", "pass(?:word|wd|phrase)?|pwd|pin|secret|key", _VALUE_PATTERN
    ),
    Detector("opaque", r"(?<![\w+/.-])[\w+/-]{20,}+={0,2}", _has_mixed_char_classes),
    Detector("userinfo", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", clues=("://",)),
    Detector(
        "url",
        r"(?<![a-z0-9+.-])[a-z][a-z0-9+.-]++://(?:[^\s/@]++@)?[\w.-]*\w(?::[0-9]+)?",
        _is_service_url,
        clues=("://",),
    ),
    _make_setting_detector(
        "host", "host(?:name)?|server|endpoint|ur[il]", _VALUE_PATTERN
    ),
)

# Maps each kind of secret to the identifier and endpoint kinds it can pair with. A bare hex string
# is usually a checksum, so a nearby address is not evidence of a credential.
PARTNER_KINDS = {
    "assign": ("access", "user", "url", "host"),
    "passphrase": ("access", "user", "url", "host"),
    "opaque": ("access", "user", "url", "host"),
    "hex": ("access", "user"),
    "userinfo": ("url",),
}

# A blank line, a line of dashes or a [section] header starts a new scope.
_SCOPE_BREAK_DETECTOR = Detector(
    "break", r"\n[\x20\t]*+(?:-{3,}+|\[[\w\x20.-]++\])?[\x20\t\r]*+(?=\n)"
)


def scan_credentials(
    docs: DataFrame, reach: int | None = None, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the secrets in ``text`` with ``mask`` and list them in ``spans``.

    Each span has a ``kind``, its ``start`` and ``end`` in the original text, and ``partner``: the
    start of the nearest complementary part in the same scope. The distance is unlimited unless
    ``reach`` sets a maximum in characters. ``PARTNER_KINDS`` defines which kinds can pair. Strong
    parts are always reported; weak parts only if they have a partner and are not contained in a
    strong part.

    Scopes never cross documents, so the interval join is a merge over the sorted parts within each
    row, with no shuffle and no enumeration of pairs. Distance ties go to the earlier partner.
    Duplicate rows get identical results, and a null text stays null and has no spans. Long texts
    are scanned in full.
    """
    parts = col("parts")
    candidates = detect(text_or_empty(), STRONG_DETECTORS + WEAK_DETECTORS)
    df = select_with_passthrough(docs, text=col("text")).withColumn(
        "parts", evaluate_once(candidates)
    )
    for step in (
        _assign_scopes,
        _drop_enclosed_parts,
        lambda parts: _assign_partners(parts, reach),
    ):
        df = df.withColumn("parts", evaluate_once(when(size(parts) > 0, step(parts))))
    reported = F.filter(
        parts, lambda part: _is_strong(part) | part["partner"].isNotNull()
    )
    spans = transform(reported, lambda part: part.dropFields("rank", "value", "scope"))
    df = df.withColumn("spans", evaluate_once(coalesce(spans, array())))
    masked = replace_spans(col("text"), col("spans"), lambda _: lit(mask))
    return restore_passthrough(df, text=masked, spans=col("spans"))


def _is_strong(part: Column) -> Column:
    return part["rank"] < len(STRONG_DETECTORS)


def _get_partner_kinds(kind: str) -> list[str]:
    secret_kinds = (
        secret for secret, partners in PARTNER_KINDS.items() if kind in partners
    )
    return [*PARTNER_KINDS.get(kind, secret_kinds)]


def _assign_scopes(parts: Column) -> Column:
    """Add a ``scope`` field to each part: the number of scope breaks before it."""

    def add_scope_ids(spans: Column) -> Column:
        is_break = transform(
            spans, lambda span: (span["kind"] == _SCOPE_BREAK_DETECTOR.kind).cast("int")
        )
        scopes = prefix_scan(is_break, operator.add)
        scoped = zip_with(
            spans, scopes, lambda span, scope: span.withField("scope", scope)
        )
        return F.filter(scoped, lambda span: span["kind"] != _SCOPE_BREAK_DETECTOR.kind)

    return let(
        sort_array(concat(parts, detect(col("text"), [_SCOPE_BREAK_DETECTOR]))),
        add_scope_ids,
    )


def _drop_enclosed_parts(parts: Column) -> Column:
    """Drop weak parts that are contained in a strong part."""
    strong_ends = transform(parts, lambda part: when(_is_strong(part), part["end"]))

    def filter_parts(running_max_ends: Column) -> Column:
        def should_keep(part: Column, index: Column) -> Column:
            return _is_strong(part) | (
                part["end"] > coalesce(running_max_ends[index], lit(0))
            )

        return F.filter(parts, should_keep)

    return let(prefix_scan(strong_ends, greatest), filter_parts)


def _assign_partners(parts: Column, reach: int | None) -> Column:
    """Add a ``partner`` field to each part, which is null if it has no partner."""

    def find_partners_for_rank(kinds: Column, rank: Column) -> Column:
        return when(
            array_contains(parts["rank"], rank),
            _find_nearest_starts(parts, kinds, reach),
        )

    def add_partner_field(nearest_by_rank: Column) -> Column:
        return transform(
            parts,
            lambda part, index: part.withField(
                "partner", nearest_by_rank[part["rank"]][index]
            ),
        )

    kinds_by_rank = lit(
        [
            _get_partner_kinds(detector.kind)
            for detector in STRONG_DETECTORS + WEAK_DETECTORS
        ]
    )
    return let(transform(kinds_by_rank, find_partners_for_rank), add_partner_field)


def _find_nearest_starts(parts: Column, kinds: Column, reach: int | None) -> Column:
    """For each part, return the start of the nearest part of ``kinds`` within scope and ``reach``.

    There are only two candidates: the preceding part with the greatest end, and the first
    following part. One prefix scan in each direction finds them.
    """

    def build_targets(*sort_fields: str) -> Column:
        def to_target(part: Column) -> Column:
            position = build_struct(**{name: part[name] for name in sort_fields})
            return when(array_contains(kinds, part["kind"]), position)

        return transform(parts, to_target)

    def build_candidate(part: Column, target: Column) -> Column:
        gap = greatest(
            target["start"] - part["end"], part["start"] - target["end"], lit(0)
        )
        is_eligible = target["scope"] == part["scope"]
        if reach is not None:
            is_eligible &= gap <= reach
        return when(is_eligible, build_struct(gap=gap, start=target["start"]))

    preceding = prefix_scan(build_targets("scope", "end", "start"), greatest)
    following = reverse(
        prefix_scan(reverse(build_targets("scope", "start", "end")), least)
    )
    return zip_with(
        zip_with(parts, preceding, build_candidate),
        zip_with(parts, following, build_candidate),
        lambda earlier, later: least(earlier, later)["start"],
    )
