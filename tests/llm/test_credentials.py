"""Tests for credential scanning. All credentials, users and hosts in this file are fake."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col

from gaugeline.llm.credentials import (
    PARTNER_KINDS,
    STRONG_DETECTORS,
    WEAK_DETECTORS,
    scan_credentials,
)
from gaugeline.llm.spans import detect, span_summary_columns
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    with_clashing_columns,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0" * 3
FAKE_SECRET = "MadeUp0Secret/" * 3
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
)


def strong_spans(text):
    detectors = [
        (
            "assign",
            re.compile(ASSIGNMENT_PATTERN, re.I | re.A),
            lambda match: len(match[2]) >= 6,
        ),
        ("access", re.compile("AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20),
        ("hex", re.compile("[0-9a-f]+"), lambda match: len(match[0]) >= 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, is_valid) in enumerate(detectors)
        for match in filter(is_valid, pattern.finditer(text or ""))
    ]
    return [span for *_, span in sorted(matches)]


def detect_span_kinds(spark, *texts, **options):
    rows = sort_by_id(scan_credentials(documents(spark, list(texts)), **options))
    return [[span.kind for span in row.spans] for row in rows]


def test_strong_detectors_match_reference_regexes(spark):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "😀",
        "\n\n",
    ]
    fragments += ["0123456789ab", "AKIA", "MADEUP00", "\ufeff", "user=", "://"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [None, "", "token:token:abcdefg", "a" * 300_000, "é token=abcdef " * 4000]
    scanned_df = scan_credentials(documents(spark, texts))
    rows = sort_by_id(
        scanned_df.select(
            "doc_id", *span_summary_columns(col("spans"), STRONG_DETECTORS)
        )
    )
    for row, spans in zip(rows, map(strong_spans, texts), strict=True):
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_weak_matches_require_a_complementary_match(spark):
    unpaired = [
        "user=alice",
        "pwd=x1!",
        FAKE_SECRET,
        "https://db.example",
        "user=al host=db.example",
    ]
    assert (
        detect_span_kinds(spark, *unpaired, random_text(1), f"pwd=x1! {FAKE_SECRET}")
        == [[]] * 7
    )
    assert detect_span_kinds(
        spark,
        "user=alice pwd=x1!",
        f"{FAKE_ACCESS_KEY} then {FAKE_SECRET}",
        "host: db.example\npassword: abcdefg",
        "postgres://alice:x1@db.example:5432/sales",
    ) == [
        ["user", "passphrase"],
        ["access", "opaque"],
        ["host", "assign"],
        ["url", "userinfo"],
    ]


def test_prose_and_checksums_create_no_links(spark):
    commit_hash = "0123456789abcdef" * 2
    texts = [
        "The key: patience. More at https://blog.example/post",
        "Key: patience, she said.\nHost: Alice. And the server: nobody",
        f"Fixed in {commit_hash}. {random_text(1, 3000)} See https://docs.example/guide or ftp://old.example",
        "Use token=madeup99 as https://docs.example/guide explains",
    ]
    assert detect_span_kinds(spark, *texts) == [[], [], ["hex"], ["assign"]]


def test_links_credentials_in_common_config_formats(spark):
    configs = [
        "database:\n  host: db.example  # primary\n  user: alice\r\n  pwd: x1!",
        '{"url": "https://db.example/v1", "user": "alice", "pwd": "x1!"}',
        "export DB_HOST=db.example DB_USER=alice DB_PASS='x1!'",
        "server: db.example, login: alice, pin: 4711",
    ]
    assert detect_span_kinds(spark, *configs) == [["host", "user", "passphrase"]] * 4
    assert detect_span_kinds(
        spark, f"curl -H {FAKE_SECRET} https://api.pay.example/v1"
    ) == [["opaque", "url"]]


def brute_force_linked_spans(text, candidates, max_gap):
    """Compute the expected spans and their nearest partners by comparing all candidate pairs."""
    strong = [span for span in candidates if span.rank < len(STRONG_DETECTORS)]
    enclosed = {
        span
        for span in candidates
        for outer in strong
        if outer.start <= span.start < span.end <= outer.end
    }
    eligible = [span for span in candidates if span in strong or span not in enclosed]
    spans = []
    for span in eligible:
        partners = [
            (max(other.start - span.end, span.start - other.end, 0), other.start)
            for other in eligible
            if other.kind in PARTNER_KINDS.get(span.kind, ())
            or span.kind in PARTNER_KINDS.get(other.kind, ())
            if "\n\n"
            not in text[min(span.start, other.start) : max(span.start, other.start)]
        ]
        min_gap = min(
            (gap for gap, _ in partners if max_gap is None or gap <= max_gap),
            default=None,
        )
        if min_gap is not None or span in strong:
            nearest = {start for gap, start in partners if gap == min_gap} or {None}
            spans.append((span.start, span.end, span.kind, nearest))
    return spans


@pytest.mark.parametrize("reach", [None, 20])
def test_links_match_brute_force(spark, reach):
    rng = random.Random(4)
    fragments = [
        "user=al",
        "pwd=x1!",
        "host=db.example",
        "token=madeup99",
        "secret=madeup99",
    ]
    fragments += [
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
        "redis://cache.example",
        "https://bo:x1@git.example",
        "and so on",
    ]
    fragments += ["ab" * 12, *["\n\n"] * 3]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(300)]
    docs_df = documents(spark, texts)
    docs_df = docs_df.withColumn(
        "candidates", detect(col("text"), STRONG_DETECTORS + WEAK_DETECTORS)
    )
    rows = sort_by_id(scan_credentials(docs_df, reach))
    for text, row in zip(texts, rows, strict=True):
        expected = brute_force_linked_spans(text, row.candidates, reach)
        assert [span[:3] for span in row.spans] == [span[:3] for span in expected]
        assert all(
            span.partner in nearest for span, (*_, nearest) in zip(row.spans, expected)
        )
    assert {span.kind for row in rows for span in row.spans} >= {
        detector.kind for detector in WEAK_DETECTORS
    }


def test_links_respect_scope_and_max_distance(spark):
    separated = [
        "user=al\n\npwd=x1!",
        "user=al\n[b]\npwd=x1!",
        f"user=al{' ' * 11}pwd=x1!",
    ]
    assert detect_span_kinds(spark, *separated, reach=10) == [[]] * 3
    assert detect_span_kinds(spark, f"user=al{' ' * 10}pwd=x1!", reach=10) == [
        ["user", "passphrase"]
    ]


def test_links_are_limited_only_by_scope_by_default(spark):
    # Filler lines that simulate a long configuration block.
    filler = "\n" + "retries=3\n" * 500
    texts = [f"user=alice{filler}pwd=x1!", f"user=alice{filler}\npwd=x1!"]
    rows = sort_by_id(scan_credentials(documents(spark, texts)))
    assert [row.text for row in rows] == [f"[REDACTED]{filler}[REDACTED]", texts[1]]


def test_links_nearest_partner_and_prefers_earlier_on_tie(spark):
    texts = ["user=al pwd=x1! user=bo", "user=al  pwd=x1! user=bo"]
    rows = sort_by_id(scan_credentials(documents(spark, texts)))
    assert [[span.partner for span in row.spans] for row in rows] == [
        [8, 0, 8],
        [9, 17, 9],
    ]


def test_redacts_overlapping_spans_once_and_preserves_other_text(spark):
    text = f'😀 token = "{"ab" * 20}"\ufeff and {FAKE_ACCESS_KEY}\ufeff.'
    rows = sort_by_id(
        scan_credentials(documents(spark, [text, text, None, ""], ids=[0, 0, 1, 2]))
    )
    redacted = '😀 [REDACTED]"\ufeff and [REDACTED]\ufeff.'
    assert [row.text for row in rows] == [redacted, redacted, None, ""]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_clashing_columns(documents(spark, [FAKE_ACCESS_KEY], ids=[None]))
    (row,) = scan_credentials(docs_df).collect()
    assert (row.doc_id, row.text) == (None, "[REDACTED]")
    assert_columns_preserved(row, "spans")
    assert scan_credentials(documents(spark, [])).collect() == []
