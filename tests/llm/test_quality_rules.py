"""Test the quality rules against reference counts computed in pure Python."""

import random
from collections import Counter

from gaugeline.llm.quality_rules import Rule, apply_quality_rules
from tests.llm.corpora import (
    assert_columns_preserved,
    sort_by_id,
    documents,
    random_text,
    random_words,
    split,
    with_clashing_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "😀",
        "#",
        "\xa0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(150)]
    texts += [
        None,
        "",
        " \n ",
        "a a a",
        "a a a a",
        "a a a a",
        random_text(1, 60_000),
        "x " * 60_000,
    ]
    rows = sort_by_id(apply_quality_rules(documents(spark, texts)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in rows] == [
        *map(expected_counts, texts)
    ]


def test_each_rule_flags_only_its_violation(spark):
    words = random_words(0, 80)
    lines = [random_text(seed, 8) for seed in range(10)]
    cases = {
        "too_short": random_text(0, 49),
        "repeated_phrases": f"{random_text(0, 30)} {random_text(0, 30)}",
        "word_length": " ".join(word * 4 if len(word) > 5 else word for word in words),
        "symbols": random_text(0).replace("u", "u#"),
        "non_letters": " ".join(
            f"{word} {1000003 * i}" for i, word in enumerate(words)
        ),
        "capitals": " ".join(word.upper() if len(word) > 5 else word for word in words),
        "stop_words": " ".join(word for word in words if len(word) > 5),
        "short_lines": "\n".join(words),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    *rejected_rows, clean_row = sort_by_id(
        apply_quality_rules(documents(spark, [*cases.values(), random_text(0, 50)]))
    )
    assert [(row.failed_rules, row.kept) for row in rejected_rows] == [
        ([name], False) for name in cases
    ]
    assert (clean_row.failed_rules, clean_row.kept) == ([], True)


def test_custom_rules_use_inclusive_bounds_and_skip_undefined_ratios(spark):
    rules = [Rule("echo", "n_dup_lines", per="n_lines", high=0.5)]
    rows = sort_by_id(
        apply_quality_rules(documents(spark, ["a\na", "a\na\na", None]), rules)
    )
    assert [row.kept for row in rows] == [True, False, True]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    (row,) = apply_quality_rules(
        with_clashing_columns(documents(spark, [None]))
    ).collect()
    assert (row.text, row.n_words, row.failed_rules) == (None, 0, ["too_short"])
    assert_columns_preserved(row, "kept", "n_words")
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_physical_plan_has_no_shuffle_explode_or_python_udf(spark):
    docs_df = spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    plan = apply_quality_rules(docs_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Exchange", "Generate", "Python", "Arrow"))
