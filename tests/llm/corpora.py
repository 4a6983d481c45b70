"""Helpers for building small test corpora."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Internal and output column names used by the operators, plus one that needs quoting.
CLASHING_NAMES = """
    row _fields digest found parts spans terms key size copies stratum node version repeats result
    kept n_words score n_tokens length lane pos col label draw a.b id mark origin stays tree start
    end level own pair n_a n_best groups rank slot before
""".split()

_FUNCTION_WORDS = ["the", "of", "and", "to", "with"]


def documents(spark, texts, ids=None, sources=None):
    """Create a documents DataFrame from the texts, numbered from 0 unless `ids` is given."""
    columns = {
        "doc_id": list(range(len(texts)) if ids is None else ids),
        "text": texts,
        "lang": [None] * len(texts),
        "source": sources or ["web"] * len(texts),
        "n_chars": [text and len(text) or 0 for text in texts],
    }
    return spark.createDataFrame(pa.table(columns, DOCUMENT_SCHEMA))


def with_clashing_columns(df):
    """Add each missing column in CLASHING_NAMES, using the column name as its value."""
    missing_columns = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in missing_columns))


def assert_columns_preserved(row, *overwritten):
    """Assert that the row's clashing columns are unchanged, except for those in `overwritten`."""
    preserved = [name for name in CLASHING_NAMES if name not in overwritten]
    assert [row[name] for name in preserved] == preserved


def sort_by_id(df):
    """Collect the DataFrame and return its rows sorted by doc_id."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def random_words(seed, count):
    """Generate words that the quality rules treat as prose; no long n-grams recur across seeds."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if i % 4 == 0
            else "".join(rng.choices("ghiklmnoprstu", k=6))
        )
        for i in range(count)
    ]


def random_text(seed, count=80):
    return " ".join(random_words(seed, count))


def split(text):
    """Split the text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]
