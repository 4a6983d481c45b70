"""Tests for word splitting, n-gram hashing and join prefiltering."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gaugeline.llm.columns import normalise_whitespace
from gaugeline.llm.key_filter import prefilter_by_keys, with_candidate_flag
from gaugeline.llm.words import Words, hash_ngrams
from gaugeline.skew.bloom import FILTER_BYTES_SETTING
from tests.llm.corpora import sort_by_id, documents, split
from tests.support.sessions import session_settings

TEXT_FRAGMENTS = [
    "a",
    "é",
    "\0",
    "\xa0",
    "\x1c",
    "eight ch",
    "sevench",
    " ",
    " ",
    "\n",
    "\x0b",
    "\r\n",
]
TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 40)) for n in range(300)
]


def test_ngram_hashes_match_if_and_only_if_ngrams_are_equal():
    words = Words.of(pa.array(["unused", None, *TEXTS])[1:])
    assert words.counts.tolist() == [len(split(text)) for text in [None, *TEXTS]]
    all_words = [word for text in TEXTS for word in split(text)]
    for size in (1, 2, 5):
        ngrams = [
            tuple(all_words[i : i + size]) for i in range(len(all_words) - size + 1)
        ]
        hashes = hash_ngrams(words.hashes(), size)
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(np.unique(hashes))
        )


def test_ngrams_of_different_lengths_hash_differently():
    ngrams = [ngram for size in range(1, 9) for ngram in product([1, 2], repeat=size)]
    assert len(
        {hash_ngrams(np.array(ngram, np.uint64), len(ngram))[0] for ngram in ngrams}
    ) == len(ngrams)


def test_normalise_whitespace_matches_split_and_join(spark):
    rows = sort_by_id(
        documents(spark, TEXTS).withColumn("text", normalise_whitespace(col("text")))
    )
    assert [row.text for row in rows] == [" ".join(split(text)) for text in TEXTS]


@pytest.mark.parametrize("count", [100_000, 2_000_000])
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, count):
    df = spark.range(count)
    filtered_df = prefilter_by_keys(df, df.filter("id % 10 = 0"), ["id"])
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == count // 10 and false_positives < count // 1000


@pytest.mark.parametrize(
    ("filter_bytes", "suspects"), [(1000, range(1000, 2000)), (100, [10_000])]
)
def test_bloom_filter_respects_memory_limit_without_losing_rows(
    spark, filter_bytes, suspects
):
    df = spark.range(10_000)
    with session_settings(spark, {FILTER_BYTES_SETTING: str(filter_bytes)}):
        rows = with_candidate_flag(
            df, df.filter("id % 10 = 0"), ["id"], "is_suspect"
        ).collect()
    assert sorted(row.id for row in rows) == list(range(10_000))
    assert all(row.is_suspect for row in rows if row.id % 10 == 0)
    assert sum(row.is_suspect for row in rows) in suspects
