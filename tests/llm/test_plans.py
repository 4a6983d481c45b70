"""Test the corpus plans on the sample tables against reference SQL and held-out labels."""

import duckdb
import pytest

from gaugeline.llm import plans, statements
from tests.support.compare import assert_same_rows, collect_dicts


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.quality_rule_report, statements.QUALITY_RULE_REPORT),
        (plans.repeated_passage_report, statements.REPEATED_PASSAGE_REPORT),
        (plans.nearest_vectors, statements.NEAREST_VECTORS),
        (plans.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES),
        (plans.exact_duplicate_report, statements.EXACT_DUPLICATE_REPORT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_reference_sql(spark, sample_folder, plan, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_folder}/{table}.parquet").to_view(table)
        expected = connection.sql(statement).to_arrow_table().to_pylist()
    assert_same_rows(collect_dicts(plan(spark, sample_folder)), expected)


def test_quality_scores_predict_held_out_labels(spark, sample_folder):
    labels_df = plans.read_table(spark, sample_folder, "labels")
    held_out_df = (
        plans.quality_scores(spark, sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] >= 0.93
