from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from stocktide.llm import quality, queries
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark, corpus):
    return queries.train_quality_model(queries.read_table(spark, corpus), corpus)


def test_classifies_held_out_documents_accurately(spark, corpus):
    report = queries.quality_scores(spark, corpus).collect()
    labels = dict(
        queries.read_table(spark, corpus, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    assert len(report) == 1000 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in report
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in report
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in report
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 0] <= 0.02 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.1 * confusion_matrix[0, 0]
    )


def test_model_is_independent_of_held_out_labels_and_row_order(
    spark, corpus, model, tmp_path
):
    flipped_label = F.when(queries.is_in_fold(0, 5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, corpus, "labels")
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    retrained = queries.train_quality_model(
        queries.read_table(spark, corpus).repartition(4), str(tmp_path)
    )
    assert retrained.bias == model.bias and np.array_equal(
        retrained.weights, model.weights
    )


def test_coordinate_descent_finds_maximum_margin():
    examples = [(np.array([0]), np.array([x])) for x in (2.0, 5.0, -2.0, -3.0)]
    weights, bias = quality.dual_coordinate_descent(
        examples, np.array([1.0, 1.0, -1.0, -1.0]), cost=10, features=1
    )
    assert (weights[0], bias) == pytest.approx((0.5, 0), abs=0.03)


def test_edge_case_scores_depend_only_on_text(spark, model, nothing):
    # Synthetic low-quality document.
    low_quality_row = (
        20,
        " ".join(
            word + "#*%&$"[len(word) % 5] * 3 for word in generate_text(20, 300).split()
        ),
    )
    docs_df = make_documents_df(spark, [*make_edge_case_rows(), low_quality_row])
    scored_df = quality.score(docs_df, model)
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert scores[2] == scores[3] == scores[4] and scores[1] == scores[-9]
    assert collect_multiset(
        quality.score(make_documents_df(spark, [(1, None)]), model), "score"
    ) == {(scores[2],): 1}
    assert scores[20] < 0.3 < min(scores[1], scores[5])
    assert_colliding_columns_preserved(scored_df, "score")
    filtered_df = quality.filter_by_quality(docs_df, model, 0.3)
    assert collect_multiset(filtered_df, "doc_id") == collect_multiset(
        scored_df.filter("score >= 0.3"), "doc_id"
    )
    assert_colliding_columns_preserved(filtered_df)
    assert not collect_multiset(quality.score(nothing, model))


def test_fit_ignores_null_conflicting_and_orphaned_labels(spark, odd):
    labels_df = spark.createDataFrame(
        [(1, None), (6, 0), (6, 1), (None, 1), (404, 0)], "doc_id long, quality int"
    )
    assert set(
        collect_multiset(quality.score(odd, quality.fit(odd, labels_df)), "score")
    ) == {(0.5,)}


@pytest.mark.parametrize("bound", [{"max_examples": 3}, {"max_indicators": 7}])
def test_training_sample_respects_size_limits(spark, bound):
    docs_df = make_documents_df(spark, [(i, "a" * (i + 2)) for i in range(20)] * 2)
    model = quality.fit(
        docs_df, spark.range(20).selectExpr("id AS doc_id", "1 AS quality"), **bound
    )
    num_word_features, num_shape_features = map(
        np.count_nonzero, np.split(model.ratios, 2)
    )
    assert (num_word_features, num_shape_features) == (3, 1)
