from collections import Counter

import corpus_pipeline
from stocktide.llm import queries
from stocktide.llm.storage import stored
from tests.llm.support import (
    assert_colliding_columns_preserved,
    collect_multiset,
    split_words,
)


def run_pipeline_stages(spark, docs_df, data_dir: str) -> list:
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    *stage_dfs, chunks_df = run_pipeline_stages(
        spark, queries.read_table(spark, corpus), corpus
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = (
        df.collect() for df in stage_dfs
    )
    assert set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped)

    labels = dict(
        queries.read_table(spark, corpus, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    passed_counts = Counter(labels.get(doc.doc_id) for doc in filtered)
    label_counts = Counter(labels.values())
    assert (
        passed_counts[1] >= 0.99 * label_counts[1]
        and passed_counts[0] <= 0.05 * label_counts[0]
    )
    assert len(exact_deduped) == len(
        {"".join(split_words(doc.text)) for doc in filtered}
    )

    words_before, words_after = (
        sum(len(split_words(doc.text)) for doc in docs)
        for docs in (near_deduped, mixed)
    )
    doc_counts = Counter(doc.doc_id for doc in mixed)
    assert abs(words_after - words_before) <= 10 and max(doc_counts.values()) <= 3
    assert doc_counts.keys() < {doc.doc_id for doc in near_deduped} and all(
        doc.n_chars == len(doc.text) for doc in mixed
    )
    assert (
        Counter(chunk.doc_id for chunk in chunks_df.filter("piece = 0").collect())
        == doc_counts
    )


def test_all_stages_handle_edge_case_rows(spark, odd, tmp_path):
    spark.createDataFrame(
        [(1, 1), (6, None)], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    *stage_dfs, chunks_df = run_pipeline_stages(spark, odd, str(tmp_path))
    assert [df.count() for df in stage_dfs[:4]] == [13, 13, 9, 9]
    assert_colliding_columns_preserved(stage_dfs[-1])
    # The "books" budget runs out partway through the long document (5), so document 11 is never selected.
    assert set(collect_multiset(chunks_df, "doc_id")) == set(
        zip([-9, 5, 6, 7, None, 2**62])
    )


def test_empty_input_returns_no_sequences(spark, corpus, tmp_path):
    for name in ("documents", "labels"):
        queries.read_table(spark, corpus, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert not collect_multiset(
        corpus_pipeline.run(spark, str(tmp_path)), "sequence_id"
    )
