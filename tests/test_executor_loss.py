"""Test that job results are unchanged when all cached blocks and shuffle output are lost before each write."""

import pytest
from pyspark.sql import DataFrameWriter

from stocktide.plans.catalog import QUERIES, get_query_sql
from stocktide.scratch import cached
from tests.support import assert_matches_sql, simulate_executor_loss


def test_executor_loss_forces_recomputation_of_cached_and_shuffled_rows(spark):
    with cached(
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    ) as nano_time_df:
        initial_rows = nano_time_df.collect()
        assert nano_time_df.collect() == initial_rows
        simulate_executor_loss(spark)
        assert nano_time_df.collect() != initial_rows


@pytest.mark.parametrize(
    "name",
    [
        "global_stock_upsert",
        "ledger_load_files",
        "item_successor_rollup",
        "item_abc_classes",
        "global_stock_stream",
        "visit_stats_upsert",
    ],
)
def test_job_recovers_from_executor_loss_between_steps(
    spark, awkward, monkeypatch, name
):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = QUERIES[name](spark, awkward)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, get_query_sql(name), awkward)
