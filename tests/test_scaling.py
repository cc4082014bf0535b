"""Tests for the physical plan properties that determine whether queries scale on a large cluster."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from stocktide.operators.joins import look_up
from stocktide.plans import consolidation, inventory, quality, valuation
from stocktide.plans.catalog import QUERIES
from stocktide.scratch import CHECKPOINT_DIR_KEY, materialize, create_scratch_folder
from stocktide.session import settings
from tests.support import get_executed_plan

REPORT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__
    in {module.__name__ for module in (consolidation, inventory, quality, valuation)}
]
NO_AUTO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "2000",
}


@pytest.fixture
def plan(spark, awkward):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        yield lambda name: get_executed_plan(QUERIES[name](spark, awkward))


@pytest.mark.parametrize("name", REPORT_QUERIES)
def test_report_plans_avoid_unscalable_operators(plan, name):
    forbidden_pattern = "CartesianProduct|NestedLoop|SinglePartition|Python|Pandas|BroadcastHashJoin.*(?:Inner|Outer)"
    assert not re.findall(forbidden_pattern, plan(name))


def test_summary_uses_one_shuffle_with_partial_aggregation_and_column_pruning(plan):
    plan_text = plan("global_stock_summary")
    assert plan_text.count("Exchange") == 1 and "partial_sum" in plan_text
    assert "warehouse_id" not in plan_text


def test_extract_slice_pushes_down_warehouse_and_id_filters(plan):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan("extract_slice")
    ).group(1)
    assert (
        "EqualTo(warehouse_id,Ostrevane)" in pushed_filters
        and "GreaterThanOrEqual(id," in pushed_filters
    )


def test_top_items_apply_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan("top_items_by_value"))


@pytest.mark.parametrize(
    "name",
    [
        "days_of_cover",
        "stock_age",
        "stockout_spells",
        "issues_outliers",
        "unit_value_history",
    ],
)
def test_deduplication_runs_first_and_windows_share_one_additional_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("Exchange") == 2
    assert (
        plan_text.rindex("Window")
        < plan_text.index("Exchange")
        < plan_text.rindex("partial_max_by")
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn("key", join_key)
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16kb",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16kb",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | skew_join_conf):
        joined_df = look_up(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(0, 1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file_path


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        create_scratch_folder(mock_spark, "rows")


def test_settings_restores_config_on_exit(spark):
    original_conf = spark.conf.getAll
    with settings(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
