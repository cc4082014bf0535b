"""Test cluster readiness of the operators: query plans and recovery from executor loss."""

import pickle
import re
import subprocess
import sys

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrameWriter

from stocktide.llm import queries
from stocktide.session import settings
from tests.llm.support import collect_multiset
from tests.support import simulate_executor_loss, get_executed_plan

JVM_ONLY_QUERIES = [
    queries.document_shards,
    queries.exact_duplicates,
    queries.source_mix,
]
PYTHON_WORKER_QUERIES = [
    queries.near_duplicates,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.repeated_passages,
]

# Deserializes pickled tasks in a process with no access to this package or to broadcast values.
ISOLATED_WORKER_SCRIPT = """
import pickle, sys, pyspark.core.broadcast
sys.modules["stocktide"], pyspark.core.broadcast._from_id = None, int
for task in pickle.load(sys.stdin.buffer):
    pickle.loads(task)
"""


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES + PYTHON_WORKER_QUERIES)
def test_results_are_unchanged_with_shuffle_joins_and_executor_loss(
    spark, samples, monkeypatch, query
):
    corpus = str(samples / "sf0.001")
    original_write = DataFrameWriter.parquet
    plans = []
    expected = collect_multiset(query(spark, corpus))

    def write_after_executor_loss(writer, path):
        simulate_executor_loss(spark)
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        result_df = query(spark, corpus)
        simulate_executor_loss(spark)
        assert collect_multiset(result_df) == expected
    forbidden_operators = "Cartesian|NestedLoop" + "|Python|Arrow|Pandas" * (
        query in JVM_ONLY_QUERIES
    )
    assert not re.findall(
        forbidden_operators, "\n".join([*plans, get_executed_plan(result_df)])
    )


@pytest.mark.parametrize(
    "query", [*PYTHON_WORKER_QUERIES, queries.quality_scores, queries.secret_findings]
)
def test_tasks_deserialize_on_executors_without_package_installed(
    spark, samples, monkeypatch, query
):
    original_dumps = CloudPickleSerializer.dumps
    serialized_tasks = []

    def serialize_and_capture(serializer, task):
        serialized_tasks.append(original_dumps(serializer, task))
        return serialized_tasks[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_capture)
    query(spark, str(samples / "sf0.001"))
    worker = subprocess.run(
        [sys.executable, "-c", ISOLATED_WORKER_SCRIPT],
        input=pickle.dumps(serialized_tasks),
        capture_output=True,
    )
    assert serialized_tasks and worker.returncode == 0, worker.stderr.decode()
