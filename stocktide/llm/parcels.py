"""Route n-grams to language model shards, and lookup results back, batched into a few large rows.

A *message* (or parcel) is one row holding a sender's distinct n-grams for a range of shards. If every text block sent
one to every shard, the row count would grow quadratically with corpus size, so each sender emits at most `fan_out`
messages. A message addressed to several shards goes to a relay: a task that merges about one shard's worth of messages
for the same range and splits the result into narrower ranges. Routing does not affect counts or lookup results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from stocktide.llm.ngrams import Ngrams, pack_arrays, unpack_arrays
from stocktide.llm.storage import stored
from stocktide.llm.trie import LookupResult

FAN_OUT = 2**10
# Each lookup or relay task handles roughly this many blocks' worth of requests.
BLOCKS_PER_TASK = 4

MESSAGE_SCHEMA = pa.schema(
    {"sender": pa.int64(), "shard": pa.int32(), "packed": pa.binary()}
)


class ShardRouter:
    """Route messages to the shards delimited by `bounds`. A message's `shard` is the first shard of its range.

    After n hops a range is `spans[n]` shards wide. When `num_blocks` is large relative to the model, each shard is
    served by several tasks (`lanes`). This class is serialized to executors, so it uses nothing outside this subpackage.
    """

    def __init__(
        self, spark: SparkSession, bounds: np.ndarray, fan_out: int, num_blocks: int = 0
    ):
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        self.bounds = spark.sparkContext.broadcast(bounds)
        self.order = len(bounds)
        self.shards = bounds.shape[1] - 1
        self.lanes = max(1, math.ceil(num_blocks / (BLOCKS_PER_TASK * self.shards)))
        self.hops = next(hops for hops in count(1) if fan_out**hops >= self.shards)
        branching_factor = next(
            factor for factor in count(1) if factor**self.hops >= self.shards
        )
        self.spans = [
            branching_factor**hops_left for hops_left in range(self.hops, -1, -1)
        ]

    def count_parcels(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        outer_counts: np.ndarray | None = None,
        hop: int = 0,
        first_shard: int = 0,
    ) -> Iterator[dict]:
        """Split n-gram counts into messages for the next hop, each with the prefix counts of its two boundaries.

        A relay has only partial counts for the prefixes of its own boundaries, so it reads those from `outer_counts`.
        """
        split_points = self._stops(hop, first_shard)
        boundaries = self.bounds.value[:, split_points]
        cumulative_counts = np.cumulative_sum(counts, include_initial=True)
        starts, stops = ngrams.prefix_ranges(boundaries)
        boundary_counts = cumulative_counts[stops] - cumulative_counts[starts]
        if outer_counts is not None:
            for endpoint in ([0], [-1]):
                same_prefix = np.logical_and.accumulate(
                    boundaries == boundaries[:, endpoint]
                )
                boundary_counts = np.where(
                    same_prefix, outer_counts[:, endpoint], boundary_counts
                )
        for i, rows in enumerate(map(slice, starts[-1], starts[-1][1:])):
            prefix_counts = boundary_counts[:, i : i + 2]
            if rows.start < rows.stop or prefix_counts.any():
                yield {
                    "shard": split_points[i],
                    "packed": ngrams.pack(rows, counts[rows], prefix_counts),
                }

    def merge_counts(
        self, messages: pa.Table, hop: int = -1
    ) -> tuple[Ngrams, np.ndarray, np.ndarray]:
        """Return a range's merged n-grams (including both boundaries), their counts and the boundary prefix counts."""
        first_shard = messages["shard"][0].as_py()
        bounds = self.bounds.value[:, [first_shard, self._end(hop, first_shard)]]
        parts = [
            Ngrams(
                bounds.ravel(),
                np.arange(bounds.size, dtype=np.int32).reshape(bounds.shape),
            )
        ]
        part_counts = [np.zeros(2, np.uint8)]
        boundary_counts = np.zeros(bounds.shape, np.int64)
        for packed in messages["packed"]:
            part, (counts, prefix_counts) = Ngrams.unpack(packed.as_py(), self.order)
            parts.append(part)
            part_counts.append(counts)
            boundary_counts += prefix_counts.astype(np.int64).reshape(bounds.shape)
        ngrams, row_indices = Ngrams.union(parts)
        return (
            ngrams,
            np.bincount(row_indices, np.concatenate(part_counts)).astype(np.int64),
            boundary_counts,
        )

    def question_parcels(
        self, sender: int, ngrams: Ngrams, hop: int = 0, first_shard: int = 0
    ) -> pa.Table:
        """Split a sender's n-grams into lookup requests for the next hop."""
        split_points = self._stops(hop, first_shard)
        starts, _ = ngrams.prefix_ranges(self.bounds.value[:, split_points])
        requests = [
            {
                "sender": sender,
                "shard": shard,
                "packed": ngrams.pack(slice(start, stop)),
            }
            for shard, (start, stop) in zip(split_points, pairwise(starts[-1]))
            if start < stop
        ]
        return pa.Table.from_pylist(requests, MESSAGE_SCHEMA)

    def questions(self, requests: pa.Table) -> Iterator[Ngrams]:
        return (
            Ngrams.unpack(packed.as_py(), self.order)[0]
            for packed in requests["packed"]
        )

    def merge_answers(self, responses: pa.Table) -> LookupResult:
        """Merge the responses for one sender into a single lookup result, in the order of its n-grams."""
        unpacked = (
            unpack_arrays(packed.as_py())
            for packed in responses.sort_by("shard")["packed"]
        )
        counts, probabilities, backoffs = zip(*unpacked)

        def concat_levels(parts: tuple[np.ndarray, ...]) -> np.ndarray:
            return np.hstack(
                [
                    part.reshape(self.order - 1, len(part_counts))
                    for part, part_counts in zip(parts, counts)
                ]
            )

        return LookupResult(
            np.concatenate(counts).astype(np.int64),
            concat_levels(probabilities),
            concat_levels(backoffs),
        )

    def _end(self, hop: int, first_shard: int) -> int:
        return min(first_shard + self.spans[hop], self.shards)

    def _stops(self, hop: int, first_shard: int) -> list[int]:
        """Return the first shard of each subrange for the next hop, followed by the end of the current range."""
        end = self._end(hop, first_shard)
        return [*range(first_shard, end, self.spans[hop + 1]), end]


def shuffle_counts(
    router: ShardRouter, messages: DataFrame, hop: int = 1
) -> GroupedData:
    """Shuffle count messages to their destinations and return one group per shard."""

    def relay_counts(group: pa.Table) -> pa.Table:
        outgoing = router.count_parcels(
            *router.merge_counts(group, hop), hop, group["shard"][0].as_py()
        )
        return pa.Table.from_pylist(list(outgoing), MESSAGE_SCHEMA)

    # Salt by partition id so each task gets the same sums even if a lost partition is recomputed with different blocks.
    grouped = _group_by_task(router, messages, F.spark_partition_id(), hop)
    if hop == router.hops:
        return grouped
    return shuffle_counts(
        router, grouped.applyInArrow(relay_counts, messages.schema), hop + 1
    )


def lookup_ngrams(
    router: ShardRouter,
    requests: DataFrame,
    open_shard: Callable[[int], Callable[[Ngrams], LookupResult]],
    hop: int = 1,
) -> DataFrame:
    """Return one response message per request message. `open_shard` returns the lookup function for a shard.

    A relay deduplicates the n-grams it forwards and keeps an index mapping per sender to route the results back.
    """

    def serve_requests(group: pa.Table) -> pa.Table:
        return _build_responses(
            group, map(open_shard(group["shard"][0].as_py()), router.questions(group))
        )

    def relay_requests(group: pa.Table) -> pa.Table:
        parts = list(router.questions(group))
        relay_ids = group["task"].cast(pa.int64())
        ngrams, row_indices = Ngrams.union(parts)
        sender_rows = np.split(
            row_indices, np.cumsum([part.columns.shape[1] for part in parts])[:-1]
        )
        mappings = _build_responses(
            group, ([np.diff(rows, prepend=0)] for rows in sender_rows)
        ).append_column("relay", relay_ids)
        outgoing = router.question_parcels(
            relay_ids[0].as_py(), ngrams, hop, group["shard"][0].as_py()
        )
        return pa.concat_tables([mappings, outgoing], promote_options="default")

    def relay_responses(mappings: pa.Table, response_group: pa.Table) -> pa.Table:
        result = router.merge_answers(response_group)
        sender_rows = (
            unpack_arrays(packed.as_py())[0].cumsum(dtype=np.int64)
            for packed in mappings["packed"]
        )
        return _build_responses(
            mappings, ([field[..., rows] for field in result] for rows in sender_rows)
        )

    grouped = _group_by_task(router, requests, F.xxhash64("sender"), hop)
    if hop == router.hops:
        return stored(grouped.applyInArrow(serve_requests, requests.schema))
    relayed = stored(
        grouped.applyInArrow(relay_requests, f"{requests.schema.toDDL()}, relay long")
    )
    responses = lookup_ngrams(
        router, relayed.filter("relay IS NULL").drop("relay"), open_shard, hop + 1
    )
    cogrouped = (
        relayed.filter("relay IS NOT NULL")
        .groupBy("relay")
        .cogroup(responses.groupBy("sender"))
    )
    return stored(cogrouped.applyInArrow(relay_responses, requests.schema))


def _group_by_task(
    router: ShardRouter, messages: DataFrame, salt: Column, hop: int
) -> GroupedData:
    """Distribute each range's messages across its tasks by `salt`. A range has `router.lanes` tasks per shard."""
    first_shard = F.col("shard").cast("long")
    range_width = F.least(F.lit(router.spans[hop]), router.shards - first_shard)
    task_id = (
        first_shard * router.lanes + F.pmod(salt, range_width * router.lanes)
    ).cast("int")
    # Put one group in each partition. Hash partitioning would give some partitions several and leave others empty.
    return (
        messages.withColumn("task", task_id)
        .repartitionById(router.shards * router.lanes, "task")
        .groupBy("task")
    )


def _build_responses(
    requests: pa.Table, payloads: Iterator[Sequence[np.ndarray]]
) -> pa.Table:
    packed = [pack_arrays(*arrays) for arrays in payloads]
    return pa.table(
        [requests["sender"], requests["shard"], packed], schema=MESSAGE_SCHEMA
    )
