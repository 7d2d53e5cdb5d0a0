"""Measure query cost from Spark's physical plan metrics. Does not require the Spark UI."""

import time
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, monotonically_increasing_id, xxhash64

# `monotonically_increasing_id` stores the row index within a partition in its low 33 bits.
ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class ExecutionMetrics:
    """Runtime and data movement. `largest_task_rows` is the maximum result row count per task."""

    seconds: float
    result_rows: int
    largest_task_rows: int
    shuffles: int
    broadcasts: int
    shuffled_rows: int
    shuffled_bytes: int
    broadcast_bytes: int


def _child_nodes(node, node_type: str) -> list:
    if node_type == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if node_type.endswith("QueryStageExec"):
        return [node.plan()]
    if node_type == "InMemoryTableScanExec":
        return [node.relation().cachedPlan()]
    children = node.children()
    return [children.apply(index) for index in range(children.size())]


def _executed_nodes(dfs: list[DataFrame]) -> dict[str, list]:
    """Return the executed plan nodes by type. Nodes in a shared cached plan are counted once."""
    nodes, seen = defaultdict(list), set()
    stack = [df._jdf.queryExecution().executedPlan() for df in dfs]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        stack += _child_nodes(node, node_type)
        if (node_type, node.id()) not in seen:
            seen.add((node_type, node.id()))
            nodes[node_type].append(node)
    return nodes


def _sum_metric(nodes: list, name: str) -> int:
    return sum(node.metrics().apply(name).value() for node in nodes)


def measure_execution(
    build_query: Callable[[], DataFrame | list[DataFrame]],
) -> ExecutionMetrics:
    """Fully evaluate the DataFrames from `build_query` and return metrics, without writing output.

    The runtime includes building them, such as hot key detection. Single-partition exchanges,
    which gather a few rows per task for a global aggregate or top-N, do not count as shuffles.
    """
    start_time = time.perf_counter()
    query = build_query()
    dfs = query if isinstance(query, list) else [query]
    task_row_number = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) + 1
    probes = [
        df.select(
            task_row_number.alias("row"), xxhash64(*df.columns).alias("digest")
        ).agg(
            count("*").alias("rows"), F.max("row").alias("largest"), bit_xor("digest")
        )
        for df in dfs
    ]
    results = [probe.collect()[0] for probe in probes]
    seconds = time.perf_counter() - start_time

    nodes = _executed_nodes(probes)
    broadcasts = nodes["BroadcastExchangeExec"]
    shuffles = [
        node
        for node in nodes["ShuffleExchangeExec"]
        if node.outputPartitioning().toString() != "SinglePartition"
    ]
    return ExecutionMetrics(
        seconds=round(seconds, 3),
        result_rows=sum(result.rows for result in results),
        largest_task_rows=max(result.largest or 0 for result in results),
        shuffles=len(shuffles),
        broadcasts=len(broadcasts),
        shuffled_rows=_sum_metric(shuffles, "shuffleRecordsWritten"),
        shuffled_bytes=_sum_metric(shuffles, "shuffleBytesWritten"),
        broadcast_bytes=_sum_metric(broadcasts, "dataSize"),
    )
