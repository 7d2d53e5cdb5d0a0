"""Read stored tables sequentially within a task, without a shuffle or sort."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from clearbook.session import session_settings

# Without this, a union of single-partition DataFrames collapses into a single partition.
_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def _balanced_union(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union `dfs` as a balanced tree, since Spark re-analyses every intermediate union."""
    mid = len(dfs) // 2
    return (
        _balanced_union(dfs[:mid]).union(_balanced_union(dfs[mid:])) if mid else dfs[0]
    )


@contextmanager
def one_task_each(chains: Sequence[Sequence[DataFrame]]) -> Iterator[DataFrame]:
    """Yield a DataFrame with one partition per chain, concatenating its DataFrames in order.

    The partitioning only holds for actions run inside the `with` block.
    """
    with session_settings(chains[0][0].sparkSession, _UNION_PARTITIONING_CONF):
        yield _balanced_union([_balanced_union(chain).coalesce(1) for chain in chains])
