"""Tests for checkpointing, caching and unpersisting intermediate results."""

from types import SimpleNamespace

import pytest

from clearbook.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize_small,
    reused,
    reused_in_turn,
    get_checkpoint_dir,
)
from clearbook.sources.parquet import write_noop
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    with_row_counter,
    has_cached_tables,
)


def make_fake_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {CHECKPOINT_DIR_SETTING: "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(make_fake_session(master, {}))


@pytest.mark.parametrize("rows", [0, 5, 6])
def test_materialize_small_preserves_rows_and_evaluates_once_at_any_size(spark, rows):
    source_df, rows_read = with_row_counter(spark.range(rows))
    materialized_df = materialize_small(source_df, max_rows=5)
    assert_same_rows(materialized_df, zip(range(rows)))
    assert rows_read.value == rows
    assert bool(materialized_df.inputFiles()) == (rows > 5)


def test_cache_is_released_on_outermost_context_exit_even_on_error(spark):
    with pytest.raises(SimulatedCrash), reused(spark.range(3), eager=True) as cached_df:
        with reused(cached_df):
            pass
        assert has_cached_tables(spark)
        raise SimulatedCrash
    assert not has_cached_tables(spark)


def test_source_is_unpersisted_after_derived_df_is_cached(spark):
    source_df, rows_read = with_row_counter(spark.range(10))
    with reused_in_turn(source_df, lambda df: df.limit(df.count() // 2)) as derived_df:
        assert not source_df.storageLevel.useDisk
        assert derived_df.count() == derived_df.count() == 5 and rows_read.value == 10


def test_noop_write_evaluates_every_row(spark):
    source_df, rows_read = with_row_counter(spark.range(10))
    write_noop(source_df)
    assert rows_read.value == 10
