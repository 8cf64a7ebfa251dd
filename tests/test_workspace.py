"""Tests for scratch space and for threads that submit Spark actions concurrently."""

import threading

from lakesift.concurrency import parallel_map
from lakesift.storage import locations
from lakesift.storage.workspace import (
    materialize,
    new_scratch_location,
    short_lived_scratch,
)


def test_scratch_space_is_under_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    for file in materialize(spark.range(3)).inputFiles():
        assert locations.path_of(file).startswith(locations.path_of(checkpoint_dir))


def test_short_lived_scratch_deletes_only_data_created_in_its_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_location = new_scratch_location(spark, "table")
        spark.range(3).write.parquet(temp_location)
        assert locations.exists(temp_location)
    assert not locations.exists(temp_location)
    assert retained_df.count() == 3


def test_threads_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(4)

    def write_then_read(number):
        sc.setLocalProperty("test.own", str(number))
        write_barrier.wait(timeout=60)
        return sc.getLocalProperty("test.inherited"), sc.getLocalProperty("test.own")

    sc.setLocalProperty("test.inherited", "yes")
    assert parallel_map(spark, write_then_read, range(4)) == [
        ("yes", str(number)) for number in range(4)
    ]
