"""Staged tables in the checkpoint folder."""

import time

from retailstar.session import stage


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_staging_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    staged = stage(spark.range(1000).repartition(7, "id"))
    wait = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < wait:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert staged.count() == 1000


def test_more_tasks_for_a_while(spark, scratch):
    from retailstar.session import at_least_tasks

    spark.range(400).repartition(40).write.parquet(f"{scratch}/many-files")
    tasks = lambda: spark.read.parquet(f"{scratch}/many-files").rdd.getNumPartitions()
    before = tasks()
    with at_least_tasks(spark, 40):
        assert tasks() == 40
    assert tasks() == before < 40
