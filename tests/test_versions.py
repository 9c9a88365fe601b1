"""Publishing several tables as one version."""

import os

import pytest

from stockyard.sources import versions


def test_published_once_and_partial_attempts_ignored(spark, scratch):
    root = f"{scratch}/out"
    a = spark.range(3).withColumnRenamed("id", "x")
    b = spark.range(5).withColumnRenamed("id", "y")
    # A stopped run left an attempt without a marker.
    spark.range(99).write.parquet(f"{root}/v1/attempt-stopped/a")
    with pytest.raises(FileNotFoundError):
        versions.read_version(spark, root, "v1", "a")
    assert versions.publish(spark, root, "v1", {"a": a, "b": b}) is True
    assert versions.read_version(spark, root, "v1", "a").count() == 3
    assert versions.read_version(spark, root, "v1", "b").count() == 5
    assert versions.publish(spark, root, "v1", {"a": b}) is False
    assert versions.read_version(spark, root, "v1", "a").count() == 3
    assert os.path.isdir(f"{root}/v1/attempt-stopped/a")
