"""How stored tables are written."""

import pathlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import storage


@pytest.fixture()
def no_adaptive_execution(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_a_single_partition_is_written_by_the_tasks_that_hold_its_rows(spark, scratch, no_adaptive_execution):
    rows = spark.range(0, 400, 1, 4).withColumn("export", F.lit("a"))
    stored = storage.store(rows, f"{scratch}/t", ["export"], rebalance=False)
    assert sorted(r.id for r in stored.collect()) == list(range(400))
    assert len(list(pathlib.Path(scratch).glob("t/export=a/*.parquet"))) == 4
