"""Streaming plans over a data folder: a table is read as a stream of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans.storage import default_store
from ledgerlens.streaming import movements as SM
from ledgerlens.streaming import units as SU


def _table(data_dir: str, name: str) -> str:
    """A pattern that only the table's path fits: file streams take a single file by pattern, but not by path."""
    return f"{data_dir}/{name}[.]parquet"


def movement_stream(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Movement requests recorded continuously; per request: status, reason and line counts."""
    store = store_dir or default_store(spark, "movement_stream", data_dir)
    SM.run(spark, _table(data_dir, "movement_requests"), store)
    return SM.recorded(spark, store)


def daily_movement_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Requests per day of sending, split into on-time and late arrivals, from the request stream."""
    store = store_dir or default_store(spark, "movement_stream", data_dir)
    SM.run(spark, _table(data_dir, "movement_requests"), store)
    return SM.daily_counts(spark, store)


def unit_last_seen(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per serial number, the most recent observed site as weekly dumps stream in."""
    store = store_dir or default_store(spark, "unit_last_seen", data_dir)
    SU.run(spark, _table(data_dir, "radio_units"), store)
    return SU.current(spark, store)
