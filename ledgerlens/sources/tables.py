"""Declared schemas of the inventory tables and a loader that applies them.

Every table is read with its declared schema, so nothing is inferred at read
time and only the columns a plan uses reach the Parquet scan (Catalyst prunes
the rest and pushes filters into the scan).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, DBL, TS = T.StringType(), T.LongType(), T.DateType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Fixed-asset ledger: one row per sheet row of a monthly export.
    "asset_ledger": _schema(
        ("source_file", S), ("company_code", S), ("asset_id", S), ("sub_number", S),
        ("asset_name", S), ("inventory_no", S), ("serial_no", S), ("asset_class", S),
        ("capitalized_on", D), ("acquisition_value", DBL), ("book_value", DBL),
        ("cost_center", S), ("batch", S), ("site", S),
    ),
    # Stock ledger: one row per batch line of a monthly export; quantity is cell text.
    "stock_ledger": _schema(
        ("source_file", S), ("project_element", S), ("material_name", S),
        ("warehouse", S), ("batch", S), ("quantity", S),
    ),
    "asset_returns": _schema(
        ("source_file", S), ("asset_id", S), ("asset_name", S), ("site", S),
        ("destination", S), ("storage_code", S), ("quantity", T.DecimalType(18, 3)),
        ("logistics_comment", S), ("request_no", S),
    ),
    # Radio hardware seen in the network, one row per unit per weekly dump.
    "radio_units": _schema(
        ("dump_file", S), ("region", S), ("site", S), ("unit_type", S), ("serial_no", S),
        ("slot", S), ("hw_revision", S), ("last_seen_at", TS),
    ),
    "transport_units": _schema(
        ("source_file", S), ("site", S), ("chassis_type", S), ("board_type", S),
    ),
    "report_installs": _schema(
        ("source_file", S), ("source_row", L), ("material_name", S), ("work_kind", S),
        ("site", S), ("quantity", S), ("material_condition", S),
    ),
    "report_removals": _schema(
        ("source_file", S), ("source_row", L), ("asset_id", S), ("asset_name", S),
        ("origin", S), ("destination", S),
    ),
    "report_files": _schema(
        ("source_file", S), ("file_bytes", L), ("modified_at", TS),
        ("sheet_names", T.ArrayType(S)), ("magic", S),
    ),
    # Days on which field reports were worked and return requests received.
    "report_journal": _schema(("source_file", S), ("work_date", D)),
    "return_journal": _schema(("request_no", S), ("received_on", D)),
    "movement_requests": _schema(
        ("request_id", S), ("sent_at", TS), ("received_at", TS), ("body", S),
    ),
    "hw_catalog": _schema(("entry_no", L), ("pattern", S)),
    "match_rules": _schema(
        ("entry_no", L), ("rule_name", S), ("observed_pattern", S), ("ledger_pattern", S),
    ),
    "contractors": _schema(("contractor", S), ("storage_pattern", S)),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<data_dir>/<name>.parquet``) with its declared schema."""
    path = os.path.join(data_dir, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the tables of one data folder, each read at most once per instance."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def asset_ledger(self) -> DataFrame:
        return self._read("asset_ledger")

    @cached_property
    def stock_ledger(self) -> DataFrame:
        return self._read("stock_ledger")

    @cached_property
    def asset_returns(self) -> DataFrame:
        return self._read("asset_returns")

    @cached_property
    def radio_units(self) -> DataFrame:
        return self._read("radio_units")

    @cached_property
    def transport_units(self) -> DataFrame:
        return self._read("transport_units")

    @cached_property
    def report_installs(self) -> DataFrame:
        return self._read("report_installs")

    @cached_property
    def report_removals(self) -> DataFrame:
        return self._read("report_removals")

    @cached_property
    def report_files(self) -> DataFrame:
        return self._read("report_files")

    @cached_property
    def report_journal(self) -> DataFrame:
        return self._read("report_journal")

    @cached_property
    def return_journal(self) -> DataFrame:
        return self._read("return_journal")

    @cached_property
    def movement_requests(self) -> DataFrame:
        return self._read("movement_requests")

    @cached_property
    def hw_catalog(self) -> DataFrame:
        return self._read("hw_catalog")

    @cached_property
    def match_rules(self) -> DataFrame:
        return self._read("match_rules")

    @cached_property
    def contractors(self) -> DataFrame:
        return self._read("contractors")
