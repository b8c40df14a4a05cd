"""Inputs of one run over a data folder: tables, chosen snapshots and validated rules.

Each choice (newest export, newest dump, accepted rules) is made once per run
and reused by every plan that needs it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import rules as R
from ledgerlens.sources import snapshots as S
from ledgerlens.sources.tables import Tables


class RunInputs:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)

    # -- snapshots: each kind is looked up in its own table, when it is first needed
    def _latest(self, snaps: list[S.Snapshot], kind: str) -> S.Snapshot:
        if not snaps:
            raise S.NoSnapshotError(f"no validly named {kind} snapshot")
        return snaps[-1]

    @cached_property
    def assets_export(self) -> S.Snapshot:
        return self._latest(self.asset_exports, "assets")

    @cached_property
    def stock_export(self) -> S.Snapshot:
        return self._latest(self.stock_exports, "stock")

    @cached_property
    def transport_export(self) -> S.Snapshot:
        return self._latest(S.ordered_exports(self.t.transport_units, "transport"), "transport")

    @cached_property
    def dump(self) -> S.Snapshot:
        return self._latest(self.dumps, S.DUMP_KIND)

    @cached_property
    def asset_exports(self) -> list[S.Snapshot]:
        return S.ordered_exports(self.t.asset_ledger, "assets")

    @cached_property
    def stock_exports(self) -> list[S.Snapshot]:
        return S.ordered_exports(self.t.stock_ledger, "stock")

    @cached_property
    def dumps(self) -> list[S.Snapshot]:
        return S.ordered_dumps(self.t.radio_units)

    def assets(self, snapshot: S.Snapshot | None = None) -> DataFrame:
        return S.rows_of(self.t.asset_ledger, snapshot or self.assets_export)

    def stock(self, snapshot: S.Snapshot | None = None) -> DataFrame:
        return S.rows_of(self.t.stock_ledger, snapshot or self.stock_export)

    def transport(self, snapshot: S.Snapshot | None = None) -> DataFrame:
        return S.rows_of(self.t.transport_units, snapshot or self.transport_export)

    def units(self, snapshot: S.Snapshot | None = None) -> DataFrame:
        return S.rows_of(self.t.radio_units, snapshot or self.dump, "dump_file")

    def tagged_units(self) -> DataFrame:
        """Rows of every tagged dump, with their week tag."""
        from pyspark.sql import functions as F
        return (self.t.radio_units.withColumn("week_tag", S.week_tag("dump_file"))
                .where(F.col("week_tag").isNotNull()))

    # -- rules ---------------------------------------------------------------
    @cached_property
    def _validated(self) -> tuple[list[tuple], DataFrame]:
        rows = R.validated_rows(R.radio_rule_rows(self.t.hw_catalog).unionByName(
            R.transport_rule_rows(self.t.match_rules)))
        return rows, self.spark.createDataFrame(rows, R.VALIDATION_SCHEMA)

    @cached_property
    def validation(self) -> DataFrame:
        return self._validated[1]

    @cached_property
    def radio_rules(self) -> list[R.Rule]:
        return R.accepted_from_rows(self._validated[0], R.RADIO)

    @cached_property
    def transport_rules(self) -> list[R.Rule]:
        return R.accepted_from_rows(self._validated[0], R.TRANSPORT)

    @cached_property
    def catalog_entries(self) -> list[str]:
        return [r[2] for r in self._validated[0] if r[0] == R.RADIO and r[2] not in (None, "")]

    @cached_property
    def accepted_catalog_entries(self) -> list[str]:
        return [r.rule_name for r in self.radio_rules]
