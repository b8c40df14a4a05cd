"""Jobs whose work per task or per file must not grow with the table."""

import collections
import contextlib
import glob
import io
import json
import os

from ledgerlens.plans import analytics
from ledgerlens.plans.context import RunInputs
from ledgerlens.sources.tables import SCHEMAS

LEDGER = "balance_FA_01.02.2025.xlsx"


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def save(spark, folder, table, rows):
    fields = SCHEMAS[table].fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in fields) for r in rows], SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")


def ledger(spark, folder, n):
    save(spark, folder, "asset_ledger", [
        dict(source_file=LEDGER, asset_id=f"A{i}", sub_number="0", asset_name=f"Модуль {i % 3}", site=f"NS{i % 300}") for i in range(n)])


def test_each_spelling_of_a_name_is_folded_once(spark, scratch, monkeypatch):
    ledger(spark, scratch, 600)
    folded = analytics.Q.folded_names
    given = []
    monkeypatch.setattr(analytics.Q, "folded_names", lambda names: given.append(names) or folded(names))
    assert analytics._all_names(RunInputs(spark, scratch)).count() == 3
    assert given[0].count() == 3 and "parquet" not in plan_of(given[0])
