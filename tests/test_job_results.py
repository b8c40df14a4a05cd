"""Jobs over a small data folder made up for these tests, with the rows each job must return written by hand."""

import datetime
import decimal
import json
import os

import pytest

from conftest import as_bag
from ledgerlens.plans import  movements, reconciliation
from ledgerlens.sources.tables import SCHEMAS

OLD, NEW = "balance_FA_01.01.2025.xlsx", "balance_FA_01.02.2025.xlsx"
OLD_STOCK, STOCK = "balance_STOCK_01.01.2025.xlsx", "balance_STOCK_01.02.2025.xlsx"
TRANSPORT = "transport_hw_01.02.2025.xlsx"
JANUARY, FEBRUARY = datetime.date(2025, 1, 1), datetime.date(2025, 2, 1)
SHEETS = ["монтаж", "демонтаж"]


def at(day, hour=0):
    return datetime.datetime(2025, 1, day, hour)


def asset(file, asset_id, sub_number, name, site, batch=None, serial_no=None):
    return dict(source_file=file, asset_id=asset_id, sub_number=sub_number, asset_name=name, site=site, batch=batch,
                serial_no=serial_no)


def unit(dump, region, site, unit_type, serial_no):
    return dict(dump_file=dump, region=region, site=site, unit_type=unit_type, serial_no=serial_no)


# Made-up movement requests: r1 is sent twice, r2 is damaged on purpose.
ITEMS = {"items": [
    {"id": 1, "type": "montage", "data": {"name": "Модуль", "sap": "ТМЦ", "destination": "NS1", "count": 1}},
    {"id": 2, "type": "demontage", "data": {"name": "Старый", "sap": "A1", "baseStation": None, "warehouse": "WH1",
                                            "destination": "NS2"}},
    {"id": 3, "type": "montage", "destination": "NS3", "data": {"sap": "A7", "warehouse": "WH1"}}]}

TABLES = {
    "asset_ledger": [
        asset(OLD, "A1", "0", "Радиомодуль RRU1", "NS1"), asset(OLD, "A2", "0", "Блок BBU5", "NS1"),
        asset(OLD, "A3", "0", "Плата", "NS2"),
        asset(NEW, "A1", "0", "Радиомодуль RRU1", "NS1", "B1", "s1"), asset(NEW, "A2", "0.0", "Блок BBU5", "NS3", "B1", "S2"),
        asset(NEW, "A2", "1", "Кабель RRU1", "NS3", "B1"), asset(NEW, "A4", "0", "RRU1 запасной", "WH1", "B2", "s4"),
        asset(NEW, None, "0", "RRU1", "NS1"), asset(NEW, "A5", "0", "Антенна", "NS1"),
        asset("balance_FA_31.02.2025.xlsx", "A9", "0", "RRU1", "NS9")],
    "stock_ledger": [dict(zip(("source_file", "project_element", "material_name", "warehouse", "batch", "quantity"), r,
                              strict=True)) for r in [
        (STOCK, "P1", "Модуль", "WH1", "B2", " 2 "), (STOCK, "P1", "Модуль", "WH1", "B2", "1,5"),
        (STOCK, "P2", "Кабель", "WH1", None, "1.0"), (STOCK, "P3", "Кабель", "WH2", "B1", "0"),
        (OLD_STOCK, "P1", "Модуль", "WH1", "B2", "7.25")]],
    "asset_returns": [
        dict(source_file="v.xlsx", asset_id="A8", site="NS1", storage_code=" x-sk01 ", quantity=decimal.Decimal("2.000")),
        dict(source_file="v.xlsx", asset_id="A8", site="NS1", storage_code="SK02"),
        dict(source_file="v.xlsx", asset_id="A8", site="NS1")],
    "contractors": [dict(contractor="Сигма", storage_pattern="SK01|R214"), dict(contractor="Вектор", storage_pattern="SK02|R377")],
    "radio_units": [
        unit("hwinv_W2501.zip", "NS", "NS1", "RRU1", "s1"), unit("hwinv_W2501.zip", "NS", "NS1", "BBU5", "s2"),
        unit("hwinv_W2502.zip", "NS", "NS1", "RRU1", "S1"), unit("hwinv_W2502.zip", "ns ", "NS2", "RRU1 rev2", "s2 "),
        unit("hwinv_W2502.zip", "NS", "NS2", "ZZZ", "s7"), unit("hwinv_W2502.zip", "MS", "MS1", "RRU1", "s8"),
        unit("hwinv.zip", "NS", "NS9", "RRU1", "s1")],
    "transport_units": [
        dict(source_file=TRANSPORT, site="NS1", chassis_type="CH1"), dict(source_file=TRANSPORT, site="NS4", chassis_type="ch3"),
        dict(source_file=TRANSPORT, site="NS1", chassis_type="CH1", board_type="Board7"),
        dict(source_file=TRANSPORT, chassis_type="CH2"), dict(source_file=TRANSPORT)],
    "hw_catalog": [dict(entry_no=i, pattern=p) for i, p in enumerate(["RRU1", "BBU5", "RRU{A}", "RRU1"], 1)],
    "match_rules": [dict(entry_no=i, rule_name=n, observed_pattern=o, ledger_pattern=p) for i, (n, o, p) in enumerate(
        [("Шасси", "^CH", "RRU"), ("Пусто", " ", "x"), ("Не видно", "NOPE", "RRU"), ("Не учтено", "CH", "NOPE")], 1)],
    "report_files": [
        dict(source_file="f1", magic="504b0304", sheet_names=SHEETS, modified_at=at(5)),
        dict(source_file="f2", magic="3c68746d", sheet_names=SHEETS, modified_at=at(9)),
        dict(source_file="f3", magic="504b0304", sheet_names=SHEETS[:1], modified_at=at(9)),
        dict(source_file="f4", magic="504b0304", sheet_names=SHEETS, modified_at=at(4))],
    "report_installs": [dict(zip(SCHEMAS["report_installs"].fieldNames(), r, strict=True)) for r in [
        ("f1", 9, "Модуль", "монтаж", "NS1", "2", "новое"), ("f1", 10, "Модуль", None, "", "1.5", "новое"),
        ("f1", 11, "Кабель", "монтаж", None, "1", "новое"), ("f1", 12, "Кабель", "монтаж", "NS1", "3", "б/у"),
        ("f1", 13, "Кабель", "монтаж", "null", "3", "новое"), ("f2", 9, "Модуль", "монтаж", "NS1", "9", "новое")]],
    "report_removals": [dict(zip(SCHEMAS["report_removals"].fieldNames(), r, strict=True)) for r in [
        ("f1", 6, "A4", "Модуль", "WH1", "ns5"), ("f1", 7, "A1", None, "NS2", "NS7"), ("f1", 8, "A1", "x", "null", "NS7"),
        ("f1", 9, "A2", "x", "NS3", "WH1"), ("f2", 6, "A1", "x", "NS1", "NS2")]],
    "movement_requests": [
        dict(request_id="r1", sent_at=at(1), received_at=at(2), body=json.dumps(ITEMS)),
        dict(request_id="r1", sent_at=at(1), received_at=at(3), body='{"items": []}'),
        dict(request_id="r2", sent_at=at(1), received_at=at(2), body="x")],
}


def write_table(spark, folder, name, rows):
    names = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name]).coalesce(1).write.mode(
        "overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("inventory"))
    for name, rows in TABLES.items():
        write_table(spark, path, name, rows)
    return path


UNITS = [("P1", "Модуль", "WH1", "B2", 1, 1, "A4", "RRU1 запасной"), ("P1", "Модуль", "WH1", "B2", 2, 1, "A4", "RRU1 запасной"),
         ("P2", "Кабель", "WH1", "ТМЦ", 1, 1, "ТМЦ", "ТМЦ")]
RADIO = [("RRU1", "NS1", 1, 1, 0), ("RRU1", "NS2", 1, 0, 1)]
CHASSIS = [("Шасси", "NS1", 1, 1, 0), ("Шасси", "NS4", 1, 0, 1)]
INSTALL_ROWS = [(9, "Модуль", "монтаж", "NS1", "2", "новое"), (10, "Модуль", "", "", "1.5", "новое"),
                (12, "Кабель", "монтаж", "NS1", "3", "б/у")]
REMOVAL_ROWS = [(6, "A4", "Модуль", "WH1", "ns5", None), (7, "A1", "", "NS2", "NS7", None), (9, "A2", "x", "NS3", "WH1", None)]


def test_a_removed_rule_leaves_no_old_results(spark, scratch):
    for name, rows in TABLES.items():
        write_table(spark, scratch, name, rows)
    assert reconciliation.reconciliation_run(spark, scratch).count() == len(RADIO + CHASSIS)
    write_table(spark, scratch, "hw_catalog", TABLES["hw_catalog"][1:2])
    assert {r.family for r in reconciliation.reconciliation_run(spark, scratch).collect()} == {"transport"}


@pytest.fixture
def changing(spark, scratch):
    """A copy of the data folder whose tables a test may replace."""
    for name, rows in TABLES.items():
        write_table(spark, scratch, name, rows)
    return scratch


def test_requests_that_changed_leave_no_old_lines(spark, changing):
    assert {r.request_id: r.install_lines for r in movements.record_movements(spark, changing).collect()} == {"r1": 2, "r2": 0}
    write_table(spark, changing, "movement_requests", [dict(request_id="r1", sent_at=at(1), received_at=at(2), body="damaged")])
    got = movements.record_movements(spark, changing).collect()
    assert [(r.request_id, r.install_lines, r.removal_lines) for r in got] == [("r1", 0, 0)]


def test_a_catalog_that_matches_nothing_leaves_no_old_counts(spark, changing):
    jobs = (reconciliation.ledger_equipment_counts, reconciliation.staged_table)
    assert all(job(spark, changing).count() for job in jobs)
    observed = reconciliation.observed_equipment_counts(spark, changing).count()
    write_table(spark, changing, "hw_catalog", [dict(entry_no=1, pattern="NOWHERE")])
    assert [job(spark, changing).count() for job in jobs] == [0, 0]
    rows = reconciliation.observed_equipment_counts(spark, changing).collect()
    assert len(rows) == observed and all(r.equipment is None for r in rows)


def test_staged_counts_of_every_export(spark, changing):
    assert as_bag(reconciliation.staged_table(spark, changing).collect()) == as_bag([
        (JANUARY, "NS1", "RRU1", 1), (JANUARY, "NS1", "BBU5", 1), (FEBRUARY, "NS1", "RRU1", 2), (FEBRUARY, "NS3", "BBU5", 1)])
    gone = [r for r in TABLES["asset_ledger"] if r["source_file"] != OLD]
    write_table(spark, changing, "asset_ledger", gone)
    assert {r.export_date for r in reconciliation.staged_table(spark, changing).collect()} == {FEBRUARY}
