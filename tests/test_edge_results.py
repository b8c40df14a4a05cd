"""Results on inputs that once came out wrong, with expected rows written by hand."""

import datetime
import os

import pytest

from ledgerlens.functions.text import is_main_record
from ledgerlens.operators import balances, history, movements, rules
from ledgerlens.plans import reconciliation, streams
from ledgerlens.sources import tables
from ledgerlens.sources.snapshots import Snapshot


# Made-up request bodies, some of them damaged on purpose.
@pytest.mark.parametrize("body, reason", [
    ('{"items": []} xyz', "malformed"),
    ("0 abc", "malformed"),
    ('{"items": []}, 1', "malformed"),
    ('{"items": [', "malformed"),
    ('{"items": []},"~end~"]', "malformed"),
    ("", "empty"),
    ("null", "empty"),
    ("{}", "empty"),
    ("0", "empty"),
    ("7", "not_a_container"),
    ("[1]", "not_an_object"),
    ('{"a": 1}', "bad_item"),
    ('{"items": [{"id": 1, "type": "montage"}]}', "bad_item"),
    ('{"items": [{"id": 1, "type": "montage", "data": {}}]}', None),
    ('{"items": 5, "items": []}', None),
])
def test_request_bodies_are_judged_whole(spark, body, reason):
    row = ("r", datetime.datetime(2025, 1, 1), datetime.datetime(2025, 1, 1), body)
    requests = spark.createDataFrame([row], "request_id string, sent_at timestamp, received_at timestamp, body string")
    assert movements.movement_scan(requests).first().rejected_reason == reason


def test_the_last_of_repeated_keys_counts(spark):
    # A made-up body that repeats a key.
    body = '{"items": [{"id": 1, "type": "montage", "data": {"name": "a", "name": "b", "count": 2}}]}'
    row = ("r", datetime.datetime(2025, 1, 1), datetime.datetime(2025, 1, 1), body)
    requests = spark.createDataFrame([row], "request_id string, sent_at timestamp, received_at timestamp, body string")
    line = movements.install_lines(movements.movement_scan(requests)).first()
    assert (line.material_name, line.quantity) == ("b", "2")


@pytest.mark.parametrize("parts", [1, 5])
def test_streams_read_a_table_stored_as_a_folder(spark, data_root, scratch, parts):
    source = os.path.join(data_root, "odd")
    tables.read_table(spark, source, "movement_requests").repartition(parts).write.parquet(
        f"{scratch}/movement_requests.parquet")
    got = streams.movement_stream(spark, scratch, os.path.join(scratch, "a")).collect()
    want = streams.movement_stream(spark, source, os.path.join(scratch, "b")).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and want


def test_rules_are_compiled_by_the_engine_that_runs_them(spark):
    catalog = spark.createDataFrame([(1, "RRU{A}"), (2, r"\p{L}+7"), (3, "RU")], "entry_no long, pattern string")
    rows = rules.validated_rows(rules.radio_rule_rows(catalog))
    assert [(r[1], r[5], r[6]) for r in rows] == [(1, False, "invalid_regex"), (2, True, None), (3, True, None)]


def test_main_record_needs_a_number(spark):
    df = spark.createDataFrame([(x,) for x in ("0", " 000", "0.0", "0d", "0f", "1", "", None)], "s string")
    assert [r[0] for r in df.select(is_main_record("s")).collect()] == [True, True, True, False, False, False, False, False]


def test_week_53_of_a_short_year():
    assert reconciliation._week_end("2553") == datetime.date(2026, 1, 4)
    assert reconciliation._week_end("2501") == datetime.date(2025, 1, 5)


def test_export_without_main_records_removes_all_assets(spark):
    exports = [Snapshot("a", datetime.date(2025, 1, 1)), Snapshot("b", datetime.date(2025, 2, 1))]
    index = history.snapshot_index(spark, exports)
    ledger = spark.createDataFrame([("a", "1", "0", "s1"), ("b", "1", "5", "s1")],
                                   "source_file string, asset_id string, sub_number string, site string")
    out = history.ledger_snapshot_diff(history.asset_sites(ledger, index), index).collect()
    assert [tuple(r) for r in out] == [(datetime.date(2025, 2, 1), "1", "removed", "S1", None)]


def _units(spark, rows):
    full = [{c: None for c in balances.STOCK_UNIT_COLUMNS} | r for r in rows]
    kinds = ", ".join(f"{c} string" for c in balances.STOCK_UNIT_COLUMNS)
    return spark.createDataFrame([tuple(r[c] for c in balances.STOCK_UNIT_COLUMNS) for r in full], kinds)


def test_stock_units_meet_every_install_line(spark):
    units = _units(spark, [{"material_name": "A", "batch": "1"}, {"material_name": "B", "batch": "2"}])
    lines = spark.createDataFrame([("f", 9, "A", "s1", "1"), ("f", 10, "A", "s2", "2"), ("g", 9, None, "s3", "1")],
                                  "source_file string, source_row long, material_name string, site string, quantity string")
    out = balances.stock_installs(units, lines).collect()
    assert sorted((r.batch, r.source_row or 0, r.install_site or "") for r in out) == [
        ("1", 9, "s1"), ("1", 10, "s2"), ("2", 0, "")]


def test_stock_movements_keep_units_without_asset_number(spark):
    units = _units(spark, [{"asset_id": "1", "batch": "1"}, {"asset_id": balances.STOCK_MARKER, "batch": "2"}])
    moves = spark.createDataFrame([("1", "f", 6, "a", "b"), (balances.STOCK_MARKER, "f", 7, "a", "b")],
                                  "asset_id string, source_file string, source_row long, origin string, destination string")
    out = balances.stock_movements(units, moves).collect()
    assert sorted((r.batch, r.source_row or 0) for r in out) == [("1", 6), ("2", 0)]


def test_rule_lists_of_any_length_are_validated(spark, monkeypatch):
    monkeypatch.setattr(rules, "MAX_RULES", 3)
    patterns = ["AB", " \u00a0", "(", "AB", None, "[А-Я]+", "AB"]
    catalog = spark.createDataFrame(list(enumerate(patterns)), "entry_no long, pattern string")
    got = {r.entry_no: r.reason for r in rules.validate_rules(rules.radio_rule_rows(catalog)).collect()}
    assert got == {0: None, 1: "blank_pattern", 2: "invalid_regex", 3: "duplicate_name", 4: "blank_pattern", 5: None,
                   6: "duplicate_name"}
