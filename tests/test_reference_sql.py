"""Spark plans against their reference SQL, run on DuckDB over the same tables.

Each query is checked on the regular small tables and on the odd copy that
holds nulls, repeated rows and repeated keys.
"""

import os

import pytest

from conftest import as_bag
from ledgerlens.plans import reconciliation, streams


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_export_pairs_in_one_plan_equal_one_run_per_pair(spark, data_root, folder):
    from ledgerlens.operators import reconcile as C
    from ledgerlens.plans.context import RunInputs
    data_dir = os.path.join(data_root, folder)
    inp = RunInputs(spark, data_dir)
    want = []
    for export, dump in reconciliation.export_dump_pairs(inp):
        rows = reconciliation._radio(inp, export, dump).result.select(*C.RESULT_COLUMNS).collect()
        want.extend((export.date, dump.name, *r) for r in rows)
    got = reconciliation.radio_per_export(inp).collect()
    assert want
    assert as_bag(got) == as_bag(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmatched_names_top_matches_brute_force(spark, data_root, folder):
    import collections

    from pyspark.sql import functions as F

    from ledgerlens.functions.text import leftmost_label
    from ledgerlens.operators import reconcile as C
    from ledgerlens.plans.context import RunInputs
    inp = RunInputs(spark, os.path.join(data_root, folder))
    ledger, observed = C.ledger_label_rows(inp.assets()), C.observed_label_rows(inp.units())
    got = [tuple(r) for r in C.unmatched_names_top(ledger, observed, inp.catalog_entries).collect()]
    want = []
    for source, df, col in (("ledger", ledger, "asset_name"), ("observed", observed, "unit_type")):
        rows = df.where(F.col(col).isNotNull()).select(
            F.col(col).alias("n"), leftmost_label(col, inp.catalog_entries).alias("l")).collect()
        counts = collections.Counter(r.n for r in rows if r.l is None)
        top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
        want += [(source, i + 1, n, c) for i, (n, c) in enumerate(top)]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_movement_stream_equals_batch_recording(spark, data_root, folder):
    import tempfile

    from ledgerlens.plans import movements
    data_dir = os.path.join(data_root, folder)
    streamed = streams.movement_stream(spark, data_dir, store_dir=tempfile.mkdtemp(prefix="ledgerlens-stream-"))
    batch = movements.record_movements(spark, data_dir, store_dir=tempfile.mkdtemp(prefix="ledgerlens-batch-"))
    cols = ["request_id", "status", "reason", "install_lines", "removal_lines"]
    got = streamed.select(*cols).collect()
    assert got
    assert as_bag(got) == as_bag(batch.select(*cols).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_movement_counts_keep_their_laws(spark, data_root, folder):
    import tempfile
    data_dir = os.path.join(data_root, folder)
    rows = streams.daily_movement_counts(spark, data_dir,
                                         store_dir=tempfile.mkdtemp(prefix="ledgerlens-stream-")).collect()
    assert rows
    assert all(r.requests >= r.late and r.requests >= r.accepted for r in rows)
    assert len({r.day for r in rows}) == len(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_movement_counts_match_brute_force(spark, data_root, folder):
    import collections
    import datetime
    import tempfile

    from ledgerlens.sources.tables import Tables
    data_dir = os.path.join(data_root, folder)
    got = {r.day: (r.requests, r.late) for r in streams.daily_movement_counts(
        spark, data_dir, store_dir=tempfile.mkdtemp(prefix="ledgerlens-stream-")).collect()}
    first = {}
    for r in Tables(spark, data_dir).movement_requests.select("request_id", "received_at", "sent_at", "body").collect():
        if r.request_id is None:
            continue
        k = (r.received_at is None, r.received_at, r.body is None, r.body or "")
        if r.request_id not in first or k < first[r.request_id][0]:
            first[r.request_id] = (k, r)
    want = collections.defaultdict(lambda: [0, 0])
    for _, r in first.values():
        if r.sent_at is None:
            continue
        day = r.sent_at.astimezone(datetime.timezone.utc).date() if r.sent_at.tzinfo else r.sent_at.date()
        want[day][0] += 1
        if r.received_at is not None and r.received_at - r.sent_at > datetime.timedelta(hours=48):
            want[day][1] += 1
    assert got == {d: tuple(v) for d, v in want.items()}
