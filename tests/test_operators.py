"""Operators on small inputs built here, checked against brute force or exact round trips."""

import collections
import datetime
import pathlib

from pyspark.sql import functions as F

from ledgerlens.functions import text as X
from ledgerlens.operators import graphs as G
from ledgerlens.operators import quality as Q


# -- transfer graphs ----------------------------------------------------------

EDGES = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("G", "G"), ("H", "I"), ("I", "J"),
         ("J", "K"), ("K", "L"), ("L", "M")]


def _reach_brute(edges):
    succ = collections.defaultdict(set)
    for s, d in edges:
        succ[s].add(d)
    out = {}
    for origin in {s for s, _ in edges}:
        depth, frontier, seen = {}, {origin}, set()
        level = 0
        while frontier:
            level += 1
            nxt = set()
            for n in frontier:
                for m in succ[n]:
                    if m not in seen:
                        seen.add(m)
                        depth.setdefault(m, level)
                        nxt.add(m)
            frontier = nxt
        others = {m: d for m, d in depth.items() if m != origin}
        out[origin] = (len(others), max(others.values()) if others else None)
    return out


def _groups_brute(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


def test_reachability_matches_breadth_first_search(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.location: (r.reachable, r.depth) for r in G.reachability(edges).collect()}
    assert got == _reach_brute(EDGES)


def test_reachability_stores_no_row_per_pair(spark):
    # A ring with a hub: each of 400 locations reaches all others.
    names = [f"L{i:03}" for i in range(400)]
    edges = [(a, b) for a, b in zip(names, names[1:] + names[:1])] + [(a, "L000") for a in names[1:]] + [
        ("L000", a) for a in names[1:]]
    folder = pathlib.Path(spark.conf.get("spark.checkpoint.dir")) / "ledgerlens"
    before = set(folder.glob("reachability-*"))
    got = {r.location: (r.reachable, r.depth) for r in G.reachability(
        spark.createDataFrame(edges, "src string, dst string").distinct()).collect()}
    assert got == _reach_brute(set(edges))
    stored, = set(folder.glob("reachability-*")) - before
    assert spark.read.parquet(f"{stored}/round=2").count() == 400


def test_connected_groups_match_union_find(spark):
    edges = spark.createDataFrame(EDGES, "src string, dst string")
    got = {r.location: (r.group_id, r.group_size) for r in G.connected_groups(edges).collect()}
    assert got == _groups_brute(EDGES)


def test_transfer_edges_skip_unchosen_ends(spark):
    rows = [("x1", "NS1", "ns2 "), ("x2", "NS1", None), ("x3", "Не выбрано", "NS3"), ("x4", "NULL", "NS3"),
            ("x5", "", "NS3"), ("x6", "NS1", "NS2")]
    removals = spark.createDataFrame(rows, "asset_id string, origin string, destination string")
    got = sorted(tuple(r) for r in G.transfer_edges(removals).collect())
    assert got == [("NS1", "NS2")]


# -- spreadsheet codec ----------------------------------------------------------


# -- text functions ---------------------------------------------------------------

def test_main_record_reads_zero_in_any_spelling(spark):
    values = ["0", "0.0", "000", " 0 ", "1", "0.5", "abc", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.m for r in df.select(F.coalesce(X.is_main_record("s"), F.lit(False)).alias("m")).collect()]
    assert got == [True, True, True, True, False, False, False, False, False]


def test_leftmost_label_prefers_earliest_start_then_catalog_order(spark):
    entries = ["QRX4", "qrx", "RU.80", "Модуль"]
    names = ["Блок qrx4 и ru.80", "ru.80 и QRX4", "модуль qrx", "пусто", None, "a+b (QRX4)"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.l for r in df.select(X.leftmost_label("n", entries).alias("l")).collect()]
    assert got == ["qrx4", "ru.80", "модуль", None, None, "QRX4"]


def test_literal_alternation_escapes_regex_characters(spark):
    df = spark.createDataFrame([("a.b",), ("axb",)], "n string")
    got = [r.l for r in df.select(X.leftmost_label("n", ["a.b"]).alias("l")).collect()]
    assert got == ["a.b", None]


def test_name_folding(spark):
    df = spark.createDataFrame([("Блок  ПИТАНИЯ ",), ("ﬁber  Module",), (None,)], "s string")
    got = [r.f for r in df.select(X.nfkc_spacing_folded("s").alias("f")).collect()]
    assert got == ["блок питания", "fiber module", None]


# -- sketches ----------------------------------------------------------------------

def test_sketches_are_close_to_exact_answers(spark):
    rows = [(f"R{i % 3}", f"SN{i % 977:05d}", f"T{i % 7}") for i in range(20_000)]
    units = spark.createDataFrame(rows, "region string, serial_no string, unit_type string")
    approx = {r.region_code: r.distinct_serials for r in Q.approx_distinct_serials(units).collect()}
    exact = collections.defaultdict(set)
    for region, serial, _ in rows:
        exact[region].add(serial)
    for region, serials in exact.items():
        assert abs(approx[region] - len(serials)) <= 0.05 * len(serials)

    shares = {r.unit_type: r.share for r in Q.unit_type_heavy_hitters(units, 0.14).collect()}
    counts = collections.Counter(t for _, _, t in rows)
    assert shares == {t: n / len(rows) for t, n in counts.items() if n / len(rows) >= 0.14}


def test_book_value_quantiles_hit_exact_ranks(spark):
    values = [float(v) for v in range(1, 1001)]
    assets = spark.createDataFrame([("C", "0", v) for v in values] + [("C", "1", 1e9), ("C", "0", None)],
                                   "asset_class string, sub_number string, book_value double")
    r = Q.book_value_quantiles(assets).collect()[0]
    assert (r.p50, r.p90, r.p99) == (500.0, 900.0, 990.0)


# -- anomaly flags -------------------------------------------------------------------

def test_discrepancy_anomaly_flags_a_jump_against_own_history(spark):
    day = datetime.date(2025, 1, 1)
    rows = [("S1", day + datetime.timedelta(days=i), g) for i, g in enumerate([2, 3, 2, 3, 2, 40])]
    rows += [("S2", day + datetime.timedelta(days=i), g) for i, g in enumerate([5, 5, 6, 5, 5, 6])]
    per_site = spark.createDataFrame(rows, "site string, export_date date, gap bigint")
    flagged = {(r.site, r.export_date) for r in Q.discrepancy_anomaly(per_site).collect() if r.is_anomaly}
    assert flagged == {("S1", day + datetime.timedelta(days=5))}


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_name_match_matches_brute_force(spark):
    entries = ["QRX4", "LPA8", "RU.80", "KSR9"]
    spellings = ["qrx4", "QRX-4", "LPA 8", "lpa9", "RU80", "zzzz", " ksr9 ", "QRX", None]
    units = spark.createDataFrame([(s,) for s in spellings], "unit_type string")
    got = {r.unit_type: (r.entry, r.distance) for r in Q.fuzzy_name_match(units, entries).collect()}
    want = {}
    for s in spellings:
        if s is None:
            continue
        key = s.strip().upper()
        d, i = min((_levenshtein(key, e.upper()), i) for i, e in enumerate(entries))
        want[s] = (entries[i], d) if d <= 2 else (None, None)
    assert got == want


def test_connected_groups_on_a_long_chain(spark):
    chain = [(f"L{i:04d}", f"L{i + 1:04d}") for i in range(200)][::-1]
    edges = spark.createDataFrame(chain, "src string, dst string")
    got = {r.location: (r.group_id, r.group_size) for r in G.connected_groups(edges).collect()}
    assert got == _groups_brute(chain)


# -- catalog shadowing -----------------------------------------------------------------

def _leftmost(name, entries):
    best = None
    for i, e in enumerate(entries, start=1):
        at = name.lower().find(e.lower())
        if at >= 0 and (best is None or at < best[0]):
            best = (at, i)
    return None if best is None else best[1]


def test_catalog_shadowing_matches_brute_force(spark):
    from ledgerlens.operators import reconcile as C
    # RRU shadows RRU22 (same start, listed first); "rru" repeats RRU; ZZZ labels nothing.
    entries = ["RRU", "RRU22", "BBU", "rru", "ZZZ", "AAU+"]
    ledger = ["RRU22 unit", "rru22", "BBU RRU", "x BBU", None, "AAU+ 5g", "RRU22 unit", "plain"]
    observed = ["BBU5900", "RRU 3", "aau+", None, "RRU22", "BBU5900"]
    lrows = spark.createDataFrame([(n,) for n in ledger], "asset_name string")
    orows = spark.createDataFrame([(n,) for n in observed], "unit_type string")
    got = {r.catalog_position: (r.entry, r.ledger_rows_containing, r.ledger_rows_labelled,
                                r.observed_rows_containing, r.observed_rows_labelled, r.status)
           for r in C.catalog_shadowing(lrows, orows, entries).collect()}
    want = {}
    for i, e in enumerate(entries, start=1):
        counts = []
        for names in (ledger, observed):
            names = [n for n in names if n is not None]
            counts.append(sum(e.lower() in n.lower() for n in names))
            counts.append(sum(_leftmost(n, entries) == i for n in names))
        containing, labelled = counts[0] + counts[2], counts[1] + counts[3]
        status = "unused" if containing == 0 else "shadowed" if labelled == 0 else "used"
        want[i] = (e, *counts, status)
    assert got == want
    assert got[2][-1] == "shadowed" and got[4][-1] == "shadowed" and got[5][-1] == "unused"


# -- label model -----------------------------------------------------------------------

def test_label_model_recovers_held_out_labels(spark, sf01):
    from ledgerlens.plans import analytics
    assert analytics.name_label_holdout_accuracy(spark, sf01) >= 0.8


# -- site unit churn -------------------------------------------------------------------

def test_site_unit_churn_matches_set_differences(spark):
    from ledgerlens.operators import history as H
    from ledgerlens.sources.snapshots import Snapshot
    dumps = ["hwinv_W2501.zip", "hwinv_W2502.zip", "hwinv_W2504.zip"]
    # Made-up dump rows: a serial moving site, case and space variants, repeats, nulls.
    rows = [
        (dumps[0], "s1", "a1"), (dumps[0], "S2", "a1"), (dumps[0], "s3", "b1"), (dumps[0], None, "a1"),
        (dumps[1], " S1", "A1 "), (dumps[1], "s3", "a1"), (dumps[1], "s4", "b1"), (dumps[1], "s4", "b1"),
        (dumps[1], "s5", None),
        (dumps[2], "s1", "a1"), (dumps[2], "s3", "a1"), (dumps[2], "s6", "c1"),
        ("not_a_dump.zip", "s9", "a1"),
    ]
    units = spark.createDataFrame(rows, "dump_file string, serial_no string, site string")
    index = H.snapshot_index(spark, [Snapshot(d, None, d[7:11]) for d in dumps])
    got = {(r.dump_file, r.site): (r.previous_dump, r.units, r.appeared, r.vanished, r.stayed)
           for r in H.site_unit_churn(units, index).collect()}
    pres = collections.defaultdict(set)
    for d, serial, site in rows:
        if d in dumps and serial is not None and site is not None:
            pres[d].add((serial.strip().upper(), site.strip().upper()))
    want = {}
    for k in range(1, len(dumps)):
        cur, prev = pres[dumps[k]], pres[dumps[k - 1]]
        for site in {s for _, s in cur | prev}:
            c = {u for u, s in cur if s == site}
            p = {u for u, s in prev if s == site}
            want[(dumps[k], site)] = (dumps[k - 1], len(c), len(c - p), len(p - c), len(c & p))
    assert got == want


# -- stock turnover ---------------------------------------------------------------------

def test_stock_turnover_lines_up_consecutive_exports(spark):
    from ledgerlens.operators import history as H
    from ledgerlens.sources.snapshots import Snapshot
    files = ["balance_STOCK_31.01.2025.xlsx", "balance_STOCK_28.02.2025.xlsx", "balance_STOCK_31.03.2025.xlsx"]
    # Made-up stock lines: a repeated line, unreadable and negative quantities, a material
    # that leaves and one that comes back, a null warehouse.
    rows = [
        (files[0], "W1", "cable", "5"), (files[0], "W1", "cable", "5"), (files[0], "W1", "board", "2"),
        (files[0], None, "cable", "1"),
        (files[1], "W1", "cable", "3"), (files[1], "W1", "cable", "x"), (files[1], "W2", "board", "-4"),
        (files[2], "W1", "board", "7"), (files[2], None, "cable", "1"), (files[2], "W1", "cable", "3.0"),
        ("balance_STOCK_bad.xlsx", "W1", "cable", "100"),
    ]
    stock = spark.createDataFrame(rows, "source_file string, warehouse string, material_name string, quantity string")
    index = H.snapshot_index(spark, [Snapshot(f) for f in files])
    got = {(r.source_file, r.warehouse, r.material_name): (r.previous_file, r.units, r.units_before, r.arrived,
                                                           r.departed)
           for r in H.stock_turnover(stock, index).collect()}
    held = collections.defaultdict(int)
    keys = collections.defaultdict(set)
    for f, w, m, q in rows:
        if f not in files:
            continue
        keys[f].add((w, m))
        try:
            v = float(q)
        except ValueError:
            v = None
        if v is not None and v > 0 and v == int(v):
            held[(f, w, m)] += int(v)
    want = {}
    for k in range(1, len(files)):
        for w, m in keys[files[k]] | keys[files[k - 1]]:
            now, before = held[(files[k], w, m)], held[(files[k - 1], w, m)]
            want[(files[k], w, m)] = (files[k - 1], now, before, max(now - before, 0), max(before - now, 0))
    assert got == want
