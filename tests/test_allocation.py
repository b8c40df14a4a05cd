"""Running totals and first-come-first-served stock, against sums taken row by row."""

import collections
import datetime
import random

from ledgerlens.operators import movements, ordering, rules


def test_running_total_matches_row_by_row_sums(spark):
    rng = random.Random(5)
    # Made-up rows: one key holds most of them, and one key is null.
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.randint(0, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, at long, v long")
    got = {r.at: r.before for r in ordering.running_total(df, ["k"], ["at"], "v").collect()}
    sums, want = collections.Counter(), {}
    for k, at, v in rows:
        want[at] = sums[k]
        sums[k] += v
    assert got == want


def test_stock_goes_to_the_first_request(spark):
    at = lambda d, h: datetime.datetime(2025, 3, d, h)
    lines = spark.createDataFrame([
        ("r1", 0, "3", "W", "b", at(2, 8)), ("r2", 0, "4", "W", "b", at(2, 9)), ("r2", 1, "1", "W", "b", at(2, 9)),
        ("r3", 0, "2", "W", "none", at(2, 9)), ("r4", 0, "1.5", "W", "b", at(2, 9)), ("r5", 0, "1", None, "b", at(2, 9)),
        ("r6", 0, "1", "W", "b", at(1, 9)), ("r7", 0, "9", "W", "b", at(5, 9)),
    ], "request_id string, item_pos long, quantity string, warehouse string, batch string, received_at timestamp")
    stock = spark.createDataFrame([("e1", "W", "b", "2"), ("e1", "W", "b", "3"), ("e1", "W", "b", "x"), ("e2", "W", "b", "7"),
                                   ("bad", "W", "b", "100")], "source_file string, warehouse string, batch string, quantity string")
    days = [datetime.date(2025, 3, 1), datetime.date(2025, 3, 4)]
    out = movements.stock_allocation(lines, stock, list(zip(["e1", "e2"], days))).collect()
    assert sorted((r.request_id, r.item_pos, r.export_date, r.asked, r.granted) for r in out) == [
        ("r1", 0, days[0], 3, 3), ("r2", 0, days[0], 4, 2), ("r2", 1, days[0], 1, 0), ("r3", 0, days[0], 2, 0),
        ("r7", 0, days[1], 9, 7)]


def test_containing_finds_every_part_once(spark):
    texts = spark.createDataFrame([("Блок ru.80 ru.80",), ("RUx80",), (None,), ("",)], "t string")
    parts = spark.createDataFrame([("RU.80",), ("блок",), ("80",), (None,)], "p string")
    got = [tuple(r) for r in rules.containing(texts, "t", parts, "p").collect()]
    assert sorted(got) == sorted([("Блок ru.80 ru.80", "RU.80"), ("Блок ru.80 ru.80", "блок"), ("Блок ru.80 ru.80", "80"),
                                  ("RUx80", "80")])
