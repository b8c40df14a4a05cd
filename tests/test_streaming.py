"""Recorders fed file by file, so that every file is a batch of its own."""

import datetime

from ledgerlens.operators import movements as M
from ledgerlens.sources.tables import SCHEMAS
from ledgerlens.streaming import movements, units


def at(day):
    return datetime.datetime(2025, 1, day)


def deliver(spark, table, folder, rows):
    """Add one file of made-up rows to a landing folder."""
    fields = SCHEMAS[table].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[table]).coalesce(1).write.mode(
        "append").parquet(folder)


def plan(df):
    return df._jdf.queryExecution().toString()


def test_late_and_split_dumps_leave_the_newest_sighting(spark, scratch):
    seen = lambda week, serial, site, day: dict(dump_file=f"hwinv_W25{week}.zip", serial_no=serial, site=site,
                                                last_seen_at=day and at(day))
    batches = [[seen("02", "s1", None, 3), seen("02", "s2", "NS5", None)],
               [seen("02", " S1", "ns2", None), seen("01", "s2", "NS1", 9), seen("01", "s3", None, None)],
               [seen("01", "s1", "NS1", 9), seen("02", "s1", "NS3", 2), seen("03", "s2", None, 1)]]
    for batch in batches:
        deliver(spark, "radio_units", f"{scratch}/in", batch)
        units.run(spark, f"{scratch}/in", f"{scratch}/store")
    got = {r.serial_no: tuple(r)[1:] for r in units.current(spark, f"{scratch}/store").collect()}
    assert got == {"S1": ("hwinv_W2502.zip", "NS2", at(3)), "S2": ("hwinv_W2503.zip", None, at(1)),
                   "S3": ("hwinv_W2501.zip", None, None)}


def test_sightings_are_merged_without_a_python_call_per_serial(spark):
    rows = spark.createDataFrame([], units.CURRENT)
    assert "Pandas" not in plan(units.latest_per_serial(rows)) and "Python" not in plan(units.latest_per_serial(rows))


def test_retries_in_later_batches_add_nothing(spark, scratch):
    # Made-up requests: r1 is sent three times, r2 is damaged on purpose.
    body = '{"items": [{"id": 1, "type": "montage", "data": {"name": "RRU1"}}]}'
    sent = lambda i, day, text: dict(request_id=i, sent_at=at(1), received_at=at(day), body=text)
    for batch in [[sent("r1", 5, body), sent("r1", 2, body)], [sent("r1", 1, "{"), sent("r2", 9, "{")],
                  [sent("r2", 3, body), sent("r3", 3, body)]]:
        deliver(spark, "movement_requests", f"{scratch}/in", batch)
        movements.run(spark, f"{scratch}/in", f"{scratch}/store")
    assert sorted(tuple(r) for r in movements.recorded(spark, f"{scratch}/store").collect()) == [
        ("r1", "recorded", None, 1, 1), ("r2", "rejected", "malformed", 0, 0), ("r3", "recorded", None, 1, 1)]
    assert [tuple(r) for r in movements.daily_counts(spark, f"{scratch}/store").collect()] == [(at(1).date(), 3, 1, 2)]


def test_first_deliveries_are_found_without_a_python_call_per_request(spark):
    none = spark.createDataFrame([], movements.REQUEST_SCHEMA)
    found = plan(movements.new_requests(none, none.select("request_id")))
    assert "Pandas" not in found and "Python" not in found


def test_filters_do_not_parse_a_request_again(spark):
    none = spark.createDataFrame([], movements.REQUEST_SCHEMA)
    judged = M.movement_verdicts(M.first_deliveries(none)).where("rejected_reason is null")
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
