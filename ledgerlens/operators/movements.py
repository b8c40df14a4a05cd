"""Movement requests: JSON bodies listing equipment items to install or remove.

Bodies are validated with Spark's variant type (``try_parse_json``), which
keeps the distinctions validation needs: text that is not JSON, JSON ``null``,
a missing key and a key holding ``null``. Items of accepted bodies are read
with ``from_json`` into typed structs. All work is JVM-side.

An item's field ``k`` is ``data[k]`` when the data object has that key (even
when it holds null); otherwise, for id, type and destination, the item's own
value. Non-text values are rendered as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import CONDITION_NEW, CONDITION_USED, STOCK_MARKER, unit_count
from ledgerlens.operators.ordering import running_total

INSTALL_TYPE = "montage"
INSTALL_WORK_KIND = "монтаж"
INSTALL_FIRST_ROW = 9
REMOVAL_FIRST_ROW = 6
_ENVELOPE_KEYS = ("id", "type", "destination")


def first_deliveries(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest delivery; later deliveries are retries.

    ``min`` over a struct led by received_at is aggregated partially on each
    partition first, so a request retried many times never gathers in one task.
    """
    first = F.min(F.struct("received_at", "body", "sent_at")).alias("f")
    return requests.groupBy("request_id").agg(first, F.count(F.lit(1)).alias("deliveries")).select(
        "request_id", "f.received_at", "f.sent_at", "f.body", "deliveries")


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _variant(body: Column) -> Column:
    """The body as a variant, or null unless all of it is one JSON value.

    The parser ignores text after the first value. Inside an array with a
    marker behind it, such text breaks the array or adds elements. The marker
    is the body's own digest, which no body can contain.
    """
    marker = F.sha2(body, 256)

    def first(wrapped: Column) -> Column:
        whole = (F.size(F.try_variant_get(wrapped, "$", "array<variant>")) == 2) & (
            F.try_variant_get(wrapped, "$[1]", "string") == marker)
        return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))

    return _bound(F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), marker, F.lit('"]'))), first)


def _items(v: Column) -> Column:
    return F.try_variant_get(v, "$.items", "array<variant>")


def _has(item: Column, key: str) -> Column:
    return F.try_variant_get(item, f"$.{key}", "variant").isNotNull()


def _is_object(item: Column, key: str) -> Column:
    return F.try_variant_get(item, f"$.{key}", "map<string,variant>").isNotNull()


def rejected_reason(body: Column, v: Column) -> Column:
    """Why a body is rejected, or null when it is accepted.

    'empty' (blank, or JSON null/false/0/""/{}/[]), 'malformed' (not JSON),
    'not_a_container' (another scalar), 'not_an_object' (a non-empty array),
    'bad_item' (items missing or not an array, or an item without id, type or
    an object data). Once a body is known to parse, its first non-blank
    character names its top-level type, so no schema is computed.
    """
    def reason(text: Column) -> Column:
        first = F.substring(text, 1, 1)
        is_object = first == "{"
        is_array = first == "["
        empty_value = (
            F.is_variant_null(v)
            | (text == "false")
            | (text == '""')
            | (text.rlike(r"(?U)^\{\s*\}$"))
            | (text.rlike(r"(?U)^\[\s*\]$"))
            | (first.rlike("[-0-9]") & (F.try_variant_get(v, "$", "double") == F.lit(0.0)))
        )
        bad = _bound(_items(v), lambda items: items.isNull() | ~F.forall(
            items, lambda x: _has(x, "id") & _has(x, "type") & _is_object(x, "data")))
        return (F.when(text == "", "empty")
                .when(v.isNull(), "malformed")
                .when(empty_value, "empty")
                .when(~is_array & ~is_object, "not_a_container")
                .when(is_array, "not_an_object")
                .when(bad, "bad_item"))

    return _bound(F.regexp_replace(body, r"(?U)^\s+|\s+$", ""), reason)


def movement_verdicts(first: DataFrame) -> DataFrame:
    """Item count or rejection reason for each first delivery (request_id, received_at, sent_at, body).

    Each body is parsed once. The verdict comes from an exploded array of one
    element, so filters on it do not parse the body again.
    """
    body = F.col("body")
    verdict = F.transform(F.array(_variant(body)), lambda v: F.struct(
        rejected_reason(body, v).alias("reason"), F.size(_items(v)).alias("items")))
    judged = first.select("request_id", "received_at", "sent_at", "body", F.explode(verdict).alias("v"))
    count = F.when(F.col("v.reason").isNull(), F.col("v.items")).cast("bigint")
    return judged.select("request_id", "received_at", "sent_at", "body", count.alias("item_count"),
                         F.col("v.reason").alias("rejected_reason"))


def movement_scan(requests: DataFrame) -> DataFrame:
    """One verdict per request from its first delivery: item count, or the reason it is rejected."""
    # JSON allows a key to be repeated; the last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return movement_verdicts(first_deliveries(requests))


# Items as typed values. Text fields keep non-text JSON values as their JSON
# text (a count of 1 reads '1'); a data key holding null stays in the map.
ITEMS_SCHEMA = ("struct<items: array<struct<id: string, type: string, destination: string, "
                "data: map<string, string>>>>")


def _parsed_items(scan: DataFrame) -> Column:
    return F.from_json(F.col("body"), ITEMS_SCHEMA)["items"]


def field(item: Column, key: str) -> Column:
    """An item's field ``key`` as text (see the module notes)."""
    data = item["data"]
    own = item[key] if key in _ENVELOPE_KEYS else F.lit(None).cast("string")
    present = F.coalesce(F.map_contains_key(data, F.lit(key)), F.lit(False))
    last = F.try_element_at(F.filter(F.map_entries(data), lambda e: e["key"] == key), F.lit(-1))["value"]
    return F.when(present, last).otherwise(own)


def _has_data_key(item: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(item["data"], F.lit(key)), F.lit(False))


def accepted_items(scan: DataFrame) -> DataFrame:
    """Items of accepted requests in array order, with item_pos from 0."""
    ok = scan.where(F.col("rejected_reason").isNull())
    return ok.select("request_id", "received_at", F.posexplode(_parsed_items(ok)).alias("item_pos", "item"))


def removal_lines(scan: DataFrame) -> DataFrame:
    """Removal-sheet lines from every item of accepted requests, whatever its type."""
    items = accepted_items(scan)
    item = F.col("item")
    origin = F.when(_has_data_key(item, "baseStation"), field(item, "baseStation")).otherwise(
        field(item, "warehouse"))
    return items.select(
        "request_id", F.col("item_pos").cast("bigint").alias("item_pos"),
        (F.col("item_pos") + REMOVAL_FIRST_ROW).cast("bigint").alias("line_no"),
        field(item, "sap").alias("asset_id"), field(item, "name").alias("asset_name"),
        origin.alias("origin"), field(item, "destination").alias("destination"),
        "received_at")


def install_lines(scan: DataFrame) -> DataFrame:
    """Install-sheet lines from the montage items of accepted requests, numbered per request.

    The rank among a request's montage items is taken inside its item array
    (filter, then explode with position), so numbering needs no shuffle.
    """
    ok = scan.where(F.col("rejected_reason").isNull())
    indexed = F.transform(_parsed_items(ok), lambda x, i: F.struct(i.alias("pos"), x.alias("item")))
    montage = F.filter(indexed, lambda s: field(s["item"], "type") == F.lit(INSTALL_TYPE))
    rows = ok.select("request_id", "received_at", F.posexplode(montage).alias("rank", "s"))
    item = F.col("s.item")
    condition = F.when(field(item, "sap") == F.lit(STOCK_MARKER), CONDITION_NEW).otherwise(CONDITION_USED)
    return rows.select(
        "request_id", F.col("s.pos").cast("bigint").alias("item_pos"),
        (F.col("rank") + INSTALL_FIRST_ROW).cast("bigint").alias("line_no"),
        field(item, "name").alias("material_name"), F.lit(INSTALL_WORK_KIND).alias("work_kind"),
        field(item, "destination").alias("site"), field(item, "count").alias("quantity"),
        condition.alias("material_condition"), field(item, "warehouse").alias("warehouse"),
        field(item, "party").alias("batch"), "received_at")


INSTALL_LINE_COLUMNS = ["request_id", "item_pos", "line_no", "material_name", "work_kind", "site", "quantity",
                        "material_condition"]
REMOVAL_LINE_COLUMNS = ["request_id", "item_pos", "line_no", "asset_id", "asset_name", "origin", "destination"]


def stock_allocation(installs: DataFrame, stock: DataFrame, exports: Sequence[tuple[str, date]]) -> DataFrame:
    """What each install item gets from the warehouse stock, first come first served.

    ``exports`` lists the stock exports (name, date). An item draws on the
    newest one dated before the day its request came in; items before the first
    export, without a whole positive quantity, or without warehouse or batch
    are left out. Each export starts afresh. Items are served in order of
    ``received_at, request_id, item_pos`` and get what is left, up to what they ask.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    dates = F.array(*[F.lit(d) for _, d in exports]).cast("array<date>")
    asked = installs.select(
        "request_id", "item_pos", "received_at", F.array_max(F.filter(dates, lambda d: d < day)).alias("export_date"),
        "warehouse", "batch", unit_count("quantity").alias("asked")).where(
        "asked > 0 and export_date is not null and warehouse is not null and batch is not null")
    # One entry per export file.
    dated = F.create_map(*[F.lit(x) for pair in exports for x in pair]) if exports else F.lit(None)
    held = stock.select(F.element_at(dated, F.col("source_file")).alias("export_date") if exports else F.lit(
        None).cast("date").alias("export_date"), "warehouse", "batch", unit_count("quantity").alias("n")).where(
        "n > 0 and export_date is not null").groupBy("export_date", "warehouse", "batch").agg(F.sum("n").alias("held"))
    keys = ["export_date", "warehouse", "batch"]
    queued = running_total(asked, keys, ["received_at", "request_id", "item_pos"], "asked")
    left = F.coalesce("held", F.lit(0)) - F.col("before")
    return queued.join(held, keys, "left").select(
        "request_id", "item_pos", *keys, "asked",
        F.greatest(F.lit(0), F.least("asked", left)).cast("bigint").alias("granted"))


def record_summary(scan: DataFrame, installs: DataFrame, removals: DataFrame) -> DataFrame:
    """Per request: recorded or rejected, with the number of lines on each sheet."""
    ic = installs.groupBy("request_id").agg(F.count(F.lit(1)).alias("_i"))
    rc = removals.groupBy("request_id").agg(F.count(F.lit(1)).alias("_r"))
    j = scan.select("request_id", "rejected_reason").join(ic, "request_id", "left").join(rc, "request_id", "left")
    rejected = F.col("rejected_reason").isNotNull()
    return j.select(
        "request_id", F.when(rejected, "rejected").otherwise("recorded").alias("status"),
        F.col("rejected_reason").alias("reason"),
        F.coalesce("_i", F.lit(0)).cast("bigint").alias("install_lines"),
        F.coalesce("_r", F.lit(0)).cast("bigint").alias("removal_lines"))


def request_bucket(c: str = "request_id", buckets: int = 64) -> Column:
    """Stable hash bucket of a request id, the partition key of stored line tables."""
    return F.pmod(F.xxhash64(F.col(c)), F.lit(buckets)).cast("int")
