"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal slots. Slot k looks up the point frac(k * g), g
the golden ratio, in the cumulative shares of the sources, so every stretch of
the sequence holds each source near its share. The slots of a source are
ranked, and slot rank r takes the r-th block of equal size from that source's
shuffled documents laid end to end; after the last document the source starts
again. Slots come near a target but rarely hit it, so each source gives or
takes the last few slots and cuts the last of them: what it gives is its target
to the word, however small it is.

No step gathers a source in one task: ranks and running sizes are taken within
small ranges and shifted by the totals of earlier ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GOLDEN = 0.6180339887498949
SLOTS_A_RANGE = 8192
MAX_REPEATS = 3


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: size is the number of words in the whole text; null texts have none."""
    spaced = F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     ")
    return docs.select("doc_id", "source", F.size(F.array_remove(F.split(spaced, " "), "")).cast("bigint").alias("size"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: ``source, source_size, weight, target``.

    Sources in code-point order, null last, weigh 1, 2, 3, repeating. Targets
    share the total size by weight but stop at three times a source's size;
    the excess is shared again by weight. That has a closed form: with sources
    ordered by the share at which they stop, the first ones stop and the rest
    share what is left. The table has one row per source, so its windows are
    small even where the corpus is not.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    per = per.select("source", "source_size", ((F.row_number().over(order) - 1) % 3 + 1).alias("weight"))
    every = Window.partitionBy()
    ranked = per.withColumns({"cap": MAX_REPEATS * F.col("source_size"), "total": F.sum("source_size").over(every)})
    by_stop = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, rest = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    # The share per unit of weight, were all sources before this one stopped and none from here on.
    level = (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0))) / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    free = F.col("cap") >= F.col("weight") * F.col("level")
    shared = ranked.withColumn("share", F.min(F.when(free, F.struct(F.col("cap") / F.col("weight"), F.col("level").alias(
        "level")))).over(every)["level"])
    target = F.least(F.col("cap").cast("double"), F.col("weight") * F.coalesce("share", F.lit(0.0)))
    return shared.select("source", "source_size", "weight", target.alias("target"))


def running_before(parts: DataFrame) -> DataFrame:
    """From totals ``n`` per ``source, part``: the sum of the source's earlier parts, as ``s, p, before``."""
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(F.col("source").alias("s"), F.col("part").alias("p"),
                        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The mix: one row per slot with ``slot, source, rank`` (the slot's rank within its source, from 0).

    Points are matched with the sources' shares through cells of the unit
    interval: an equality join on the cell, then a comparison within it.
    """
    spark = targets.sparkSession
    n_sources, total = targets.agg(F.count(F.lit(1)), F.coalesce(F.sum("target"), F.lit(0.0))).first()
    n_slots, cells = -int(-total // block), 4 * max(1, n_sources)
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    upto = F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, 0)) / F.lit(total or 1.0)
    shares = targets.where("target > 0").select("source", upto.alias("high")).withColumn(
        "low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
    last = F.max("high").over(Window.partitionBy())
    shares = shares.withColumn("high", F.when(F.col("high") == last, F.lit(1.0)).otherwise(F.col("high")))
    within = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * cells), F.least(F.floor(F.col("high") * cells), F.lit(cells - 1)))))
    point = (F.col("id") + 0.5) * GOLDEN
    slots = spark.range(n_slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("u")).withColumn(
        "cell", F.floor(F.col("u") * cells))
    taken = slots.join(within, "cell").where("u >= low and u < high").select(
        "slot", "source", F.floor(F.col("slot") / SLOTS_A_RANGE).alias("part"))
    local = Window.partitionBy("source", "part").orderBy("slot")
    counts = running_before(taken.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n")))
    return taken.join(counts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).select(
        "slot", "source", (F.row_number().over(local) - 1 + F.col("before")).alias("rank"))


def shuffled_pieces(sizes: DataFrame, seed: int, parts: int, block: int) -> DataFrame:
    """Lay each source's documents end to end in a seeded random order and cut the line into equal blocks.

    One row per document and block: ``row, source, block, low, high``, the words it covers on the source's line.
    """
    mixed = F.xxhash64(F.lit(seed), "doc_id", "size")
    spread = sizes.select("row", "source", "size", mixed.alias("h")).withColumn("part", F.pmod("h", F.lit(parts)))
    local = Window.partitionBy("source", "part").orderBy("h", "row").rowsBetween(Window.unboundedPreceding, -1)
    totals = running_before(spread.groupBy("source", "part").agg(F.sum("size").alias("n")))
    laid = spread.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).where(
        "size > 0").select("row", "source", "size", (F.coalesce(F.sum("size").over(local), F.lit(0)) + F.col(
            "before")).alias("start"))
    end = F.col("start") + F.col("size")
    cut = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    return cut.select("row", "source", "block", F.greatest("start", F.col("block") * block).alias("low"),
                      F.least(end, (F.col("block") + 1) * block).alias("high"))


def to_target(slots: DataFrame, targets: DataFrame, block: int) -> DataFrame:
    """The blocks that each source gives, ``of, at, upto``: those of its slots, evened out to its target.

    A source's n-th slot takes its n-th block. Slots beyond the target are dropped, missing ones are added, and
    only the words before ``upto`` on the source's line count.
    """
    blocks, size = F.ceil(F.col("source_size") / block), F.col("source_size")
    words = F.round("target").cast("bigint")
    turn = F.floor((words - 1) / size)  # how often the source has started again when its last word is taken
    ends = targets.where(words > 0).select(F.col("source").alias("of"), blocks.alias("blocks"), (words - turn * size).alias("rest"), (
        turn * blocks + F.floor((words - 1 - turn * size) / block)).alias("last"))
    given = slots.groupBy(F.col("source").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    missing = ends.join(given, F.col("of").eqNullSafe(F.col("s")), "left").withColumn("n", F.coalesce("n", F.lit(0))).where(
        F.col("n") <= F.col("last")).select("of", "blocks", "rest", "last", F.explode(F.sequence("n", "last")).alias("rank"))
    there = slots.join(ends, F.col("source").eqNullSafe(F.col("of"))).where(F.col("rank") <= F.col("last"))
    every = there.select(*missing.columns).unionByName(missing).withColumn("at", F.col("rank") % F.col("blocks"))
    return every.select("of", "at", F.when(F.col("rank") == F.col("last"), F.col("rest")).otherwise((F.col("at") + 1) * block).alias("upto"))


def mix(docs: DataFrame, block: int = 128, seed: int = 17) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken``; target is its source's, taken counts repeats.

    ``docs`` needs ``doc_id, text, source``; other columns are ignored. A
    document without words is never taken. Documents are cut where a block
    ends. No document is taken more than three times its size. Documents are
    ordered by a seeded hash, so reruns agree; rows that repeat are documents
    of their own. A null source is a source. An empty table gives no rows.
    """
    # A few numbers per document are checkpointed: the texts are read once, and row numbers stay as they are.
    sizes = sized(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    targets = source_targets(sizes).checkpoint()
    pieces = shuffled_pieces(sizes, seed, max(1, sizes.count() // 2_000), block)
    used = to_target(schedule(targets, block), targets, block).join(
        pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).where("low < upto")
    taken = used.groupBy(F.col("row").alias("of_row")).agg(F.sum(F.least("high", "upto") - F.col("low")).alias("taken"))
    each = targets.select(F.col("source").alias("of"), "source_size", "target")
    return sizes.join(each, F.col("source").eqNullSafe(F.col("of"))).join(
        taken, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, block: int = 128, seed: int = 17) -> DataFrame:
    """The documents of the mix with their columns unchanged, each repeated as often as the mix takes it.

    Documents stay whole here: a part taken counts as once more when it is at
    least half of the document. Rows with the same id are repeated alike, as often as the most taken of them. Null
    texts are never taken. An empty table gives no rows.
    """
    times = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    plan = mix(docs, block, seed).select(F.col("doc_id").alias("of_doc"), times.alias("times")).where(
        "times > 0").groupBy("of_doc").agg(F.max("times").alias("times"))
    whole = docs.select("doc_id", F.struct(*docs.columns).alias("doc"))
    return whole.join(plan, F.col("doc_id").eqNullSafe(F.col("of_doc"))).select(
        F.explode(F.array_repeat("doc", F.col("times"))).alias("doc")).select("doc.*")
