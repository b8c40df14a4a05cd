"""Transfer graphs: locations linked by reported equipment transfers.

Both algorithms iterate joins over an edge table until nothing changes, and
store each round's result below the cluster's checkpoint folder, so lineage
stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import site_key
from ledgerlens.operators.ordering import global_ordinal
from ledgerlens.plans.storage import shared_dir, write_stage

# Text that marks a destination or origin as not chosen: null, empty, the text
# 'NULL', and the form placeholder 'Не выбрано' (compared upper-cased).
UNUSABLE = ("", "NULL", "НЕ ВЫБРАНО")


def transfer_edges(removals: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) from removal lines with two usable ends."""
    e = removals.select(site_key("origin").alias("src"), site_key("destination").alias("dst"))
    usable = F.col("src").isNotNull() & F.col("dst").isNotNull() & ~F.col("src").isin(*UNUSABLE) & \
        ~F.col("dst").isin(*UNUSABLE)
    return e.where(usable).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Per location: the smallest location of its undirected connected group, and the group size.

    Minimum-label propagation with pointer jumping: every location starts
    with itself as label, takes the smallest label among its neighbours, and
    then the label of its label. A label is always a location of the same
    group, so the loop ends with each group's smallest location; jumping
    halves long chains each round instead of moving one hop per round.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        pushed = und.join(labels, und.src == labels.node).select(F.col("dst").alias("node"), "label")
        hop = pushed.unionByName(labels).groupBy("node").agg(F.min("label").alias("label"))
        parent = hop.select(F.col("node").alias("p_node"), F.col("label").alias("p_label"))
        new = (hop.join(parent, hop.label == parent.p_node, "left")
               .select("node", F.least("label", F.coalesce("p_label", "label")).alias("label")).checkpoint())
        changed = new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") < F.col("o.label")).limit(1)
        labels = new
        if not changed.collect():
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("location"), F.col("label").alias("group_id"),
                                              F.col("group_size").cast("bigint"))


def reachability(edges: DataFrame) -> DataFrame:
    """Per origin: distinct other locations reachable over directed edges, and the deepest shortest path.

    Breadth-first search from all origins at once. Locations are numbered, and
    what an origin reaches is held as bitmaps of 32,768 locations each, not as a
    row per pair. In each round a location passes the bitmaps that grew in the
    round before to the origins of its incoming edges.
    """
    ends = edges.select(F.col("src").alias("location")).unionByName(edges.select(F.col("dst").alias("location"))).distinct()
    folder = os.path.join(shared_dir(edges.sparkSession), "ledgerlens", f"reachability-{uuid.uuid4().hex}")
    numbered = write_stage(global_ordinal(ends, ["location"], "id"), f"{folder}/locations")
    src = numbered.select(F.col("location").alias("src"), F.col("id").alias("origin"))
    dst = numbered.select(F.col("location").alias("dst"), F.col("id").alias("next"))
    links = write_stage(edges.join(src, "src").join(dst, "dst").select("origin", "next"), f"{folder}/links")
    # Every location has reached itself before the first round, so it never counts as found.
    number = F.col("id") + 1
    reached = numbered.groupBy("id", F.bitmap_bucket_number(number).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).select(
        "id", "bucket", "bits", F.lit(1).cast("bigint").alias("size"), F.lit(0).alias("depth"), F.lit(True).alias("grown"))
    depth = 0
    while True:
        depth += 1
        passed = reached.where("grown").join(links, F.col("id") == F.col("next")).select(
            F.col("origin").alias("id"), "bucket", "bits", F.lit(0).cast("bigint").alias("size"), F.lit(0).alias("depth"))
        merged = reached.drop("grown").unionByName(passed).groupBy("id", "bucket").agg(
            F.bitmap_or_agg("bits").alias("bits"), F.max("size").alias("before"), F.max("depth").alias("depth"))
        sized = merged.withColumn("size", F.bitmap_count("bits"))
        grown = F.col("size") > F.col("before")
        reached = write_stage(sized.select("id", "bucket", "bits", "size", F.when(grown, depth).otherwise(
            F.col("depth")).alias("depth"), grown.alias("grown")), f"{folder}/round={depth}")
        if not reached.where("grown").limit(1).collect():
            break
    found = reached.groupBy("id").agg((F.sum("size") - 1).alias("reachable"), F.max("depth").alias("depth"))
    origins = links.select(F.col("origin").alias("id")).distinct()
    return found.join(origins, "id", "left_semi").join(numbered, "id").select(
        "location", F.col("reachable").cast("bigint").alias("reachable"),
        F.when(F.col("depth") > 0, F.col("depth")).cast("bigint").alias("depth"))
