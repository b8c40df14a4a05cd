"""A Merkle manifest of a document table, and the check of received documents against it.

Every document is a leaf. Per language the leaves are hashed in pairs up to one
subroot, and the subroots in the same way up to the root. The levels are built
in blocks of 256 neighbours and stored as node rows that link to their parent.
A recursive query then climbs from every leaf to the root: at each node it
appends the siblings and folds the digest of the document as it was received.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import running_total
from ledgerlens.plans.storage import shared_dir
from ledgerlens.session import ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Neighbours that one task hashes together, and the levels that this spans.
BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS
# Leaves below a node that climb through one copy of its row; more are spread over several copies.
LEAVES_A_COPY = 4096
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

_STEP = "struct<before: binary, after: binary>"
_BUILT = f"node string, parent string, parent_leaves bigint, leaves bigint, digest string, path array<{_STEP}>, finished boolean"
_FOLD = "aggregate({path}, {digest}, (d, s) -> sha2(concat(lower(hex(s.before)), d, lower(hex(s.after))), 256))"
_SIBLINGS = "aggregate({path}, {proof}, (p, s) -> concat(p, s.before, s.after))"
_CLIMB = f"""
WITH RECURSIVE climb AS (
  SELECT row, doc_id, leaf, parent AS at, pmod(xxhash64(row), parent_leaves div {LEAVES_A_COPY} + 1) AS copy,
         {_FOLD.format(path='path', digest='received')} AS folded,
         {_SIBLINGS.format(path='path', proof="cast('' AS binary)")} AS proof, CAST(NULL AS string) AS subroot
  FROM {{leaves}}
  UNION ALL
  SELECT c.row, c.doc_id, c.leaf, n.parent, pmod(xxhash64(c.row), n.parent_leaves div {LEAVES_A_COPY} + 1),
         {_FOLD.format(path='n.path', digest='c.folded')}, {_SIBLINGS.format(path='n.path', proof='c.proof')},
         coalesce(n.subroot, c.subroot)
  FROM climb c JOIN {{nodes}} n ON c.at = n.node AND c.copy = n.copy)
SELECT doc_id, leaf, subroot, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root
FROM climb WHERE at IS NULL"""


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 in hex over the fields in order: each ``-`` if null, else its length in bytes, a colon and its value."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash_block(key: tuple, table: pa.Table) -> pa.Table:
    """Hash one block of neighbours up to a single node.

    Returns its rows with their paths to that node, and the new node without one. ``finished`` marks a new node
    that is the top of its tree: a first block that is not full has no other block beside it.
    """
    tree, block, level, last_tree = (k.as_py() for k in key)
    table = table.sort_by("pos")
    names, leaves, digests = (table[c].to_pylist() for c in ("node", "leaves", "digest"))
    finished = block == 0 and len(names) < BLOCK
    paths: list[list[dict]] = [[] for _ in names]
    nodes, up = digests, 0
    while len(nodes) > 1 if finished else up < BLOCK_LEVELS:
        raw = [bytes.fromhex(d) for d in nodes]
        for i, path in enumerate(paths):
            at = i >> up
            other = raw[at ^ 1] if at ^ 1 < len(raw) else b""
            path.append({"before": other if at & 1 else b"", "after": b"" if at & 1 else other})
        nodes = [sha256("".join(nodes[i:i + 2]).encode()).hexdigest() for i in range(0, len(nodes), 2)]
        up += 1
    parent, below = f"{tree}/{level}/{block}", sum(leaves)
    link = None if finished and last_tree else parent
    rows = [(n, link, below, k, d, p, False) for n, k, d, p in zip(names, leaves, digests, paths, strict=True)]
    rows.append((parent, None, None, below, nodes[0], None, finished))
    columns = zip(*rows, strict=True)
    step = pa.struct([("before", pa.binary()), ("after", pa.binary())])
    kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(step), pa.bool_())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["node", "parent", "parent_leaves", "leaves", "digest", "path", "finished"])


def _build(level_rows: DataFrame, folder: str, last_tree: bool) -> tuple[list[DataFrame], DataFrame]:
    """Build trees from rows ``tree, pos, node, leaves, digest`` level by level, and store every block's rows.

    Returns the node rows with paths, one table for each round, and the tops of the trees. A round divides the
    rows by 256, so even a trillion leaves take five.
    """
    spark, stored, tops, level = level_rows.sparkSession, [], [], 0
    while True:
        path = os.path.join(folder, f"level{level}")
        level_rows.groupBy("tree", F.expr(f"pos div {BLOCK}").alias("block"), F.lit(level).alias("level"),
                           F.lit(last_tree).alias("last_tree")).applyInArrow(_hash_block, _BUILT).write.parquet(path)
        built = spark.read.parquet(path)
        stored.append(built.where("path IS NOT NULL"))
        new = built.where("path IS NULL")
        tops.append(new.where("finished"))
        if new.where("NOT finished").isEmpty():
            return stored, _union(tops)
        parts = F.split(F.reverse("node"), "/", 3)  # a tree's name may hold slashes; the level and place do not
        level_rows = new.where("NOT finished").select(
            F.reverse(parts[2]).alias("tree"), F.reverse(parts[0]).cast("bigint").alias("pos"), "node", "leaves", "digest")
        level += 1


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def verify(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``docs`` needs ``doc_id, source, lang, n_chars, text``; other columns are ignored. ``received`` names, for
    fields that arrived from elsewhere, the columns that hold them as they arrived; other fields count as
    unchanged. The manifest is built over the documents themselves. ``folded_root`` is the root that follows from
    the document as received and its siblings; ``verified`` tells whether that is the manifest's root.

    Within a language, leaves stand in order of ``doc_id``, equal ids in order of digest; null ids and languages
    come first. Rows that repeat are leaves of their own. An empty table gives no rows.

    Digests are computed once and checkpointed; from then on only they move, never texts. The levels and the
    result are stored below ``spark.checkpoint.dir``.
    """
    spark, received = docs.sparkSession, received or {}
    ship_package(spark)
    folder = os.path.join(shared_dir(spark), "merkle", uuid.uuid4().hex)
    digests = docs.select("doc_id", "lang", record_digest([F.col(c) for c in FIELDS]).alias("leaf"),
                          record_digest([F.col(received.get(c, c)) for c in FIELDS]).alias("received")).checkpoint()
    # Checkpointed rows keep their numbers, so the number tells repeated rows apart.
    placed = running_total(digests.withColumn("row", F.monotonically_increasing_id()), ["lang"],
                           ["doc_id", "leaf", "row"], F.lit(1), "pos")
    placed.write.parquet(os.path.join(folder, "leaves"))
    leaves = spark.read.parquet(os.path.join(folder, "leaves"))
    # Trees of languages are named '=' and the language, '-' for none; the tree of their subroots has no name.
    first = leaves.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), "pos",
                          F.col("row").cast("string").alias("node"), F.lit(1).cast("bigint").alias("leaves"),
                          F.col("leaf").alias("digest"))
    by_lang, subroots = _build(first, os.path.join(folder, "languages"), last_tree=False)
    # '-' sorts before '=', so the missing language comes first; each name ends in its level and place, which are cut.
    named = subroots.withColumn("name", F.regexp_replace("node", "/[0-9]+/[0-9]+$", ""))
    ordered = running_total(named, [], ["name"], F.lit(1), "pos").select(
        F.lit("").alias("tree"), F.col("pos").cast("bigint").alias("pos"), "node", "leaves", "digest")
    over_langs, top = _build(ordered, os.path.join(folder, "root"), last_tree=True)
    root = (top.select("digest").first() or [None])[0]

    links = leaves.join(by_lang[0].select("node", "parent", "parent_leaves", "path"), F.col("row").cast("string") == F.col("node"))
    inner = [t.withColumn("subroot", F.lit(None).cast("string")) for t in by_lang[1:]]
    inner += [over_langs[0].withColumn("subroot", F.col("digest")),
              *[t.withColumn("subroot", F.lit(None).cast("string")) for t in over_langs[1:]]]
    nodes = _union(inner).withColumn("copy", F.explode(F.expr(f"sequence(0, leaves div {LEAVES_A_COPY})"))).select(
        "node", "copy", "parent", "parent_leaves", "path", "subroot")
    path = os.path.join(folder, "proofs")
    _write_climb(spark, links, nodes, path)
    return spark.read.parquet(path).select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256",
                                           "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))


def _write_climb(spark: SparkSession, leaves: DataFrame, nodes: DataFrame, path: str) -> None:
    """Run the recursive query and store its result. Spark stops recursions at a million rows unless told otherwise."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        spark.sql(_CLIMB, leaves=leaves, nodes=nodes).write.parquet(path)
    finally:
        spark.conf.set(ROW_LIMIT, before)
