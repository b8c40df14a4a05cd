"""Near-duplicate groups by MinHash, with sequential Bayesian verification.

1. Every text becomes its set of word shingles and a MinHash signature. Equal
   sets are one from here on.
2. Signatures that agree on a whole band meet in a bucket. There they are
   compared a batch of hashes at a time; a pair is given up as soon as the
   posterior probability that it is similar enough falls below the chosen miss
   probability. What survives joins texts to families.
3. Within a family, pairs go through the same sequential test at the full
   threshold, and survivors are verified on their whole shingle sets.
4. Groups are the connected components of the verified links.

A pair at the threshold misses every band with a probability below 1e-7.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_hashing import FOLDED, mixed, runs_of_texts, shingle_hashes, span_hashes, text_bytes, word_spans
from ledgerlens.operators.graphs import connected_groups
from ledgerlens.session import ship_package

HASHES, BANDS, BATCH = 128, 32, 32
MISS = 1e-5
# Texts join a family from this similarity on; it is lower than the threshold
# so that two similar texts both find the text they are compared with.
FAMILY_PERCENT = 60
# Texts verified together; larger families are split into pairs of blocks.
BLOCK = 4000
# Links joined within one task.
LINKS_A_TASK = 500_000

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after the other, and how many each has."""
    n = len(offsets) - 1
    starts, ends, owner = word_spans(data, offsets)
    hashes, of = shingle_hashes(span_hashes(FOLDED[data], starts, ends), owner, n, size)
    bounds = np.searchsorted(of, np.arange(n + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return np.concatenate(sets) if sets else hashes, np.array([len(s) for s in sets], np.int64)


def signatures(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """MinHash signatures, one row of HASHES 32-bit values per non-empty set."""
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])[counts > 0]
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(firsts), HASHES), np.uint32)
    if len(firsts):
        for k in range(HASHES):
            out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], firsts)
    return out


@lru_cache(maxsize=64)
def least_matches(compared: int, percent: int, miss: float = MISS) -> int:
    """The fewest equal hashes, of so many compared, with which a pair stays.

    With a uniform prior the posterior probability of a match rate of t or
    more after m matches in n is that of m or fewer successes in n + 1 trials
    at rate t. Signatures keep 8 bits per hash, so 1 in 256 unequal hashes
    match too.
    """
    t = percent / 100 + (1 - percent / 100) / 256
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * t**m * (1 - t) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def survivors(one: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Indexes of the signatures that may be similar to ``one``, after comparing batch by batch."""
    alive, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
    for upto in range(BATCH, HASHES + 1, BATCH):
        part = slice(upto - BATCH, upto)
        matches = matches + (others[alive, part] == one[part]).sum(1)
        stay = matches >= least_matches(upto, percent)
        alive, matches = alive[stay], matches[stay]
    return alive


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: ``doc_id, n_shingles, set_key, signature, bands``; without words the last three are null."""
    ship_package(docs.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for i, j in runs_of_texts(offsets):
                hashes, counts = shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size)
                full = counts > 0
                firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])[full]
                sums = [np.add.reduceat(mixed(hashes ^ np.uint64(s)), firsts) if len(firsts) else firsts for s in (1, 2)]
                keys = np.stack(sums, 1).astype(np.uint64)
                minima = signatures(hashes, counts)
                bands = np.zeros((len(firsts), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(HASHES // BANDS):
                    bands = mixed(bands * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::HASHES // BANDS])
                columns: tuple[list, list, list] = ([None] * (j - i), [None] * (j - i), [None] * (j - i))
                for row, at in enumerate(np.flatnonzero(full)):
                    columns[0][at] = keys[row].tobytes()
                    columns[1][at] = minima[row].astype(np.uint8).tobytes()
                    columns[2][at] = bands[row].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(i, j - i), pa.array(counts), pa.array(columns[0], pa.binary()),
                     pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "signature", "bands"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        compute, f"doc_id {kind}, n_shingles bigint, set_key binary, signature binary, bands array<bigint>")


def _signature_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def family_links(firsts: DataFrame) -> DataFrame:
    """Links ``src, dst`` between texts that share a band and may be similar.

    Rows reach a task sorted by bucket. Each is compared with the bucket's
    leaders so far and joins those that it may resemble, or becomes a leader
    itself. Only leaders are kept, so a large bucket needs little memory.
    """
    kind = firsts.schema["doc_id"].dataType.simpleString()
    keys = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    met = keys.join(shared, "bucket", "left_semi").join(firsts.select("doc_id", "signature"), "doc_id")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, leaders, leader_ids = None, np.zeros((0, HASHES), np.uint8), []
        for batch in batches:
            if not batch.num_rows:
                continue
            buckets = batch["bucket"].to_numpy(zero_copy_only=False)
            ids, marks = batch["doc_id"].to_pylist(), _signature_matrix(batch["signature"])
            src, dst = [], []
            cuts = np.flatnonzero(np.diff(buckets)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(buckets)], strict=True):
                if buckets[a] != bucket:
                    bucket, leaders, leader_ids = buckets[a], np.zeros((0, HASHES), np.uint8), []
                rest = np.arange(a, b)
                for k in range(len(leader_ids)):
                    found = survivors(leaders[k], marks[rest], FAMILY_PERCENT)
                    src += [leader_ids[k]] * len(found)
                    dst += [ids[x] for x in rest[found]]
                    rest = np.delete(rest, found)
                new = []
                while len(rest):
                    first, rest = rest[0], rest[1:]
                    new.append(first)
                    found = survivors(marks[first], marks[rest], FAMILY_PERCENT)
                    src += [ids[first]] * len(found)
                    dst += [ids[x] for x in rest[found]]
                    rest = np.delete(rest, found)
                leaders = np.concatenate([leaders, marks[new]])
                leader_ids += [ids[x] for x in new]
            id_type = batch.schema.field("doc_id").type
            yield pa.RecordBatch.from_arrays([pa.array(src, id_type), pa.array(dst, id_type)], ["src", "dst"])

    parts = int(firsts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Two orders for all buckets: most then share their leaders, which keeps the links few.
    return met.repartition(parts, "bucket").sortWithinPartitions("bucket", F.xxhash64(F.col("bucket") % 2, "doc_id")).select(
        "bucket", "doc_id", "signature").mapInArrow(link, f"src {kind}, dst {kind}").distinct()


def exact_links(sets: list[np.ndarray], marks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all texts whose sets are similar enough, directly or through others.

    A text found similar to a group is not compared with that group again, so
    a tight family costs few comparisons.
    """
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    seen = np.zeros(int(numbers.max()) + 1, bool)
    links, rest = [], np.arange(len(sets))
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = rest[survivors(marks[one], marks[rest], percent)]
            if not len(near):
                continue
            own = numbers[bounds[one]:bounds[one + 1]]
            seen[own] = True
            common = np.array([np.count_nonzero(seen[numbers[bounds[x]:bounds[x + 1]]]) for x in near])
            seen[own] = False
            linked = near[100 * common >= percent * (sizes[one] + sizes[near] - common)]
            links += [(int(one), int(x)) for x in linked]
            queue += linked.tolist()
            rest = rest[~np.isin(rest, linked)]
    return links


def verified_links(docs: DataFrame, families: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``src, dst`` within families, confirmed on whole shingle sets.

    ``families`` has ``of_doc, signature, family, family_size``. Small
    families share a task; one larger than a block is dealt out so that every
    two of its blocks meet in some task.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").join(families, F.col("doc_id") == F.col("of_doc")).select(
        "doc_id", "text", "signature", "family", "family_size")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            for i, j in runs_of_texts(offsets):
                hashes, counts = shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], size)
                ends = np.cumsum(counts)
                sets = pa.array([hashes[e - c:e].tobytes() for e, c in zip(ends, counts, strict=True)], pa.binary())
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*(part[c] for c in ("doc_id", "signature", "family", "family_size")),
                                                  sets], ["doc_id", "signature", "family", "family_size", "shingles"])

    sets = texts.mapInArrow(expand, f"doc_id {kind}, signature binary, family {kind}, family_size bigint, shingles binary")
    blocks = F.ceil(F.col("family_size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    # Small families are gathered in bins by their hash; a bin holds the texts of one in 512 of them.
    pair = F.when(blocks <= 1, F.array(F.struct(F.lit(-1).alias("a"), F.pmod(F.xxhash64("family"), F.lit(512)).cast(
        "int").alias("b")))).otherwise(F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(
            F.least(own, k).alias("a"), F.greatest(own, k).alias("b"))))
    large = F.when(blocks > 1, F.col("family"))
    dealt = sets.withColumn("pair", F.explode(pair)).withColumn("task", F.struct(large.alias("family"), "pair"))

    def verify(table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        ids = table["doc_id"].to_pylist()
        names = table["family"].to_numpy()
        marks = _signature_matrix(table["signature"])
        sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        cuts = np.flatnonzero(names[1:] != names[:-1]) + 1
        found = [(ids[a + x], ids[a + y]) for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True)
                 for x, y in exact_links(sets[a:b], marks[a:b], percent)]
        id_type = table.schema.field("doc_id").type
        return pa.table({"src": pa.array([x for x, _ in found], id_type), "dst": pa.array([y for _, y in found], id_type)})

    return dealt.select("task", "doc_id", "signature", "family", "shingles").groupBy("task").applyInArrow(
        verify, f"src {kind}, dst {kind}")


def joined_groups(links: DataFrame) -> DataFrame:
    """The connected components of ``src, dst``: ``location, group_id`` (its smallest member), ``group_size``.

    Each task joins its links first and passes on one link per text. One task
    is enough for few links; otherwise the tasks' groups are joined over the
    cluster.
    """
    kind = links.schema["src"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if b.num_rows]
        if not full:
            return
        table = pa.Table.from_batches(full)
        names, places = np.unique(np.concatenate([table["src"].to_numpy(), table["dst"].to_numpy()]), return_inverse=True)
        a, b = np.split(places, 2)
        root = np.arange(len(names))
        while True:
            least = np.minimum(root[a], root[b])
            new = root.copy()
            for end in (a, b):
                np.minimum.at(new, root[end], least)
                np.minimum.at(new, end, least)
            new = new[new]
            if (new == root).all():
                break
            root = new
        yield pa.RecordBatch.from_arrays([pa.array(names[root]), pa.array(names)], ["src", "dst"])

    tasks = -(-links.count() // LINKS_A_TASK)
    joined = links.coalesce(max(1, tasks)).mapInArrow(join, f"src {kind}, dst {kind}").checkpoint()
    if tasks > 1:
        return connected_groups(joined)
    sizes = joined.groupBy(F.col("src").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return joined.select(F.col("dst").alias("location"), F.col("src").alias("group_id")).join(sizes, "group_id")


def group_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    ``docs`` needs ``doc_id, text``; other columns are ignored. Words are runs
    without white space, A to Z in lower case. A text with fewer words than a
    shingle is one shingle; a null text or one without words has none, and is
    linked with nothing. Texts are linked when their sets share ``percent`` of
    their union or more. ``component_id`` is the smallest ``doc_id`` reachable
    over links, and that document is ``kept``. Rows that repeat an id are one
    document; rows with a null id stay alone. An empty table gives no rows.
    """
    known = sketches(docs, shingle_words).checkpoint()  # under a kilobyte per document
    equal = known.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"))
    first = equal.select(F.col("first_id").alias("doc_id"))
    firsts = known.where("set_key is not null").join(first.distinct(), "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]).checkpoint()
    families = joined_groups(family_links(firsts).checkpoint())
    members = families.join(firsts.select("doc_id", "signature"), F.col("location") == F.col("doc_id")).select(
        F.col("doc_id").alias("of_doc"), "signature", F.col("group_id").alias("family"),
        F.col("group_size").alias("family_size"))
    links = verified_links(docs, members, shingle_words, percent).checkpoint()
    groups = joined_groups(links).select("location", "group_id")
    of_set = equal.join(groups, F.col("first_id") == F.col("location"), "left").select(
        F.col("set_key").alias("of_set"), F.coalesce("group_id", "first_id").alias("component_id"))
    out = known.select("doc_id", "n_shingles", "set_key").join(of_set, F.col("set_key") == F.col("of_set"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def without_near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with its columns unchanged."""
    stays = group_near_copies(docs, shingle_words, percent).where("kept").select(F.col("doc_id").alias("of_doc"))
    return docs.join(stays, docs.doc_id.eqNullSafe(stays.of_doc), "left_semi")
