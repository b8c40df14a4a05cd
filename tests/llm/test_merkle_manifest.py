"""The Merkle manifest against hashing the whole tree in plain Python."""

import hashlib
import random

import pytest

from ledgerlens.llm import merkle_manifest

# All but the first five clash with names used while the trees are built.
COLUMNS = ("doc_id long, source string, lang string, n_chars long, text string, arrived long, pos int, node string, "
           "leaf string, path string")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def top_and_paths(nodes):
    paths, level, up = [[] for _ in nodes], nodes, 0
    while len(level) > 1:
        for i, path in enumerate(paths):
            other = (i >> up) ^ 1
            path.append((level[other] if other < len(level) else "", other < i >> up))
        level, up = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)], up + 1
    return level[0], paths


def expected(rows):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
              for lang in langs]
    trees = [top_and_paths([leaf(*r[:5]) for r in g]) for g in groups]
    root, upper = top_and_paths([t[0] for t in trees])
    out = []
    for group, (subroot, paths), above in zip(groups, trees, upper, strict=True):
        for r, path in zip(group, paths, strict=True):
            folded = leaf(*r[:3], r[5], r[4])
            for other, left in path + above:
                folded = digest(other, folded) if left else digest(folded, other)
            out.append((r[0], leaf(*r[:5]), subroot, root, digest(*[s for s, _ in path + above]), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [{"en": 700, None: 3, "de": 256, "fr/1": 1, "": 5}, {"en": 257}, {None: 1}])
def test_manifest(spark, sizes):
    rng, rows = random.Random(7), []
    for lang, n in sizes.items():
        for _ in range(n):
            i, chars = len(rows), rng.choice([None, 5, 70])
            # Made up for the test: every third document arrives with a wrong length.
            arrived = chars + 1 if chars and i % 3 == 0 else chars
            rows.append((i * 7 % 1009, rng.choice(["a", None]), lang, chars, rng.choice([None, "", "é" * 9, "x y"]), arrived,
                         0, "n", "l", "p"))
    if len(rows) > 1:
        rows += [rows[1], (None, None, rows[0][2], None, None, None, 0, "", "", "")]
    docs = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = [tuple(r) for r in merkle_manifest.verify(docs, received={"n_chars": "arrived"}).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_unchanged_documents_verify_and_settings_stay(spark):
    before = spark.conf.get(merkle_manifest.ROW_LIMIT)
    docs = spark.createDataFrame([(i, "s", "en", 1, "t") for i in range(5)], "doc_id long, source string, lang string, "
                                 "n_chars long, text string")
    assert merkle_manifest.verify(docs).where("verified").count() == 5
    assert merkle_manifest.verify(docs.limit(0)).count() == 0
    assert spark.conf.get(merkle_manifest.ROW_LIMIT) == before
