"""Collocations against counting every phrase in plain Python."""

import collections
import random
import re

import numpy as np
import pytest

from ledgerlens.llm import collocations, key_filter

COLUMNS = "doc_id long, text string, lang string, shard string, phrase string, n int"


def expected(rows, support, most):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate({c: c + 32 for c in range(65, 91)})):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= support}
        longer = collections.Counter()
        for p, a in frequent.items():
            for part in {p[i:i + n] for n in range(2, len(p)) for i in range(len(p) - n + 1)}:
                longer[part] = max(longer[part], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        total = sum(a for p, a in count.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, left, right, total, -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def texts():
    rng = random.Random(11)
    words = ["of", "The", "éa", "new", "york", "X", "b c", "state", "q1"]
    prose = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(n))
    out = [(prose(rng.randint(1, 60)), rng.choice(["en", "en", "de", None])) for _ in range(60)]
    out += [(prose(20_000), "en"), ("new york state of", "en"), ("new york state of", "en"), (None, "en"), ("", None),
            (" .,\n", "fr"), ("york", "en"), ("alone", "fr"), ("no end", "en"), ("state", None)]
    return out


@pytest.mark.parametrize("support, most, bits", [(3, 2000, 28), (30, 5, 28), (7, 40, 16)])
def test_collocations(spark, monkeypatch, support, most, bits):
    monkeypatch.setattr(key_filter, "MOST_BITS", bits)
    rows = texts()
    docs = spark.createDataFrame([(i, t, lang, "s", "p", 1) for i, (t, lang) in enumerate(rows)], COLUMNS).repartition(3)
    got = sorted(tuple(r) for r in collocations.collocations(docs, support, most).collect())
    assert got == expected(rows, support, most) and got


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], COLUMNS)).count() == 0


def test_filter_never_misses_a_key(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    sent = key_filter.build(spark.createDataFrame([(int(k),) for k in keys], "key long"))
    assert key_filter.holds(sent, keys.view(np.uint64)).all()
    others = np.random.default_rng(2).integers(0, 2**64, 5000, np.uint64)
    assert key_filter.holds(sent, others).mean() < 0.1
