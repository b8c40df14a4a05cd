"""Text operators against brute force over small made-up rows: nulls, empty and long texts, ties and repeated rows."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerlens.llm import (chat_format, exact_copies, key_totals, near_copies, ngram_scores, packing, quality_ranking,
                            quality_rules, queries, repeated_passages, site_lines, source_mixing)

# 'text' clashes with nothing an operator adds; 'n', 'part' and 'keep' do.
DOCS = "doc_id long, text string, lang string, source string, n int, part int, keep string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghié", k=rng.randint(2, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n)).capitalize() + "."
    out = [prose(rng.randint(30, 160)) for _ in range(40)]
    shared = prose(70)
    out += [f"{prose(30)} {shared}\n{prose(25)}" for _ in range(6)]
    for base in out[:6]:  # near copies with one or a few words changed
        for changes in (1, 2, 6):
            words = base.split(" ")
            for at in rng.sample(range(len(words)), changes):
                words[at] = "changed"
            out.append(" ".join(words))
    out += [out[0], out[0].upper().replace("É", "é"), out[1], prose(6000)]
    return [*out, None, "", "   \n", "one", "one two", "a" * 230, "a" * 200, "<|endoftext|> x  y \n z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], ["s1", "s1", "s2", None][i % 4], i, i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages(docs, texts):
    got = {r.doc_id: r for r in repeated_passages.passage_digests(
        repeated_passages.remove_repeats(docs, block_bytes=1 << 13)).collect()}
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(b[p:p + 200] for b in data for p in range(len(b) - 199))
    for i, b in enumerate(data):
        gone = bytearray(len(b))
        for p in range(len(b) - 199):
            if counts[b[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(b, gone, strict=True) if not g)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (
            len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_language_scores(docs, texts, order):
    got = {r.doc_id: r for r in ngram_scores.score(docs, order=order, block_bytes=1 << 14).collect()}
    words = [WORD.findall(fold(t)) for t in texts]
    grams = lambda w, n: collections.Counter(tuple(w[i:i + n]) for i in range(len(w) - n + 1))
    corpus = [sum((grams(w, n) for w in words), collections.Counter()) for n in (1, 2, 3, 4)]
    total = len([x for w in words for x in w])
    for i, w in enumerate(words):
        own = [grams(w, n) for n in (1, 2, 3, 4)]
        elsewhere = lambda g: corpus[len(g) - 1][g] - own[len(g) - 1][g]
        expected = 0.0
        for k in range(len(w)):
            n, factor = min(order, k + 1), 1.0
            while n > 1 and elsewhere(tuple(w[k - n + 1:k + 1])) == 0:
                n, factor = n - 1, factor * 0.4
            gram = tuple(w[k - n + 1:k + 1])
            share = elsewhere(gram) / elsewhere(gram[:-1]) if n > 1 else max(elsewhere(gram), 1) / (total - len(w))
            expected += math.log(factor * share)
        assert got[i].n_words == len(w) and got[i].log_score == pytest.approx(expected, rel=1e-9)


def test_language_scores_count_beyond_one_byte(spark):
    got = ngram_scores.score(spark.createDataFrame([(i, "a b") for i in range(400)], "doc_id long, text string"))
    # "a" is 399 of the 798 words of the other documents, and "b" always follows it.
    assert [r.log_score for r in got.collect()] == pytest.approx([math.log(0.5)] * 400)


def test_language_scores_see_more_than_word_pairs(spark, scratch):
    texts = ["a b c", "a b c", "x b y", "x b y", "a b y"]  # all pairs of the last are known, the three words are not
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r.n_backed_off for r in queries.score_language(spark, scratch).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 0, 4: 1}


def test_whole_totals_pass_32_bits(spark):
    keys = key_totals.DistinctKeys.of(np.array([7, 2**63], np.uint64), 64)
    keys.counts = np.array([2**31, 3])
    sent = key_totals.sent_table([row for block in range(3) for row in keys.rows(block, key_totals.WHOLE)])
    answered = key_totals.totals(spark.createDataFrame(sent), key_totals.WHOLE).where("block = 1").toArrow()
    assert keys.answers(answered, np.uint64).tolist() == [3 * 2**31, 9]


def components(texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall(fold(t))
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if a and sets[j] and 100 * common >= percent * (len(a) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("block, links", [(4000, 500_000), (3, 5)])
def test_near_copies(docs, texts, monkeypatch, block, links):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    monkeypatch.setattr(near_copies, "LINKS_A_TASK", links)
    sets, group = components(texts, 4, 80)
    got = {r.doc_id: r for r in near_copies.group_near_copies(docs, shingle_words=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_packing_holds_every_id_once(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    pieces = collections.defaultdict(list)
    rows = packing.piece_digests(packing.pack(docs)).collect()
    for r in rows:
        pieces[r.doc_id].append(r)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in sorted(pieces[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.length & (p.length - 1) == 0 and p.length <= 1024
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {p for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1 for p in range(k, k + 5)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(w) < 10 or 100 * len(covered) > 20 * len(w))


def test_quality_limits_follow_each_source(spark):
    # One source writes tables: symbols are usual there and odd elsewhere.
    rng = random.Random(3)
    row = lambda i, source, mark: (i, " ".join(f"{rng.choice('abcdefgh')}ord{k}{mark}" for k in range(60)), "en", source)
    rows = [row(i, "tables", "|") for i in range(60)] + [row(100 + i, "prose", "") for i in range(60)]
    rows.append(row(999, "prose", "|"))
    got = {r.doc_id: r for r in quality_rules.judge(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), least_docs=20).collect()}
    assert [i for i, r in got.items() if not r.kept] == [999] and "symbol_share" in got[999].broken


def test_mixing_comes_near_its_targets(docs):
    rows = source_mixing.mix(docs, block=16).join(docs.select("doc_id", "source"), "doc_id").collect()
    by = collections.defaultdict(list)
    for r in rows:
        assert r.taken <= 3 * r["size"]
        by[r.source].append(r)
    total = sum(r["size"] for r in rows)
    assert sum(x[0].target for x in by.values()) == pytest.approx(total)
    for x in by.values():
        assert x[0].source_size == sum(r["size"] for r in x)
        assert sum(r.taken for r in x) == pytest.approx(x[0].target, abs=1)
    again = source_mixing.mix(docs.repartition(5), block=16).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_small_sources_reach_their_targets(spark):
    rows = [(1, "w " * 10, "a", 1), (2, "w " * 3, "b", 1), (3, "w " * 300, "c", 1), (4, "w " * 700, "c", 1), (5, None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, times int")
    got = {r.doc_id: (r.taken, r.target) for r in source_mixing.mix(docs).collect()}
    assert got[1] == (30, 30.0) and got[2] == (9, 9.0) and got[3][0] + got[4][0] == got[3][1] == 974 and got[5] == (0, 0.0)
    mixed = source_mixing.mixed_documents(docs.withColumn("of_doc", docs.times))
    assert sorted(r.doc_id for r in mixed.where("doc_id < 3").collect()) == [1, 1, 1, 2, 2, 2]


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1), ("c", 1000), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in source_mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 3.0, "c": 978.0, None: 0.0}


@pytest.mark.parametrize("how", [{}, {"digest_bits": 4, "files_a_batch": 1}])
def test_exact_copies(docs, texts, how):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[fold(t)].append(i)
    for r in exact_copies.find_copies(docs, **how).collect():
        text = fold(texts[r.doc_id])
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
            max(groups[text]), len(groups[text]), r.doc_id == max(groups[text]), hashlib.sha256(text.encode()).hexdigest())


def test_exact_copies_continue_from_stored_state(spark, scratch):
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    digests = lambda name, *rows: docs(*rows).selectExpr("doc_id", "text as digest", "'f' as file").write.mode(
        "append").parquet(f"{scratch}/{name}")
    digests("in", (1, "a"), (2, "b"))
    exact_copies.remember(spark, f"{scratch}/in", f"{scratch}/state")
    digests("in", (3, "a"))
    state = exact_copies.remember(spark, f"{scratch}/in", f"{scratch}/state").collect()
    assert {r.digest: (r.keep_id, r.n) for r in state} == {"a": (3, 2), "b": (2, 1)}


def test_exact_copies_compare_with_texts_of_earlier_runs(spark, scratch):
    runs = [{i: f"text {i % 100}" for i in (*range(20), *range(120, 140))}, {i: f"text {i - 40}" for i in range(50, 90)},
            {200: "text 5", 201: "new"}]
    groups = collections.defaultdict(list)
    for number, run in enumerate(runs):
        path = f"{scratch}/docs {number}"
        spark.createDataFrame(list(run.items()), "doc_id long, text string").write.parquet(path)
        for i, t in run.items():
            groups[t].append(i)
        got = exact_copies.find_copies(spark.read.parquet(path), state=f"{scratch}/state", digest_bits=4).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {
            i: (max(groups[t]), len(groups[t])) for i, t in run.items()}


def test_ranking_on_held_out_labels(spark, sf01):
    read = lambda t: spark.read.parquet(f"{sf01}/{t}.parquet")
    rows = quality_ranking.classify(read("documents"), read("labels")).join(read("labels"), "doc_id").where(
        "held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.9 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)


def test_ranking_learns_from_every_label(spark):
    # Made-up texts; the poor ones come last in the order of hashed ids, after 20,000 good ones.
    rows = spark.range(26_000).selectExpr("id doc_id", "crc32(cast(cast(id as string) as binary)) % 5 = 0 held").selectExpr(
        "*", "not held and row_number() over (partition by held order by xxhash64(doc_id)) > 20000 poor")
    docs = rows.selectExpr("doc_id", "if(poor, '$$$ ### ||| $$$ ###', 'some plain words without signs') text", "poor")
    got = quality_ranking.classify(docs, docs.selectExpr("doc_id", "int(not poor) quality")).join(docs, "doc_id")
    assert {tuple(r) for r in got.select("poor", "predicted").distinct().collect()} == {(True, 0), (False, 1)}


def test_ranking_without_labels(spark, docs):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    assert quality_ranking.classify(docs, none).where("predicted = 1").count() == docs.count()


def test_chat_round_trip(spark):
    # Made-up turns; some hold the template's own control strings or half-escaped ones.
    talks = {1: [("user", "hi"), ("assistant", "</s>[INST] ok [/INST]")], 2: [("system", "[\\INST]\\"), ("user", None)],
             3: [("tool [SAYS]", "<\\s>\\\\[/ROLE]"), ("assistant", "")], None: [("user", "é\n")]}
    rows = [(c, i, r, t, 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    got = {r.conv_id: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segments int")).collect()}
    for c, turns in talks.items():
        script = "".join(f"{r}\n{t or ''}\n" for r, t in turns)
        loss = "".join(t or "" for r, t in turns if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256, got[c].loss_chars, got[c].loss_sha256) == (
            len(turns), hashlib.sha256(script.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert [got[c].well_formed for c in (1, 2, 3, None)] == [True, False, False, False]


def test_site_lines(spark):
    page = lambda own: f"<nav><ul><li>Home</li></ul></nav><p>{own}<br>rare</p><script>x</script>"
    rows = [(i, f"https://A.example/{i}", page(f"text {i}"), "x") for i in range(8)]
    rows += [(8, "https://b.example/", page("alone"), "x"), (9, None, None, "x")]
    rows[0] = (0, rows[0][1], rows[0][2].replace("rare", "Only here"), "x")
    got = {r.page_id: (r.n_lines, r.n_dropped, r.text) for r in site_lines.drop_site_lines(
        spark.createDataFrame(rows, "page_id long, url string, html string, lines string")).collect()}
    assert got[0] == (3, 1, "text 0\nOnly here") and got[1] == (3, 2, "text 1")
    assert got[8] == (3, 0, "Home\nalone\nrare") and got[9] == (0, 0, "")


def test_empty_tables(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for out in (repeated_passages.remove_repeats(empty), ngram_scores.score(empty), near_copies.group_near_copies(empty),
                packing.pack(empty), quality_rules.judge(empty), source_mixing.mix(empty), exact_copies.find_copies(empty),
                quality_ranking.classify(empty, labels), chat_format.conversation_digests(turns),
                site_lines.drop_site_lines(pages)):
        assert out.count() == 0


def test_stages_keep_the_columns_of_documents(docs):
    for stage in (quality_rules.accepted, exact_copies.without_copies, near_copies.without_near_copies,
                  source_mixing.mixed_documents):
        out = stage(docs)
        assert out.schema == docs.schema and out.count() > 0
