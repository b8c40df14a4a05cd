"""Personal data against plain regular expressions. All people, numbers and addresses here are made up for the tests."""

import hashlib
import random
import re

import pytest

from ledgerlens.llm import personal_data

COLUMNS = "doc_id long, text string, known string, row int, value string"
FORMATS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def is_valid(kind, text):
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def known_spans(text):
    return sorted((m.start(), no, kind, m.end()) for no, (kind, pattern) in enumerate(FORMATS.items())
                  for m in re.finditer(pattern, text or "") if is_valid(kind, m[0]))


def listed(spans):
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


def odd_texts():
    rng = random.Random(4)
    parts = ["a.b@c.de", "x@y", "@", "a@b.c_d@e.f.", "1.2.3.4", "300.1.1.1", "01.002.0003.255", "1.2.3.4.5.6.7.8", "+1 (555) 010-0199",
             "+12", "+4930 1234567.", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "é", "😀", "\n", " ", " ", " - ",
             "12", "0", "word", "ü@ö.de", "(", "+", "%"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(300)]


def test_known_formats(spark):
    texts = [*odd_texts(), None, "", "a" * 2_000, "1" * 2_000, "+1" + "(" * 2_000, "é 10.0.0.1 " * 1_000 + "a@b.cd"]
    texts.append(texts[0])
    rows = [(i, t, "k", 1, "v") for i, t in enumerate(texts)] + [(None, "a@b.cd", None, None, None)] * 2
    got = personal_data.find_personal_data(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        spans = known_spans("a@b.cd" if r.doc_id is None else texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(listed(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == no for s in spans) for no in range(4)]
        found = r.spans.split(",") if r.spans else []
        assert set(filter(None, listed(spans).split(","))) <= set(found) and len(found) == len(spans) + r.n_discovered


@pytest.fixture(scope="module")
def letters(spark):
    rows = [(i, f"Dear all, please call me at +1 (555) 010-{i:04d} today.") for i in range(40)]
    rows += [(100 + i, f"We shipped order number {7_000_000 + i} to +1 (555) 011-{i:04d} today.") for i in range(40)]
    rows += [(200, "You can call me at 555 0199 77 after six."), (201, "My number was 1 555 010 0007, I think."),
             (202, "We shipped order number 7654321 to nobody.")]
    return {r.doc_id: r for r in personal_data.find_personal_data(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_words_around_known_identifiers_find_others(letters):
    assert letters[200].spans == "phone:19:30" and letters[200].n_phone == 0 and letters[200].n_discovered == 1


def test_known_values_are_found_in_other_spellings(letters):
    assert letters[201].spans == "phone:14:28"


def test_other_numbers_stay(letters):
    assert letters[202].spans == "" and all(letters[100 + i].n_discovered == 0 for i in range(40))


def test_long_runs_take_no_quadratic_time(spark):
    # Trying every character of such a run as a beginning would take hours.
    texts = ["a" * 3_000_000 + " @", "1" * 3_000_000, "+1" + "(" * 3_000_000, "a." * 1_000_000 + "b@c.de"]
    got = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.spans for r in got} == {0: "", 1: "", 2: "", 3: "email:0:2000006"}


def test_no_documents(spark):
    assert personal_data.find_personal_data(spark.createDataFrame([], COLUMNS)).count() == 0
