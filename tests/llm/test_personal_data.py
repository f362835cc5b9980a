"""Personal data against plain regular expressions and checksums."""

from __future__ import annotations

import re
import time

from annocurate.llm import personal_data

# All names, numbers and addresses in these texts are made up for the test.
TEXTS = [
    None, "", "nothing here", "Écrivez à jean.dupont@mail.example.fr, ou à a@b.c_d@e.fg!",
    "ip 10.0.0.255 and 10.0.0.256, 001.002.003.004, 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "😀😀 +49 (30) 1234-5678. call +1 2", "4111-1111-1111-1111 4111-1111-1111-1111", "a@b a@b. @x.y x@y..z a@-.-",
    "x" * 50000 + "@", "7" * 50000, "a." * 30000 + "@" + "b." * 30000, "+1" + " " * 30000, "1-" * 40000,
    "mail@host.example " * 300,
]


def luhn(digits: str) -> bool:
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+|[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
              lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
}


def test_base_kinds_match_plain_expressions(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        text = row["text"] or ""
        if text.startswith(("x" * 50, "7" * 50)):  # the plain expressions take quadratic time on these
            assert not any(row[k] for k in PLAIN)
            continue
        for kind, (pattern, valid) in PLAIN.items():
            want = [(m.start(), m.end()) for m in re.finditer(pattern, text) if valid(m[0])]
            assert [(s["start"], s["end"]) for s in row[kind]] == want, (row["doc_id"], kind)


def test_uncertain_kinds_need_support(spark):
    texts = ["bank account DE89 3704 0044 0532 0130 00 please", "bank account DE89 3704 0044 0532 0130 01 please",
             "my ssn is 123-45-6789", "lot 123-45-6789", "ssn 000-45-6789", "order GB82 WEST 1234 5698 7654 32 serial"]
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [len(r["iban"]) for r in rows] == [1, 0, 0, 0, 0, 0]
    assert [len(r["national_id"]) for r in rows] == [0, 0, 1, 0, 0, 0]


def test_masking_keeps_the_rest(spark):
    rows = [(1, None, None, "a"), (2, "é mail x@y.example, twice x@y.example.", 99, "b"), (3, "clean", 5, "c"),
            (4, "+4111 1111 1111 1111", 20, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, email string")
    got = personal_data.mask_personal_data(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {
        (1, None, None, "a"), (2, "é mail [EMAIL], twice [EMAIL].", 30, "b"), (3, "clean", 5, "c"), (4, "+[CARD]", 7, "d")}


def test_many_spans_in_one_text(spark):
    # Addresses made up for the test; four times as many may not take sixteen times as long.
    def text(n: int) -> str:
        return " ".join(f"é10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(n))

    def run(n: int) -> float:
        start = time.perf_counter()
        docs = spark.createDataFrame([(1, text(n), 0)], "doc_id long, text string, n_chars long")
        assert personal_data.mask_personal_data(docs).first()["text"] == " ".join(["é[IP]"] * n)
        found = personal_data.find_personal_data(docs).first()["ip"]
        assert [text(n)[s["start"]:s["end"]] for s in (found[0], found[-1])] == ["10.0.0.0", f"10.0.{n - 1 >> 8}.{n - 1 & 255}"]
        assert len(found) == n
        return time.perf_counter() - start

    run(100)
    assert run(40_000) < 8 * run(10_000) + 5
