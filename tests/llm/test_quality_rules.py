"""Text counts against plain Python, and rules learned from planted ones."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from annocurate.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    twice = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if twice[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n\t", "a", "a a", "a a a", "a a a a", "a b c a b c", "x # $5 100% <b>&</b>\nx\n\nx\n x", "é\u00a0ü 漢字 a\rb\x0bc",
             "one two three four " * 30, "a b c d b c d e", "w " * 30000, " ".join(f"w{i % 5003}" for i in range(20000))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = quality_rules.text_counts(docs)
    assert {r["words"] for r in got.collect()} == {"kept"}
    for r in got.collect():
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == plain_counts(texts[r["doc_id"]])


def labelled(spark):
    """Texts of 60 to 99 words; poor ones hold many symbols or shout."""
    rows = []
    for i in range(600):
        words = [f"word{i}x{k}" for k in range(60 + i % 40)]
        if i % 10 == 0:
            words[::3] = ["#$%"] * len(words[::3])
        elif i % 10 == 1:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), i % 10 > 1))
    return spark.createDataFrame(rows, "doc_id long, text string, good boolean")


def test_planted_rules_are_learned(spark):
    docs = labelled(spark)
    labels = docs.select("doc_id", F.col("good").cast("int").alias("quality")).where("doc_id % 3 > 0")
    rules = quality_rules.learn_rules(quality_rules.labelled_counts(docs, labels))
    assert {c.measure for r in rules for c in r} <= {"symbols", "capitals", "word_length", "digits"}
    judged = quality_rules.judge_quality(docs, rules)
    assert judged.where("kept != good").count() == 0
    assert judged.where("doc_id % 3 = 0 and not kept and rule is null").count() == 0


def test_nothing_to_learn_from(spark):
    docs = labelled(spark)
    one_kind = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality_rules.learn_rules(quality_rules.labelled_counts(docs, one_kind)) == []
    assert quality_rules.learn_rules(quality_rules.labelled_counts(docs.limit(0), one_kind)) == []
    short = spark.createDataFrame([(None,), ("few words",), ("a b c " * 40,), (" ".join(map(str, range(50))),)], "text string")
    assert [r["kept"] for r in quality_rules.judge_quality(short, []).collect()] == [False, False, False, True]
