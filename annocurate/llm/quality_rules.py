"""Quality rules learned as decision lists from labelled documents.

Sequential covering: grow a conjunction of thresholds that singles out poor
documents, prune it on rows it has not seen, set aside what it covers, and go
on with the rest. The list becomes one ordered conditional expression over a
text's counts. All of it is DataFrame work; each step of the learning is one
grouped count over the labelled rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3
FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# Labelled documents that the rules are learned from, chosen by a hash of the ID.
LABELLED_ROWS = 20_000
# Thresholds tried for each measure.
CUTS = 24
MOST_RULES, MOST_CONDITIONS = 8, 3
# A rule must hold for this share of what it covers, and cover so many poor rows.
LEAST_PRECISION, LEAST_COVER = 0.9, 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that the text holds more than once.

    Windows are compared by 64-bit hash. They are sorted with their positions,
    so repeats stand side by side and the time hardly grows faster than the text.
    """
    def covered(places: Column) -> Column:
        # A window covers its words up to the next repeated window.
        steps = F.transform(places, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    def repeats(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: F.coalesce(w["hash"] == F.get(windows, i - 1)["hash"], F.lit(False))
                         | F.coalesce(w["hash"] == F.get(windows, i + 1)["hash"], F.lit(False)))
        return _let(F.sort_array(F.transform(twice, lambda w: w["place"])), covered)

    def counted(hashes: Column) -> Column:
        sorted_windows = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(sorted_windows, repeats))

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    return _let(F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), counted)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts that the rules look at, as longs; a null text has none.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, see ``repeated_words``; ``n_capitals``, ``n_digits`` and
    ``n_marks`` (exclamation and question marks). Columns of ``docs`` with these
    names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))

    def left_of(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    words = "_".join([*docs.columns, "words"])  # longer than any column, so none is lost
    split = docs.withColumn(words, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": repeated_words(F.col(words)),
        "n_capitals": left_of("[^A-Z]+"),
        "n_digits": left_of("[^0-9]+"),
        "n_marks": left_of("[^!?]+"),
    }
    return split.withColumns({name: count.cast("long") for name, count in counts.items()}).drop(words)


def _measures() -> dict[str, Column]:
    """What the learned conditions compare with thresholds: one length, and rates."""
    def share(part: str, whole: str) -> Column:
        return F.col(part) / F.greatest(F.col(whole), F.lit(1))

    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars"),
        "digits": share("n_digits", "word_chars"),
        "marks": share("n_marks", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """``measure`` is above ``cut``, or at most ``cut``."""

    measure: str
    above: bool
    cut: float

    def holds(self, value: Column) -> Column:
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.6g}"


Rule = tuple[Condition, ...]


def fits(rule: Sequence[Condition], measures: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, (c.holds(measures[c.measure]) for c in rule), F.lit(True))


def decision_list(rules: Sequence[Rule]) -> Column:
    """The first rule that a row of counts fits, as text; null if none does."""
    measures, chosen = _measures(), F.lit(None).cast("string")
    for rule in reversed(rules):
        chosen = F.when(fits(rule, measures), " and ".join(map(str, rule))).otherwise(chosen)
    return chosen


def learn_rules(counted: DataFrame) -> list[Rule]:
    """Rules that single out poor documents, in the order they were found.

    ``counted`` has the columns of ``text_counts`` and ``poor`` (boolean; rows
    with null are left out). A third of the rows, by hash of their counts, only
    prune. Rows of one kind only, or none, give no rules.
    """
    names = list(_measures())
    rows = stored(counted.where(F.col("poor").isNotNull()).select(
        *(m.alias(n) for n, m in _measures().items()), F.col("poor").cast("int").alias("poor"),
        (F.pmod(F.xxhash64("word_chars", "n_words", "n_symbols"), F.lit(3)) == 0).alias("prunes")), "labelled_counts")
    shares = [i / CUTS for i in range(CUTS)]
    # Cuts between values of poor rows and of all rows, since poor rows are few.
    found = rows.agg(*(F.array_distinct(F.concat(F.percentile_approx(n, shares), F.percentile_approx(F.when(F.col("poor") == 1, F.col(n)), shares))).alias(n)
                       for n in names)).first()
    cuts = {n: sorted(found[n] or []) for n in names}
    rules: list[Rule] = []
    left = rows
    while len(rules) < MOST_RULES:
        rule = _pruned(left.where("prunes"), _grown(left.where("not prunes"), cuts))
        measures = {n: F.col(n) for n in names}
        poor, good = _cover(left, [rule])[0]
        if not rule or poor < LEAST_COVER or poor < LEAST_PRECISION * (poor + good):
            break
        rules.append(rule)
        left = left.where(~fits(rule, measures))
    return rules


def _cover(rows: DataFrame, rules: Sequence[Rule]) -> list[tuple[int, int]]:
    """Poor and good rows that each rule covers."""
    measures = {c: F.col(c) for c in rows.columns}
    row = rows.agg(*(F.count_if(fits(r, measures) & (F.col("poor") == p)) for r in rules for p in (1, 0))).first()
    return list(zip(row[::2], row[1::2]))


def _grown(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition with the highest information gain until none is left to
    gain or only poor rows are covered."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        inside = rows.where(fits(rule, {n: F.col(n) for n in cuts}))
        steps = F.array(*(F.struct(F.lit(n).alias("measure"), _step(F.col(n), c).alias("step")) for n, c in cuts.items()))
        table = (inside.select("poor", F.inline(steps)).groupBy("measure", "step")
                 .agg(F.sum("poor").alias("poor"), F.sum(1 - F.col("poor")).alias("good")).collect())
        counts = {(r["measure"], r["step"]): (r["poor"], r["good"]) for r in table}
        if not (best := _best_condition(counts, cuts)):
            break
        # Midway between the values on either side, so near misses fall fairly.
        value = F.col(best.measure)
        sides = inside.agg(F.max(F.when(value <= best.cut, value)), F.min(F.when(value > best.cut, value))).first()
        rule += (replace(best, cut=sum(sides) / 2) if None not in sides else best,)
    return rule


def _step(value: Column, cuts: Sequence[float]) -> Column:
    """The number of cuts below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda cut: cut < value))


def _best_condition(counts: dict[tuple[str, int], tuple[int, int]], cuts: dict[str, list[float]]) -> Condition | None:
    best, most = None, 0.0
    for measure, edges in cuts.items():
        steps = [counts.get((measure, i), (0, 0)) for i in range(len(edges) + 1)]
        poor, good = (sum(column) for column in zip(*steps))
        if not poor or not good:
            return None
        base, below = math.log2(poor / (poor + good)), [0, 0]
        for i, cut in enumerate(edges):
            below = [below[0] + steps[i][0], below[1] + steps[i][1]]
            for above, p, g in ((False, *below), (True, poor - below[0], good - below[1])):
                gain = p * (math.log2(p / (p + g)) - base) if p else 0.0
                if gain > most + 1e-9:
                    best, most = Condition(measure, above, float(cut)), gain
    return best


def _pruned(rows: DataFrame, rule: Rule) -> Rule:
    """The beginning of the rule that does best on unseen rows."""
    if len(rule) < 2:
        return rule
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    worth = [(p - g) / (p + g) if p + g else -1.0 for p, g in _cover(rows, starts)]
    return starts[max(range(len(starts)), key=lambda i: (worth[i], -i))]


def judge_quality(docs: DataFrame, rules: Sequence[Rule], text_col: str = "text") -> DataFrame:
    """Add the counts of each text, ``base_failed``, ``rule`` and ``kept``.

    A text with fewer than 50 words, or with over half of them in repeated
    windows, fails whatever was learned; so null and empty texts do. Of the
    others, those that a rule fits are dropped, and ``rule`` says which.
    """
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (text_counts(docs, text_col).withColumns({"base_failed": failed, "rule": decision_list(rules)})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def labelled_counts(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> DataFrame:
    """The counts of at most ``most`` labelled documents, with ``poor``."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", (F.col("quality") == 0).alias("poor")))
    # At most LABELLED_ROWS pairs of a number and a flag.
    return text_counts(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to keep?"""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rules = learn_rules(labelled_counts(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return judge_quality(docs, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                             "n_repeat_words", "base_failed", "kept", "rule")
