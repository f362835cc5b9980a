"""Personal data in texts: patterns propose spans, checks confirm them.

A pattern proposes spans of one kind; a validator (digit counts, Luhn, mod 97,
number ranges) drops those that cannot be what they look like; words near a span
raise or lower its score. Kinds whose looks are weak evidence count only with
support from the words around them. All of it is DataFrame work inside Spark's
generated code, without a shuffle.

A text is split at the matches of a pattern, so positions follow from the
lengths of the parts. The patterns never try a run of characters again from its
middle, and lengths are summed in blocks, so the time grows with the text, whatever
it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters on each side of a span that count as its context.
CONTEXT = 40
# The score from which an uncertain span counts, and what one kind of word adds or takes.
ENOUGH, NUDGE = 0.5, 0.3
SPANS = "array<struct<kind:string,start:int,end:int,score:double,first_byte:int,past_byte:int>>"
# Numbers summed at once; an array that grows inside an aggregation is copied at each step.
BLOCK = 256
ALPHANUMERIC = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``hint`` is a cheap expression found in every text that ``pattern`` matches.
    A span's score is ``score``, more with one of the ``support`` words near it
    and less with one of the ``doubt`` words. Spans of a ``certain`` kind count
    whatever their score, which then only ranks them.
    """

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    certain: bool
    support: str
    doubt: str


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_address(text: Column) -> Column:
    """All four numbers are at most 255; leading zeros do not matter."""
    return ~F.exists(F.split(text, r"\."), lambda p: F.rlike(p, F.lit("^0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")))


def _is_card(text: Column) -> Column:
    return _let(_digits(text), lambda d: F.length(d).between(16, 19) & F.call_function("luhn_check", d))


def _is_phone(text: Column) -> Column:
    return F.length(_digits(text)).between(8, 15)


def _is_account(text: Column) -> Column:
    """As one number, with the first four characters last and letters from 10 on,
    the account leaves 1 when divided by 97."""
    plain = F.replace(text, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    values = F.transform(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), lambda c: F.instr(F.lit(ALPHANUMERIC), c) - 1)
    rest = F.aggregate(values, F.lit(0), lambda r, v: (r * F.when(v > 9, 100).otherwise(10) + v) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _is_national_id(text: Column) -> Column:
    return ~F.rlike(text, F.lit("^(?:000|666|9)|-00-|-0000$"))


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda t: F.lit(True), 0.9, True, "mail|contact|write", "example"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         _is_address, 0.6, True, r"\bip\b|server|host|address", "version|release|section"),
    Kind("card", r"(?<![0-9])[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){15}",
         _is_card, 0.8, True, "card|visa|credit|karte|carte|tarjeta", "order|tracking|isbn"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         _is_phone, 0.7, True, "phone|tel|call|mobile|fax", "order|invoice"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", r"\b[A-Z]{2}[0-9]{2}",
         _is_account, 0.6, False, "iban|bank|account|konto|compte|cuenta", "serial|part number"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
         _is_national_id, 0.3, False, "ssn|social security|tax id", "order|part number"),
)
# The kinds that a pattern and a check settle by themselves.
BASE_KINDS = tuple(k.name for k in KINDS if k.certain)


def _before(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all earlier ones combined; 0 for the first."""
    def within(block: Column, first: Column) -> Column:
        start = F.struct(first.alias("now"), F.array().cast("array<int>").alias("seen"))
        return F.aggregate(block, start, lambda s, v: F.struct(
            combine(s["now"], v).alias("now"), F.array_append(s["seen"], s["now"]).alias("seen")), lambda s: s["seen"])

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, within(totals, F.lit(0)), within))

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    return _let(F.transform(starts, lambda i: F.slice(values, i, BLOCK)), joined)


def spans_of(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind, by start; positions count code points."""
    def judged(gaps: Column) -> Callable[[Column, Column], Column]:
        def judge(found: Column, i: Column) -> Column:
            before, after = F.get(gaps, i), F.get(gaps, i + 1)
            near = F.lower(F.concat_ws(" ", F.right(before, F.lit(CONTEXT)), F.left(after, F.lit(CONTEXT))))
            score = (F.lit(kind.score) + F.when(F.rlike(near, F.lit(kind.support)), NUDGE).otherwise(0.0)
                     - F.when(F.rlike(near, F.lit(kind.doubt)), NUDGE).otherwise(0.0))
            counts = kind.valid(found) if kind.certain else kind.valid(found) & (score >= ENOUGH)
            return F.struct(F.length(before).alias("gap"), F.length(found).alias("size"), F.octet_length(before).alias("gap_bytes"),
                            F.octet_length(found).alias("bytes"), counts.alias("counts"), score.alias("score"))
        return judge

    def placed(parts: Column) -> Column:
        ends = _before(F.transform(parts, lambda p: p["gap"] + p["size"]), lambda a, b: a + b)
        byte_ends = _before(F.transform(parts, lambda p: p["gap_bytes"] + p["bytes"]), lambda a, b: a + b)
        spans = F.transform(F.arrays_zip(parts.alias("part"), ends.alias("at"), byte_ends.alias("byte")), lambda z: F.struct(
            z["part"]["counts"].alias("counts"), F.struct(
                F.lit(kind.name).alias("kind"), (z["at"] + z["part"]["gap"]).alias("start"),
                (z["at"] + z["part"]["gap"] + z["part"]["size"]).alias("end"), z["part"]["score"].alias("score"),
                (z["byte"] + z["part"]["gap_bytes"]).alias("first_byte"),
                (z["byte"] + z["part"]["gap_bytes"] + z["part"]["bytes"]).alias("past_byte")).alias("span")))
        return F.transform(F.filter(spans, lambda s: s["counts"]), lambda s: s["span"])

    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    parts = _let(F.split(text, kind.pattern, -1), lambda gaps: F.transform(matches, judged(gaps)))
    return F.when(F.rlike(text, F.lit(kind.hint)), _let(parts, placed)).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: Sequence[Kind] = KINDS) -> DataFrame:
    """Add a column with the spans of each kind, named after it.

    A span has ``kind``, ``start``, ``end`` (exclusive; both in code points),
    ``score``, and its place in the UTF-8 text (``first_byte``, ``past_byte``). Spans of one kind never overlap; those of different kinds may. A
    null or empty text has none. Rows keep their order and number; columns of
    ``docs`` with the name of a kind are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumns({k.name: spans_of(text, k) for k in kinds})


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with each stretch of spans replaced by the kind that starts it."""
    def cut(utf8: Column, first: Column, past: Column) -> Column:
        return F.substring(utf8, first + 1, past - first).cast("string")

    def piece(utf8: Column) -> Callable[[Column, Column], Column]:
        return lambda span, at: F.when(span["first_byte"] >= at, F.concat(
            cut(utf8, at, span["first_byte"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

    def whole(both: Column) -> Column:
        ends = F.transform(both["spans"], lambda s: s["past_byte"])
        pieces = F.zip_with(both["spans"], _before(ends, lambda a, b: F.greatest(a, b)), piece(both["utf8"]))
        return F.concat(F.array_join(pieces, ""), cut(both["utf8"], F.array_max(ends), F.octet_length(both["utf8"])))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["first_byte"], s["past_byte"], s["kind"])))
    return F.when(F.size(spans) > 0, _let(F.struct(by_start.alias("spans"), text.cast("binary").alias("utf8")), whole)).otherwise(text)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text`` and ``n_chars`` counted anew.

    Texts without any, null ones included, stay as they are.
    """
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    spans = found.select("row", F.concat(*(k.name for k in KINDS)).alias("spans"))
    changed = spans.select("row", masked(F.col("row.text"), F.col("spans")).alias("new_text"))
    new = {"text": F.col("new_text"), "n_chars": F.coalesce(F.length("new_text").cast("long"), F.col("row.n_chars"))}
    return changed.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where does each document hold personal data?"""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(_listed(F.concat(*BASE_KINDS)), 256).alias("base_sha256"),
                        _listed(F.concat(*(k.name for k in KINDS))).alias("spans"))
