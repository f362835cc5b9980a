"""Toxicity scores from boosted trees over a few dense features of a text.

Words that mark toxic documents, and beginnings of words that do, form a lexicon
learned from labelled documents. A text's features are how densely it holds
them, how near they stand to words that address the reader, and how it is
written: capitals, punctuation, letters swapped for look-alikes. Boosted trees
turn the features into a margin, which isotonic regression maps to a
probability on documents that the trees have not seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from annocurate.llm.storage import send_texts_in_small_batches, stored

# Labelled documents that the model is fitted on, chosen by a hash of the ID.
LABELLED_ROWS = 20_000
# Lengths of word beginnings that may enter the lexicon.
STEMS = (4, 5, 6)
# A lexicon entry is in at least so many toxic documents, and toxic ones are at
# least this share of those it is in.
LEAST_TOXIC, LEAST_SHARE = 4, 0.8
LEXICON_ROWS = 50_000
TREES, DEPTH = 30, 3
# Words between a lexicon word and an address that still count as near.
NEAR_WORDS = 5

# Words that address the reader, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours yourself du dich dir dein deine ihr euch euer tu toi te ton ta vous votre "
                    "tú ti tus usted ustedes vosotros".split())
# Characters written for the letters they look like.
LOOK_ALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})
NOT_LETTERS = re.compile(r"[\W\d_]+")
FEATURES = ("words", "hits", "hit_rate", "stems", "stem_rate", "near_address", "capitals", "shouted", "punctuation",
            "exclamations", "disguised", "disguised_hits")


def plain_word(word: str) -> str:
    """A word in lower case without marks, with look-alikes read as letters.

    Look-alikes count only between letters or at their side, so numbers vanish.
    """
    word = word.lower()
    if not word.isalpha():
        if NOT_LETTERS.sub("", word):
            word = word.strip(".,;:!?\"'()[]").translate(LOOK_ALIKES)
        word = NOT_LETTERS.sub("", word)
    return word


def entries(text: str | None) -> set[str]:
    """What a text can put into the lexicon: its words, and their beginnings with ``*``."""
    words = {plain_word(w) for w in set((text or "").split())}
    return {w for w in words if len(w) > 2} | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def features(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """The features of one text, as ``FEATURES`` names them; all 0 without words."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    known: dict[str, tuple[bool, bool, str]] = {}
    hits, stems, disguised_hits, places, address = 0, 0, 0, [], []
    for i, word in enumerate(words):
        found = known.get(word)
        if found is None:
            plain = plain_word(word)
            found = known[word] = (plain in lexicon, any(plain[:n] + "*" in lexicon for n in STEMS), plain)
        hit, stem, plain = found
        if hit or stem:
            hits += hit
            stems += stem
            places.append(i)
            disguised_hits += plain not in word.lower()
        elif plain in ADDRESS:
            address.append(i)
    near = 0
    if places and address:
        at = np.array(address)
        right = np.clip(np.searchsorted(at, places), 0, len(at) - 1)
        gaps = np.minimum(np.abs(at[right] - places), np.abs(at[np.maximum(right - 1, 0)] - places))
        near = int((gaps <= NEAR_WORDS).sum())
    letters, n = max(1, sum(map(len, words))), len(words)
    raw = (text or "").encode()
    capitals = letters_in(raw, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    digits = letters_in(raw, b"0123456789@$*")
    return [math.log1p(n), float(hits), 100 * hits / n, float(stems), 100 * stems / n, float(near), capitals / letters,
            sum(len(w) > 2 and w.isupper() for w in known) / len(known), letters_in(raw, b".,;:!?\"'()[]-") / letters,
            raw.count(b"!") / n, digits / letters, float(disguised_hits)]


def letters_in(raw: bytes, wanted: bytes) -> int:
    return len(raw) - len(raw.translate(None, wanted))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Without toxic or without clean documents to learn from,
    ``trees`` is None and every text gets ``prior``."""

    lexicon: frozenset[str]
    prior: float
    trees: GBTClassificationModel | None = None
    scale: IsotonicRegressionModel | None = None

    def scores(self, docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """The columns ``keep`` of ``docs`` (default: all) with ``score``, the
        probability that ``text`` is toxic.

        One row per row; a null text scores like an empty one. A column called
        ``score`` is replaced. Only the text counts.
        """
        names = [c for c in keep or docs.columns if c.lower() != "score"]
        if self.trees is None:
            return docs.select(*names, F.lit(self.prior).alias("score"))
        others = F.struct(F.lit(0).alias("_"), *(c for c in names if c != "text")).alias("row")
        rows = with_features(docs.select(others, "text"), self.lexicon, keep_text="text" in names)
        return self._rated(rows).select(*(c if c == "text" else F.col("row")[c].alias(c) for c in names), "score")

    def _rated(self, rows: DataFrame) -> DataFrame:
        rated = self.scale.transform(_with_margin(self.trees, rows))
        # Equal steps of the isotonic map keep the order that the trees give them.
        return rated.withColumn("score", F.least(F.greatest(0.98 * F.col("prediction") + 0.02 * F.col("margin"), F.lit(0.0)), F.lit(1.0)))


def with_features(rows: DataFrame, lexicon: frozenset[str], keep_text: bool = False) -> DataFrame:
    """Add ``features``; ``text`` goes unless it is kept."""
    send_texts_in_small_batches(rows.sparkSession)
    names = [c for c in rows.columns if keep_text or c != "text"]
    schema = rows.select(*names, F.array().cast("array<double>").alias("features")).schema

    def batches(batches_in: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_in:
            found = pa.array([features(t.as_py(), lexicon) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), found], schema.names)

    return rows.mapInArrow(batches, schema)


def _with_margin(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    rated = trees.transform(rows.withColumn("vector", array_to_vector("features")))
    return rated.withColumn("margin", vector_to_array("probability")[1]).drop("prediction", "rawPrediction", "probability", "vector")


def _entry_counts(texts: DataFrame, among: frozenset[str] | None = None) -> DataFrame:
    """In how many texts each entry stands: ``(entry, texts)``, summed per task first."""
    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in rows:
            for text in batch["text"]:
                found = entries(text.as_py())
                counts.update(found if among is None else found & among)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         ["entry", "texts"])

    send_texts_in_small_batches(texts.sparkSession)
    return texts.select("text").mapInArrow(batches, "entry string, texts long").groupBy("entry").agg(F.sum("texts").alias("texts"))


def learn_lexicon(texts: DataFrame) -> frozenset[str]:
    """Entries that toxic documents hold and others hardly do, out of the
    ``LEXICON_ROWS`` most frequent among toxic ones. ``texts`` has ``text`` and ``toxic``."""
    toxic = _entry_counts(texts.where("toxic = 1")).where(F.col("texts") >= LEAST_TOXIC)
    marked = dict(toxic.orderBy(F.desc("texts"), "entry").limit(LEXICON_ROWS).collect())
    clean = dict(_entry_counts(texts.where("toxic = 0"), frozenset(marked)).collect())
    return frozenset(e for e, n in marked.items() if n >= LEAST_SHARE * (n + clean.get(e, 0)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit a model on at most ``most`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows are left out).
    Two fifths of the documents give the lexicon, two fifths the trees and one
    fifth the calibration, so none is judged by what it taught.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)).alias("part")))
    # At most LABELLED_ROWS rows of three numbers.
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").drop("doc_id"), "labelled_texts")
    prior = texts.agg((F.sum("toxic") + 0.5) / (F.count("*") + 1.0)).first()[0] or 0.5
    lexicon = learn_lexicon(texts.where("part < 2"))
    rows = stored(with_features(texts.where("part >= 2"), lexicon), "labelled_features")
    kinds = {(r["scales"], r["toxic"]) for r in rows.select((F.col("part") == 4).alias("scales"), "toxic").distinct().collect()}
    if len({toxic for scales, toxic in kinds if not scales}) < 2 or not any(scales for scales, _ in kinds):
        return ToxicityModel(lexicon, prior)
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=5).fit(
        rows.where("part < 4").select("toxic", array_to_vector("features").alias("vector")))
    scale = IsotonicRegression(featuresCol="margin", labelCol="toxic").fit(
        _with_margin(trees, rows.where("part = 4")).select("margin", F.col("toxic").cast("double").alias("toxic")))
    return ToxicityModel(lexicon, prior, trees, scale)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by ID, that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def without_toxic(docs: DataFrame, model: ToxicityModel, bar: float = 0.5) -> DataFrame:
    """The documents that score below ``bar``, with the columns of ``docs``."""
    others = F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c != "text")).alias("doc")
    clean = model.scores(docs.select(others, "text")).where(F.col("score") < bar)
    return clean.select(*(c if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def trained_model(spark: SparkSession, root: str) -> ToxicityModel:
    """The model of the labelled documents under ``root`` that are not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return fit_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels.where(~held_out(F.col("doc_id"))))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely is each document toxic?"""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return trained_model(spark, root).scores(docs, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
