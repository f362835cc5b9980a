"""Outcome of each landed request, honouring retries.

Raw responses land one row per attempt. Per ``(endpoint, request_key)`` the
deciding attempt is, among attempts up to ``max_attempts`` whose status is not
transient (429, 500, 502, 503, 504 or a network error), the one fetched last
(ties: the larger ``response_id``). The choice is a ``max_by`` aggregate, so it
is partially aggregated on the map side: a key holding a large share of all
rows still contributes one row per map task to the shuffle.

Bodies are parsed where they are scanned. What a job wants of them is taken
there too, and only that travels to the choice of the deciding attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNAVAILABLE_STATUSES = (500, 502, 503, 504)
TRANSIENT_STATUSES = (429, *UNAVAILABLE_STATUSES)
MAX_ATTEMPTS = 6
TEXT_ENDPOINTS = ("pubchem/compound/cid/synonyms/txt",)

RETRIES_EXHAUSTED = "Retries exhausted"
INVALID_JSON = "Invalid JSON"

# Stands behind a body when it is parsed, to see that the body ended there.
END_MARK = "<end of body>"
# Spark holds no larger parsed value.
MOST_BODY_BYTES = 128 << 20


def _endpoint_filter(responses: DataFrame, endpoints) -> DataFrame:
    if endpoints is None:
        return responses
    if isinstance(endpoints, Column):
        return responses.where(endpoints)
    return responses.where(F.col("endpoint").isin(list(endpoints)))


def parsed_body(body: Column) -> Column:
    """The whole text as one JSON value; null if it is not valid JSON.

    The parser stops at the end of the first value, so the text is read as the
    first item of a list that must close right behind it. A text too large to
    parse ends the job rather than passing for invalid.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]'))), "$", "array<variant>")
    whole = F.element_at(F.transform(F.array(items), lambda x: F.when(
        (F.size(x) == 2) & (F.try_variant_get(F.get(x, F.lit(1)), "$", "string") == END_MARK), F.get(x, F.lit(0)))), 1)
    too_large = F.raise_error(F.lit("response body too large to parse as JSON")).cast("variant")
    return F.when(F.octet_length(body) >= MOST_BODY_BYTES, too_large).otherwise(whole)


def outcomes(responses: DataFrame, content: Column | None = None, endpoints=None,
             max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """The outcome of each request: ``(endpoint, request_key, error, content,
    landed_rows, max_attempt)``.

    ``error`` is null for a usable body, else one of ``Retries exhausted``,
    ``Invalid JSON``, ``404 (not found)``, ``400 (bad request)`` or ``HTTP <status>``.
    ``content`` is what the expression of that name takes from a usable body,
    given as ``doc`` (parsed, JSON endpoints only) and ``body`` (text).
    ``endpoints`` (a list or a predicate on ``endpoint``) restricts the scan; the
    filter reaches the Parquet reader.
    """
    # Repeated keys are valid JSON; the last one counts.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    status, is_text = F.col("status"), F.col("endpoint").isin(*TEXT_ENDPOINTS)
    deciding = (F.col("attempt") <= max_attempts) & status.isNotNull() & ~status.isin(*TRANSIENT_STATUSES)
    parsed = _endpoint_filter(responses, endpoints).select(
        "endpoint", "request_key", "attempt", "status", "body", F.when(deciding, F.struct("fetched_at", "response_id")).alias("_rank"),
        F.when(deciding & (status == 200) & ~is_text, parsed_body(F.col("body"))).alias("doc"))
    error = (F.when(status == 200, F.when(~is_text & F.col("doc").isNull(), F.lit(INVALID_JSON)))
             .when(status == 404, F.lit("404 (not found)"))
             .when(status == 400, F.lit("400 (bad request)"))
             .otherwise(F.concat(F.lit("HTTP "), status.cast("string"))))
    usable = (status == 200) & (is_text | F.col("doc").isNotNull())
    taken = F.struct(error.alias("error"), F.when(usable, F.lit(None) if content is None else content).alias("content"))
    # A generated row, unlike a selected column, is made before the sort of the
    # aggregation, so that no body is sorted or shuffled.
    rows = parsed.select("endpoint", "request_key", "attempt", "_rank", F.inline(F.array(taken)))
    decided = rows.groupBy("endpoint", "request_key").agg(
        F.max_by(F.struct("error", "content"), "_rank").alias("_d"),
        F.count(F.lit(1)).alias("landed_rows"), F.max("attempt").alias("max_attempt"))
    return decided.select(
        "endpoint", "request_key", F.when(F.col("_d").isNull(), F.lit(RETRIES_EXHAUSTED)).otherwise(F.col("_d.error")).alias("error"),
        F.col("_d.content").alias("content"), "landed_rows", "max_attempt")
