"""Uploaded list files, landed one row per line as ``(file_name, line_no, line)``.

Three kinds of list arrive: inquiry lists of mixed compound identifiers,
assay allow-lists and cell-line name lists. Each reader takes the first CSV
field of a line, so a quoted field may hold commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annocurate.functions.ids import is_ascii_digits
from annocurate.functions.text import strip

INQUIRY_PREFIX = "uploads/inquiry/"
ALLOWLIST_PREFIX = "uploads/allowlists/"
CELL_LINE_PREFIX = "uploads/cell_lines/"


def first_csv_field(line: Column) -> Column:
    """The first comma-separated field of a CSV line, with a leading byte-order
    mark dropped. A field opening with a double quote runs to its closing quote
    (a doubled quote stands for one), and text after the closing quote up to the
    next comma is kept, as Python's csv reader does."""
    text = F.regexp_replace(line, "^\ufeff", "")
    inner = F.regexp_extract(text, r'^"([^"]*+(?:""[^"]*+)*+)', 1)
    tail = F.regexp_extract(text, r'^"[^"]*+(?:""[^"]*+)*+"([^,]*)', 1)
    quoted = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), tail)
    return F.when(text.startswith('"'), quoted).otherwise(F.substring_index(text, ",", 1))


def lines_under(list_lines: DataFrame, prefix: str) -> DataFrame:
    return list_lines.where(F.col("file_name").startswith(prefix))


def inquiry_tokens(list_lines: DataFrame, prefix: str = INQUIRY_PREFIX,
                   separators: str = ";,|") -> DataFrame:
    """Ordered, distinct identifiers per inquiry file.

    Line 1 is a header when its field is non-blank and not all ASCII digits.
    Fields are split on ``separators``, tokens stripped and blanks dropped;
    the first occurrence of each token (case-sensitive) is kept.
    Returns ``(file_name, input_id, first_line, token_pos)``.
    """
    pattern = "[" + "".join("\\" + s for s in separators) + "]"
    lines = lines_under(list_lines, prefix).select(
        "file_name", "line_no", first_csv_field(F.col("line")).alias("field"))
    header = (F.col("line_no") == 1) & (strip("field") != "") & ~is_ascii_digits(strip("field"))
    tokens = (
        lines.where(~header)
        .select("file_name", "line_no",
                F.posexplode(F.filter(F.transform(F.split("field", pattern), lambda t: strip(t)),
                                      lambda t: t != "")).alias("token_pos", "input_id"))
    )
    first = tokens.groupBy("file_name", "input_id").agg(
        F.min(F.struct("line_no", "token_pos")).alias("first"))
    return first.select("file_name", "input_id", F.col("first.line_no").alias("first_line"),
                        F.col("first.token_pos").alias("token_pos"))


def allowlist_aids(list_lines: DataFrame, prefix: str = ALLOWLIST_PREFIX) -> DataFrame:
    """Distinct assay IDs of the allow-list files: the first field, stripped,
    kept when it is all digits (so the ``aid`` header drops out)."""
    field = strip(first_csv_field(F.col("line")))
    return (lines_under(list_lines, prefix).select(field.alias("aid_text"))
            .where(is_ascii_digits("aid_text"))
            .select(F.col("aid_text").try_cast("bigint").alias("aid"))
            .where(F.col("aid").isNotNull()).distinct())


def cell_line_names(list_lines: DataFrame, prefix: str = CELL_LINE_PREFIX,
                    header: str = "modified_name") -> DataFrame:
    """Distinct requested cell-line names as written (case and padding kept).

    Line 1 equal to ``header`` is skipped; blank lines are dropped.
    """
    field = first_csv_field(F.col("line"))
    lines = lines_under(list_lines, prefix).select("line_no", field.alias("modified_name"))
    is_header = (F.col("line_no") == 1) & (strip("modified_name") == header)
    return lines.where(~is_header & (strip("modified_name") != "")).select("modified_name").distinct()
