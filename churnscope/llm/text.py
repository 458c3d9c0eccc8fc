"""Column expressions shared by the text jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def filled(text: str | Column) -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def fold_case(text: str | Column) -> Column:
    """The text with A-Z lower-cased and every other character left alone.

    ``lower`` does just that on pure ASCII text and is much the faster way;
    ``translate`` covers texts with characters that ``lower`` would change.
    """
    body = filled(text)
    ascii_only = F.length(body) == F.octet_length(body)
    return F.when(ascii_only, F.lower(body)).otherwise(
        F.translate(body, string.ascii_uppercase, string.ascii_lowercase)
    )


def word_count(text: str | Column) -> Column:
    """Number of words in the text as a long; 0 for null."""
    return F.regexp_count(filled(text), F.lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """128-bit key of a document's id and text; rows that repeat both share it."""
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), filled("text"))
    return F.md5(name.cast("binary"))


def pick_rows(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose :func:`row_key` is among ``keys``, one row for each key, all columns kept."""
    # The struct keeps the documents' own columns apart from the key, whatever their names.
    rows = documents.select(row_key().alias("row_key"), F.struct(*[documents[c] for c in documents.columns]).alias("document"))
    return rows.join(keys, "row_key", "left_semi").dropDuplicates(["row_key"]).select("document.*")
