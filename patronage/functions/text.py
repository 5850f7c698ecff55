"""Text cleaning and surface features, as native column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_PATTERN = r"<[^>]*>"
URL_PATTERN = r"https?://\S+"
EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"


def clean_text(col: Column) -> Column:
    """Remove tags and URLs, lower-case, collapse white space, trim."""
    out = F.regexp_replace(col, TAG_PATTERN, "")
    out = F.regexp_replace(out, URL_PATTERN, "")
    out = F.lower(out)
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.trim(out)


def collapse_spaces(col: Column) -> Column:
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def count_char(col: Column, ch: str) -> Column:
    return (F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))).cast("int")


def upper_share(col: Column) -> Column:
    """Share of upper-case letters among all characters; 0 for empty text."""
    n = F.length(col)
    upper = F.length(col) - F.length(F.regexp_replace(col, r"\p{Lu}", ""))
    return F.when(n > 0, upper / n).otherwise(F.lit(0.0))


def word_bounded(term: str) -> str:
    """Case-insensitive regex for ``term`` as a whole word.

    A word boundary here is a non-letter or the end of the text; a space
    inside a term matches exactly one space.
    """
    body = re.escape(term.lower()).replace(r"\ ", " ")
    return rf"(?iu)(?<!\p{{L}})" + body + r"(?!\p{L})"
