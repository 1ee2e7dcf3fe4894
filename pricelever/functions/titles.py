"""Normalisation and feature extraction for free-text product titles."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim
from pyspark.sql.types import StringType


def _lowercase_nfc(titles: pd.Series) -> pd.Series:
    return titles.str.lower().str.normalize("NFC")


def normalize_title(title: str) -> Column:
    """Lowercase a title, apply Unicode NFC normalisation, and collapse and trim whitespace.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct titles, not every row.
    """
    normalized = pandas_udf(_lowercase_nfc, StringType())(title)
    return trim(regexp_replace(normalized, r"\p{IsWhite_Space}+", " "))


def extract_title_terms(title: str) -> str:
    """Extract the distinct word unigrams and bigrams of a title."""
    cleaned = rf"regexp_replace(lower({title}), r'[^\p{{L}}\p{{M}}\p{{N}}]+', ' ')"
    unigrams = rf"regexp_extract_all({cleaned}, r'\S+', 0)"
    bigrams = rf"regexp_extract_all({cleaned}, r'(?<!\S)(?=(\S++ \S++))', 1)"
    return f"array_union({unigrams}, {bigrams})"
