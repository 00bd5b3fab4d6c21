"""Text normalization for matching values typed by people.

Names and cities arrive in mixed case, with stray or doubled spaces, and
sometimes with decomposed accents (NFD).  Two spellings are the same value
when their canonical forms are equal: Unicode NFC, white space runs collapsed
to one space, trimmed, lower-cased.

Spark SQL has no Unicode normalization function, so NFC runs in an
Arrow-batched pandas UDF.  Pure-ASCII values (the vast majority) return
without a call into ``unicodedata``.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _nfc_value(value):
    if value is None or value.isascii():
        return value
    return unicodedata.normalize("NFC", value)


@pandas_udf(StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each string; nulls stay null."""
    return pd.Series([_nfc_value(v) for v in values], index=values.index, dtype=object)


def squeeze_spaces(col: Column) -> Column:
    """Collapse runs of white space to one space and trim both ends."""
    return F.trim(F.regexp_replace(col, r"\s+", " "))


def canonical(col: Column | str) -> Column:
    """Matching key of a typed value: NFC, collapsed spaces, trimmed, lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(squeeze_spaces(nfc(c)))


def first_word(col: Column | str) -> Column:
    """Text up to the first white space, ignoring leading white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, r"^\s*(\S+)", 1)


def with_canonical(df: DataFrame, col: str, out: str, key=None) -> DataFrame:
    """Add ``out``, the canonical form of text column ``col``.

    The normalization runs once per distinct value: the distinct values are
    collected map-side, normalized, and joined back on the exact text.  Typed
    values (cities, team names, product kinds) repeat heavily, so the Python
    work follows the number of spellings, not the number of rows; adaptive
    execution broadcasts the small value table when its measured size allows.
    ``key`` replaces :func:`canonical` when another normalization is wanted.
    """
    make = key or canonical
    values = df.select(F.col(col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    mapping = values.select("_text", make(F.col("_text")).alias(out))
    return df.join(mapping, df[col] == mapping["_text"], "left").drop("_text")


def canonical_text(value: str) -> str:
    """Python twin of :func:`canonical` for parameters."""
    return " ".join(unicodedata.normalize("NFC", value).split()).lower()
