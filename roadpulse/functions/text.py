"""Text folding for data checks on free-text fields.

Unicode normalisation has no built-in Spark expression, so folding runs as an
Arrow-batched pandas UDF: one vectorised call per batch, never per row.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_WHITE_RUN = re.compile(r"\s+")


def _fold_name(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip().lower()


def _fold_free_text(value):
    if value is None:
        return None
    folded = _WHITE_RUN.sub(" ", unicodedata.normalize("NFC", value).strip()).lower()
    return folded or None


@F.pandas_udf(StringType())
def _fold_name_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_name, na_action="ignore")


@F.pandas_udf(StringType())
def _fold_free_text_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_free_text, na_action="ignore")


def fold_name(text: Column) -> Column:
    """NFC form, white space trimmed at both ends, lower-cased."""
    return _fold_name_udf(text)


def fold_free_text(text: Column) -> Column:
    """NFC form, trimmed, inner white space runs as one space, lower-cased; empty gives null."""
    return _fold_free_text_udf(text)
