"""Cleaning of text fields: Unicode white space and composed letters."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}"


def strip_space(c: Column) -> Column:
    """Text without the Unicode white space around it."""
    return F.regexp_replace(c, rf"\A{_SPACE}+|{_SPACE}+\z", "")


def _compose(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def composed(c: Column) -> Column:
    """Text with letters and their accents joined into single characters (NFC).

    Only text outside ASCII is handed to Python; the rest is composed as it is.
    """
    to_nfc = F.pandas_udf(_compose, "string")
    return F.coalesce(to_nfc(F.when(c.rlike(r"[^\x00-\x7F]"), c)), c)
