"""Unicode normal forms that Spark has no built-in for.

Spark offers neither NFC normalisation nor full Unicode case folding
(``lower`` is not folding: it leaves ``'ß'`` and final sigma alone). These are
Arrow-batched pandas UDFs; callers apply them to distinct values only, after a
partial aggregate, so the Python work scales with the number of distinct
strings rather than with rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_form(s: str | None) -> str | None:
    if s is None:
        return None
    s = unicodedata.normalize("NFC", s)
    return " ".join(s.split()).casefold()


def _path_form(s: str | None) -> str | None:
    if s is None:
        return None
    return s.strip().casefold()


@F.pandas_udf(T.StringType())
def name_normal_form(names: pd.Series) -> pd.Series:
    """NFC, trim Unicode white space, collapse inner runs to one space, casefold."""
    return names.map(_name_form)


@F.pandas_udf(T.StringType())
def path_normal_form(paths: pd.Series) -> pd.Series:
    """Trim surrounding Unicode white space, then full case folding."""
    return paths.map(_path_form)
