"""Unicode text helpers that Spark has no built-in for.

Full case folding (``'ß'`` folds to ``'ss'``) and NFKC normalisation are not
Spark SQL functions, so these are small Arrow-batched pandas UDFs around the
Python standard library. Each works on one value at a time and is used only
on name columns.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(value):
    if value is None:
        return None
    return value.strip().casefold()


def _canonical(value):
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", value).casefold().split())


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _canonical_udf(values: pd.Series) -> pd.Series:
    return values.map(_canonical, na_action="ignore")


def folded_city(c) -> Column:
    """Leading and trailing white space removed, then full case folding;
    NULL stays NULL ('Norvik ' and 'norvik' are one city)."""
    return _fold_udf(F.col(c) if isinstance(c, str) else c)


def canonical_name(c) -> Column:
    """NFKC normalisation, full case folding, outer white space removed and
    inner white space runs made one space; NULL stays NULL."""
    return _canonical_udf(F.col(c) if isinstance(c, str) else c)
