"""Text normalisation for comparing free text: Unicode NFC, lower case, white space folded.

NFC has no built-in Spark function, so it runs in an Arrow-batched pandas UDF; lower-casing
and white-space folding stay in the JVM. Pure ASCII text is already in NFC, and Spark runs a
Python UDF on every row of its input even under a condition, so ``with_normalized_text``
sends only the other rows through Python.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; they are shipped by value so that
# executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each text; NULL stays NULL."""
    return text.str.normalize("NFC")


def normalized_text(col: Column) -> Column:
    """Unicode NFC, lower case, every run of Unicode white space made one space, trimmed."""
    return _fold(nfc(col))


def _fold(col: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(col), r"[\p{IsWhite_Space}]+", " "))


def with_normalized_text(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with ``target`` = ``normalized_text(source)``, calling Python only for rows whose
    text is not pure ASCII."""
    ascii_only = F.col(source).rlike(r"^[\x00-\x7F]*$")
    plain = df.where(ascii_only).withColumn(target, _fold(F.col(source)))
    other = df.where(~ascii_only | F.col(source).isNull()).withColumn(target, _fold(nfc(F.col(source))))
    return plain.unionByName(other)
