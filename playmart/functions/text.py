"""Texts in a form that ignores case, accent encoding and white space."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# One or more white space characters of any script.
WHITE_SPACE = r"(?U)\s+"


@pandas_udf(StringType())
def _folded(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: None if text is None else unicodedata.normalize("NFC", text.casefold()))


def one_blank(text: Column) -> Column:
    """Each run of white space as one blank, and none around the text."""
    return F.trim(F.regexp_replace(text, WHITE_SPACE, " "))


def alike(table: DataFrame, column: str) -> DataFrame:
    """The column's different texts with `<column>_key`, equal for texts that are alike.

    Alike are texts equal after full case folding (the sharp s is ss), then composed accents
    (NFC), with white space as one blank. Each text crosses to Python once.
    """
    texts = table.select(column).where(F.col(column).isNotNull()).distinct()
    return texts.withColumn(f"{column}_key", one_blank(_folded(F.col(column))))
