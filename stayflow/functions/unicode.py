"""Unicode normalisation, the one text operation Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(col: Column) -> Column:
    """NFC-normalise text in Arrow batches (composed and decomposed accents compare equal)."""
    return _nfc(col)


def guest_key(name: Column) -> Column:
    """A guest's matching key: NFC, trimmed, inner white space collapsed, lower-cased."""
    collapsed = F.regexp_replace(nfc(name), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"(?U)^\s+|\s+$", ""))
