"""Text normal form for matching names and titles typed by people.

The normal form is: Unicode NFC, surrounding white space removed, inner runs
of white space collapsed to one space, then case-folded (``Straße`` and
``STRASSE`` agree).  Spark has no built-in NFC normalisation or full case
folding, so this is an Arrow-batched pandas UDF; callers apply it to distinct
values only, never to every row of a large table.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

_SPACES = re.compile(r"\s+")

# Ship this module's code to the Python workers with the functions that use
# it, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form_text(value: str | None) -> str | None:
    """The normal form of one string (None stays None)."""
    if value is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", value).strip()).casefold()


@pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Vectorised :func:`normal_form_text` over an Arrow batch."""
    return values.map(normal_form_text, na_action="ignore")


@pandas_udf(T.StringType())
def composed(values: pd.Series) -> pd.Series:
    """Texts in Unicode NFC, so that equal characters have equal code points."""
    return values.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def with_normal_form(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out`` = normal form of ``col``, computed once per distinct value."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    keyed = values.select(col, normal_form(F.col(col)).alias(out))
    return df.join(keyed, col, "left")


def char_length(col: str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(F.col(col))
