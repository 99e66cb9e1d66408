"""Normalization of person names and category values."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_normalizer():
    """Build the UDF; its body is self-contained so executors need no package."""

    def normalize_names(names: pd.Series) -> pd.Series:
        import re
        import unicodedata

        spaces = re.compile(r"\s+")

        def one(value: str) -> str:
            text = unicodedata.normalize("NFC", value).strip()
            return spaces.sub(" ", text).lower()

        return names.map(one, na_action="ignore")

    return F.pandas_udf(normalize_names, T.StringType())


_UDF = {}


def normalized_name(col: Column | str) -> Column:
    """Name in Unicode NFC, trimmed, inner white space collapsed, lower case.

    Spark has no Unicode normalization function, so this one step runs as an
    Arrow-batched pandas UDF; case, spacing and accent form then no longer
    matter, while the accents themselves still do.
    """
    col = F.col(col) if isinstance(col, str) else col
    if "names" not in _UDF:
        _UDF["names"] = _name_normalizer()
    return _UDF["names"](col)


def _cleaner():
    def clean(values: pd.Series) -> pd.Series:
        import unicodedata

        return values.map(lambda x: " ".join(unicodedata.normalize("NFC", x).split()) or None, na_action="ignore")

    return F.pandas_udf(clean, T.StringType())


def clean_value(col: Column | str) -> Column:
    """Text in Unicode NFC without outer white space, inner white space as one space; blank becomes NULL."""
    if "values" not in _UDF:
        _UDF["values"] = _cleaner()
    return _UDF["values"](F.col(col) if isinstance(col, str) else col)
