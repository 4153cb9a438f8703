"""Column helpers for the dirty text fields of the inputs."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACE_RUN = re.compile(r"\s+")


def folded(col: Column) -> Column:
    """Trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    return F.lower(F.btrim(col, F.lit(" \t\n\r\x0b\x0c")))


def title_key(title: Column) -> Column:
    """Matching key for titles: underscores as spaces, runs of Unicode white space
    collapsed to one space and trimmed, NFC-normalised, then case-folded.

    Spark SQL has neither NFC normalisation nor full case folding, so this one
    step runs in an Arrow-batched pandas UDF; everything around it stays in
    the JVM.  The function is built here so that it travels to the Python
    workers by value and needs no import of this package there.
    """
    space_run = _SPACE_RUN

    def keys(titles: pd.Series) -> pd.Series:
        def key(text):
            if text is None:
                return None
            spaced = space_run.sub(" ", text.replace("_", " ")).strip()
            return unicodedata.normalize("NFC", spaced).casefold()

        return titles.map(key)

    return F.pandas_udf(keys, StringType())(title)
