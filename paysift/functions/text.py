"""One spelling for texts that differ in case, accents' encoding or outer spaces."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode's composed form (NFC), for which Spark has no function."""
    return texts.str.normalize("NFC")


def standard_text(column: str) -> Column:
    """Upper case, composed and without outer spaces; null becomes ''."""
    return F.trim(composed(F.upper(F.coalesce(column, F.lit("")))))
