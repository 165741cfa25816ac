"""Normalising search keywords so case, width and spacing variants merge.

Spark has no Unicode NFKC function, so this one step runs as an Arrow-batched
pandas UDF; everything around it stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalise_keyword(text: str | None) -> str | None:
    """NFKC, lower case, trimmed, each run of white space one blank; '' becomes None."""
    if text is None:
        return None
    out = " ".join(unicodedata.normalize("NFKC", text).lower().split())
    return out or None


@pandas_udf(StringType())
def _normalise(texts: pd.Series) -> pd.Series:
    return texts.map(normalise_keyword, na_action="ignore")


def keyword(col: Column) -> Column:
    return _normalise(col)


def json_string_field(request: Column, path: str) -> Column:
    """A JSON field's value only when it is a string (numbers and objects give null)."""
    v = F.try_parse_json(request)
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(v, path, "string"))
