"""Unicode normalization of names. Spark has no built-in for it, so non-ASCII names use a UDF."""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chartloom.runtime import register_module_by_value

register_module_by_value(__name__)

_WHITESPACE_PATTERN = re.compile("[ \t\n\r\u00a0]+")


def _normalize_name(name: str) -> str:
    return _WHITESPACE_PATTERN.sub(
        " ", unicodedata.normalize("NFC", name).lower()
    ).strip(" ")


def _normalize_name_batch(names: pd.Series) -> pd.Series:
    return names.map(_normalize_name, na_action="ignore")


def folded(name: Column | str) -> Column:
    """Normalize a name to lowercase NFC, with whitespace collapsed and trimmed."""
    name = F.col(name) if isinstance(name, str) else name
    is_ascii = F.length(name) == F.octet_length(name)
    udf_result = F.pandas_udf(_normalize_name_batch, StringType())(
        F.when(~is_ascii, name)
    )
    return F.coalesce(
        udf_result,
        F.trim(F.regexp_replace(F.lower(name), _WHITESPACE_PATTERN.pattern, " ")),
    )
