"""Column expressions for strings."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StringType


def quoted(name: str) -> str:
    """Quote a column name from a source file so Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column | str) -> Column:
    """Return true for null, empty or spaces-only strings. Tabs and non-breaking spaces are not considered blank."""
    return coalesce(trim(text) == "", lit(True))


def default_if_blank(name: str, default: str) -> Column:
    """Replace blank values with ``default``, leaving other values untrimmed."""
    return when(is_blank(name), default).otherwise(col(name))


def fold_case(text: Column | str) -> Column:
    """Trim spaces and lower-case a string using Unicode rules, regardless of the system locale."""
    return collate(lower(collate(trim(text), "UNICODE")), "UTF8_BINARY")


def _normalise_nfd(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD")


def strip_accents(text: Column | str) -> Column:
    """Strip accents by applying NFD normalisation and removing nonspacing marks.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct values, not every row.
    """
    return regexp_replace(pandas_udf(_normalise_nfd, StringType())(text), r"\p{Mn}", "")
