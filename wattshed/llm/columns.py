"""Column helpers that prevent name collisions between an operator's columns and its input columns."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform

from wattshed.functions.text import quoted


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col(quoted(name))


def sanitise_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column(name).cast("string")), lit(""))


def get_passthrough_columns(
    df: DataFrame, replaced_cols: Iterable[str], keep: Sequence[str] | None = None
) -> list[str]:
    """Return the ``keep`` columns (all by default), excluding ``replaced_cols`` case-insensitively."""
    excluded_names = {name.lower() for name in replaced_cols}
    return [
        name
        for name in (df.columns if keep is None else keep)
        if name.lower() not in excluded_names
    ]


def get_unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]
