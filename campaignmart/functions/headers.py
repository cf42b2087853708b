"""Normalize export headers to database column names, both in DataFrame schemas and in column values."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions import ColumnOrName, column

# Word boundaries in a CamelCase header.
_WORD_BREAKS = (r"([^\n])([A-Z][a-z]+)", r"([a-z0-9])([A-Z])")
# Characters that are not allowed in column names.
_SYMBOLS = " ·~:'+[\\@^{%(-\"*|,&<`}.=]!>;?$)/"
_UNDERSCORES = "_" * len(_SYMBOLS)
_REPLACEMENTS = (("#", "nmb"), ("__", "_"))


def normalize_column_name(header: str) -> str:
    """Convert a header to snake_case, e.g. 'Budg_FYQtr' to 'budg_fy_qtr'."""
    for pattern in _WORD_BREAKS:
        header = re.sub(pattern, r"\1_\2", header)
    name = header.lower().translate(str.maketrans(_SYMBOLS, _UNDERSCORES))
    for old, new in _REPLACEMENTS:
        name = name.replace(old, new)
    return name.rstrip("_")


def database_name_column(header: ColumnOrName) -> Column:
    """Apply the `normalize_column_name` rules to every value in a column."""
    for pattern in _WORD_BREAKS:
        header = F.regexp_replace(header, pattern, "$1_$2")
    name = F.translate(F.lower(header), _SYMBOLS, _UNDERSCORES)
    for old, new in _REPLACEMENTS:
        name = F.replace(name, F.lit(old), F.lit(new))
    return F.regexp_replace(name, r"_+\z", "")


def strip_header_spaces(header: ColumnOrName, table_name: ColumnOrName) -> Column:
    """Clean manually entered headers: trim budget headers and remove all spaces from mail plan headers."""
    table_name = column(table_name)
    return (
        F.when(table_name == "budget", F.trim(header))
        .when(table_name == "sourcecode", F.replace(header, F.lit(" ")))
        .otherwise(column(header))
    )
