"""Clean up string artifacts introduced by spreadsheet and DataFrame exports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions import ColumnOrName, column

# Placeholders that exports use for missing values.
MISSING_TEXT = ("nan", "None", "")


def null_if_missing(
    text: ColumnOrName, spellings: Sequence[str] = MISSING_TEXT
) -> Column:
    """Replace values that exactly match one of `spellings` with null."""
    text = column(text)
    return F.when(~text.isin(*spellings), text)


def is_missing(text: ColumnOrName, spellings: Sequence[str] = MISSING_TEXT) -> Column:
    """Check whether the text is null or exactly matches one of `spellings`."""
    return F.coalesce(column(text).isin(*spellings), F.lit(True))


def drop_point_zero(text: ColumnOrName) -> Column:
    """Remove the single trailing '.0' added when an ID is cast to floating point."""
    return F.when(
        F.endswith(text, F.lit(".0")), F.regexp_replace(text, r"\.0\z", "")
    ).otherwise(column(text))


def drop_zero_fraction(text: ColumnOrName) -> Column:
    """Remove a trailing '.0', '.00' and so on."""
    return F.regexp_replace(text, r"\.0+\z", "")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def match_key(text: ColumnOrName) -> Column:
    """Normalize manually entered text for matching: trim spaces and replace null with an empty string."""
    return null_to_empty(F.trim(text))
