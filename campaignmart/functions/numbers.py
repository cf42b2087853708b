"""Numeric parsing, ratios and gift levels. These expressions never raise on invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from campaignmart.functions import ColumnOrName, column

MONEY_TOTAL = "decimal(28,2)"

_SHEET_NUMBER = r"^[+-]?[0-9]{1,15}(\.[0-9]+)?\z"
_DIGITS = r"([0-9]+|[0-9]{1,3}(,[0-9]{3}){1,5})"
_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"


def sheet_number(text: ColumnOrName, data_type: DataType | str = "double") -> Column:
    """Parse a plain decimal such as '-12.505'. Return null for values such as '1,250', '$9' or 'nan'."""
    text = column(text)
    return F.when(text.rlike(_SHEET_NUMBER), text.try_cast(data_type))


def sheet_count(text: ColumnOrName) -> Column:
    """Parse a plain decimal and truncate it to an integer, e.g. '2021.0' to 2021."""
    return F.when(
        column(text).rlike(_SHEET_NUMBER),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )


def parse_export_count(text: ColumnOrName) -> Column:
    """Parse a count of up to 15 digits with optional thousands separators, or return null if invalid."""
    digits = F.replace(text, F.lit(","))
    return F.when(
        column(text).rlike(rf"^{_DIGITS}\z") & (F.length(digits) <= 15),
        digits.try_cast("bigint"),
    )


def export_amount(text: ColumnOrName, data_type: DecimalType) -> Column:
    """Parse an amount such as '12.5' or '-$1,250.00'. Return null unless it is valid and fits `data_type` exactly."""
    numeric_text = F.translate(text, "$,", "")
    is_well_formed = column(text).rlike(
        rf"^-?\$?{_DIGITS}(\.[0-9]{{1,{data_type.scale}}})?\z"
    )
    exceeds_precision = numeric_text.rlike(
        f"[0-9]{{{data_type.precision - data_type.scale + 1}}}"
    )
    return F.when(is_well_formed & ~exceeds_precision, numeric_text.try_cast(data_type))


def parse_strict_integer(text: ColumnOrName, data_type: DataType | str) -> Column:
    """Parse an optionally signed integer within the type's range. Return null for anything else, including '17.0'."""
    text = column(text)
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type))


def money_total(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def gift_level(amount: ColumnOrName, bounds: ColumnOrName = "level_bounds") -> Column:
    """Return the largest bound less than or equal to the amount, or null if there is none."""
    return F.array_max(F.filter(bounds, lambda bound: bound <= column(amount)))
