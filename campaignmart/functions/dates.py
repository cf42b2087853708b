"""Date and timestamp helpers. All results are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignmart.functions import ColumnOrName, column


def now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def is_valid_date(timestamp: ColumnOrName) -> Column:
    """Check that the date is neither null nor 1970-01-01, the sentinel for missing dates."""
    return F.coalesce(
        calendar_date(timestamp) != F.expr("DATE '1970-01-01'"), F.lit(False)
    )


def sheet_date(text: ColumnOrName) -> Column:
    """Parse a leading yyyy-MM-dd or MM/dd/yyyy date from a spreadsheet cell, or return null if invalid."""
    date_prefix = F.substring(F.trim(text), 1, 10)
    iso_text = F.regexp_replace(
        date_prefix, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2"
    )
    return F.regexp_extract(
        iso_text, r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0
    ).try_cast("date")


def parse_export_timestamp(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd or M/d/yyyy date with an optional time (up to microseconds), or return null if invalid."""
    date_pattern = (
        r"((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})"
    )
    time_pattern = r"([ T]([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?)?"
    iso_text = F.regexp_replace(text, r"^([0-9]+)/([0-9]+)/([0-9]{4})", "$3-$1-$2")
    return F.when(
        column(text).rlike(rf"^{date_pattern}{time_pattern}\z"),
        iso_text.try_cast("timestamp_ntz"),
    )


def truncate_to_seconds(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return column(timestamp) - F.make_dt_interval(
        secs=F.extract(F.lit("SECOND"), timestamp) % 1
    )


def fiscal_year(
    date: ColumnOrName, first_month: ColumnOrName = "first_month"
) -> Column:
    """Return the calendar year in which the date's fiscal year ends. A null `first_month` defaults to January."""
    first_month = column(first_month)
    return F.year(date) + F.when(
        (first_month > 1) & (F.month(date) >= first_month), 1
    ).otherwise(0)


def fiscal_month(
    date: ColumnOrName, first_month: ColumnOrName = "first_month"
) -> Column:
    """Return the fiscal month, 1 to 12. An invalid `first_month` defaults to January."""
    first_month = column(first_month)
    start_month = F.when(first_month.between(1, 12), first_month).otherwise(1)
    return F.pmod(F.month(date) - start_month, F.lit(12)) + 1


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Convert a `month_number` value to the first day of that month."""
    return F.add_months(F.expr("DATE '0000-01-01'"), column(month_index))
